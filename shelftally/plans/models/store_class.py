"""Predict a size class for unclassified buyers from the purchase history of classified stores."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    log1p,
    substring,
    when,
    zeroifnull,
)

from shelftally.functions.cells import is_valid_tax_id
from shelftally.functions.money import to_decimal, total
from shelftally.functions.months import to_period
from shelftally.operators.grouping import get_first_per_key
from shelftally.plans.models.training import feature_vector, report_quality
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sources.schemas import REGISTRY, SALES
from shelftally.sources.tables import InputTables, Source

# Classified stores whose tax id ends in one of these digits are held out for testing.
TEST_DIGITS = ("0", "5")


def _aggregate_purchase_stats(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("cnpj", to_period().alias("period"))
        .agg(
            count("*").alias("lines"),
            total(F.abs(to_decimal("vlr_venda"))).alias("turnover"),
        )
        .groupBy("cnpj")
        .agg(
            F.sum("lines").alias("lines"),
            F.max("lines").alias("busiest_month"),
            total("turnover").alias("turnover"),
            count("period").alias("months_active"),
            zeroifnull(F.max("period") - F.min("period")).alias("months_spanned"),
        )
        .filter(is_valid_tax_id("cnpj"))
    )


def _build_features() -> Column:
    feature_columns = (
        "lines",
        "busiest_month",
        "turnover",
        "months_active",
        "months_spanned",
    )
    return feature_vector(*map(log1p, feature_columns))


def _with_prediction(buyers: DataFrame, classes: list[str]) -> DataFrame:
    """Add ``predicted_class``, one of the ``classes`` present in the training set."""
    if len(classes) < 2:
        only_class = lit(min(classes, default=None)).cast("string")
        return buyers.withColumn("predicted_class", only_class)
    class_names = lit(classes)
    examples = buyers.withColumn("features", _build_features())
    training = examples.filter("split_name = 'train'").withColumn(
        "label", array_position(class_names, col("known_class")) - 1
    )
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=15).fit(
        training
    )
    predicted_class = get(class_names, col("prediction").cast("int"))
    return model.transform(examples).withColumn("predicted_class", predicted_class)


def infer_store_class(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Predict a class for every buyer with a well-formed tax id from purchase volume and frequency.

    A multinomial logistic regression is fitted on the ``train`` split. Its accuracy on the ``test``
    split is reported against a majority-class baseline.
    """
    tables = InputTables(spark, source)
    labels = (
        get_first_per_key(tables[REGISTRY], ["cnpj"])
        .filter(col("classificacao_pdv").isin(*rules.store_classes))
        .select("cnpj", col("classificacao_pdv").alias("known_class"))
    )
    split = (
        when(col("known_class").isNull(), "unlabelled")
        .when(substring("cnpj", -1, 1).isin(*TEST_DIGITS), "test")
        .otherwise("train")
    )
    buyers = _aggregate_purchase_stats(tables[SALES]).join(labels, "cnpj", "left")
    buyers = materialize(buyers.withColumn("split_name", split))
    # Safe to collect: one row per store class.
    class_counts = dict(
        buyers.filter("split_name = 'train'").groupBy("known_class").count().collect()
    )
    predictions = _with_prediction(buyers, sorted(class_counts)).select(
        "cnpj", "split_name", "known_class", "predicted_class"
    )
    majority_class = max(sorted(class_counts), key=class_counts.get, default=None)
    report_quality(
        predictions.filter("split_name = 'test'"),
        resolve_output_folder(spark, output_dir),
        "store_class_model_report",
        "accuracy",
        model=avg((col("known_class") == col("predicted_class")).cast("int")),
        baseline=avg((col("known_class") == lit(majority_class)).cast("int")),
    )
    return predictions
