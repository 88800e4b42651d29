"""Predict which numeric-segment stores will reach a BU's activation threshold next month."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    var_pop,
    when,
)

from shelftally.functions.money import total
from shelftally.functions.months import latest_period
from shelftally.plans.kpis.programme import (
    Programme,
    meets_activation_threshold,
    in_segment,
)
from shelftally.plans.models.training import feature_vector, report_quality
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sources.tables import Source

LOOK_BACK_MONTHS = (1, 3, 12)
# Round coefficients for reproducibility: their last digits depend on task completion order.
COEFFICIENT_DIGITS = 6


def _build_examples(
    programme: Programme, hold_out: bool, training_months: int
) -> DataFrame:
    """Build point-in-time examples per numeric store and BU for the target and training months.

    ``months_ago`` is 0 for the target month: the latest month if held out, otherwise the next one.
    ``activated`` is the label; all features are derived from earlier months only.
    """
    totals = programme.per_store(["period"], total("faturamento").alias("valor"))
    monthly_activity = materialize(
        programme.with_minimum(totals).select(
            "cnpj",
            "bu",
            "tipo",
            "classificacao_pdv",
            "period",
            meets_activation_threshold("valor").alias("active"),
        )
    )
    age, is_active = col("age"), col("active")
    is_past = age > 0
    target_period = latest_period(monthly_activity) + (0 if hold_out else 1)
    # Each window partition has at most one row per business unit.
    store_window = Window.partitionBy("cnpj", "months_ago")
    return (
        monthly_activity.filter(in_segment(programme.rules.numeric_segment))
        .withColumn("months_ago", explode(lit(list(range(training_months + 1)))))
        .withColumn("age", target_period - col("months_ago") - col("period"))
        .groupBy("cnpj", "bu", "classificacao_pdv", "months_ago")
        .agg(
            count_if(is_active & (age == 0)).alias("activated"),
            F.max(when(is_past, age)).alias("months_known"),
            F.min(when(is_past, age)).alias("months_quiet"),
            count_if(is_past).alias("months_bought"),
            count_if(is_past & is_active).alias("months_active"),
            *[
                count_if(is_active & age.between(1, lookback)).alias(
                    f"active_in_last_{lookback}"
                )
                for lookback in LOOK_BACK_MONTHS
            ],
        )
        .filter("months_bought > 0")
        .withColumns(
            {
                "store_months_quiet": F.min("months_quiet").over(store_window),
                "store_months_known": F.max("months_known").over(store_window),
            }
        )
    )


def _build_features(rules: Rules) -> list[Column]:
    smoothed_tenure = col("store_months_known") + 1
    return [
        log((col("months_active") + 0.5) / smoothed_tenure),
        log((col("months_bought") + 0.5) / smoothed_tenure),
        log("months_known"),
        log("months_quiet"),
        log("store_months_quiet"),
        least("store_months_quiet", lit(12)),
        *[col(f"active_in_last_{lookback}") for lookback in LOOK_BACK_MONTHS],
        *[col("bu") == bu for bu in rules.business_units[1:]],
        *[col("classificacao_pdv").eqNullSafe(name) for name in rules.store_classes],
    ]


def _fit_logistic_regression(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return its probability expression, or 0.5 if given no data."""
    if train_df.isEmpty():
        return lit(0.5)
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="activated", regParam=0.01, maxIter=8, tol=1e-3
    )
    model = estimator.fit(train_df.withColumn("features", feature_vector(*features)))
    weights = model.coefficients.toArray().round(COEFFICIENT_DIGITS).tolist()
    log_odds = lit(round(model.intercept, COEFFICIENT_DIGITS))
    for feature, weight in zip(features, weights):
        log_odds += feature.cast("double") * weight
    return 1 / (1 + exp(-log_odds))


def predict_activation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    hold_out: bool = True,
    training_months: int = 6,
) -> DataFrame:
    """Predict each numeric store's activation per BU in the latest month, from earlier months.

    Trains a logistic regression on each store's outcomes in the preceding ``training_months``.
    Features are the store class and its purchase frequency and recency over its full history.
    ``activated`` is the observed label. Mean squared error is reported against a baseline that
    predicts the previous month's activation rate for every store. With ``hold_out=False``, the
    prediction is for the month after the latest.
    """
    if training_months < 1:
        raise ValueError("training_months must be at least 1")
    programme = Programme.load(spark, source, rules)
    examples = materialize(_build_examples(programme, hold_out, training_months))
    probability = _fit_logistic_regression(
        examples.filter("months_ago > 0"), _build_features(rules)
    )
    predictions = examples.filter("months_ago = 0").withColumn(
        "probability", probability
    )
    if not hold_out:
        return predictions.select("cnpj", "bu", "probability")
    label = col("activated")
    previous_rate = avg("active_in_last_1")
    report_quality(
        predictions,
        resolve_output_folder(spark, output_dir),
        "activation_model_report",
        "mean_squared_error",
        model=avg((col("probability") - label) ** 2),
        baseline=var_pop(label) + (avg(label) - previous_rate) ** 2,
    )
    return predictions.select("cnpj", "bu", "probability", "activated")
