"""Summaries and samples of the reconciliation detail for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    least,
    lit,
    sha2,
)

from shelftally.functions.money import VALUE_COLUMNS, to_decimal, total
from shelftally.operators.joins import join_on
from shelftally.operators.ranking import number_rows, get_top_n_per_group
from shelftally.plans.reconciliation.detail import (
    DETAIL_COLUMNS,
    FLAGS,
    SOURCE_ROW_COLUMNS,
    load_detail_inputs,
    detail_order,
    reconcile,
)
from shelftally.session import materialize
from shelftally.sources.tables import Source


def reconciliation_flag_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, stores and barcodes, and sum both value columns, per flag combination and BU."""
    detail = reconcile(load_detail_inputs(spark, source))
    return detail.groupBy(*FLAGS, "bu").agg(
        count("*").alias("detail_rows"),
        count_distinct("cnpj").alias("store_count"),
        count_distinct("ean_regular").alias("barcode_count"),
        *[total(to_decimal(name)).alias(name) for name in VALUE_COLUMNS],
    )


def _draw_stratified_sample(numbered: DataFrame, per_stratum: int) -> DataFrame:
    hashed = numbered.withColumn("digest", sha2(col("id").cast("string"), 256))
    sampled = get_top_n_per_group(hashed, ["digest"], "draw", FLAGS, per_stratum)
    # Safe to broadcast: each flag is SIM, NAO or null, so there are at most 81 strata.
    stratum_counts = broadcast(
        numbered.groupBy(*FLAGS).agg(count("*").alias("stratum_rows"))
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return join_on(sampled, stratum_counts, FLAGS).select(
        "id", *SOURCE_ROW_COLUMNS, "stratum_rows", weight.alias("sample_weight")
    )


def audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 50
) -> DataFrame:
    """Return a deterministic stratified sample of the detail for manual review.

    Each combination of the four flags is a stratum. Within it, the rows whose ids have the smallest
    SHA-256 digests are selected, so an auditor can reproduce the sample. ``sample_weight`` is the
    number of detail rows that each sampled row represents.
    """
    detail = reconcile(load_detail_inputs(spark, source))
    # Sort and number only the keys and flags, then join the other columns back for sampled rows.
    keys = detail.select(*FLAGS, "cnpj", "ean_regular", *SOURCE_ROW_COLUMNS)
    numbered = number_rows(keys, detail_order(), "id", drop=["cnpj", "ean_regular"])
    sampled_keys = materialize(_draw_stratified_sample(numbered, per_stratum))
    # The collect is bounded by the sample size. The id filter is pushed down to the sales scan.
    line_ids = [
        row.line_id for row in sampled_keys.select("line_id").dropna().collect()
    ]
    candidates = detail.filter(col("line_id").isNull() | col("line_id").isin(line_ids))
    sample = join_on(candidates, sampled_keys, SOURCE_ROW_COLUMNS)
    return sample.select(*DETAIL_COLUMNS, "stratum_rows", "sample_weight")
