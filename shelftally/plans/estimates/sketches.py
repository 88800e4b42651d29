"""Estimate distinct buyers, spend quantiles and heavy hitters with Spark's built-in sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from shelftally.functions.money import total
from shelftally.functions.months import split_period
from shelftally.operators.joins import join_on
from shelftally.plans.kpis.programme import Programme
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import SALES
from shelftally.sources.tables import InputTables, Source

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The count error of a frequent key is at most 3.5 / TRACKED_KEYS of the total line count.
TRACKED_KEYS = 10_000
# Each scan task emits a sketch. Pre-merge them in this many tasks so that none receives them all.
SKETCH_MERGE_PARTITIONS = 512


def approx_distinct_buyers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Estimate how many stores bought each barcode per month, per year and overall.

    Yearly rows have ``mes_num`` 0, and overall rows also have ``ano`` 0. Both are unions of the
    stored monthly HyperLogLog sketches; use :func:`estimate_buyers_between` for any other range.
    """
    monthly = (
        Programme.load(spark, source, rules)
        .facts("ean_regular", where=col("quantidade") > 0)
        .groupBy("ean_regular", *split_period())
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("cnpj", HLL_PRECISION).alias("buyers"),
        )
    )
    sketches = publish_table(
        monthly, resolve_output_folder(spark, output_dir), "monthly_buyer_sketches"
    )
    keys = ["ean_regular", "ano", "mes_num"]
    rollup = sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
    return rollup.agg(*_merge_buyer_sketches()).fillna(0, keys[1:])


def estimate_buyers_between(
    sketches: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Estimate buyers per barcode from stored sketches, over a range such as 202511 to 202602."""
    in_range = sketches.filter(
        expr("ano * 100 + mes_num").between(first_month, last_month)
    )
    return in_range.groupBy("ean_regular").agg(*_merge_buyer_sketches())


def _merge_buyer_sketches() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    ]


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of stores' monthly invoiced spend, to assess the activation thresholds.

    Each ``spend`` is an actual monthly total of a store in that BU and segment.
    """
    group_keys = ["bu", "tipo"]
    programme = Programme.load(spark, source, rules)
    totals = programme.per_store(["period"], total("faturamento").alias("spend"))
    totals = materialize(
        totals.selectExpr(*group_keys, "spend", "DOUBLE(spend) AS near")
    )
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = (
        totals.groupBy(*group_keys)
        .agg(
            count("*").alias("store_months"),
            percentile_approx("near", probabilities, QUANTILE_ACCURACY).alias("near"),
            lit(list(percentiles)).cast("array<bigint>").alias("pct"),
        )
        .select(*group_keys, "store_months", inline(arrays_zip("pct", "near")))
    )
    # The sketch's doubles lose cent precision on very large totals; join back for the exact value.
    return (
        join_on(totals, quantiles, [*group_keys, "near"])
        .groupBy(*group_keys, "pct", "store_months")
        .agg(F.min("spend").alias("spend"))
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find the tax ids and barcodes on at least ``share`` of all lines, using a top-k sketch.

    The threshold is 90% of ``share``, a margin wider than the sketch's error bound. No qualifying
    key is missed, and no key below 80% of ``share`` is reported.
    """
    # The sketch counts null as a key, so reserve an extra slot for it.
    k = math.ceil(1 / (0.8 * share)) + 1
    max_tracked = max(TRACKED_KEYS, math.ceil(50 / share))
    keys = ["cnpj", "ean_regular"]
    sketches = [
        expr(f"approx_top_k_accumulate({key}, {max_tracked}) AS {key}") for key in keys
    ]
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        InputTables(spark, source)[SALES]
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(count("*").alias("lines"), *sketches)
        .unpivot("lines", keys, "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(F.sum("lines").alias("total_lines"), top_k.alias("top"))
        .select(
            "key_kind", inline("top").alias("key_value", "line_estimate"), "total_lines"
        )
        .filter("key_value IS NOT NULL")
        .filter(col("line_estimate") >= col("total_lines") * 0.9 * share)
    )
