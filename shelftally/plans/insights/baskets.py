"""Market basket analysis: categories that numeric stores buy together, as bundle candidates."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sort_array,
)

from shelftally.plans.kpis.programme import Programme, in_segment
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize
from shelftally.sources.tables import Source

MAX_ITEMSET_SIZE = 3


def _mine_frequent_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int
) -> DataFrame:
    """Return itemsets of up to three ``members`` with a ``basket_count`` of at least ``min_count``.

    Each basket is mined as a sequence of length one. PrefixSpan extends only frequent itemsets and,
    unlike FP-growth, can cap their size, so very large baskets cause no combinatorial explosion.
    """
    # Subtract 0.5 so that PrefixSpan's rounding does not drop itemsets exactly at the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(1, num_baskets))
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=MAX_ITEMSET_SIZE)
    sequences = baskets.select(array("basket").alias("sequence"))
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    itemsets = patterns.selectExpr(
        "sort_array(sequence[0]) AS members", "freq AS basket_count"
    )
    return materialize(itemsets.filter(col("basket_count") >= min_count))


def frequent_category_sets(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    min_support: float = 0.005,
    min_baskets: int = 5,
) -> DataFrame:
    """Find the pairs and triples of categories that numeric stores often buy in the same month.

    ``support`` is the fraction of store-months that contain the itemset. ``lift`` is the ratio of
    that support to the support expected if its categories were bought independently.
    """
    is_purchase = expr("quantidade > 0 AND category IS NOT NULL")
    baskets = materialize(
        Programme.load(spark, source, rules)
        .facts("category", where=is_purchase)
        .filter(in_segment(rules.numeric_segment))
        .groupBy("cnpj", "period")
        .agg(collect_set("category").alias("basket"))
        .select("basket")
    )
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets * Fraction(str(min_support))))
    itemsets = _mine_frequent_itemsets(baskets, num_baskets, min_count)
    itemsets = itemsets.withColumn("support", col("basket_count") / max(1, num_baskets))

    items = itemsets.filter("size(members) = 1").selectExpr(
        "members[0] AS member", "support AS own"
    )
    expected = aggregate(
        sort_array(collect_list("own")), lit(1.0), lambda acc, x: acc * x
    )
    return (
        itemsets.filter("size(members) > 1")
        .withColumn("member", explode("members"))
        .join(items, "member")
        .groupBy("members", "basket_count", "support")
        .agg(expected.alias("expected"))
        .select(
            *[
                get("members", index).alias(f"ppa_{index + 1}")
                for index in range(MAX_ITEMSET_SIZE)
            ],
            "basket_count",
            "support",
            expr("support / expected").alias("lift"),
        )
    )
