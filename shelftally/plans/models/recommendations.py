"""Recommend new categories to each store based on purchases by similar stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelftally.functions.months import latest_period
from shelftally.operators.grouping import most_frequent
from shelftally.operators.joins import Dimension
from shelftally.plans.kpis.programme import Programme, in_segment
from shelftally.plans.models.segments import compute_category_shares, with_clusters
from shelftally.plans.models.training import HOLDOUT_MONTHS, report_quality
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sources.tables import Source

PREFERENCE_SEGMENT_COUNT = 8
# Pseudo-count of stores used to smooth a segment's purchase rate toward the overall rate.
PRIOR_STORES = 20
# Score multiplier for categories in a BU that the store has never bought from.
UNTRIED_BU_WEIGHT = 0.05


def _build_purchase_history(programme: Programme, holdout_months: int) -> DataFrame:
    """Aggregate purchases by store and category for stores in the numeric segment.

    ``lines`` counts the lines before the holdout period, and ``later`` flags purchases during it.
    """
    line_count = count_if(col("quantidade") > 0).alias("lines")
    monthly_counts = programme.per_store(["period", "category"], line_count)
    monthly_counts = materialize(
        monthly_counts.select("cnpj", "tipo", "bu", "category", "period", "lines")
    )
    return materialize(
        monthly_counts.filter(in_segment(programme.rules.numeric_segment))
        .filter("lines > 0 AND category IS NOT NULL")
        .withColumn(
            "later", col("period") > latest_period(monthly_counts) - holdout_months
        )
        .groupBy("cnpj", "bu", "category")
        .agg(expr("sum(IF(later, 0, lines)) AS lines"), bool_or("later").alias("later"))
    )


def _cluster_by_preference(purchases: DataFrame) -> DataFrame:
    amounts = purchases.groupBy("cnpj", "category").agg(F.sum("lines").alias("amount"))
    # Take square roots so a few best-selling categories do not dominate the clustering.
    features = transform("mix", sqrt)
    segments = with_clusters(
        compute_category_shares(amounts), features, PREFERENCE_SEGMENT_COUNT, passes=15
    )
    return segments.select("cnpj", "cluster_id")


def _build_segment_candidates(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    """For each segment, list every category with its BU, segment ``rate`` and overall ``buyers``.

    The rate is the smoothed share of the segment's buyers of that BU who bought the category. The
    size of the candidate array, ``menu``, is bounded by the size of the catalog.
    """
    segment_purchases = purchases.join(segments, "cnpj")
    category_buyers = purchases.groupBy("category").agg(
        count_distinct("cnpj").alias("buyers")
    )
    categories = (
        purchases.groupBy("category", "bu")
        .count()
        .groupBy("category")
        .agg(most_frequent("bu", "count").alias("bu"))
        .join(category_buyers, "category")
    )
    segment_category_buyers = segment_purchases.groupBy(
        "cluster_id", "bu", "category"
    ).agg(F.count("*").alias("chose"))
    segment_bu_buyers = segment_purchases.groupBy("cluster_id", "bu").agg(
        count_distinct("cnpj").alias("could")
    )
    bu_buyers = segment_bu_buyers.groupBy("bu").agg(F.sum("could").alias("bu_buyers"))
    prior = least(col("buyers") / col("bu_buyers"), lit(1.0)) * PRIOR_STORES
    rate = (zeroifnull("chose") + prior) / (zeroifnull("could") + PRIOR_STORES)
    return (
        categories.join(bu_buyers, "bu")
        .withColumn(
            "cluster_id",
            expr(f"explode(sequence(0L, {PREFERENCE_SEGMENT_COUNT - 1}L))"),
        )
        .join(segment_category_buyers, ["cluster_id", "bu", "category"], "left")
        .join(segment_bu_buyers, ["cluster_id", "bu"], "left")
        .groupBy("cluster_id")
        .agg(
            collect_list(struct("category", "bu", "buyers", rate.alias("rate"))).alias(
                "menu"
            )
        )
    )


def _top_recommendations(score_sql: str, count: int) -> Column:
    """Return the top ``count`` categories by ``score_sql``, excluding those already bought."""
    unpurchased = "filter(menu, offer -> NOT array_contains(bought, offer.category))"
    scored = f"transform({unpurchased}, offer -> struct(-({score_sql}) AS cost, offer.category))"
    return expr(f"slice(sort_array({scored}), 1, {count})")


def recommend_categories(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    count: int = 5,
    hold_out: bool = True,
) -> DataFrame:
    """Recommend up to ``count`` unpurchased categories to each store in the numeric segment.

    Stores are clustered by category preference, and ``score`` is based on the share of a store's
    cluster that buys the category. The latest three months are held out, and hits in that period
    are reported against a popularity baseline. If ``hold_out`` is false, all months are used and
    no report is published.
    """
    programme = Programme.load(spark, source, rules)
    history = _build_purchase_history(programme, HOLDOUT_MONTHS if hold_out else 0)
    bought_in_training = col("lines") > 0
    purchases = history.filter(bought_in_training)
    segments = _cluster_by_preference(purchases)
    stores = history.groupBy("cnpj").agg(
        collect_set(when(bought_in_training, col("category"))).alias("bought"),
        collect_set(when(bought_in_training, col("bu"))).alias("bought_bus"),
        collect_set(when(col("later"), col("category"))).alias("bought_later"),
    )
    candidates = Dimension(
        materialize(_build_segment_candidates(purchases, segments)), ["cluster_id"]
    )
    score_sql = f"offer.rate * IF(array_contains(bought_bus, offer.bu), 1D, {UNTRIED_BU_WEIGHT}D)"
    recommendations = materialize(
        candidates.attach(stores.join(segments, "cnpj"), spread_by="cnpj").select(
            "cnpj",
            "bought_later",
            _top_recommendations(score_sql, count).alias("offers"),
            _top_recommendations("offer.buyers", count).alias("popular"),
        )
    )
    if hold_out:
        report_quality(
            recommendations,
            resolve_output_folder(spark, output_dir),
            "recommendation_model_report",
            "hits",
            model=F.sum(size(array_intersect("offers.category", "bought_later"))),
            baseline=F.sum(size(array_intersect("popular.category", "bought_later"))),
        )
    return recommendations.select("cnpj", posexplode("offers")).selectExpr(
        "cnpj", "pos + 1L AS rank_no", "col.category AS ppa", "-col.cost AS score"
    )
