"""Segment stores by clustering their category mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    zip_with,
)

from shelftally.functions.money import total
from shelftally.plans.kpis.programme import Programme, exclude_wholesalers
from shelftally.plans.models.training import SEED, repartition_deterministically
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import publish_table
from shelftally.sources.tables import Source


def compute_category_shares(amounts: DataFrame) -> DataFrame:
    """Compute each store's total and ``mix`` from a positive ``amount`` per store and category.

    ``mix`` holds one share per category, ordered by name, so its size is bounded by the catalog.
    """
    by_category = map_from_entries(
        collect_list(struct("category", expr("DOUBLE(amount)")))
    )
    share_sql = "coalesce(by_category[name], 0) / DOUBLE(amount)"
    return (
        amounts.groupBy("cnpj")
        .agg(total("amount").alias("amount"), by_category.alias("by_category"))
        .withColumn("names", _category_names(amounts))
        .selectExpr("cnpj", "amount", f"transform(names, name -> {share_sql}) AS mix")
    )


def _category_names(amounts: DataFrame) -> Column:
    categories = amounts.select("category").distinct()
    return categories.agg(array_sort(collect_list("category"))).scalar()


def with_clusters(
    stores: DataFrame, features: Column, clusters: int, passes: int
) -> DataFrame:
    """Run k-means on ``features`` and add each store's ``cluster_id``."""
    stores = materialize(stores)
    store_count = stores.count()
    if store_count == 0 or clusters == 1:
        return stores.withColumn("cluster_id", lit(0).cast("bigint"))
    examples = repartition_deterministically(
        stores.withColumn("features", array_to_vector(features)), ["cnpj"], store_count
    )
    model = KMeans(k=clusters, seed=SEED, maxIter=passes, tol=1e-3).fit(examples)
    clustered = model.transform(examples).withColumn(
        "cluster_id", col("prediction").cast("bigint")
    )
    return clustered.drop("features", "prediction")


def cluster_stores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    clusters: int = 6,
) -> DataFrame:
    """Cluster retail stores by the share of their invoiced revenue in each category.

    ``distance`` is the squared Euclidean distance from the store's mix to its cluster centroid.
    Each cluster's size and mean mix are published as ``cluster_profiles``.
    """
    invoiced = expr("vlr_faturamento > 0 AND category IS NOT NULL")
    facts = Programme.load(spark, source, rules).facts("category", where=invoiced)
    amounts = materialize(
        exclude_wholesalers(facts, rules)
        .groupBy("cnpj", "category")
        .agg(total("faturamento").alias("amount"))
    )
    stores = with_clusters(
        compute_category_shares(amounts), col("mix"), clusters, passes=30
    )
    # Sum as decimals so the means do not depend on row order.
    mean_share = expr("DOUBLE(sum(CAST(share AS DECIMAL(13, 12)))) / count(*)")
    profiles = (
        stores.select("cluster_id", posexplode("mix").alias("position", "share"))
        .groupBy("cluster_id", "position")
        .agg(count("*").alias("cluster_size"), mean_share.alias("mean_share"))
        .withColumn("ppa", get(_category_names(amounts), "position"))
    )
    profiles = publish_table(
        profiles, resolve_output_folder(spark, output_dir), "cluster_profiles"
    )
    centroids = profiles.groupBy("cluster_id").agg(
        array_sort(collect_list(struct("position", "mean_share"))).mean_share.alias(
            "centre"
        )
    )
    squared_diffs = zip_with("mix", "centre", lambda share, mean: (share - mean) ** 2)
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: one row per cluster.
    return stores.join(broadcast(centroids), "cluster_id").select(
        "cnpj",
        col("amount").alias("faturamento"),
        "cluster_id",
        distance.alias("distance"),
    )
