"""Iterative graph algorithms built on joins, with a checkpoint after each iteration.

The number of iterations grows logarithmically with graph size. Neighbours are aggregated and joined
back rather than collected per node, so Spark can split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, nullif

from shelftally.operators.joins import join_on
from shelftally.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its component's ``smallest`` node.

    The smallest nodes themselves are omitted. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("open")
    )
    return nodes.filter("open").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = join_on(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_on(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, given one (node, parent) row per node.

    A root is a node that has no row, no parent or itself as parent. In a cycle it is the smallest
    node. Only internal nodes take part in the iterations; leaf nodes, usually the vast majority,
    are joined at the end.
    """
    nodes = parents.toDF("node", "parent").withColumn(
        "parent", nullif("parent", "node")
    )
    nodes = materialize(nodes)
    edges = nodes.filter("parent IS NOT NULL")
    internal_edges = edges.join(
        edges.select(col("parent").alias("node")).distinct(), "node"
    )
    paths = _resolve_root_paths(materialize(internal_edges)).toDF(
        "parent", "root", "steps"
    )
    return (
        join_on(nodes, paths, ["parent"], "left")
        .withColumn("root", coalesce("root", "parent", "node"))
        .selectExpr(
            "node", "root", "IF(root = node, 0L, 1 + coalesce(steps, 0L)) AS depth"
        )
    )


def _resolve_root_paths(edges: DataFrame) -> DataFrame:
    """Break each cycle at its smallest node, then resolve paths to roots by pointer jumping."""
    cycle_roots = _run_pointer_jumping(edges, until_ended=False).filter("node = lowest")
    paths = _run_pointer_jumping(
        edges.join(cycle_roots, "node", "left_anti"), until_ended=True
    )
    return paths.select("node", "reached", "steps")


def _run_pointer_jumping(edges: DataFrame, until_ended: bool) -> DataFrame:
    """Return each node, the ancestor ``reached`` after ``steps`` and the ``lowest`` node visited.

    Paths in a cycle never terminate, so ``until_ended=False`` stops when ``lowest`` converges: once
    an iteration finds no lower node on any path, no later iteration will.
    """
    paths = edges.selectExpr(
        "node", "parent AS reached", "1L AS steps", "parent AS lowest"
    )
    progress_condition = (
        "next_reached IS NOT NULL" if until_ended else "next_lowest < lowest"
    )
    while True:
        next_paths = paths.toDF("reached", "next_reached", "next_steps", "next_lowest")
        extended_paths = materialize(
            join_on(paths, next_paths, ["reached"], "left").selectExpr(
                "node",
                "coalesce(next_reached, reached) AS reached",
                "steps + coalesce(next_steps, 0) AS steps",
                "least(lowest, next_lowest) AS lowest",
                f"{progress_condition} AS progressed",
            )
        )
        paths = extended_paths.drop("progressed")
        if extended_paths.filter("progressed").isEmpty():
            return paths
