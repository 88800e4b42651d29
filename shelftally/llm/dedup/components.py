"""Connected components for similarity graphs, which typically have many tiny components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelftally.llm.common.arrays import columns
from shelftally.llm.common.parcels import get_task_count
from shelftally.operators.graphs import connected_components

EDGE_SCHEMA = "high bigint, low bigint"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Build a spanning forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = nodes[parents] != nodes
    return pa.table({"high": nodes[is_non_root], "low": nodes[parents[is_non_root]]})


def components(links: DataFrame) -> DataFrame:
    """Map each ``id`` to the ``smallest`` id in its component, omitting self-mappings.

    ``links`` should already be materialized. Bounded-size partitions of the edges are contracted
    locally first, which eliminates most iterations of the distributed algorithm.
    """
    num_partitions = get_task_count(links.count())
    partitioned = links.withColumn("slice", pmod(xxhash64("high"), lit(num_partitions)))
    contracted = partitioned.groupBy("slice").applyInArrow(_contract_edges, EDGE_SCHEMA)
    return connected_components(contracted).toDF("id", "smallest")


def _contract_edges(links: pa.Table) -> pa.Table:
    return build_star_edges(*columns(links, "high", "low"))
