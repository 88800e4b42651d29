"""Near-duplicate document detection using a Chosen Path set similarity join.

1. Deduplicate identical shingle sets, keeping the first document as the representative.
2. Route the representatives through the first levels of independent trees. Those that share no
   node with another have no near-duplicate, so their texts are not needed again.
3. Compare node members exhaustively on their full sets. The many nodes that share a smallest
   member, their *pivot*, are compared as one group. Groups too large for a task are split into
   blocks that each include the pivot, which connects a large near-duplicate cluster at linear cost.
4. Skip large groups that are now connected. Treat those with few members outside their main
   component as leaves, and keep splitting the nodes of the rest by the same rule. In the leaves,
   and in nodes that are still large at the last level, compare the members outside the main
   component with all members, one tile at a time.

Tasks return spanning edges, never all pairs in a group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, struct

from shelftally.llm.common.arrays import columns, mix64, make_records
from shelftally.llm.common.documents import (
    ROW_KEY,
    broadcast_if_small,
    select_keyed_texts,
    select_one_per_key,
    drop_rejected,
)
from shelftally.llm.common.parcels import find_duplicate_key_records
from shelftally.llm.common.text import Texts, iter_text_blocks
from shelftally.llm.common.workspace import Workspace, materialize
from shelftally.llm.dedup.chosen_paths import descend_trees, trees_for_recall
from shelftally.llm.dedup.components import EDGE_SCHEMA, components, build_star_edges
from shelftally.llm.dedup.shingle_sets import SKETCH_SIZE, ShingleSets
from shelftally.operators.joins import join_on

# Number of tree levels to descend before each node size check.
_FIRST_LEVELS, *_FURTHER_LEVELS = 6, 4, 4
_BLOCK_BYTES = 2**19
_SKETCHES_PER_BATCH = 1024
# Overhead added to a document's shingle count to account for its row in the comparison matrix.
_ROW_WEIGHT = 400
# Blocks paired only with their pivot can be this many times smaller without replicating any text.
_PIVOT_BLOCK_SPLIT = 4
# With up to this many blocks outside the main component, tiling replicates a member fewer times
# than splitting its nodes would.
_TILED_BLOCKS = 8
_SKETCH_SCHEMA = (
    "doc_id bigint, id bigint, text_hash bigint, "
    "n_shingles bigint, fingerprint binary, sketch binary"
)
_MEMBER_DTYPE = np.dtype(
    [("key", "<i8"), ("id", "<i8"), ("weight", "<i4"), ("recurs", "?")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection.

    ``recall`` is the probability of finding a pair exactly at the Jaccard ``threshold`` in the
    deepest nodes; all other pairs are more likely to be found. ``block_weight`` is the approximate
    number of shingles per block of documents. A task holds two blocks at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    block_weight: int = 500_000

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "Need shingle_words > 0, 0.5 <= threshold <= 1 and 0 < recall < 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.
    ``component_id`` is the smallest id in the component, and that document is marked ``kept``.
    Every edge is verified on the full sets of 64-bit shingle hashes.

    Texts with no words never match. Neither do rows with a null id, which are kept and have a null
    component. Rows that share an id count as one document, which can match on any of its texts.
    """
    texts = select_keyed_texts(docs)
    with Workspace() as work:
        sketches = work.store(
            texts.mapInArrow(
                partial(_compute_sketches, similarity.shingle_words), _SKETCH_SCHEMA
            )
        )
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        representative = F.min(struct(*ROW_KEY, "n_shingles", "sketch")).alias("first")
        sets = sketches.filter(is_eligible).groupBy("fingerprint").agg(representative)
        sets = work.store(sets.select("fingerprint", "first.*"))
        clusters = _with_component(
            sets, _similarity_join(sets, texts, similarity, work)
        )
        clusters = clusters.select("fingerprint", "component")
        doc_components = work.store(
            join_on(sketches.filter(is_eligible), clusters, ["fingerprint"]).select(
                "doc_id", "component"
            )
        )
        component = coalesce("component", "doc_id")
        return materialize(
            join_on(
                sketches,
                _merge_components_by_document(doc_components, work),
                ["doc_id"],
                "left",
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, with all their columns.

    Rows with the same text and id (including a null id) are deduplicated to a single row.
    """
    row_counts = (
        cluster_near_duplicates(docs, similarity)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = materialize(row_counts.filter("NOT kept OR count > 1"))
    unique_docs = drop_rejected(docs, duplicates)
    repeated_keys = duplicates.filter("kept")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(select_one_per_key(docs, repeated_keys))
    )


def _compute_sketches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        sets = ShingleSets.of(Texts.of(block["text"]), width)
        yield pa.record_batch(
            {
                **{name: block[name] for name in ["doc_id", *ROW_KEY]},
                "n_shingles": np.diff(sets.bounds),
                "fingerprint": [row.tobytes() for row in sets.fingerprints()],
                "sketch": [row.tobytes() for row in sets.sketches()],
            }
        )


def _with_component(df: DataFrame, component_map: DataFrame) -> DataFrame:
    labelled = df.join(component_map, "id", "left")
    return labelled.withColumn("component", coalesce("smallest", "id")).drop("smallest")


def _merge_components_by_document(
    doc_components: DataFrame, work: Workspace
) -> DataFrame:
    """Return one ``component`` per document id, merging components whose texts share an id."""
    component_bounds = doc_components.groupBy("doc_id").agg(
        F.min("component").alias("id"), F.max("component").alias("highest")
    )
    multi_component_docs = component_bounds.filter("id < highest")
    if multi_component_docs.isEmpty():
        return component_bounds.selectExpr("doc_id", "id AS component")
    edges = doc_components.join(multi_component_docs, "doc_id").selectExpr(
        "component AS high", "id AS low"
    )
    return _with_component(component_bounds, components(work.store(edges))).select(
        "doc_id", "component"
    )


def _similarity_join(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Map each representative ``id`` to its component's ``smallest`` id, omitting self-mappings."""
    nodes = work.store(_with_pivot(work.store(_build_initial_nodes(sets, similarity))))
    groups = work.store(nodes.select("pivot", "id", "weight").distinct())
    candidate_keys = work.store(sets.select(*ROW_KEY).join(groups, "id", "left_semi"))
    texts = texts.join(broadcast_if_small(candidate_keys), ROW_KEY, "left_semi")
    texts = work.store(texts.dropDuplicates(ROW_KEY).select("id", "text"))

    num_blocks = _count_blocks(F.sum("weight") * _PIVOT_BLOCK_SPLIT, similarity).alias(
        "blocks"
    )
    block_counts = work.store(
        groups.groupBy("pivot").agg(num_blocks).filter("blocks > 1")
    )
    edges = work.store(
        _compare_tiles(_build_pivot_tiles(groups, block_counts), texts, similarity)
    )
    component_map = components(edges)
    if block_counts.isEmpty():
        return component_map

    large_groups = work.store(
        _with_component(groups.join(block_counts, "pivot", "left_semi"), component_map)
    )
    needs_split = _count_blocks(col("outside"), similarity) > _TILED_BLOCKS
    groups_to_split = work.store(
        _find_main_components(large_groups, "pivot").filter(needs_split)
    )
    leaves = large_groups.join(groups_to_split, "pivot", "left_anti")
    if not groups_to_split.isEmpty():
        nodes = _with_component(
            nodes.join(groups_to_split, "pivot", "left_semi").drop("pivot"),
            component_map,
        )
        deeper_leaves = _leaves(work.store(nodes), sets, similarity, work)
        leaves = work.store(leaves.unionByName(deeper_leaves).distinct())
    new_edges = work.store(
        _compare_tiles(_build_unconnected_tiles(leaves, similarity), texts, similarity)
    )
    return (
        component_map
        if new_edges.isEmpty()
        else components(edges.unionByName(new_edges))
    )


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(Texts.of(batch["sketch"]).data, np.uint16).reshape(
        -1, SKETCH_SIZE
    )


def _build_initial_nodes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Descend the first tree levels and return the members of each multi-set node, by ``key``."""
    threshold = similarity.threshold
    num_trees = trees_for_recall(
        threshold, similarity.recall, _FIRST_LEVELS + sum(_FURTHER_LEVELS)
    )

    def assign_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for offset in range(0, len(batch), _SKETCHES_PER_BATCH):
                chunk = batch.slice(offset, _SKETCHES_PER_BATCH)
                rows, roots = np.divmod(np.arange(len(chunk) * num_trees), num_trees)
                rows, nodes = descend_trees(
                    _unpack_sketches(chunk),
                    rows,
                    mix64(roots),
                    threshold,
                    _FIRST_LEVELS,
                )
                ids, sizes = columns(chunk, "id", "n_shingles")
                yield make_records(
                    _MEMBER_DTYPE,
                    key=nodes,
                    id=ids[rows],
                    weight=sizes[rows] + _ROW_WEIGHT,
                )

    estimated_records = round(sets.count() * num_trees / threshold**_FIRST_LEVELS)
    return find_duplicate_key_records(
        sets.select("id", "n_shingles", "sketch"),
        assign_nodes,
        _MEMBER_DTYPE,
        estimated_records,
    )


def _with_pivot(nodes: DataFrame) -> DataFrame:
    return join_on(nodes, nodes.groupBy("key").agg(F.min("id").alias("pivot")), ["key"])


def _count_blocks(weight: Column, similarity: SimilarityConfig) -> Column:
    return ceil(weight / similarity.block_weight)


def _build_pivot_tiles(groups: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build one comparison tile per block of a group, containing its members and the pivot."""
    tile_ids_expr = "IF(id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(id, pivot), blocks)))"
    sized_groups = groups.join(block_counts, "pivot", "left").fillna(1, ["blocks"])
    return sized_groups.selectExpr(
        "id",
        "pivot",
        f"explode({tile_ids_expr}) AS tile",
        "true AS is_left",
        "true AS is_right",
    )


def _find_main_components(members: DataFrame, key: str) -> DataFrame:
    """Find each disconnected group's heaviest component and the weight inside and outside it."""
    component_weights = members.groupBy(key, "component").agg(
        F.sum("weight").alias("weight")
    )
    return (
        component_weights.groupBy(key)
        .agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            F.max("weight").alias("inside"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
        .filter("outside > 0")
    )


def _leaves(
    nodes: DataFrame, sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Split large nodes until few members remain outside each node's main component.

    Returns the members of the resulting leaves, keyed by pivot.
    """
    fields = ["key", "id", "weight", "component"]

    def split_nodes(
        levels: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(len(batch))
            keys = batch["key"].to_numpy()
            rows, keys = descend_trees(
                _unpack_sketches(batch), rows, keys, similarity.threshold, levels
            )
            yield batch.select(fields).take(rows).set_column(0, "key", pa.array(keys))

    leaves, schema = [], nodes.select(*fields).schema
    for levels in [*_FURTHER_LEVELS, 0]:
        disconnected = work.store(_find_main_components(nodes, "key"))
        needs_split = (col("outside") > similarity.block_weight) & lit(levels > 0)
        leaves.append(nodes.join(disconnected.filter(~needs_split), "key", "left_semi"))
        if disconnected.filter(needs_split).isEmpty():
            break
        nodes_to_split = nodes.join(
            disconnected.filter(needs_split), "key", "left_semi"
        )
        nodes_to_split = nodes_to_split.join(sets.select("id", "sketch"), "id")
        nodes = work.store(
            nodes_to_split.mapInArrow(partial(split_nodes, levels), schema)
        )
    return _with_pivot(reduce(DataFrame.unionByName, leaves)).drop("key")


def _build_unconnected_tiles(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build comparison tiles for the members outside each group's main component.

    Each block of those members is paired with every block in its group, including itself.
    """
    block_counts = _find_main_components(groups, "pivot").select(
        "pivot",
        "main",
        _count_blocks(col("outside"), similarity).alias("outer_blocks"),
        _count_blocks(col("inside"), similarity).alias("inner_blocks"),
    )
    block_expr = """IF(component != main, pmod(xxhash64(id), outer_blocks),
                  outer_blocks + pmod(xxhash64(id), inner_blocks))"""
    other_blocks_expr = (
        "sequence(0L, outer_blocks - 1 + IF(component != main, inner_blocks, 0))"
    )
    return (
        join_on(groups, block_counts, ["pivot"])
        .selectExpr(
            "id",
            "pivot",
            f"{block_expr} AS block",
            f"explode({other_blocks_expr}) AS other",
        )
        .selectExpr(
            "id",
            "pivot",
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
            "block <= other AS is_left",
            "block >= other AS is_right",
        )
    )


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each tile exhaustively and return spanning edges for the verified matches."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, is_left, is_right = columns(tile, "id", "is_left", "is_right")
        sets = ShingleSets.of(Texts.of(tile["text"]), similarity.shingle_words)
        left, right = sets.similar_pairs(is_left, is_right, threshold)
        return build_star_edges(ids[left], ids[right])

    return (
        tiles.join(texts, "id")
        .groupBy("pivot", "tile")
        .applyInArrow(compare_tile, EDGE_SCHEMA)
    )
