"""Latent semantic analysis using a distributed randomized SVD of TF-IDF passage vectors.

The passage matrix ``A`` is never materialized. Each task multiplies its passages by a tall-skinny
matrix, and Spark sums the partial products ``A.T @ A @ basis``. Only fixed-size matrices, with one
row per hashed feature, are collected or broadcast. See Halko, Martinsson and Tropp, "Finding
structure with randomness" (2011). Texts are tokenized once; each pass reads the stored features.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from shelftally.llm.common.arrays import columns
from shelftally.llm.common.parcels import get_task_count
from shelftally.llm.common.text import Texts, iter_text_blocks
from shelftally.llm.common.workspace import Workspace
from shelftally.llm.decontamination.passages import (
    PAD_FEATURE,
    NUM_FEATURES,
    Passages,
    hash_normalized_words,
)

BLOCK_BYTES = 2**17
_OVERSAMPLING = 8
_NUM_SLICES = 32
_EPSILON = 1e-9
_PASSAGES_PER_TASK = 8192
_TASKS_PER_CORE = 2
_HASHED_SCHEMA = "halves binary, is_item boolean, counts array<bigint>"


class LatentSpace(NamedTuple):
    """Per-feature ``idf`` weights and the IDF-weighted right singular vectors (``axes``)."""

    idf: np.ndarray
    axes: np.ndarray


def fit_latent_space(
    texts: DataFrame, item_passages: float, rank: int, iterations: int
) -> LatentSpace:
    """Compute the top ``rank`` right singular vectors of the passage matrix of ``texts``.

    ``item_passages`` estimates the number of passages flagged ``is_item``. These are excluded from
    the IDF and weighted so that their total weight is at least that of all other passages.
    """
    basis = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, rank + _OVERSAMPLING), np.float32
    )
    with Workspace() as workspace:
        hashed_df = workspace.store(texts.mapInArrow(_hash_and_count, _HASHED_SCHEMA))
        idf, num_passages = _compute_idf(hashed_df)
        weight = when(col("is_item"), max(num_passages / item_passages, 1.0)).otherwise(
            1.0
        )
        # Each task emits a full matrix regardless of input size, so cap the tasks per core.
        num_tasks = min(
            get_task_count(num_passages + int(item_passages), _PASSAGES_PER_TASK),
            _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism,
        )
        hashed_df = hashed_df.select("halves", weight.alias("weight")).coalesce(
            num_tasks
        )
        for _ in range(iterations):
            basis = _orthonormalize(_gram_product(hashed_df, idf, basis))
        _, rotation = np.linalg.eigh(_projected_gram(hashed_df, idf, basis))
    return LatentSpace(
        idf, idf[:, None] * (basis @ np.fliplr(rotation)[:, :rank].copy())
    )


def _hash_and_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``halves``, then an empty-text row with per-feature passage ``counts``."""
    counts = np.zeros(NUM_FEATURES, np.int64)
    num_passages = 0
    counts_type = pa.list_(pa.int64())
    for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
        passages = Passages.of(*hash_normalized_words(block["text"]))
        is_item = block["is_item"]
        features = passages.features()[
            ~is_item.to_numpy(zero_copy_only=False)[passages.rows]
        ]
        features[:, 1:][features[:, 1:] == features[:, :-1]] = PAD_FEATURE
        counts += np.bincount(features.ravel(), minlength=NUM_FEATURES)
        num_passages += len(features)
        halves = passages.packed(len(block))
        null_counts = pa.nulls(len(block), counts_type)
        yield pa.record_batch(
            {"halves": halves, "is_item": is_item, "counts": null_counts}
        )
    counts[PAD_FEATURE] = num_passages
    yield pa.record_batch(
        {"halves": [b""], "is_item": [False], "counts": pa.array([counts])}
    )


def _compute_idf(hashed_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's IDF and the number of passages it was computed over."""
    counts_df = hashed_df.select(posexplode("counts").alias("feature", "count")).filter(
        "count > 0"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    features, sums = columns(totals, "feature", "count")
    counts = np.zeros(NUM_FEATURES)
    counts[features] = sums
    idf = np.log1p((1 + counts[PAD_FEATURE]) / (1 + counts)).astype(np.float32)
    idf[PAD_FEATURE] = 0
    return idf, int(counts[PAD_FEATURE])


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns via their small Gram matrix, avoiding the copies QR would make."""
    chunks = (chunk.astype(float) for chunk in np.split(matrix, _NUM_SLICES))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    norms = np.sqrt(
        np.where(eigenvalues > _EPSILON * eigenvalues[-1], eigenvalues, np.inf)
    )
    return matrix @ (eigenvectors / norms).astype(np.float32)


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``."""

    def accumulate(
        product: np.ndarray, passages: Passages, sums: np.ndarray, scales: np.ndarray
    ) -> None:
        sums *= np.square(scales)
        passages.add_to_features(product, sums)

    return idf[:, None] * _aggregate_blocks(texts, idf, basis, accumulate, basis.shape)


def _projected_gram(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``(A @ basis).T @ (A @ basis)``."""

    def accumulate(
        product: np.ndarray, _: Passages, sums: np.ndarray, scales: np.ndarray
    ) -> None:
        sums *= scales
        product += sums.T @ sums

    return _aggregate_blocks(
        texts, idf, basis, accumulate, (basis.shape[1], basis.shape[1])
    )


def _aggregate_blocks(
    texts: DataFrame,
    idf: np.ndarray,
    basis: np.ndarray,
    accumulate: Callable,
    shape: tuple[int, int],
) -> np.ndarray:
    """Aggregate all passage blocks into one matrix of the given ``shape``.

    ``accumulate`` receives the matrix to update in place, the block's passages, and the block's
    rows of ``A @ basis`` as unscaled sums and scale factors.
    """
    basis_broadcast = texts.sparkSession.sparkContext.broadcast(idf[:, None] * basis)

    def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape, np.float32)
        for block in iter_text_blocks(batches, BLOCK_BYTES, "halves"):
            passages = Passages.unpacked(block["halves"])
            scales = np.sqrt(block["weight"].to_numpy())[
                passages.rows
            ] / passages.norms(idf)
            accumulate(
                product,
                passages,
                passages.sums(basis_broadcast.value),
                scales.astype(np.float32)[:, None],
            )
        for slice_id, values in enumerate(np.array_split(product.ravel(), _NUM_SLICES)):
            yield pa.record_batch({"slab": [slice_id], "values": [values.tobytes()]})

    def sum_partials(partials: pa.Table) -> pa.Table:
        values = np.frombuffer(Texts.of(partials["values"]).data, np.float32).reshape(
            len(partials), -1
        )
        summed = values.sum(axis=0, dtype=float).astype(np.float32)
        return pa.table({"slab": partials["slab"][:1], "values": [summed.tobytes()]})

    schema = "slab bigint, values binary"
    slices_df = (
        texts.mapInArrow(compute_partials, schema)
        .groupBy("slab")
        .applyInArrow(sum_partials, schema)
    )
    values = Texts.of(slices_df.toArrow().sort_by("slab")["values"]).data
    basis_broadcast.destroy()
    return np.frombuffer(values, np.float32).reshape(shape)
