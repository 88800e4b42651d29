"""Exact substring deduplication with suffix arrays.

A *window* is a ``width``-byte substring of one document. Comparing all pairs of shards would be
quadratic, so the corpus is partitioned by content to colocate equal windows:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings. Equal windows have
   equal anchors, so text with a unique anchor cannot be a duplicate and needs no suffix array.
2. The remaining text is split into *chunks*, runs of windows with the same anchor. Chunks are sorted
   by anchor and position and grouped into evenly sized shards. A frequent anchor can span shards.
3. In each shard's suffix array, equal windows are adjacent and have a common prefix of ``width``
   bytes. All but the first occurrence are duplicates.
4. Only a shard's first and last anchors can also occur in other shards. Their distinct windows are
   emitted in suffix order, and these sorted runs are merged by binary search.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelftally.llm.common.arrays import (
    GOLDEN_GAMMA,
    columns,
    sliding_uint64,
    parent_indices,
    local_indices,
    make_records,
    run_bounds,
    sliding_min,
)
from shelftally.llm.common.documents import (
    ROW_KEY,
    select_keyed_texts,
    skip_consecutive_duplicates,
    total,
)
from shelftally.llm.common.parcels import find_duplicate_key_records, get_task_count
from shelftally.llm.common.spans import remove_spans, merge_spans
from shelftally.llm.common.text import Texts, iter_text_blocks, window_starts
from shelftally.llm.common.workspace import Workspace, materialize
from shelftally.llm.dedup.suffix_array import (
    MAX_BYTES,
    build_lcp_array,
    build_suffix_array,
)

_ANCHOR_BYTES = 24
_WINDOWS_PER_CHUNK = 1024
_BLOCK_BYTES = 2**16
_MERGE_BYTES = 16 * 2**20
_POSITION_DTYPE = np.dtype([("id", "<i8"), ("text_hash", "<i8"), ("start", "<i4")])
_RUN_DTYPE = np.dtype(
    [("key", "<i8"), *_POSITION_DTYPE.descr, ("windows", "<i4"), ("recurs", "?")]
)
_CHUNK_SCHEMA = "key bigint, id bigint, text_hash bigint, start int, text binary"
_DUPLICATE_RANGE_SCHEMA = "id bigint, text_hash bigint, start int, end int"
# Rows with a non-null ``window`` are not yet known duplicates and go to the cross-shard merge.
_SHARD_RESULT_SCHEMA = (
    f"{_DUPLICATE_RANGE_SCHEMA}, shard bigint, rank int, window binary"
)


def remove_repeated_substrings(
    docs: DataFrame, width: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of ``width`` UTF-8 bytes that also occurs earlier.

    For each input row, returns ``doc_id``, the removed ``spans`` (``start`` and exclusive ``end``),
    ``n_bytes`` and the binary ``kept``. A span can split a character; use ``make_valid_utf8`` to
    repair it. Matches never cross document boundaries, may overlap, and refer to the original input.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Null ids sort last,
    different texts with the same id are ordered by hash, and identical rows count as one document
    and get the same result. Nothing is removed from null, empty or short texts.
    """
    if width < 8 or shard_bytes + _WINDOWS_PER_CHUNK + width > MAX_BYTES:
        raise ValueError(
            f"width must be at least 8, and a shard well below {MAX_BYTES} bytes"
        )
    texts = select_keyed_texts(docs)
    with Workspace() as workspace:
        chunks = _extract_candidate_chunks(
            texts.select(*ROW_KEY, "text"), width, workspace
        )
        sort_cols = ["key", *_POSITION_DTYPE.names]
        sorted_chunks = chunks.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        search_fn = partial(_search_shards, width, shard_bytes)
        shard_results = workspace.store(
            sorted_chunks.mapInArrow(search_fn, _SHARD_RESULT_SCHEMA)
        )
        workspace.discard(chunks)
        intra_shard_ranges = shard_results.filter("window IS NULL").select(
            *_POSITION_DTYPE.names, "end"
        )
        cross_shard_ranges = _merge_shards(
            shard_results.filter("window IS NOT NULL"), width
        )
        spans = materialize(
            merge_spans(intra_shard_ranges.unionByName(cross_shard_ranges))
        )
    return remove_spans(texts, spans)


def _get_anchor_size(width: int) -> int:
    return min(_ANCHOR_BYTES, max(8, width // 32 * 8))


def _iter_anchor_runs(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield runs of consecutive windows that have the same anchor."""
    for block in iter_text_blocks(skip_consecutive_duplicates(batches), _BLOCK_BYTES):
        texts = Texts.of(block["text"])
        base_hashes = sliding_uint64(texts.data) * GOLDEN_GAMMA
        base_hashes ^= base_hashes >> np.uint64(32)
        hashes = base_hashes * GOLDEN_GAMMA
        for shift in range(8, _get_anchor_size(width), 8):
            hashes = (hashes[:-8] + base_hashes[shift:]) * GOLDEN_GAMMA
        starts, bounds = window_starts(texts.bounds, width)
        anchors = sliding_min(hashes, width - _get_anchor_size(width) + 1)[starts]
        row_indices = parent_indices(np.diff(bounds))
        anchor_bounds = run_bounds(anchors, row_indices)
        # Split long runs, since periodic text can keep the same anchor indefinitely.
        chunk_counts = -(-np.diff(anchor_bounds) // _WINDOWS_PER_CHUNK)
        chunk_starts = (
            np.repeat(anchor_bounds[:-1], chunk_counts)
            + local_indices(chunk_counts) * _WINDOWS_PER_CHUNK
        )
        # If a run continues after its anchor substring leaves the window, that substring occurs
        # twice and the run may contain duplicates of its own windows.
        anchor_recurs = hashes[starts] == anchors
        anchor_recurs[anchor_bounds[1:] - 1] = False
        ids, text_hashes = columns(block, *ROW_KEY)
        yield make_records(
            _RUN_DTYPE,
            key=anchors[chunk_starts].view(np.int64),
            id=ids[row_indices[chunk_starts]],
            text_hash=text_hashes[row_indices[chunk_starts]],
            start=starts[chunk_starts] - texts.bounds[row_indices[chunk_starts]],
            windows=np.diff(chunk_starts, append=len(starts)),
            recurs=np.logical_or.reduceat(anchor_recurs, chunk_starts),
        )


def _extract_candidate_chunks(
    texts: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Extract the text of every run whose anchor occurs more than once."""

    def extract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(
            skip_consecutive_duplicates(batches), 16 * _BLOCK_BYTES
        ):
            block_texts, row_indices = Texts.of(block["text"]), parent_indices(
                block["runs"].value_lengths().to_numpy()
            )
            keys, starts, window_counts = block["runs"].flatten().flatten()
            byte_starts = block_texts.bounds[row_indices] + starts.to_numpy()
            byte_ends = byte_starts + window_counts.to_numpy() + width - 1
            chunk_texts = [
                block_texts.data[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ]
            row_keys = {name: block[name].take(row_indices) for name in ROW_KEY}
            yield pa.record_batch(
                {"key": keys, **row_keys, "start": starts, "text": chunk_texts}
            )

    estimated_runs = (
        2 * total(texts, octet_length("text")) // (width - _get_anchor_size(width) + 2)
    )
    runs = workspace.store(
        find_duplicate_key_records(
            texts, partial(_iter_anchor_runs, width), _RUN_DTYPE, estimated_runs
        )
    )
    runs_agg = sort_array(collect_set(struct("key", "start", "windows"))).alias("runs")
    texts_with_runs = texts.join(runs.groupBy(*ROW_KEY).agg(runs_agg), ROW_KEY)
    chunks = workspace.store(texts_with_runs.mapInArrow(extract_chunks, _CHUNK_SCHEMA))
    workspace.discard(runs)
    return chunks


def _extract_positions(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return make_records(
        _POSITION_DTYPE,
        **dict(zip(_POSITION_DTYPE.names, columns(rows, *_POSITION_DTYPE.names))),
    )


def _to_byte_ranges(
    positions: np.ndarray, offsets: np.ndarray | int, sizes: np.ndarray | int
) -> dict:
    """Build the columns for byte ranges starting at ``offsets`` relative to ``positions``."""
    starts = (positions["start"] + offsets).astype(np.int32)
    keys = {name: np.ascontiguousarray(positions[name]) for name in ROW_KEY}
    return {**keys, "start": starts, "end": (starts + sizes).astype(np.int32)}


def _build_shard_result(
    ranges: dict, shard_id: int, windows: list[bytes] | None = None
) -> pa.RecordBatch:
    num_rows = len(ranges["start"])
    return pa.record_batch(
        {
            **ranges,
            "shard": np.full(num_rows, shard_id),
            "rank": (
                np.arange(num_rows, dtype=np.int32)
                if windows
                else pa.nulls(num_rows, pa.int32())
            ),
            "window": windows or pa.nulls(num_rows, pa.binary()),
        }
    )


def _find_first_occurrences(shard: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct window's first offset, in suffix order, and a mask of duplicate starts."""
    suffix_array = build_suffix_array(shard.data)
    group_ids = np.cumsum(
        build_lcp_array(shard.data, suffix_array, width) < width, dtype=np.int32
    )
    is_duplicate = np.zeros(len(shard.data), bool)
    is_duplicate[window_starts(shard.bounds, width)[0]] = True
    window_ranks = np.flatnonzero(is_duplicate[suffix_array])
    first_offsets = np.minimum.reduceat(
        suffix_array[window_ranks], run_bounds(group_ids[window_ranks])[:-1]
    )
    is_duplicate[first_offsets] = False
    return first_offsets, is_duplicate


def _search_shards(
    width: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates within each shard and the sorted windows that may occur in other shards.

    Chunks with the same anchor are sorted by position, so a window's first occurrence in the shard
    is also its earliest. Identical chunks are stored only once per shard.
    """
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, block in enumerate(
        iter_text_blocks(batches, shard_bytes), first_shard_id
    ):
        encoded = block["text"].dictionary_encode()
        shard, row_to_chunk = Texts.of(encoded.dictionary), encoded.indices.to_numpy()
        first_rows = run_bounds(np.maximum.accumulate(row_to_chunk))[:-1]
        row_positions = _extract_positions(block)
        sizes = np.diff(shard.bounds)
        positions = row_positions[first_rows]
        anchors = block["key"].to_numpy()[first_rows]
        is_copy = row_positions != positions[row_to_chunk]
        yield _build_shard_result(
            _to_byte_ranges(row_positions[is_copy], 0, sizes[row_to_chunk[is_copy]]),
            shard_id,
        )

        first_offsets, is_duplicate = _find_first_occurrences(shard, width)
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        byte_to_chunk = parent_indices(sizes)
        chunk_ids = byte_to_chunk[starts]
        offsets = starts - shard.bounds[chunk_ids]
        yield _build_shard_result(
            _to_byte_ranges(positions[chunk_ids], offsets, ends - starts + width - 1),
            shard_id,
        )

        starts = first_offsets[
            np.isin(anchors, anchors[[0, -1]])[byte_to_chunk[first_offsets]]
        ]
        chunk_ids = byte_to_chunk[starts]
        windows = [shard.data[start : start + width] for start in starts.tolist()]
        offsets = starts - shard.bounds[chunk_ids]
        yield _build_shard_result(
            _to_byte_ranges(positions[chunk_ids], offsets, width), shard_id, windows
        )


def _merge_shards(windows: DataFrame, width: int) -> DataFrame:
    """Find windows that also occur in an earlier shard by merging the sorted runs per hash bucket."""

    def merge_sorted_runs(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("rank", "ascending")])
        window_bytes = np.frombuffer(Texts.of(table["window"]).data, f"S{width}")
        positions = _extract_positions(table)
        is_duplicate = np.zeros(len(table), bool)
        runs = [
            np.arange(*bounds)
            for bounds in pairwise(run_bounds(table["shard"].to_numpy()))
        ]
        while len(runs) > 1:
            merged = []
            for earlier, later in zip(runs[::2], runs[1::2]):
                insertion_points = np.searchsorted(
                    window_bytes[earlier], window_bytes[later]
                )
                nearest = earlier.take(insertion_points, mode="clip")
                is_match = window_bytes[nearest] == window_bytes[later]
                is_duplicate[later] = is_match & (
                    positions[nearest] != positions[later]
                )
                merged.append(
                    np.insert(earlier, insertion_points[~is_match], later[~is_match])
                )
            runs = merged + runs[2 * len(merged) :]
        return pa.table(_to_byte_ranges(positions[is_duplicate], 0, width))

    num_buckets = get_task_count(windows.count() * width, _MERGE_BYTES)
    bucketed = windows.withColumn("slice", pmod(xxhash64("window"), lit(num_buckets)))
    return bucketed.groupBy("slice").applyInArrow(
        merge_sorted_runs, _DUPLICATE_RANGE_SCHEMA
    )
