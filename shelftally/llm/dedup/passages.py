"""Cross-document near-duplicate passage detection using compact windows.

Texts are tokenized into word shingles. For each of several hash functions, compact windows group
all passages by their min-hash, or *signature*. Then:

1. Drop windows with a unique signature. Join each remaining window to the first window with the
   same signature, so a passage shared by many documents costs one row per document.
2. Use an interval join to find passages for which enough hash functions agree on the same position
   in the same earlier document.
3. Verify only those candidates against their words.
4. Match passages whose signatures all recur, but which have no verified match, by a hash of all
   their words. They may still duplicate a text that is the first occurrence for too few of those
   signatures.
5. When a signature has more than two windows, the first can mask the true match. Flag passages with
   such a hot key as ``crowded`` and search for them in all earlier flagged passages.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from shelftally.llm.common.arrays import (
    run_start_mask,
    columns,
    mix64,
    parent_indices,
    make_records,
    run_bounds,
    sums,
)
from shelftally.llm.common.documents import (
    ROW_KEY,
    broadcast_if_small,
    select_keyed_texts,
    skip_consecutive_duplicates,
    total,
)
from shelftally.llm.common.parcels import (
    RECORDS_PER_TASK,
    find_duplicate_key_records,
    get_task_count,
)
from shelftally.llm.common.spans import remove_spans, merge_spans
from shelftally.llm.common.text import (
    Spans,
    Texts,
    shingle_hashes,
    iter_text_blocks,
    window_starts,
)
from shelftally.llm.common.workspace import Workspace, materialize
from shelftally.llm.dedup.compact_windows import (
    align_tokens,
    compact_windows,
    find_covered_ranges,
    similar_passage_mask,
)
from shelftally.llm.dedup.witnesses import find_remaining_duplicates
from shelftally.operators.joins import join_on

_BLOCK_BYTES = 2**18
_BYTES_PER_WORD = 5
# Round matched ranges outwards to a multiple of this many words, so that duplicates of a passage
# request the same excerpt.
_RANGE_STEP = 16
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("id", "<i8"),
        ("text_hash", "<i8"),
        ("centre", "<i4"),
        ("lead", "<i4"),
        ("passages", "<i4"),
        ("centres", "<i4"),
        ("recurs", "?"),
    ]
)
_RANGE_KEY = [*ROW_KEY, "first", "last"]
_OTHER_RANGE_KEY = [f"other_{name}" for name in _RANGE_KEY]
_CANDIDATE_SCHEMA = (
    "id bigint, text_hash bigint, first bigint, last bigint, crowded boolean, "
    "other_id bigint, other_text_hash bigint, other_first bigint, other_last bigint, shift bigint"
)
_EXCERPT_SCHEMA = (
    "id bigint, text_hash bigint, first bigint, last bigint, offset bigint, text binary"
)
# Either a byte range duplicated from ``other_id``, or an unconfirmed passage and its hash ``key``.
_VERIFICATION_SCHEMA = (
    "id bigint, text_hash bigint, start bigint, end bigint, other_id bigint, key bigint"
)


@dataclass(frozen=True)
class PassageRules:
    """Match criteria and search settings for duplicate passage detection.

    A passage is ``words`` words long. It is a duplicate if its shingle multiset has a Jaccard
    similarity of at least ``threshold`` with a passage in an earlier document. It becomes a
    candidate for verification when ``votes`` of ``hashes`` min-hashes agree; the defaults select
    99% of passages at the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words < self.words and 0 < self.votes <= self.hashes):
            raise ValueError("Need 0 < shingle_words < words and 0 < votes <= hashes")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def tokens(self) -> int:
        """Number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """Minimum number of shingles shared by two similar passages."""
        return math.ceil(2 * self.tokens * self.threshold / (1 + self.threshold) - 1e-9)

    @property
    def drift(self) -> int:
        """Maximum offset that insertions can introduce between two similar passages."""
        return int(self.tokens * (1 / self.threshold - 1))


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages that have a near-duplicate in a document with a smaller ``doc_id``.

    For each row, returns ``doc_id``, the removed byte ``spans`` (``start`` and exclusive ``end``),
    their source ids in ``copied_from``, ``n_bytes`` and the remaining ``text``. Spans begin and end
    with shared words. Matching ignores ASCII case and whitespace.

    First occurrences and duplicates within a document are kept. Rows that share an id count as one
    document, and null ids sort last. Nothing is removed from null, empty or short texts.
    """
    texts = select_keyed_texts(docs)
    keyed_texts = texts.select(*ROW_KEY, "text")
    with Workspace() as work:
        candidates = _find_candidates(keyed_texts, rules, work)
        results = work.store(
            _verify_candidates(
                candidates.filter("crowded IS NULL"), keyed_texts, rules, work
            )
        )
        unconfirmed = results.filter("other_id IS NULL").drop("other_id")
        id_bounds = unconfirmed.groupBy("key").agg(
            F.min("id").alias("other_id"), F.max("id").alias("latest")
        )
        exact_matches = join_on(
            unconfirmed, id_bounds.filter("other_id < latest").drop("latest"), ["key"]
        )
        duplicates = work.store(
            results.unionByName(exact_matches).filter("other_id < id")
        )
        fetch_excerpts = partial(_fetch_excerpts, keyed_texts, work)
        hot_key_excerpts = work.store(
            _deduplicate_excerpts(fetch_excerpts(candidates.filter("crowded")))
        )
        remaining = find_remaining_duplicates(
            hot_key_excerpts,
            work.store(merge_spans(duplicates)),
            fetch_excerpts,
            rules,
            work,
        )
        duplicates = duplicates.drop("key").unionByName(work.store(remaining))
        source_ids = sort_array(collect_set("other_id")).alias("copied_from")
        duplicate_spans = materialize(
            merge_spans(duplicates).join(
                duplicates.groupBy(*ROW_KEY).agg(source_ids), ROW_KEY
            )
        )
    return remove_spans(texts, duplicate_spans).select(
        "doc_id",
        "spans",
        coalesce("copied_from", array()).alias("copied_from"),
        "n_bytes",
        col("kept").cast("string").alias("text"),
    )


class _Words(NamedTuple):
    spans: Spans
    hashes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Words":
        texts = Texts.of(column).lower()
        spans = texts.runs()
        return cls(spans, texts.hashes(spans))

    def passages(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every passage."""
        starts, bounds = window_starts(self.spans.bounds, width)
        return (
            parent_indices(np.diff(bounds)),
            starts,
            shingle_hashes(self.hashes, width)[starts],
        )


def _iter_compact_windows(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield compact window records for each hash function.

    ``passages`` counts a window's passages, the first of which starts ``lead`` tokens before its
    centre. Periodic text produces one window per period, so consecutive windows with the same
    signature are merged, keeping the first centre and recording their count in ``centres``.
    """
    multipliers = mix64(np.arange(rules.hashes)) | np.uint64(1)
    for block in iter_text_blocks(skip_consecutive_duplicates(batches), _BLOCK_BYTES):
        words, word_hashes = _Words.of(block["text"])
        tokens = shingle_hashes(word_hashes, rules.shingle_words)
        starts, _ = window_starts(words.bounds, rules.words)
        ids, text_hashes = columns(block, *ROW_KEY)
        for multiplier in multipliers:
            hashes = tokens * multiplier
            left, centre, right = compact_windows(hashes, starts, rules.tokens)
            first = np.maximum(left, centre - rules.tokens + 1)
            rows = np.searchsorted(words.bounds, centre, "right") - 1
            passage_counts = np.minimum(centre, right - rules.tokens + 1) - first + 1
            runs = run_bounds(hashes[centre], rows)
            centre = centre[runs[:-1]]
            first = first[runs[:-1]]
            rows = rows[runs[:-1]]
            yield make_records(
                _WINDOW_DTYPE,
                key=hashes[centre].view(np.int64),
                id=ids[rows],
                text_hash=text_hashes[rows],
                centre=centre - words.bounds[rows],
                lead=centre - first,
                passages=sums(passage_counts, runs),
                centres=np.diff(runs),
            )


def _find_candidates(
    texts: DataFrame, rules: PassageRules, work: Workspace
) -> DataFrame:
    """Find the word ranges to verify, with their matched ranges if any, plus the hot-key ranges."""
    estimated_words = total(texts, octet_length("text")) // _BYTES_PER_WORD
    estimated_windows = 2 * estimated_words * rules.hashes // (rules.tokens + 1)
    windows = work.store(
        find_duplicate_key_records(
            texts,
            partial(_iter_compact_windows, rules),
            _WINDOW_DTYPE,
            estimated_windows,
        )
    )
    first_windows = windows.groupBy("key").agg(
        F.min(struct(*ROW_KEY, "centre")).alias("other"),
        (F.sum("centres") > 2).alias("crowded"),
    )
    num_partitions = get_task_count(windows.count(), RECORDS_PER_TASK // 4)
    matches = join_on(windows, first_windows, ["key"]).selectExpr(
        *ROW_KEY,
        "other.id AS other_id",
        "other.text_hash AS other_text_hash",
        "other.centre - centre AS shift",
        "centre - lead AS start",
        "passages",
        "crowded",
        "other = struct(id, text_hash, centre) AND centres = 1 AS is_first",
        f"pmod(xxhash64(id, text_hash), {num_partitions}) AS slice",
    )
    joined = matches.groupBy("slice").applyInArrow(
        lambda partition: _join_intervals(partition, rules), _CANDIDATE_SCHEMA
    )
    candidates = work.store(joined)
    work.discard(windows)
    return candidates


def _join_intervals(matches: pa.Table, rules: PassageRules) -> pa.Table:
    """Build a partition's candidate ranges by counting min-hash votes for each passage match."""
    pair_cols = [*ROW_KEY, "other_id", "other_text_hash"]
    matches = matches.sort_by([(name, "ascending") for name in [*pair_cols, "shift"]])
    keys = dict(zip(pair_cols, columns(matches, *pair_cols)))
    shifts, starts, passage_counts, is_first = columns(
        matches, "shift", "start", "passages", "is_first"
    )
    ends = starts + passage_counts
    ones = np.ones(len(starts), np.int32)
    # An alignment is a run of matches with similar shifts between the same pair of documents.
    is_alignment_start = run_start_mask(*keys.values(), is_first) | (
        np.diff(shifts, prepend=0) > rules.drift
    )
    alignment_ids = np.cumsum(is_alignment_start) - 1
    selected_ids, first, end = find_covered_ranges(
        alignment_ids, starts, ends, ones, rules.votes
    )
    bounds = run_bounds(alignment_ids)
    first_rows = bounds[selected_ids]
    last_rows = bounds[selected_ids + 1] - 1
    has_earlier_match = keys["other_id"][first_rows] < keys["id"][first_rows]
    last = end + rules.words - 2
    other_first = np.maximum(first + shifts[first_rows] - rules.drift, 0)
    other_last = last + shifts[last_rows] + rules.drift
    paired = pa.table(
        {
            **{name: values[first_rows] for name, values in keys.items()},
            "first": first,
            "last": last,
            "other_first": other_first // _RANGE_STEP * _RANGE_STEP,
            "other_last": (other_last // _RANGE_STEP + 1) * _RANGE_STEP,
            "shift": shifts[(first_rows + last_rows) // 2].astype(np.int64),
        }
    ).filter(has_earlier_match)

    # Identify each document by its first row index. Exclude resolved passages by giving them a
    # negative weight that cancels all votes.
    doc_indices = np.maximum.accumulate(
        np.arange(len(ones)) * run_start_mask(*columns(matches, *ROW_KEY))
    )
    is_resolved = has_earlier_match | is_first[first_rows]
    rows, first, end = find_covered_ranges(
        np.concatenate([doc_indices, doc_indices[first_rows[is_resolved]]]),
        np.concatenate([starts, first[is_resolved]]),
        np.concatenate([ends, end[is_resolved]]),
        np.concatenate([ones, np.full(is_resolved.sum(), -len(ones))]),
        rules.hashes,
    )
    ranges = {"first": first, "last": end + rules.words - 2}
    unpaired = pa.table({**{name: keys[name][rows] for name in ROW_KEY}, **ranges})

    (is_hot_key,) = columns(matches, "crowded")
    rows, first, end = _find_hot_key_ranges(
        doc_indices, starts, ends, is_hot_key, rules
    )
    ranges = {"first": first, "last": end - 1, "crowded": np.ones(len(rows), bool)}
    hot_key_ranges = pa.table(
        {**{name: keys[name][rows] for name in ROW_KEY}, **ranges}
    )
    return pa.concat_tables(
        [paired, unpaired, hot_key_ranges], promote_options="default"
    )


def _find_hot_key_ranges(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_hot_key: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find word ranges of passages with at least ``rules.votes`` windows, including a hot key."""
    min_vote_ranges = find_covered_ranges(
        rows, starts, ends, np.ones(len(rows), np.int32), rules.votes
    )
    hot_key_ranges = find_covered_ranges(
        rows, starts, ends, is_hot_key.astype(np.int32), 1
    )
    rows, starts, ends = map(np.concatenate, zip(min_vote_ranges, hot_key_ranges))
    rows, starts, ends = find_covered_ranges(
        rows, starts, ends, np.ones(len(rows), np.int32), 2
    )
    return find_covered_ranges(
        rows, starts, ends + rules.words - 1, np.ones(len(rows), np.int32), 1
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Deduplicate identical excerpts, keeping those from the earliest document.

    The other occurrences are removed separately as exact duplicates.
    """
    keyed = excerpts.withColumn("key", xxhash64("text"))
    min_ids = keyed.groupBy("key").agg(F.min("id").alias("id"))
    return join_on(keyed, min_ids, ["key", "id"], "left_semi").drop("key")


def _fetch_excerpts(texts: DataFrame, work: Workspace, ranges: DataFrame) -> DataFrame:
    """Extract and materialize an excerpt per distinct word range in one pass over the texts."""
    ranges_agg = collect_set(struct("first", "last")).alias("ranges")
    ranges_by_doc = work.store(ranges.groupBy(*ROW_KEY).agg(ranges_agg))
    excerpts = texts.join(broadcast_if_small(ranges_by_doc), ROW_KEY).mapInArrow(
        _extract_excerpts, _EXCERPT_SCHEMA
    )
    return work.store(excerpts.dropDuplicates(_RANGE_KEY))


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the text from word ``first`` to word ``last`` for each of a document's ``ranges``."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts, rows = Texts.of(block["text"]), parent_indices(
            block["ranges"].value_lengths().to_numpy()
        )
        words = texts.runs()
        first, last = (
            field.to_numpy() for field in block["ranges"].flatten().flatten()
        )
        max_word_idx = words.bounds[rows + 1] - 1
        starts = words.starts[np.minimum(words.bounds[rows] + first, max_word_idx)]
        ends = words.ends[np.minimum(words.bounds[rows] + last, max_word_idx)]
        yield pa.record_batch(
            {
                **{name: block[name].take(rows) for name in ROW_KEY},
                "first": first,
                "last": last,
                "offset": starts - texts.bounds[rows],
                "text": [texts.data[start:end] for start, end in zip(starts, ends)],
            }
        )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageRules, work: Workspace
) -> DataFrame:
    """Fetch both sides of every candidate in one pass over the texts, and verify them."""
    other_ranges = candidates.filter("other_id IS NOT NULL").select(*_OTHER_RANGE_KEY)
    excerpts = _fetch_excerpts(
        texts, work, candidates.select(*_RANGE_KEY).union(other_ranges)
    )
    other_excerpts = excerpts.select(*_RANGE_KEY, "text").toDF(
        *_OTHER_RANGE_KEY, "other_text"
    )
    excerpt_pairs = candidates.join(other_excerpts, _OTHER_RANGE_KEY, "left").join(
        excerpts, _RANGE_KEY
    )
    return excerpt_pairs.mapInArrow(
        partial(_verify_batches, rules), _VERIFICATION_SCHEMA
    )


def _verify_batches(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 4 * _BLOCK_BYTES):
        words = _Words.of(block["text"])
        other_words = _Words.of(block["other_text"].fill_null(b""))
        alignment = _align_shingles(block, words, other_words, rules)
        rows, starts, keys = words.passages(rules.words)
        is_similar = similar_passage_mask(alignment, rules.tokens, rules.threshold)[
            starts
        ]

        similar_starts = starts[is_similar]
        ones = np.ones(is_similar.sum(), np.int32)
        span_rows, first, end = find_covered_ranges(
            rows[is_similar], similar_starts, similar_starts + rules.tokens, ones, 1
        )
        matched_positions = np.flatnonzero(alignment >= 0)
        first = matched_positions[np.searchsorted(matched_positions, first)]
        last = (
            matched_positions[np.searchsorted(matched_positions, end) - 1]
            + rules.shingle_words
            - 1
        )
        verified_spans = _to_byte_ranges(block, words.spans, span_rows, first, last)
        verified_spans |= {"other_id": block["other_id"].take(span_rows)}
        yield pa.record_batch(
            verified_spans | {"key": pa.nulls(len(first), pa.int64())}
        )

        last_covered = np.append(last, -1)[np.searchsorted(first, starts, "right") - 1]
        is_unconfirmed = ~is_similar | (last_covered < starts + rules.words - 1)
        rows = rows[is_unconfirmed]
        starts = starts[is_unconfirmed]
        keys = keys[is_unconfirmed]
        # In periodic text, alignment can miss a passage with an exact match in the other excerpt.
        other_rows, _, other_keys = other_words.passages(rules.words)
        is_exact_match = pc.is_in(
            keys + mix64(rows), pa.array(other_keys + mix64(other_rows))
        )
        remaining_spans = _to_byte_ranges(
            block, words.spans, rows, starts, starts + rules.words - 1
        )
        remaining_spans |= {
            "other_id": pc.if_else(is_exact_match, block["other_id"].take(rows), None)
        }
        yield pa.record_batch(remaining_spans | {"key": keys.view(np.int64)})


def _align_shingles(
    block: pa.RecordBatch, words: _Words, other_words: _Words, rules: PassageRules
) -> np.ndarray:
    """Return the position of each candidate shingle's match in the other excerpt, or -1."""
    shingles, other_shingles = (
        shingle_hashes(side.hashes, rules.shingle_words)
        for side in (words, other_words)
    )
    alignment = np.full(len(shingles), -1)
    tail_length = rules.shingle_words - 1
    for row, pair in enumerate(
        block.select(["first", "other_first", "shift"]).to_pylist()
    ):
        if pair["shift"] is not None:
            row_slice = slice(
                words.spans.bounds[row], words.spans.bounds[row + 1] - tail_length
            )
            other_slice = slice(
                other_words.spans.bounds[row],
                max(other_words.spans.bounds[row + 1] - tail_length, 0),
            )
            shift = pair["first"] + pair["shift"] - pair["other_first"]
            alignment[row_slice] = align_tokens(
                shingles[row_slice], other_shingles[other_slice], shift, rules.tokens
            )
    return alignment


def _to_byte_ranges(
    block: pa.RecordBatch,
    words: Spans,
    rows: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> dict:
    """Convert word ranges in a block of excerpts to byte ranges in their documents."""
    base_offsets = block["offset"].to_numpy()[rows] - words.starts[words.bounds[rows]]
    keys = {name: block[name].take(rows) for name in ROW_KEY}
    return {
        **keys,
        "start": base_offsets + words.starts[first],
        "end": base_offsets + words.ends[last],
    }
