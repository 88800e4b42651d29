"""Exhaustive near-duplicate passage search over excerpts that overlap with many documents.

A self-join of all documents containing a frequent phrase would be quadratic. Four optimizations
avoid that without missing any duplicates:

* Prefix filtering: a passage that must share ``n`` of its ``t`` shingles with a match shares at
  least one of any ``t - n + 1``. The rarest are its *probes*, and their occurrences in earlier
  documents are its *witnesses* (candidate matches).
* A passage is skipped if everything a match could remove from it is already removed.
* Periodic text repeats a shingle once per period. Nearby occurrences are shuffled as a single probe
  or witness, and all their alignments are checked after the join.
* Witnesses are checked in growing batches until one matches the passage or none remain.

A probe's passages and witnesses are joined in tiles, so frequent probes do not create huge rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    inline,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.common.arrays import (
    lengths_to_bounds,
    columns,
    mix64,
    parent_indices,
    make_records,
    run_bounds,
)
from shelftally.llm.common.documents import ROW_KEY, broadcast_if_small, total
from shelftally.llm.common.parcels import find_duplicate_key_records
from shelftally.llm.common.text import (
    Spans,
    Texts,
    shingle_hashes,
    iter_text_blocks,
    window_starts,
)
from shelftally.llm.common.workspace import Workspace
from shelftally.llm.dedup.compact_windows import (
    align_tokens,
    find_covered_ranges,
    similar_passage_mask,
)
from shelftally.operators.joins import join_on

if TYPE_CHECKING:
    from shelftally.llm.dedup.passages import PassageRules

_BLOCK_BYTES = 2**18
_TILE_SIDE, _GROWTH = 128, 16
_EXCERPT_KEY = [*ROW_KEY, "first"]
_SHINGLE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("id", "<i8"),
        ("text_hash", "<i8"),
        ("first", "<i8"),
        ("place", "<i4"),
        ("asks", "?"),
        ("is_witness", "?"),
        ("recurs", "?"),
    ]
)
_POSITIONS_TYPE = pa.list_(pa.int64())
_PROBE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "witness_count": pa.int64(),
        "places": _POSITIONS_TYPE,
        "starts": _POSITIONS_TYPE,
    }
)
# A request holds the text of nearby passages, the starts of unmatched ones (``open``) and their probes.
_REQUEST_SCHEMA = pa.schema(
    dict.fromkeys([*_EXCERPT_KEY, "offset"], pa.int64())
    | {"text": pa.binary(), "open": _POSITIONS_TYPE, "probes": pa.list_(_PROBE_TYPE)}
)
_RESPONSE_SCHEMA = (
    "id bigint, text_hash bigint, first bigint, other_id bigint, start bigint, end bigint, "
    "confirmed array<bigint>"
)


def find_remaining_duplicates(
    excerpts: DataFrame,
    removed_spans: DataFrame,
    fetch_excerpts: Callable[[DataFrame], DataFrame],
    rules: "PassageRules",
    workspace: Workspace,
) -> DataFrame:
    """Find byte ranges of ``excerpts`` that duplicate text in document ``other_id``.

    Ranges fully contained in one of the ``removed_spans`` are excluded. ``fetch_excerpts`` returns
    the excerpts for a DataFrame of row keys and word ranges (``first`` to ``last``).
    """
    estimated_shingles = total(excerpts, expr("last - first"))
    excerpts = excerpts.join(broadcast_if_small(removed_spans), ROW_KEY, "left")
    shingles = workspace.store(
        find_duplicate_key_records(
            excerpts, partial(_iter_shingles, rules), _SHINGLE_DTYPE, estimated_shingles
        )
    )
    shingle_stats = shingles.groupBy("key").agg(
        F.min("id").alias("oldest"),
        F.max(when(col("asks"), col("id"))).alias("latest"),
        count("*").alias("holders"),
        count_if("is_witness").alias("witness_count"),
    )
    shared_shingles = join_on(
        shingles.where("asks"), shingle_stats.where("oldest < latest"), ["key"]
    )
    stats_agg = collect_list(struct("place", "holders", "witness_count")).alias("known")
    candidates = excerpts.join(
        shared_shingles.where("oldest < id").groupBy(*_EXCERPT_KEY).agg(stats_agg),
        _EXCERPT_KEY,
    )
    candidates = candidates.mapInArrow(
        partial(_build_requests, rules), from_arrow_schema(_REQUEST_SCHEMA)
    )
    requests = workspace.store(candidates)
    witnesses = workspace.store(
        _fetch_witnesses(requests, shingles, fetch_excerpts, rules, workspace)
    )
    workspace.discard(shingles)

    responses = []
    rank_start = 0
    rank_end = _TILE_SIDE
    while True:
        tiles = _tiles(
            requests, witnesses.where(col("rank").between(rank_start, rank_end - 1))
        )
        responses.append(
            workspace.store(
                tiles.mapInArrow(partial(_verify_requests, rules), _RESPONSE_SCHEMA)
            )
        )
        rank_start = rank_end
        rank_end = rank_end * _GROWTH
        requests = workspace.store(
            _filter_pending_requests(requests, responses[-1], rank_start)
        )
        if requests.isEmpty():
            break
    ranges = reduce(DataFrame.union, responses).groupBy(*ROW_KEY, "start", "end")
    ranges = ranges.agg(F.min("other_id").alias("other_id")).join(
        removed_spans, ROW_KEY, "left"
    )
    already_removed = expr(
        "exists(spans, span -> span.start <= start AND end <= span.end)"
    )
    return ranges.where(~already_removed.eqNullSafe(True)).drop("spans")


def _iter_shingles(
    rules: "PassageRules", batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield all shingles. ``is_witness`` marks each one's first occurrence per passage-length segment."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = Texts.of(block["text"]).lower()
        words = texts.runs()
        starts, bounds = window_starts(words.bounds, rules.shingle_words)
        row_indices = parent_indices(np.diff(bounds))
        keys = shingle_hashes(texts.hashes(words), rules.shingle_words)[starts]
        shingles = make_records(
            _SHINGLE_DTYPE,
            key=keys.view(np.int64),
            place=starts - words.bounds[row_indices],
            asks=_in_remaining_passage(block, texts, words, rules)[starts],
            **{
                name: values[row_indices]
                for name, values in zip(_EXCERPT_KEY, columns(block, *_EXCERPT_KEY))
            },
        )
        segment_ids = (
            row_indices << 32 | (shingles["first"] + shingles["place"]) // rules.words
        )
        shingles["is_witness"][
            np.unique(keys + mix64(segment_ids), return_index=True)[1]
        ] = True
        yield shingles


def _in_remaining_passage(
    block: pa.RecordBatch, texts: Texts, words: Spans, rules: "PassageRules"
) -> np.ndarray:
    """Return whether each word's shingle is in a passage not fully covered by a removed span."""
    row_indices = parent_indices(block["spans"].value_lengths().fill_null(0).to_numpy())
    text_starts = texts.bounds[row_indices]
    text_ends = texts.bounds[row_indices + 1]
    doc_offsets = text_starts - block["offset"].to_numpy()[row_indices]
    removed_starts, removed_ends = (
        np.append(
            -1, np.clip(doc_offsets + boundary.to_numpy(), text_starts, text_ends)
        )
        for boundary in block["spans"].flatten().flatten()
    )
    starts, _ = window_starts(words.bounds, rules.words)
    removed_until = removed_ends[
        np.searchsorted(removed_starts, words.starts[starts], "right") - 1
    ]
    starts = starts[removed_until < words.ends[starts + rules.words - 1]]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + rules.tokens] -= 1
    return np.cumsum(coverage_deltas) > 0


def _iter_token_spans(
    column: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's shingle hashes with their start and end byte offsets."""
    texts = Texts.of(column).lower()
    words = texts.runs()
    hashes = shingle_hashes(texts.hashes(words), width)
    for text_start, (word_start, word_end) in zip(texts.bounds, pairwise(words.bounds)):
        indices = np.arange(word_start, word_end - width + 1)
        yield hashes[indices], words.starts[indices] - text_start, words.ends[
            indices + width - 1
        ] - text_start


def _find_marked_bounds(
    mask: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's first and last marked token index. Each must contain a marked token."""
    indices = np.flatnonzero(mask)
    return (
        indices[np.searchsorted(indices, starts)],
        indices[np.searchsorted(indices, starts + width) - 1],
    )


def _build_requests(
    rules: "PassageRules", batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield requests for passages with enough ``known`` shingles to match and text left to remove."""
    width = rules.tokens
    min_shared = rules.least_shared
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        requests = []
        rows = block.drop_columns(["known"]).to_pylist()
        token_spans = _iter_token_spans(block["text"], rules.shingle_words)
        for row, shingle_stats, (tokens, byte_starts, byte_ends) in zip(
            rows, block["known"], token_spans
        ):
            positions, *counts = (
                field.to_numpy() for field in shingle_stats.values.flatten()
            )
            frequencies, witness_counts = np.zeros((2, len(tokens)), np.int64)
            frequencies[positions], witness_counts[positions] = counts
            cumulative_shared = lengths_to_bounds(frequencies > 0)
            starts = np.flatnonzero(
                cumulative_shared[width:] - cumulative_shared[:-width] >= min_shared
            )
            first, last = _find_marked_bounds(frequencies > 0, starts, width)
            spans = [
                (-1, -1),
                *((span["start"], span["end"]) for span in row["spans"] or []),
            ]
            removed_starts, removed_ends = np.array(spans).T - row["offset"]
            removed_until = removed_ends[
                np.searchsorted(removed_starts, byte_starts[first], "right") - 1
            ]
            starts = starts[removed_until < byte_ends[last]]
            for low, high in pairwise(run_bounds(starts // width)):
                passage_starts, base = starts[low:high], starts[low]
                token_indices = passage_starts[:, None] + np.arange(width)
                rarest = np.lexsort(
                    (tokens[token_indices], frequencies[token_indices])
                )[:, : width - min_shared + 1]
                prefix_positions = passage_starts[:, None] + rarest
                probe_positions = np.unique(
                    prefix_positions[frequencies[prefix_positions] > 0]
                )
                probes = [
                    {
                        "key": tokens.view(np.int64)[position],
                        "witness_count": witness_counts[position],
                        "places": probe_positions[
                            tokens[probe_positions] == tokens[position]
                        ]
                        - base,
                        "starts": passage_starts[
                            (tokens[prefix_positions] == tokens[position]).any(axis=1)
                        ]
                        - base,
                    }
                    for position in probe_positions[
                        np.unique(tokens[probe_positions], return_index=True)[1]
                    ]
                ]
                requests.append(
                    {
                        **{name: row[name] for name in ROW_KEY},
                        "first": row["first"] + base,
                        "offset": row["offset"] + byte_starts[base],
                        "text": row["text"][
                            byte_starts[base] : byte_ends[
                                passage_starts[-1] + width - 1
                            ]
                        ],
                        "open": passage_starts - base,
                        "probes": probes,
                    }
                )
        if requests:
            yield pa.RecordBatch.from_pylist(requests, _REQUEST_SCHEMA)


def _fetch_witnesses(
    questions: DataFrame,
    shingles: DataFrame,
    fetch_excerpts: Callable[[DataFrame], DataFrame],
    rules: "PassageRules",
    workspace: Workspace,
) -> DataFrame:
    """Fetch each probe's witnesses with their context and a hashed ``rank`` below ``witness_count``."""
    probes = questions.select("id", inline("probes")).groupBy("key", "witness_count")
    probes = probes.agg(F.max("id").alias("latest"))
    witnesses = join_on(shingles.where("is_witness"), probes, ["key"]).where(
        "id < latest"
    )
    context_words = rules.words + rules.drift
    # Round down to a segment boundary so nearby shingles fetch the same range.
    segment_start = f"(first + place) DIV {rules.words} * {rules.words}"
    witnesses = workspace.store(
        witnesses.selectExpr(
            "key",
            *ROW_KEY,
            "first + place AS word",
            f"greatest({segment_start} - {context_words}, 0) AS first",
            f"{segment_start} + {rules.words + context_words} AS last",
            "pmod(xxhash64(id, text_hash, first + place), witness_count) AS rank",
        )
    )
    return witnesses.join(
        fetch_excerpts(witnesses), [*_EXCERPT_KEY, "last"]
    ).selectExpr(
        "key",
        "rank",
        "id AS other_id",
        "word - first AS other_place",
        "text AS other_text",
    )


def _tiles(questions: DataFrame, witnesses: DataFrame) -> DataFrame:
    """Group requests and witnesses into tiles that cover every pair with the same probe."""
    request_struct = struct(*_EXCERPT_KEY, "offset", "text", "open", "places")
    salt = pmod(xxhash64(*_EXCERPT_KEY), ceil(col("count") / _TILE_SIDE))
    probes = questions.select(*_EXCERPT_KEY, "offset", "text", "open", inline("probes"))
    probes = join_on(probes, probes.groupBy("key").count(), ["key"])
    probes = probes.groupBy("key", salt.alias("salt")).agg(
        collect_list(request_struct).alias("questions")
    )
    witnesses_agg = sort_array(
        collect_set(struct("other_id", "other_place", "other_text"))
    )
    witness_groups = witnesses.groupBy(
        "key", expr(f"rank DIV {_TILE_SIDE}").alias("bundle")
    )
    tiles = join_on(
        probes, witness_groups.agg(witnesses_agg.alias("witnesses")), ["key"]
    )
    # Tiles are CPU-heavy for their size, so set the partition count to prevent AQE coalescing.
    num_partitions = int(
        questions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return tiles.repartition(num_partitions, "key", "salt", "bundle").select(
        "questions", "witnesses"
    )


def _verify_requests(
    rules: "PassageRules", batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["questions"], batch["witnesses"])
        responses = [
            row
            for requests, witnesses in tiles
            for row in _compare_with_witnesses(requests.values, witnesses.values, rules)
        ]
        if responses:
            yield pa.RecordBatch.from_pylist(responses)


def _compare_with_witnesses(
    questions: pa.Array, witnesses: pa.Array, rules: "PassageRules"
) -> Iterator[dict]:
    """Find each pending passage's first matching witness; yield byte ranges and ``confirmed`` starts."""
    width = rules.tokens
    witness_ids, positions = (
        witnesses.field(name).to_numpy() for name in ("other_id", "other_place")
    )
    witness_tokens = [
        tokens
        for tokens, *_ in _iter_token_spans(
            witnesses.field("other_text"), rules.shingle_words
        )
    ]
    request_spans = list(
        _iter_token_spans(questions.field("text"), rules.shingle_words)
    )
    vocabulary = np.unique(np.concatenate([tokens for tokens, *_ in request_spans]))
    all_witness_tokens = np.concatenate(witness_tokens)
    vocab_indices = np.searchsorted(vocabulary, all_witness_tokens)
    cells = vocab_indices * len(witness_tokens) + parent_indices(
        np.array([len(tokens) for tokens in witness_tokens])
    )
    cells = cells[vocabulary.take(vocab_indices, mode="clip") == all_witness_tokens]
    count_dtype = np.min_scalar_type(width)
    witness_freqs = np.bincount(cells, minlength=len(vocabulary) * len(witness_tokens))
    witness_freqs = (
        np.minimum(witness_freqs, width)
        .astype(count_dtype)
        .reshape(len(vocabulary), -1)
    )

    for row, (request_tokens, byte_starts, byte_ends) in zip(
        questions.to_pylist(), request_spans
    ):
        # Only align witnesses that contain enough of the passage's shingles, ignoring order.
        starts = np.array(row["open"])
        num_earlier = np.searchsorted(witness_ids, row["id"])
        token_ids, inverse = np.unique(
            np.searchsorted(vocabulary, request_tokens), return_inverse=True
        )
        cumulative_freqs = np.cumsum(
            np.append(-1, inverse)[:, None] == np.arange(len(token_ids)), axis=0
        )
        passage_freqs = (
            cumulative_freqs[starts + width] - cumulative_freqs[starts]
        ).astype(count_dtype)
        overlap = np.minimum(
            passage_freqs[:, :, None], witness_freqs[token_ids, :num_earlier]
        ).sum(axis=1, dtype=count_dtype)
        is_candidate = overlap >= rules.least_shared
        while is_candidate.any():
            witness_idx = is_candidate.any(axis=0).argmax()
            segment = witness_tokens[witness_idx][
                positions[witness_idx] : positions[witness_idx] + rules.words
            ]
            occurrences = positions[witness_idx] + np.flatnonzero(segment == segment[0])
            shifts = np.unique(np.subtract.outer(occurrences, row["places"]))
            candidates = np.flatnonzero(is_candidate[:, witness_idx])
            passages, first, last = _match_shifted_passages(
                request_tokens,
                witness_tokens[witness_idx],
                shifts,
                starts[candidates],
                rules,
            )
            matched = candidates[np.unique(passages)]
            is_candidate[:, witness_idx] = is_candidate[matched] = False
            if len(matched):
                ones = np.ones(len(first), np.int64)
                _, *ranges = find_covered_ranges(
                    ones, byte_starts[first], byte_ends[last], ones, 1
                )
                keys = {name: row[name] for name in _EXCERPT_KEY} | {
                    "other_id": witness_ids[witness_idx]
                }
                for start, end in np.transpose(ranges) + row["offset"]:
                    yield {
                        **keys,
                        "start": start,
                        "end": end,
                        "confirmed": starts[matched],
                    }


def _match_shifted_passages(
    request_tokens: np.ndarray,
    witness_tokens: np.ndarray,
    shifts: np.ndarray,
    passage_starts: np.ndarray,
    rules: "PassageRules",
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of matching passages at each shift, with their first and last shared tokens."""
    width = rules.tokens
    # Copy the tokens once per shift, separating the copies with one passage length of zero padding.
    stride = len(request_tokens) + width
    copy_offsets = stride * np.arange(len(shifts))
    copies = np.tile(
        np.append(request_tokens, np.zeros(width, request_tokens.dtype)), len(shifts)
    )
    alignment = align_tokens(
        copies, witness_tokens, np.repeat(shifts - copy_offsets, stride), width
    )
    starts = copy_offsets[:, None] + passage_starts
    is_similar = similar_passage_mask(alignment, width, rules.threshold)[starts]
    first, last = _find_marked_bounds(alignment >= 0, starts[is_similar], width)
    return np.nonzero(is_similar)[1], first % stride, last % stride


def _filter_pending_requests(
    questions: DataFrame, responses: DataFrame, num_checked: int
) -> DataFrame:
    """Keep requests with unmatched passages whose probes have more than ``num_checked`` witnesses."""
    confirmed = responses.groupBy(*_EXCERPT_KEY).agg(
        flatten(collect_set("confirmed")).alias("settled")
    )
    pending_probes_sql = f"filter(probes, p -> p.witness_count > {num_checked} AND arrays_overlap(p.starts, open))"
    return (
        questions.join(confirmed, _EXCERPT_KEY, "left")
        .withColumn("open", array_except("open", coalesce("settled", array())))
        .withColumn("probes", expr(pending_probes_sql))
        .where("size(probes) > 0")
        .drop("settled")
    )
