"""Benchmark decontamination by latent semantic retrieval.

Each document passage is projected into a latent space and compared with the benchmark passages,
which are processed in blocks of bounded size. The few candidate pairs are verified at the word
level within the same task, so corpus text is never shuffled.

Projection is lossy, so the cosine similarity of a passage and an item is estimated as their inner
product in the latent space, divided by the fraction of the item's squared norm that is retained.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from shelftally.llm.common.arrays import run_start_mask
from shelftally.llm.common.documents import (
    select_keyed_texts,
    total,
    text_or_empty,
    join_findings,
    drop_rejected,
)
from shelftally.llm.common.parcels import get_task_count
from shelftally.llm.common.text import iter_text_blocks
from shelftally.llm.common.workspace import Workspace, broadcast, materialize
from shelftally.llm.decontamination import screening
from shelftally.llm.decontamination.evidence import (
    lcs_length,
    ordered_overlap,
    has_common_ngram,
)
from shelftally.llm.decontamination.latent_space import (
    BLOCK_BYTES,
    LatentSpace,
    fit_latent_space,
)
from shelftally.llm.decontamination.passages import (
    NUM_FEATURES,
    HALF_PASSAGE_WORDS,
    Passages,
    hash_normalized_words,
)

_SCORES_PER_BATCH = 2**20
_BYTES_PER_HALF_PASSAGE = 6 * HALF_PASSAGE_WORDS
_SUFFIX_WORDS = 5
_LEAK_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id {}, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds and search parameters.

    A document leaks an item if it contains a ``min_overlap`` fraction of the item's words in order,
    a ``min_overlap_with_answer`` fraction with the answer nearby, or ``verbatim_words`` consecutive
    words. Items shorter than ``min_item_words`` words are inconclusive and never match.

    A passage becomes a candidate when its estimated cosine similarity reaches ``min_cosine``
    (scaled down for items shorter than a passage). Keep it well below the fraction of a passage
    covered by ``verbatim_words``, or excerpts made of common words will be missed. The latent space
    has ``rank`` dimensions and is fitted in ``iterations`` passes, plus one to select its axes.
    Fitting uses all passages and weights the benchmark and the corpus equally. The corpus is
    scanned once per ``block_bytes`` of benchmark data.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    verbatim_words: int = 13
    min_item_words: int = 8
    min_cosine: float = 0.25
    rank: int = 128
    iterations: int = 1
    block_bytes: int = 2**21


class _BenchmarkBlock(NamedTuple):
    """A block of items. A passage is a candidate if its dot product with a probe is at least 1."""

    ids: pa.Array
    words: tuple[np.ndarray, np.ndarray]
    answers: tuple[np.ndarray, np.ndarray]
    probes: np.ndarray
    probe_items: np.ndarray
    probe_offsets: np.ndarray


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per ``doc_id``, ``text_hash`` and leaked ``item_id``, with its ``overlap``.

    ``benchmark_df`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the
    item's last few words. ``has_answer`` indicates whether the answer was found. Matching ignores
    case and punctuation. Null and empty texts on either side never match.
    """
    texts = select_keyed_texts(docs_df).select(
        "doc_id", "text_hash", make_valid_utf8("text").alias("text")
    )
    answer = col("answer") if "answer" in benchmark_df.columns else lit(None)
    items_df = benchmark_df.select(
        "item_id",
        make_valid_utf8(text_or_empty(col("text"))).alias("text"),
        make_valid_utf8(text_or_empty(answer)).alias("answer"),
    )
    schema = _LEAK_SCHEMA.format(items_df.schema["item_id"].dataType.simpleString())
    with Workspace() as workspace:
        items_df = workspace.store(items_df.distinct())
        item_bytes = total(items_df, octet_length("text") + octet_length("answer"))
        space = _fit_search_space(texts, items_df, item_bytes, rules)
        space_broadcast = broadcast(docs_df.sparkSession, space)
        num_blocks = get_task_count(item_bytes, rules.block_bytes)
        leak_dfs = []
        for block_id in range(num_blocks):
            rows = items_df.filter(
                pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block_id
            ).toArrow()
            block_broadcast = broadcast(
                docs_df.sparkSession, _prepare_benchmark_block(rows, space, rules)
            )
            search = partial(_search_batches, space_broadcast, block_broadcast, rules)
            leak_dfs.append(workspace.store(texts.mapInArrow(search, schema)))
            block_broadcast.destroy()
        space_broadcast.destroy()
        grouped = reduce(DataFrame.unionByName, leak_dfs).groupBy(
            "doc_id", "text_hash", "item_id"
        )
        return materialize(
            grouped.agg(
                *[F.max(name).alias(name) for name in ("overlap", "has_answer")]
            )
        )


def flag_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, leaked ``item_ids`` and max ``overlap`` for each row."""
    leaks = find_leaks(docs_df, benchmark_df, rules).groupBy("doc_id", "text_hash")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return join_findings(
        select_keyed_texts(docs_df).select("doc_id", "text_hash"), materialize(leaks)
    ).select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("overlap").alias("overlap"),
    )


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    return drop_rejected(docs_df, find_leaks(docs_df, benchmark_df, rules))


def _fit_search_space(
    texts: DataFrame, items_df: DataFrame, item_bytes: int, rules: LeakRules
) -> LatentSpace:
    if not item_bytes:
        return LatentSpace(
            np.ones(NUM_FEATURES, np.float32), np.zeros((NUM_FEATURES, 1), np.float32)
        )
    combined_df = texts.select("text", lit(False).alias("is_item")).unionByName(
        items_df.select("text", lit(True).alias("is_item"))
    )
    return fit_latent_space(
        combined_df, item_bytes / _BYTES_PER_HALF_PASSAGE, rules.rank, rules.iterations
    )


def _prepare_benchmark_block(
    items: pa.Table, space: LatentSpace, rules: LeakRules
) -> _BenchmarkBlock:
    words, answers = (
        hash_normalized_words(items[name].combine_chunks())
        for name in ("text", "answer")
    )
    passages = Passages.of(*words)
    lengths = np.diff(words[1])[passages.rows]
    vectors = passages.project(*space)
    retained_fraction = np.maximum(np.square(vectors).sum(axis=1), 1e-6)
    fill_ratio = np.minimum((lengths - passages.offsets) / (2 * HALF_PASSAGE_WORDS), 1)
    probes = (
        vectors / (retained_fraction * rules.min_cosine * np.sqrt(fill_ratio))[:, None]
    )
    eligible = lengths >= rules.min_item_words
    probes = np.ascontiguousarray(probes[eligible].T, np.float32)
    ids = items["item_id"].combine_chunks()
    return _BenchmarkBlock(
        ids, words, answers, probes, passages.rows[eligible], passages.offsets[eligible]
    )


def _find_candidates(
    passages: Passages, space: LatentSpace, items: _BenchmarkBlock
) -> np.ndarray:
    """Return a 3 x N array of text index, item index and the item's estimated word offset."""
    vectors = passages.project(*space)
    candidates = [np.zeros((3, 0), np.int64)]
    batch_size = max(_SCORES_PER_BATCH // max(items.probes.shape[1], 1), 1)
    for start in range(0, len(vectors), batch_size):
        scores = vectors[start : start + batch_size] @ items.probes
        passage_indices, probe_indices = np.divmod(
            np.flatnonzero(scores >= 1), scores.shape[1]
        )
        offsets = (
            passages.offsets[start + passage_indices]
            - items.probe_offsets[probe_indices]
        )
        candidates.append(
            np.stack(
                [
                    passages.rows[start + passage_indices],
                    items.probe_items[probe_indices],
                    offsets,
                ]
            )
        )
    candidates = np.hstack(candidates)
    candidates = candidates[:, np.lexsort(candidates)]
    return candidates[:, run_start_mask(*candidates)]


def _iter_candidate_windows(
    candidates: np.ndarray,
    texts: tuple[np.ndarray, np.ndarray],
    items: _BenchmarkBlock,
    rules: LeakRules,
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the text index, item index and surrounding words of each candidate not screened out."""
    (words, bounds), (item_words, item_bounds), (_, answer_bounds) = (
        texts,
        items.words,
        items.answers,
    )
    for batch_start in range(0, candidates.shape[1], screening.PAIRS_PER_BATCH):
        rows, item_indices, offsets = candidates[
            :, batch_start : batch_start + screening.PAIRS_PER_BATCH
        ]
        lengths = item_bounds[item_indices + 1] - item_bounds[item_indices]
        raw_answer_lengths = (
            answer_bounds[item_indices + 1] - answer_bounds[item_indices]
        )
        answer_lengths = np.where(
            raw_answer_lengths > 0,
            raw_answer_lengths,
            np.minimum(lengths, _SUFFIX_WORDS),
        )
        margins = 2 * HALF_PASSAGE_WORDS + lengths // 2 + answer_lengths
        starts = bounds[rows] + np.maximum(offsets - margins, 0)
        ends = np.minimum(bounds[rows] + offsets + lengths + margins, bounds[rows + 1])
        may_match = (lengths > screening.MAX_ITEM_WORDS) | (
            ends - starts > screening.MAX_WINDOW_WORDS
        )
        screenable = np.flatnonzero(~may_match)
        match_masks = screening.build_match_masks(
            (
                item_words,
                item_bounds[item_indices[screenable]],
                item_bounds[item_indices[screenable] + 1],
            ),
            (words, starts[screenable], ends[screenable]),
        )
        may_match[screenable] = _may_leak(match_masks, lengths[screenable], rules)
        for row, item, start, end in np.stack([rows, item_indices, starts, ends], 1)[
            may_match
        ].tolist():
            yield row, item, words[start:end].tolist()


def _may_leak(
    match_masks: np.ndarray, item_lengths: np.ndarray, rules: LeakRules
) -> np.ndarray:
    max_lcs = screening.lcs_upper_bound(match_masks)
    may_match = max_lcs / item_lengths >= min(
        rules.min_overlap, rules.min_overlap_with_answer
    )
    needs_ngram_check = ~may_match & (max_lcs >= rules.verbatim_words)
    may_match[needs_ngram_check] = screening.may_have_common_ngram(
        match_masks[:, needs_ngram_check], rules.verbatim_words
    )
    return may_match


def _search_batches(
    space: Broadcast,
    wanted: Broadcast,
    rules: LeakRules,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def get_words(texts: tuple[np.ndarray, np.ndarray], row: int) -> np.ndarray:
        words, bounds = texts
        return words[bounds[row] : bounds[row + 1]]

    items = wanted.value
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        texts, leaks, full_matches = hash_normalized_words(block["text"]), [], set()
        candidates = _find_candidates(Passages.of(*texts), space.value, items)
        for row, item, window in _iter_candidate_windows(
            candidates, texts, items, rules
        ):
            if (row, item) in full_matches:
                continue
            words = get_words(items.words, item).tolist()
            answer = get_words(items.answers, item).tolist() or words[-_SUFFIX_WORDS:]
            if evidence := _evidence(words, answer, window, rules):
                leaks.append((row, item, *evidence))
                if evidence == (1, True):
                    full_matches.add((row, item))
        if leaks:
            rows, item_indices, overlaps, has_answers = map(list, zip(*leaks))
            yield pa.record_batch(
                {
                    **{
                        name: block[name].take(rows) for name in ("doc_id", "text_hash")
                    },
                    "item_id": items.ids.take(item_indices),
                    "overlap": overlaps,
                    "has_answer": has_answers,
                }
            )


def _evidence(
    item: list[int], answer: list[int], text: list[int], rules: LeakRules
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if the text leaks the item, otherwise ``None``."""
    min_threshold = min(rules.min_overlap, rules.min_overlap_with_answer)
    # The full-text LCS is a cheap upper bound on any window or n-gram match, so check it first.
    full_text_lcs = lcs_length(item, text)
    is_verbatim = full_text_lcs >= rules.verbatim_words and has_common_ngram(
        item, text, rules.verbatim_words
    )
    if not is_verbatim and full_text_lcs / len(item) < min_threshold:
        return None
    has_answer = has_common_ngram(answer, text, len(answer))
    threshold = min_threshold if has_answer else rules.min_overlap
    if not is_verbatim and full_text_lcs / len(item) < threshold:
        return None
    overlap = ordered_overlap(item, text)
    return (overlap, has_answer) if is_verbatim or overlap >= threshold else None
