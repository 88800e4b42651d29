"""Distributed word-to-id mapping for a vocabulary of any size.

Words are identified by a 64-bit hash and assigned ids in descending order of frequency. The
vocabulary is range-partitioned by hash into shards. Each block of documents requests the ids of its
distinct words from the shards, so no task loads the whole vocabulary and a frequent word is looked
up only once per block.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    shiftright,
)

from shelftally.llm.common.arrays import lengths_to_bounds, columns, factorize, sums
from shelftally.llm.common.documents import select_keyed_texts
from shelftally.llm.common.files import mmap_arrays, write_arrays
from shelftally.llm.common.parcels import (
    PACKET_SCHEMA,
    process_requests,
    unpack_packets,
    pack_records,
    build_packets,
    unpack_records,
)
from shelftally.llm.common.text import Texts, iter_text_blocks
from shelftally.llm.common.workspace import Workspace
from shelftally.operators.ranking import number_rows

BLOCK_BYTES = 6 * 2**20
# Sentinel hash for the end-of-document token.
_END_TOKEN = 0
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, n_tokens array<bigint>, words array<bigint>, counts array<bigint>, "
    "tokens binary"
)
_ENCODED_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, n_tokens array<bigint>, n_known array<bigint>, "
    "unigram_scores array<double>, ids binary"
)


class Unigrams(NamedTuple):
    """Unigram statistics by word id, stored as one entry per distinct word count.

    The table stays small because ``n`` tokens have fewer than ``sqrt(2 * n)`` distinct counts. The
    last entry represents the unknown word, whose id equals the vocabulary size.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray
    novelties: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_words: np.ndarray) -> "Unigrams":
        """Build the table from descending distinct ``counts`` and the number of words with each.

        Probabilities use add-0.5 smoothing. A count's *novelty* is the probability that a word
        sampled from the unigram distribution did not occur in that many previous samples.
        """
        counts, n_words = np.append(counts, 0), np.append(n_words, 1)
        probabilities = (counts + 0.5) / ((counts + 0.5) @ n_words)
        grid = np.append(0, np.geomspace(1, max(counts[0], 2), 64))
        unseen_mass = [
            (n_words * probabilities) @ (1 - probabilities) ** draws for draws in grid
        ]
        novelties = np.interp(np.log1p(counts), np.log1p(grid), unseen_mass)
        return cls(lengths_to_bounds(n_words)[:-1], counts, probabilities, novelties)

    @property
    def size(self) -> int:
        """The number of distinct training tokens."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def entries(self, ids: np.ndarray) -> np.ndarray:
        """Return the table index for each word id."""
        return np.searchsorted(self.first_ids, ids, "right") - 1

    def smoothed_bigrams(
        self, first: np.ndarray, second: np.ndarray, bigram_counts: np.ndarray | int
    ) -> np.ndarray:
        """Interpolate bigram and unigram probabilities, weighted by the first word's novelty."""
        context = self.entries(first)
        novelty = self.novelties[context]
        bigram_mle = bigram_counts / np.maximum(self.counts[context], 1)
        return (1 - novelty) * bigram_mle + novelty * self.probabilities[
            self.entries(second)
        ]


def build_word_blocks(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Tokenize the corpus into dictionary-encoded blocks with unique ids.

    ``words`` holds a block's sorted distinct word hashes, and ``tokens`` holds indexes into it.
    """
    blocks = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(_tokenize_batches, _BLOCK_SCHEMA)
    )
    return workspace.store(blocks.withColumn("block", monotonically_increasing_id()))


def _to_singleton_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        texts = Texts.of(block["text"]).lower()
        spans = texts.runs()
        hashes = np.insert(
            texts.hashes(spans).view(np.int64), spans.bounds[1:], _END_TOKEN
        )
        words, tokens = factorize(hashes)
        yield pa.record_batch(
            {
                "doc_ids": _to_singleton_list_array(block["doc_id"]),
                "n_tokens": _to_singleton_list_array(np.diff(spans.bounds) + 1),
                "words": _to_singleton_list_array(words),
                "counts": _to_singleton_list_array(np.bincount(tokens)),
                "tokens": [pack_records(tokens)],
            }
        )


def count_words(blocks: DataFrame, workspace: Workspace) -> tuple[DataFrame, Unigrams]:
    """Return the total ``count`` per ``word`` and the unigram table built from those counts."""
    block_counts = blocks.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    word_counts = workspace.store(
        block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    histogram = word_counts.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    unigrams = Unigrams.of(*columns(histogram, "count", "words"))
    if unigrams.size >= 2**32:
        raise ValueError(f"{unigrams.size} distinct words do not fit in 32-bit ids")
    return word_counts, unigrams


def _get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/vocabulary/{shard:07d}.arrow"


def write_vocabulary(word_counts: DataFrame, folder: str, shards: int) -> None:
    """Assign word ids and write one file of sorted hashes and their ids per shard."""

    def write_shard(key: tuple, _: pa.Table, rows: pa.Table) -> pa.Table:
        hashes, ranks = columns(rows.sort_by("word"), "word", "number")
        arrays = {"words": hashes, "ids": (ranks - 1).astype(np.uint32)}
        write_arrays(_get_shard_path(folder, key[0].as_py()), arrays)
        return pa.table({"words": [len(rows)]})

    ranked_words = number_rows(
        word_counts, [desc("count"), "word"], "number", drop=["count"]
    )
    shard = shiftright((shiftright("word", 32) + 2**31) * shards, 32)
    all_shards = word_counts.sparkSession.range(shards).toDF("shard").groupBy("shard")
    by_shard = all_shards.cogroup(
        ranked_words.withColumn("shard", shard).groupBy("shard")
    )
    by_shard.applyInArrow(write_shard, "words bigint").write.format("noop").mode(
        "append"
    ).save()


def encode_blocks(
    blocks: DataFrame, folder: str, shards: int, unigrams: Broadcast
) -> DataFrame:
    """Encode each block's tokens as packed ``ids`` and compute per-document unigram statistics."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, word_list in zip(batch["block"].to_pylist(), batch["words"]):
                words = word_list.values.to_numpy()
                yield build_packets(
                    ((words >> 32) + 2**31) * shards >> 32, words, block_id
                )

    def open_shard(shard: int) -> Callable[[np.ndarray], np.ndarray]:
        vocabulary = mmap_arrays(_get_shard_path(folder, shard))

        def lookup_ids(words: np.ndarray) -> np.ndarray:
            ids = np.full(len(words), unigrams.value.size, np.uint32)
            positions = np.searchsorted(vocabulary["words"], words)
            rows = np.flatnonzero(positions < len(vocabulary["words"]))
            rows = rows[vocabulary["words"][positions[rows]] == words[rows]]
            ids[rows] = vocabulary["ids"][positions[rows]]
            return ids

        return lookup_ids

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids = unpack_packets(responses.sort_by("address"), np.uint32)
        tokens = unpack_records(block["tokens"][0].as_py(), np.int32)
        bounds = lengths_to_bounds(block["n_tokens"][0].values.to_numpy())
        scores = np.log10(unigrams.value.probabilities)[unigrams.value.entries(ids)]
        return pa.table(
            {
                **{name: block[name] for name in ("block", "doc_ids", "n_tokens")},
                "n_known": _to_singleton_list_array(
                    sums((ids < unigrams.value.size)[tokens], bounds)
                ),
                "unigram_scores": _to_singleton_list_array(
                    sums(scores[tokens], bounds, float)
                ),
                "ids": [pack_records(ids[tokens])],
            }
        )

    requests = blocks.select("block", "words").mapInArrow(build_requests, PACKET_SCHEMA)
    responses = process_requests(requests, np.int64, open_shard).groupBy("sender")
    by_block = blocks.drop("words", "counts").groupBy("block")
    return by_block.cogroup(responses).applyInArrow(encode_block, _ENCODED_BLOCK_SCHEMA)
