"""Interpolated trigram language model trained on all n-grams of a corpus, without pruning.

Tokens are ASCII-lowercased words plus an end token, which also serves as the context of a
document's first word. Trigrams are interpolated with bigrams using absolute discounting, and
bigrams are interpolated with unigrams (see :class:`~shelftally.llm.lm.vocabulary.Unigrams`).

The trie is hash-partitioned on the first two words of each trigram, which avoids skew by spreading
even the most frequent word across all shards. Scoring routes one lookup request per token to the
owning shard and shuffles the response back. A task therefore memory-maps only one shard at a time,
regardless of model size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelftally import filesystem
from shelftally.llm.common.arrays import (
    lengths_to_bounds,
    coalesce_arrays,
    mix64,
    make_records,
    sums,
)
from shelftally.llm.common.files import (
    create_output_dir,
    mmap_arrays,
    read_json,
    write_arrays,
    write_json,
)
from shelftally.llm.common.parcels import (
    PACKET_SCHEMA,
    process_requests,
    unpack_packets,
    pack_records,
    build_packets,
    get_task_count,
    unpack_records,
)
from shelftally.llm.common.workspace import (
    Workspace,
    broadcast,
    releasing_shuffles,
    materialize,
)
from shelftally.llm.lm.trie import (
    RESPONSE_DTYPE,
    PROBABILITY_CODEBOOK,
    REQUEST_DTYPE,
    TRIGRAM_DTYPE,
    Trie,
    build_trie,
    sum_trigram_counts,
)
from shelftally.llm.lm.vocabulary import (
    Unigrams,
    count_words,
    encode_blocks,
    build_word_blocks,
    write_vocabulary,
)

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored in ``folder`` by :func:`train_language_model`."""

    folder: str
    unigrams: Unigrams
    word_shards: int
    trie_shards: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model from ``folder``."""
        folder = filesystem.qualify_path(spark, folder)
        shard_counts = read_json(f"{folder}/model.json")
        return cls(
            folder, Unigrams(**mmap_arrays(f"{folder}/unigrams.arrow")), **shard_counts
        )

    def score(self, docs: DataFrame, passes: int = 2) -> DataFrame:
        """Score each row independently.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``. Scores are
        log10 probabilities of the whole text; ``unigram_score`` is exact, while ``score`` uses the
        quantized trie. Null or empty text is scored as a single end token. Blocks are split across
        ``passes`` passes to limit shuffle disk usage.
        """
        unigrams = broadcast(docs.sparkSession, self.unigrams)
        build_requests = partial(_build_requests, self.trie_shards)
        open_shard = partial(_open_trie, self.folder, unigrams)
        results = []
        with Workspace() as workspace:
            blocks = build_word_blocks(docs, workspace)
            encoded = workspace.store(
                encode_blocks(blocks, self.folder, self.word_shards, unigrams)
            )
            workspace.discard(blocks)
            for pass_index in range(passes):
                pass_blocks = encoded.filter(
                    pmod(xxhash64("block"), lit(passes)) == pass_index
                )
                requests = pass_blocks.select("block", "n_tokens", "ids").mapInArrow(
                    build_requests, PACKET_SCHEMA
                )
                responses = process_requests(
                    requests, REQUEST_DTYPE, open_shard
                ).groupBy("sender")
                by_block = pass_blocks.drop("ids").groupBy("block")
                results.append(
                    materialize(
                        by_block.cogroup(responses).applyInArrow(
                            _aggregate_scores, _SCORE_SCHEMA
                        )
                    )
                )
        return reduce(DataFrame.unionByName, results)


def train_language_model(
    docs: DataFrame,
    output_dir: str | None = None,
    discount: float = 0.85,
    shard_size: int = 1_000_000,
) -> LanguageModel:
    """Count the n-grams of all rows, including duplicates, and write a model to a new directory.

    Each shard holds about ``shard_size`` words or trigrams. A model trained on empty input contains
    only the unknown word and assigns probability 1 to every text.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    spark = docs.sparkSession
    folder = create_output_dir(spark, output_dir)
    with Workspace() as workspace:
        blocks = build_word_blocks(docs, workspace)
        word_counts, unigrams = count_words(blocks, workspace)
        word_shards = get_task_count(unigrams.size, shard_size)
        trie_shards = get_task_count(unigrams.tokens, shard_size)
        write_vocabulary(word_counts, folder, word_shards)
        broadcast_unigrams = broadcast(spark, unigrams)
        encoded = workspace.store(
            encode_blocks(blocks, folder, word_shards, broadcast_unigrams)
        )
        workspace.discard(blocks, word_counts)
        _write_trie(
            encoded, folder, trie_shards, broadcast_unigrams, discount, shard_size
        )
    write_arrays(f"{folder}/unigrams.arrow", unigrams._asdict())
    shard_counts = {"word_shards": word_shards, "trie_shards": trie_shards}
    write_json(f"{folder}/model.json", shard_counts)
    return LanguageModel.open(spark, folder)


def _get_trie_path(folder: str, shard: int) -> str:
    return f"{folder}/trie/{shard:07d}.arrow"


def _assign_shards(trigrams: np.ndarray, shards: int) -> np.ndarray:
    bigram_keys = (
        trigrams["first"].astype(np.uint64) << np.uint64(32) | trigrams["second"]
    )
    return mix64(bigram_keys) % np.uint64(shards)


def _iter_trigrams(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's id and the trigram centered on each token, padded with end tokens."""
    for batch in batches:
        for block_id, lengths, packed_ids in zip(
            batch["block"], batch["n_tokens"], batch["ids"]
        ):
            ids = unpack_records(packed_ids.as_py(), np.uint32)
            next_ids = np.roll(ids, -1)
            next_ids[np.cumsum(lengths.values.to_numpy()) - 1] = ids[-1]
            yield block_id.as_py(), make_records(
                dtype, first=np.roll(ids, 1), second=ids, third=next_ids
            )


def _write_trie(
    encoded: DataFrame,
    folder: str,
    shards: int,
    unigrams: Broadcast,
    discount: float,
    chunk_size: int,
) -> None:
    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trigrams in _iter_trigrams(batches, TRIGRAM_DTYPE):
            trigrams["count"] = 1
            block_counts = sum_trigram_counts(trigrams)
            yield build_packets(_assign_shards(block_counts, shards), block_counts)

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            unpack_records(payload.as_py(), TRIGRAM_DTYPE)
            for batch in batches
            for payload in batch["payload"]
        )
        trigrams = np.zeros(0, TRIGRAM_DTYPE)
        for chunk in coalesce_arrays(partial_counts, chunk_size):
            trigrams = sum_trigram_counts(np.concatenate([trigrams, chunk]))
        arrays = build_trie(trigrams, unigrams.value, discount)
        write_arrays(_get_trie_path(folder, key[0].as_py()), arrays)
        yield pa.record_batch({"trigrams": [len(trigrams)]})

    empty_payload = lit(pack_records(np.zeros(0, TRIGRAM_DTYPE)))
    all_shards = encoded.sparkSession.range(shards).select("id", lit(0), empty_payload)
    count_packets = encoded.select("block", "n_tokens", "ids").mapInArrow(
        count_trigrams, PACKET_SCHEMA
    )
    shard_sizes = (
        count_packets.union(all_shards)
        .groupBy("address")
        .applyInArrow(write_shard, "trigrams bigint")
    )
    with releasing_shuffles(encoded.sparkSession):
        shard_sizes.write.parquet(f"{folder}/shard_sizes")


def _build_requests(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, requests in _iter_trigrams(batches, REQUEST_DTYPE):
        requests["place"] = np.arange(len(requests))
        yield build_packets(_assign_shards(requests, shards), requests, block_id)


def _open_trie(
    folder: str, unigrams: Broadcast, shard: int
) -> Callable[[np.ndarray], np.ndarray]:
    return Trie(mmap_arrays(_get_trie_path(folder, shard)), unigrams.value).answer


def _aggregate_scores(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Sum the token log probabilities of each document in a block.

    Each token's bigram probability is interpolated using the trigram probability and backoff weight
    from the previous token's response.
    """
    responses = unpack_packets(replies, RESPONSE_DTYPE)
    order = np.empty(len(responses), np.int64)
    order[responses["place"]] = np.arange(len(responses))
    bigram, backoff, trigram = (
        PROBABILITY_CODEBOOK[responses[name][order]]
        for name in RESPONSE_DTYPE.names[1:]
    )
    bounds = lengths_to_bounds(block["n_tokens"][0].values.to_numpy())
    probabilities = np.roll(trigram, 1) + np.roll(backoff, 1) * bigram
    probabilities[bounds[:-1]] = bigram[bounds[:-1]]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": block["n_tokens"][0].values,
            "n_known": block["n_known"][0].values,
            "unigram_score": block["unigram_scores"][0].values,
            "score": sums(np.log10(np.minimum(probabilities, 1)), bounds, float),
        }
    )
