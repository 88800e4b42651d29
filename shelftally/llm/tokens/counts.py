"""Count tokens without materializing token ids.

A tokenizer first splits text into pre-tokens (roughly words), then splits each one independently
into subword pieces. Pieces are therefore counted only once per distinct pre-token in the corpus,
and a document's token count is the sum of frequency times piece count over its pre-tokens.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from shelftally.llm.common.arrays import (
    lengths_to_bounds,
    parent_indices,
    local_indices,
    run_bounds,
    sums,
)
from shelftally.llm.common.documents import select_keyed_texts
from shelftally.llm.common.text import Texts, iter_text_blocks
from shelftally.llm.common.workspace import broadcast, materialize
from shelftally.llm.tokens.fragments import BLOCK_BYTES, FragmentTokenizer

# This byte never occurs in UTF-8, so it can safely terminate each serialized pre-token.
_PRE_TOKEN_TERMINATOR = b"\xff"
_PARTIAL_COUNTS_SCHEMA = (
    "row bigint, doc_id bigint, n_bytes bigint, frequent_tokens bigint, "
    "rare array<struct<pre_token: binary, frequency: bigint>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, broadcast_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each row.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that
    appears in the text counts as one. Null or empty text has 0 tokens, and rows are counted
    independently.

    The most frequent pre-tokens, up to ``broadcast_bytes`` in total, are broadcast because they
    would skew the join. The rest use a shuffle join. This threshold does not affect the result.
    """
    spark = docs.sparkSession
    tokenizer = broadcast(spark, FragmentTokenizer(tokenizer_file))
    texts = select_keyed_texts(docs)
    vocabulary = materialize(_build_vocabulary(texts.select("text"), tokenizer))
    frequent = broadcast(spark, _collect_most_frequent(vocabulary, broadcast_bytes))
    df = texts.select(monotonically_increasing_id().alias("row"), "doc_id", "text")
    df = materialize(
        df.mapInArrow(
            partial(_count_frequent, tokenizer, frequent), _PARTIAL_COUNTS_SCHEMA
        )
    )
    rare_counts = (
        df.select("row", inline("rare"))
        .join(vocabulary.select("pre_token", "pieces"), "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens_expr = "frequent_tokens + zeroifnull(rare_tokens) AS n_tokens"
    return df.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", n_tokens_expr
    )


def _serialize_pre_tokens(tokenizer: FragmentTokenizer, fragment: str) -> bytes:
    return b"".join(
        [
            word.encode() + _PRE_TOKEN_TERMINATOR
            for word in tokenizer.pre_tokens(fragment)
        ]
    )


def _factorize_pre_tokens(
    tokenizer: FragmentTokenizer, texts: Texts
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's index into them, and each text's bounds."""
    serialized, fragment_codes, bounds = tokenizer.convert(
        texts, partial(_serialize_pre_tokens, tokenizer)
    )
    pre_token_lists = pc.split_pattern(serialized, _PRE_TOKEN_TERMINATOR)
    pre_tokens = pre_token_lists.flatten()
    pre_tokens = pre_tokens.filter(
        pc.greater(pc.binary_length(pre_tokens), 0)
    ).dictionary_encode()
    list_sizes = pre_token_lists.value_lengths().to_numpy() - 1
    sizes = list_sizes[fragment_codes]
    positions = np.repeat(
        lengths_to_bounds(list_sizes)[fragment_codes], sizes
    ) + local_indices(sizes)
    dictionary = pre_tokens.dictionary.cast(pa.binary())
    return (
        dictionary,
        pre_tokens.indices.to_numpy()[positions],
        lengths_to_bounds(sizes)[bounds],
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its number of ``occurrences`` and ``pieces``."""

    def count_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            dictionary, codes, _ = _factorize_pre_tokens(
                tokenizer.value, Texts.of(block["text"])
            )
            yield pa.record_batch(
                {"pre_token": dictionary, "occurrences": np.bincount(codes)}
            )

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer.value.library.model
        special_tokens = tokenizer.value.special
        for batch in batches:
            pre_tokens = batch["pre_token"].cast(pa.string()).to_pylist()
            piece_counts = [
                1 if word in special_tokens else len(model.tokenize(word))
                for word in pre_tokens
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))

    return (
        texts.mapInArrow(count_occurrences, "pre_token binary, occurrences bigint")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(count_pieces, "pre_token binary, occurrences bigint, pieces int")
    )


def _collect_most_frequent(vocabulary: DataFrame, byte_budget: int) -> pa.Table:
    """Collect the top frequency bands that fit in ``byte_budget``. There are at most 256 bands."""
    banded = vocabulary.withColumn("band", floor(4 * log2("occurrences")))
    band_sizes = banded.groupBy("band").agg(F.sum(octet_length("pre_token") + 8))
    selected_bands = []
    for band, size in sorted(band_sizes.collect(), reverse=True):
        byte_budget -= size
        if byte_budget >= 0:
            selected_bands.append(band)
    return (
        banded.filter(col("band").isin(selected_bands))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_frequent(
    tokenizer: Broadcast, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the piece counts of each text's frequent pre-tokens; emit frequencies for rare ones."""
    piece_lookup = dict(zip(*frequent.value.to_pydict().values()))
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        texts = Texts.of(block["text"])
        dictionary, codes, bounds = _factorize_pre_tokens(tokenizer.value, texts)
        pre_tokens = dictionary.to_numpy(zero_copy_only=False)
        piece_counts = np.array(
            [piece_lookup.get(word, -1) for word in pre_tokens], np.int32
        )[codes]
        is_rare = piece_counts < 0
        packed_keys = np.sort(
            parent_indices(np.diff(bounds))[is_rare] << 32 | codes[is_rare]
        )
        runs = run_bounds(packed_keys)
        row_indices, rare_codes = np.divmod(packed_keys[runs[:-1]], 2**32)
        entries = pa.StructArray.from_arrays(
            [dictionary.take(rare_codes), pa.array(np.diff(runs))],
            ["pre_token", "frequency"],
        )
        offsets = np.searchsorted(row_indices, np.arange(len(bounds))).astype(np.int32)
        yield pa.record_batch(
            {
                "row": block["row"],
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "frequent_tokens": sums(np.maximum(piece_counts, 0), bounds),
                "rare": pa.ListArray.from_arrays(offsets, entries),
            }
        )
