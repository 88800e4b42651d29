"""Per-document text statistics. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from shelftally.llm.common.arrays import copies, mix64, parent_indices, sums
from shelftally.llm.common.text import (
    Spans,
    Texts,
    byte_class,
    shingle_hashes,
    iter_text_blocks,
    window_starts,
)

REPEAT_WINDOW = 3
_BLOCK_BYTES = 2**17
_NOT_LINE_BREAK = byte_class(b"\n", negated=True)
# Byte classes to count. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": byte_class([*b" \t\n\v\f\r", *range(0x80, 0xC0)], negated=True),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_digits": byte_class(string.digits.encode()),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the :data:`STATISTICS` columns.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once in the text, including the first occurrence.
    """
    fields = [StructField(name, LongType()) for name in STATISTICS]
    return texts.mapInArrow(
        _compute_batch_statistics, StructType([*texts.drop("text").schema, *fields])
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_counts = [
            _compute_counts(Texts.of(block["text"]))
            for block in iter_text_blocks([batch], _BLOCK_BYTES)
        ]
        result = batch.drop_columns(["text"])
        for name, chunks in zip(STATISTICS, zip(*block_counts)):
            result = result.append_column(name, pa.array(np.concatenate(chunks)))
        if block_counts:
            yield result


def _compute_counts(texts: Texts) -> list[np.ndarray]:
    words = texts.runs()
    return [
        np.diff(words.bounds),
        *(
            sums(texts.mask(byte_set), texts.bounds)
            for byte_set in _COUNTED_BYTES.values()
        ),
        *_count_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def _salt_hashes_by_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their text's index so that they only match within the same text."""
    return hashes + mix64(np.arange(len(bounds)))[parent_indices(np.diff(bounds))]


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.runs(_NOT_LINE_BREAK)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    _, is_duplicate = copies(_salt_hashes_by_text(texts.hashes(lines), lines.bounds))
    return sums(has_word, lines.bounds), sums(has_word & is_duplicate, lines.bounds)


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    starts, bounds = window_starts(words.bounds, REPEAT_WINDOW)
    window_hashes = shingle_hashes(texts.hashes(words), REPEAT_WINDOW)[starts]
    is_repeated, _ = copies(_salt_hashes_by_text(window_hashes, bounds))
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return sums(is_covered, words.bounds)
