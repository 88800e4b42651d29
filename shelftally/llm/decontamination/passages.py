"""Overlapping text passages and their hashed TF-IDF vectors.

Each text is split into *halves* of :data:`HALF_PASSAGE_WORDS` words, and a passage is two
consecutive halves. A word's term frequency is the number of halves containing it, which limits the
effect of repetition.
"""

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftally.llm.common.arrays import (
    lengths_to_bounds,
    parent_indices,
    local_indices,
    run_bounds,
)
from shelftally.llm.common.text import Texts, byte_class, window_starts

HALF_PASSAGE_WORDS = 16
NUM_FEATURES = 2**15
# Pads unused slots in a half. No word maps to this feature, and its weight is 0.
PAD_FEATURE = 0
# Small enough for a batch's matrix rows to fit in the CPU cache.
_HALVES_PER_BATCH = 32
_ROWS_PER_BATCH = 1024
_PADDING_FACTOR = 1.5
_PACKED_DTYPE = np.dtype("<u2")
_WORD_BYTE_CLASS = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
# Non-ASCII spaces, dashes and quotation marks, and the UTF-8 lead bytes used to detect them.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}]"
_UNICODE_PUNCTUATION_LEAD_BYTES = b"\xc2", b"\xe2"


def hash_normalized_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text bounds, ignoring case and punctuation. Needs valid UTF-8."""
    lowercased = pc.utf8_lower(column)
    texts = Texts.of(lowercased)
    if any(lead_byte in texts.data for lead_byte in _UNICODE_PUNCTUATION_LEAD_BYTES):
        texts = Texts.of(
            pc.replace_substring_regex(lowercased, _UNICODE_PUNCTUATION_PATTERN, " ")
        )
    word_spans = texts.runs(_WORD_BYTE_CLASS)
    return texts.hashes(word_spans), word_spans.bounds


class Passages(NamedTuple):
    """The passages of a batch of texts.

    ``halves`` has one row of distinct features per half. For each passage, ``firsts`` is the index
    of its first half, ``rows`` the index of its text, and ``offsets`` its word offset in that text.
    """

    halves: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, bounds: np.ndarray) -> "Passages":
        """Build from :func:`hash_normalized_words`, covering every word even in short texts."""
        lengths = np.diff(bounds)
        half_bounds = lengths_to_bounds(
            np.where(lengths > 0, np.maximum(-(-lengths // HALF_PASSAGE_WORDS), 2), 0)
        )
        halves = np.full((half_bounds[-1], HALF_PASSAGE_WORDS), PAD_FEATURE, np.int32)
        slots = np.arange(len(words)) + np.repeat(
            HALF_PASSAGE_WORDS * half_bounds[:-1] - bounds[:-1], lengths
        )
        halves.ravel()[slots] = np.maximum(
            words & np.uint64(NUM_FEATURES - 1), PAD_FEATURE + 1
        )
        halves.sort(axis=1)
        halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = PAD_FEATURE
        return cls._of_halves(halves, half_bounds)

    @classmethod
    def unpacked(cls, column: pa.Array) -> "Passages":
        """Deserialize a column produced by :meth:`packed`."""
        data, bounds = Texts.of(column)
        halves = (
            np.frombuffer(data, _PACKED_DTYPE)
            .astype(np.int32)
            .reshape(-1, HALF_PASSAGE_WORDS)
        )
        return cls._of_halves(
            halves, bounds // (HALF_PASSAGE_WORDS * _PACKED_DTYPE.itemsize)
        )

    @classmethod
    def _of_halves(cls, halves: np.ndarray, half_bounds: np.ndarray) -> "Passages":
        starts, passage_bounds = window_starts(half_bounds, 2)
        counts = np.diff(passage_bounds)
        return cls(
            halves,
            starts,
            parent_indices(counts),
            HALF_PASSAGE_WORDS * local_indices(counts),
        )

    def packed(self, num_texts: int) -> pa.Array:
        """Serialize the halves into a binary array with one value per text."""
        counts = np.bincount(self.rows, minlength=num_texts)
        bounds = (
            lengths_to_bounds(counts + (counts > 0))
            * HALF_PASSAGE_WORDS
            * _PACKED_DTYPE.itemsize
        )
        buffers = [
            None,
            *map(pa.py_buffer, (bounds, self.halves.astype(_PACKED_DTYPE).tobytes())),
        ]
        return pa.Array.from_buffers(pa.large_binary(), num_texts, buffers).cast(
            pa.binary()
        )

    def features(self) -> np.ndarray:
        """Return one sorted feature row per passage. A feature in both halves appears twice."""
        return np.sort(
            np.hstack([self.halves[self.firsts], self.halves[self.firsts + 1]]), axis=1
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        features = self.features()
        squares = np.square(idf[features])
        cross_terms = squares[:, 1:] * (features[:, 1:] == features[:, :-1])
        return np.sqrt(squares.sum(axis=1) + 2 * cross_terms.sum(axis=1))

    def project(self, idf: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Project the normalized TF-IDF vectors onto ``axes``, whose rows must be IDF-weighted."""
        sums = self.sums(axes)
        sums /= self.norms(idf)[:, None]
        return sums

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of ``matrix`` indexed by each passage's features."""
        half_sums = np.empty((len(self.halves), matrix.shape[1]), np.float32)
        for start in range(0, len(half_sums), _HALVES_PER_BATCH):
            batch = slice(start, start + _HALVES_PER_BATCH)
            half_sums[batch] = _row_sums(matrix, self.halves[batch].T)
        return (half_sums[:-1] + half_sums[1:]).take(self.firsts, axis=0)

    def add_to_features(self, matrix: np.ndarray, vectors: np.ndarray) -> None:
        """Scatter-add each passage's vector to its feature rows (the transpose of :meth:`sums`)."""
        # The extra row stays 0 and is used to pad lists of halves to equal length.
        half_vectors = np.zeros((len(self.halves) + 1, matrix.shape[1]), np.float32)
        half_vectors[self.firsts + 1] = vectors
        half_vectors[:-1] += half_vectors[1:]
        features = self.halves.ravel().astype(np.min_scalar_type(NUM_FEATURES - 1))
        order = np.argsort(features, kind="stable")[
            np.count_nonzero(features == PAD_FEATURE) :
        ]
        postings = np.append(order // HALF_PASSAGE_WORDS, -1)
        bounds = run_bounds(features[order])
        # Batch together features that occur in a similar number of halves.
        widths = np.ceil(
            _PADDING_FACTOR
            ** np.ceil(np.log(np.diff(bounds)) / np.log(_PADDING_FACTOR))
        )
        width_order = np.argsort(widths, kind="stable")
        for start, end in pairwise(run_bounds(widths[width_order])):
            width = int(widths[width_order[start]])
            batch_size = max(_ROWS_PER_BATCH // (width + 2), 1)
            for batch in np.split(
                width_order[start:end], range(batch_size, end - start, batch_size)
            ):
                slots = bounds[batch] + np.arange(width)[:, None]
                half_indices = postings[np.where(slots < bounds[batch + 1], slots, -1)]
                rows = features[order[slots[0]]]
                sums = _row_sums(half_vectors, half_indices)
                sums += matrix.take(rows, axis=0)
                matrix[rows] = sums


def _row_sums(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows selected by each column of ``indices``, using a matrix product for speed."""
    rows = matrix.take(indices, axis=0)
    if len(indices) == 1:
        return rows[0]
    return (np.ones(len(indices), np.float32) @ rows.reshape(len(indices), -1)).reshape(
        rows.shape[1:]
    )
