"""Task-local shingle sets, with MinHash sketches and exact Jaccard comparison within a tile."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelftally.llm.common.arrays import (
    lengths_to_bounds,
    run_start_mask,
    mix64,
    parent_indices,
    run_bounds,
    sums,
)
from shelftally.llm.common.text import Texts, shingle_hashes, window_starts

SKETCH_SIZE = 128
_PERMUTATIONS = mix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | np.uint32(1)
_COLUMNS_PER_BATCH = 4096


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes for each text in a batch."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles, ignoring ASCII case.

        A text with at least one but fewer than ``width`` words is padded to a single shingle.
        """
        texts = texts.lower()
        words = texts.runs()
        word_counts = np.diff(words.bounds)
        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded = np.insert(texts.hashes(words), np.repeat(words.bounds[1:], padding), 0)
        starts, bounds = window_starts(lengths_to_bounds(word_counts + padding), width)
        values = shingle_hashes(padded, width)[starts]
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        is_distinct = run_start_mask(values, parent_indices(np.diff(bounds)))
        return cls(values[is_distinct], lengths_to_bounds(sums(is_distinct, bounds)))

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint for each set as a pair of 64-bit hashes."""
        hash_arrays = self.values, mix64(self.values)
        return np.column_stack(
            [sums(values, self.bounds, np.uint64) for values in hash_arrays]
        )

    def sketches(self) -> np.ndarray:
        """Return each set's MinHash sketch: the low 16 bits of :data:`SKETCH_SIZE` min-hashes."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        hashes32 = self.values.astype(np.uint32)
        starts = self.bounds[non_empty]
        sketches = np.zeros((len(self.bounds) - 1, SKETCH_SIZE), np.uint16)
        for column, multiplier in enumerate(_PERMUTATIONS):
            sketches[non_empty, column] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        return sketches

    def similar_pairs(
        self, is_left: np.ndarray, is_right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (left, right) index pairs with a Jaccard similarity of at least ``threshold``.

        Self-pairs are excluded. Intersection sizes are computed by multiplying binary incidence
        matrices over the shingles that both sides share.
        """
        sizes = np.diff(self.bounds)
        order = np.argsort(self.values, kind="stable")
        set_indices = parent_indices(sizes)[order]
        runs = run_bounds(self.values[order])
        counts = np.diff(runs)
        is_shared = (counts > 1) & (
            sums(is_left[set_indices], runs) * sums(is_right[set_indices], runs) > 0
        )
        set_indices = set_indices[np.repeat(is_shared, counts)]
        counts = counts[is_shared]
        runs = lengths_to_bounds(counts)
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_right)
        intersection = np.zeros((len(left), len(right)), np.int64)
        for offset in range(0, len(counts), _COLUMNS_PER_BATCH):
            batch_counts = counts[offset : offset + _COLUMNS_PER_BATCH]
            incidence = np.zeros((len(sizes), len(batch_counts)), np.float32)
            incidence[
                set_indices[runs[offset] : runs[offset + len(batch_counts)]],
                parent_indices(batch_counts),
            ] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        rows, columns = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        is_different = left[rows] != right[columns]
        return left[rows[is_different]], right[columns[is_different]]
