"""Vectorized upper bounds on the overlap between text windows and benchmark items.

Words are compared on only a few bits of their hash. Collisions can cause false positives but never
false negatives, so any pair rejected here would also fail the exact comparison.
"""

import numpy as np

from shelftally.llm.common.arrays import parent_indices, local_indices

# An item's word positions must fit in one 64-bit mask. The other two limits bound memory usage.
MAX_ITEM_WORDS = 64
MAX_WINDOW_WORDS = 256
PAIRS_PER_BATCH = 512
_NUM_BUCKETS = 1024

# Word hashes, plus each pair's start and end offsets into them.
Parts = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_match_masks(items: Parts, windows: Parts) -> np.ndarray:
    """Return bitmasks of the item positions each window word may match, one column per pair."""
    words, starts, ends = items
    starts, first_indices, table_indices = np.unique(
        starts, return_index=True, return_inverse=True
    )
    lengths = ends[first_indices] - starts
    item_indices = parent_indices(lengths)
    word_offsets = local_indices(lengths)
    masks = np.zeros(len(starts) * _NUM_BUCKETS, np.uint64)
    slots = item_indices * _NUM_BUCKETS + _to_buckets(
        words[starts[item_indices] + word_offsets]
    )
    np.bitwise_or.at(masks, slots, np.uint64(1) << word_offsets.astype(np.uint64))

    words, starts, ends = windows
    positions = starts + np.arange((ends - starts).max(initial=0))[:, None]
    slots = _to_buckets(words.take(positions, mode="clip"))
    slots += table_indices * _NUM_BUCKETS
    return masks.take(slots) * (positions < ends)


def lcs_upper_bound(match_masks: np.ndarray) -> np.ndarray:
    """Return an upper bound on each pair's LCS length, given :func:`build_match_masks` output."""
    unmatched = ~np.zeros(match_masks.shape[1], np.uint64)
    for word_masks in match_masks:
        matches = unmatched & word_masks
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).astype(np.int64)


def may_have_common_ngram(match_masks: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return whether each pair may share an n-gram, given :func:`build_match_masks` output."""
    run_length = 1
    while run_length < ngram_size:
        step = min(run_length, ngram_size - run_length)
        match_masks = (match_masks[:-step] << np.uint64(step)) & match_masks[step:]
        run_length += step
    return match_masks.any(axis=0)


def _to_buckets(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & (_NUM_BUCKETS - 1)
