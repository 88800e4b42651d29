"""Suffix array and longest common prefix (LCP) array construction for one shard of text."""

import numpy as np

from shelftally.llm.common.arrays import run_start_mask, sliding_uint64

# A suffix's rank, secondary sort key and position are packed into one 64-bit integer.
_FIELD_BITS = 21
_INITIAL_PREFIX_BYTES = 5
MAX_BYTES = 2**_FIELD_BITS - _INITIAL_PREFIX_BYTES
_STRIPE_SIZE = 64


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, as in Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes that
    tie on their first ``prefix_len`` bytes share a rank and are sorted by the rank of the suffix
    ``prefix_len`` bytes later. Suffixes with a unique rank are final and skipped in later passes.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    # Tied suffixes are ranked by their group's first index. Positions past the end of the text get
    # decreasing negative ranks.
    ranks = np.empty(size + _INITIAL_PREFIX_BYTES, np.int32)
    ranks[size:] = -1 - np.arange(_INITIAL_PREFIX_BYTES)
    active_indices = suffixes = np.arange(size)
    keys = (
        sliding_uint64(text)[:size].byteswap()
        >> np.uint64(64 - 8 * _INITIAL_PREFIX_BYTES)
    ).view(np.int64)
    prefix_len = _INITIAL_PREFIX_BYTES
    while len(active_indices):
        packed = keys << _FIELD_BITS | suffixes
        packed.sort()
        suffixes = packed & (2**_FIELD_BITS - 1)
        is_group_start = run_start_mask(packed >> _FIELD_BITS)
        active_ranks = np.maximum.accumulate(active_indices * is_group_start)
        suffix_array[active_indices], ranks[suffixes] = suffixes, active_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        active_indices = active_indices[tied]
        suffixes = suffixes[tied]
        next_ranks = (
            ranks.take(suffixes + prefix_len, mode="clip") + _INITIAL_PREFIX_BYTES
        )
        keys = active_ranks[tied] << _FIELD_BITS | next_ranks
        prefix_len *= 2
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each ``suffix_array`` entry's LCP with the previous entry, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): in text order, the LCP decreases by at most one byte from one
    suffix to the next. The scan is vectorized by processing many stripes of the text at once.
    """
    size = len(text)
    packed_bytes = sliding_uint64(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp_by_position = np.empty(size, np.int32)
    lcp = np.zeros(size // _STRIPE_SIZE + 1, np.int64)
    for step in range(min(_STRIPE_SIZE, size)):
        suffixes = np.arange(step, size, _STRIPE_SIZE)
        prev_suffixes = predecessors[step::_STRIPE_SIZE].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(suffixes, prev_suffixes), limit)
        lcp = np.clip(lcp[: len(suffixes)] - 1, 0, max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            active_lcp = lcp[active]
            diff_bits = (
                packed_bytes[suffixes[active] + active_lcp]
                ^ packed_bytes[prev_suffixes[active] + active_lcp]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lcp[active] = active_lcp = np.minimum(
                active_lcp + equal_bytes, max_lcp[active]
            )
            active = active[(equal_bytes == 8) & (active_lcp < max_lcp[active])]
        lcp_by_position[step::_STRIPE_SIZE] = lcp
    return lcp_by_position[suffix_array]
