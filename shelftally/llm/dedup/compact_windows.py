"""Task-local compact window generation, interval counting and passage alignment.

In the Cartesian tree of a text's token hashes, a node whose subtree spans ``left`` to ``right`` is
the min-hash of every passage that lies in that range and contains the node. A single *compact
window* therefore represents all of those passages. See Peng, Wang and Deng, "Near-duplicate
sequence search at scale for large language model memorization evaluation" (2023).
"""

import numpy as np

from shelftally.llm.common.arrays import lengths_to_bounds, run_start_mask, sliding_min

_LOW_32_MASK = 2**32 - 1


def _pack_hash_positions(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build non-negative keys that sort by the top 31 bits of the hash, then by position."""
    return (hashes >> np.uint64(33)).view(np.int64) << 32 | positions


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each element, or -1."""
    nearest = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values))
    while len(pending := pending[values[nearest[pending]] > values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
        pending = pending[nearest[pending] >= 0]
    return nearest


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``centre`` and ``right`` for tree nodes spanning at least ``width`` tokens.

    ``starts`` holds the valid passage start positions; each consecutive run belongs to one text.
    Only the top of each tree is built: its nodes are the sliding minima over ``width`` tokens.
    Each subtree is bounded by its nearest ancestors, which are the nearest smaller nodes. Ties
    resolve to the leftmost position.
    """
    keys = _pack_hash_positions(hashes, np.arange(len(hashes)))
    minima = sliding_min(keys, width)[starts]
    nodes = minima[run_start_mask(minima)]
    centres = nodes & _LOW_32_MASK
    prev_smaller = np.append(centres, -1)[_find_previous_smaller(nodes)]
    next_smaller = np.append(centres[::-1], len(hashes))[
        _find_previous_smaller(nodes[::-1])
    ][::-1]
    is_text_start = np.diff(starts, prepend=-2) > 1
    first_tokens = starts[is_text_start]
    last_tokens = starts[np.roll(is_text_start, -1)] + width - 1
    text_idx = np.searchsorted(first_tokens, centres, "right") - 1
    return (
        np.maximum(prev_smaller + 1, first_tokens[text_idx]),
        centres,
        np.minimum(next_smaller - 1, last_tokens[text_idx]),
    )


def find_covered_ranges(
    groups: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    min_weight: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges where a group's interval weights sum to at least ``min_weight``.

    Returns the group, start and end of each range.
    """
    events = np.concatenate([groups << 32 | starts, groups << 32 | ends])
    order = np.argsort(events)
    events = events[order]
    coverage = np.cumsum(np.concatenate([weights, -weights])[order])
    is_run_end = np.roll(run_start_mask(events), -1)
    crossings = events[is_run_end][
        np.diff(coverage[is_run_end] >= min_weight, prepend=False)
    ]
    return (
        crossings[::2] >> 32,
        crossings[::2] & _LOW_32_MASK,
        crossings[1::2] & _LOW_32_MASK,
    )


def align_tokens(
    source: np.ndarray, target: np.ndarray, shift: int | np.ndarray, width: int
) -> np.ndarray:
    """Return the index of each source token's match in ``target``, or -1 if it has none.

    The match is the equal token closest to the source position plus ``shift``. No target token is
    matched twice within one passage.
    """
    if not len(target):
        return np.full(len(source), -1)
    target_keys = np.sort(_pack_hash_positions(target, np.arange(len(target))))
    query_keys = _pack_hash_positions(
        source, np.maximum(np.arange(len(source)) + shift, 0)
    )
    insert_idx = np.searchsorted(target_keys, query_keys)
    above = target_keys.take(insert_idx, mode="clip")
    below = target_keys.take(insert_idx - 1, mode="clip")
    nearest = (
        np.where(abs(above - query_keys) <= abs(below - query_keys), above, below)
        & _LOW_32_MASK
    )
    alignment = np.where(target[nearest] == source, nearest, -1)
    order = np.argsort(alignment, kind="stable")
    alignment[
        order[1:][(np.diff(alignment[order]) == 0) & (np.diff(order) < width)]
    ] = -1
    return alignment


def similar_passage_mask(
    alignment: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Flag passages whose Jaccard similarity to their aligned range is at least ``threshold``."""
    cumulative_matches = lengths_to_bounds(alignment >= 0)
    intersection = cumulative_matches[width:] - cumulative_matches[:-width]
    first = sliding_min(np.where(alignment < 0, _LOW_32_MASK, alignment), width)
    last = -sliding_min(-alignment, width)
    union = width + np.maximum(last - first + 1, width) - intersection
    return intersection >= threshold * union - 1e-9
