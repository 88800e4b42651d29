"""Overlap checks that verify a text window matches a benchmark item. Words can be any hashable."""

from collections.abc import Hashable, Sequence

Words = Sequence[Hashable]


def lcs_length(item: Words, text: Words) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel method (2004)."""
    position_masks: dict[Hashable, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word_mask in filter(None, map(position_masks.get, text)):
        matches = unmatched & word_mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(item) - unmatched.bit_count()


def ordered_overlap(item: Words, text: Words) -> float:
    """Return the largest fraction of the item found in order in a window 1.5 times its length.

    Without the window limit, a long enough text would match any item made of common words.
    """
    slack = len(item) // 2
    starts = range(0, max(len(text) - len(item), 0) + 1, max(slack // 4, 1))
    best_lcs = 0
    full_text_lcs = lcs_length(item, text)
    for start in starts:
        best_lcs = max(
            best_lcs, lcs_length(item, text[start : start + len(item) + slack])
        )
        if best_lcs == full_text_lcs:
            break
    return best_lcs / len(item)


def has_common_ngram(item: Words, text: Words, ngram_size: int) -> bool:
    """Return whether the item and text share a word n-gram. ``ngram_size`` must be at least 1."""
    item_ngrams = set(zip(*(item[shift:] for shift in range(ngram_size))))
    return not item_ngrams.isdisjoint(
        zip(*(text[shift:] for shift in range(ngram_size)))
    )
