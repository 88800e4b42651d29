"""Trigram trie shards with Elias-Fano encoded levels and 8-bit quantized probabilities.

Each level stores the children of all nodes in the previous level, in order. ``pointers`` holds the
offset of each parent's first child. Word ids are sorted only among siblings, so each id is offset
by the last value stored for the previous parent, making the whole level monotonic. See Pibiri and
Venturini, "Efficient data structures for massive n-gram datasets" (2017).
"""

from collections.abc import Mapping

import numpy as np

from shelftally.llm.common.arrays import run_start_mask, make_records, run_bounds, sums
from shelftally.llm.lm.elias_fano import EliasFano, encode
from shelftally.llm.lm.vocabulary import Unigrams

TRIGRAM_DTYPE = np.dtype(
    [("first", "<u4"), ("second", "<u4"), ("third", "<u4"), ("count", "<i8")]
)
REQUEST_DTYPE = np.dtype(
    [("first", "<u4"), ("second", "<u4"), ("third", "<u4"), ("place", "<u4")]
)
RESPONSE_DTYPE = np.dtype(
    [("place", "<u4"), ("bigram", "u1"), ("backoff", "u1"), ("trigram", "u1")]
)

# Code c decodes to 10 ** -(c / 64) ** 2, so one byte has fine resolution near 1 and reaches 1e-16.
_CODES_PER_ROOT = 64
PROBABILITY_CODEBOOK = 10.0 ** -((np.arange(256) / _CODES_PER_ROOT) ** 2)
_CERTAIN, _IMPOSSIBLE = 0, 255


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the nearest code in :data:`PROBABILITY_CODEBOOK`."""
    roots = np.sqrt(np.abs(np.log10(probabilities.astype(np.float32))))
    return np.minimum(np.rint(_CODES_PER_ROOT * roots), _IMPOSSIBLE).astype(np.uint8)


def sum_trigram_counts(trigrams: np.ndarray) -> np.ndarray:
    """Return the distinct trigrams in ascending order, with their counts summed."""
    bigram_keys = (
        trigrams["first"].astype(np.uint64) << np.uint64(32) | trigrams["second"]
    )
    bigram_order = np.argsort(bigram_keys, kind="stable")
    trigram_keys = (
        np.cumsum(run_start_mask(bigram_keys[bigram_order])) << 32
        | trigrams["third"][bigram_order]
    )
    trigram_order = np.argsort(trigram_keys, kind="stable")
    order = bigram_order[trigram_order]
    bounds = run_bounds(trigram_keys[trigram_order])
    distinct = trigrams.take(order[bounds[:-1]])
    distinct["count"] = sums(trigrams["count"][order], bounds)
    return distinct


def _encode_level(
    name: str, words: np.ndarray, pointers: np.ndarray
) -> dict[str, np.ndarray]:
    deltas = np.diff(words.astype(np.int64), prepend=0)
    first_children = pointers[pointers < len(words)]
    deltas[first_children] = words[first_children].astype(np.int64) + 1
    prefix_sums = np.append(0, np.cumsum(deltas))
    return {f"{name}_pointers": encode(pointers), f"{name}_words": encode(prefix_sums)}


def build_trie(
    trigrams: np.ndarray, unigrams: Unigrams, discount: float
) -> dict[str, np.ndarray]:
    """Build a shard's arrays from the output of :func:`sum_trigram_counts`.

    ``trigrams`` must include every trigram whose bigram prefix belongs to the shard.
    """
    first, second, third, counts = (trigrams[name] for name in TRIGRAM_DTYPE.names)
    bigram_bounds = run_bounds(first, second)
    first = first[bigram_bounds[:-1]]
    second = second[bigram_bounds[:-1]]
    unigram_bounds = run_bounds(first)
    bigram_counts = sums(counts, bigram_bounds)
    n_continuations = np.diff(bigram_bounds)
    return {
        **_encode_level(
            "first", first[unigram_bounds[:-1]], np.array([0, len(unigram_bounds) - 1])
        ),
        **_encode_level("second", second, unigram_bounds),
        **_encode_level("third", third, bigram_bounds),
        "bigram": quantize(unigrams.smoothed_bigrams(first, second, bigram_counts)),
        "backoff": quantize(discount * n_continuations / bigram_counts),
        "trigram": quantize(
            (counts - discount) / np.repeat(bigram_counts, n_continuations)
        ),
    }


class Trie:
    """A trie shard backed by the memory-mapped arrays from :func:`build_trie`."""

    def __init__(self, arrays: Mapping[str, np.ndarray], unigrams: Unigrams) -> None:
        self._arrays, self._unigrams = arrays, unigrams
        self._levels = {
            name: (
                EliasFano(arrays[f"{name}_pointers"]),
                EliasFano(arrays[f"{name}_words"]),
            )
            for name in ("first", "second", "third")
        }

    def _descend(
        self, level: str, requests: np.ndarray, rows: np.ndarray, parents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``rows`` whose word is a child of their parent node, and the child nodes."""
        pointers, words = self._levels[level]
        targets = words[pointers[parents]] + requests[level][rows] + 1
        positions = words.successors(targets)
        in_child_range = positions <= pointers[parents + 1]
        matches = np.flatnonzero(
            in_child_range & (words[positions * in_child_range] == targets)
        )
        return rows[matches], positions[matches] - 1

    def answer(self, requests: np.ndarray) -> np.ndarray:
        """Look up the quantized ``bigram``, ``backoff`` and ``trigram`` values for each request.

        Once decoded, ``P(second | first) = bigram`` and
        ``P(third | first, second) = trigram + backoff * P(third | second)``.
        """
        responses = make_records(
            RESPONSE_DTYPE,
            place=requests["place"],
            backoff=_CERTAIN,
            trigram=_IMPOSSIBLE,
        )
        rows = np.arange(len(requests))
        root = np.zeros(1, np.int64)
        rows, nodes = self._descend("first", requests, rows, root)
        rows, nodes = self._descend("second", requests, rows, nodes)
        for name in ("bigram", "backoff"):
            responses[name][rows] = self._arrays[name][nodes]
        unseen = np.ones(len(requests), bool)
        unseen[rows] = False
        first = requests["first"][unseen]
        second = requests["second"][unseen]
        responses["bigram"][unseen] = quantize(
            self._unigrams.smoothed_bigrams(first, second, 0)
        )
        rows, nodes = self._descend("third", requests, rows, nodes)
        responses["trigram"][rows] = self._arrays["trigram"][nodes]
        return responses
