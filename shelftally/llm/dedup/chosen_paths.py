"""Chosen-path trees over MinHash sketches.

Each node samples ``1 / threshold`` sketch positions on average and routes each document to a child
keyed by its token at that position. Two documents with similarity ``threshold`` share one child on
average and tend to keep colliding, while less similar pairs quickly diverge. See
Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

A node is identified by the hash of its path, so every task samples the same positions for it.
"""

from itertools import count
from math import comb

import numpy as np

from shelftally.llm.common.arrays import mix64, local_indices
from shelftally.llm.dedup.shingle_sets import SKETCH_SIZE


def descend_trees(
    sketches: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    threshold: float,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Descend ``levels`` levels from ``nodes`` and return the resulting sketch rows and nodes."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    nodes = nodes.astype(np.uint64)
    for _ in range(levels):
        branch_counts = int(min_branches) + (
            mix64(nodes, 1) < extra_branch_prob * 2.0**64
        )
        rows = np.repeat(rows, branch_counts)
        branch_hashes = mix64(
            np.repeat(nodes, branch_counts)
            + local_indices(branch_counts).astype(np.uint64),
            2,
        )
        nodes = mix64(
            branch_hashes + sketches[rows, branch_hashes % np.uint64(SKETCH_SIZE)], 3
        )
    return rows, nodes.view(np.int64)


def trees_for_recall(threshold: float, recall: float, depth: int) -> int:
    """Return the minimum number of trees needed to reach the target ``recall``.

    Recall is the probability that a pair with similarity ``threshold`` shares a node at ``depth``.
    """
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array([float(comb(SKETCH_SIZE, k)) for k in match_counts])
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    miss_prob = np.zeros(len(match_counts))
    for _ in range(depth):
        branch_miss_prob = 1 - match_counts / SKETCH_SIZE * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    return next(
        num_trees
        for num_trees in count(1)
        if match_pmf @ miss_prob**num_trees <= 1 - recall
    )
