"""The algorithms that run inside tasks, against plain loops."""

import bisect
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.llm.common.parcels import pack_records, unpack_records
from shelftally.llm.common.text import Texts, window_starts
from shelftally.llm.decontamination.evidence import lcs_length
from shelftally.llm.dedup.chosen_paths import descend_trees, trees_for_recall
from shelftally.llm.dedup.compact_windows import compact_windows, find_covered_ranges
from shelftally.llm.dedup.components import build_star_edges
from shelftally.llm.dedup.shingle_sets import ShingleSets
from shelftally.llm.dedup.suffix_array import build_lcp_array, build_suffix_array
from shelftally.llm.lm.elias_fano import EliasFano, encode
from shelftally.llm.quality.robust_covariance import chi_square_quantile
from shelftally.llm.tokens.perfect_hash import PerfectHash
from tests.llm.corpus import split_words

hypothesis_settings = settings(deadline=None, max_examples=150)


@hypothesis_settings
@given(
    st.lists(
        st.text("ab \n\té\0", max_size=60) | st.text("ab", max_size=50), max_size=6
    )
)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    joined = Texts.of(pa.array(["sliced off", *texts], pa.string())[1:])
    spans = joined.runs()
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(spans.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = joined.hashes(spans).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_packed_records_come_back(count):
    dtype = np.dtype([("key", "<i8"), ("small", "u1")])
    values = np.frombuffer(
        np.random.default_rng(0).bytes(count * dtype.itemsize), dtype
    )
    assert np.array_equal(unpack_records(pack_records(values), dtype), values)


@hypothesis_settings
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 40]), max_size=30),
    st.integers(1, 99),
)
def test_suffix_array_and_common_prefixes(parts, limit):
    text = b"".join(parts)
    order = build_suffix_array(text)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    shared = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, order, limit).tolist() == [
        min(n, limit) for n in shared
    ]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=3),
    st.integers(2, 6),
)
def test_compact_windows_are_the_wide_nodes_of_the_cartesian_trees(texts, width):
    values = [value for text in texts for value in text]
    bounds = np.cumsum([0, *map(len, texts)])

    def nodes(left, right):
        if right - left + 1 < width:
            return []
        centre = min(range(left, right + 1), key=values.__getitem__)
        return [
            *nodes(left, centre - 1),
            (left, centre, right),
            *nodes(centre + 1, right),
        ]

    hashes = np.array(values, np.uint64) << np.uint64(40)
    found = compact_windows(hashes, window_starts(bounds, width)[0], width)
    assert list(zip(*found)) == [
        n for a, b in zip(bounds, bounds[1:]) for n in nodes(a, b - 1)
    ]


def test_covered_ranges_join_where_intervals_touch():
    groups, starts, ends = np.array([[0, 0, 0, 1, 1], [0, 2, 5, 0, 3], [9, 5, 7, 3, 6]])
    assert list(
        zip(*find_covered_ranges(groups, starts, ends, np.ones(5, int), 2))
    ) == [(0, 2, 7)]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2**45) | st.integers(0, 20)),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_access_and_successors(values, others):
    values.sort()
    sequence = EliasFano(encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [*others, *values, *(value + 1 for value in values)]
    expected = [bisect.bisect_left(values, target) for target in targets]
    assert sequence.successors(np.array(targets, np.int64)).tolist() == expected


def test_elias_fano_is_near_its_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**10, 10_000))
    assert 8 * len(encode(values)) / len(values) < 12.1


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_perfect_hash_is_minimal_and_small(count):
    keys = np.column_stack(np.divmod(np.arange(count) - 7, 3))
    function = PerfectHash.of(keys)
    assert sorted(function.slots(keys)) == list(range(count))
    assert 64 * len(function.words) <= 3.5 * count + 64


def test_perfect_hash_refuses_repeated_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.zeros((2, 2), np.int64))


@hypothesis_settings
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_common_subsequence(item, text):
    row = [0] * (len(text) + 1)
    for letter in item:
        above, row = row, [0]
        for place, other in enumerate(text):
            row.append(
                above[place] + 1 if letter == other else max(row[-1], above[place + 1])
            )
    assert lcs_length(item, text) == row[-1]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_stars_connect_what_the_links_connect(links):
    smallest = {node: node for link in links for node in link}
    for _ in links:
        for one, other in links:
            smallest[one] = smallest[other] = min(smallest[one], smallest[other])
    found = build_star_edges(*np.array(links, np.int64).reshape(-1, 2).T).to_pydict()
    assert dict(zip(*found.values())) == {
        n: low for n, low in smallest.items() if n != low
    }


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_trees_reach_their_recall_on_pairs_at_the_threshold(recall):
    pairs, depth = 1500, 8
    texts = [
        " ".join(f"{n}-{k + s}" for k in range(90))
        for n in range(pairs)
        for s in (0, 10)
    ]
    sketches = ShingleSets.of(Texts.of(pa.array(texts)), 1).sketches()
    trees = trees_for_recall(0.8, recall, depth)
    rows, nodes = descend_trees(
        sketches, *np.divmod(np.arange(len(texts) * trees), trees), 0.8, depth
    )
    sides = [
        set(zip(rows[rows % 2 == side] // 2, nodes[rows % 2 == side]))
        for side in (0, 1)
    ]
    missed = 1 - len({pair for pair, _ in sides[0] & sides[1]}) / pairs
    assert missed <= 1.5 * (1 - recall)


def test_chi_square_quantiles_match_the_tables():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
