"""Test the operators against brute-force results, using inputs with a hot key and nulls."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelftally.operators.filters import keep_where
from shelftally.operators.graphs import connected_components, find_roots
from shelftally.operators.grouping import most_frequent, get_first_per_key
from shelftally.operators.joins import BROADCAST_LIMIT_SETTING, Dimension, mark_members
from shelftally.operators.ranking import (
    add_row_number_by_keys,
    number_rows,
    add_running_sums,
    get_top_n_per_group,
)
from shelftally.operators.unions import union_with_label
from tests.support.compare import assert_same_rows

_random = random.Random(3)
FACTS = [
    (
        line,
        _random.choice(["hot"] * 6 + [None, *"abcdefghijk"]),
        _random.randrange(-5, 9),
    )
    for line in _random.sample(range(10_000), 3_000)
]
LOOKUP = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]


@pytest.fixture(scope="module", params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts(session):
    return session.createDataFrame(
        FACTS, "line bigint, key string, amount bigint"
    ).cache()


def get_ordered_groups():
    groups = defaultdict(list)
    for row in sorted(FACTS):
        groups[row[1]].append(row)
    return groups.values()


def test_row_numbers_are_consecutive(facts):
    expected = [
        (*row, row_num)
        for row_num, row in enumerate(sorted(FACTS, reverse=True), start=1)
    ]
    assert_same_rows(number_rows(facts, [desc("line")], "place"), expected)


def test_row_numbers_restart_per_group(facts):
    expected = [
        (*row[1:], row_num)
        for rows in get_ordered_groups()
        for row_num, row in enumerate(rows, start=1)
    ]
    assert_same_rows(
        number_rows(facts, ["line"], "place", ["key"], drop=["line"]), expected
    )


def test_running_sums_accumulate_across_partitions(facts):
    expected = []
    for rows in get_ordered_groups():
        sums = list(accumulate(amount for *_, amount in rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(rows, sums)
        ]
    assert_same_rows(
        add_running_sums(facts, ["line"], ["key"], {"sum": col("amount")}), expected
    )


@pytest.mark.parametrize("count", [3, 1_001])
def test_top_n_per_group(facts, count):
    expected = [
        (*row, rank)
        for rows in get_ordered_groups()
        for rank, row in enumerate(rows[:count], 1)
    ]
    assert_same_rows(
        get_top_n_per_group(facts, ["line"], "place", ["key"], count), expected
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_broadcast_and_salted_joins_return_all_matches(
    session, facts, match_nulls, monkeypatch
):
    monkeypatch.setattr("shelftally.operators.joins.HOT_KEY_SAMPLE", 1.0)

    def get_matches(key):
        return [
            value
            for lookup_key, value in LOOKUP
            if lookup_key == key and (match_nulls or key)
        ]

    lookup_df = session.createDataFrame(LOOKUP, "key string, value bigint")
    dimension = Dimension(lookup_df, ["key"], match_nulls, row_id="value")
    expected_joined = [
        (*fact, value) for fact in FACTS for value in get_matches(fact[1]) or [None]
    ]
    assert_same_rows(dimension.attach(facts, "left", spread_by="line"), expected_joined)
    expected_unmatched = [fact for fact in FACTS if not get_matches(fact[1])]
    assert_same_rows(
        dimension.attach(facts, "left_anti", spread_by="line"), expected_unmatched
    )
    assert_same_rows(
        dimension.unmatched(facts), LOOKUP[-1:] if match_nulls else LOOKUP[-2:]
    )


@pytest.mark.parametrize("hot_side", ["lines", "rows"])
def test_hot_key_on_either_join_side_is_spread_across_partitions(spark, hot_side):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(60_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 5000)")
    unique_df = session.range(5_000).selectExpr("id", "id AS key")
    fact_df, lookup_df = (
        (skewed_df, unique_df) if hot_side == "lines" else (unique_df, skewed_df)
    )
    dimension = Dimension(lookup_df.toDF("row", "key"), ["key"], row_id="row")
    joined_df = dimension.attach(fact_df.toDF("line", "key"), "left", spread_by="line")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 8


def test_only_tables_below_size_limit_are_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    df = session.range(100).selectExpr("id AS key", "repeat('x', 200) AS note")
    assert Dimension(df.drop("note"), ["key"]).small
    assert not Dimension(df, ["key"]).small


def test_mark_members_does_not_duplicate_rows(session, facts):
    members_df = session.createDataFrame(LOOKUP, "key string, value bigint").select(
        "key"
    )
    expected = [(*fact, int(fact[1] in ("hot", "a", None))) for fact in FACTS]
    assert_same_rows(mark_members(facts, members_df, "listed"), expected)


def test_first_per_key_returns_entire_first_row(spark):
    rows = [(2, "a", "late"), (1, "a", None), (0, None, "no key"), (5, "b", "only")]
    df = spark.createDataFrame(rows, "row_id bigint, key string, note string")
    assert_same_rows(get_first_per_key(df, ["key"]), [("a", 1, None), ("b", 5, "only")])


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("c", 4), ("b", 4), ("a", 1)], "cell string, n int"
    )
    assert counts_df.agg(most_frequent("cell", "n")).first()[0] == "b"


def test_keep_where_drops_false_and_null_like_a_filter(facts):
    condition = col("key") != "hot"
    assert_same_rows(keep_where(facts, condition), facts.filter(condition))


def test_union_with_label_aligns_columns_by_name(spark):
    dfs = {
        "x": spark.sql("SELECT 1 AS a, 2 AS b"),
        "y": spark.sql("SELECT 3 AS c, 4 AS a"),
    }
    assert_same_rows(
        union_with_label(dfs, "origin"), [("x", 1, 2, None), ("y", 4, None, 3)]
    )


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(1_000), 400)
    path = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], leaf) for leaf in star * 2],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(group))
        for group in (path, star, cycle)
        for node in set(group) - {min(group)}
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_find_roots_handles_long_paths_cycles_and_unknown_parents(spark):
    rng = random.Random(8)
    parents = {node: rng.choice([None, *range(130)]) for node in range(120)}
    chain = rng.sample(range(200, 300), 100)
    parents |= dict(zip(chain, [*chain[1:], chain[60]])) | {
        500: 500,
        501: 502,
        502: 501,
    }

    def find_root_and_depth(node):
        path = [node]
        while (parent := parents.get(path[-1])) is not None and parent not in path:
            path.append(parent)
        root = path[-1] if parent is None else min(path[path.index(parent) :])
        return root, path.index(root)

    expected = [(node, *find_root_and_depth(node)) for node in parents]
    assert max(Counter(root for _, root, _ in expected).values()) >= 100
    df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert_same_rows(find_roots(df), expected)


@pytest.mark.parametrize("sampled", ["true", "line % 50 = 0", "false"])
def test_row_number_by_keys_is_independent_of_sample(spark_at_scale, sampled):
    df = spark_at_scale.range(600).selectExpr(
        "nullif(id % 7 DIV 3, 1) AS key", "-id AS line"
    )
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.key is None, row.key, row.line)
    )
    numbered_df = add_row_number_by_keys(
        df, ["key", "line"], "place", df.filter(sampled)
    )
    assert_same_rows(
        numbered_df,
        [(*row, row_num) for row_num, row in enumerate(sorted_rows, start=1)],
    )
    if sampled == "true":
        assert_same_rows(
            numbered_df.groupBy(spark_partition_id()).count(), enumerate([120] * 5)
        )
