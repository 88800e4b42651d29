"""Compare sketch estimates to exact counts, and frequent category sets to a brute-force search."""

import math
from bisect import bisect_left
from collections import Counter

import pytest

from shelftally import jobs
from tests.support.compare import run_reference_sql
from tests.support.tables import make_sales_line, write_tables


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def setup(request, spark, spark_at_scale):
    source = request.getfixturevalue(request.param)
    lines = run_reference_sql("programme_sales", source).to_pylist()
    return spark_at_scale if request.param == "messy" else spark, source, lines


def assert_estimates_are_close(estimates, buyers_by_key):
    assert set(estimates) == set(buyers_by_key)
    for key, (line_count, estimate) in estimates.items():
        assert line_count == len(buyers_by_key[key])
        assert estimate == pytest.approx(len(set(buyers_by_key[key])), rel=0.05, abs=2)


def assert_hot_keys_detected(spark, source):
    sales = run_reference_sql("typed_sales", source)
    keys = {
        column: sales[column].drop_null().to_pylist()
        for column in ("cnpj", "ean_regular")
    }
    exact_counts = Counter((column, key) for column in keys for key in keys[column])
    hot_keys = {
        row[:2]: row[2:] for row in jobs.approx_heavy_keys(spark, source).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(sales)
    } <= set(hot_keys)
    for key, (estimate, total_lines) in hot_keys.items():
        assert total_lines == len(sales) and exact_counts[key] >= 0.004 * len(sales)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(sales)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_buyer_id(n):
        return "heavy" if n % 200 == 0 else "light" if n % 260 == 1 else f"store {n}"

    lines = [
        make_sales_line(n, 202601, make_buyer_id(n), f"E{n}" if n % 3 else None, 1)
        for n in range(60_000)
    ]
    assert_hot_keys_detected(spark, write_tables(tmp_path, {"sellout_lines": lines}))
