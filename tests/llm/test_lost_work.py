"""Test that task failures and lost shuffle output do not change any operator's result."""

import pytest

from shelftally.llm.common.files import created
from tests.llm.test_queries import QUERIES
from tests.support.background import ahead_of_time
from tests.support.compare import to_tuples
from tests.support.losses import losing_work

CASES = [(query,) for query in QUERIES]


@pytest.fixture(scope="module")
def run(spark, sample):
    return lambda query: sorted(
        to_tuples(query(spark.newSession(), sample)), key=lambda row: row[:2]
    )


@pytest.fixture(scope="module")
def undisturbed(run) -> dict:
    with ahead_of_time(run, CASES) as get_result:
        return {query: get_result(query) for query in QUERIES}


@pytest.fixture(scope="module")
def disturbed(spark, run, undisturbed):
    with losing_work(spark) as injected_failures, ahead_of_time(
        run, CASES
    ) as get_result:
        yield get_result
    assert injected_failures


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_failure_recovery(undisturbed, disturbed, query):
    # Compare floats approximately, since their sums depend on aggregation order.
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in undisturbed[query]
    ]
    assert expected and disturbed(query) == expected


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    shard_path = tmp_path / "shard.bin"
    with created(f"file:{shard_path}") as file:
        file.write(b"whole")
    with pytest.raises(MemoryError), created(f"file:{shard_path}") as file:
        file.write(b"half")
        raise MemoryError
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == {
        shard_path: b"whole"
    }
