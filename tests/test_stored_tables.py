"""Test versioned tables with atomic commits."""

from unittest.mock import patch

import pytest

from shelftally.sinks import versioned
from shelftally.sinks.versioned import AppendTable, KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.stops import stop_while_writing

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_append_is_idempotent_per_version(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.latest_version() is None
    table.append(0, rows(("a", 1)))
    table.append(1, rows(("a", 2)))
    assert_same_rows(table.append(1, rows(("replayed", 3))), [("a", 2)])
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    assert_same_rows(table.read(as_of=0), [("a", 1)])


@pytest.mark.parametrize(("max_changes", "snapshots"), [(20, 0), (2, 1), (1, 2)])
def test_replace_overwrites_or_deletes_all_rows_for_key(
    spark, rows, tmp_path, max_changes, snapshots
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=max_changes)
    table.replace(0, rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.replace(1, rows(("a", 6), (None, 7)), cleared=rows(("a", 0), ("b", 0)))
    table.replace(2, rows(("b", 8), ("b", 8)), cleared=rows(("c", 0)))
    table.replace(3, rows(("d", 9)))
    assert_same_rows(table.read(), [("a", 6), (None, 7), ("b", 8), ("b", 8), ("d", 9)])
    assert_same_rows(table.read(as_of=1), [("a", 6), (None, 7), ("c", 5)])
    keys_df = rows(("b", 0), ("b", 0), ("c", 0), (None, 0)).select("key")
    assert_same_rows(table.look_up(keys_df), [(None, 7), ("b", 8), ("b", 8)])
    assert len(list(tmp_path.glob("*/*.snapshot"))) == snapshots


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(0, rows(("a", 1)))
    with stop_while_writing(table.path):
        table.replace(1, rows(("a", 2)))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(table.next_version(), rows(("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


def test_version_is_visible_only_after_ledger_commit(spark, rows, tmp_path):
    ledger = AppendTable(spark, str(tmp_path / "ledger"), SCHEMA)
    lines_table = AppendTable(
        spark, str(tmp_path / "lines"), SCHEMA, confirmed_by=ledger
    )
    lines_table.append(0, rows(("first try", 1)))
    assert lines_table.read().isEmpty()
    lines_table.append(0, rows(("second try", 2)))
    ledger.append(0, rows())
    assert_same_rows(lines_table.read(), [("second try", 2)])


def test_commit_reads_and_compacts_only_affected_month_partitions(spark, tmp_path):
    schema = "ano bigint, mes_num bigint, value bigint"
    table = AppendTable(spark, str(tmp_path), schema, by_month=True, max_changes=1)
    batches = [[(2025, 12, n), (2026, 1, n), (0, 13, n)] for n in (0, 1)] + [
        [(2026, 1, 2)]
    ]
    for version, batch in enumerate(batches):
        assert_same_rows(
            table.append(version, spark.createDataFrame(batch, schema)), batch
        )
    assert_same_rows(table.read(), sum(batches, []))
    latest_partitions = sorted(tmp_path.glob("*2/part=*"))
    assert [folder.name for folder in latest_partitions] == [
        "part=202601.change",
        "part=202601.snapshot",
    ]

    january_df = table.look_up(spark.createDataFrame([(2026, 1)], ["ano", "mes_num"]))
    assert_same_rows(january_df, [(2026, 1, n) for n in range(3)])
    assert all("2/part=202601" in file for file in january_df.inputFiles())


def test_read_joins_only_month_partitions_with_later_versions(spark, tmp_path):
    schema = f"ano bigint, mes_num bigint, {SCHEMA}"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["ano", "mes_num", "key"], by_month=True
    )
    unchanged_rows = [(2025, 12, "a", 1), (2026, 1, "b", 2)]
    old_row = (2026, 1, "a", 3)
    new_row = (2026, 1, "a", 4)
    table.replace(0, spark.createDataFrame([*unchanged_rows, old_row], schema))
    table.replace(1, spark.createDataFrame([new_row], schema))
    with patch.object(versioned, "join_on", wraps=versioned.join_on) as join_spy:
        assert_same_rows(table.read(), [*unchanged_rows, new_row])
    joined_files = join_spy.call_args.args[0].inputFiles()
    assert joined_files and all("part=202601" in file for file in joined_files)
