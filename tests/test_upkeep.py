"""Incremental jobs: batched input, recovery from interrupted writes, and idempotent reruns."""

from datetime import date
from unittest.mock import patch

import pytest

from shelftally import jobs
from shelftally.plans.upkeep.resends import open_sales_table
from shelftally.plans.workbooks import reading
from shelftally.plans.workbooks.reruns import FolderPublisher
from tests.support import offices
from tests.support.compare import (
    read_table_history,
    assert_same_rows,
    run_reference_sql,
    to_tuples,
    snapshot_file_mtimes,
)
from tests.support.stops import stop_while_writing
from tests.support.tables import (
    append_parquet_file,
    generate_dirty_rows,
    make_sales_line,
    write_tables,
)


@pytest.fixture
def rows():
    return generate_dirty_rows(seed=2, line_count=800)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_merge_handles_out_of_order_and_duplicate_resends(spark, rows, tmp_path, out):
    resends = [make_sales_line(-1, 202601, None, "E1", 5), *rows["sellout_resends"]]
    source = write_tables(tmp_path / "in", rows | {"sellout_resends": resends[:90]})
    jobs.merge_sales_resends(spark, source, out)
    first_run_rows = to_tuples(open_sales_table(spark, out).read())

    append_parquet_file(source, "sellout_resends", resends[60:])
    with stop_while_writing(f"{out}/merged_sales"):
        jobs.merge_sales_resends(spark, source, out)
    assert_same_rows(open_sales_table(spark, out).read(), first_run_rows)

    incremental_source = write_tables(
        tmp_path / "news", {"sellout_resends": resends[60:]}
    )
    merged_df = jobs.merge_sales_resends(spark, incremental_source, out)
    assert_same_rows(merged_df, run_reference_sql("merge_sales_resends", source))
    reasons_df = (
        read_table_history(spark, f"{out}/rejected_resends").select("reason").distinct()
    )
    assert_same_rows(reasons_df, [("no_cnpj",), ("bad_month",)])

    mtimes_before = snapshot_file_mtimes(out)
    jobs.merge_sales_resends(spark, source, out)
    assert snapshot_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("order", ["line_id", "received_at"])
def test_new_sales_are_appended_unless_month_was_resent(
    spark, rows, tmp_path, out, order
):
    lines = sorted(rows["sellout_lines"], key=lambda line: line[order])
    source = write_tables(tmp_path / "in", rows | {"sellout_lines": lines[:400]})
    jobs.merge_sales_resends(spark, source, out)
    append_parquet_file(source, "sellout_lines", lines[400:])
    merged_df = jobs.merge_sales_resends(spark, source, out)
    assert_same_rows(merged_df, run_reference_sql("merge_sales_resends", source))


def test_resend_reads_and_writes_only_affected_month_partition(
    spark, rows, tmp_path, out
):
    jobs.merge_sales_resends(spark, write_tables(tmp_path / "in", rows), out)
    table_path = tmp_path / "out" / "merged_sales"
    for file in table_path.glob("*/*/*.parquet"):
        if "202601" not in file.parent.name:
            file.write_bytes(b"made unreadable by the test")
    mtimes_before = snapshot_file_mtimes(table_path)
    updated_rows = rows | {
        "sellout_resends": [make_sales_line(-1, 202601, "C1", "E1", 5)]
    }
    jobs.merge_sales_resends(spark, write_tables(tmp_path / "news", updated_rows), out)
    written_files = snapshot_file_mtimes(table_path).items() - mtimes_before.items()
    assert {
        file.parent.name for file, _ in written_files if ".parquet" in file.name
    } == {"part=202601.change"}


def recompute_consolidated_base(source, rows, folder):
    """Fully recompute the consolidated base from the merged sales using the reference SQL."""
    merged_rows = [
        {name: None if value is None else str(value) for name, value in line.items()}
        | {"line_id": i}
        for i, line in enumerate(
            run_reference_sql("merge_sales_resends", source).to_pylist()
        )
    ]
    rebuilt_source = write_tables(folder, rows | {"sellout_lines": merged_rows})
    return run_reference_sql("consolidate_store_bu", rebuilt_source)


def test_store_master_upsert_resumes_after_last_edition(spark, rows, tmp_path, out):
    early_rows = [
        row for row in rows["store_editions"] if row["edition_date"] < date(2025, 12, 1)
    ]
    source = write_tables(tmp_path / "in", rows | {"store_editions": early_rows})
    jobs.upsert_store_master(spark, source, out)
    append_parquet_file(
        source,
        "store_editions",
        [row for row in rows["store_editions"] if row not in early_rows],
    )
    with stop_while_writing(f"{out}/edition_master"):
        jobs.upsert_store_master(spark, source, out)

    expected = run_reference_sql("upsert_store_master", source)
    assert_same_rows(jobs.upsert_store_master(spark, source, out), expected)
    mtimes_before = snapshot_file_mtimes(f"{out}/edition_master")
    assert_same_rows(jobs.upsert_store_master(spark, source, out), expected)
    assert snapshot_file_mtimes(f"{out}/edition_master") == mtimes_before

    rejected_count = read_table_history(spark, f"{out}/rejected_edition_rows").count()
    listing_count = run_reference_sql("edition_listings", source).num_rows
    assert rejected_count == len(rows["store_editions"]) - listing_count > 0


def test_store_master_upsert_handles_late_and_multi_file_editions(
    spark, rows, tmp_path, out
):
    editions = sorted(rows["store_editions"], key=lambda row: -row["row_id"])
    for batch_id, batch in enumerate(
        [editions[:100:2], editions[100:], editions[1:100:2]]
    ):
        source = write_tables(
            tmp_path / str(batch_id), rows | {"store_editions": batch}
        )
        master_df = jobs.upsert_store_master(spark, source, out)
    full_source = write_tables(tmp_path / "whole", rows)
    assert_same_rows(master_df, run_reference_sql("upsert_store_master", full_source))
    rejected_count = read_table_history(spark, f"{out}/rejected_edition_rows").count()
    assert (
        rejected_count
        == len(editions) - run_reference_sql("edition_listings", full_source).num_rows
    )


def test_only_changed_folders_are_decoded_and_replaced(spark, tmp_path, out):
    files = offices.files()
    march_files = [file for file in files if file["modified_at"] == offices.MARCH]
    closed_files = [
        file | {"folder": "closed"} for file in files if file["folder"] == "sound"
    ]
    march_source = write_tables(
        tmp_path / "march", {"workbook_files": march_files + closed_files}
    )
    source = write_tables(tmp_path / "april", {"workbook_files": files})
    publisher = FolderPublisher(spark, out)
    jobs.update_changed_folders(spark, march_source, out)
    first_run_rows = to_tuples(publisher.detail.read())
    assert {"closed", "cut off"} <= {row[0] for row in first_run_rows}

    with stop_while_writing(publisher.ledger.path):
        jobs.update_changed_folders(spark, source, out)
    assert_same_rows(publisher.detail.read(), first_run_rows)

    with patch.object(reading, "decode_rows", wraps=reading.decode_rows) as decode_spy:
        report = jobs.update_changed_folders(spark, source, out).collect()
    decoded_folders = {
        row.folder for row in decode_spy.call_args.args[0].select("folder").collect()
    }
    assert {row.folder for row in report if row.run_action == "kept"} == {
        "sound",
        "001",
        "notes",
    }
    assert {
        row.folder for row in report if row.run_action == "redone"
    } == decoded_folders
    full_refresh_out = str(tmp_path / "one run")
    detail_df = jobs.reconcile_workbook_folders(spark, source, full_refresh_out)
    assert_same_rows(publisher.detail.read(), detail_df)
    for name in ("dataFrame_principal_detalhe", "Metas"):
        published_df, expected_df = (
            spark.read.parquet(f"{root}/{name}") for root in (out, full_refresh_out)
        )
        assert published_df.columns == expected_df.columns
        assert_same_rows(published_df, expected_df)

    mtimes_before = snapshot_file_mtimes(out)
    rerun_report = jobs.rerun_changed_folders(spark, source, out).collect()
    assert {row.run_action for row in rerun_report} == {"kept"}
    assert snapshot_file_mtimes(out) == mtimes_before
