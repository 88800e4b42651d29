"""Streaming results match batch results regardless of micro-batching, ordering and restarts."""

import pyarrow.parquet as pq
import pytest

from shelftally import jobs
from shelftally.plans.kpis.programme import Programme
from tests.support import offices
from tests.support.compare import (
    read_table_history,
    assert_same_rows,
    run_reference_sql,
    to_tuples,
)
from tests.support.stops import stop_while_writing
from tests.support.tables import append_parquet_file, generate_dirty_rows, write_tables

# (job, streaming source table, last table written in each micro-batch)
STREAMS = [
    ("stream_flag_sales", "sellout_lines", "mismatched_lines"),
    ("stream_monthly_revenue", "sellout_lines", "monthly_revenue"),
    ("stream_late_arrivals", "sellout_lines", "weekly_arrivals"),
    ("stream_activation_alerts", "sellout_lines", "chain_totals"),
    ("stream_bimester_coverage", "sellout_lines", "bimester_coverage"),
    ("stream_resend_upserts", "sellout_resends", "resent_store_months"),
]


@pytest.fixture
def rows():
    return generate_dirty_rows(seed=3, line_count=1_500)


def test_stored_late_lines_match_weekly_counts(spark, messy, tmp_path):
    weekly_counts = jobs.stream_late_arrivals(spark, messy, str(tmp_path)).collect()
    late_df = spark.read.parquet(f"{tmp_path}/late_lines").select("line_id").distinct()
    assert late_df.count() == sum(week.late_lines for week in weekly_counts) > 0


def test_quarantined_resends_are_deduplicated_across_batches(spark, rows, tmp_path):
    source = write_tables(tmp_path / "in", rows)
    append_parquet_file(source, "sellout_resends", rows["sellout_resends"])
    jobs.stream_resend_upserts(spark, source, str(tmp_path), files_per_batch=1)

    accepted_ids = set(
        run_reference_sql("accepted_resends", source)["resend_id"].to_pylist()
    )
    rejected_ids = {
        line["resend_id"] for line in rows["sellout_resends"]
    } - accepted_ids
    quarantined_df = read_table_history(
        spark, f"{tmp_path}/quarantined_resends"
    ).select("resend_id")
    assert rejected_ids
    assert_same_rows(quarantined_df, zip(rejected_ids))


def test_workbooks_are_loaded_exactly_once_from_folder_or_table(spark, tmp_path):
    files = offices.files()
    landing_dir = tmp_path / "drop"
    out = str(tmp_path / "out")
    offices.write_office_files(landing_dir, files[:12])
    with stop_while_writing(f"{out}/load_ledger"):
        jobs.stream_workbook_sales(spark, str(landing_dir), out)
    offices.write_office_files(landing_dir, files[12:])
    ledger = jobs.stream_workbook_sales(spark, str(landing_dir), out).collect()

    table_source = write_tables(tmp_path / "table", {"workbook_files": files[:12] * 2})
    append_parquet_file(table_source, "workbook_files", files)
    assert_same_rows(
        ledger, jobs.stream_workbook_sales(spark, table_source, files_per_batch=1)
    )
    sales_df = read_table_history(spark, f"{out}/workbook_sales")
    assert sales_df.count() == sum(entry.data_rows for entry in ledger)
    quarantined_rows = to_tuples(
        read_table_history(spark, f"{out}/quarantined_workbooks").drop("error")
    )
    assert_same_rows(
        quarantined_rows, [entry[:3] for entry in ledger if entry.status != "ok"]
    )
