from unittest.mock import patch

from shelftally.plans.kpis import publishing
from shelftally.plans.reconciliation import export
from shelftally.sinks import workbooks
from tests.support import plans


def test_listing_workbooks_does_not_recompute_detail_row_numbers(spark, example):
    with patch.object(
        export, "export_sheets", wraps=export.export_sheets
    ) as export_sheets_spy:
        export.export_detail_workbooks(spark, example)
    detail, _ = export_sheets_spy.call_args.args[0]
    assert "Exchange" not in plans.get_plan_text(detail.files)


def test_sort_and_write_partition_counts_scale_with_export_size(spark, example):
    session = plans.create_small_task_session(spark, 20)
    literal_exprs = ["'HC' AS bu", "2026 AS ano", "1 AS mes_num", "'VENDA' AS tipo_vlr"]
    base_df = session.range(240).selectExpr(
        "CAST(id AS STRING) AS cnpj", *literal_exprs
    )
    with (
        patch.object(
            publishing,
            "dashboard_tables",
            return_value={publishing.BASE_TABLE: base_df},
        ),
        patch.object(
            workbooks, "number_rows", wraps=workbooks.number_rows
        ) as number_rows_spy,
        patch.object(
            workbooks, "materialize", wraps=workbooks.materialize
        ) as materialize_spy,
    ):
        manifest_df = publishing.export_kpi_workbooks(
            session, example, rows_per_workbook=20
        )
    assert [sheet.data_rows for sheet in manifest_df.collect()] == [20] * 12
    for spy in (number_rows_spy, materialize_spy):
        assert spy.call_args.args[0].rdd.getNumPartitions() == 12
