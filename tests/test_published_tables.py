"""Test the tables that batch jobs write to their output folder."""

from decimal import Decimal
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from shelftally import jobs
from shelftally.plans.kpis import publishing
from shelftally.plans.kpis.publishing import ControlTotalError, validate_revenue_totals
from shelftally.sources.schemas import SALES
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    to_tuples,
    snapshot_file_mtimes,
)
from tests.support.tables import (
    append_parquet_file,
    make_example_rows,
    read_rows,
    make_sales_line,
    write_tables,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def table(spark, out):
    return lambda name: spark.read.parquet(f"{out}/{name}")


def test_rerun_overwrites_detail_and_targets(spark, messy, example, out, table):
    for source in (messy, example):
        jobs.reconciliation_detail(spark, source, out)
        jobs.publish_targets(spark, source, out)
    expected = run_reference_sql("reconciliation_detail", example)
    detail_df = table("dataFrame_principal_detalhe")
    assert detail_df.columns == [name.upper() for name in expected.schema.names]
    assert_same_rows(detail_df, expected)
    assert table("Metas").first().asDict() == {
        "KPI": "FATURAMENTO",
        "BU": "HC",
        "UNIDADE_DE_MEDIDA": "R$",
        "100%_DO_GANHO": 1800,
        "50%_DO_GANHO": 900,
        "30%_DO_GANHO": 540,
    }
    assert table("Metas").count() == 2


def test_write_error_fails_job(spark, example, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(Py4JJavaError):
        jobs.publish_targets(spark, example, str(tmp_path / "a file"))


@pytest.mark.parametrize("by_bu", [[], [Decimal("10.01")]])
def test_mismatched_revenue_totals_fail_validation(spark, by_bu):
    totals = [
        ("base_df_geral", "VALOR", "VENDA", 2026, Decimal(10)),
        ("dataframe_kip_final", "FATURAMENTO", "VENDA", 2026, Decimal(10)),
        *[("principal_kpi", "FATURAMENTO", "VENDA", 2026, total) for total in by_bu],
    ]
    totals_df = spark.createDataFrame(
        totals, ["table_name", "kpi", "tipo_vlr", "ano", "total"]
    )
    with pytest.raises(ControlTotalError):
        validate_revenue_totals(totals_df)


def test_scorecard_overwrites_only_scored_month(spark, tmp_path, out, table):
    source = write_tables(tmp_path / "in", make_example_rows())
    for new_lines in (
        [],
        [make_sales_line(9, 202603, "C1", "E1", 5)],
        [make_sales_line(10, 202603, "C1", "E1", 1795)],
    ):
        append_parquet_file(source, SALES.name, new_lines)
        jobs.target_scorecard(spark, source, out)
    stored_df = (
        table("target_scorecard")
        .filter("bu = 'HC'")
        .select("mes_num", "realizado", "status")
    )
    assert_same_rows(stored_df, [(2, 900, "NAO_ATINGIDO"), (3, 1800, "ATINGIDO")])

    no_targets_source = write_tables(
        tmp_path / "no goals", make_example_rows() | {"kpi_targets": []}
    )
    assert jobs.target_scorecard(spark, no_targets_source, out).isEmpty()
    assert_same_rows(table("target_scorecard").select("mes_num"), [(3,), (3,)])


def test_failed_revenue_validation_leaves_published_tables_unchanged(
    spark, example, messy, out
):
    jobs.publish_kpi_tables(spark, example, out)
    mtimes_before = snapshot_file_mtimes(out)
    with (
        patch.object(publishing, "value_facts", lambda facts: facts.limit(0)),
        pytest.raises(ControlTotalError),
    ):
        jobs.publish_kpi_tables(spark, messy, out)
    assert snapshot_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize(
    ("job", "halves"),
    [
        (
            jobs.split_sales_by_catalog,
            ("sales_inside_catalog", "sales_outside_catalog"),
        ),
        (jobs.split_sales_by_store, ("sales_known_stores", "sales_unknown_stores")),
    ],
)
def test_union_of_split_outputs_equals_typed_sales(
    spark, messy, out, table, job, halves
):
    job(spark, messy, out)
    expected = run_reference_sql("typed_sales", messy)
    matched_df, unmatched_df = (
        table(name).select(*expected.schema.names) for name in halves
    )
    assert not matched_df.isEmpty() and not unmatched_df.isEmpty()
    assert_same_rows(matched_df.union(unmatched_df), expected)


def test_each_line_is_either_quarantined_raw_or_accepted_typed(
    spark, messy, out, table
):
    invalid_ids = {
        line_id
        for line_id, *_ in to_tuples(jobs.quarantine_sales_lines(spark, messy, out))
    }
    raw_rows = [
        line.values()
        for line in read_rows(messy, SALES.name)
        if line["line_id"] in invalid_ids
    ]
    typed_rows = [
        line
        for line in to_tuples(run_reference_sql("typed_sales", messy))
        if line[0] not in invalid_ids
    ]
    assert_same_rows(table("quarantined_lines").drop("reasons"), raw_rows)
    assert_same_rows(
        table("accepted_lines").drop("source_file", "received_at"), typed_rows
    )


def test_each_office_is_published_or_rejected_with_reasons(
    spark, messy, empty, out, table, tmp_path
):
    jobs.reconcile_workbook_folders(spark, messy, out)
    valid_folders = {"sound", "001", "São Paulo: 100%", "no rows"}
    for name, num_columns in (("dataFrame_principal_detalhe", 30), ("Metas", 6)):
        assert len(table(name).drop("folder").columns) == num_columns
        assert {row.folder for row in table(name).collect()} == valid_folders
    assert ("cut off", "sales", "unreadable") in to_tuples(table("rejected_folders"))

    jobs.reconcile_workbook_folders(spark, empty, out)
    assert not list(tmp_path.glob("out/*/folder=*"))


def test_staged_rows_include_lineage_columns(spark, messy, out, table):
    jobs.stage_workbook_inputs(spark, messy, out)
    lineage = ("sound", "Programa_2.xlsx", 2, "Resumo_Ponderada")
    assert_same_rows(
        table("thresholds").filter("folder = 'sound'"),
        [(*lineage, 8, "HC", 0), (*lineage, 11, "FR", 50)],
    )


def test_unreadable_workbooks_are_quarantined(spark, messy, out, table):
    jobs.decode_workbook_cells(spark, messy, out)
    unreadable_df = (
        table("unreadable_workbooks").filter("folder = 'cut off'").select("file_name")
    )
    assert_same_rows(unreadable_df, [("Padrão_de_Vendas_3.xlsx",), ("~$Base_2.xlsx",)])
