"""Test jobs that recompute KPIs from a subset of sales against that subset's expected KPIs."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from shelftally import jobs
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from tests.support.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.support.tables import (
    make_example_rows,
    generate_dirty_rows,
    make_rows_with_ids,
    make_sales_line,
    write_tables,
)


@pytest.fixture(scope="module")
def rows():
    rows = generate_dirty_rows(seed=4, line_count=900)
    for i, line in enumerate(rows["sellout_lines"]):
        line["source_file"] = ("f07_w12.xlsx", "7.xlsx", "north.xlsx")[i % 3]
    return rows


@pytest.fixture
def with_sales(rows, tmp_path_factory):
    def write_inputs(lines):
        return write_tables(
            tmp_path_factory.mktemp("in"), rows | {"sellout_lines": lines}
        )

    return write_inputs


@pytest.fixture
def kpis_of(rows, with_sales):
    """Compute KPI values by key. Two zero-value, zero-unit lines ensure every month has a row."""
    eligible_line = run_reference_sql(
        "programme_sales", with_sales(rows["sellout_lines"])
    ).to_pylist()[0]
    boundary_lines = [
        make_sales_line(
            -n, n, eligible_line["cnpj"], eligible_line["ean_regular"], 0, 0, 0
        )
        for n in (202401, 202612)
    ]

    def compute_kpis(lines):
        table = run_reference_sql("kpis_by_bu", with_sales([*lines, *boundary_lines]))
        return {row[:-1]: row[-1] for row in to_tuples(table)}

    return compute_kpis


def test_any_sales_column_can_be_a_grouping_level(spark, example):
    tables = {
        s.name: spark.read.parquet(f"{example}/{s.name}.parquet") for s in DETAIL_INPUTS
    }
    coordinator = when(col("line_id") <= 3, "K1")
    tables["sellout_lines"] = tables["sellout_lines"].withColumn(
        "Coordenador", coordinator
    )
    january_filter = "bu = 'HC' AND mes_num = 1 AND tipo_vlr = 'VENDA'"
    breakdown_df = jobs.sales_force_breakdown(
        spark, tables, levels=["coordenador"]
    ).filter(january_filter)
    assert_same_rows(
        breakdown_df.select("level_name", "coordenador", "valor", "buyer_count"),
        [
            ("total", None, 140, 3),
            ("coordenador", "K1", 110, 2),
            ("coordenador", None, 30, 1),
        ],
    )
    kpis_df = jobs.kpis_by_sales_force(spark, tables, levels=["coordenador"]).filter(
        january_filter
    )
    assert_same_rows(
        kpis_df.filter("kpi != 'FATURAMENTO_YTD'").select(
            "member_code", "kpi", "realizado"
        ),
        [
            ("K1", "FATURAMENTO", 110),
            (None, "FATURAMENTO", 30),
            ("K1", "COBERTURA_NUMERICA", 1),
        ],
    )


def test_late_arriving_lines_change_payout_band(spark, tmp_path):
    rows = make_example_rows()
    out = str(tmp_path / "out")
    rows["sellout_lines"] = [
        make_sales_line(
            1, 202601, "C3", "E1", 540, received_at=datetime(2026, 2, 10, 23, 59, 59)
        ),
        make_sales_line(
            2, 202601, "C3", "E1", 1260, units=2, received_at=datetime(2026, 2, 11)
        ),
        make_sales_line(3, 202602, "C1", "E1", 1, received_at=datetime(2026, 9, 1)),
    ]
    targets = [
        ("FATURAMENTO", "HC", "R$", "1800", "900", "540"),
        ("SORTIMENTO_NUMERICO", "HC", "UN", "1"),
    ]
    source = write_tables(
        tmp_path / "in",
        rows | {"kpi_targets": make_rows_with_ids("kpi_targets", targets)},
    )
    scores_df = jobs.rescore_closed_months(spark, source, out).filter(
        "tipo_vlr = 'VENDA'"
    )
    assert_same_rows(
        scores_df.drop("ano", "tipo_vlr", "kpi", "bu", "pct_atingimento"),
        [
            (1, 1, 1800, 1800, "ATINGIDO", 100, 540, 30),
            (1, 2, 1800, 1, "NAO_ATINGIDO", 0, 0, 0),
            (2, 1, 1, 1, "ATINGIDO", 100, 0, 0),
            (2, 2, 1, 1, "ATINGIDO", 100, 1, 100),
        ],
    )

    no_targets_source = write_tables(tmp_path / "no goals", rows | {"kpi_targets": []})
    jobs.rescore_closed_months(
        spark, no_targets_source, out, months=[202601], value_types=["VENDA"]
    )
    scorecards_df, changed_bands_df = (
        spark.read.parquet(f"{out}/{name}").select("mes_num", "tipo_vlr")
        for name in ("monthly_scorecards", "changed_payout_bands")
    )
    assert_same_rows(
        scorecards_df, [(1, "FATURAMENTO"), (2, "VENDA"), (2, "FATURAMENTO")] * 2
    )
    assert_same_rows(changed_bands_df, [(1, "FATURAMENTO")] * 2)


@pytest.mark.parametrize(
    "job",
    [
        jobs.kpis_by_sales_force,
        jobs.rescore_closed_months,
        jobs.restate_kpis_after_corrections,
        jobs.compare_with_manufacturer_figures,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
