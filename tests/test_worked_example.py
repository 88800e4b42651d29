"""Compare job outputs with hand-calculated results for the eight example sales lines."""

import pytest

from shelftally import Rules, jobs
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import (
    make_example_rows,
    make_rows_with_ids,
    make_sales_line,
    write_tables,
)

Y, N = "SIM", "NAO"


def write_tables_with_extra_rows(folder, table_name, *row_values):
    rows = make_example_rows()
    base_rows = rows.get(table_name, [])
    extra_rows = [
        {**row, "row_id": len(base_rows) + row["row_id"]}
        for row in make_rows_with_ids(table_name, row_values)
    ]
    return write_tables(folder, rows | {table_name: base_rows + extra_rows})


def compute_home_care_kpis(spark, source, rules=Rules()):
    """Return the December to February values for BU HC, keyed by KPI and value type."""
    series = {}
    for row in (
        jobs.kpis_by_bu(spark, source, rules).orderBy("ano", "mes_num").collect()
    ):
        if row.bu == "HC":
            series.setdefault((row.kpi, row.tipo_vlr), []).append(row.realizado)
    return series


@pytest.fixture(scope="module")
def standard_kpis(spark, example):
    return compute_home_care_kpis(spark, example)


def test_detail_includes_matched_and_unmatched_rows(spark, example):
    detail_df = jobs.reconciliation_detail(spark, example)
    columns = (
        "cnpj",
        "ean_regular",
        "bu",
        "sortimento",
        "numerica",
        "meta_positivada",
        "venda",
    )
    assert sorted(to_tuples(detail_df.select(*detail_df.columns[:5], *columns))) == [
        (1, Y, Y, N, N, "C1", "E1", "HC", 1, 1, 100, 70),
        (2, Y, Y, N, N, "C1", "E2", "FR", 0, 1, 50, 0),
        (3, N, Y, N, N, "C1", "E9", None, None, None, None, 10),
        (4, Y, Y, N, N, "C2", "E1", "HC", 1, 1, 100, 30),
        (5, Y, Y, Y, N, "C3", "E1", "HC", 1, 1, 100, 60),
        (6, Y, Y, Y, N, "C3", "E1", "HC", 1, 1, 100, 40),
        (7, None, None, N, Y, "C4", None, None, None, None, None, None),
        (8, Y, Y, N, N, "C5", "E1", "HC", 1, 1, 100, 900),
        (9, Y, Y, Y, N, "C9", "E4", "PC", 1, 0, None, 20),
        (10, Y, N, Y, Y, None, "E3", "BW", 0, 0, 0, None),
    ]


def test_kpis_are_correct_across_year_boundary(standard_kpis):
    assert standard_kpis == {
        ("FATURAMENTO", "VENDA"): [60, 140, 900],
        ("FATURAMENTO", "FATURAMENTO"): [60, 100, 900],
        ("FATURAMENTO_YTD", "VENDA"): [60, 140, 1040],
        ("FATURAMENTO_YTD", "FATURAMENTO"): [60, 100, 1000],
        ("COBERTURA_PONDERADA", "VENDA"): [0, 1, 0],
        ("COBERTURA_PONDERADA", "FATURAMENTO"): [0, 0, 0],
        ("COBERTURA_NUMERICA", "VENDA"): [0, 1, 0],
        ("COBERTURA_NUMERICA", "FATURAMENTO"): [0, 0, 0],
        ("SORTIMENTO_PONDERADO", "QUANTIDADE"): [0, 1, 0],
        ("SORTIMENTO_NUMERICO", "QUANTIDADE"): [0, 1, 0],
    }


def test_rule_overrides_affect_only_dependent_kpis(spark, example, standard_kpis):
    rules = Rules(weighted_unit="cnpj", numeric_months=3, min_units=1)
    assert compute_home_care_kpis(spark, example, rules) == standard_kpis | {
        ("COBERTURA_PONDERADA", "VENDA"): [0, 0, 0],
        ("COBERTURA_NUMERICA", "VENDA"): [0, 1, 1],
        ("SORTIMENTO_PONDERADO", "QUANTIDADE"): [0, 2, 0],
        ("SORTIMENTO_NUMERICO", "QUANTIDADE"): [1, 1, 1],
    }


@pytest.mark.parametrize("changes", [{"weighted_unit": "grupo"}, {"numeric_months": 0}])
def test_invalid_rules_raise_value_error(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Rules(**changes)


def test_scorecard_handles_partial_payout_and_missing_target(spark, example):
    assert sorted(to_tuples(jobs.target_scorecard(spark, example))) == [
        (1, "FATURAMENTO", "HC", 2026, 2, 1800, 900, 50.0, "NAO_ATINGIDO", 50),
        (2, "FATURAMENTO", "FR", 2026, 2, 0, 0, None, "SEM_META", 0),
    ]


def test_duplicate_barcode_fans_out_detail_without_changing_kpis(
    spark, tmp_path, standard_kpis
):
    source = write_tables_with_extra_rows(
        tmp_path, "product_catalog", ("E1", "Outro", "FR")
    )
    assert jobs.reconciliation_detail(spark, source).count() == 15
    assert compute_home_care_kpis(spark, source) == standard_kpis


def test_max_long_quantities_do_not_overflow_kpis(spark, tmp_path, standard_kpis):
    rows = make_example_rows()
    rows["sellout_lines"] += [
        make_sales_line(n, 202601, "C1", "E1", 0, units=2**63 - 1) for n in (9, 10)
    ]
    assert compute_home_care_kpis(spark, write_tables(tmp_path, rows)) == standard_kpis


@pytest.mark.parametrize(("match_null_keys", "rows"), [(True, 11), (False, 12)])
def test_null_store_keys_match_unsold_products_when_enabled(
    spark, tmp_path, match_null_keys, rows
):
    source = write_tables_with_extra_rows(
        tmp_path, "store_registry", (None, "R8"), (None, "R9")
    )
    detail_df = jobs.reconciliation_detail(
        spark, source, match_null_keys=match_null_keys
    )
    assert detail_df.count() == rows


def test_alternative_kpi_definitions_explain_manufacturer_discrepancies(
    spark, tmp_path
):
    source = write_tables_with_extra_rows(
        tmp_path,
        "manufacturer_figures",
        ("FATURAMENTO", "HC", "2026", "2", "1000"),
        ("FATURAMENTO", "HC", "2026", "2", "-90"),
        ("FATURAMENTO", "HC", "2026", "1", "120"),
        ("FATURAMENTO_YTD", "HC", "2026", "2", "1040"),
        ("COBERTURA_NUMERICA", "HC", "2026", "2", "1"),
        ("SORTIMENTO_NUMERICO", "HC", "2026", "1", "none"),
        ("FATURAMENTO", None, "2026", "13", "1"),
    )
    comparison_df = jobs.compare_with_manufacturer_figures(spark, source)
    assert comparison_df.filter("verdict = 'no_figure'").count() == 6 * 4 * 3 - 5
    assert_same_rows(
        comparison_df.filter("verdict != 'no_figure'").drop("bu", "ano"),
        [
            ("FATURAMENTO", 2, 910, 900, 10, "standard", 900, "agrees"),
            ("FATURAMENTO", 1, 120, 100, 20, "standard", 100, "unexplained"),
            ("FATURAMENTO_YTD", 2, 1040, 1000, 40, "sold_value", 1040, "explained"),
            ("COBERTURA_NUMERICA", 2, 1, 0, 1, "no_minimum", 1, "explained"),
            ("SORTIMENTO_NUMERICO", 1, 0, 1, -1, "single_month", 0, "explained"),
            ("FATURAMENTO", 13, 1, None, None, None, None, "not_computed"),
        ],
    )


def test_all_kpi_variants_are_written_without_manufacturer_figures(
    spark, example, tmp_path
):
    comparison_df = jobs.compare_with_manufacturer_figures(
        spark, example, str(tmp_path)
    )
    assert_same_rows(
        comparison_df.select("best_reading", "verdict"), [(None, "no_figure")] * 72
    )
    variants_df = spark.read.parquet(f"{tmp_path}/kpi_readings")
    assert ("COBERTURA_PONDERADA", "HC", 2026, 1, 0, 1, 0, 0, 1) in to_tuples(
        variants_df
    )
