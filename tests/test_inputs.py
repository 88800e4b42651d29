"""Tests for supported input sources and the handling of missing tables and schema mismatches."""

import pytest
from pyspark.sql.functions import concat, lit

from shelftally import jobs
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import REGISTRY, SALES, THRESHOLDS
from shelftally.sources.tables import InputTables, MissingInputError
from tests.support.compare import assert_same_rows


def test_reports_all_missing_tables_and_columns_before_writing(
    spark, example, tmp_path
):
    sales_df = InputTables(spark, example).raw(SALES).drop("cnpj", "mes")
    for job in (jobs.reconciliation_detail, jobs.publish_kpi_tables):
        with pytest.raises(MissingInputError) as exc_info:
            job(spark, {SALES.name: sales_df}, str(tmp_path))
        assert "sellout_lines lacks column mes, cnpj" in str(exc_info.value)
        assert str(exc_info.value).count("is missing") == 5
    assert not list(tmp_path.iterdir())


def test_typed_sales_skips_missing_column_with_warning(spark, example):
    sales_df = InputTables(spark, example).raw(SALES).drop("quantidade")
    with pytest.warns(UserWarning, match="quantidade"):
        typed_df = jobs.typed_sales(spark, {SALES.name: sales_df})
    assert "quantidade" not in typed_df.columns
    assert typed_df.count() == 8


def test_accepts_dataframe_with_raw_headers_different_types_and_extra_columns(spark):
    rows = [(50.9, "x", "FR", 2), (None, "y", "HC", 1), (7.0, "z", "HC", 3)]
    raw_df = spark.createDataFrame(
        rows, [" Valor Mínimo", "Obs. (interna)", "Bu", "Row Id"]
    )
    thresholds_df = jobs.first_threshold_per_bu(spark, {THRESHOLDS.name: raw_df})
    assert_same_rows(thresholds_df, [("FR", 50), ("HC", 0)])


def test_csv_round_trip_preserves_rows(spark, messy, tmp_path):
    special_chars_col = concat(lit(' "a", b\n'), "cnpj", lit("\\ "))
    registry_df = (
        InputTables(spark, messy)
        .raw(REGISTRY)
        .withColumn("grupo", special_chars_col)
        .replace("", None)
    )
    assert_same_rows(
        publish_table(
            registry_df, str(tmp_path), "store_registry.csv", file_format="csv"
        ),
        registry_df,
    )
    assert_same_rows(InputTables(spark, str(tmp_path)).raw(REGISTRY), registry_df)


@pytest.mark.parametrize("job", [jobs.stream_late_arrivals, jobs.select_input_files])
def test_missing_folder_raises_missing_input_error(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="is missing"):
        job(spark, str(tmp_path / "nowhere"))
