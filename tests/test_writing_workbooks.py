"""Round-trip tests that read exported workbooks back and compare them cell by cell."""

import io
import zipfile
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom

import pytest

from shelftally import jobs
from shelftally.sinks import xlsx
from shelftally.sinks.workbooks import export_tables
from shelftally.sources.xlsx import iter_workbook_rows
from tests.support.compare import assert_same_rows, run_reference_sql, to_tuples


def read_exported_sheet(folder, entry):
    """Return the header and data rows of the sheet referenced by a manifest entry."""
    content = (Path(folder) / entry.file_name).read_bytes()
    cells_by_row = {
        row[2]: row[4] for row in iter_workbook_rows(content, [entry.sheet_name])
    }
    header = list(cells_by_row[0].values())
    assert set(cells_by_row) <= {None, *range(entry.data_rows + 1)}
    rows = (cells_by_row.get(row_index + 1, {}) for row_index in range(entry.data_rows))
    return header, [tuple(map(row.get, range(len(header)))) for row in rows]


def cast_rows_like(text_rows, reference_rows):
    """Cast text cells to the column types inferred from ``reference_rows``."""
    dtypes = [
        next((type(v) for v in column if v is not None), str)
        for column in zip(*reference_rows)
    ]
    return [
        tuple(cell and dtype(cell) for dtype, cell in zip(dtypes, row))
        for row in text_rows
    ]


def replace_empty_with_null(rows):
    return [
        tuple(None if value == "" else value for value in row)
        for row in to_tuples(rows)
    ]


def test_detail_export_is_sharded_in_id_order(spark, messy, tmp_path):
    manifest = sorted(
        jobs.export_detail_workbooks(spark, messy, str(tmp_path), 1_000).collect()
    )
    reference = run_reference_sql("reconciliation_detail", messy).sort_by("id")
    targets_entry, *shards = manifest
    assert [entry.shard for entry in shards] == list(
        range(1, reference.num_rows // 1_000 + 2)
    )
    for entry in shards:
        reference_shard = reference.slice(1_000 * (entry.shard - 1), 1_000)
        expected = replace_empty_with_null(reference_shard)
        header, rows = read_exported_sheet(tmp_path, entry)
        assert header == [name.upper() for name in reference.schema.names]
        assert cast_rows_like(rows, expected) == expected
        assert (entry.first_id, entry.last_id) == (expected[0][0], expected[-1][0])
        amounts = reference_shard["faturamento"].drop_null().to_pylist()
        assert entry.faturamento == sum(Decimal(str(amount)) for amount in amounts)

    expected = replace_empty_with_null(
        run_reference_sql("kpi_targets_typed", messy).sort_by("row_id").drop("row_id")
    )
    assert targets_entry[:2] + targets_entry[3:] == (
        "Metas",
        1,
        len(expected),
        None,
        None,
        None,
    )
    assert (
        cast_rows_like(read_exported_sheet(tmp_path, targets_entry)[1], expected)
        == expected
    )


def test_output_files_match_manifest_after_rerun(spark, example, empty, tmp_path):
    for source, row_counts in (
        (example, [2, 5, 5]),
        (example, [2, 5, 5]),
        (empty, [0, 0, 0]),
    ):
        manifest = jobs.export_detail_workbooks(
            spark, source, str(tmp_path), 5
        ).collect()
        assert (
            sorted(len(read_exported_sheet(tmp_path, entry)[1]) for entry in manifest)
            == row_counts
        )
        assert set(tmp_path.rglob("*.xlsx")) == {
            tmp_path / entry.file_name for entry in manifest
        }
    assert sorted(entry.sheet_name for entry in manifest) == [
        "Metas",
        "Unused",
        "Unused",
    ]


def test_exports_workbook_per_office_with_detail_and_target_sheets(
    spark, messy, tmp_path
):
    sheets = defaultdict(list)
    for entry in jobs.export_folder_workbooks(spark, messy, str(tmp_path)).collect():
        sheets[entry.sheet_name] += [
            (entry.folder, *row) for row in read_exported_sheet(tmp_path, entry)[1]
        ]
    expected = replace_empty_with_null(jobs.reconcile_workbook_folders(spark, messy))
    assert_same_rows(
        cast_rows_like(sheets["dataFrame_principal_detalhe"], expected), expected
    )
    assert ("sound", "FATURAMENTO", "HC", "R$", "200.56", "0", "0") in sheets["Metas"]
    assert len(list(tmp_path.glob("*/*.xlsx"))) == 4


def test_export_preserves_row_order(spark_at_scale, tmp_path):
    df = spark_at_scale.range(25).orderBy("id", ascending=False)
    manifest = export_tables(
        {"Down": df}, str(tmp_path), rows_per_workbook=10
    ).collect()
    rows = [
        int(cell)
        for entry in sorted(manifest)
        for (cell,) in read_exported_sheet(tmp_path, entry)[1]
    ]
    assert rows == list(range(24, -1, -1))


def test_office_kpi_sheets_are_sorted_by_row_no(spark, messy, tmp_path):
    published_df = jobs.publish_office_kpi_tables(
        spark, messy, str(tmp_path), rows_per_workbook=30
    )
    manifest = spark.read.parquet(f"{tmp_path}/office_kpi_manifest").collect()
    assert [
        entry.data_rows for entry in manifest if "-no_rows-" in entry.file_name
    ] == [0, 0, 0]
    for name in ("base_df_geral", "dataframe_kip_final", "principal_kpi"):
        entries = sorted(
            e for e in manifest if e.sheet_name == name and "-sound-" in e.file_name
        )
        header = read_exported_sheet(tmp_path, entries[0])[0]
        office_df = published_df.filter(
            f"folder = 'sound' AND table_name = '{name}'"
        ).orderBy("row_no")
        expected = replace_empty_with_null(office_df.select(*header))
        rows = [
            row for entry in entries for row in read_exported_sheet(tmp_path, entry)[1]
        ]
        assert cast_rows_like(rows, expected) == expected
        stored_df = spark.read.parquet(f"{tmp_path}/{name}").filter("folder = 'sound'")
        assert_same_rows(stored_df.drop("folder"), expected)


def test_special_characters_round_trip_in_values_and_column_names(spark, tmp_path):
    # Synthetic strings that XML or the XLSX format could corrupt.
    texts = [
        "007",
        " <row > & </row>\t",
        "bell\x07\r\n_x0041_",
        "ç😀",
        "=1+1",
        "x" * 40_000,
    ]
    rows = [(n, text, float("nan") if n else 1.5) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, ["row_no", "Obs. <1>", "50% `net`"])
    (entry,) = export_tables({"A & B": df}, str(tmp_path)).collect()
    assert read_exported_sheet(tmp_path, entry) == (
        df.columns,
        [(str(n), text[:32_767], None if n else "1.5") for n, text in enumerate(texts)],
    )

    archive = zipfile.ZipFile(io.BytesIO((tmp_path / entry.file_name).read_bytes()))
    parts = {
        name: minidom.parseString(archive.read(name)) for name in archive.namelist()
    }
    cells = parts["xl/worksheets/sheet1.xml"].getElementsByTagName("c")
    assert [cell.getAttribute("t") for cell in cells[3:6]] == ["", "inlineStr", ""]


@pytest.mark.parametrize(
    ("name", "rows"), [("a/b", 10), ("x" * 32, 10), ("ok", 0), ("ok", 2**20)]
)
def test_export_rejects_invalid_sheet_name_or_row_limit(spark, tmp_path, name, rows):
    with pytest.raises(ValueError, match="sheet"):
        export_tables({name: spark.range(1)}, str(tmp_path), rows_per_workbook=rows)


def test_failed_write_leaves_no_partial_workbook(tmp_path):
    def iter_chunks_then_fail():
        yield "Sheet", b'<row r="1"></row>'
        raise OSError("lost the input")

    with pytest.raises(OSError, match="lost the input"):
        xlsx.save_workbook(f"file:{tmp_path}/book.xlsx", iter_chunks_then_fail())
    assert not list(tmp_path.iterdir())
