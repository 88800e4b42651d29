"""Test XLSX cell decoding and reading sheets that are not declared inputs."""

import pytest

from shelftally import jobs
from shelftally.plans.workbooks.sheets import read_sheets
from shelftally.sources import xlsx
from shelftally.sources.tables import MissingInputError
from tests.support.compare import assert_same_rows
from tests.support.offices import (
    MARCH,
    build_rows_xml,
    build_workbook,
    build_valid_office_files,
    write_office_files,
)
from tests.support.tables import write_tables

SHARED_STRINGS = (
    "<si><t>plain</t></si>"
    '<si><r><t>ri</t></r><r><t xml:space="preserve">ch </t></r><rPh><t>hint</t></rPh></si>'
    "<si><t>N/A</t></si>"
)


def read_non_empty_rows(row_xml):
    rows = xlsx.iter_workbook_rows(build_workbook({"Sheet": row_xml}, SHARED_STRINGS))
    return [row[2:] for row in rows if row[2] is not None]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', "plain"),
        ('<c t="s"><v>1</v></c>', "rich "),
        ('<c t="inlineStr"><is><t>a &amp; b_x000D_</t></is></c>', "a & b\r"),
        ('<c t="inlineStr"><is><t>_x005F_x0041_</t></is></c>', "_x0041_"),
        ('<c t="inlineStr"><is><t>007.0</t></is></c>', "007.0"),
        ('<c t="str"><f>A1&amp;B1</f><v>joined</v></c>', "joined"),
        ("<c><f>1+1</f><v>2.0</v></c>", "2"),
        ("<c><v>2.891000100103E+12</v></c>", "2891000100103"),
        ("<c><v>1.50E-1</v></c>", "1.50E-1"),
        ('<c t="b"><v>0</v></c>', "0"),
        ('<c t="inlineStr"><is><t>n/a</t></is></c>', "n/a"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ("<c><f>1+1</f></c>", None),
        ('<c s="3"/>', None),
    ],
)
def test_decodes_each_cell_type(cell, text):
    assert read_non_empty_rows(f"<row>{cell}</row>") == (
        [(0, -1, {0: text})] if text else []
    )


def test_indexes_account_for_omitted_rows_and_columns():
    row_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row/><row><c><v>3</v></c></row>'
    assert read_non_empty_rows(row_xml) == [
        (2, -1, {27: "1", 28: "2"}),
        (4, 2, {0: "3"}),
    ]


def test_large_sheet_is_streamed_without_losing_rows():
    rows = read_non_empty_rows(
        build_rows_xml([[i, "x" * (i % 50 + 1)] for i in range(5_000)])
    )
    assert [cells[0] for *_, cells in rows] == [str(i) for i in range(5_000)]


# Deliberately corrupted test files.
_VALID_WORKBOOK = build_workbook(
    {"Wanted": build_rows_xml([[1]]), "Other": build_rows_xml([["some text"]])}
)
CORRUPT_WORKBOOKS = {
    "empty": b"",
    "not an archive": b"ANO;MES\n",
    "cut off": _VALID_WORKBOOK[:-30],
    "changed byte": _VALID_WORKBOOK.replace(b"some text", b"same text"),
    "broken other sheet": build_workbook({"Wanted": "", "Other": "<row>"}),
    "rows out of order": build_workbook({"Wanted": '<row r="2"/><row r="1"/>'}),
    "unknown shared string": build_workbook(
        {"Wanted": '<row><c t="s"><v>9</v></c></row>'}
    ),
}


@pytest.mark.parametrize("damage", CORRUPT_WORKBOOKS)
def test_corrupt_workbook_raises_read_error(damage):
    with pytest.raises(xlsx.READ_ERRORS):
        list(xlsx.iter_workbook_rows(CORRUPT_WORKBOOKS[damage], ["Wanted"]))


@pytest.fixture(scope="module")
def price_lists(tmp_path_factory):
    old_sheets = {
        "Preços": build_rows_xml([["Banner"], ["Código", "Valor (R$)"], [1, 2.5]])
    }
    new_sheets = {
        "Preços": build_rows_xml([[], ["VALOR (R$)", "Código "], [3.5, 2], [], [4, 3]]),
        "Extra": build_rows_xml([[], ["Código", None, "Obs."], [9, "lost", "note"]]),
    }
    files = [
        {
            "folder": "north",
            "file_name": "Tabela_1.xlsx",
            "content": build_workbook(old_sheets),
        },
        {
            "folder": "north",
            "file_name": "Tabela_2.xlsx",
            "content": build_workbook(new_sheets),
        },
        {
            "folder": "south",
            "file_name": "tabela_3.xlsx",
            "content": build_workbook(old_sheets),
        },
    ]
    return write_office_files(tmp_path_factory.mktemp("price lists"), files)


def test_named_sheet_is_unioned_across_all_files(spark, price_lists):
    df = read_sheets(
        spark, price_lists, "Tabela_", "Preços", ["código"], 1, all_files=True
    )
    assert_same_rows(
        df.select("_origin.file_name", "_origin.row_index", "CODIGO"),
        [
            ("Tabela_1.xlsx", 2, "1"),
            ("Tabela_2.xlsx", 2, "2"),
            ("Tabela_2.xlsx", 3, None),
            ("Tabela_2.xlsx", 4, "3"),
        ],
    )


def test_reads_all_sheets_and_columns_from_latest_file(spark, price_lists):
    df = read_sheets(spark, price_lists, "Tabela_", header_row=1).drop("_origin")
    assert df.columns == ["CODIGO", "VALOR_R$", "OBS."]
    assert_same_rows(
        df, [("2", "3.5", None), [None] * 3, ("3", "4", None), ("9", None, "note")]
    )


def test_missing_header_raises_unless_skip_faulty_is_set(spark, price_lists):
    with pytest.raises(MissingInputError, match="north: no_header"):
        read_sheets(spark, price_lists, "Tabela_", headers=["EAN"])
    assert read_sheets(
        spark, price_lists, "Tabela_", headers=["EAN"], skip_faulty=True
    ).isEmpty()


def test_no_matching_file_returns_empty_dataframe(spark, price_lists):
    df = read_sheets(spark, price_lists, "Outra_", headers=["EAN"])
    assert df.columns == ["_origin", "EAN"]
    assert df.isEmpty()


@pytest.mark.parametrize(
    "job", [jobs.decode_workbook_cells, jobs.validate_workbook_folders]
)
def test_splitting_workbook_across_tasks_preserves_results(
    spark, messy, monkeypatch, job
):
    unsplit_df = job(spark, messy)
    monkeypatch.setattr("shelftally.sources.workbooks.BYTES_PER_SHARE", 3_000)
    assert_same_rows(job(spark, messy), unsplit_df)


def test_reads_multi_gigabyte_workbook(spark, tmp_path):
    # A ZIP archive can start at any offset, so a sparse prefix yields a huge but valid workbook.
    workbook = build_valid_office_files()["Base_2.xlsx"]
    with open(tmp_path / "Base_1.xlsx", "wb") as sparse_file:
        sparse_file.seek(3 * 10**9)
        sparse_file.write(workbook)
    assert jobs.select_input_files(spark, str(tmp_path)).first().size_bytes > 3 * 10**9
    assert jobs.stack_store_sheets(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize(
    "job",
    [
        jobs.select_input_files,
        jobs.validate_workbook_folders,
        jobs.stream_workbook_sales,
    ],
)
def test_folder_and_table_sources_produce_same_report(spark, tmp_path, job):
    files_with_empty_latest = build_valid_office_files() | {
        "Padrão_de_Vendas_3.xlsx": b""
    }
    files = [
        {"folder": folder, "file_name": name, "modified_at": MARCH, "content": content}
        for folder, office_files in {
            "a": files_with_empty_latest,
            "_b": build_valid_office_files(),
            ".c": {"_x": b""},
        }.items()
        for name, content in office_files.items()
    ]
    from_table_df = job(
        spark, write_tables(tmp_path / "table", {"workbook_files": files})
    )
    assert_same_rows(
        job(spark, write_office_files(tmp_path / "tree", files)), from_table_df
    )


def test_flat_workbook_folder_is_treated_as_single_office(spark, tmp_path):
    for name, content in build_valid_office_files().items():
        (tmp_path / name).write_bytes(content)
    report_df = jobs.validate_workbook_folders(spark, str(tmp_path)).select(
        "folder", "status"
    )
    assert_same_rows(report_df, [(".", "ok")] * 7)
