"""Hand-built test workbooks for synthetic offices; most folders have one deliberate defect."""

import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

from shelftally.sources.schemas import STANDARD_LAYOUT

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
INPUTS = {item.name: item for item in STANDARD_LAYOUT}
SALES_FILE = "Padrão_de_Vendas_2.xlsx"
MARCH = datetime(2026, 3, 31, 23, 59)
APRIL = datetime(2026, 4, 1)


def build_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for name, n in sheet_numbers.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_numbers.values()
    )
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    members = {
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, rows_xml in sheets.items():
        xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"xl/worksheets/sheet{sheet_numbers[name]}.xml"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, xml in members.items():
            archive.writestr(member, xml)
    return buffer.getvalue()


def build_rows_xml(rows: list) -> str:
    """Build row XML from lists of values. As in real files, empty cells and rows are omitted."""
    xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells_xml = ""
        for column_letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            if isinstance(value, str):
                text_xml = f"<is><t>{escape(value)}</t></is>"
                cells_xml += (
                    f'<c r="{column_letter}{row_number}" t="inlineStr">{text_xml}</c>'
                )
            elif value is not None:
                cells_xml += f'<c r="{column_letter}{row_number}"><v>{value}</v></c>'
        xml += f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""
    return xml


def sheet(input_name: str, rows: list, headers: tuple | None = None) -> dict[str, str]:
    spec = INPUTS[input_name]
    banner_rows = [["Banner"], *[[]] * spec.header_row][: spec.header_row]
    return {
        spec.sheet
        or "Vendas": build_rows_xml(
            [*banner_rows, spec.headers if headers is None else headers, *rows]
        )
    }


def build_programme_sheets(catalog_rows: list | None = None) -> dict[str, str]:
    return {
        **sheet("targets", [["FATURAMENTO", "HC", "R$", 200.555, "1,5"], [], ["X"]]),
        **sheet(
            "catalog",
            catalog_rows
            or [[11, "Sabão", "HC"], [], ["012", "Molho", "FR"], [13, "Chá"]],
        ),
        **sheet("thresholds", [["HC"], ["HC", 500], [None, 3], ["FR", 50.9]]),
        **sheet("focus_items", [["HC", 11, "14"]]),
        **sheet("numeric_categories", [["HC", " Molho "]]),
        "Capa": build_rows_xml([["Nothing to read"]]),
    }


def build_sales_sheets() -> dict[str, str]:
    sales_row = [
        2026,
        "JAN",
        1,
        101,
        7,
        11,
        70.005,
        "70",
        3,
        "01",
        "a & <b>",
        "S1",
        "N/A",
    ]
    return {
        **sheet(
            "sales",
            [
                [],
                sales_row,
                sales_row,
                [],
                [2026, "JAN", 1, "999", 7, "99", "1,5"],
                ["NULL"],
            ],
        ),
        "Empty": "",
        "Shifted": build_rows_xml(
            [[None, " ean regular ", "Extra", "cnpj"], [None, 12, "x", 102], [1]]
        ),
        "Headless": build_rows_xml([[], [], ["stray note"]]),
    }


def build_valid_office_files() -> dict[str, bytes]:
    store_rows = [
        [101, 101, 1, 1, 0, "PONDERADA", "A"],
        [],
        [102, None, 1, "X"],
        [103, 101, 1],
    ]
    return {
        "Base_2.xlsx": build_workbook(sheet("stores", store_rows)),
        "Programa_2.xlsx": build_workbook(build_programme_sheets()),
        SALES_FILE: build_workbook(build_sales_sheets()),
    }


def files() -> list[dict]:
    """Return all offices' files. Overridden or added files are dated April, the rest March."""
    valid_files = build_valid_office_files()
    headers = INPUTS["stores"].headers
    sheets_without_targets = dict(list(build_programme_sheets().items())[1:])
    older_sales = {
        **build_sales_sheets(),
        "Shifted": build_rows_xml([["ANO", "MES_NUM"], [2025, 12], [2026, 1]]),
    }
    overrides_by_folder = {
        "sound": {},
        "001": {
            "Base_1.xlsx": b"older and unreadable",
            "Base_3.XLSX": b"x",
            "a/Base_4.xlsx": b"x",
        },
        "São Paulo: 100%": {
            "Programa_1.xlsx": build_workbook(sheet("catalog", [[11, "Velho", "PC"]]))
        },
        "no rows": {SALES_FILE: build_workbook(sheet("sales", []))},
        "cut off": {
            "Padrão_de_Vendas_3.xlsx": valid_files[SALES_FILE][:-40],
            "~$Base_2.xlsx": b"",
        },
        "bad last sheet": {
            SALES_FILE: build_workbook(
                {**build_sales_sheets(), "Last": "<row><c></row>"}
            )
        },
        "no sheet": {
            "Programa_2.xlsx": build_workbook(sheets_without_targets),
            SALES_FILE: build_workbook({}),
        },
        "header twice": {
            "Base_2.xlsx": build_workbook(sheet("stores", [], (*headers[1:], "(tipo)")))
        },
        "no header": {
            "Base_2.xlsx": build_workbook(sheet("stores", [headers], ())),
            "Padrão_de_Vendas_1.xlsx": build_workbook(older_sales),
        },
    }
    rows = [
        {
            "folder": folder,
            "file_name": name,
            "modified_at": APRIL if name in overrides else MARCH,
            "content": content,
        }
        for folder, overrides in overrides_by_folder.items()
        for name, content in (valid_files | overrides).items()
    ]
    return [
        *rows,
        {
            "folder": "notes",
            "file_name": "a.txt",
            "modified_at": MARCH,
            "content": b"x",
        },
    ]


def write_office_files(root: Path, rows: list[dict]) -> str:
    """Write the files to one folder per office and return the root path."""
    for row in rows:
        path = root / row["folder"] / row["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return str(root)
