"""Pure-Python reference implementation of the workbook jobs, with an independent XLSX reader."""

import io
import zipfile
from collections import defaultdict
from fractions import Fraction
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from shelftally.functions.headers import normalized_name
from shelftally.sources.schemas import STANDARD_LAYOUT, WorkbookInput
from tests.support.plain_cells import CONVERTERS

NULL_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "None", "nan")


def _extract_text(node, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _parse_cells(sheet, shared_strings: list[str]) -> dict[tuple[int, int], str]:
    cells = {}
    for cell in sheet.getElementsByTagName("c"):
        cell_type = cell.getAttribute("t")
        cell_ref = cell.getAttribute("r")
        text = _extract_text(cell, "v")
        if cell_type == "s":
            text = shared_strings[int(text)]
        elif cell_type == "inlineStr":
            text = _extract_text(cell, "t")
        elif cell_type == "" and text and Fraction(text).denominator == 1:
            text = str(Fraction(text))
        if cell_type != "e" and text not in NULL_MARKERS:
            cells[int(cell_ref[1:]) - 1, ord(cell_ref[0]) - ord("A")] = text
    return cells


def read(content: bytes) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each sheet's text by (row, column), or None if unreadable. Supports columns A-Z only."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return None
    strings_part = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [_extract_text(item, "t") for item in strings_part.getElementsByTagName("si")]
        if strings_part
        else []
    )
    paths_by_rel_id = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
            "Relationship"
        )
    }
    return {
        sheet.getAttribute("name"): _parse_cells(
            parts[paths_by_rel_id[sheet.getAttribute("r:id")]], shared_strings
        )
        for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet")
    }


class Input:
    """A workbook input for one folder, with its matching and selected files, status and data rows."""

    def __init__(self, spec: WorkbookInput, contents: dict[str, bytes]) -> None:
        self.item = spec
        self.declared = [normalized_name(header) for header in spec.headers]
        self.matches = sorted(
            name
            for name in contents
            if name.startswith(spec.prefix)
            and name.endswith(".xlsx")
            and "/" not in name
        )
        self.selected = self.matches if spec.all_files else self.matches[-1:]
        self.books = {name: read(contents[name]) for name in self.selected}

    def sheets(self):
        """Yield (file name, sheet index, sheet name, headers by column, cells) per matching sheet."""
        for file_name, workbook in self.books.items():
            for sheet_index, (sheet_name, cells) in enumerate((workbook or {}).items()):
                if self.item.sheet in (None, sheet_name):
                    headers = {
                        c: text
                        for (r, c), text in cells.items()
                        if r == self.item.header_row
                    }
                    yield file_name, sheet_index, sheet_name, headers, cells

    @property
    def status(self) -> str:
        sheet_headers = [
            [*map(normalized_name, headers.values())]
            for *_, headers, _ in self.sheets()
        ]
        if not self.selected:
            return "no_file"
        if None in self.books.values():
            return "unreadable"
        if self.item.sheet and any(
            self.item.sheet not in workbook for workbook in self.books.values()
        ):
            return "no_sheet"
        if any(len(set(names)) < len(names) for names in sheet_headers):
            return "header_twice"
        return (
            "ok" if set(self.declared) <= set(sum(sheet_headers, [])) else "no_header"
        )

    def raw_rows(self):
        """Yield each data row's (file name, sheet index, row index) and declared column values."""
        for file_name, sheet_index, _, headers, cells in self.sheets():
            column_by_header = {
                normalized_name(text): column for column, text in headers.items()
            }
            for row_index in range(
                self.item.header_row + 1, max((r for r, _ in cells), default=0) + 1
            ):
                values = [
                    cells.get((row_index, column_by_header.get(name)))
                    for name in self.declared
                ]
                yield (file_name, sheet_index, row_index), values

    def typed_rows(self):
        cell_types = self.item.table.cells.values()
        for location, values in self.raw_rows():
            yield location, [
                CONVERTERS[cell_type](value)
                for cell_type, value in zip(cell_types, values)
            ]


def folders(files: list[dict]) -> dict[str, dict[str, Input]]:
    contents_by_folder = defaultdict(dict)
    for file in files:
        contents_by_folder[file["folder"]][file["file_name"]] = file["content"]
    return {
        folder: {spec.name: Input(spec, contents) for spec in STANDARD_LAYOUT}
        for folder, contents in contents_by_folder.items()
    }


def all_inputs_valid(inputs: dict[str, Input]) -> bool:
    return all(workbook_input.status == "ok" for workbook_input in inputs.values())


def to_sheet_tables(*offices: dict[str, Input]) -> dict[str, list[dict]]:
    """Concatenate the offices' raw input rows into sheet tables with sequential ids."""
    tables = defaultdict(list)
    for inputs in offices:
        for workbook_input in inputs.values():
            table = tables[workbook_input.item.table.name]
            for _, values in workbook_input.raw_rows():
                ids = dict.fromkeys(("row_id", "line_id"), len(table))
                table.append(ids | dict(zip(workbook_input.item.table.cells, values)))
    return dict(tables)
