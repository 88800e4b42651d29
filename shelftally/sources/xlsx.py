"""Executor-side XLSX parser that converts a file's bytes into rows of raw text.

File selection, header detection, validation, unions and type casting are all left to Spark.
"""

import posixpath
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Collection, Iterator
from decimal import Decimal
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

MAX_ROWS = 1_048_576

# Strings that spreadsheets and their exporters use for missing values.
NA_VALUES = frozenset({"", "NA", "N/A", "#N/A", "NULL", "None", "nan"})

# Exceptions that reading a corrupt or non-XLSX file can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 16 * 1024
_MAX_EXPONENT = 308
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class SheetRow(NamedTuple):
    """A row's text by column and the index of the previous non-empty row. Indices are 0-based."""

    sheet_index: int
    sheet_name: str
    row_index: int | None
    previous_row: int | None
    cells: dict[int, str]


def iter_workbook_rows(
    content: bytes | pa.Buffer,
    sheets: Collection[str] | None = None,
    share: int = 0,
    shares: int = 1,
) -> Iterator[SheetRow]:
    """For each sheet, yield a marker row with no row index, followed by its non-empty rows.

    Sheets not in ``sheets`` yield nothing but must still be well-formed. Sheets are assigned
    round-robin to ``shares`` splits, and only those in split ``share`` (0-based) are opened.
    """
    with zipfile.ZipFile(pa.BufferReader(content)) as archive:
        if share == 0 and (corrupt_member := archive.testzip()):
            raise zipfile.BadZipFile(f"Wrong checksum for {corrupt_member}")
        workbook_part = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        relationships = _read_relationships(archive, workbook_part)
        sheet_elements = ElementTree.fromstring(archive.read(workbook_part)).iterfind(
            "{*}sheets/{*}sheet"
        )
        assigned_sheets = list(islice(enumerate(sheet_elements), share, None, shares))
        if share > 0 and not assigned_sheets:
            return
        strings_part = relationships.get("sharedStrings", "xl/sharedStrings.xml")
        shared_strings = []
        if strings_part in archive.namelist():
            shared_strings = [
                _extract_rich_text(item)
                for item in _iter_children(archive, strings_part, "*")
            ]
        for sheet_index, sheet in assigned_sheets:
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            name = attributes["name"]
            rows = _iter_children(
                archive, relationships[attributes["id"]], "*/{*}sheetData"
            )
            if sheets is not None and name not in sheets:
                deque(rows, maxlen=0)
                continue
            yield SheetRow(sheet_index, name, None, None, {})
            for row in _iter_non_empty_rows(rows, shared_strings):
                yield SheetRow(sheet_index, name, *row)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", name + ".rels")
    relationships = {}
    if rels_path in archive.namelist():
        for rel in ElementTree.fromstring(archive.read(rels_path)):
            member = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            relationships[rel.attrib["Id"]] = relationships[
                rel.get("Type", "").rpartition("/")[2]
            ] = member
    return relationships


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path`` without loading the whole document."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            parent = document.find(path) if parent is None else parent
            if parent is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(path + "/*")


def _iter_non_empty_rows(
    rows: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[tuple[int, int, dict[int, str]]]:
    column_indices: dict[str, int] = {}
    row_index = previous_non_empty_index = -1
    for row in rows:
        stored_index = int(row.get("r", row_index + 2)) - 1
        if not row_index < stored_index < MAX_ROWS:
            raise ValueError(
                f"Row {stored_index + 1} is out of order or beyond the last row"
            )
        row_index = stored_index
        column_index = -1
        cell_values = {}
        for cell in row.findall(row.tag.removesuffix("row") + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_indices:
                column_indices[letters] = _column_index(letters)
            column_index = column_indices[letters] if letters else column_index + 1
            text = _cell_text(cell, shared_strings)
            if text not in NA_VALUES:
                cell_values[column_index] = text
        if cell_values:
            yield row_index, previous_non_empty_index, cell_values
            previous_non_empty_index = row_index


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters} is not a column")
    return (
        sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        - 1
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    namespace = cell.tag[:-1]
    if cell_type == "inlineStr":
        inline_string = cell.find(namespace + "is")
        return "" if inline_string is None else _extract_rich_text(inline_string)
    value = cell.findtext(namespace + "v")
    if not value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "1" if value in ("1", "true") else "0"
    return _format_number(value) if cell_type == "n" else _unescape_text(value)


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    namespace = item.tag[:-2]
    elements = [item, *item.findall(namespace + "r")]
    return _unescape_text(
        "".join([element.findtext(namespace + "t", "") for element in elements])
    )


def _unescape_text(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str) -> str:
    """Format integers as plain digits to preserve barcodes stored in a form like 7.89E+12."""
    if raw_value.isdigit() and raw_value[0] in "123456789":
        return raw_value
    try:
        number = Decimal(raw_value)
    except ArithmeticError:
        return raw_value
    is_integer = number.is_finite() and number == number.to_integral_value()
    return (
        str(int(number))
        if is_integer and number.adjusted() <= _MAX_EXPONENT
        else raw_value
    )
