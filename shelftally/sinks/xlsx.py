"""Executor-side XLSX writer that serializes rows of strings to workbook files."""

import re
import uuid
import zipfile
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc

from shelftally.task_files import locate

MAX_CELL_CHARACTERS = 32_767

# Namespaces and media types of the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Matches XML-unsafe characters and the leading underscore of text that resembles an escape sequence.
_UNSAFE_XML_PATTERN = re.compile(
    "[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_CONTROL_BYTES = bytes(code for code in range(32) if code not in b"\t\n")
_CHUNK_BYTES = 4 * 1024 * 1024

# A sheet name and the XML for a chunk of its rows.
SheetChunk = tuple[str, bytes]


def render_rows_xml(
    row_numbers: pa.Array, cells: pa.ListArray, numeric_columns: Collection[int]
) -> Iterator[str]:
    """Render equal-length string lists as worksheet row XML, vectorized by column."""
    join = pc.binary_join_element_wise
    row_refs = row_numbers.cast(pa.string())
    cell_xml = []
    for index in range(len(cells[0])):
        texts = pc.list_element(cells, index).cast(pa.string())
        if index in numeric_columns:
            content = '"><v>', texts, "</v></c>"
        else:
            opening_tags = '" t="inlineStr"><is><t xml:space="preserve">'
            content = opening_tags, _escape_xml(texts), "</t></is></c>"
        cell_xml.append(join(f'<c r="{_column_letters(index)}', row_refs, *content, ""))
    rows = join(
        '<row r="', row_refs, '">', *cell_xml, "</row>", "", null_handling="skip"
    )
    return iter(rows.to_numpy(zero_copy_only=False))


def _escape_xml(texts: pa.Array) -> pa.Array:
    texts = pc.utf8_slice_codeunits(texts, 0, MAX_CELL_CHARACTERS)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        texts = pc.replace_substring(texts, character, entity)
    return texts


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def save_workbook(uri: str, chunks: Iterable[SheetChunk]) -> None:
    """Write a workbook atomically from chunks that are grouped by sheet.

    Data is written to a hidden temporary file and then renamed, so a retried or speculative task
    only overwrites the file with the same content.
    """
    fs, path = locate(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    try:
        with fs.open_output_stream(temp_path) as stream:
            _write_archive(stream, chunks)
        fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def read_back(
    uri: str, columns: Sequence[int]
) -> Iterator[tuple[str, int, list[list[float]]]]:
    """Yield the sheet name, row count and numbers in ``columns`` per chunk of a saved workbook.

    Unzipping verifies the CRC. The XML we generate is regular enough to scan without a parser.
    """
    patterns = [
        re.compile(rf'<c r="{_column_letters(n)}\d+"><v>([^<]+)'.encode())
        for n in columns
    ]
    fs, path = locate(uri)
    with fs.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            ".//{*}sheet"
        )
        for sheet in sheets:
            with archive.open(f"xl/worksheets/sheet{sheet.get('sheetId')}.xml") as part:
                for chunk in _iter_row_chunks(part):
                    numbers = [
                        list(map(float, pattern.findall(chunk))) for pattern in patterns
                    ]
                    yield sheet.get("name"), chunk.count(b"<row "), numbers


def _iter_row_chunks(stream: BinaryIO) -> Iterator[bytes]:
    remainder = b""
    while chunk := stream.read(_CHUNK_BYTES):
        rows, _, remainder = (remainder + chunk).rpartition(b"</row>")
        yield rows


def _write_archive(stream: BinaryIO, chunks: Iterable[SheetChunk]) -> None:
    sheet_names = []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, sheet_chunks in groupby(chunks, itemgetter(0)):
            sheet_names.append(name)
            member = f"xl/worksheets/sheet{len(sheet_names)}.xml"
            with archive.open(member, "w", force_zip64=True) as part:
                part.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
                )
                for _, xml in sheet_chunks:
                    part.write(xml)
                part.write(b"</sheetData></worksheet>")
        for member, xml in _build_metadata_parts(sheet_names).items():
            archive.writestr(member, _XML_DECLARATION + xml)


def encode_rows(rows: Iterable[str]) -> bytes:
    """Encode rows from :func:`render_rows_xml` as UTF-8, escaping XML-unsafe characters."""
    xml = "".join(rows)
    data = xml.encode()
    has_control_chars = len(data.translate(None, _CONTROL_BYTES)) < len(data)
    if has_control_chars or any(text in xml for text in ("_x", "\ufffe", "\uffff")):
        return _UNSAFE_XML_PATTERN.sub(
            lambda match: f"_x{ord(match[0]):04X}_", xml
        ).encode()
    return data


def _build_metadata_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the content type, relationship and workbook parts used to locate the sheets."""
    sheets = relationships = content_types = ""
    for sheet_id, name in enumerate(sheet_names, start=1):
        member = f"worksheets/sheet{sheet_id}.xml"
        sheets += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        relationships += f'<Relationship Id="rId{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{member}"/>'
        content_types += f'<Override PartName="/xl/{member}" ContentType="{_SPREADSHEET_CONTENT_TYPE}.worksheet+xml"/>'
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET_CONTENT_TYPE}.sheet.main+xml"/>'
            f"{content_types}</Types>"
        ),
        "_rels/.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'
        ),
    }
