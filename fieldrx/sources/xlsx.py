"""Stream unformatted cell values from a single tab of an .xlsx file."""

import posixpath
import re
import zlib
from collections.abc import Iterator
from decimal import Decimal
from functools import cache
from io import TextIOWrapper
from typing import IO
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser, parse
from zipfile import BadZipFile, ZipFile

CellValue = str | Decimal | bool

# Exceptions raised when reading a truncated, encrypted or non-XLSX file.
WORKBOOK_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)

_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")


def iter_tab_rows(
    file: IO[bytes], tab: int | str
) -> Iterator[tuple[int, dict[int, CellValue]]]:
    """Yield each row's 1-based number and its values keyed by 0-based column index.

    ``tab`` is a name or a 0-based index. Empty cells are omitted.
    """
    get_column_index = cache(_column_index)
    with ZipFile(file) as archive:
        tab_part, shared_strings = _find_tab(archive, tab)
        row_no = 0
        for row in _iter_row_elements(archive.open(tab_part)):
            row_no = int(row.get("r", row_no + 1))
            values, column = {}, -1
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                column = get_column_index(letters) if letters else column + 1
                values[column] = _parse_cell_value(cell, shared_strings)
            yield row_no, {
                idx: value for idx, value in values.items() if value is not None
            }


def iter_raw_xml_rows(file: IO[bytes], tab: int) -> Iterator[str]:
    """Yield the unparsed XML of each row in a tab written by this library."""
    with ZipFile(file) as archive:
        stream, remainder = (
            TextIOWrapper(
                archive.open(_find_tab(archive, tab)[0]), "utf-8", newline="\n"
            ),
            "",
        )
        while chunk := stream.read(2**20):
            *rows, remainder = (remainder + chunk).split("</row>")
            yield from (_unescape(row[row.index("<row ") :]) + "</row>" for row in rows)


def _iter_row_elements(stream: IO[bytes]) -> Iterator[Element]:
    """Parse a tab incrementally, yielding and then releasing completed rows to bound memory use."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while chunk := stream.read(16_384):
        parser.feed(chunk)
        for sheet_data in document.iterfind("*/{*}sheetData"):
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _find_tab(archive: ZipFile, tab: int | str) -> tuple[str, list[str]]:
    """Return a tab's path within the archive and the workbook's shared strings."""
    parts, shared_strings = {}, []
    for rel in parse(archive.open("xl/_rels/workbook.xml.rels")).getroot():
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in parse(archive.open(part)).getroot()
            ]

    tabs = parse(archive.open("xl/workbook.xml")).findall("{*}sheets/{*}sheet")
    selected_tab = (
        tabs[tab]
        if isinstance(tab, int)
        else {sheet.get("name"): sheet for sheet in tabs}[tab]
    )
    (rel_id,) = (
        value for name, value in selected_tab.attrib.items() if name.endswith("}id")
    )
    return parts[rel_id], shared_strings


def _column_index(letters: str) -> int:
    return (
        sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        - 1
    )


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> CellValue | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _extract_text(cell[-1]) if len(cell) else None
    raw = cell.findtext(cell.tag.removesuffix("c") + "v")
    if not raw or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw)]
    if cell_type == "b":
        return raw == "1"
    return Decimal(raw) if cell_type == "n" else raw


def _extract_text(item: Element) -> str:
    """Extract a string item's text, concatenating rich-text runs and skipping phonetic hints."""
    runs = [
        run for child in item if not child.tag.endswith("}rPh") for run in child.iter()
    ]
    return _unescape(
        "".join([run.text or "" for run in runs if run.tag.endswith("}t")])
    )


def _unescape(text: str) -> str:
    """Decode escape sequences such as ``_x0007_``, used for characters that XML forbids."""
    if "_" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
