"""Minimal .xlsx writer and reader for tests, independent of the library's implementation."""

import re
from datetime import date
from io import BytesIO
from pathlib import Path
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape
from zipfile import ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

Tabs = dict[str, dict[int, list]]


def workbook_bytes(tabs: Tabs) -> bytes:
    """Build a workbook with shared strings, numbering its worksheet parts in reverse tab order.

    A tuple is written as a rich-text cell with one run per element.
    """
    shared_strings = []
    parts = {}
    sheets = ""
    relationships = ""
    for sheet_id, (name, rows) in zip(range(len(tabs), 0, -1), tabs.items()):
        xml = ""
        for row_no, cells in rows.items():
            xml += f'<row r="{row_no}">'
            for letter, cell in zip("ABCDEFGH", cells):
                if isinstance(cell, str | tuple):
                    runs = (
                        f"<r><rPr><b/></rPr><t>{escape(run)}</t></r>" for run in cell
                    )
                    shared_strings.append(
                        f"<t>{escape(cell)}</t>" if type(cell) is str else "".join(runs)
                    )
                    xml += f'<c r="{letter}{row_no}" t="s"><v>{len(shared_strings) - 1}</v></c>'
                else:
                    xml += f'<c r="{letter}{row_no}">{"" if cell is None else f"<v>{cell}</v>"}</c>'
            xml += "</row>"
        part = f"xl/worksheets/sheet{sheet_id}.xml"
        parts[part] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>'
        )
        sheets += f'<sheet name="{name}" sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        relationships += f'<Relationship Id="s{sheet_id}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/{part}"/>'
    relationships += f'<Relationship Id="t" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    string_items = "".join(
        f"<si>{text}<rPh><t>hint</t></rPh></si>" for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{string_items}</sst>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships}</Relationships>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_workbook(file: Path | bytes) -> Tabs:
    """Return each tab's rows as lists keyed by row number, with None for empty cells."""
    with ZipFile(BytesIO(file) if isinstance(file, bytes) else file) as archive:
        assert archive.testzip() is None
        parts = {name: parseString(archive.read(name)) for name in archive.namelist()}

    def find_elements(node, tag: str) -> list:
        return node.getElementsByTagName(tag) if node else []

    def extract_text(node, tag: str = "t") -> str:
        joined = "".join(
            child.data
            for element in find_elements(node, tag)
            for child in element.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), joined)

    shared_strings = [
        extract_text(item)
        for item in find_elements(parts.get("xl/sharedStrings.xml"), "si")
    ]
    cell_parsers = {
        "inlineStr": extract_text,
        "s": lambda cell: shared_strings[int(extract_text(cell, "v"))],
        "b": lambda cell: extract_text(cell, "v") == "1",
        "": lambda cell: float(extract_text(cell, "v")) if cell.childNodes else None,
    }

    def parse_row(row) -> list:
        values = []
        for cell in find_elements(row, "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            assert row_no == row.getAttribute("r")
            col_index = (
                ord(letters[-1]) - 65 + 26 * (ord(letters[0]) - 64) * (len(letters) - 1)
            )
            values += [None] * (col_index - len(values)) + [
                cell_parsers[cell.getAttribute("t")](cell)
            ]
        return values

    relationships = find_elements(parts["xl/_rels/workbook.xml.rels"], "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    tabs = {}
    for sheet in find_elements(parts["xl/workbook.xml"], "sheet"):
        part = parts["xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/")]
        rows = {
            int(row.getAttribute("r")): parse_row(row)
            for row in find_elements(part, "row")
        }
        tabs[sheet.getAttribute("name")] = rows
    return tabs


def to_cell_values(values) -> list:
    """Convert dates to ISO strings and drop trailing empty cells to match ``read_workbook``."""
    cells = [
        value.isoformat() if isinstance(value, date) else value for value in values
    ]
    while cells and cells[-1] is None:
        cells.pop()
    return cells
