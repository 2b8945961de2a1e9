"""Package worksheet XML as an .xlsx file.

Deflate streams that end on a byte boundary can be concatenated. This lets many tasks compress a
sheet's blocks in parallel, so the writer task only has to copy them.
"""

import re
import struct
import zlib
from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import IO, NamedTuple
from xml.sax.saxutils import quoteattr

MAX_TAB_NAME_LENGTH = 31
RESERVED_TAB_NAME = "History"

QUICK_LEVEL, TIGHT_LEVEL = 2, 6

# Sizes and offsets at or above this threshold require ZIP64 records.
ZIP64_FROM = _SEE_ZIP64 = 0xFFFFFFFF

_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"

# Escape sequences for characters that XML forbids or would normalize to a line feed.
_ESCAPES = {
    chr(code).encode(): b"&#13;" if chr(code) == "\r" else b"_x%04X_" % code
    for code in (*range(0x20), 0xFFFE, 0xFFFF)
    if chr(code) not in "\t\n"
}
_ESCAPE_PREFIX_PATTERN = re.compile(b"_(?=x[0-9A-Fa-f]{4})")
_INVALID_TAB_NAME_CHARS = re.compile(r"[\[\]:*?/\\\x00-\x1f]|^'|'$")


class CompressedBlock(NamedTuple):
    """A compressed XML fragment with the size and CRC-32 of its uncompressed data."""

    data: bytes
    size: int
    crc: int


def compress(xml: str, last: bool = False, tight: bool = False) -> CompressedBlock:
    raw = _escape(xml.encode())
    compressor = zlib.compressobj(
        level=TIGHT_LEVEL if tight else QUICK_LEVEL, wbits=-zlib.MAX_WBITS
    )
    data = compressor.compress(raw) + compressor.flush(
        zlib.Z_FINISH if last else zlib.Z_SYNC_FLUSH
    )
    return CompressedBlock(data, len(raw), zlib.crc32(raw))


def sanitize_tab_name(requested_name: str, existing_names: Sequence[str]) -> str:
    """Convert ``requested_name`` to a valid tab name that is not in ``existing_names``."""
    used_names = {name.casefold() for name in (*existing_names, RESERVED_TAB_NAME)}
    for attempt in count(1):
        suffix = f" ({attempt})" if attempt > 1 else ""
        max_bytes = 2 * (MAX_TAB_NAME_LENGTH - len(suffix))
        stem = (
            (requested_name or "Sheet")
            .encode("utf-16-le")[:max_bytes]
            .decode("utf-16-le", "ignore")
        )
        name = _INVALID_TAB_NAME_CHARS.sub("-", stem) + suffix
        if name.casefold() not in used_names:
            return name


class WorkbookWriter:
    """Writes tabs sequentially to a stream, which does not have to be seekable."""

    def __init__(self, stream: IO[bytes]) -> None:
        self._stream, self._position = stream, 0
        self._directory: list[bytes] = []
        self._tabs: list[str] = []

    def add_tab(
        self, name: str, header_xml: str, blocks: Sequence[CompressedBlock]
    ) -> None:
        header_block = compress(
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetViews>'
            f'<sheetView tabSelected="{int(not self._tabs)}" workbookViewId="0">'
            '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
            f"</sheetView></sheetViews><sheetData>{header_xml}"
        )
        self._tabs.append(sanitize_tab_name(name, self._tabs))
        footer_block = compress("</sheetData></worksheet>", last=True)
        self._add_part(
            f"xl/worksheets/sheet{len(self._tabs)}.xml",
            [header_block, *blocks, footer_block],
        )

    def close(self) -> None:
        """Write the workbook metadata, with the first tab active, and the ZIP central directory."""
        sheets_xml = sheet_rels = content_types = ""
        for sheet_id, name in enumerate(self._tabs, 1):
            part = f"worksheets/sheet{sheet_id}.xml"
            sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            sheet_rels += f'<Relationship Id="rId{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
            content_types += _content_type(part, "worksheet")
        workbook_rel = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        rels_template = (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{{}}</Relationships>'
        )
        parts = {
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><bookViews>'
            f'<workbookView activeTab="0"/></bookViews><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": rels_template.format(sheet_rels),
            "_rels/.rels": rels_template.format(workbook_rel),
            "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'{_content_type("workbook.xml", "sheet.main")}{content_types}</Types>',
        }
        for name, xml in parts.items():
            self._add_part(name, [compress(xml, last=True)])

        offset = self._position
        entry_count = len(self._directory)
        size = sum(map(len, self._directory))
        self._write(*self._directory)
        if offset >= ZIP64_FROM:
            end_record = struct.pack(
                "<Q2H2L4Q", 44, 45, 45, 0, 0, entry_count, entry_count, size, offset
            )
            self._write(
                b"PK\6\6",
                end_record,
                b"PK\6\7",
                struct.pack("<LQL", 0, offset + size, 1),
            )
            offset = _SEE_ZIP64
        self._write(
            b"PK\5\6",
            struct.pack("<4H2LH", 0, 0, entry_count, entry_count, size, offset, 0),
        )

    def _add_part(self, name: str, blocks: Sequence[CompressedBlock]) -> None:
        """Write a ZIP entry directly, since ``zipfile`` does not accept precompressed data."""
        fields = [
            sum(b.size for b in blocks),
            sum(len(b.data) for b in blocks),
            self._position,
        ]
        version, local_extra, central_extra = 20, b"", b""
        if max(fields) >= ZIP64_FROM:
            local_extra = struct.pack("<2H2Q", 1, 16, *fields[:2])
            central_extra = struct.pack("<2H3Q", 1, 24, *fields)
            version, fields = 45, [_SEE_ZIP64] * 3
        (size, compressed_size, offset), path = fields, name.encode()

        # Use Deflate and a fixed date of 1 January 1980 so that the output is reproducible.
        crc = reduce(_crc32_combine, blocks, 0)
        header = struct.pack(
            "<5H3LH", version, 0, 8, 0, 0x21, crc, compressed_size, size, len(path)
        )
        self._write(
            b"PK\3\4", header, struct.pack("<H", len(local_extra)), path, local_extra
        )
        self._write(*(block.data for block in blocks))
        made_by = struct.pack("<H", version)
        central_fields = struct.pack("<H10xL", len(central_extra), offset)
        self._directory.append(
            b"".join([b"PK\1\2", made_by, header, central_fields, path, central_extra])
        )

    def _write(self, *chunks: bytes) -> None:
        for chunk in chunks:
            self._stream.write(chunk)
            self._position += len(chunk)


def _escape(xml: bytes) -> bytes:
    """Escape XML-unsafe characters. Few blocks need it, so cheap substring checks run first."""
    if b"_" in xml:
        xml = _ESCAPE_PREFIX_PATTERN.sub(b"_x005F_", xml)
    for character, escape_sequence in _ESCAPES.items():
        if character[:1] in xml:
            xml = xml.replace(character, escape_sequence)
    return xml


def _content_type(part: str, part_type: str) -> str:
    media_type = f"{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"
    return f'<Override PartName="/xl/{part}" ContentType="{media_type}"/>'


def _crc32_combine(crc: int, block: CompressedBlock) -> int:
    """Extend a running CRC-32 with ``block``, computed as ``crc * x^(8 * size) + block.crc``."""
    factor, size = 1 << 23, block.size
    while size and crc:
        if size & 1:
            crc = _gf2_multiply(crc, factor)
        factor = _gf2_multiply(factor, factor)
        size = size >> 1
    return crc ^ block.crc


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply GF(2) polynomials modulo the CRC-32 polynomial. The top bit is the constant term."""
    product = 0
    for bit in range(31, -1, -1):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ 0xEDB88320 * (right & 1)
    return product
