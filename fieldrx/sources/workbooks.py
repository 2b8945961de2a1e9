"""Read Excel workbooks in parallel."""

from collections.abc import Iterator, Mapping
from decimal import Decimal
from io import BytesIO
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

from fieldrx.functions.cells import extract_cell_text, extract_row_number
from fieldrx.sources import xlsx
from fieldrx.storage import to_qualified_uri
from fieldrx.tasks import TaskFolder, flat_map_rows


def read_workbooks(
    files: DataFrame, tab: int | str, header_row: int, headers: Mapping[str, str]
) -> DataFrame:
    """Read the columns in ``headers`` (column name -> header text) from each file's ``content``.

    Returns ``file_path``, ``source_row``, ``problem`` and, per column, its string value and a
    ``<name>_is_text`` flag. Rows where all requested columns are empty are skipped. An invalid file
    produces a single row containing only its path and ``problem``.
    """
    schema = StructType().add("file_path", "string").add("source_row", "long")
    schema.add("problem", "string")
    for name in headers:
        schema.add(name, "string").add(f"{name}_is_text", "boolean")
    required_headers = list(headers.values())

    def read_file(file: dict) -> list[tuple]:
        def build_error_result(problem: str) -> list[tuple]:
            return [
                (
                    file["file_path"],
                    None,
                    problem,
                    *[None, None] * len(required_headers),
                )
            ]

        try:
            rows = dict(xlsx.iter_tab_rows(BytesIO(file["content"]), tab))
        except xlsx.WORKBOOK_READ_ERRORS as error:
            return build_error_result(f"unreadable: {error!r}")
        first_index_by_header = {
            cell: idx
            for idx, cell in sorted(rows.get(header_row, {}).items(), reverse=True)
        }
        if missing := [
            header for header in required_headers if header not in first_index_by_header
        ]:
            return build_error_result(
                f"headless: row {header_row} lacks {', '.join(missing)}"
            )

        records = []
        for row_no, cells in rows.items():
            values = [
                cells.get(first_index_by_header[header]) for header in required_headers
            ]
            if row_no > header_row and any(value is not None for value in values):
                fields = (
                    field
                    for cell in values
                    for field in (_format_cell(cell), type(cell) is str)
                )
                records.append((file["file_path"], row_no, None, *fields))
        return records

    return flat_map_rows(files.select("file_path", "content"), read_file, schema)


def read_first_rows(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``cells``, the first row of its ``tab`` as strings.

    Empty cells before the last non-empty one are null. If no cells are read, ``problem`` holds the
    reason.
    """
    schema = StructType(list(files.drop("content").schema))
    schema.add("cells", ArrayType(StringType())).add("problem", "string")

    def read_file(file: dict) -> list[tuple]:
        content, cells, problem = file.pop("content"), {}, "the first row is empty"
        try:
            cells = dict(
                islice(xlsx.iter_tab_rows(BytesIO(content), file["tab"]), 1)
            ).get(1)
        except xlsx.WORKBOOK_READ_ERRORS as error:
            problem = (
                f"unreadable: {error!r}" if content else "the file is missing or empty"
            )
        if not cells:
            return [(*file.values(), None, problem)]
        return [
            (
                *file.values(),
                [_format_cell(cells.get(idx)) for idx in range(max(cells) + 1)],
                None,
            )
        ]

    return flat_map_rows(files, read_file, schema)


def read_tabs(tabs: DataFrame, folder: str, columns: Mapping[str, int]) -> DataFrame:
    """Read ``columns`` (name -> 0-based index) as strings from a weekly run's workbooks.

    ``tabs`` identifies each tab by ``file_name`` in ``folder`` and 0-based ``tab_no``. Its columns
    are included in every output row, followed by ``line``, the row number within the tab. Tabs are
    streamed independently, so each unit of work is bounded by the per-tab row limit.
    """
    uri = to_qualified_uri(tabs.sparkSession, folder)

    def read_tab(tab: dict) -> Iterator[tuple]:
        with TaskFolder(uri).open(tab["file_name"]) as file:
            yield from (
                (*tab.values(), xml)
                for xml in xlsx.iter_raw_xml_rows(file, tab["tab_no"])
            )

    partitioned_df = tabs.repartition(
        2 * tabs.sparkSession.sparkContext.defaultParallelism
    )
    xml_df = flat_map_rows(
        partitioned_df, read_tab, StructType(list(tabs.schema)).add("xml", "string")
    )
    cells = (extract_cell_text("xml", idx).alias(name) for name, idx in columns.items())
    return xml_df.select(*tabs.columns, extract_row_number("xml").alias("line"), *cells)


def _format_cell(value: xlsx.CellValue | None) -> str | None:
    """Format a value as a spreadsheet displays it, with no decimals on whole numbers."""
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    return str(value).upper() if isinstance(value, bool) else value
