"""Write Excel workbooks in parallel.

Rows are rendered and compressed in bounded-size blocks across the cluster, and a sheet shared by
several workbooks is rendered once. Writer tasks do no row-level processing: they copy compressed
blocks, buffering one tab at a time.

A workbook's digest is the XOR of the hashes of its headers and its rows, including row positions.
It is independent of partitioning and can be computed without rendering the file.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter, xor
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldrx.functions.cells import cell_values, heading_xml, row_xml
from fieldrx.operators.checksums import row_digest
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.layout import FIRST_DATA_ROW, SHEET_SOURCE
from fieldrx.sinks import xlsx
from fieldrx.storage import make_folder, to_qualified_uri
from fieldrx.tasks import Record, TaskFolder, map_rows

# Excel allows 1,048,576 rows per tab; the first is reserved for the header.
ROWS_PER_TAB = 1_048_575
ROWS_PER_BLOCK = 2_000

_BLOCK_KEY = (*SHEET_SOURCE, "rows_before", "block_no")
_BLOCK_SCHEMA = (
    "rows BIGINT, digest BIGINT, block STRUCT<data BINARY, size BIGINT, crc BIGINT>"
)
_RECEIPT_SCHEMA = """
    file_name STRING, length BIGINT, digest BIGINT, update_no INT,
    tabs ARRAY<STRUCT<sheet_no BIGINT, rows_before BIGINT, rows BIGINT>>
"""


def sheet_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    rows_per_tab: int = ROWS_PER_TAB,
    tight: bool = False,
) -> DataFrame:
    """Render ``columns`` as compressed XML blocks.

    ``rows`` must include the sheet source columns and ``row_no``. A sheet that exceeds the row
    limit overflows onto additional tabs, identified by the ``rows_before`` offset. ``tight`` uses
    a higher compression level, which is slower but leaves the writer task less data to copy.
    """
    positioned_df = _assign_row_positions(rows, columns, rows_per_tab)
    fields = [rows.schema[c] for c in columns]
    key_schema = positioned_df.select(*_BLOCK_KEY).schema
    metadata_cols = (*_BLOCK_KEY, "row_no", "digest")
    # Add the XML markup after the shuffle and sort. This reduces their data volume and keeps each
    # step's generated code small enough for the JVM to compile.
    values_df = positioned_df.repartition(*_BLOCK_KEY).selectExpr(
        *metadata_cols, "line", *cell_values(fields)
    )
    xml = row_xml(fields, "line").alias("xml")
    rendered_df = values_df.sortWithinPartitions(*_BLOCK_KEY).select(
        *metadata_cols, xml
    )
    schema = StructType([*key_schema, *StructType.fromDDL(_BLOCK_SCHEMA)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compress_block(group: pa.Table) -> pa.Table:
        block = xlsx.compress(
            "".join(group.sort_by("row_no")["xml"].to_pylist()), tight=tight
        )
        block_key = group.select(_BLOCK_KEY)[:1]
        digest = reduce(xor, group["digest"].to_pylist())
        return pa.table(
            [*block_key.columns, [group.num_rows], [digest], [block]],
            schema=arrow_schema,
        )

    return rendered_df.groupBy(*_BLOCK_KEY).applyInArrow(compress_block, schema)


def block_digests(
    rows: DataFrame, columns: Sequence[str], rows_per_tab: int = ROWS_PER_TAB
) -> DataFrame:
    """Compute the same block digests as ``sheet_blocks`` without rendering or shuffling rows."""
    positioned_df = _assign_row_positions(rows, columns, rows_per_tab)
    return positioned_df.groupBy(*_BLOCK_KEY).agg(F.bit_xor("digest").alias("digest"))


def workbook_digests(sheets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute the ``digest`` that ``write_workbooks`` would record for each ``file_name``."""
    return (
        _parts(sheets, blocks)
        .groupBy("file_name")
        .agg(F.bit_xor("digest").alias("digest"))
    )


def write_workbooks(
    sheets: DataFrame, blocks: DataFrame, folder: str, receipts: str
) -> None:
    """Write one .xlsx per ``file_name`` to ``folder``, overwriting any file with that name.

    ``sheets`` contains ``file_name``, ``sheet_no``, ``sheet_name``, ``headings`` and the source
    columns that form the join key to ``blocks``. A sheet without blocks gets only a header row.
    As each file completes, a JSON receipt describing its contents is written to the ``receipts``
    folder, including ``update_no`` if present. If ``file_no`` is present, files are assigned to
    tasks round-robin, so no task gets two files while another has none.
    """
    spark = sheets.sparkSession
    make_folder(spark, folder)
    make_folder(spark, receipts)
    folder_uri = to_qualified_uri(spark, folder)
    receipts_uri = to_qualified_uri(spark, receipts)

    def write_partition(parts: Iterable[Record]) -> Iterator[tuple[str]]:
        for file_name, file_parts in groupby(parts, itemgetter("file_name")):
            with TaskFolder(folder_uri).create(file_name) as stream:
                metadata = _write_tabs(stream, file_parts)
                receipt = {"file_name": file_name, "length": stream.tell(), **metadata}
            receipt_name = f"{sha256(file_name.encode()).hexdigest()}.json"
            with TaskFolder(receipts_uri).create(receipt_name) as stream:
                stream.write(json.dumps(receipt).encode())
            yield (file_name,)

    partition_id = (
        F.col("file_no") if "file_no" in sheets.columns else F.hash("file_name")
    )
    partitioned_df = _parts(sheets, blocks).repartitionById(
        spark.sparkContext.defaultParallelism, partition_id
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "file_name", "sheet_no", "rows_before", "block_no"
    )
    written_df = map_rows(
        sorted_df, write_partition, StructType().add("file_name", "string")
    )
    written_df.write.format("noop").mode("overwrite").save()


def read_receipts(
    spark: SparkSession, receipts: str, *partition_columns: str
) -> DataFrame:
    return spark.read.schema(", ".join([_RECEIPT_SCHEMA, *partition_columns])).json(
        receipts
    )


def sheet_row_count(sheet_no: int) -> Column:
    """Sum a sheet's data row counts across all of its tabs in a receipt."""
    tabs = F.filter("tabs", lambda tab: tab.sheet_no == sheet_no)
    return F.aggregate(tabs, F.lit(0).cast("long"), lambda rows, tab: rows + tab.rows)


def _assign_row_positions(
    rows: DataFrame, columns: Sequence[str], rows_per_tab: int
) -> DataFrame:
    """Select ``columns`` with each row's block key, line number and position-aware digest."""
    tab_offset = f"((row_no - {FIRST_DATA_ROW}) % {rows_per_tab})"
    digest = row_digest(rows.select("row_no", *columns))
    return rows.withColumn("_digest", digest).selectExpr(
        *SHEET_SOURCE,
        f"row_no - {FIRST_DATA_ROW} - {tab_offset} AS rows_before",
        f"{tab_offset} div {ROWS_PER_BLOCK} AS block_no",
        f"string({tab_offset} + {FIRST_DATA_ROW}) AS line",
        "row_no",
        "_digest AS digest",
        *(f"`{name}`" for name in columns),
    )


def _parts(sheets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Union sheet headers and data blocks, each with its contribution to the file digest."""
    layout_cols = ["sheet_no", "sheet_name", "headings"]
    optional_cols = [
        name for name in ("update_no", "file_no") if name in sheets.columns
    ]
    layout_df = sheets.withColumn("headings", heading_xml("headings"))
    layout_df = layout_df.select(
        *SHEET_SOURCE, "file_name", *layout_cols, *optional_cols
    )
    headers_df = layout_df.selectExpr("*", "0L AS rows_before", "-1L AS block_no")
    data_blocks_df = skew_safe_join(blocks, layout_df, SHEET_SOURCE, "inner")
    parts = headers_df.unionByName(data_blocks_df, allowMissingColumns=True)
    return parts.withColumn(
        "digest", F.xxhash64(*layout_cols, "rows_before", "block_no", "digest")
    )


def _write_tabs(stream: IO[bytes], parts: Iterable[Record]) -> Record:
    workbook = xlsx.WorkbookWriter(stream)
    tabs = []
    digest = 0
    for (sheet_no, rows_before), group in groupby(
        parts, itemgetter("sheet_no", "rows_before")
    ):
        tab_parts = list(group)
        blocks = [
            xlsx.CompressedBlock(**part["block"]) for part in tab_parts if part["block"]
        ]
        workbook.add_tab(tab_parts[0]["sheet_name"], tab_parts[0]["headings"], blocks)
        row_count = sum(part["rows"] or 0 for part in tab_parts)
        tabs.append(
            {"sheet_no": sheet_no, "rows_before": rows_before, "rows": row_count}
        )
        digest = reduce(xor, (part["digest"] for part in tab_parts), digest)
    workbook.close()
    return {"digest": digest, "update_no": tab_parts[0].get("update_no"), "tabs": tabs}
