"""Write sheets as CSV files and read them back losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.operators.geography import AREA_NAME
from fieldrx.storage import hidden_sibling_path, change_suffixes, commit_staged_folder

ROWS_PER_BLOCK = 2_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The CSV reader parses both empty fields and fields equal to nullValue as null. Using a sentinel
# that never occurs in the data preserves a quoted "" as an empty string.
_NULL_MARKER = "\uffff\ufffe"


def write_sheet_csv(df: DataFrame, columns: Sequence[str], folder: str) -> None:
    """Overwrite ``folder`` with one CSV file per area, sorted by ``row_no``.

    Rows are formatted and sorted in parallel in blocks of bounded size, so the single task that
    writes each file only has to concatenate its blocks.
    """
    block_no = F.floor(F.col("row_no") / ROWS_PER_BLOCK)
    line = F.struct("row_no", F.to_csv(F.struct(*columns), _CSV_OPTIONS).alias("text"))
    blocks = (
        df.withColumn("block_no", block_no)
        .repartition(*AREA_NAME, "block_no")
        .groupBy(*AREA_NAME, "block_no")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
    )
    header = F.when(F.col("block_no") == 0, ",".join(columns))
    sorted_blocks = (
        blocks.select(*AREA_NAME, "block_no", F.concat_ws("\n", header, "lines.text"))
        .repartition(*AREA_NAME)
        .sortWithinPartitions(*AREA_NAME, "block_no")
    )
    staging_path = hidden_sibling_path(folder, "staged")
    writer = sorted_blocks.drop("block_no").write.partitionBy(*AREA_NAME)
    writer.options(maxRecordsPerFile=0).text(staging_path)
    change_suffixes(df.sparkSession, staging_path, ".txt", ".csv")
    commit_staged_folder(df.sparkSession, staging_path, folder)


def read_sheet_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, header=True, recursiveFileLookup=True
    )
    return reader.csv(folder, multiLine=True, nullValue=_NULL_MARKER, mode="FAILFAST")
