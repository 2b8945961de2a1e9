"""Read vendor deliveries of prescription facts from CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.periods import parse_compact_date
from fieldrx.sources.schemas import SCHEMAS

FACTS_SCHEMA = SCHEMAS["rx_facts"]

# Quotes are escaped by doubling, and leading and trailing whitespace is significant.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_deliveries(
    spark: SparkSession, landing_dir: str, multiline: bool = False
) -> DataFrame:
    """Stream a folder of CSV files as typed facts, parsing ``rx_date`` from ``yyyyMMdd``.

    Rows with the wrong field count or a failed cast are retained, with their raw values in
    ``unparsable``. A header mismatch fails the stream. ``multiline`` allows line breaks inside
    quoted values, but makes files non-splittable.
    """
    raw_schema = ", ".join(
        f"{name} STRING" for name in [*FACTS_SCHEMA.names, "malformed"]
    )
    raw_df = spark.readStream.options(**CSV_OPTIONS, enforceSchema=False).csv(
        landing_dir,
        schema=raw_schema,
        multiLine=multiline,
        columnNameOfCorruptRecord="malformed",
    )
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in FACTS_SCHEMA
    }
    typed_cols["rx_date"] = parse_compact_date("rx_date")
    parsed_df = raw_df.withColumns(
        {**typed_cols, "delivered": F.struct(*FACTS_SCHEMA.names)}
    )

    cast_failed = " OR ".join(
        f"(delivered.{name} IS NOT NULL AND {name} IS NULL)" for name in typed_cols
    )
    unparsable = F.coalesce(
        "malformed", F.when(F.expr(cast_failed), F.col("delivered").cast("string"))
    )
    return parsed_df.select(*FACTS_SCHEMA.names, unparsable.alias("unparsable"))
