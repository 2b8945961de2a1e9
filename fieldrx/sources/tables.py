"""Read input tables and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldrx.session import run_concurrently
from fieldrx.sources.arrivals import FactFiles
from fieldrx.sources.buckets import bucket_count, read_parquet
from fieldrx.sources.schemas import FACT_MONTH, SCHEMAS
from fieldrx.storage import resolve_committed_path

# Inputs with one row per prescriber. A mart stores bucketed copies of these.
MART_INPUTS = ("prescribers", "call_plan")


class InputError(ValueError):
    """Raised when an input is invalid or insufficient for the requested report."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    ``column_mapping`` maps physical column names to logical ones. Missing columns raise an error
    instead of defaulting to null, because a null privacy flag would expose restricted data.
    """
    if column_mapping:
        df = df.withColumnsRenamed(dict(column_mapping))
    available_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name not in available_cols]
    if missing_cols:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing_cols)}")
    if df.schema == schema:
        return df
    return df.select(
        *(df[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return resolve_committed_path(spark, data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return _conform_input_table(
        read_parquet(spark, table_path(spark, data_dir, name)), name
    )


class Tables:
    """Exposes a folder's input tables as lazily loaded attributes.

    A DataFrame passed as a keyword argument overrides the table of that name. This lets a report
    run on ingested facts, the merged prescriber master or a database table.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._master_dir = data_dir
        self._opened = {
            name: _conform_input_table(df, name) for name, df in overrides.items()
        }
        self._replaced = set(overrides)
        self._fact_files: FactFiles | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: TableSource) -> Tables:
        return source if isinstance(source, cls) else cls(spark, source)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no input table named {name!r}")
        if name not in self._opened:
            self._opened[name] = scan_table(self.spark, self.data_dir, name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        tables = Tables(self.spark, self.data_dir, **(self._opened | overrides))
        tables._master_dir, tables._replaced = self._master_dir, self._replaced | set(
            overrides
        )
        tables._fact_files = None if "rx_facts" in overrides else self._fact_files
        return tables

    def with_facts(self, facts: DataFrame, files: FactFiles | None) -> Tables:
        """Return a copy with ``rx_facts`` overridden by ``facts``, backed by ``files``."""
        tables = self.replacing(rx_facts=facts)
        tables._fact_files = files
        return tables

    def fact_files(self) -> FactFiles | None:
        """Return the fact table's files, or None if it was overridden without backing files."""
        if "rx_facts" in self._replaced:
            return self._fact_files
        return FactFiles(
            self.rx_facts, table_path(self.spark, self.data_dir, "rx_facts")
        )

    def with_mart(self, mart_dir: str) -> Tables:
        """Return a copy that uses the bucketed prescriber master and call plan in ``mart_dir``."""
        mart_tables = {
            name: scan_table(self.spark, mart_dir, name) for name in MART_INPUTS
        }
        tables = self.replacing(**mart_tables)
        tables._master_dir = mart_dir
        return tables

    @cached_property
    def buckets(self) -> int:
        """The stored master's bucket count, or 0 if unbucketed. Summaries use the same count."""
        return bucket_count(
            self.spark, table_path(self.spark, self._master_dir, "prescribers")
        )

    def require(self, *names: str) -> None:
        """Open the named tables eagerly and concurrently, so a job fails fast on invalid input."""
        unopened_names = (name for name in names if name not in self._opened)
        run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in unopened_names)
        )


TableSource = str | Tables


def _conform_input_table(df: DataFrame, name: str) -> DataFrame:
    """Apply a table's schema. Facts keep their month column, if any, for partition pruning."""
    partition_fields = (
        [df.schema[FACT_MONTH]]
        if name == "rx_facts" and FACT_MONTH in df.columns
        else []
    )
    return conform_to_schema(df, StructType([*SCHEMAS[name], *partition_fields]), name)
