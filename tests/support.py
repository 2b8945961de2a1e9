"""Test helpers for building small input datasets and comparing results."""

import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fieldrx.sources.schemas import AMOUNT, DATE, SCHEMAS, TIME

_PARSERS = {DATE: date.fromisoformat, TIME: datetime.fromisoformat, AMOUNT: Decimal}


@contextmanager
def spark_conf(spark, conf: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows. Dates, timestamps and amounts may be strings."""
    schema = SCHEMAS[name]

    def cast_value(column: str, value):
        parse = _PARSERS.get(schema[column].dataType)
        return parse(str(value)) if parse and value is not None else value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_fact(rel_id, rx_date, trx, product="RA1", **overrides) -> dict:
    row = {"rel_id": rel_id, "product": product, "rx_date": rx_date, "trx": trx}
    return {"loaded_at": "2024-06-19", **row, **overrides}


def make_call(call_id, account_id=None, time=None, **overrides) -> dict:
    return {
        "call_id": call_id,
        "account_id": account_id,
        "call_date_time": time,
        **overrides,
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def collect_by_key(df: DataFrame, key: str, column: str) -> dict:
    pairs = values(df, key, column)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += map(node.children().apply, range(node.children().size()))
    return total


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir) -> list[tuple]:
    """Run a query in DuckDB and return its rows as a sorted list of tuples."""
    columns = (column.to_pylist() for column in run_sql(sql, data_dir).columns)
    return sorted(zip(*columns), key=_sort_key)


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``result`` matches the query's schema and rows, with a tolerance for doubles."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    doubles_last = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )
    return sorted(rows, key=lambda row: _sort_key([row[i] for i in doubles_last]))


def _sort_key(row) -> list:
    return [(value is not None, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
