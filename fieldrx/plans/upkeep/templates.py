"""Storage for sheet and message templates, which are loaded incrementally from files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.naming import label_month_columns
from fieldrx.operators.layout import WRITER_TEMPLATE
from fieldrx.settings import Settings
from fieldrx.sinks.tables import read_table, write_table
from fieldrx.storage import list_names


def store_templates(templates: DataFrame, data_dir: str) -> DataFrame:
    """Upsert ``templates`` by name into the ``report_templates`` table in ``data_dir``."""
    spark = templates.sparkSession
    path = f"{data_dir}/report_templates.parquet"
    if list_names(spark, path):
        existing_df = read_table(spark, path, templates.schema)
        templates = templates.unionByName(
            existing_df.join(templates, "template_name", "left_anti")
        )
    return write_table(templates, path)


def get_template_contents(templates: DataFrame, settings: Settings) -> DataFrame:
    """Return raw ``content`` and rendered ``shown`` per message (column 0) and header (from 1)."""
    cells = F.col("header_cells")
    has_month_columns = F.col("template_name") == WRITER_TEMPLATE
    labels = F.when(has_month_columns, label_month_columns(cells, settings)).otherwise(
        cells
    )
    pairs = F.zip_with(cells, labels, lambda content, label: F.array(content, label))
    headers = templates.select("template_name", F.posexplode(pairs)).selectExpr(
        "template_name", "pos + 1L AS column_no", "col[0] AS content", "col[1] AS shown"
    )
    messages = templates.dropna(subset="body").selectExpr(
        "template_name", "0L", "body", "body"
    )
    return headers.union(messages)
