"""Load message templates from HTML files and sheet headers from the first row of workbooks."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.ranking import first_per_key
from fieldrx.sources.files import scan_files
from fieldrx.sources.workbooks import read_first_rows
from fieldrx.storage import checkpoint

logger = logging.getLogger(__name__)


def load_templates(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """Load the message templates matching ``glob`` as ``report_templates`` rows.

    The lowercased first word of the file name identifies the template's level. Only the latest file
    per level is used. If it is not valid UTF-8, it is logged and skipped.
    """
    name = F.lower(F.regexp_extract("file_name", "^[A-Za-z]+", 0))
    body = F.col("content").cast("string")
    templates_df = _get_latest_templates(
        scan_files(spark, folder, glob).withColumn("template_name", name)
    ).select(
        "template_name",
        body.alias("body"),
        F.lit(None).cast("array<string>").alias("header_cells"),
        F.when(~F.is_valid_utf8(body), "the file is not UTF-8").alias("problem"),
    )
    return _drop_invalid_templates(templates_df)


def load_sheet_templates(
    spark: SparkSession, folder: str, sheets: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Load ``sheets`` (template name -> (file name, tab name)) as ``report_templates`` rows.

    Templates whose file or tab is missing or unreadable are logged and skipped.
    """
    requested_df = spark.createDataFrame(
        [(name, *location) for name, location in sheets.items()],
        "template_name STRING, file_name STRING, tab STRING",
    )
    files_df = _get_latest_templates(
        requested_df.join(scan_files(spark, folder), "file_name", "left")
    )
    headers_df = read_first_rows(files_df.select("template_name", "tab", "content"))
    return _drop_invalid_templates(
        headers_df.selectExpr(
            "template_name", "string(NULL) AS body", "cells AS header_cells", "problem"
        )
    )


def _get_latest_templates(files: DataFrame) -> DataFrame:
    return first_per_key(
        files, ["template_name"], [F.desc("created_at"), F.desc("file_path")]
    )


def _drop_invalid_templates(templates: DataFrame) -> DataFrame:
    templates = checkpoint(templates)
    for row in (
        templates.dropna(subset="problem").select("template_name", "problem").collect()
    ):
        logger.warning("The template %s was not loaded: %s", *row)
    return templates.where(F.col("problem").isNull()).drop("problem")
