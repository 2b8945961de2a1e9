"""Data quality checks for input errors that would distort a report."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.joins import flag_unknown
from fieldrx.operators.privacy import PRIVACY_FLAG, is_restricted, is_visible
from fieldrx.session import run_concurrently
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import force_sort_merge_join, resolve_output_folder


def source_integrity_audit(
    spark: SparkSession, data: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Count orphaned keys, nulls, invalid flags and ambiguous names, and write the failing rows.

    The checked tables have different schemas, so each failing row is stored as JSON by check name.
    """
    tables = Tables.of(spark, data)
    tables.require("rx_facts", "prescribers", "call_plan", "call_log", "zip_alignment")
    flagged_tables = _flag_failures(tables)
    failures, row_counts = [], []
    for table_name, flagged in flagged_tables.items():
        table = getattr(tables, table_name)
        check_names = [
            column for column in flagged.columns if column not in table.columns
        ]
        failed_checks = F.array_compact(
            F.array(*(F.when(F.col(check), check) for check in check_names))
        )
        record = F.to_json(F.struct(*table.columns)).alias("record")
        failing_rows = flagged.where(" OR ".join(check_names))
        failures.append(
            failing_rows.select(F.explode(failed_checks).alias("check_name"), record)
        )
        row_count = table.agg(F.count("*").alias("checked_rows"))
        row_counts.append(
            row_count.select(
                F.explode(F.lit(check_names)).alias("check_name"), "checked_rows"
            )
        )

    path = f"{resolve_output_folder(spark, output_dir)}/failing_rows"
    stored_failures = write_table(
        reduce(DataFrame.union, failures), path, ["check_name"]
    )
    failure_counts = stored_failures.groupBy("check_name").agg(
        F.count("*").alias("failed_rows")
    )
    summary = (
        reduce(DataFrame.union, row_counts)
        .join(failure_counts, "check_name", "left")
        .fillna(0)
    )
    return summary.withColumn("passed", F.col("failed_rows") == 0)


def plan_master_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return one row per mismatch between the call plan and the master or ZIP alignment.

    A privacy flag missing from the plan is the most urgent mismatch.
    """
    tables = Tables.of(spark, data)
    master = tables.prescribers.select(
        "rel_id", F.struct(PRIVACY_FLAG, "npi", "zip").alias("master")
    )
    alignment = tables.zip_alignment_pcp.select(
        "zip", F.struct("terr_number").alias("map")
    )
    joined = tables.call_plan.join(master, "rel_id", "left").join(
        alignment, "zip", "left"
    )
    null_string = F.lit(None).cast("string")

    def build_issue(
        name: str, condition: Column, plan_value: Column, other_value: Column
    ) -> Column:
        values = (plan_value.alias("plan_value"), other_value.alias("other_value"))
        return F.when(condition, F.struct(F.lit(name).alias("issue"), *values))

    def check_mismatch(name: str, source: str, column: str) -> Column:
        plan_value = F.col(column)
        other_value = F.col(source)[column]
        return build_issue(
            name,
            F.col(source).isNotNull() & ~plan_value.eqNullSafe(other_value),
            plan_value,
            other_value,
        )

    issues = F.array(
        build_issue(
            "not_in_master", F.col("master").isNull(), null_string, null_string
        ),
        check_mismatch("flag_differs", "master", PRIVACY_FLAG),
        check_mismatch("npi_differs", "master", "npi"),
        check_mismatch("zip_differs", "master", "zip"),
        build_issue("zip_unaligned", F.col("map").isNull(), F.col("zip"), null_string),
        check_mismatch("territory_differs", "map", "terr_number"),
    )
    return joined.select("rel_id", F.inline(issues)).dropna(subset="issue")


def _flag_failures(tables: Tables) -> dict[str, DataFrame]:
    """Return each audited table with a boolean column per check, true where the row fails it."""
    rx = tables.rx_facts
    master = tables.prescribers
    calls = tables.call_log
    alignment = tables.zip_alignment
    pcp_alignment = tables.zip_alignment_pcp
    master_ids = master.select("rel_id")

    def flag_calls() -> DataFrame:
        with_account_flag = flag_unknown(
            calls, "account_id", master_ids, "call_account"
        )
        return flag_unknown(
            with_account_flag, "parent_call_id", calls.select("call_id"), "call_parent"
        )

    flagged_facts, flagged_calls = run_concurrently(
        tables.spark,
        lambda: flag_unknown(rx, "rel_id", master_ids, "rx_prescriber"),
        flag_calls,
    )
    flagged_master = _flag_missing(
        master, "zip", alignment.select("zip"), "prescriber_zip"
    )
    flagged_plan = _flag_missing(
        tables.call_plan, "rel_id", force_sort_merge_join(master_ids), "plan_prescriber"
    )
    is_ambiguous = (F.count_distinct("terr_number") > 1).alias("territory_name")
    return {
        "rx_facts": flagged_facts.withColumns(
            {
                "rx_prescriber": F.expr("rx_prescriber OR rel_id IS NULL"),
                "rx_complete": F.expr(
                    "product IS NULL OR rx_date IS NULL OR trx IS NULL"
                ),
            }
        ),
        "prescribers": flagged_master.withColumn(
            "prescriber_flag", ~is_visible() & ~is_restricted()
        ),
        "call_plan": _flag_missing(
            flagged_plan, "zip", pcp_alignment.select("zip"), "plan_zip"
        ),
        "call_log": flagged_calls.withColumn(
            "call_account", F.expr("call_account OR account_id IS NULL")
        ),
        "zip_alignment": alignment.join(
            alignment.groupBy("territory").agg(is_ambiguous), "territory", "left"
        ),
    }


def _flag_missing(
    df: DataFrame, join_key: str, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``join_key`` is null or not in ``keys``, which must be unique."""
    lookup = keys.toDF(join_key).withColumn(flag_column, F.lit(False))
    return df.join(lookup, join_key, "left").fillna({flag_column: True})
