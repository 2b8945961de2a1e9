"""Tests that physical plans avoid unnecessary scans and shuffles."""

import re

import pytest

from fieldrx import Settings
from fieldrx.functions.periods import month_label
from fieldrx.jobs import JOBS
from fieldrx.operators.cohorts import new_writers
from fieldrx.plans.writers.detail import build_volumes
from fieldrx.sources.tables import Tables
from tests.support import final_plan, spark_conf, values

UNSCALABLE_OPERATORS = re.compile(
    "Python|InArrow|InPandas|Cartesian|Broadcast|SinglePartition"
)


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with spark_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def fact_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "rx_facts" in line
    ]


def test_volumes_use_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    plan = final_plan(build_volumes(Tables(spark, sample_dir), Settings()))
    (scan,) = fact_scans(plan)
    assert "In(product" in scan and "GreaterThanOrEqual(rx_date,2023-06-17)" in scan
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == [
        "rel_id",
        "product",
        "rx_date",
        "trx",
    ]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan.partition("Exchange hashpartitioning")[2]


def test_prunes_monthly_fact_partitions_to_reporting_year(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    facts_df = tables.rx_facts.withColumn("rx_month", month_label("rx_date"))
    facts_df.write.parquet(f"{tmp_path}/facts", partitionBy="rx_month")
    partitioned_tables = tables.replacing(
        rx_facts=spark.read.parquet(f"{tmp_path}/facts")
    )

    volumes_df = build_volumes(partitioned_tables, Settings())
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 202306[^]]*<= 202406", final_plan(volumes_df)
    )
    assert values(volumes_df) == values(build_volumes(tables, Settings()))


@pytest.mark.parametrize(
    "name",
    [
        "top_writers",
        "point_in_time_credit",
        "weekly_volume_alerts",
        "approx_heavy_prescribers",
    ],
)
def test_job_scans_facts_once_without_unscalable_operators(
    spark, sample_dir, as_if_large, name
):
    assert_single_scalable_scan(final_plan(JOBS[name](spark, sample_dir)))


def test_new_writer_report_reuses_single_fact_scan(spark, sample_dir, as_if_large):
    assert_single_scalable_scan(
        final_plan(new_writers(Tables(spark, sample_dir).rx_facts, Settings()))
    )
    report_plan = final_plan(JOBS["new_this_week_report"](spark, sample_dir))
    assert not fact_scans(report_plan) and not UNSCALABLE_OPERATORS.search(report_plan)


@pytest.mark.parametrize(
    "name", ["region_report", "national_writer_report", "call_plan_report"]
)
def test_large_report_checkpoints_wide_rows_once(
    spark, awkward_dir, as_if_large, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    JOBS[name](spark, awkward_dir)
    assert sum(len(df.columns) > 10 for df in checkpointed_dfs) == 1


def assert_single_scalable_scan(plan: str) -> None:
    assert len(fact_scans(plan)) == 1
    assert not UNSCALABLE_OPERATORS.search(plan)
