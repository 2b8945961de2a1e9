"""Thinned scans and bucketed tables move as few rows as they promise."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fieldrx import Settings
from fieldrx.operators.cohorts import new_writers
from fieldrx.operators.joins import KeyFilter, join_within_days
from fieldrx.plans.call_plan.reports import build_targets
from fieldrx.plans.upkeep.closing import ClosedWeeks
from fieldrx.plans.upkeep.mart import compute_bucket_count, prescriber_mart
from fieldrx.plans.writers import reports
from fieldrx.plans.writers.detail import build_volumes
from fieldrx.sources.tables import Tables
from fieldrx.storage import BROADCAST_THRESHOLD_KEY
from tests.support import (
    make_fact,
    final_plan,
    make_df,
    count_shuffled_rows,
    spark_conf,
    values,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "limit, most", [(10**6, 5_000), (20_000, 5_500), (100, 50_000)]
)
def test_thinning_keeps_every_match_and_moves_no_row(spark, limit, most):
    table = spark.range(50_000).selectExpr("string(id) AS key", "id % 7 AS part")
    with spark_conf(spark, NO_BROADCAST_CONF | {BROADCAST_THRESHOLD_KEY: str(limit)}):
        thinned = KeyFilter(table.where("key LIKE '%0'"), ["key", "part"]).thinning(
            table
        )
        assert (
            thinned.where("key LIKE '%0'").count() == 5_000 <= thinned.count() <= most
        )
        assert count_shuffled_rows(thinned.groupBy().count()) < 1_000


@pytest.mark.parametrize("limit", [10**6, 400], ids=["broadcast keys", "Bloom filter"])
def test_new_writers_shuffle_only_the_history_of_the_weeks_writers(spark, limit):
    weeks = [date(2024, 6, 7) - timedelta(weeks=back) for back in range(0, 100, 5)]
    current = [
        make_fact(str(number), "2024-06-14", 1) for number in range(0, 2_100, 50)
    ]
    history = [
        make_fact(str(number), week, 1) for number in range(2_000) for week in weeks
    ]
    with spark_conf(spark, NO_BROADCAST_CONF | {BROADCAST_THRESHOLD_KEY: str(limit)}):
        new = new_writers(make_df(spark, "rx_facts", history + current), Settings())
        assert (
            count_shuffled_rows(new) < 3 * len(current) * len(weeks) < len(history) / 10
        )
        assert values(new) == [("2000",), ("2050",)]


@pytest.fixture(scope="module")
def mart(spark, awkward_dir, tmp_path_factory) -> str:
    folder = f"{tmp_path_factory.mktemp('mart')}/it's 100%"
    prescriber_mart(spark, awkward_dir, output_dir=folder, buckets=5)
    return folder


def test_the_marts_five_tables_join_without_an_exchange(spark, awkward_dir, mart):
    with spark_conf(spark, NO_BROADCAST_CONF):
        plan = final_plan(
            prescriber_mart(spark, awkward_dir, output_dir=mart, buckets=5)
        )
    assert plan.count("Bucketed: true") == 5 and "Exchange" not in plan
    assert not spark.catalog.listTables()


def test_reports_join_the_stored_sides_in_place(spark, awkward_dir, mart, monkeypatch):
    plain, stored = Tables(spark, awkward_dir), []
    tables = plain.with_mart(mart)
    store = reports.checkpoint_counted
    monkeypatch.setattr(
        reports, "checkpoint_counted", lambda df: stored.append(df) or store(df)
    )
    with spark_conf(spark, NO_BROADCAST_CONF):
        report = reports.region_report(spark, tables, stored_dir=mart)
        targets = build_targets(tables, Settings(strict_privacy=True), mart)
        for joined in (stored[0], targets):
            plan = final_plan(joined)
            assert plan.count("Join") == 2 and "Exchange" not in plan
    assert values(report) == values(reports.region_report(spark, plain))
    assert values(targets) == values(
        build_targets(plain, Settings(strict_privacy=True))
    )


def test_new_sums_come_to_the_bucketed_master_and_totals(spark, awkward_dir, mart):
    tables = Tables(spark, awkward_dir).with_mart(mart)
    store = ClosedWeeks(spark, mart)
    tables = tables.replacing(zip_alignment=F.broadcast(tables.zip_alignment))
    store.close(tables, date(2024, 6, 7))
    with spark_conf(spark, NO_BROADCAST_CONF):
        for rows in (
            build_volumes(tables, Settings()),
            store.totals_at(tables, date(2024, 6, 14)),
        ):
            above, stored, _ = final_plan(rows).partition("Bucketed: true")
            assert stored and "Join" in above and not re.search(r"\bExchange", above)


def test_the_number_of_buckets_doubles_with_the_master():
    assert [
        compute_bucket_count(rows) for rows in (0, 9_000_000, 15_000_000, 17_000_000)
    ] == [8, 16, 16, 32]


def test_a_range_join_broadcasts_no_side_on_the_strength_of_an_estimate(spark):
    days = spark.range(1_000).selectExpr(
        "string(id % 10) AS key", "date_from_unix_date(id) AS day"
    )
    pairs = join_within_days(
        days, days.toDF("key", "other"), "key", "day", "other", (-28, 28)
    )
    assert "Broadcast" not in final_plan(pairs)
