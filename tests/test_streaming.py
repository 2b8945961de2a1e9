"""Tests for the streaming jobs, each restarted for every input batch."""

from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldrx import Settings
from fieldrx.sinks.keyed_table import KeyedTable
from fieldrx.sources.tables import Tables
from fieldrx.storage import BROADCAST_THRESHOLD_KEY
from fieldrx.streaming.calls import CallFollowUps, RepSessions, RollingCallCounts
from fieldrx.streaming.job import stream_table
from fieldrx.streaming.prescriptions import (
    NewWriterAlerts,
    TerritoryLeaders,
    TerritoryVolume,
)
from fieldrx.streaming.privacy import RestrictedPrescribers
from tests.support import (
    make_arrow_table,
    collect_by_key,
    make_call,
    make_fact,
    final_plan,
    spark_conf,
    values,
    write_tables,
)


class StreamJobHarness:
    """Writes input batches and runs a streaming job on them.

    With ``crash``, the job first fails after committing one table and is then restarted.
    """

    def __init__(self, spark, folder, make_job, *names):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        self.names = names
        self.deliveries = 0

    def deliver(self, *tables: list[dict], crash: bool = False):
        self.deliveries += 1
        for name, rows in zip(self.names, tables):
            (self.folder / name).mkdir(exist_ok=True)
            path = self.folder / name / f"{self.deliveries}.parquet"
            pq.write_table(make_arrow_table(name, rows), path)
        if crash:
            self._crash()
        return self._run()

    def _run(self):
        streams = (
            stream_table(self.spark, str(self.folder / name), name)
            for name in self.names
        )
        return self.make_job(str(self.folder / "job")).catch_up(*streams)

    def _crash(self):
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(table, batch, *args, **kwargs):
            original_upsert(table, batch, *args, **kwargs)
            if batch.isdigit():
                raise ConnectionError("lost")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            self._run()


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    flags = {"a": None, "b": None, "hidden": "Y"}
    data_dir = write_tables(
        tmp_path / "static",
        prescribers=[
            {"rel_id": i, "zip": "1", "pdrp_indicator": flags[i]} for i in flags
        ],
        zip_alignment=[{"zip": "1", "territory": "T", "terr_number": "01"}],
    )
    return Tables(spark, data_dir)


def test_territory_volume_handles_late_facts_and_unknown_ids(spark, tables, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, partial(TerritoryVolume, tables), "rx_facts"
    )
    harness.deliver(
        [make_fact("a", "2023-01-06", 1), make_fact(None, "2024-06-10", 2, "RA2")]
    )
    volume = harness.deliver(
        [make_fact("b", "2022-12-31", 3, "RA3"), make_fact("a", None, 9)], crash=True
    )
    assert values(volume) == [
        ("0", date(2024, 6, 14), 1, 0, 2, 0),
        ("01", date(2023, 1, 6), 2, 1, 4, 0.25),
    ]


def test_reversal_promotes_next_writer_into_leaders(spark, tables, tmp_path):
    make_job = partial(TerritoryLeaders, tables, settings=Settings(top_rank=2))
    harness = StreamJobHarness(spark, tmp_path, make_job, "rx_facts")
    volumes = {"hidden": 9, "a": 5, "b": 1}
    leaders = harness.deliver(
        [make_fact(rel_id, "2024-06-10", trx) for rel_id, trx in volumes.items()]
    )
    assert collect_by_key(leaders, "rel_id", "territory_rank") == {
        "hidden": None,
        "a": 2,
    }
    leaders = harness.deliver([make_fact("a", "2023-07-01", -5)], crash=True)
    assert collect_by_key(leaders, "rel_id", "focus_trx") == {"hidden": None, "b": 1}


def test_gapless_ranks_do_not_leak_masked_leader_rank(spark, tables, tmp_path):
    make_job = partial(
        TerritoryLeaders, tables, settings=Settings(top_rank=2, gapless_ranks=True)
    )
    harness = StreamJobHarness(spark, tmp_path, make_job, "rx_facts")
    volumes = {"hidden": 9, "a": 5, "b": 1}

    def deliver_and_get_ranks(*facts: dict) -> dict:
        return collect_by_key(harness.deliver(list(facts)), "rel_id", "territory_rank")

    initial_ranks = deliver_and_get_ranks(
        *(make_fact(rel_id, "2024-06-10", trx) for rel_id, trx in volumes.items())
    )
    assert (
        initial_ranks
        == deliver_and_get_ranks(make_fact("hidden", "2024-06-10", -6))
        == {"hidden": None, "a": 1, "b": 2}
    )
    assert deliver_and_get_ranks(make_fact("hidden", "2024-06-10", "-2.5")) == {
        "a": 1,
        "b": 2,
    }


def test_late_facts_retract_and_move_new_writer_alerts(spark, tmp_path, either_size):
    harness = StreamJobHarness(
        spark, tmp_path, partial(NewWriterAlerts, spark), "rx_facts"
    )
    alerts = harness.deliver(
        [
            *(make_fact(i, "2024-06-14", 1) for i in "abc"),
            make_fact("b", "2024-06-07", 1),
        ]
    )
    assert values(alerts, "week_ending") == [
        (date(2024, 6, day),) for day in (7, 14, 14)
    ]
    late_facts = [
        make_fact("a", "2022-06-24", 1),
        make_fact("b", "2024-06-07", "-0.1"),
        make_fact("c", "2022-06-17", 2),
    ]
    assert values(harness.deliver(late_facts, crash=True)) == [
        ("a", date(2022, 6, 24), 1),
        ("b", date(2024, 6, 14), 1),
        ("c", date(2022, 6, 17), 2),
        ("c", date(2024, 6, 14), 1),
    ]


def test_late_calls_count_in_all_thirteen_rolling_weeks(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, partial(RollingCallCounts, spark), "call_log"
    )
    harness.deliver(
        [make_call("1", "a", "2024-06-15"), make_call("2", None, "2024-06-15")]
    )
    harness.deliver([make_call("3", "a", "2024-06-14 23:59")], crash=True)
    counts = collect_by_key(
        harness.deliver([make_call("4", "a", "2024-06-08")]), "data_week", "calls"
    )
    assert min(counts) == date(2024, 6, 14)
    assert list(counts.values()) == [2, *[3] * 12, 1]


def test_rolling_counts_use_no_state_store_or_broadcast(spark, tmp_path):
    times = [
        datetime(2023, 1, 6, 9) + timedelta(day)
        for day in (0, 0, 91, 400, 1, 84, 85, -200)
    ]
    calls = [make_call(str(i), "a", time) for i, time in enumerate(times)]
    expected = [
        ("a", friday, len(window_times), max(window_times))
        for friday in (date(2022, 1, 7) + timedelta(weeks=week) for week in range(150))
        if (
            window_times := [
                time for time in times if 0 <= (friday - time.date()).days < 91
            ]
        )
    ]
    harness = StreamJobHarness(
        spark, tmp_path, partial(RollingCallCounts, spark), "call_log"
    )
    harness.deliver(calls[:4])
    assert values(harness.deliver(calls[4:])) == expected
    assert not (tmp_path / "job/progress/state").exists()
    with spark_conf(spark, {BROADCAST_THRESHOLD_KEY: "0"}):
        counts = RollingCallCounts(spark, f"{tmp_path}/job").result()
        assert "Broadcast" not in final_plan(counts) and values(counts) == expected


def test_calls_and_prescriptions_join_in_either_arrival_order(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, partial(CallFollowUps, spark), "call_log", "rx_facts"
    )
    facts = [make_fact("a", f"2024-06-{day:02}", day) for day in (1, 15, 15, 16)]
    assert (
        values(harness.deliver([make_call("early", "b", "2024-06-01 23:00")], facts))
        == []
    )
    new_facts = [
        make_fact("b", "2024-06-02", 1),
        make_fact("b", "2024-06-03", -1),
        make_fact("a", "2024-06-15", 1),
    ]
    assert values(
        harness.deliver([make_call("late", "a", "2024-06-01")], new_facts, crash=True)
    ) == [
        ("early", "b", date(2024, 6, 2), 1, 1),
        ("late", "a", date(2024, 6, 15), 3, 31),
    ]


def test_batch_lookback_and_lookahead_cover_full_follow_up_window(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, partial(CallFollowUps, spark), "call_log", "rx_facts"
    )
    calls = [
        make_call("older", "a", "2024-05-31"),
        make_call("edge", "a", "2024-06-01"),
    ]
    harness.deliver(
        calls, [make_fact("a", "2024-06-02", 1), make_fact("a", "2024-06-29", 4)]
    )
    assert values(
        harness.deliver(
            [make_call("new", "a", "2024-06-15")], [make_fact("a", "2024-06-15", 2)]
        )
    ) == [
        ("edge", "a", date(2024, 6, 2), 2, 3),
        ("new", "a", date(2024, 6, 29), 1, 4),
        ("older", "a", date(2024, 6, 2), 1, 1),
    ]


def test_late_call_merges_two_sessions(spark, tmp_path):
    def make_calls(*times, **fields):
        return [
            make_call(time, time=f"2024-06-10 {time}", rep_id="r", **fields)
            for time in times
        ]

    harness = StreamJobHarness(spark, tmp_path, partial(RepSessions, spark), "call_log")
    assert (
        harness.deliver(
            make_calls("09:00", "12:00", "13:30:01", call_status="Submitted")
        ).count()
        == 3
    )
    assert harness.deliver([]).count() == 3
    assert values(harness.deliver(make_calls("10:30", "08:00"), crash=True)) == [
        ("r", datetime(2024, 6, 10, 8), datetime(2024, 6, 10, 12), 4, 2),
        ("r", *[datetime(2024, 6, 10, 13, 30, 1)] * 2, 1, 1),
    ]


def test_restricted_list_reflects_latest_effective_update(spark, tables, tmp_path):
    def make_update(update_id, rel_id, day, flag, change_type="upsert"):
        row = {
            "update_id": update_id,
            "rel_id": rel_id,
            "change_type": change_type,
            "pdrp_indicator": flag,
        }
        return row | {"effective_date": f"2024-01-0{day}"}

    harness = StreamJobHarness(
        spark, tmp_path, partial(RestrictedPrescribers, tables), "prescriber_updates"
    )
    invalid_update = make_update(3, "b", 9, None, change_type="amend")
    restricted = harness.deliver(
        [make_update(1, "a", 5, "Y"), make_update(2, "b", 1, "Y"), invalid_update]
    )
    assert collect_by_key(restricted, "rel_id", "updates_seen") == {
        "a": 1,
        "b": 1,
        "hidden": 0,
    }
    later_updates = [
        make_update(1, "a", 5, "Y"),
        make_update(4, "a", 4, None),
        make_update(5, "b", 1, "Y", "delete"),
    ]
    assert values(
        harness.deliver([*later_updates, make_update(6, "hidden", 2, "Y")], crash=True)
    ) == [
        ("a", 1, date(2024, 1, 5), 2, True),
        ("hidden", 6, date(2024, 1, 2), 1, False),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/job/quarantine"), "update_id") == [
        (3,)
    ]
