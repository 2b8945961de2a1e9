"""Tests for ingestion and incrementally maintained tables."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.plans.audits.inputs import source_integrity_audit
from fieldrx.plans.call_plan.planning import call_plan_refresh
from fieldrx.plans.calls.log import call_account_matching, duplicate_calls
from fieldrx.plans.upkeep.fact_store import FactStore
from fieldrx.plans.upkeep.ingest import DeliveredFacts
from fieldrx.plans.upkeep.master import PrescriberMaster
from fieldrx.plans.upkeep.totals import WeeklyTotals
from fieldrx.sources.tables import InputError, Tables
from fieldrx.storage import BROADCAST_THRESHOLD_KEY
from tests.support import (
    make_arrow_table,
    collect_by_key,
    make_fact,
    make_df,
    count_shuffled_rows,
    spark_conf,
    values,
)


def test_missing_column_raises_input_error(spark, tmp_path):
    master = make_arrow_table("prescribers", [{"rel_id": "a"}]).drop_columns(
        "pdrp_indicator"
    )
    pq.write_table(master, tmp_path / "prescribers.parquet")
    with pytest.raises(
        InputError, match="prescribers lacks the column.*pdrp_indicator"
    ):
        Tables(spark, str(tmp_path)).require("prescribers")


def test_compaction_rewrites_only_changed_month_partitions(spark, tmp_path):
    days = ["2022-06-17", "2022-06-18", "2024-05-01", "2024-05-01", "2024-06-01", None]
    facts = [
        make_fact("a", day, 1, loaded_at=f"2024-06-1{i}") for i, day in enumerate(days)
    ]
    store = FactStore(spark, str(tmp_path))
    week = date(2024, 6, 14)
    store.land("first", make_df(spark, "rx_facts", facts))
    store.compact(week, 104)
    before = store.table.parts()
    assert not list(tmp_path.rglob("part=landed*"))

    store = FactStore(spark, str(tmp_path))
    for batch_id in ("late", "late"):
        store.land(batch_id, make_df(spark, "rx_facts", facts[2:3]))
    assert store.facts().count() == 7
    store.compact(date(2024, 6, 21), 104)
    after = store.table.parts()
    store.compact(date(2024, 6, 21), 104)
    assert store.table.parts() == after and {
        len(folders) for folders in after.values()
    } == {1}
    unchanged = [
        partition for partition in after if after[partition] == before[partition]
    ]
    assert unchanged == ["active-202406", "active-undated"]
    assert values(store.summary(), "section", "rx_month", "fact_rows") == [
        ("active", "202405", 3),
        ("active", "202406", 1),
        ("active", "undated", 1),
        ("archive", "202206", 2),
    ]


def test_merge_avoids_scanning_stored_totals_and_compacts_by_month(
    spark, tmp_path, monkeypatch
):
    totals = WeeklyTotals(spark, str(tmp_path))
    scanned = []
    original_scan, totals.table.max_folders = totals.table.scan, 2
    monkeypatch.setattr(
        totals.table,
        "scan",
        lambda folders: scanned.extend(folders) or original_scan(folders),
    )
    late_fact = make_fact("a", "2023-06-09", 1)
    current_fact = make_fact("a", "2024-06-14", 1)
    for batch_id, facts in enumerate([[late_fact, current_fact], [current_fact]]):
        totals.apply(str(batch_id), make_df(spark, "rx_facts", facts))
    assert not scanned
    totals.apply("2", make_df(spark, "rx_facts", [late_fact, current_fact]))
    assert [folder[-6:] for folder in scanned] == ["202406"] * 2
    assert list(collect_by_key(totals.read(), "week_ending", "trx").values()) == [2, 3]


@pytest.mark.parametrize("limit", [10**6, 200], ids=["broadcast keys", "Bloom filter"])
def test_reading_totals_shuffles_only_restated_rows(spark, tmp_path, limit):
    totals = WeeklyTotals(spark, str(tmp_path))
    days = ("2024-05-10", "2024-06-14")
    history = [make_fact(str(i), day, 1) for i in range(1_000) for day in days]
    late_facts = [make_fact(str(i), days[1], 2) for i in range(995, 1_005)]
    for batch_id, facts in {"history": history, "late": late_facts}.items():
        totals.apply(batch_id, make_df(spark, "rx_facts", facts))
    with spark_conf(spark, {BROADCAST_THRESHOLD_KEY: str(limit)}):
        totals_df = totals.read()
    assert count_shuffled_rows(totals_df) < len(history) / 20
    assert collect_by_key(totals_df.groupBy("trx").count(), "trx", "count") == {
        1: 1_995,
        2: 5,
        3: 5,
    }


def test_ingest_validates_rows_and_loads_each_file_once(spark, tmp_path):
    # Synthetic CSV lines, most of them intentionally invalid.
    outcomes = {
        "007,RA1,20240531,-1.5,,2024-06-05 02:00:00": "accepted",
        '"",RA1,,1,1,2024-06-05': "no_prescriber",
        "a,ra1,,1,1,2024-06-05": "no_date",
        "b,RA1,20240531,,1,2024-06-05": "no_amount",
        "c,RA1 ,20240531,1,1,2024-06-05": "unknown_product",
        "d,OLD1,20240606,1,1,2024-06-05 23:59:59": "future_date",
        "e,CG2,20240605,1,-1.001,2024-06-05": "nrx_above_trx",
        "f,RA1,20240230,1,1,2024-06-05": "unparsable",
        "g,RA1,20240531,one,1,2024-06-05": "unparsable",
        "h,RA1": "unparsable",
        "i,RA1,20240531,1,1,2024-06-05,extra": "unparsable",
        "j,RA1,20240531,1,1,": "no_load_time",
    }
    inbox = tmp_path / "inbox"
    header = "rel_id,product,rx_date,trx,nrx,loaded_at"
    inbox.mkdir()
    valid_line, *invalid_lines = outcomes
    delivered = DeliveredFacts(spark, str(tmp_path / "facts"))
    for filename, lines in {"first.csv": outcomes, "second.csv": [valid_line]}.items():
        (inbox / filename).write_text("\n".join([header, *lines]))
        delivered.ingest(str(inbox))
        delivered.ingest(str(inbox))

    loaded_at = datetime(2024, 6, 5, 2)
    expected_row = (
        "007",
        "RA1",
        date(2024, 5, 31),
        Decimal("-1.5"),
        None,
        loaded_at,
        "202405",
    )
    assert values(delivered.accepted()) == [expected_row, expected_row]
    rejected = collect_by_key(delivered.quarantined(), "rel_id", "outcome")
    assert list(rejected.values()) == [outcomes[line] for line in invalid_lines]
    assert (
        "20240230"
        in collect_by_key(delivered.quarantined(), "rel_id", "unparsable")["f"]
    )
    assert delivered.summary().agg(F.sum("row_count")).first()[0] == len(outcomes) + 1

    (inbox / "swapped.csv").write_text(
        f"{header.replace('trx,nrx', 'nrx,trx')}\n{valid_line}"
    )
    with pytest.raises(StreamingQueryException):
        delivered.ingest(str(inbox))
    assert values(delivered.accepted()) == [expected_row, expected_row]


def test_weekly_totals_handle_late_rows_reversals_and_replays(
    spark, tmp_path, either_size
):
    batches = {
        "one": [
            make_fact("a", "2024-06-07", 2),
            make_fact("a", "2024-06-08", 5),
            make_fact(None, "2024-06-08", 1),
        ],
        "empty": [],
        "two": [
            make_fact("a", "2024-06-01", -2, loaded_at="2024-07-01"),
            make_fact("a", None, 1),
        ],
    }
    for batch_id in [*batches, "two", "one"]:
        WeeklyTotals(spark, str(tmp_path)).apply(
            batch_id, make_df(spark, "rx_facts", batches[batch_id])
        )
    assert values(WeeklyTotals(spark, str(tmp_path)).read()) == [
        ("a", "RA1", date(2024, 6, 7), 0, 0, 2, datetime(2024, 7, 1)),
        ("a", "RA1", date(2024, 6, 14), 5, 0, 1, datetime(2024, 6, 19)),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/set_aside"), "batch") == [
        ("one",),
        ("two",),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_prescriber_master_is_independent_of_update_order(spark, tmp_path, order):
    def make_update(update_id, rel_id, change_type, day, city=None):
        row = {
            "update_id": update_id,
            "rel_id": rel_id,
            "change_type": change_type,
            "city": city,
        }
        return row | {"effective_date": day and f"2024-01-0{day}"}

    batches = [
        [
            make_update(1, "a", "delete", 5),
            make_update(2, "b", "upsert", 1, "Two"),
            make_update(3, "c", "fix", 1),
        ],
        [
            make_update(4, "a", "upsert", 4, "Late"),
            make_update(5, "b", "upsert", 1),
            make_update(6, "c", "delete", None),
            make_update(7, "new", "upsert", 2, "New"),
            make_update(7, "new", "upsert", 2, "New"),
            make_update(8, "nobody", "delete", 2),
        ],
    ]
    master = PrescriberMaster(spark, str(tmp_path))
    master.open_with(
        make_df(spark, "prescribers", [{"rel_id": i, "city": "Old"} for i in "abc"])
    )
    for batch_index in order:
        master.apply(
            f"batch {batch_index}",
            make_df(spark, "prescriber_updates", batches[batch_index]),
        )
    assert values(master.read(), "rel_id", "city", "last_update_id") == [
        ("b", None, 5),
        ("c", "Old", None),
        ("new", "New", 7),
    ]
    quarantined = collect_by_key(
        spark.read.parquet(f"{tmp_path}/quarantine"), "update_id", "problem"
    )
    assert quarantined == {3: "unknown_change_type", 6: "no_effective_date"}


def test_call_plan_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    shutil.copytree(
        awkward_dir, first_dir, ignore=shutil.ignore_patterns("call_plan.*")
    )
    outcomes = call_plan_refresh(spark, awkward_dir, output_dir=first_dir)
    assert set(values(outcomes, "outcome")) == {("added",), ("moved",), ("kept",)}
    original = Tables(spark, awkward_dir).call_plan
    refreshed = Tables(spark, first_dir).call_plan
    unchanged_cols = [
        "rel_id",
        "last_name",
        "address",
        "zip",
        "decile",
        "pdrp_indicator",
    ]
    assert set(values(original, *unchanged_cols)) < set(
        values(refreshed, *unchanged_cols)
    )

    assert set(
        values(call_plan_refresh(spark, first_dir, output_dir=second_dir), "outcome")
    ) == {("kept",)}
    assert values(Tables(spark, second_dir).call_plan) == values(refreshed)


def test_data_quality_checks_write_row_level_results(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    read_parquet = spark.read.parquet
    failed_checks = source_integrity_audit(spark, awkward_dir, output_dir).where(
        "NOT passed"
    )
    stored_counts = (
        read_parquet(f"{output_dir}/failing_rows").groupBy("check_name").count()
    )
    assert values(stored_counts) == values(failed_checks, "check_name", "failed_rows")

    calls = Tables(spark, awkward_dir).call_log
    deduplicated_calls = calls.join(
        duplicate_calls(spark, awkward_dir, output_dir), "call_id", "left_anti"
    )
    assert values(read_parquet(f"{output_dir}/call_log_without_duplicates")) == values(
        deduplicated_calls
    )

    unmatched = call_account_matching(spark, awkward_dir, output_dir).where(
        "matched_by = 'none'"
    )
    unmatched_calls = calls.join(unmatched, "call_id", "left_semi")
    assert values(read_parquet(f"{output_dir}/unmatched_calls")) == values(
        unmatched_calls
    )
