"""Weeks that are rolled forward equal weeks that are worked out afresh, and read far less."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldrx import Settings
from fieldrx.cli import main
from fieldrx.functions.periods import month_label
from fieldrx.operators.cohorts import new_writers
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.publishing.writer_run import publish_week
from fieldrx.plans.upkeep import closing
from fieldrx.plans.upkeep.closing import ClosedWeeks, volume_bridge
from fieldrx.plans.upkeep.fact_store import FactStore
from fieldrx.plans.upkeep.ingest import DeliveredFacts
from fieldrx.plans.writers.detail import build_detail, call_counts
from fieldrx.settings import LEVELS
from fieldrx.sinks.tables import read_week
from fieldrx.sources.tables import InputError, Tables
from tests.support import make_arrow_table, make_fact, make_df, values, write_tables

JUNE_7 = date(2024, 6, 7)
JUNE_14 = date(2024, 6, 14)


def make_tables(spark, folder, facts: list[dict]) -> Tables:
    known = [{"rel_id": rel_id} for rel_id in {row["rel_id"] for row in facts}]
    return Tables(
        spark, write_tables(folder / "data", rx_facts=facts, prescribers=known)
    )


def tables_as_of(tables: Tables, week: date) -> Tables:
    known = tables.rx_facts.where(F.col("loaded_at") < week + timedelta(6))
    return tables.replacing(rx_facts=known)


def test_each_close_equals_a_full_run_however_far_it_jumps(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = ClosedWeeks(spark, str(tmp_path))
    for week in (JUNE_14 - timedelta(weeks=back) for back in (130, 20, 2, 0)):
        store.close(tables, week)
        settings = Settings(week)
        known = tables_as_of(tables, week)
        detail, new = (
            values(read_week(spark, f"{tmp_path}/{name}", week))
            for name in ("ranked_detail", "new_writers")
        )
        assert detail == values(build_detail(known, settings))
        assert new == values(new_writers(known.rx_facts, settings))
    assert detail and new

    # The weekly run can be cut from the closed week, without any facts.
    call_counts(spark, tables, output_dir=str(tmp_path))
    no_facts = tables.replacing(rx_facts=tables.rx_facts.limit(0))
    options = RunOptions(("region",))
    rolled, _ = publish_week(
        no_facts, settings, f"{tmp_path}/rolled", options, str(tmp_path)
    )
    fresh, _ = publish_week(known, settings, f"{tmp_path}/fresh", options)
    for template, rows in fresh.sheet_rows.items():
        assert values(rolled.sheet_rows[template]) == values(rows)


def test_late_early_reversed_and_leaving_facts(spark, tmp_path):
    wednesday = "2024-06-12 23:59:59.999999"
    thursday = "2024-06-13"
    facts = [
        make_fact("late", "2024-06-03", 1, loaded_at=wednesday),
        make_fact("late", "2024-05-31", 2, loaded_at=thursday),
        make_fact("early", "2024-06-08", 4, loaded_at="2024-06-01"),
        make_fact("reversed", "2023-01-02", 1, loaded_at=wednesday),
        make_fact("reversed", "2023-01-03", "-0.001", loaded_at=thursday),
        make_fact("reversed", "2024-06-14", 1),
        make_fact("returning", "2022-06-17", 1, loaded_at=wednesday),
        make_fact("returning", "2024-06-14", 1),
        make_fact("regular", "2022-06-18", 1, loaded_at=wednesday),
        make_fact("regular", "2024-06-14", 1),
        make_fact("leaving", "2023-06-16", 8, loaded_at=wednesday),
        make_fact("idle", "2023-06-17", None, "RA2", loaded_at=wednesday),
        make_fact("unknown yet", "2024-06-14", 1, loaded_at="2024-06-20"),
    ]
    tables = make_tables(spark, tmp_path, facts)
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    for week in (JUNE_7, JUNE_14):
        store.close(tables, week)
    figures = ["focus_trx", "focus_trx_this_month", "is_new"]
    assert values(store.read(), "data_week", "rel_id", *figures) == [
        (JUNE_7, "idle", 0, 0, False),
        (JUNE_7, "late", 1, 1, True),
        (JUNE_7, "leaving", 8, 0, False),
        (JUNE_14, "early", 4, 4, True),
        (JUNE_14, "idle", 0, 0, False),
        (JUNE_14, "late", 3, 1, False),
        (JUNE_14, "regular", 1, 1, False),
        (JUNE_14, "returning", 1, 1, True),
        (JUNE_14, "reversed", 1, 1, True),
    ]


def test_a_later_close_opens_only_the_months_at_the_edges(spark, tmp_path):
    days = [JUNE_14 - timedelta(weeks=back) for back in range(110)]
    late = make_fact("a", "2023-11-01", 100, loaded_at="2024-06-18")
    history = [make_fact("a", day, 1, loaded_at=day + timedelta(5)) for day in days]
    tables = make_tables(spark, tmp_path, history)
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    by_month = tables.rx_facts.withColumn("rx_month", month_label("rx_date"))
    by_month.write.parquet(f"{tmp_path}/facts", partitionBy="rx_month")
    tables = tables.replacing(rx_facts=spark.read.parquet(f"{tmp_path}/facts"))
    store.close(tables, JUNE_7)

    # The other months are spoilt on purpose, so that reading one would fail.
    for file in tmp_path.glob("facts/*/*.parquet"):
        if file.parent.name[-6:] not in ("202306", "202403", "202406"):
            file.write_bytes(b"unreadable")
    store.close(
        tables, JUNE_14, arrivals=make_df(spark, "rx_facts", [history[0], late])
    )
    assert values(store.read(), "data_week", "focus_trx") == [
        (JUNE_7, 52),
        (JUNE_14, 152),
    ]


def deliver(data, name: str, *facts: dict) -> None:
    """Add a file to the facts of a data folder whose only prescriber is ``a``."""
    (data / "rx_facts.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("prescribers", [{"rel_id": "a"}]), data / "prescribers.parquet"
    )
    pq.write_table(
        make_arrow_table("zip_alignment", []), data / "zip_alignment.parquet"
    )
    pq.write_table(
        make_arrow_table("rx_facts", list(facts)), data / "rx_facts.parquet" / name
    )


def corrupt_parquet_rows(file) -> None:
    """Make a file's rows unreadable on purpose, but keep its footer, size and time of change."""
    content, status = file.read_bytes(), file.stat()
    footer = int.from_bytes(content[-8:-4], "little") + 8
    file.write_bytes(
        content[:4].ljust(len(content) - footer, b"\xff") + content[-footer:]
    )
    os.utime(file, ns=(status.st_atime_ns, status.st_mtime_ns))


def test_a_later_close_finds_the_new_files_and_reads_no_row_of_the_old(spark, tmp_path):
    data = tmp_path / "rx data+"
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    deliver(data, "old", make_fact("a", "2023-11-01", 1, loaded_at="2023-11-08"))
    deliver(
        data,
        "half known 50%",
        make_fact("a", "2024-01-02", 2, loaded_at="2024-06-12 23:59:59.999999"),
        make_fact("a", "2024-01-03", 4, loaded_at="2024-06-13"),
    )
    store.close(Tables(spark, str(data)), JUNE_7)

    corrupt_parquet_rows(data / "rx_facts.parquet" / "old")
    deliver(data, "empty")
    deliver(data, "late", make_fact("a", "2023-11-02", 8, loaded_at="2024-06-18"))
    store.close(Tables(spark, str(data)), JUNE_14)

    for name in ("half known 50%", "late"):
        corrupt_parquet_rows(data / "rx_facts.parquet" / name)
    store.catch_up(Tables(spark, str(data)), [JUNE_14 + timedelta(weeks=1)])
    assert [trx for _, trx in values(store.read(), "data_week", "focus_trx")] == [
        3,
        15,
        15,
    ]


@pytest.mark.parametrize("named_files", [0, 10])
def test_a_rewritten_file_is_searched_again(spark, tmp_path, monkeypatch, named_files):
    monkeypatch.setattr("fieldrx.sources.arrivals.MAX_NAMED_FILES", named_files)
    data = tmp_path / "data"
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    old = make_fact("a", "2023-11-01", 1, loaded_at="2023-11-08")
    for name in ("kept", "rewritten"):
        deliver(data, name, old)
    store.close(Tables(spark, str(data)), JUNE_7)
    deliver(data, "rewritten", old, make_fact("a", "2023-11-02", 4))
    store.close(Tables(spark, str(data)), JUNE_14)
    assert values(store.read(), "data_week", "focus_trx") == [(JUNE_7, 2), (JUNE_14, 6)]
    assert spark.read.parquet(f"{store.folder}/fact_files").count() == 2


@pytest.mark.parametrize("switch", ["--facts", "--fact-store"])
def test_a_close_reads_no_old_row_of_a_store_of_facts(spark, tmp_path, switch):
    data = write_tables(tmp_path / "data", prescribers=[{"rel_id": "a"}])
    facts = tmp_path / "rx facts"
    closed = f"{tmp_path}/closed"
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def take_in(day: str, trx: int, loaded_at: str) -> None:
        if switch == "--facts":
            line = f"a,RA1,{day.replace('-', '')},{trx},0,{loaded_at}"
            (inbox / f"{day}.csv").write_text(
                f"rel_id,product,rx_date,trx,nrx,loaded_at\n{line}"
            )
            DeliveredFacts(spark, str(facts)).ingest(str(inbox))
        else:
            store = FactStore(spark, str(facts))
            store.land(
                day,
                make_df(
                    spark, "rx_facts", [make_fact("a", day, trx, loaded_at=loaded_at)]
                ),
            )
            store.compact(JUNE_14, 104)

    command = [
        "close-week",
        "--data-dir",
        data,
        switch,
        str(facts),
        "--output-dir",
        closed,
    ]
    take_in("2023-11-01", 1, "2023-11-08")
    main([*command, "--data-week", str(JUNE_7)])
    (old,) = facts.rglob("*202311/*.parquet")
    corrupt_parquet_rows(old)
    old.with_name(f".{old.name}.crc").unlink(missing_ok=True)
    take_in("2024-01-03", 2, "2024-06-13")
    take_in("2024-01-04", 4, "2024-06-18")
    main([*command, "--data-week", str(JUNE_14)])
    found = values(ClosedWeeks(spark, closed).read(), "data_week", "focus_trx")
    assert found == [(JUNE_7, 1), (JUNE_14, 7)]


def test_a_backdated_or_removed_fact_is_found_and_ended_by_a_fresh_close(
    spark, tmp_path
):
    kept, removed, backdated = (
        make_fact(rel_id, "2023-11-01", trx, product, loaded_at="2023-11-08")
        for rel_id, trx, product in [("a", 1, "RA1"), ("b", 4, "RA2"), ("a", 2, "RA1")]
    )
    first = make_tables(spark, tmp_path / "first", [kept, removed])
    altered = make_tables(spark, tmp_path / "altered", [kept, backdated])
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    store.close(first, JUNE_7)
    assert store.drift(first).isEmpty()

    week = [
        "--data-dir",
        altered.data_dir,
        "--output-dir",
        store.folder,
        f"--data-week={JUNE_14}",
    ]
    main(["check-close", *week, "--save", f"{tmp_path}/drift"])
    assert values(spark.read.parquet(f"{tmp_path}/drift")) == [
        ("a", "focus_202311", None, 1_000, 3_000),
        ("a", "focus_trx", None, 1_000, 3_000),
        ("a", "focus_weeks", date(2023, 11, 3), 1_000, 3_000),
        ("a", "market_facts", None, 1, 2),
        ("a", "market_trx", None, 1_000, 3_000),
        ("b", "market_facts", None, 1, 0),
        ("b", "market_trx", None, 4_000, 0),
    ]
    main(["close-week", *week, "--afresh"])
    assert store.drift(altered).isEmpty()
    bridge = volume_bridge(spark, altered, output_dir=store.folder, weeks=2)
    assert values(bridge, "opening_trx", "closing_trx", "unexplained_trx") == [
        (1, 3, 2)
    ]


def test_the_bridge_names_what_moved_a_total(spark, tmp_path):
    wednesday = "2024-06-12 23:59:59.999999"
    thursday = "2024-06-13"
    facts = [
        make_fact("a", "2023-06-16", 1, loaded_at=wednesday),
        make_fact("a", "2023-06-17", 2, loaded_at=wednesday),
        make_fact("a", "2024-06-08", 4, loaded_at=wednesday),
        make_fact("b", "2024-06-14", 8),
        make_fact("b", "2024-06-07", 16, loaded_at=thursday),
        make_fact("a", "2023-06-17", "-0.5", loaded_at=thursday),
        make_fact("too late to count", "2023-06-16", 32, loaded_at=thursday),
        make_fact("unknown yet", "2024-06-14", 64, loaded_at="2024-06-20"),
        make_fact("rival", "2024-06-14", 128, "RA2"),
    ]
    tables = make_tables(spark, tmp_path, facts)
    folder = f"{tmp_path}/store"
    bridge = volume_bridge(spark, tables, output_dir=folder, weeks=2)
    assert values(bridge.drop(*LEVELS)) == [(JUNE_14, 3, 12, 16, -0.5, -1, 29.5, 0)]
    assert ClosedWeeks(spark, folder).drift(tables).isEmpty()
    with pytest.raises(InputError, match="two closed weeks"):
        volume_bridge(spark, tables, output_dir=folder, weeks=1)


def test_a_filtered_frame_does_not_pass_for_its_files(spark, tmp_path):
    facts = [
        make_fact("a", "2023-11-01", 1, loaded_at="2023-11-08"),
        make_fact("a", "2023-11-02", 2),
    ]
    tables = make_tables(spark, tmp_path, facts)
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    store.close(
        tables_as_of(tables, JUNE_7).replacing(prescribers=tables.prescribers), JUNE_7
    )
    store.close(tables, JUNE_14)
    assert values(store.read(), "data_week", "focus_trx") == [(JUNE_7, 1), (JUNE_14, 3)]


def test_a_stopped_or_repeated_close_changes_nothing(spark, tmp_path, monkeypatch):
    facts = [
        make_fact("a", "2024-06-03", 1, loaded_at="2024-06-12"),
        make_fact("a", "2024-06-10", 2),
    ]
    tables = make_tables(spark, tmp_path, facts)
    store = ClosedWeeks(spark, f"{tmp_path}/store")
    with pytest.raises(InputError, match="no week has been closed"):
        store.read()
    store.close(tables, JUNE_7)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(closing, "create_text", None)
        store.close(tables, JUNE_14)
    assert values(store.read(), "data_week", "focus_trx") == [(JUNE_7, 1)]

    store.close(tables, JUNE_14)
    files = set(tmp_path.rglob("*"))
    for week in (JUNE_14, JUNE_7):
        store.close(tables, week)
    assert set(tmp_path.rglob("*")) == files
    assert values(store.read(), "data_week", "focus_trx") == [(JUNE_7, 1), (JUNE_14, 3)]

    for week in (date(2024, 5, 31), date(2024, 6, 20)):
        with pytest.raises(InputError, match="does not follow"):
            store.close(tables, week)
    other_product = ClosedWeeks(spark, store.folder, Settings(focus_product="RA2"))
    with pytest.raises(InputError, match="other products"):
        other_product.close(tables, date(2024, 6, 21))
