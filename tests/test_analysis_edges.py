"""Edge-case tests for the analysis jobs, with hand-computed results. All IDs are synthetic."""

from datetime import date, timedelta

from fieldrx import Settings
from fieldrx.jobs import JOBS
from tests.awkward_data import calendar_tables
from tests.support import collect_by_key, make_call, make_fact, values, write_tables

WEEK = date(2024, 6, 14)
ZIP_ALIGNMENT = [
    {
        "zip": code,
        "region": "R",
        "district": "D",
        "territory": f"T{code}",
        "terr_number": code,
    }
    for code in "12345"
]


def weeks_ago(weeks: int, days: int = 0) -> date:
    return WEEK - timedelta(weeks=weeks, days=days)


def make_prescribers(*ids: str, **overrides) -> list[dict]:
    return [
        {"rel_id": rel_id, "last_name": rel_id, "zip": "1", **overrides}
        for rel_id in ids
    ]


def update(
    update_id: int,
    rel_id: str,
    effective_date: str,
    change: str = "upsert",
    **overrides,
) -> dict:
    row = {
        "update_id": update_id,
        "rel_id": rel_id,
        "change_type": change,
        "effective_date": effective_date,
    }
    return row | overrides


def test_zip_change_applies_from_its_effective_date(spark, tmp_path):
    volumes = {"2024-01-31": 1, "2024-02-01": 2, "2024-04-01": 4}
    data_dir = write_tables(
        tmp_path,
        zip_alignment=ZIP_ALIGNMENT,
        prescribers=make_prescribers("a"),
        prescriber_updates=[
            update(1, "a", "2024-02-01", zip="3"),
            update(2, "a", "2024-02-01", zip="2"),
            update(3, "a", "2024-03-01", zip="2"),
            update(4, "a", "2024-04-01", "delete"),
            update(5, "a", "2024-04-02", zip="2"),
            update(6, "a", "2024-06-15", zip="4"),
        ],
        rx_facts=[make_fact("a", day, trx) for day, trx in volumes.items()],
    )
    assert values(
        JOBS["prescriber_history"](spark, data_dir), "version_no", "zip", "valid_to"
    ) == [
        (1, "1", date(2024, 2, 1)),
        (2, "2", date(2024, 4, 1)),
        (3, "2", date(2024, 6, 15)),
        (4, "4", None),
    ]
    credit = values(JOBS["point_in_time_credit"](spark, data_dir))
    assert credit == [("0", "RA1", 4, 0), ("1", "RA1", 1, 0), ("2", "RA1", 2, 7)]


def test_decile_boundaries_fall_on_exact_tenths_of_cumulative_volume(spark, tmp_path):
    volumes = {"RA1": ["0.6", "0.3", "0.05", "0.05"], "LA1": ["0.599", "0.3", "0.101"]}
    facts = [
        make_fact(f"{product} {i}", WEEK, trx, product)
        for product, amounts in volumes.items()
        for i, trx in enumerate(amounts)
    ]
    deciles = JOBS["market_deciles"](spark, write_tables(tmp_path, rx_facts=facts))
    assert list(collect_by_key(deciles, "rel_id", "decile").values()) == [
        10,
        5,
        2,
        10,
        4,
        1,
        1,
    ]


def test_alert_requires_deviation_above_five_times_nonzero_spread(spark, tmp_path):
    latest = {"1": "15", "2": "15.001", "3": "5", "4": "4.999", "5": "99"}
    baseline = dict.fromkeys(latest, [9] * 6 + [10] + [11] * 6) | {"5": [10] * 13}
    data_dir = write_tables(
        tmp_path,
        zip_alignment=ZIP_ALIGNMENT,
        prescribers=[{"rel_id": code, "zip": code} for code in latest],
        rx_facts=[
            make_fact(code, weeks_ago(lag), trx)
            for code in latest
            for lag, trx in enumerate([latest[code], *baseline[code]])
        ],
    )
    alerts = JOBS["weekly_volume_alerts"](spark, data_dir).where(
        f"week_ending = '{WEEK}'"
    )
    assert [row[3:] for row in values(alerts)] == [
        (10, 1, "none"),
        (10, 1, "high"),
        (10, 1, "none"),
        (10, 1, "low"),
        (10, 0, "none"),
    ]


def test_ranking_excludes_facts_after_364_days(spark, tmp_path):
    facts = [
        make_fact("old", weeks_ago(52), 9),
        make_fact("edge", weeks_ago(51, 6), 5),
        make_fact("new", WEEK, 5),
    ]
    prescribers = make_prescribers("old", "edge", "new")
    data_dir = write_tables(
        tmp_path, zip_alignment=ZIP_ALIGNMENT, prescribers=prescribers, rx_facts=facts
    )
    latest = JOBS["rank_history_backfill"](spark, data_dir).where(
        f"data_week = '{WEEK}'"
    )
    ranks = values(latest, "rel_id", "territory_rank", "previous_rank")
    assert ranks == [("edge", 1, 2), ("new", 1, None)]


def test_response_windows_span_days_1_to_28_around_call(spark, tmp_path):
    call_date = weeks_ago(4)
    volumes = {-29: 1, -28: 2, -1: 4, 0: 8, 1: 16, 28: 32, 29: 64}
    data_dir = write_tables(
        tmp_path,
        rx_facts=[
            make_fact("a", call_date + timedelta(offset), trx)
            for offset, trx in volumes.items()
        ],
        call_log=[
            make_call("1", "a", f"{call_date} 23:59"),
            make_call("2", "a", call_date + timedelta(1)),
        ],
    )
    windows = JOBS["call_response_windows"](spark, data_dir)
    actual = values(windows, "call_id", "focus_before", "focus_after", "is_complete")
    assert actual == [("1", 6, 48, True), ("2", 12, 96, False)]


def test_reports_account_for_every_exclusion_reason(spark, tmp_path):
    volumes = {
        "top": 90,
        "far": 90,
        "big": "52.5",
        "small": 52,
        "odd": 7,
        "idle": 0,
        "ghost": 3,
    }
    data_dir = write_tables(
        tmp_path,
        zip_alignment=ZIP_ALIGNMENT,
        prescribers=[
            *make_prescribers("top", "idle", "absent"),
            *make_prescribers("far", zip="9"),
            *make_prescribers("big", "small", pdrp_indicator="Y"),
            *make_prescribers("odd", pdrp_indicator="y"),
        ],
        rx_facts=[
            make_fact(rel_id, WEEK, trx)
            for rel_id, trx in (volumes | {None: 2}).items()
        ],
    )
    settings = Settings(top_rank=1)
    assert collect_by_key(
        JOBS["report_reconciliation"](spark, data_dir, settings), "outcome", "focus_trx"
    ) == {
        "visible": 90,
        "unassigned": 90,
        "masked": 52.5,
        "restricted_unlisted": 52,
        "other_flag": 7,
        "no_volume": 0,
        "not_in_master": 3,
        "no_id": 2,
    }
    reasons = JOBS["listing_reasons"](spark, data_dir, settings).where(
        "area_level = 'region'"
    )
    assert collect_by_key(reasons, "rel_id", "reason") == {
        "top": "visible",
        "far": "area_not_reported",
        "big": "masked",
        "small": "restricted_unlisted",
        "odd": "other_flag",
        "idle": "no_focus_volume",
        "absent": "no_market_facts",
    }
    national_report = JOBS["national_writer_report"](spark, data_dir, settings)
    report_rows = values(national_report, "row_no", "rel_id", "national_rank")
    assert report_rows == [(2, "far", 1), (3, "top", 1), (4, "big", None)]


def test_missed_opt_outs_ignore_future_updates_and_placeholder_npis(spark, tmp_path):
    unflagged = (
        make_prescribers("feed", "future", "plan")
        + make_prescribers("twin", npi="7")
        + make_prescribers("zero", npi="0")
    )
    data_dir = write_tables(
        tmp_path,
        prescribers=[
            *unflagged,
            *(make_prescribers(npi, npi=npi, pdrp_indicator="Y")[0] for npi in "70"),
        ],
        prescriber_updates=[
            update(1, "feed", "2024-06-14", pdrp_indicator="Y"),
            update(2, "future", "2024-06-15", pdrp_indicator="Y"),
        ],
        call_plan=[{"rel_id": "plan", "pdrp_indicator": "Y"}],
        rx_facts=[make_fact(row["rel_id"], WEEK, 1) for row in unflagged],
    )
    sources = collect_by_key(
        JOBS["missed_opt_outs"](spark, data_dir), "rel_id", "source"
    )
    assert sources == {"feed": "change_feed", "plan": "call_plan", "twin": "same_npi"}


def test_scorecard_counts_only_market_writers_and_their_calls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        zip_alignment=ZIP_ALIGNMENT,
        prescribers=make_prescribers("a", "idle") + make_prescribers("b", zip="2"),
        rx_facts=[
            make_fact("a", weeks_ago(13), 3),
            make_fact("a", WEEK, 1),
            make_fact("b", WEEK, 4, "RA2"),
        ],
        call_log=[
            make_call(rel_id, rel_id, "2024-06-14 23:59:59") for rel_id in ("b", "idle")
        ],
    )
    assert values(
        JOBS["area_scorecard"](spark, data_dir).drop("region", "district")
    ) == [
        *(
            (level, "ALL", 2, 1, 4, 8, 0.5, "Flat", 1)
            for level in ("district", "national", "region")
        ),
        ("territory", "T1", 1, 1, 4, 4, 1, "Flat", 0),
        ("territory", "T2", 1, 0, 0, 4, 0, "Gone", 1),
    ]


def test_topics_are_deduplicated_per_call_keeping_first_position(spark, tmp_path):
    calls = [
        make_call(
            "1", "a", "2024-06-01", detail_1=" DÖSE ", detail_3="döse", detail_10="cost"
        ),
        make_call("2", None, "2024-06-30", detail_1=" ", detail_4="Döse"),
        make_call("3", "b", None, detail_1="cost"),
    ]
    assert values(
        JOBS["detail_topic_mix"](spark, write_tables(tmp_path, call_log=calls))
    ) == [
        ("0", "202406", "cost", 1, 0, 1, 10),
        ("0", "202406", "döse", 2, 1, 1, 2.5),
    ]


def test_overlap_groups_blank_and_missing_territory_codes_together(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        zip_alignment=[{"zip": code, "terr_number": "1"} for code in "123"],
        zip_alignment_pcp=[
            {"zip": "1", "terr_number": "P"},
            {"zip": "2", "terr_number": ""},
        ],
        prescribers=[{"rel_id": code, "zip": code} for code in "1234"],
        call_plan=[{"rel_id": "2"}],
        rx_facts=[
            make_fact("1", WEEK, 1),
            make_fact("2", WEEK, 4),
            make_fact("3", WEEK, -1),
        ],
    )
    assert values(JOBS["sales_force_overlap"](spark, data_dir)) == [
        ("0", "0", 1, 0, 0, None),
        ("1", "0", 2, 1, 3, 0.75),
        ("1", "P", 1, 0, 1, 0.25),
    ]


def test_opportunities_exclude_planned_recently_called_and_flagged_prescribers(
    spark, tmp_path
):
    eligible_ids = [f"id{i:02}" for i in range(26)]
    prescribers = make_prescribers(
        *eligible_ids, "called", "called long ago", "in plan"
    )
    prescribers += make_prescribers("flagged", pdrp_indicator="N")
    data_dir = write_tables(
        tmp_path,
        prescribers=prescribers,
        call_plan=[{"rel_id": "in plan"}],
        call_log=[
            make_call("1", "called", "2024-03-16"),
            make_call("2", "called long ago", "2024-03-15"),
        ],
        rx_facts=[
            make_fact(row["rel_id"], WEEK, 1, "RA6")
            for row in prescribers + make_prescribers("id25")
        ],
    )
    actual = collect_by_key(
        JOBS["off_plan_opportunities"](spark, data_dir), "priority", "rel_id"
    )
    assert actual == dict(enumerate(["id25", "called long ago", *eligible_ids[:23]], 1))


def test_reach_counts_called_targets_and_frequency_counts_calls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        call_plan=[
            {"rel_id": "a", "terr_number": ""},
            {"rel_id": "b"},
            {"rel_id": "c", "tier": 1},
        ],
        call_log=[
            make_call("1", "a", WEEK),
            make_call("2", "a", WEEK),
            make_call("3", "c", weeks_ago(13)),
        ],
        rx_facts=[
            make_fact(i, WEEK, trx)
            for i, trx in [("a", 1), ("b", 1), ("c", 1), ("c", -1)]
        ],
    )
    assert values(JOBS["call_plan_reach"](spark, data_dir)) == [
        ("0", 0, 2, 2, 1, 0.5, 2, 2, 1),
        ("0", 1, 1, 0, 0, 0, None, 0, 0),
    ]


def test_late_reversal_can_make_completeness_exceed_100_percent(spark, tmp_path):
    trx_by_load_time = {"2024-06-01": 1, "2024-06-20 23:59:59": 5, "2024-06-21": -2}
    facts = [
        make_fact(None, "2024-06-08", trx, loaded_at=time)
        for time, trx in trx_by_load_time.items()
    ]
    assert values(
        JOBS["late_data_restatement"](spark, write_tables(tmp_path, rx_facts=facts))
    ) == [
        ("RA1", WEEK, 0, 2, 6, 6, 1.5),
        ("RA1", WEEK, 1, 1, -2, 4, 1),
    ]


def test_previous_share_uses_preceding_calendar_month(spark, tmp_path):
    days = ["2023-12-31", "2024-01-01", "2024-03-01", "2024-06-15"]
    facts = [
        *(make_fact(None, day, 1) for day in days),
        make_fact("a", "2024-01-31", 3, "RA2"),
    ]
    shares = JOBS["product_share_by_month"](
        spark, write_tables(tmp_path, rx_facts=facts)
    )
    assert shares.count() == 18
    assert values(shares.where("product = 'RA1'").drop("district", "product")) == [
        ("202312", 1, 1, None),
        ("202401", 1, 0.25, 1),
        ("202403", 1, 1, None),
    ]


def test_attribution_excludes_calls_on_adoption_date(spark, tmp_path):
    call_times = {
        "1": "2024-06-01",
        "2": "2024-06-09 23:00",
        "3": "2024-06-09 23:00",
        "4": "2024-06-10",
    }
    data_dir = write_tables(
        tmp_path,
        rx_facts=[
            make_fact("a", "2024-06-03", -1),
            make_fact("a", "2024-06-10", 1),
            make_fact("b", WEEK, 1),
        ],
        call_log=[
            make_call(call_id, "a", time, rep_id=f"r{call_id}")
            for call_id, time in call_times.items()
        ],
    )
    assert values(JOBS["last_call_before_adoption"](spark, data_dir)) == [
        ("a", date(2024, 6, 10), 3, "3", "r3", 1),
        ("b", WEEK, 0, None, None, None),
    ]


def test_current_month_ends_at_data_week(spark, tmp_path):
    volumes = [
        ("a", "2024-06-07", -1),
        ("a", WEEK, 1),
        (None, WEEK, 2),
        ("b", "2024-06-15", 8),
    ]
    facts = [*(make_fact(*row) for row in volumes), make_fact("b", WEEK, 4, "RA2")]
    data_dir = write_tables(tmp_path, rx_facts=facts, **calendar_tables())
    periods = JOBS["reporting_period_totals"](spark, data_dir)
    assert periods.count() == 64
    assert values(periods.where("is_current").drop("is_current")) == [
        ("month", 12, "202406", date(2024, 6, 1), WEEK, 4, 2, 6, 0),
        ("week", 52, "2024-06-14", date(2024, 6, 8), WEEK, 3, 3, 7, 1),
    ]
