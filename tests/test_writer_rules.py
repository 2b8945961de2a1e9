"""Edge-case tests for the report rules, with hand-computed results. All names are fictional."""

from dataclasses import replace
from datetime import date

import pytest

from fieldrx import Settings
from fieldrx.definitions import load_definition
from fieldrx.plans.call_plan import reports as call_plan
from fieldrx.plans.writers import detail, reports, steps
from fieldrx.sources.tables import InputError
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_call,
    make_fact,
    values,
    write_tables,
)

ZIP_ALIGNMENT = [{"zip": "1", "region": "R", "district": "D", "territory": "T"}]


def write_test_tables(
    folder, totals: dict, pdrp_flags: dict | None = None, **extra_tables
) -> str:
    """Write tables for one territory, given each prescriber's focus volume in the data week."""
    pdrp_flags = pdrp_flags or {}
    return write_tables(
        folder,
        zip_alignment=ZIP_ALIGNMENT,
        prescribers=[
            {
                "rel_id": name,
                "last_name": name,
                "zip": "1",
                "pdrp_indicator": pdrp_flags.get(name),
            }
            for name in totals
        ],
        rx_facts=[make_fact(name, "2024-06-10", trx) for name, trx in totals.items()],
        **extra_tables,
    )


def test_trend_thresholds_are_exact(spark, tmp_path):
    expected = {
        "103": "Growing",
        "102.999": "Flat",
        "97.001": "Flat",
        "97": "Declining",
        "0": "Gone",
    }
    facts = [make_fact(trx, "2024-03-16", trx) for trx in expected]
    facts += [make_fact(trx, "2024-03-15", 300) for trx in expected]
    data_dir = write_tables(
        tmp_path, rx_facts=[*facts, make_fact("starter", "2024-05-01", 5)]
    )
    trends = collect_by_key(
        steps.volume_trends(spark, data_dir), "rel_id", "focus_trend"
    )
    assert trends == expected | {"starter": "Growing"}


def test_trailing_year_bounds_are_inclusive_and_share_is_null_for_zero_market(
    spark, tmp_path
):
    trx_by_day = {"2023-06-16": 1, "2023-06-17": 2, "2024-06-14": 4, "2024-06-15": 8}
    facts = [make_fact("a", day, trx) for day, trx in trx_by_day.items()]
    facts += [
        make_fact("a", "2024-01-01", 18, "RA2"),
        make_fact("a", "2024-01-01", 9, "ra1"),
    ]
    facts += [make_fact("b", "2024-01-01", 1), make_fact("b", "2024-01-01", -1, "RA6")]
    totals = steps.trailing_totals(spark, write_tables(tmp_path, rx_facts=facts))
    assert values(totals) == [("a", 6, 24, 0.25, 4), ("b", 1, 0, None, 0)]


def test_monthly_totals_can_start_before_trailing_year(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        prescribers=[{"rel_id": "a"}, {"rel_id": "too early"}],
        rx_facts=[
            make_fact("a", "2023-06-01", 3),
            make_fact("a", "2024-05-31", 1),
            make_fact("too early", "2023-06-01", 1),
        ],
    )
    ranked = detail.ranked_detail(
        spark, data_dir, Settings(data_week=date(2024, 5, 31))
    )
    columns = ("rel_id", "region", "focus_trx", "focus_202306")
    assert values(ranked, *columns) == [("a", "*Unassigned", 1, 3)]


def test_call_counts_include_entire_last_day(spark, tmp_path):
    times = [
        "2024-03-15 23:59:59.999999",
        "2024-03-16",
        "2024-06-14 23:59:59.999999",
        "2024-06-15",
    ]
    data_dir = write_tables(
        tmp_path, call_log=[make_call(time, "a", time) for time in times]
    )
    assert values(detail.call_counts(spark, data_dir), "rel_id", "calls", "reps") == [
        ("a", 2, 0)
    ]


def test_ties_share_rank_and_masked_rows_sort_last_by_name(
    spark, tmp_path, either_size
):
    totals = {"z": 9, "b": 7, "a": 7, "c": 3, "m": 1, "n": 8, "idle": 0}
    data_dir = write_test_tables(tmp_path, totals, {"z": "Y", "m": "Y", "n": "N"})
    report = reports.region_report(spark, data_dir)
    assert values(report, "row_no", "rel_id", "region_rank", "share") == [
        (2, "a", 3, 1),
        (3, "b", 3, 1),
        (4, "c", 5, 1),
        (5, "m", None, 1),
        (6, "z", None, 1),
    ]


def test_restricted_prescriber_is_listed_by_rank_or_volume(spark, tmp_path):
    totals = {f"top {n}": 100 for n in range(9)} | {
        "tenth": 60,
        "busy": "52.001",
        "weekly": 52,
    }
    data_dir = write_test_tables(
        tmp_path, totals, dict.fromkeys(["tenth", "busy", "weekly"], "Y")
    )

    def get_masked_ids(settings: Settings) -> list:
        masked_df = reports.district_report(spark, data_dir, settings).where(
            "pdrp_indicator = 'Y'"
        )
        return values(masked_df, "rel_id")

    assert get_masked_ids(Settings()) == [("busy",), ("tenth",)]
    assert get_masked_ids(Settings(restricted_weekly_scripts=2)) == [("tenth",)]
    assert len(get_masked_ids(Settings(list_all_restricted=True))) == 3


def test_territory_report_filters_by_rank_not_volume(spark, tmp_path):
    data_dir = write_test_tables(tmp_path, {"a": 1, "b": 0, "c": -1})
    report = reports.territory_report(spark, data_dir, Settings(territory_rank_limit=3))
    assert values(report, "rel_id", "calls") == [("a", None), ("b", None)]


def test_writer_is_new_after_103_weeks_without_a_full_prescription(spark, tmp_path):
    history = {
        "back": ("2022-06-17", 1),
        "not yet": ("2022-06-18", 1),
        "dabbled": ("2024-01-01", "0.9"),
    }
    facts = [make_fact(rel_id, *prior_rx) for rel_id, prior_rx in history.items()]
    facts += [make_fact(rel_id, "2024-06-08", 1) for rel_id in history]
    facts += [make_fact("halves", "2024-06-14", "0.5")] * 2 + [
        make_fact("half", "2024-06-14", "0.5")
    ]
    ids = {row["rel_id"] for row in facts}
    data_dir = write_tables(
        tmp_path,
        rx_facts=facts,
        zip_alignment=ZIP_ALIGNMENT,
        prescribers=[{"rel_id": i, "zip": "1", "city": "Vendor"} for i in ids],
        call_plan=[{"rel_id": "back", "zip": "1"}],
    )
    new_writers = reports.new_this_week_report(spark, data_dir).where(
        "area_level = 'district'"
    )
    assert collect_by_key(new_writers, "rel_id", "city") == {
        "back": None,
        "dabbled": "Vendor",
        "halves": "Vendor",
    }


def test_strict_privacy_hides_indicators_and_new_writers(spark, tmp_path):
    data_dir = write_test_tables(tmp_path, {"a": 2, "b": 1}, {"a": "Y"})
    settings = Settings(strict_privacy=True)
    report = reports.region_report(spark, data_dir, settings)
    assert values(report, "rel_id", "share", "trend") == [
        ("a", None, None),
        ("b", 1, "Growing"),
    ]
    assert set(
        values(reports.new_this_week_report(spark, data_dir, settings), "rel_id")
    ) == {("b",)}


def test_restricted_target_facts_do_not_affect_strict_privacy_call_plan(
    spark, tmp_path
):
    plan = [{"rel_id": rel_id, "decile": 5.0} for rel_id in "abc"]
    results = [
        values(call_plan.strict_privacy_call_plan(spark, data_dir))
        for trx in (1, 99)
        for data_dir in [
            write_test_tables(
                tmp_path / str(trx), {"a": trx, "b": 5}, {"a": "Y"}, call_plan=plan
            )
        ]
    ]
    assert results[0] == results[1]
    assert [row[:3] for row in results[0]] == [
        ("a", 3, True),
        ("b", 2, False),
        ("c", 4, False),
    ]


def test_focus_product_and_market_basket_are_configurable(spark, tmp_path):
    facts = [
        make_fact("a", "2024-06-10", 1, product)
        for product in ("RA1", "LA1", "LA2", "LA2")
    ]
    settings = Settings(focus_product="LA2", market_products=("LA1", "LA2"))
    totals = steps.trailing_totals(
        spark, write_tables(tmp_path, rx_facts=facts), settings
    )
    assert values(totals, "focus_trx", "market_trx") == [(2, 3)]
    with pytest.raises(ValueError, match="lacks the focus product"):
        replace(settings, focus_product="RA1")


def test_reports_can_read_materialized_tables(spark, awkward_dir, tmp_path):
    for job in (detail.ranked_detail, detail.call_counts, call_plan.recent_rx_summary):
        job(spark, awkward_dir, output_dir=str(tmp_path))
    for job in (reports.territory_report, call_plan.call_plan_report):
        report = job(spark, awkward_dir, stored_dir=str(tmp_path))
        assert_matches_sql(report, load_definition(job.__name__), awkward_dir)
        with pytest.raises(
            InputError, match="not been stored for the week ending 2024-06-07"
        ):
            job(
                spark,
                awkward_dir,
                Settings().weeks_earlier(1),
                stored_dir=str(tmp_path),
            )
