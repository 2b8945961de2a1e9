"""Tests for inferred bounds on masked volumes against brute-force search and the true values."""

import random
from math import inf

import pytest

from fieldrx import Settings
from fieldrx.operators.writers import HIERARCHY_RANKS
from fieldrx.plans.audits.masking import masked_volume_bounds, masking_exposure
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.publishing.writer_run import weekly_writer_run
from fieldrx.plans.writers.reports import (
    national_writer_report,
    region_report,
    strict_privacy_writer_report,
    territory_report,
)
from tests.awkward_data import calendar_tables
from tests.support import make_fact, values, write_tables
from tests.workbook_files import read_workbook


def write_test_tables(data_dir, prescribers: list[tuple]) -> str:
    """Write input tables from one (territory, volume, PDRP flag) tuple per prescriber.

    A territory name's first letter is its region, and its first two letters are its district.
    """
    return write_tables(
        data_dir,
        zip_alignment=[
            {"zip": name, "region": name[:1], "district": name[:2], "territory": name}
            for name in {territory for territory, _, _ in prescribers}
        ],
        prescribers=[
            {"rel_id": str(i), "zip": territory, "pdrp_indicator": flag}
            for i, (territory, _, flag) in enumerate(prescribers)
        ],
        rx_facts=[
            make_fact(str(i), "2024-01-10", trx)
            for i, (_, trx, _) in enumerate(prescribers)
        ],
        **calendar_tables(),
    )


def is_possible(volume: float, masked_row, visible: list, is_active: bool) -> bool:
    for rank, area_cols in HIERARCHY_RANKS.items():
        group = [
            row
            for row in visible
            if all(row[col] == masked_row[col] for col in area_cols)
        ]
        ranks_above = [row[rank] for row in group if row.focus_trx >= volume]
        expected = (
            max(ranks_above) + ranks_above.count(max(ranks_above)) if ranks_above else 1
        )
        if (
            min((row[rank] for row in group if row.focus_trx < volume), default=inf)
            <= expected
        ):
            return False
    is_top_ranked = all(
        volume > row.focus_trx for row in group if row.territory_rank > 10
    )
    return (is_top_ranked or volume > 52) and (volume > 0 or not is_active)


@pytest.fixture(scope="module")
def small_company(tmp_path_factory) -> str:
    territory = [("RDa", 100, None), ("RDa", 60, "Y"), ("RDa", 20, None)]
    district = [("RDb", 80, None), ("RDb", 40, None)]
    region = [("REc", "60.5", None), ("REc", "59.5", None)]
    others = [("SFd", 9, "Y"), ("SFd", 5, None), ("SFe", 0, "Y"), ("SFe", 3, None)]
    return write_test_tables(
        tmp_path_factory.mktemp("company"), territory + district + region + others
    )


def test_ranks_at_higher_hierarchy_levels_tighten_bounds(spark, small_company):
    # With top_rank=1, a volume below the lowest visible one would not have been listed.
    settings = Settings(top_rank=1)
    bounds_df = masked_volume_bounds(spark, small_company, settings).where(
        "region = 'R'"
    )
    assert values(bounds_df, "rel_id", "lower_trx", "upper_trx") == [("1", 59.5, 60.5)]
    assert values(
        masking_exposure(spark, small_company, settings).where("region = 'R'")
    ) == [
        ("district", "R", 1, 1, 0, 0),
        ("region", "R", 1, 1, 1, 1),
        ("territory", "R", 1, 1, 0, 0),
    ]


def test_audits_published_week_without_input_tables(spark, small_company, tmp_path):
    weekly_writer_run(
        spark, small_company, Settings(), str(tmp_path), RunOptions(("region",))
    )
    bounds_df = masked_volume_bounds(
        spark, f"{tmp_path}/nothing", published_dir=str(tmp_path)
    )
    assert values(bounds_df, "rel_id", "lower_trx", "upper_trx") == [
        ("1", 0, 60.5),
        ("7", 0, None),
        ("9", None, 3),
    ]


def test_bounds_match_brute_force_search(spark, tmp_path, either_size):
    rng = random.Random(4)
    territories = ["RDa"] * 4 + ["RDb", "RDb", "REc", "SFd", "SFd", "SGe"]
    flags = [None] * 14 + ["Y", "Y", "N"]
    prescribers = [
        (
            rng.choice(territories),
            rng.randint(-5, rng.choice([20, 120])),
            rng.choice(flags),
        )
        for _ in range(300)
    ]
    data_dir = write_test_tables(tmp_path, prescribers)
    rows = territory_report(spark, data_dir).collect()
    active = {row.rel_id for row in region_report(spark, data_dir).collect()}
    visible = [row for row in rows if row.pdrp_indicator is None]
    expected = []
    for row in (row for row in rows if row.pdrp_indicator == "Y"):
        feasible = [
            x
            for x in range(-6, 122)
            if is_possible(x, row, visible, row.rel_id in active)
        ]
        assert prescribers[int(row.rel_id)][1] in feasible
        lower = None if -6 in feasible else feasible[0] - 1
        upper = None if 121 in feasible else feasible[-1]
        expected.append((row.rel_id, lower, upper))
    actual = values(
        masked_volume_bounds(spark, data_dir), "rel_id", "lower_trx", "upper_trx"
    )
    assert len(actual) > 5 and actual == sorted(expected)


def test_bounds_are_empty_without_masked_prescribers(spark, tmp_path):
    assert masked_volume_bounds(
        spark, write_test_tables(tmp_path, [("RDa", 1, None)])
    ).isEmpty()


def test_gapless_ranks_count_visible_rows_and_true_ranks_determine_inclusion(
    spark, tmp_path, either_size
):
    volumes = [
        (50, "N"),
        (40, "Y"),
        (30, None),
        (30, None),
        (20, "Y"),
        (10, None),
        (5, None),
    ]
    data_dir = write_test_tables(
        tmp_path, [*(("RDa", *row) for row in volumes), ("REb", 35, None)]
    )
    settings = Settings(top_rank=2, territory_rank_limit=4, gapless_ranks=True)
    report_df = territory_report(spark, data_dir, settings).where("territory = 'RDa'")
    assert values(report_df, "row_no", "rel_id", *HIERARCHY_RANKS) == [
        (2, "2", 2, 1, 1),
        (3, "3", 2, 1, 1),
        (4, "5", 4, 3, 3),
        (5, "1", None, None, None),
    ]
    national = values(
        national_writer_report(spark, data_dir, settings), "rel_id", "national_rank"
    )
    assert national == [("1", None), ("2", 2), ("3", 2), ("5", 4), ("6", 5), ("7", 1)]


def test_strict_privacy_report_is_independent_of_masked_volumes(spark, tmp_path):
    rng = random.Random(7)
    territories = ["RDa", "RDb", "REc", "SFd"]
    visible = [(rng.choice(territories), rng.randint(-5, 200), None) for _ in range(80)]

    def write_with_random_masked_volumes(name: str) -> str:
        masked = [
            (area, rng.randint(53, 250), flag) for area in territories for flag in "YYN"
        ]
        return write_test_tables(tmp_path / name, visible + masked)

    paths = [write_with_random_masked_volumes(name) for name in ("one", "other")]
    first, second = (
        values(strict_privacy_writer_report(spark, path)) for path in paths
    )
    assert first == second and sum("Y" in row for row in first) == 3 * 8
    first, second = (
        values(region_report(spark, path), "rel_id", "region_rank") for path in paths
    )
    assert first != second


def test_gapless_ranks_limit_disclosure_to_inclusion_rule(spark, small_company):
    bounds_df = masked_volume_bounds(
        spark, small_company, Settings(top_rank=1, gapless_ranks=True)
    )
    assert values(bounds_df, "rel_id", "lower_trx", "upper_trx") == [
        ("1", 20, None),
        ("7", 0, None),
    ]


def test_rerun_updates_gapless_ranks_after_opt_out(spark, tmp_path):
    settings = Settings(gapless_ranks=True)
    options = RunOptions(("region",), changes_only=True)
    before_dir, after_dir = (
        write_test_tables(
            tmp_path / name, [("RDa", 90, None), ("RDa", 80, flag), ("RDa", 70, None)]
        )
        for name, flag in (("before", None), ("after", "Y"))
    )
    weekly_writer_run(spark, before_dir, settings, str(tmp_path), options)
    weekly_writer_run(spark, after_dir, settings, str(tmp_path), options)
    (workbook,) = tmp_path.glob("writers/workbooks/*.xlsx")
    sheet = read_workbook(workbook)["R"]
    assert [sheet[row][3:6] for row in (2, 3, 4)] == [[1] * 3, [2] * 3, [None] * 3]
