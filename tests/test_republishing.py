"""Republishing must not lose or leak data on name collisions, overlapping runs or opt-outs.

All names and addresses are synthetic.
"""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldrx import Settings
from fieldrx.operators.privacy import apply_opt_outs
from fieldrx.plans.publishing import run, writer_run
from fieldrx.plans.publishing.call_plan_run import weekly_call_plan_run
from fieldrx.plans.publishing.reissue import reissue_after_opt_outs
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.publishing.writer_run import (
    sunset_workbooks,
    weekly_writer_run,
    get_workbook_versions,
)
from fieldrx.plans.writers import detail, reports
from fieldrx.sinks.tables import overwrite_week
from fieldrx.sources.tables import InputError, Tables
from tests.awkward_data import calendar_tables
from tests.support import collect_by_key, make_fact, make_df, values, write_tables
from tests.workbook_files import read_workbook

TERRITORIES = {"1": "A/B", "2": "A-B", "3": "C"}
ZIPS = {"ann": "1", "bob": "1", "cy": "1", "dee": "2", "eve": "3"}
HEADINGS = {"writer_sheet": 40, "new_writer_sheet": 13, "call_plan_sheet": 16}
CHANGES_ONLY = RunOptions(changes_only=True)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    zips = [
        {"zip": code, "district": "D", "territory": name, "terr_number": code}
        for code, name in TERRITORIES.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("clashing"),
        zip_alignment=[row | {"region": "R"} for row in zips],
        zip_alignment_pcp=zips,
        prescribers=[
            {"rel_id": i, "last_name": i, "zip": code} for i, code in ZIPS.items()
        ],
        call_plan=[
            {"rel_id": i, "last_name": i, "terr": TERRITORIES[z]}
            for i, z in ZIPS.items()
        ],
        rx_facts=[
            *(
                make_fact(rel_id, "2024-06-10", 9 - idx)
                for idx, rel_id in enumerate(ZIPS)
            ),
            make_fact("ann", "2024-06-10", 4, "OLD1"),
        ],
        area_roster=[
            {
                "sales_area_level": "Terr",
                "level1_code": code,
                "email_address": f"{code}@example.com",
            }
            for code in TERRITORIES
        ],
        report_templates=[
            {"template_name": name, "header_cells": [f"H{n}" for n in range(count)]}
            for name, count in HEADINGS.items()
        ],
        **calendar_tables(),
    )


def workbooks(folder) -> dict:
    return {path.name: read_workbook(path) for path in folder.glob("workbooks/*")}


def prescriber_names_in_tab(tab: dict) -> list[str]:
    return [cell for row in tab.values() for cell in row if cell in ZIPS]


def with_opt_outs(spark, data_dir: str, *rel_ids: str) -> Tables:
    tables = Tables(spark, data_dir)
    opt_outs = tables.prescribers.where(F.col("rel_id").isin(*rel_ids))
    return tables.replacing(prescribers=apply_opt_outs(tables.prescribers, opt_outs))


def test_recipients_get_own_rows_and_partial_runs_preserve_output(
    spark, data, tmp_path, caplog
):
    manifest = weekly_writer_run(spark, data, output_dir=str(tmp_path)).collect()
    folder = tmp_path / "writers"

    def read_outputs():
        tables = (
            spark.read.parquet(str(folder / name)) for name in ("outbox", "manifest")
        )
        return workbooks(folder), *map(values, tables)

    files, *_ = full_run_outputs = read_outputs()
    first_tabs = {name: next(iter(tabs.values())) for name, tabs in files.items()}
    attachments = collect_by_key(
        spark.read.parquet(f"{folder}/outbox"), "to_address", "attachment"
    )
    assert attachments["1@example.com"] == "Writers Territory 2024-06-14_2 D-A-B.xlsx"
    assert prescriber_names_in_tab(first_tabs[attachments["1@example.com"]]) == [
        "ann",
        "bob",
        "cy",
    ]
    assert prescriber_names_in_tab(first_tabs[attachments["2@example.com"]]) == ["dee"]
    assert all(
        len(first_tabs[area.file_name]) == area.visible_rows + 1 for area in manifest
    )
    for tabs in files.values():
        for name, tab in tabs.items():
            count = HEADINGS[
                "new_writer_sheet" if name == "New This Week" else "writer_sheet"
            ]
            assert tab[1] == [f"H{n}" for n in range(count)]
    assert "writer_sheet has 40 headings for 39 columns" in caplog.text

    for options in (RunOptions(levels=("region",)), RunOptions(headings_only=True)):
        weekly_writer_run(spark, data, output_dir=str(tmp_path), options=options)
        assert read_outputs() == full_run_outputs


def test_call_plan_areas_with_colliding_names_get_separate_files(spark, data, tmp_path):
    manifest = weekly_call_plan_run(spark, data, output_dir=str(tmp_path))
    files = workbooks(tmp_path / "call_plan")
    for area in manifest.where("area_level = 'territory'").collect():
        (tab,) = files[area.file_name].values()
        assert prescriber_names_in_tab(tab) == [
            i for i, code in ZIPS.items() if code == area.area_code
        ]
        assert (
            len(tab) - 1 == area.row_count == area.rows_with_trx and tab[1][-1] == "H15"
        )


@pytest.mark.parametrize("strict", [False, True])
def test_reissued_week_matches_fresh_run(spark, data, tmp_path, monkeypatch, strict):
    settings = Settings(top_rank=1, strict_privacy=strict)
    options = RunOptions(sunset_tab=True)
    tables, folder = (
        with_opt_outs(spark, data, "ann", "bob", "dee"),
        tmp_path / "first" / "writers",
    )
    weekly_writer_run(spark, data, settings, f"{tmp_path}/first", options)
    weekly_writer_run(spark, tables, settings, f"{tmp_path}/fresh", options)
    tables = tables.replacing(rx_facts=tables.rx_facts.limit(0))

    def reissue():
        return reissue_after_opt_outs(
            spark, tables, settings, f"{tmp_path}/first", options
        )

    def get_mtimes(pattern: str) -> dict:
        return {path: path.stat().st_mtime_ns for path in folder.rglob(pattern)}

    unaffected_mtimes = get_mtimes("*D-C.xlsx")
    original_workbooks = workbooks(folder)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(run, "write_workbooks", None)
        reissue()
    assert workbooks(folder) == original_workbooks

    disclosures = (
        reissue().where("file_name LIKE '%\\\\_2 D-A-B.xlsx'").drop("file_name")
    )
    assert values(disclosures) == [
        (1, "ann", 2, "masked", 3),
        (1, "bob", 3, "removed", None),
    ]
    assert (
        workbooks(folder)
        == workbooks(tmp_path / "fresh" / "writers")
        != original_workbooks
    )
    manifest_paths = (
        f"{tmp_path}/{name}/writers/manifest" for name in ("first", "fresh")
    )
    assert (
        len({tuple(values(spark.read.parquet(path))) for path in manifest_paths}) == 1
    )
    assert get_mtimes("*D-C.xlsx") == unaffected_mtimes
    corrections = spark.read.parquet(f"{folder}/outbox").where(
        "subject LIKE 'Correction 1: %'"
    )
    assert values(corrections, "area_name") == [("A-B",), ("A/B",), ("R",)]

    all_mtimes = get_mtimes("*")
    assert reissue().isEmpty() and get_mtimes("*") == all_mtimes


def test_gapless_ranks_are_recomputed_after_each_opt_out(
    spark, data, tmp_path, monkeypatch
):
    # A territory sheet is limited to two ranked rows, so the first opt-out moves cy onto it.
    settings = Settings(top_rank=1, territory_rank_limit=3, gapless_ranks=True)
    root = f"{tmp_path}/live"
    folder = tmp_path / "live" / "writers"
    failed_run_tables = with_late_facts(spark, data, make_fact("eve", "2024-06-10", 30))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(writer_run, "writer_rows", None)
        weekly_writer_run(spark, failed_run_tables, settings, root)
    weekly_writer_run(spark, data, settings, root, RunOptions(resume=True))

    def reissue(*rel_ids: str) -> list[tuple]:
        tables = with_opt_outs(spark, data, *rel_ids)
        tables = tables.replacing(rx_facts=tables.rx_facts.limit(0))
        disclosures = reissue_after_opt_outs(spark, tables, settings, root)
        return values(disclosures.select("rel_id", "action").distinct())

    # After ann opts out, bob has the top visible rank, but the true rank determines
    # whether a row is masked or removed.
    for ids, action in [(("ann",), "masked"), (("ann", "bob"), "removed")]:
        assert reissue(*ids) == [(ids[-1], action)]
        weekly_writer_run(
            spark, with_opt_outs(spark, data, *ids), settings, f"{tmp_path}/{action}"
        )
        assert workbooks(folder) == workbooks(tmp_path / action / "writers")
    assert queued_subjects(spark, folder, "C") == ["Correction 1", "Correction 2", ""]
    corrected_mtimes = workbook_mtimes(folder)
    assert reissue("bob") == [] and workbook_mtimes(folder) == corrected_mtimes


def test_gapless_reissue_rejects_week_published_with_true_ranks(spark, data, tmp_path):
    weekly_writer_run(
        spark, data, output_dir=str(tmp_path), options=RunOptions(("region",))
    )
    with pytest.raises(InputError, match="changes_only"):
        reissue_after_opt_outs(spark, data, Settings(gapless_ranks=True), str(tmp_path))


def test_reissue_corrects_levels_skipped_by_latest_run(spark, data, tmp_path):
    tables = with_opt_outs(spark, data, "ann")
    region_only = RunOptions(levels=("region",))
    weekly_writer_run(spark, data, output_dir=str(tmp_path))
    weekly_writer_run(spark, tables, output_dir=str(tmp_path), options=region_only)
    reissue_after_opt_outs(spark, tables, output_dir=str(tmp_path))
    tabs = workbooks(tmp_path / "writers")["Writers Territory 2024-06-14_2 D-A-B.xlsx"]
    assert prescriber_names_in_tab(tabs["A-B"]) == ["bob", "cy", "ann"]


def test_reports_from_stored_tables_mask_later_opt_out(spark, data, tmp_path):
    detail.ranked_detail(spark, data, output_dir=str(tmp_path))
    detail.call_counts(spark, data, output_dir=str(tmp_path))
    for level in ("region", "district", "territory", "national_writer"):
        build_report = getattr(reports, f"{level}_report")
        report = build_report(
            spark, with_opt_outs(spark, data, "ann"), stored_dir=str(tmp_path)
        )
        row = report.where("rel_id = 'ann'").first().asDict()
        assert row["row_no"] > 2
        assert {v for name, v in row.items() if "rank" in name or "focus" in name} == {
            None
        }


def test_failed_overwrite_leaves_published_week_readable(spark, tmp_path):
    week, path = date(2024, 6, 14), str(tmp_path)
    published = overwrite_week(spark.range(2), path, week)
    with pytest.raises(PySparkException, match="disk full"):
        overwrite_week(published.where(F.raise_error("disk full").isNull()), path, week)
    assert values(spark.read.parquet(path)) == [(0, week), (1, week)]
    overwrite_week(published.where("id > 0"), path, week)
    assert values(spark.read.parquet(path)) == [(1, week)]


def with_late_facts(spark, data_dir: str, *facts: dict) -> Tables:
    tables = Tables(spark, data_dir)
    late_facts = make_df(spark, "rx_facts", list(facts))
    return tables.replacing(rx_facts=late_facts.union(tables.rx_facts).repartition(3))


def workbook_mtimes(folder) -> dict:
    return {path.name: path.stat().st_mtime_ns for path in folder.glob("workbooks/*")}


def queued_subjects(spark, folder, area_name: str) -> list[str]:
    messages = spark.read.parquet(f"{folder}/outbox").where(
        F.col("area_name") == area_name
    )
    return [subject.rpartition(":")[0] for (subject,) in values(messages, "subject")]


def test_late_arriving_fact_republishes_only_affected_workbooks(spark, data, tmp_path):
    folder = tmp_path / "live" / "writers"
    root = f"{tmp_path}/live"
    weekly_writer_run(spark, data, output_dir=root)
    original_mtimes = workbook_mtimes(folder)

    unreported_facts = [
        make_fact("eve", "2024-06-10", 1, "LA1"),
        make_fact("nobody", "2024-06-10", 1),
    ]
    weekly_writer_run(
        spark,
        with_late_facts(spark, data, *unreported_facts),
        Settings(),
        root,
        CHANGES_ONLY,
    )
    assert workbook_mtimes(folder) == original_mtimes

    updated_tables = with_late_facts(
        spark, data, make_fact("eve", "2024-06-10", 1, "RA2")
    )
    manifest = weekly_writer_run(spark, updated_tables, Settings(), root, CHANGES_ONLY)
    assert values(manifest) == values(
        weekly_writer_run(spark, updated_tables, output_dir=f"{tmp_path}/new")
    )
    assert workbooks(folder) == workbooks(tmp_path / "new" / "writers")
    assert (
        sum(
            original_mtimes[name] == mtime
            for name, mtime in workbook_mtimes(folder).items()
        )
        == 2
    )
    columns = ["version_count", "written_in", "message_count"]
    assert values(
        get_workbook_versions(spark, root, date(2024, 6, 14)), "area_name", *columns
    ) == [
        ("A-B", 1, 1, 1),
        ("A/B", 1, 1, 1),
        ("C", 2, 3, 2),
        ("D", 2, 3, 0),
        ("R", 2, 3, 2),
    ]

    # A correction also applies to a workbook that the last run skipped, and the next
    # incremental run does not treat it as a change.
    opt_out_tables = updated_tables.replacing(
        prescribers=with_opt_outs(spark, data, "dee").prescribers
    )
    reissue_after_opt_outs(spark, opt_out_tables, output_dir=root)
    corrected_mtimes = workbook_mtimes(folder)
    weekly_writer_run(spark, opt_out_tables, Settings(), root, CHANGES_ONLY)
    assert workbook_mtimes(folder) == corrected_mtimes
    assert queued_subjects(spark, folder, "A-B") == ["Correction 1", ""]
    assert queued_subjects(spark, folder, "R") == ["Correction 1", "", "Update 2"]


def test_retrying_failed_update_queues_one_message(spark, data, tmp_path, monkeypatch):
    folder = tmp_path / "writers"
    updated_tables = with_late_facts(spark, data, make_fact("eve", "2024-06-10", -1))
    weekly_writer_run(spark, data, Settings(), str(tmp_path), CHANGES_ONLY)
    original_workbooks = workbooks(folder)
    for target, step in [(run, "write_workbooks"), (run.Run, "_add_messages")]:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(target, step, None)
            weekly_writer_run(
                spark, updated_tables, Settings(), str(tmp_path), CHANGES_ONLY
            )
        assert (workbooks(folder) == original_workbooks) == (step == "write_workbooks")

    (corrupted_path,) = folder.glob("workbooks/*14 D-A-B.xlsx")
    corrupted_path.write_bytes(bytes(corrupted_path.stat().st_size))
    for options in (CHANGES_ONLY, RunOptions(resume=True)):
        weekly_writer_run(spark, updated_tables, Settings(), str(tmp_path), options)
    assert read_workbook(corrupted_path) == original_workbooks[corrupted_path.name]
    subjects = [queued_subjects(spark, folder, area) for area in ("A/B", "A-B", "C")]
    assert subjects == [[""], ["", "Update 3"], ["", "Update 2"]]


def test_renaming_area_leaves_no_stale_workbook(spark, data, tmp_path):
    folder = tmp_path / "writers"
    tables = Tables(spark, data)
    weekly_writer_run(spark, tables, output_dir=str(tmp_path))
    renamed = tables.replacing(zip_alignment=tables.zip_alignment.replace("C", "Coast"))
    manifest = weekly_writer_run(spark, renamed, output_dir=str(tmp_path))
    assert set(workbooks(folder)) == {area.file_name for area in manifest.collect()}

    opt_out_tables = renamed.replacing(
        prescribers=with_opt_outs(spark, data, "eve").prescribers
    )
    reissue_after_opt_outs(spark, opt_out_tables, output_dir=str(tmp_path))
    rows = [
        r
        for tabs in workbooks(folder).values()
        for tab in tabs.values()
        for r in tab.values()
    ]
    assert any("eve" in row for row in rows) and not any(
        "eve" in row and 5 in row for row in rows
    )
    (withdrawn_path,) = folder.glob("runs/*/2/withdrawn/*.xlsx")
    disclosures = spark.read.parquet(str(next(folder.rglob("shown_by_earlier_runs"))))
    assert (1, withdrawn_path.name, 1, "eve", 2) in values(disclosures)


def test_message_is_recalled_while_its_workbook_is_withdrawn(spark, data, tmp_path):
    tables = Tables(spark, data)
    options = RunOptions(("territory",), changes_only=True)
    renamed = tables.replacing(zip_alignment=tables.zip_alignment.replace("C", "Coast"))
    recalls_path = tmp_path / "writers" / "recalls"

    def run_and_get_recalls(inputs: Tables) -> list[tuple]:
        weekly_writer_run(spark, inputs, Settings(), str(tmp_path), options)
        return values(spark.read.parquet(str(recalls_path)), "to_address", "attachment")

    weekly_writer_run(spark, tables, Settings(), str(tmp_path), options)
    assert not recalls_path.exists()
    assert run_and_get_recalls(renamed) == [
        ("3@example.com", "Writers Territory 2024-06-14 D-C.xlsx")
    ]
    assert run_and_get_recalls(tables) == [
        ("3@example.com", "Writers Territory 2024-06-14 D-Coast.xlsx")
    ]


def test_sunset_tab_follows_new_writers_tab_with_own_headings(
    spark, data, tmp_path, caplog
):
    retired_facts = [
        make_fact(rel_id, "2024-06-14", 2, "OLD1") for rel_id in ("cy", "bob", "eve")
    ]
    nonqualifying_facts = [
        make_fact("eve", "2024-06-08", -2, "OLD1"),
        make_fact("dee", "2024-06-07", 1, "OLD1"),
    ]
    tables = with_late_facts(spark, data, *retired_facts, *nonqualifying_facts)
    prescribers = with_opt_outs(spark, data, "bob").prescribers
    tables = tables.replacing(
        prescribers=prescribers, call_plan=tables.call_plan.limit(0)
    )
    result = sunset_workbooks(spark, tables, output_dir=str(tmp_path))
    expected_writers = [("ann", None, 4), ("bob", "Y", None), ("cy", None, 2)]
    assert values(
        result, "sheet_count", "sheet_no", "rel_id", "pdrp_indicator", "retired_trx"
    ) == [
        (sheet_count, 3, *writer)
        for sheet_count in (3, 4, 6)
        for writer in expected_writers
    ]
    tab = workbooks(tmp_path / "writers")["Writers region 2024-06-14 R.xlsx"][
        "Sunsetted This Week"
    ]
    assert tab[1][-1] == "Retired TRx" and "sunset_sheet" not in caplog.text
    ranks = collect_by_key(
        spark.read.parquet(f"{tmp_path}/writers/manifest"), "area_name", "best_rank"
    )
    assert ranks == {"A-B": 4, "A/B": 1, "C": 5, "D": 1, "R": 1}
