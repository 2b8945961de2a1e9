"""Tests for the output files of the weekly publishing runs."""

import csv
import os
import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fieldrx import Settings
from fieldrx.definitions import load_definition
from fieldrx.operators.layout import with_sheet_source
from fieldrx.operators.messages import MESSAGE_SCHEMA
from fieldrx.operators.writers import writer_columns
from fieldrx.plans.publishing import run
from fieldrx.plans.publishing.exports import (
    publish_area_reports,
    spreadsheet_text_export,
)
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.publishing.writer_run import (
    render_workbooks,
    scoped_trial_run,
    weekly_writer_run,
    get_writer_run_status,
)
from fieldrx.settings import NATION
from fieldrx.sinks import workbooks as sink
from fieldrx.sources.tables import InputError, Tables
from tests.awkward_data import DATA_WEEK, calendar_tables
from tests.support import (
    assert_matches_sql,
    make_fact,
    make_df,
    run_sql,
    values,
    write_tables,
)
from tests.workbook_files import to_cell_values, read_workbook


def workbooks(folder) -> dict:
    return {path.name: read_workbook(path) for path in folder.glob("*/workbooks/*")}


def outbox(spark, folder):
    return spark.read.parquet(str(next(folder.glob("*/outbox")))).select(
        *MESSAGE_SCHEMA.names
    )


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Run the weekly job twice and return its output directory and final manifest."""
    output_dir = tmp_path_factory.mktemp("weekly") / "out 100%"
    weekly_writer_run(spark, awkward_dir, output_dir=str(output_dir))
    return (
        output_dir,
        weekly_writer_run(spark, awkward_dir, output_dir=str(output_dir)).collect(),
    )


def test_rerun_does_not_duplicate_workbooks_or_messages(spark, awkward_dir, published):
    output_dir, manifest = published
    assert set(workbooks(output_dir)) == {area.file_name for area in manifest}
    assert_matches_sql(
        outbox(spark, output_dir), load_definition("writer_outbox"), awkward_dir
    )


def test_first_sheet_matches_area_report(awkward_dir, published):
    output_dir, manifest = published
    workbooks_by_name = workbooks(output_dir)
    columns = writer_columns(Settings())
    rows = run_sql(load_definition("writer_sheet_rows"), awkward_dir).to_pylist()
    assert any(row["pdrp_indicator"] == "Y" for row in rows)
    for area in manifest:
        tabs = workbooks_by_name[area.file_name]
        area_sheet = dict(next(iter(tabs.values())))
        headers = area_sheet.pop(1)
        assert area_sheet == {
            row["row_no"]: to_cell_values(row[name] for name in columns)
            for row in rows
            if (row["area_level"], row["area_name"])
            == (area.area_level, area.area_name)
        }
        assert headers[:4] == ["Region", None, "Focus C0", "Focus C13"]
        assert headers[25:37] == [f"Focus {month}" for month in Settings().months]
        assert len(tabs) == area.sheet_count
        assert len(tabs.get("New This Week", [None])) == area.new_writer_rows + 1


def test_tab_names_are_unique_and_valid_in_excel(published):
    for tabs in workbooks(published[0]).values():
        assert len({name.lower() for name in tabs}) == len(tabs)
        assert all(re.fullmatch(r"[^\[\]:*?/\\]{1,31}", name) for name in tabs)


def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_dir, published, tmp_path, monkeypatch
):
    original_write = run.write_workbooks

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(run, "write_workbooks", write_then_fail)
        weekly_writer_run(spark, awkward_dir, output_dir=str(tmp_path))
    status_df = get_writer_run_status(spark, str(tmp_path), DATA_WEEK)
    assert set(values(status_df, "area_level", "published_in", "message_count")) == {
        ("territory", 1, 0),
        ("district", None, 0),
        ("region", None, 0),
    }

    corrupt_file, *intact_files = sorted(tmp_path.glob("writers/workbooks/*"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:100])
    original_mtimes = [path.stat().st_mtime_ns for path in intact_files]
    resume_options = RunOptions(resume=True)
    weekly_writer_run(
        spark, awkward_dir, output_dir=str(tmp_path), options=resume_options
    )
    outbox_files = set(tmp_path.glob("writers/outbox/*/*/*.parquet"))
    weekly_writer_run(
        spark, awkward_dir, output_dir=str(tmp_path), options=resume_options
    )

    assert workbooks(tmp_path) == workbooks(published[0])
    assert [path.stat().st_mtime_ns for path in intact_files] == original_mtimes
    assert outbox_files and all(path.exists() for path in outbox_files)
    assert_matches_sql(
        outbox(spark, tmp_path), load_definition("writer_outbox"), awkward_dir
    )
    with pytest.raises(InputError, match="other settings"):
        weekly_writer_run(
            spark,
            awkward_dir,
            Settings(strict_privacy=True),
            str(tmp_path),
            resume_options,
        )


def test_worker_crash_during_write_publishes_no_partial_workbook(
    spark, tmp_path, monkeypatch
):
    original_write_tabs = sink._write_tabs

    def crash_on_first_attempt(stream, parts):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a file")
            os._exit(1)
        return original_write_tabs(stream, parts)

    monkeypatch.setattr(sink, "_write_tabs", crash_on_first_attempt)
    source_exprs = (
        "'list' AS template_name",
        "'region' AS source_level",
        "'R' AS source_name",
    )
    sheet_exprs = (
        "'R.xlsx' AS file_name",
        "1 AS sheet_no",
        "'R' AS sheet_name",
        "array('N') headings",
    )
    blocks_df = sink.sheet_blocks(
        spark.range(2, 5000).selectExpr(*source_exprs, "id row_no", "id"), ["id"]
    )
    sheets_df = spark.range(1).selectExpr(*source_exprs, *sheet_exprs)
    sink.write_workbooks(
        sheets_df, blocks_df, f"{tmp_path}/files", f"{tmp_path}/receipts"
    )

    temp_file, committed_file = sorted((tmp_path / "files").iterdir())
    assert temp_file.name.startswith(".")
    assert read_workbook(committed_file) == {
        "R": {1: ["N"], **{n: [n] for n in range(2, 5000)}}
    }
    receipts_df = sink.read_receipts(spark, f"{tmp_path}/receipts")
    assert values(receipts_df, "file_name", "length") == [
        ("R.xlsx", committed_file.stat().st_size)
    ]


def test_national_workbook_is_smaller_than_equivalent_regional_workbook(
    spark, tmp_path
):
    settings = Settings()
    templates_df = make_df(spark, "report_templates", [])

    def publish(area_name: str) -> bytes:
        area_exprs = ("'region' area_level", f"'{area_name}' area_name")
        file_name = f"{settings.data_week}.xlsx"
        rows_df = spark.range(2, 2_000).selectExpr(
            *area_exprs, "id row_no", "string(id) x", "id % 97 y"
        )
        base_sheet_df = spark.range(1).selectExpr(
            *area_exprs, f"'{file_name}' file_name", "1 sheet_no"
        )
        sheets_df = with_sheet_source(
            base_sheet_df.withColumn("sheet_name", F.lit("All")), "list"
        )
        publish_run = run.Run(
            spark, f"{tmp_path}/{area_name}", settings, RunOptions(), ["region"]
        )
        publish_run.publish(
            sheets_df, [run.SheetContent("list", rows_df, ["x", "y"])], templates_df
        )
        return (tmp_path / area_name / "workbooks" / file_name).read_bytes()

    national_bytes = publish(NATION)
    regional_bytes = publish("East")
    assert len(national_bytes) < 0.95 * len(regional_bytes)
    assert read_workbook(national_bytes) == read_workbook(regional_bytes)


def test_long_sheets_are_split_across_tabs(spark, awkward_dir, tmp_path):
    options = RunOptions(rows_per_tab=7)
    result_df = render_workbooks(
        spark, awkward_dir, output_dir=str(tmp_path), options=options
    )
    assert_matches_sql(result_df, load_definition("render_workbooks"), awkward_dir)
    tabs = workbooks(tmp_path)["Writers region 2024-06-14 Eastmark.xlsx"]
    assert list(tabs)[:2] == ["Eastmark", "Eastmark (2)"]
    assert list(tabs["Eastmark (2)"]) == list(range(1, 9))
    assert tabs["Eastmark (2)"][1] == tabs["Eastmark"][1]


def test_header_only_trial_run_has_no_data_rows_and_uses_test_recipient(
    spark, awkward_dir, tmp_path
):
    options = RunOptions(levels=("region", "district"), headings_only=True)
    assert scoped_trial_run(
        spark, awkward_dir, output_dir=str(tmp_path), options=options
    ).isEmpty()
    row_counts = {
        file_name: {name: len(tab) for name, tab in tabs.items()}
        for file_name, tabs in workbooks(tmp_path).items()
    }
    assert row_counts == {
        "Writers region 2024-06-14 Eastmark.xlsx": {
            "Eastmark": 1,
            "District Harbor Metro": 1,
        },
        "Writers District 2024-06-14 Harbor Metro.xlsx": {"District Harbor Metro": 1},
    }
    assert set(values(outbox(spark, tmp_path), "to_address", "cc")) == {
        ("qa.one@example.com", "")
    }


def test_one_region_option_publishes_national_workbook(spark, awkward_dir, tmp_path):
    options = RunOptions(levels=("region",), one_region=True, queue_messages=False)
    manifest_df = weekly_writer_run(
        spark, awkward_dir, output_dir=str(tmp_path), options=options
    )
    assert values(manifest_df, "area_name", "area_code", "recipient") == [
        ("National", "10000", None)
    ]
    assert not (tmp_path / "writers" / "outbox").exists()


def test_alignment_without_regions_is_logged_and_falls_back_to_national(
    spark, awkward_dir, tmp_path, caplog
):
    tables = Tables(spark, awkward_dir)
    options = RunOptions(levels=("region",))
    null_region_df = tables.zip_alignment.withColumn("region", F.lit(None))
    tables = tables.replacing(zip_alignment=null_region_df)
    (national_row,) = weekly_writer_run(
        spark, tables, Settings(), str(tmp_path), options
    ).collect()
    expected = run_sql(load_definition("national_writer_report"), awkward_dir)
    assert national_row.visible_rows + national_row.masked_rows == expected.num_rows
    assert "no regions" in caplog.text


def test_run_fails_before_writing_when_current_week_is_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", data_weeks=calendar_tables()["data_weeks"][:-1]
    )
    with pytest.raises(InputError, match="no valid week 52"):
        weekly_writer_run(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_republishing_fully_overwrites_only_the_target_week(spark, tmp_path):
    districts = {"a": "Öst/01 ", "b": "007"}
    data_dir = write_tables(
        tmp_path / "data",
        zip_alignment=[
            {"zip": key, "region": "R", "district": district}
            for key, district in districts.items()
        ],
        prescribers=[{"rel_id": key, "zip": key} for key in districts],
        rx_facts=[
            make_fact(key, "2024-06-01", trx)
            for key, trx in [("a", 1), ("b", 2), ("a", -1)]
        ],
    )
    restated_tables = Tables(spark, data_dir)
    output_dir = str(tmp_path / "out")
    settings = Settings()
    initial_tables = restated_tables.replacing(
        rx_facts=restated_tables.rx_facts.where("trx > 0")
    )
    for tables, day in [
        (initial_tables, 7),
        (initial_tables, 14),
        (restated_tables, 14),
    ]:
        week_settings = replace(settings, data_week=date(2024, 6, day))
        published_df = publish_area_reports(
            tables, output_dir, week_settings, ["district"]
        )
    assert values(published_df, "data_week", "area_name") == [
        (date(2024, 6, 7), "007"),
        (date(2024, 6, 7), "Öst/01 "),
        (date(2024, 6, 14), "007"),
    ]


def test_text_export_writes_one_sorted_file_per_territory(
    spark, awkward_dir, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("fieldrx.sinks.csv_files.ROWS_PER_BLOCK", 5)
    export_df = spreadsheet_text_export(spark, awkward_dir, output_dir=str(tmp_path))
    files = list(tmp_path.rglob("*.csv"))
    assert len(files) == export_df.select("territory").distinct().count()
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            rows = list(csv.DictReader(file))
        assert [int(row["row_no"]) for row in rows] == list(range(2, len(rows) + 2))
        assert {(len(row), row["data_week"]) for row in rows} == {(41, "'20240614")}
