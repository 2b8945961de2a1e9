"""Tests for roster workbook ingestion and recipient resolution. All addresses are synthetic."""

import os
import re
from zipfile import BadZipFile

import pytest

from fieldrx.definitions import load_definition
from fieldrx.operators.targets import CALL_PLAN_COLUMNS
from fieldrx.plans.publishing.call_plan_run import (
    publish_call_plan,
    weekly_call_plan_run,
)
from fieldrx.plans.publishing.outbox import (
    current_roster_recipients,
    recipient_precedence,
)
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.upkeep.ingest import roster_workbook_ingest
from fieldrx.sources.files import find_latest_file, scan_files
from fieldrx.sources.rosters import FIELD_ROSTER
from tests.support import collect_by_key, run_sql, values, write_tables
from tests.workbook_files import to_cell_values, read_workbook, workbook_bytes

HEADINGS = ["Geo ID", "Business Email Address"]


def roster_file(path: str, content: bytes, created_at: str = "2024-06-01") -> dict:
    name = path.rpartition("/")[2]
    return {
        "file_path": path,
        "file_name": name,
        "created_at": created_at,
        "content": content,
    }


def make_field_roster(*rows: list) -> bytes:
    return workbook_bytes({"Field": dict(enumerate([HEADINGS, *rows], 12))})


def make_pcp_alignment(*codes: str) -> list[dict]:
    return [
        {"zip": str(n), "territory": f"T{n}", "terr_number": c}
        for n, c in enumerate(codes)
    ]


def test_ingest_preserves_row_numbers_and_reports_invalid_files(spark, tmp_path):
    rows = {
        9: ["Geo ID"],
        12: ["Business Email Address", "Name", ("Geo", " ID"), "Geo ID"],
        13: [(" a@", "example.com"), "x", 7101.0, "ignored"],
        15: [12345, None, "007"],
        16: [None, "only a name"],
        20: ["n/a"],
    }
    valid_content = workbook_bytes(
        {"Field": rows, "Notes": {12: HEADINGS, 13: [1, "b@example.com"]}}
    )
    files = [
        roster_file("a/Field_Roster_1.xlsx", valid_content),
        roster_file("a/Copy of Field Roster 1.xlsx", valid_content),
        roster_file("a/Field Roster cut.xlsx", valid_content[:200]),
        roster_file(
            "a/Field Roster shifted.xlsx", workbook_bytes({"Field": {11: HEADINGS}})
        ),
    ]
    data_dir = write_tables(tmp_path, roster_files=files)
    ingested = roster_workbook_ingest(spark, data_dir, str(tmp_path))
    assert values(ingested.drop("file_path")) == [
        (13, "7101", " a@example.com", True),
        (15, "007", "12345", False),
        (20, None, "n/a", False),
    ]
    problems = collect_by_key(
        spark.read.parquet(f"{tmp_path}/roster_problems"), "file_path", "problem"
    )
    assert {path: problem.partition(":")[0] for path, problem in problems.items()} == {
        "a/Field Roster cut.xlsx": "unreadable",
        "a/Field Roster shifted.xlsx": "headless",
    }


def test_sample_roster_ingest_matches_reference_reader(spark, sample_dir):
    expected = []
    for file in run_sql("FROM roster_files", sample_dir).to_pylist():
        try:
            rows = next(iter(read_workbook(file["content"]).values()))
        except BadZipFile:
            continue
        has_headings = set(HEADINGS) <= set(rows.get(12, []))
        if has_headings and re.match(FIELD_ROSTER.file_pattern, file["file_name"]):
            for row_no, row in rows.items():
                cells = [
                    dict(enumerate(row)).get(rows[12].index(name)) for name in HEADINGS
                ]
                texts = [
                    str(int(cell)) if isinstance(cell, float) else cell
                    for cell in cells
                ]
                is_valid_email = isinstance(cells[1], str) and len(cells[1]) >= 4
                if row_no > 12 and cells != [None, None]:
                    expected.append((file["file_path"], row_no, *texts, is_valid_email))
    assert expected and values(roster_workbook_ingest(spark, sample_dir)) == sorted(
        expected
    )


def test_recipient_comes_from_first_matching_row_of_latest_roster(spark, tmp_path):
    latest_roster = make_field_roster(
        [1, "n/a"],
        [1, "late@example.com"],
        ["2", "two@example.com"],
        ["", "blank@example.com"],
    )
    older_roster = make_field_roster([3, "gone@example.com"])
    files = [
        roster_file("b/Field Roster 2020.xlsx", latest_roster),
        roster_file("a/Field Roster 2030.xlsx", older_roster),
        roster_file("c/field roster.xlsx", older_roster, "2024-07-01"),
    ]
    zips = make_pcp_alignment("1", "2", "3", "02", "")
    data_dir = write_tables(tmp_path, roster_files=files, zip_alignment_pcp=zips)
    recipients = current_roster_recipients(spark, data_dir)
    assert set(values(recipients, "file_path")) == {("b/Field Roster 2020.xlsx",)}
    assert values(recipients, "area_code", "source_row", "email") == [
        ("", None, None),
        ("02", None, None),
        ("1", 13, None),
        ("2", 15, "two@example.com"),
        ("3", None, None),
    ]


@pytest.mark.parametrize(
    "present, warning", [(True, "is unreadable"), (False, "No roster file")]
)
def test_missing_or_unreadable_roster_yields_null_emails(
    spark, tmp_path, caplog, present, warning
):
    files = [
        roster_file(
            "Field Roster old.xlsx",
            make_field_roster([1, "gone@example.com"]),
            "2024-01-01",
        ),
        roster_file("Field Roster new.xlsx", b"made-up bytes, not a workbook"),
    ]
    data_dir = write_tables(
        tmp_path,
        roster_files=files * present,
        zip_alignment_pcp=make_pcp_alignment("1"),
    )
    assert values(current_roster_recipients(spark, data_dir), "area_code", "email") == [
        ("1", None)
    ]
    assert warning in caplog.text


def test_recipient_precedence_is_workbook_then_database_then_default(spark, tmp_path):
    rows = [
        ["Business Email", "Area ID"],
        ["f@example.com", 11],
        [5, "012"],
        ["x@example.com", 12],
    ]
    rows += [["district@example.com", 1], [" z ", "0"]]
    content = workbook_bytes({"Cover": {}, "Roster": dict(enumerate(rows, 1))})
    hierarchy = {"region": "R", "reg_number": "9", "district": "D", "dist_number": "01"}
    data_dir = write_tables(
        tmp_path,
        roster_files=[roster_file("Sales Roster Alignment 6_7_2024.xlsx", content)],
        zip_alignment=[
            hierarchy | {"zip": code, "territory": code, "terr_number": code}
            for code in ("0", "011", "012", "n/a")
        ],
        area_roster=[
            {"sales_area_level": "Terr", "level1_code": code, "email_address": address}
            for code in ("011", "012")
            for address in ("", "db@example.com", "other@example.com")
        ],
    )
    assert values(
        recipient_precedence(spark, data_dir), "area_name", "source", "email"
    ) == [
        ("0", "file", " z "),
        ("011", "file", "f@example.com"),
        ("012", "database", "db@example.com"),
        ("D", "none", None),
        ("R", "default", "sales.head@example.com"),
        ("n/a", "none", None),
    ]


def test_finds_latest_matching_file_on_disk(spark, tmp_path):
    for mtime, name in enumerate(
        ["Field Roster b.xlsx", "Field Roster a.xlsx", "Other.xlsx"]
    ):
        (tmp_path / name).write_bytes(make_field_roster())
        os.utime(tmp_path / name, (mtime, mtime))
    latest_path = find_latest_file(
        scan_files(spark, str(tmp_path)), FIELD_ROSTER.file_pattern
    )
    assert latest_path.endswith("/Field Roster a.xlsx")


def test_call_plan_run_publishes_each_area_report_to_its_recipient(
    spark, sample_dir, tmp_path
):
    manifest = weekly_call_plan_run(
        spark, sample_dir, output_dir=str(tmp_path)
    ).collect()
    rows = run_sql(load_definition("call_plan_area_reports"), sample_dir).to_pylist()
    national_area = {"area_level": "national", "area_name": "national"}
    national_rows = run_sql(load_definition("call_plan_report"), sample_dir).to_pylist()
    rows += [row | national_area for row in national_rows]
    recipients = {
        row[:3]: row.email
        for row in current_roster_recipients(spark, sample_dir).collect()
    }
    recipients["national", "national", "national"] = "national.leads@example.com"

    assert {area[:3]: area.recipient for area in manifest} == recipients
    for area in manifest:
        area_rows = [
            row for row in rows if (row["area_level"], row["area_name"]) == area[:2]
        ]
        name = area.area_name.replace("/", "-")
        stem = name if area.area_level == "national" else f"{area.area_level}-{name}"
        assert area.file_name == f"{stem}-2024-06-14.xlsx"
        tab = read_workbook(tmp_path / "call_plan" / "workbooks" / area.file_name)[name]
        assert tab.pop(1)[0] == "District"
        assert tab == {
            row["row_no"]: to_cell_values(map(row.get, CALL_PLAN_COLUMNS))
            for row in area_rows
        }
        assert area.row_count == len(area_rows)
        assert area.rows_with_trx == sum(row["trx"] is not None for row in area_rows)
        assert area.subject == (area.recipient and "PCP Rx Report")
    queued = values(
        spark.read.parquet(f"{tmp_path}/call_plan/outbox"), "to_address", "attachment"
    )
    assert queued == sorted(
        (area.recipient, area.file_name) for area in manifest if area.recipient
    )


def test_call_plan_publishes_only_national_report_by_default(
    spark, awkward_dir, tmp_path
):
    options = RunOptions(test_to=("qa@example.com",))
    manifest = publish_call_plan(
        spark, awkward_dir, output_dir=str(tmp_path), options=options
    )
    assert values(manifest, "row_count", "recipient") == [(61, "qa@example.com")]
    assert [path.name for path in tmp_path.rglob("*.xlsx")] == [
        "national-2024-06-14.xlsx"
    ]
