"""Tests for the CLI, run in-process with the shared test SparkSession."""

import shutil
from datetime import date
from itertools import count

import pytest

from fieldrx.cli import main
from fieldrx.plans.models.linear import LinearModel
from fieldrx.sources.tables import Tables
from tests.awkward_data import calendar_tables
from tests.support import make_fact, make_df, values, write_tables
from tests.workbook_files import workbook_bytes


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "region_report                 Each region's writers" in capsys.readouterr().out
    )
    main(["list", "region_report"])
    assert "A restricted prescriber appears only if" in capsys.readouterr().out.replace(
        "\n", " "
    )


@pytest.mark.parametrize("week, trx", [([], 3), (["--data-week", "2024-06-07"], 1)])
def test_run_applies_data_week_and_settings_options(spark, tmp_path, week, trx):
    facts = [make_fact("a", "2024-06-07", 1, "X"), make_fact("a", "2024-06-08", 2, "X")]
    data_dir = write_tables(tmp_path / "data", rx_facts=facts, **calendar_tables())
    (tmp_path / "x.toml").write_text(
        'focus_product = "X"\nmarket_products = ["X", "Y"]'
    )
    args = [
        "--data-dir",
        data_dir,
        "--settings",
        f"{tmp_path}/x.toml",
        "--save",
        f"{tmp_path}/out",
    ]
    main(["run", "trailing_totals", *args, *week])
    assert values(spark.read.parquet(f"{tmp_path}/out"), "focus_trx") == [(trx,)]


def test_run_options_are_accepted_only_by_weekly_runs(
    spark, awkward_dir, tmp_path, capsys
):
    common_args = [
        "--data-dir",
        awkward_dir,
        "--output-dir",
        str(tmp_path),
        "--levels",
        "region",
    ]
    main(
        [
            "run",
            "weekly_writer_run",
            *common_args,
            "--headings-only",
            "--test-to",
            "qa@example.com",
        ]
    )
    outbox_df = spark.read.parquet(f"{tmp_path}/writers_headings_rehearsal/outbox")
    assert set(values(outbox_df, "area_level", "to_address", "data_week")) == {
        ("region", "qa@example.com", date(2024, 6, 14))
    }
    assert not (tmp_path / "writers").exists()
    main(["run", "weekly_writer_run", *common_args])
    main(["status", *common_args[:4], "--save", f"{tmp_path}/status"])
    status_rows = values(
        spark.read.parquet(f"{tmp_path}/status"), "area_level", "published_in"
    )
    assert set(status_rows) == {("region", 1), ("district", None), ("territory", None)}
    with pytest.raises(SystemExit):
        main(["run", "top_writers", *common_args])
    assert "takes none of the switches" in capsys.readouterr().err


def test_load_and_calendar_commands_build_reference_tables(spark, tmp_path, caplog):
    source = tmp_path / "source"
    data_dir = str(tmp_path / "data")
    source.mkdir()
    (source / "Region message.html").write_text("Hej {region} ·\n", encoding="utf-8")
    path_args = ["--input", str(source), "--output-dir", data_dir]
    main(["load-rosters", *path_args])
    headers = [" Név\n", None, "Focus C1"]
    (source / "book.xlsx").write_bytes(
        workbook_bytes({"Empty": {}, "Template": {1: headers}})
    )
    main(
        [
            "load-headings",
            *path_args,
            "--sheet",
            "writer_sheet",
            "book.xlsx",
            "Template",
        ]
    )
    main(["load-messages", *path_args])
    main(["load-messages", *path_args])
    missing = [
        "--sheet",
        "writer_sheet",
        "book.xlsx",
        "Gone",
        "--sheet",
        "other",
        "gone.xlsx",
        "A",
    ]
    main(["load-headings", *path_args, *missing, "--save", f"{tmp_path}/contents"])
    assert caplog.text.count("was not loaded") == 2
    actual = values(spark.read.parquet(f"{tmp_path}/contents"), "column_no", "shown")
    assert actual == list(enumerate(["Hej {region} ·\n", *headers[:2], "Focus 202406"]))
    main(["calendar", "--data-week", "2024-06-14", "--output-dir", data_dir])

    tables = Tables(spark, data_dir)
    assert values(tables.report_templates) == [
        ("region", "Hej {region} ·\n", None),
        ("writer_sheet", None, headers),
    ]
    assert values(tables.roster_files, "file_name") == [("Region message.html",)]
    for name, rows in calendar_tables().items():
        assert values(getattr(tables, name)) == values(make_df(spark, name, rows))


def test_stream_and_batch_merge_produce_same_totals(spark, tmp_path):
    facts = [make_fact("a", "2024-06-10", 2)]
    data_dir = write_tables(tmp_path / "data", rx_facts=facts, **calendar_tables())
    (tmp_path / "rx_facts").mkdir()
    shutil.copy(f"{data_dir}/rx_facts.parquet", tmp_path / "rx_facts")
    commands = {
        "stream": ["new_writers", "--data-dir", data_dir, "--inbox", str(tmp_path)],
        "merge-totals": ["--batch", "june", "--input", f"{tmp_path}/rx_facts"],
    }
    for name, args in commands.items():
        path_args = [
            "--output-dir",
            f"{tmp_path}/{name}",
            "--save",
            f"{tmp_path}/{name}-result",
        ]
        main([name, *args, *path_args])
        result_df = spark.read.parquet(path_args[-1])
        assert values(result_df, "rel_id", "week_ending", "trx") == [
            ("a", date(2024, 6, 14), 2)
        ]


def test_report_uses_ingested_facts_merged_master_and_streamed_opt_outs(
    spark, tmp_path
):
    update = {"change_type": "upsert", "effective_date": "2024-06-01", "zip": "1"}
    data_dir = write_tables(
        tmp_path / "data",
        zip_alignment=[{"zip": "1", "region": "R"}],
        prescribers=[{"rel_id": "shy", "zip": "1"}],
        prescriber_updates=[update | {"update_id": 1, "rel_id": "new"}],
        **calendar_tables(),
    )
    opt_out = update | {"update_id": 2, "rel_id": "shy", "pdrp_indicator": "Y"}
    make_df(spark, "prescriber_updates", [opt_out]).write.parquet(
        f"{tmp_path}/prescriber_updates"
    )
    lines = [f"{rel_id},RA1,20240610,2,1,2024-06-19" for rel_id in ("new", "shy")]
    (tmp_path / "csv").mkdir()
    header = "rel_id,product,rx_date,trx,nrx,loaded_at"
    (tmp_path / "csv" / "week.csv").write_text("\n".join([header, *lines]))

    feed_path = f"{data_dir}/prescriber_updates.parquet"
    commands_by_store = {
        "facts": ["ingest", "--inbox", f"{tmp_path}/csv"],
        "master": [
            "merge-master",
            "--data-dir",
            data_dir,
            "--batch",
            "june",
            "--input",
            feed_path,
        ],
        "opt-outs": [
            "stream",
            "privacy_flags",
            "--data-dir",
            data_dir,
            "--inbox",
            str(tmp_path),
        ],
    }
    report_args = [
        "run",
        "region_report",
        "--data-dir",
        data_dir,
        "--save",
        f"{tmp_path}/report",
    ]
    for name, command in commands_by_store.items():
        main([*command, "--output-dir", f"{tmp_path}/{name}"])
        report_args += [f"--{name}", f"{tmp_path}/{name}"]
    with pytest.raises(SystemExit):
        main([*report_args, "--opt-outs", f"{tmp_path}/mistyped"])
    main(report_args)
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert values(report_df, "rel_id", "row_no", "focus_trx") == [
        ("new", 2, 2),
        ("shy", 3, None),
    ]


def test_saved_model_scores_next_quarter(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        prescribers=[{"rel_id": "writer"}, {"rel_id": "other"}],
        rx_facts=[make_fact("writer", "2024-06-10", 1)],
        **calendar_tables(),
    )
    LinearModel(weights={"log_focus_quarter": -1.0}).save(
        spark, f"{tmp_path}/lapse_model"
    )
    args = [
        "--data-dir",
        data_dir,
        "--model-dir",
        str(tmp_path),
        "--save",
        f"{tmp_path}/scores",
    ]
    main(["score", "lapse", *args])
    assert values(spark.read.parquet(args[-1])) == [("writer", pytest.approx(1 / 3))]


def test_close_snapshot_and_retention_commands(spark, tmp_path):
    facts = [
        make_fact("a", "2024-06-03", 1, loaded_at="2024-06-12"),
        make_fact("a", "2024-06-10", 2),
    ]
    dimensions = {"prescribers": [{"rel_id": "a"}], **calendar_tables()}
    old_dir = write_tables(tmp_path / "early", rx_facts=facts[:1], **dimensions)
    new_dir = write_tables(tmp_path / "data", rx_facts=facts, **dimensions)
    result_paths = (f"{tmp_path}/result{i}" for i in count())

    def run_cli(*args: str):
        main([*args, "--save", path := next(result_paths)])
        return spark.read.parquet(path)

    close_args = [
        "close-week",
        "--data-dir",
        old_dir,
        "--output-dir",
        f"{tmp_path}/closed",
    ]
    run_cli(*close_args, "--data-week", "2024-06-07")
    assert values(
        run_cli(*close_args, "--input", f"{new_dir}/rx_facts.parquet"), "focus_trx"
    ) == [(3,)]

    run_cli(
        "snapshot", "rx_facts", "--data-dir", old_dir, "--output-dir", f"{tmp_path}/old"
    )
    assert run_cli("verify", "rx_facts", "--input", f"{tmp_path}/old").isEmpty()
    diff_args = [
        "--old",
        f"{tmp_path}/old",
        "--new",
        new_dir,
        "--output-dir",
        f"{tmp_path}/changes",
    ]
    assert values(run_cli("diff", "rx_facts", *diff_args)) == [
        ("rx_facts", "a", 0, 1, None)
    ]

    store = ["--output-dir", f"{tmp_path}/store"]
    batch = ["--input", f"{old_dir}/rx_facts.parquet"]
    for name in ("first", "second"):
        run_cli("store-facts", "--data-dir", new_dir, "--batch", name, *batch, *store)
    ((unused_dir,),) = values(
        run_cli("unused-folders", *store).where("folder LIKE '%part=%'")
    )
    assert (
        unused_dir.endswith("part=active-202406")
        and spark.read.parquet(unused_dir).count() == 1
    )
