"""Tests for the weekly run from raw feeds: rejected records per stage and failure handling."""

import pytest

from fieldrx.plans.publishing import feeds
from tests.awkward_data import calendar_tables
from tests.support import collect_by_key, make_call, make_fact, values, write_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    update = {"change_type": "upsert", "effective_date": "2024-06-01", "zip": "1"}
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        zip_alignment=[{"zip": "1", "region": "R"}],
        prescribers=[{"rel_id": "old", "zip": "1"}, {"rel_id": "gone", "zip": "1"}],
        prescriber_updates=[
            update | {"update_id": 1, "rel_id": "new"},
            update | {"update_id": 2, "rel_id": "gone", "change_type": "delete"},
            update | {"update_id": 3, "rel_id": "old", "change_type": "erase"},
        ],
        rx_facts=[
            *(
                make_fact(i, "2024-06-10", trx)
                for i, trx in [("old", 2), ("new", 3), ("gone", 4)]
            ),
            make_fact("old", "2024-06-10", 5, nrx=6),
            make_fact("", "2024-06-10", 1),
        ],
        call_log=[
            make_call(name, "old", "2024-06-03 10:00:00", rep_id="r")
            for name in ("c1", "c2")
        ],
        **calendar_tables(),
    )


def test_each_stage_writes_rejected_records_with_reasons(spark, data, tmp_path):
    report_df = feeds.feeds_to_reports_run(spark, data, output_dir=str(tmp_path))
    actual = values(report_df, "row_no", "rel_id", "focus_trx", "calls")
    assert actual == [(2, "new", 3, None), (3, "old", 2, 1)]

    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/feeds/2024-06-14/{name}")

    rejected = collect_by_key(
        read_output("rx_facts/status=quarantined"), "rel_id", "outcome"
    )
    assert rejected == {"": "no_prescriber", "old": "nrx_above_trx"}
    assert values(read_output("invalid_updates"), "update_id", "problem") == [
        (3, "unknown_change_type")
    ]
    assert values(read_output("duplicate_calls"), "call_id", "problem") == [
        ("c2", "duplicate of c1")
    ]
    assert values(read_output("stage_counts")) == [
        ("call_log", 2, 1, 1),
        ("prescriber_updates", 3, 2, 1),
        ("rx_facts", 5, 3, 2),
    ]


def test_stage_failure_prevents_publishing(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "duplicate_calls", None)
    with pytest.raises(TypeError):
        feeds.feeds_to_reports_run(spark, data, output_dir=str(tmp_path))
    assert not (tmp_path / "writers").exists()
