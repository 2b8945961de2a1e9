"""Tests for atomic snapshot replacement."""

import random
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from fieldrx import storage
from fieldrx.sources.tables import Tables
from tests.support import values, write_tables


@pytest.mark.parametrize(
    "failure", [OSError, KeyboardInterrupt], ids=["fails", "is killed"]
)
@pytest.mark.parametrize("step", range(6))
def test_interrupted_commit_preserves_previous_snapshot(
    spark, tmp_path, monkeypatch, failure, step
):
    def stage_snapshot(version: str) -> dict[str, str]:
        rows = [{"rel_id": version}]
        folder = write_tables(
            tmp_path / version, prescribers=rows, call_plan=rows, rx_facts=rows
        )
        return {f"{name}.parquet": f"{folder}/{name}.parquet" for name in table_names}

    def read_live_versions() -> set:
        return {
            getattr(Tables(spark, live_dir), name).first().rel_id
            for name in table_names[:2]
        }

    def failing_rename(*paths) -> None:
        if next(steps) == step:
            raise failure
        original_rename(*paths)

    live_dir, table_names, steps = (
        str(tmp_path / "live"),
        ["prescribers", "call_plan"],
        iter(range(99)),
    )
    storage.commit_staged_folders(spark, live_dir, stage_snapshot("old"))
    original_rename, table_names = storage._rename, [*table_names, "rx_facts"]
    with monkeypatch.context() as patch, pytest.raises(failure):
        patch.setattr(storage, "_rename", failing_rename)
        storage.commit_staged_folders(spark, live_dir, stage_snapshot("broken"))
    assert read_live_versions() == {"old"}
    storage.commit_staged_folders(spark, live_dir, stage_snapshot("new"))
    assert (
        read_live_versions() == {"new"}
        and len(storage.list_names(spark, live_dir)) == 3
    )
