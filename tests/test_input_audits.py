"""Tests that the input audit's referential integrity checks scale to any number of IDs."""

from fieldrx.operators import joins
from fieldrx.plans.audits.inputs import _flag_failures
from fieldrx.sources.tables import Tables
from tests.support import collect_by_key, make_call, make_fact, final_plan, write_tables


def test_checks_referential_integrity_without_broadcasting_ids(
    spark, tmp_path, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = joins.checkpoint_measured
    monkeypatch.setattr(
        joins,
        "checkpoint_measured",
        lambda df, **kwargs: checkpointed_dfs.append(df)
        or original_checkpoint(df, **kwargs),
    )
    data_dir = write_tables(
        tmp_path,
        prescribers=[{"rel_id": "a"}, {"rel_id": "idle"}],
        call_plan=[{"rel_id": "a"}, {"rel_id": "x"}],
        rx_facts=[make_fact(rel_id, "2024-06-14", 1) for rel_id in ("a", "x", None)],
        call_log=[
            make_call("1"),
            make_call("2", parent_call_id="1"),
            make_call("3", parent_call_id="0"),
        ],
    )
    flagged_dfs = _flag_failures(Tables(spark, data_dir))
    facts_df, call_plan_df, calls_df = (
        flagged_dfs[name] for name in ("rx_facts", "call_plan", "call_log")
    )
    assert checkpointed_dfs and not any(
        "Broadcast" in final_plan(df) for df in checkpointed_dfs
    )
    assert "BroadcastHashJoin [rel_id" not in final_plan(call_plan_df)
    assert collect_by_key(facts_df, "rel_id", "rx_prescriber") == {
        "a": False,
        "x": True,
        None: True,
    }
    assert collect_by_key(call_plan_df, "rel_id", "plan_prescriber") == {
        "a": False,
        "x": True,
    }
    assert collect_by_key(calls_df, "call_id", "call_parent") == {
        "1": False,
        "2": False,
        "3": True,
    }
