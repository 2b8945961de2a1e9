"""Tests for call chains, connected components, PageRank and fuzzy matching.

Results are compared with simple in-memory reference implementations.
"""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from fieldrx.operators.graphs import connected_components
from fieldrx.plans.calls import network
from fieldrx.plans.calls.network import call_chain_roots, peer_influence
from fieldrx.plans.identity.records import similar_prescriber_records
from tests.support import (
    collect_by_key,
    make_call,
    final_plan,
    run_sql,
    values,
    write_tables,
)


def test_call_chain_roots_handles_deep_chains_orphans_and_cycles(spark, tmp_path):
    parents = {f"d{n}": f"d{n - 1}" for n in range(257)}
    parents |= {
        "alone": None,
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
    }
    input_dir = write_tables(
        tmp_path, call_log=[make_call(i, parent_call_id=p) for i, p in parents.items()]
    )
    assert {row[0]: row[1:] for row in values(call_chain_roots(spark, input_dir))} == {
        **{f"d{n}": ("d0", n, 257, "orphaned") for n in range(257)},
        **dict.fromkeys(["self", "x", "y", "z", "tail"], (None, None, None, "loop")),
        "alone": ("alone", 0, 1, "complete"),
    }


def test_call_chain_roots_does_not_broadcast_call_ids(spark, tmp_path, monkeypatch):
    link_dfs, original_fn = [], network.follow_links
    monkeypatch.setattr(
        network, "follow_links", lambda df: link_dfs.append(df) or original_fn(df)
    )
    input_dir = write_tables(
        tmp_path, call_log=[make_call("a"), make_call("b", parent_call_id="a")]
    )
    chains_df = call_chain_roots(spark, input_dir)
    for step_df in (*link_dfs, chains_df):
        assert not re.search("BroadcastHashJoin.*Left(Semi|Anti)", final_plan(step_df))
    assert values(chains_df, "call_id", "root_call_id", "depth") == [
        ("a", "a", 0),
        ("b", "a", 1),
    ]


def test_connected_components_labels_path_and_star_with_min_id(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 200], 100
    )
    assert collect_by_key(roots_df, "id", "root") == expected


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_peer_influence_is_within_one_percent_of_exact_pagerank(spark, data_dir):
    edges_sql = """SELECT c.account_id AS a, p.account_id AS b
        FROM call_log c JOIN call_log p ON p.call_id = c.parent_call_id
        WHERE c.call_type = 'Group Detail' AND c.account_id <> p.account_id"""
    edges = [(row["a"], row["b"]) for row in run_sql(edges_sql, data_dir).to_pylist()]
    accounts = sorted({account for edge in edges for account in edge})
    n = len(accounts)
    index = {account: i for i, account in enumerate(accounts)}
    adjacency = np.zeros((n, n))
    for a, b in edges:
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = 1
    degrees = adjacency.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / degrees, np.full(n, 0.15 / n)
    )

    actual_accounts, peer_counts, influence = zip(
        *values(peer_influence(spark, data_dir))
    )
    assert list(actual_accounts) == accounts and list(peer_counts) == list(degrees)
    assert influence == pytest.approx(expected, rel=0.01)
    assert sum(influence) == pytest.approx(1)


@cache
def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def near_pairs(data_dir: str) -> list[tuple]:
    records_by_zip = defaultdict(list)
    for row in run_sql("FROM prescribers ORDER BY rel_id", data_dir).to_pylist():
        names = [
            (row[col] or "").strip(" ").lower() for col in ("first_name", "last_name")
        ]
        if row["zip"] and all(names):
            records_by_zip[row["zip"]].append((row["rel_id"], " ".join(names)))
    pairs = (
        (id_a, id_b, zip_code, edit_distance(name_a, name_b))
        for zip_code, records in records_by_zip.items()
        for (id_a, name_a), (id_b, name_b) in combinations(records, 2)
    )
    return sorted(pair for pair in pairs if pair[-1] <= 2)


def test_fuzzy_matching_finds_all_similar_pairs(spark, data_dir):
    assert values(similar_prescriber_records(spark, data_dir)) == near_pairs(data_dir)


@pytest.mark.parametrize(
    "crowd", [0, 20, 10**6], ids=["by variants", "by both", "by pieces"]
)
def test_fuzzy_matching_finds_all_similar_pairs_in_skewed_zip(
    spark, tmp_path, monkeypatch, crowd
):
    monkeypatch.setattr("fieldrx.operators.similarity.TEXTS_PER_PIECE", crowd)
    monkeypatch.setattr("fieldrx.plans.identity.records.RECORDS_PER_TILE", 2)
    rng = random.Random(0)

    def generate_name() -> str:
        return "".join(rng.choices("aAé\U0001f642", k=rng.randint(1, 4)))

    prescribers = [
        {
            "rel_id": str(n),
            "first_name": generate_name(),
            "last_name": generate_name(),
            "zip": "1",
        }
        for n in range(200)
    ]
    input_dir = write_tables(tmp_path, prescribers=prescribers)
    assert values(similar_prescriber_records(spark, input_dir)) == near_pairs(input_dir)
