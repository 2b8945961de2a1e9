"""Tests for longest-prefix territory proposals against a brute-force pairwise ZIP comparison."""

import random
from collections import Counter
from os.path import commonprefix
from statistics import mean

import pytest

from fieldrx.plans.identity.zips import (
    proposed_territory_gains,
    unaligned_zip_proposals,
)
from tests.support import collect_by_key, make_fact, values, write_tables


def write_test_tables(folder, territories: dict, zips: list, **extra_tables) -> str:
    return write_tables(
        folder,
        zip_alignment=[
            {"zip": code, "terr_number": territory}
            for code, territory in territories.items()
        ],
        prescribers=[{"rel_id": str(code), "zip": code} for code in zips],
        **extra_tables,
    )


def reference_vote(code: str, alignment: dict) -> tuple:
    prefix_lengths = {other: len(commonprefix([code, other])) for other in alignment}
    if not (max_length := max(prefix_lengths.values())):
        return 0, None, None
    votes = Counter(
        alignment[other] for other in alignment if prefix_lengths[other] == max_length
    )
    winner = min(votes, key=lambda territory: (-votes[territory], territory))
    return max_length, winner, votes[winner] / votes.total()


def test_proposals_and_accuracy_match_brute_force_reference(
    spark, tmp_path, either_size
):
    rng = random.Random(2)
    codes = [
        "".join(rng.choices("01234567", [9, 9, 5, 3, 1, 1, 1, 1], k=5))
        for _ in range(400)
    ]
    alignment = {
        code: rng.choice([code[:2], code[:2], "x", "Y"]) for code in codes[:250]
    }
    unaligned_zips = sorted({*codes, "99999"} - set(alignment))

    leave_one_out = [
        (
            reference_vote(
                code, {other: alignment[other] for other in alignment if other != code}
            ),
            territory,
        )
        for code, territory in alignment.items()
    ]
    expected = []
    for code in unaligned_zips:
        proposal = reference_vote(code, alignment)
        hits = [
            predicted[1] == territory
            for predicted, territory in leave_one_out
            if predicted[0] == proposal[0] > 0
        ]
        expected.append(pytest.approx((code, *proposal, mean(hits) if hits else None)))
    proposals = unaligned_zip_proposals(
        spark, write_test_tables(tmp_path, alignment, unaligned_zips)
    )
    assert values(proposals.drop("rel_id", "zip")) == expected


def test_zips_are_normalized_and_only_assigned_zips_vote(spark, tmp_path):
    territories = {"00501": "1", "00502": "0", "00503": None, "0050": "2", "00601": "3"}
    expected_zips = {
        **dict.fromkeys(["501", " 0501 -1234", "00501-"], "00501"),
        **dict.fromkeys(
            [None, "", "51", "005010", "00501\n", "\t00501", "-501", "５０１"]
        ),
        "502": "00502",
    }
    facts = [make_fact("501", "2024-06-10", 2), make_fact("51", "2024-06-10", 3, "RA2")]
    data_dir = write_test_tables(
        tmp_path, territories, [*expected_zips, "00502", "0050"], rx_facts=facts
    )
    proposals = unaligned_zip_proposals(spark, data_dir)
    assert collect_by_key(proposals, "zip", "clean_zip") == expected_zips
    assert set(values(proposals.drop("rel_id", "zip"))) == {
        (None, 0, None, None, None),
        ("00501", 5, "1", 1, None),
        ("00502", 4, "1", 1, None),
    }
    assert values(proposed_territory_gains(spark, data_dir)) == [
        (None, 8, 0, 0, 0, 3),
        ("1", 4, 3, 0, 2, 2),
    ]
