"""Tests for sketch error bounds and territory rebalancing invariants."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from fieldrx.definitions import expand_includes
from fieldrx.plans.market import sketches
from fieldrx.plans.market.workload import territory_rebalance
from tests.support import make_fact, sql_rows, values, write_tables


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_approx_writer_counts_are_within_error_bounds(spark, data_dir):
    exact_sql = expand_includes("""
        SELECT product, coalesce(area, 'ALL'), coalesce(label, 'ALL'),
               count(*), count(DISTINCT rel_id)
        FROM (SELECT *, coalesce(district, '*Unassigned') AS area,
                     strftime(rx_date, '%Y%m') AS label
              FROM ${market_facts} LEFT JOIN ${placed_prescribers} USING (rel_id))
        WHERE trx > 0 AND rel_id IS NOT NULL AND rx_date IS NOT NULL
        GROUP BY product, CUBE (area, label)""")
    expected = sql_rows(exact_sql, data_dir)
    actual = values(sketches.approx_writer_counts(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.03, abs=1
    )


def test_approx_volume_percentiles_are_within_error_bounds(spark, data_dir):
    exact_sql = expand_includes("""
        SELECT coalesce(field, 'ALL'), product, list(trx::DOUBLE ORDER BY trx)
        FROM (SELECT rel_id, coalesce(specialty, 'unknown') AS field, product, sum(trx) AS trx
              FROM ${market_facts} JOIN prescribers USING (rel_id)
              WHERE rx_date BETWEEN '2023-06-17' AND '2024-06-14' GROUP BY ALL)
        WHERE trx > 0 GROUP BY product, ROLLUP (field)""")
    expected = sql_rows(exact_sql, data_dir)
    actual = values(sketches.approx_volume_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [(*key, len(sums)) for *key, sums in expected]
    for row, (*_, sums) in zip(actual, expected):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(sums, estimate) + 1, bisect_right(sums, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(sums)) for rank in ranks)
                <= 0.001 * len(sums) + 1
            )


def test_approx_heavy_prescribers_are_within_error_bounds(spark, data_dir):
    exact_sql = expand_includes("""
        SELECT product, rel_id, count(*), sum(count(*)) OVER (PARTITION BY product)::BIGINT
        FROM ${market_facts} WHERE rel_id IS NOT NULL GROUP BY product, rel_id""")
    actual = {
        row[:2]: row[2:]
        for row in values(sketches.approx_heavy_prescribers(spark, data_dir))
    }
    for product, rel_id, row_count, product_rows in sql_rows(exact_sql, data_dir):
        if estimate := actual.pop((product, rel_id), None):
            assert row_count >= 0.001 * product_rows
            assert estimate == (
                product_rows,
                pytest.approx(row_count, abs=0.0005 * product_rows),
            )
        else:
            assert row_count < 0.002 * product_rows
    assert not actual


def count_moves_in_valid_proposal(spark, data_dir) -> int:
    workload_sql = expand_includes("""
        SELECT zip, dist_number, terr_number, coalesce(sum(trx), 0)::DOUBLE
        FROM zip_alignment LEFT JOIN (prescribers JOIN ${market_facts} f
            ON f.rel_id = prescribers.rel_id AND trx > 0
            AND rx_date BETWEEN '2023-06-17' AND '2024-06-14') USING (zip)
        WHERE dist_number <> '0' AND terr_number <> '0' GROUP BY ALL""")
    proposal = values(territory_rebalance(spark, data_dir))
    assert [row[:4] for row in proposal] == sql_rows(workload_sql, data_dir)

    zips_by_district = defaultdict(list)
    for _, district, old, workload, new in proposal:
        zips_by_district[district].append((old, Fraction(str(workload)), new))
    for zips in zips_by_district.values():
        before, after = Counter(), Counter()
        for old, workload, new in zips:
            before[old] += workload
            after[new] += workload
        mean = before.total() / len(before)
        limit = mean + max(workload for _, workload, _ in zips)
        assert set(after) <= set(before) and max(after.values()) <= limit
        for old, workload, new in zips:
            assert old == new or (
                workload > 0 and before[old] > limit and after[old] >= mean
            )
    return sum(row[2] != row[4] for row in proposal)


def test_rebalancing_moves_zips_only_from_overloaded_territories(spark, data_dir):
    count_moves_in_valid_proposal(spark, data_dir)


def test_rebalancing_distributes_load_across_multiple_territories(spark, tmp_path):
    territories = ["busy"] * 40 + ["a", "b", "c"]
    input_dir = write_tables(
        tmp_path,
        zip_alignment=[
            {"zip": str(n), "dist_number": "1", "terr_number": t}
            for n, t in enumerate(territories)
        ],
        prescribers=[{"rel_id": str(n), "zip": str(n)} for n in range(40)],
        rx_facts=[make_fact(str(n), "2024-01-01", "0.1") for n in range(40)],
    )
    assert count_moves_in_valid_proposal(spark, input_dir) == 29
