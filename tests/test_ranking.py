"""Tests that range-partitioned ranking matches in-memory sorting and splits skewed groups."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldrx.operators import ranking
from fieldrx.operators.joins import KeyFilter, join_within_days, skew_safe_join
from fieldrx.operators.ranking import (
    number_rows,
    rank_descending,
    with_running_extremes,
    top_per_group,
    with_preceding_sum,
)
from fieldrx.storage import BROADCAST_THRESHOLD_KEY, SMALL_ROW_THRESHOLD_KEY
from tests.support import collect_by_key, final_plan, spark_conf, values

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "cold", None]), st.booleans(), st.integers(-2, 3)
    ),
    min_size=12,
    max_size=40,
)
hypothesis_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def numbered(spark, rows):
    data = [(row_id, *row) for row_id, row in enumerate(rows)]
    return spark.createDataFrame(data, "id INT, area STRING, part BOOLEAN, value INT")


@hypothesis_settings
@given(rows=ROWS)
def test_row_numbers_and_running_totals(spark, as_if_large, rows):
    df = numbered(spark, rows)
    order_by = [F.desc("value"), "id"]
    preceding_by_id = {
        row_id: [
            v
            for i, (a, _, v) in enumerate(rows)
            if a == area and (-v, i) < (-value, row_id)
        ]
        for row_id, (area, _, value) in enumerate(rows)
    }
    row_numbers = collect_by_key(
        number_rows(df, ["area"], order_by, "n", start=2), "id", "n"
    )
    assert row_numbers == {
        row_id: len(preceding) + 2 for row_id, preceding in preceding_by_id.items()
    }
    totals = collect_by_key(
        with_preceding_sum(df, ["area"], order_by, "value", "t"), "id", "t"
    )
    assert totals == {
        row_id: sum(preceding) for row_id, preceding in preceding_by_id.items()
    }


@hypothesis_settings
@given(rows=ROWS)
def test_nested_ranks_match_across_ranking_strategies(spark, rows):
    rows = rows * 4
    expected = [
        (
            row_id,
            *(
                1 + sum(other[:n] == row[:n] and other[2] > row[2] for other in rows)
                for n in (1, 2)
            ),
        )
        for row_id, row in enumerate(rows)
    ]
    for threshold in (0, len(set(rows)), len(rows)):
        with spark_conf(spark, {SMALL_ROW_THRESHOLD_KEY: str(threshold)}):
            rank_partitions = {"wide": ["area"], "narrow": ["area", "part"]}
            ranked_df = rank_descending(numbered(spark, rows), "value", rank_partitions)
            assert values(ranked_df, "id", *rank_partitions) == expected


def test_row_numbering_splits_large_group_across_partitions(spark, as_if_large):
    df = spark.range(40_000).withColumn("area", F.lit("everything"))
    result_df = number_rows(df, ["area"], [F.desc("id")], "n")
    assert result_df.where("n <> 40000 - id").isEmpty()
    max_partition_size = (
        result_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_size[0] < 20_000


def test_sort_limits_range_partitions_by_row_count(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = ranking.checkpoint
    monkeypatch.setattr(
        ranking,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    input_df = spark.range(2_000).withColumn("area", F.lit("everything"))
    with spark_conf(
        spark, {SMALL_ROW_THRESHOLD_KEY: "500", "spark.sql.shuffle.partitions": "500"}
    ):
        result_df = with_running_extremes(
            input_df, ["area"], "id", {"last": (F.max, F.col("id"))}, {}
        )
        (num_partitions,) = re.findall(
            r"rangepartitioning\(.*, (\d+)\)", final_plan(checkpointed_dfs[0])
        )
    assert 4 <= int(num_partitions) <= max(5, spark.sparkContext.defaultParallelism)
    assert collect_by_key(result_df, "id", "last") == {
        n: n - 1 if n else None for n in range(2_000)
    }


def test_skew_safe_join_splits_skewed_key_with_aggregated_lookup(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with spark_conf(spark, skew_join_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(joined_df)


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, as_if_large):
    df = spark.range(10)
    with spark_conf(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        for length, expect_broadcast in [(10, True), (100, False)]:
            lookup_df = df.selectExpr(
                "id", f"struct(repeat('x', {length}) AS text) AS note"
            )
            assert (
                "Broadcast" in final_plan(skew_safe_join(df, lookup_df, ["id"]))
            ) is expect_broadcast


def test_key_filter_pushes_down_key_range(spark, tmp_path, either_size):
    spark.range(100).write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table")
    key_filter = KeyFilter(spark.range(40, 50, 9), ["id"])
    empty_filter = KeyFilter(df.where("id < 0"), ["id"])
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in final_plan(
        key_filter.matching(df)
    )
    assert (
        values(key_filter.matching(df)) == [(40,), (49,)]
        and key_filter.excluding(df).count() == 98
    )
    assert (
        empty_filter.matching(df).isEmpty()
        and empty_filter.excluding(df).count() == 100
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS area", "id div 4 AS value")
    top_df = top_per_group(df, ["area"], [F.desc("value")], 3, "place", ties=True)
    assert values(top_df.where("area = 0"), "place") == [(1,), (1,), (3,), (3,)]
    assert "Partial" in final_plan(top_df)


def test_range_join_returns_each_pair_once(spark):
    days_df = spark.range(-40, 40).selectExpr(
        "'a' AS key", "date_from_unix_date(id) AS day"
    )
    pairs_df = join_within_days(
        days_df, days_df.toDF("key", "other"), "key", "day", "other", (-3, 14)
    )
    counts = collect_by_key(
        pairs_df.groupBy("days_after").count(), "days_after", "count"
    )
    assert counts == {offset: 80 - abs(offset) for offset in range(-3, 15)}


def test_running_extremes_cover_all_preceding_and_following_rows(spark, either_size):
    rows = [
        (group, value, value * 7 % 11 or None)
        for group in ("a", None)
        for value in range(40)
    ]
    result_df = with_running_extremes(
        spark.createDataFrame(rows, "team STRING, value INT, x INT"),
        ["team"],
        "value",
        lesser={"most": (F.max, F.col("x"))},
        greater={"least": (F.min, F.col("x") + F.col("value"))},
    )
    for _, value, _, preceding_max, following_min in result_df.collect():
        assert preceding_max == max(
            (x for _, v, x in rows if x and v < value), default=None
        )
        assert following_min == min(
            (x + v for _, v, x in rows if x and v > value), default=None
        )
    assert result_df.count() == len(rows)
