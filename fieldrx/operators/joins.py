"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.operators import bloom
from fieldrx.storage import (
    get_broadcast_threshold,
    broadcast_if_small,
    checkpoint_measured,
    force_sort_merge_join,
    size_in_bytes,
)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a derived ``lookup`` with few rows per key.

    Adaptive query execution cannot split a skewed join directly on top of an aggregation, so the
    lookup is checkpointed first. This also measures its size: a small lookup is broadcast, which
    avoids shuffling ``rows``.
    """
    lookup, metrics = checkpoint_measured(lookup, size=size_in_bytes(lookup.schema))
    return rows.join(broadcast_if_small(lookup, metrics["size"]), list(keys), how)


def flag_unknown(
    rows: DataFrame, column: str, reference: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``, which is true where ``column`` has a value missing from ``reference``.

    ``reference`` has a single column and may be of any size, as it is unioned and aggregated with
    the values rather than joined. That step shuffles neither nulls nor the rows of a hot value,
    and if few values are unknown, ``rows`` is not shuffled at all.
    """
    values = rows.select(column).dropna().withColumn(flag, F.lit(True))
    combined = values.union(reference.toDF(column).withColumn(flag, F.lit(False)))
    unknown = (
        combined.groupBy(column).agg(F.bool_and(flag).alias(flag)).where(F.col(flag))
    )
    return skew_safe_join(rows, unknown, [column]).fillna({flag: False})


class KeyFilter:
    """Filters large tables by the keys of a smaller DataFrame, such as one batch of changes.

    The DataFrame is materialized once, on first use. This also collects the range of its first
    key, for file skipping, and the size of its keys, which are broadcast if small enough.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._source, self.keys = rows, list(keys)

    @property
    def rows(self) -> DataFrame:
        return self._stored[0]

    @property
    def count(self) -> int:
        return self._stored[1]["count"]

    @property
    def bounds(self) -> tuple[Column, Column]:
        """The minimum and maximum of the first key; both null if there are no rows."""
        return F.lit(self._stored[1]["low"]), F.lit(self._stored[1]["high"])

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys."""
        return self.sharing(
            df.where(F.col(self.keys[0]).between(*self.bounds)), *self.keys
        )

    def thinning(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by the keys without a shuffle. The result may contain false positives.

        If the keys are too large to broadcast, a Bloom filter is used. If that would also be too
        large, only the range filter on the first key is applied.
        """
        return self._screen(
            df.where(F.col(self.keys[0]).between(*self.bounds)), "left_semi"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches, as in ``thinning``, and definite non-matches."""
        return self._screen(df, "left_semi"), self._screen(df, "left_anti")

    def sharing(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys, comparing only ``columns``."""
        return df.join(self._values(columns), list(columns), "left_semi")

    def excluding(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match none of the keys."""
        return df.join(self._values(self.keys), self.keys, "left_anti")

    def _screen(self, df: DataFrame, how: str) -> DataFrame:
        threshold = get_broadcast_threshold(df.sparkSession)
        if self._stored[1]["size"] <= threshold:
            return df.join(self._values(self.keys), self.keys, how)
        if filter_size := bloom.compute_filter_size(self.count, threshold):
            return bloom.bloom_filter_join(
                df, self.rows.select(*self.keys), filter_size, how
            )
        return df if how == "left_semi" else df.limit(0)

    def _values(self, columns: Sequence[str]) -> DataFrame:
        return broadcast_if_small(self.rows.select(*columns), self._stored[1]["size"])

    @cached_property
    def _stored(self) -> tuple[DataFrame, dict[str, Any]]:
        first_key = self.keys[0]
        size = size_in_bytes(self._source.schema[key] for key in self.keys)
        key_range = {"low": F.min(first_key), "high": F.max(first_key)}
        return checkpoint_measured(
            self._source, count=F.count("*"), size=size, **key_range
        )


def join_within_days(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_date: str,
    event_date: str,
    offsets: tuple[int, int],
) -> DataFrame:
    """Range join each anchor to the events with the same key ``offsets`` (min, max) days later.

    Dates are grouped into buckets as wide as the range, and the bucket is part of the join key. An
    anchor is compared only with events in the one or two buckets that its range overlaps, never
    with its key's full history. The date difference is returned as ``days_after``.
    """
    min_offset, max_offset = offsets

    def to_bucket(date_column: str, offset: int = 0) -> Column:
        return F.floor(
            (F.unix_date(date_column) + offset) / (max_offset - min_offset + 1)
        )

    buckets = F.sequence(
        to_bucket(anchor_date, min_offset), to_bucket(anchor_date, max_offset)
    )
    return (
        anchors.withColumn("_span", F.explode(buckets))
        .join(
            force_sort_merge_join(events.withColumn("_span", to_bucket(event_date))),
            [key, "_span"],
        )
        .withColumn("days_after", F.datediff(event_date, anchor_date))
        .where(F.col("days_after").between(min_offset, max_offset))
        .drop("_span")
    )
