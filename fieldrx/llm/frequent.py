"""Select the most frequent keys in a table of counts for broadcasting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE_BREAK_BUCKETS = 16


def is_most_frequent(counts: DataFrame, key: str, cost: Column, budget: int) -> Column:
    """Return a predicate for the highest-``count`` rows whose total ``cost`` fits in ``budget``.

    ``counts`` should be materialized. The cutoff comes from a histogram, because ``limit(k)`` would
    collect k rows from every partition. Counts summing to n have under sqrt(2n) distinct values.
    """
    priority = F.col("count") * TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64(key), F.lit(TIE_BREAK_BUCKETS)
    )
    histogram = (
        counts.groupBy(priority.alias("level")).agg(F.sum(cost).alias("cost")).toArrow()
    )
    sorted_bins = histogram.sort_by([("level", "descending")])
    over_budget = sorted_bins["level"].to_numpy()[
        sorted_bins["cost"].to_numpy().cumsum() > budget
    ]
    return priority > int(over_budget.max(initial=0))
