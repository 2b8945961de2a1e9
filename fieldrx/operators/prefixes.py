"""Predict a code's label by longest-prefix match against labelled codes.

Each labelled code casts one vote for each of its prefixes, and the votes are aggregated by prefix.
A code then joins to at most one row per prefix length, never to the labelled codes themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.operators.ranking import first_per_key, top_per_group


def count_prefix_votes(labelled_codes: DataFrame) -> DataFrame:
    """Return the total ``votes`` and the ``leaders`` for each ``prefix`` of a labelled ``code``.

    ``leaders`` holds the two labels with the most votes, with ties broken by ascending ``label``.
    """
    counts = (
        _explode_prefixes(labelled_codes)
        .groupBy("prefix", "label")
        .agg(F.count("*").alias("won"))
    )
    top_labels = top_per_group(counts, ["prefix"], [F.desc("won"), "label"], 2, "place")
    leaders = F.sort_array(F.collect_list(F.struct("place", "label", "won"))).alias(
        "leaders"
    )
    totals = counts.groupBy("prefix").agg(F.sum("won").alias("votes"))
    return totals.join(top_labels.groupBy("prefix").agg(leaders), "prefix")


def join_longest_prefix(codes: DataFrame, votes: DataFrame) -> DataFrame:
    """Join distinct ``codes`` to ``votes`` on the longest matching prefix.

    Adds ``prefix_length``. Codes with no matching prefix are dropped.
    """
    matches = _explode_prefixes(codes).join(votes, "prefix")
    longest = first_per_key(matches, codes.columns, [F.length("prefix").desc()])
    return longest.withColumn("prefix_length", F.length("prefix"))


def predict_labels(codes: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each distinct ``code``'s ``prefix_length``, predicted ``label`` and vote share."""
    top_label = F.col("leaders")[0]
    return join_longest_prefix(codes, votes).select(
        "code",
        "prefix_length",
        top_label["label"].alias("label"),
        (top_label["won"] / F.col("votes")).alias("support"),
    )


def compute_leave_one_out_accuracy(
    labelled_codes: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return the leave-one-out prediction count and accuracy for each ``prefix_length``.

    Holding out a distinct code removes one vote from each of its prefixes. This eliminates the
    prefixes no other code shares, and only the runner-up can overtake the top label, so the votes
    do not need to be recomputed.
    """
    first = F.get("leaders", 0)
    second = F.get("leaders", 1)

    def sort_key(leader: Column, removed_votes: int) -> Column:
        return F.struct(
            (removed_votes - leader["won"]).alias("behind"),
            leader["label"].alias("label"),
        )

    remains_first = second.isNull() | (sort_key(first, 1) < sort_key(second, 0))
    is_correct = (first["label"] == F.col("label")) & remains_first
    by_length = join_longest_prefix(labelled_codes, votes.where("votes > 1")).groupBy(
        "prefix_length"
    )
    return by_length.agg(
        F.count("*").alias("held_out"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def _explode_prefixes(df: DataFrame) -> DataFrame:
    prefixes = F.expr("transform(sequence(1, length(code)), size -> left(code, size))")
    return df.where("code <> ''").withColumn("prefix", F.explode(prefixes))
