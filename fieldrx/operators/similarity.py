"""An exact edit-distance self-join that avoids comparing all pairs within a block.

Candidates are generated in two ways. Most texts need only about a dozen substring join keys each.
Texts with a hot key, such as a common first name in a populous ZIP code, fall back to deletion
variants. These produce about a hundred keys per text, but only near-duplicates can share them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.operators.joins import skew_safe_join
from fieldrx.storage import checkpoint

# Texts that share a substring key are compared directly if there are at most this many.
TEXTS_PER_PIECE = 64


def find_similar_pairs(
    texts: DataFrame, block_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Find pairs of texts in the same block with an edit distance of at most ``max_edits``.

    ``texts`` must have one row per block and text. Each pair is returned once, with the two rows
    in structs ``a`` and ``b`` and their ``distance``.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = texts.repartition(num_partitions, block_col, text_col)
    indexed = checkpoint(
        repartitioned.selectExpr(
            "monotonically_increasing_id() AS id", "struct(*) AS row"
        )
    )
    projected = indexed.selectExpr(
        "id", f"row.{block_col} AS block", f"row.{text_col} AS text"
    )

    segments = _pieces(projected, max_edits)
    hot_keys = segments.groupBy("piece").count().where(F.col("count") > TEXTS_PER_PIECE)
    segments = skew_safe_join(segments, hot_keys, ["piece"])
    # These rows are small but expensive to process, so Spark must not coalesce their partitions.
    unskewed = segments.where("count IS NULL").repartition(num_partitions, "piece")
    skewed = (
        segments.where("count IS NOT NULL")
        .select(*projected.columns)
        .repartition(num_partitions, "id")
    )
    candidates = _find_substring_candidates(unskewed, max_edits).union(
        _find_deletion_candidates(skewed.distinct(), max_edits)
    )
    return (
        candidates.distinct()
        .join(indexed.toDF("id_a", "a"), "id_a")
        .join(indexed.toDF("id_b", "b"), "id_b")
        .select(
            "a", "b", F.levenshtein(f"a.{text_col}", f"b.{text_col}").alias("distance")
        )
        .where(f"a.{block_col} = b.{block_col} AND distance <= {max_edits}")
    )


def _pieces(texts: DataFrame, max_edits: int) -> DataFrame:
    """Explode each text into the ``piece`` keys for matching texts of equal or shorter length.

    If a text is split into ``max_edits + 1`` segments, at least one is unchanged by the edits. Its
    possible positions in the other text follow Pass-Join (Li, Deng, Wang and Feng, 2011).
    """
    num_segments = max_edits + 1
    alignments = (
        f"({length_diff}, {segment_idx}, {shift})"
        for length_diff in range(num_segments)
        for segment_idx in range(num_segments)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    )
    exploded = texts.selectExpr(
        "*", f"inline(array({', '.join(alignments)})) AS (longer, part, shift)"
    )
    length = "(length(text) - longer)"
    start = f"part * {length} div {num_segments}"
    end = f"(part + 1) * {length} div {num_segments}"
    substring = f"substr(text, {start} + shift + 1, {end} - {start})"
    return exploded.selectExpr(
        *texts.columns,
        f"xxhash64(block, {length}, part, {substring}) AS piece",
        "longer = 0 AND shift = 0 AS is_own",
    )


def _find_substring_candidates(segments: DataFrame, max_edits: int) -> DataFrame:
    index = segments.where("is_own").selectExpr(
        "piece", "id AS owner", "text AS owner_text"
    )
    pairs = segments.join(index.hint("merge"), "piece")
    dedup_filter = "length(text) > length(owner_text) OR id < owner"
    matches = pairs.where(
        f"({dedup_filter}) AND levenshtein(text, owner_text, {max_edits}) >= 0"
    )
    return matches.selectExpr("least(id, owner) AS id_a", "greatest(id, owner) AS id_b")


def _find_deletion_candidates(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of texts that match after deleting up to ``max_edits`` characters from each."""
    variants = texts.withColumn("at", F.lit(1))
    for _ in range(max_edits):
        variants = _expand_deletion_variants(variants)
    keys = variants.select("id", F.xxhash64("block", "text").alias("variant"))
    pairs = keys.toDF("id_a", "variant").join(
        keys.toDF("id_b", "variant").hint("merge"), "variant"
    )
    return pairs.where("id_a < id_b").select("id_a", "id_b")


def _expand_deletion_variants(variants: DataFrame) -> DataFrame:
    """Generate each single-character deletion from position ``at`` on, plus the unchanged text.

    Only the first character of a repeated run is deleted, as the others give the same variant.
    """
    positions = variants.selectExpr(
        "*", "explode(sequence(at, length(text) + 1)) AS next"
    )
    distinct = positions.where(
        "next = at OR substr(text, next, 1) <> substr(text, next - 1, 1)"
    )
    return distinct.selectExpr(
        "id", "block", "overlay(text, '', next, 1) AS text", "next AS at"
    )
