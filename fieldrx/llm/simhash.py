"""Group near-duplicate documents by SimHash.

Fingerprints are deduplicated before the search, so identical documents share one leaf in the
tries. A salted join maps each row back to its group. Document text is shuffled only when dropping
duplicates.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldrx.llm.batches import annotate
from fieldrx.llm.corpus import row_key, row_struct
from fieldrx.llm.hamming_trie import BITS, unpack_bits, find_hamming_edges
from fieldrx.llm.hashing import iter_word_blocks
from fieldrx.operators.graphs import connected_components
from fieldrx.operators.ranking import first_per_key
from fieldrx.storage import write_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SALTS = 1_024


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    minimum id in the connected component, and is null only if all its ids are null. Texts without
    words have fingerprint 0, and long texts are hashed in full. Duplicate rows each produce an
    output row, empty input returns an empty result, and other columns are ignored.
    """
    rows, fingerprints = _assign_components(docs, shingle_size, max_distance)
    fingerprints = fingerprints.withColumn("salt", _salt("fingerprint"))
    component_ids = fingerprints.groupBy("root").agg(
        F.min("least.key.doc_id").alias("component_id"),
        F.collect_set("salt").alias("salts"),
    )
    components = _join_salted(fingerprints, component_ids, "root")
    groups = _join_salted(rows, components, "fingerprint")
    return groups.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the minimum id."""
    rows, fingerprints = _assign_components(docs, shingle_size, max_distance)
    canonical = fingerprints.groupBy("root").agg(F.min("least")["key"].alias("key"))
    # Cast to the stored key's exact type so the window and the join share one shuffle of the texts.
    keyed = docs.select(
        row_key().cast(rows.schema["key"].dataType).alias("key"), row_struct(docs)
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        first_per_key(keyed, ["key"], [tiebreaker])
        .join(canonical.select("key"), "key")
        .select("row.*")
    )


def simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text under ``shingle_size`` words is a single shingle.
    """
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for block in iter_word_blocks(text):
        words = words[max(len(words) - shingle_size + 1, 0) :] + block.lower().split()
        shingles = map(
            b" ".join, zip(*(islice(words, i, None) for i in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    if words and not n_shingles:
        return simhash(b" ".join(words), len(words))
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, ``salt`` and ``fingerprint``, and each fingerprint's ``root``.

    Each fingerprint also carries its rows' ``salts`` and minimum key (``least``, null ids last).
    """

    def hash_texts(texts: list[bytes]) -> list[tuple]:
        return [(simhash(text, shingle_size),) for text in texts]

    rows = annotate(docs, hash_texts, "fingerprint long", [row_key().alias("key")])
    rows, _ = write_with_metrics(
        rows.withColumn("salt", _salt("key")), rows=F.count("*")
    )
    min_key = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    ).alias("least")
    distinct = rows.groupBy("fingerprint").agg(
        min_key, F.collect_set("salt").alias("salts")
    )
    distinct, _ = write_with_metrics(distinct, rows=F.count("*"))
    roots = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    fingerprints = distinct.join(roots, "fingerprint", "left")
    fingerprints = fingerprints.withColumn("root", F.coalesce("root", "fingerprint"))
    return rows, write_with_metrics(fingerprints, rows=F.count("*"))[0]


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("short")


def _join_salted(members: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Join members to groups, replicating each group only for the ``salts`` its members use."""
    salted_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return members.join(salted_groups, [join_key, "salt"])
