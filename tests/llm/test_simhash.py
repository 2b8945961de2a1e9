import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fieldrx.llm import hamming_trie, hashing, queries
from fieldrx.llm.corpus import read_table
from fieldrx.llm.hamming_trie import find_close_pairs, find_hamming_edges
from fieldrx.llm.simhash import drop_near_duplicates, simhash
from tests.llm.corpora import generate_text
from tests.support import values

MASK = 2**64 - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) & MASK).bit_count() <= max_distance}


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints(seed, count):
    """Generate distinct signed fingerprints, mostly by flipping a few bits of an earlier one."""
    rng, fingerprints = random.Random(seed), [0, MASK]
    while len(fingerprints) < count:
        base = rng.choice(fingerprints) if rng.random() < 0.95 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_finds_each_close_pair_once(monkeypatch, distance):
    monkeypatch.setattr(hamming_trie, "FRONTIER_PAIRS", 500)
    fingerprints = make_clustered_fingerprints(distance, 600)
    batches = find_close_pairs(np.array(fingerprints), np.array([0]), distance)
    actual = [
        sorted((fingerprints[a], fingerprints[b]))
        for batch in batches
        for a, b in zip(*batch)
    ]
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_near_pairs(fingerprints, distance)
    )


def test_splitting_oversized_subtrees_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(7, 500)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = values(find_hamming_edges(fingerprints_df, 2, max_leaves=12))
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 300])
def test_fingerprint_is_independent_of_block_size(monkeypatch, words):
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 2)
    text = generate_text(words, words).replace(" ", "     ")
    assert simhash(text.encode()) & MASK == reference_simhash(text)


def test_near_duplicate_clusters_match_brute_force_reference(spark, corpus_dir, rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    clusters = connected_components(distinct, brute_force_near_pairs(distinct, 2))
    min_doc_ids = {
        cluster: min(
            (i for i, value in fingerprints if value in cluster and i is not None),
            default=None,
        )
        for cluster in clusters.values()
    }
    assert max(map(len, min_doc_ids)) > 1
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[clusters[value]])
        for doc_id, value in fingerprints
    ]
    assert Counter(values(queries.near_duplicates(spark, corpus_dir))) == Counter(
        expected
    )

    docs = read_table(spark, corpus_dir, "documents")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    representatives = [
        (clusters[reference_simhash(text)], i)
        for i, text in values(deduped_df, "doc_id", "text")
    ]
    assert Counter(representatives) == Counter(min_doc_ids.items())
