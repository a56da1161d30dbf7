"""Tests for SimHash grouping against brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hourline.llm import queries, simhash
from hourline.llm.bit_slices import find_hamming_pairs
from hourline.llm.components import connected_components, local_connected_components
from hourline.llm.simhash import SimHashConfig
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    get_physical_plan,
    generate_text,
    words,
)


def fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def generate_clustered_fingerprints(seed, count, flip_limit):
    """Return distinct fingerprints, each fewer than `flip_limit` bits from one of three centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 62, 63]
    bit_flips = (
        rng.sample(flippable_bits, rng.randrange(flip_limit)) for _ in range(count)
    )
    return list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius, 400, 9)
    bounds = np.array([1, 64, 130, len(fingerprints)])
    ends = bounds[bounds.searchsorted(np.arange(len(fingerprints)), "right")]
    actual = find_hamming_pairs(
        np.array(fingerprints, np.uint64), ends, range(64), radius
    )
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(zip(*actual)) == [
        (i, j)
        for i, j in pairs
        if j < ends[i] and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


def test_local_connected_components_match_reference():
    edges = np.random.default_rng(0).integers(300, size=(2, 250))
    assert dict(
        enumerate(local_connected_components(*edges, 300))
    ) == smallest_reachable(range(300), edges.T)


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "ÉA b", "a\xa0b\x1cc d\x0be f", generate_text(0, 33_000, 9)],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert SimHashConfig().fingerprint(text.encode()) % 2**64 == fingerprint(text)


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = (
        np.array(generate_clustered_fingerprints(1, 250, 9), np.uint64)
        .astype(np.int64)
        .tolist()
    )
    df = create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges_df = simhash.build_similarity_edges(df, SimHashConfig(bucket_size=6))
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert smallest_reachable(fingerprints, edges_df.collect()) == smallest_reachable(
        fingerprints, similar_pairs
    )


def test_each_long_chain_forms_one_component(spark):
    nodes = random.Random(2).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[2:])]
    roots = connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    ).collect()
    assert dict(zip(nodes, nodes)) | dict(roots) == smallest_reachable(nodes, edges)


def test_groups_match_brute_force_on_sample_data(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    fingerprints = {doc.doc_id: fingerprint(doc.text) for doc in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = smallest_reachable(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        similar_pairs
        and sorted(map(tuple, queries.simhash_groups(spark, sample).collect()))
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(3, 4000)
    unrelated = generate_text(4, 50)
    variants = (f"{original} {generate_text(n, 12)}" for n in range(99))
    near_duplicate = next(
        text
        for text in variants
        if hamming_distance(fingerprint(text), fingerprint(original)) in (1, 2)
    )
    rows = [
        (5, original),
        (2, near_duplicate),
        (2, near_duplicate),
        (None, original),
        (9, None),
        (7, " "),
        (None, unrelated),
    ]
    docs_df = documents(spark, [*rows, (2, generate_text(5, 50))])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and "hashpartitioning(cast" not in get_physical_plan(deduplicated_df)
    )
    expected = [
        (2, near_duplicate),
        (2, generate_text(5, 50)),
        (7, " "),
        (None, unrelated),
    ]
    actual = sorted(map(tuple, deduplicated_df.collect()), key=str)
    assert actual == sorted(
        ((*row, "web", *CONFLICTING_COLUMNS) for row in expected), key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
