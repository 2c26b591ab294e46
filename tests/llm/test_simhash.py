"""Tests for SimHash grouping against per-shingle hashing and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    expected_component_ids,
    lower_ascii,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df
from varve.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from varve.llm.words import xxh64

ROWS = [
    *edge_case_documents(),
    *(
        (100 + n, f"{random_text(7, 900)} {random_text(n, n % 9)}".upper(), "en", "web")
        for n in range(30)
    ),
]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def fingerprints_and_links():
    fingerprints = [simhash(row[1]) for row in ROWS]
    pairs = combinations(range(len(ROWS)), 2)
    return fingerprints, [
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 2
    ]


def test_span_hashes_match_xxhash_library():
    data = np.random.default_rng(0).integers(0, 256, 200, dtype=np.uint8)
    starts = np.arange(100, 201)
    expected = [xxhash.xxh64_intdigest(data[start:].tobytes(), 42) for start in starts]
    assert xxh64(data, starts, np.full_like(starts, 200)).tolist() == expected


@pytest.mark.parametrize(
    "max_distance, shard_size", [(2, 256), (2, 20), (3, 256), (5, 256)]
)
def test_index_finds_all_pairs_within_max_hamming_distance(
    spark, max_distance, shard_size
):
    rng = random.Random(2)
    centres = [0, 2**63, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(600)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    actual = find_similar_pairs(
        create_df(spark, "fingerprint long", zip(fingerprints)),
        max_distance,
        shard_size,
    )
    pairs = combinations(fingerprints, 2)
    assert_same_rows(
        actual, [pair for pair in pairs if distance(*pair) <= max_distance]
    )


def test_groups_are_connected_components(spark, either_plan):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "component_id", "first"
    )
    ids, (fingerprints, edges) = [row[0] for row in ROWS], fingerprints_and_links()
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert_same_rows(
        group_near_duplicates(docs),
        zip(ids, fingerprints, expected_component_ids(ids, edges)),
    )


def test_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS).selectExpr("*", "map(1, 2) AS first")
    )
    deduped = drop_near_duplicates(docs)
    edges = fingerprints_and_links()[1]
    groups = zip(
        expected_component_ids(range(len(ROWS)), edges),
        expected_component_ids([row[0] for row in ROWS], edges),
    )
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id"), zip(dict(groups).values()))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    actual = group_near_duplicates(documents(spark, rows))
    assert_same_rows(actual, [(doc_id, 0, 1) for doc_id, _ in rows])
