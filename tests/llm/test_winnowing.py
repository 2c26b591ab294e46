"""Tests for winnowing fingerprints against a token-by-token rolling hash reference."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df
from varve.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    likeness,
    matches,
    winnow,
)


def rotate_left(value, turn):
    return (value << turn | value >> (64 - turn)) % 2**64


def reference_winnow(text, gram, window):
    tokens = re.findall(r"[^\x09-\x0D\x20\u2E80-\u9FFF]+|[\u2E80-\u9FFF]", text or "")
    if not tokens:
        return []
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    state, ngram_hashes = 0, []
    for i, token_hash in enumerate(token_hashes + [0] * (gram - len(token_hashes))):
        state = (
            rotate_left(state, 1)
            ^ token_hash
            ^ (rotate_left(token_hashes[i - gram], gram) if i >= gram else 0)
        )
        if i >= gram - 1:
            ngram_hashes.append((state + 2**63) % 2**64 - 2**63)
    min_positions = {
        min(
            range(len(ngram_hashes))[start : start + window],
            key=lambda i: (ngram_hashes[i], -i),
        )
        for start in range(max(len(ngram_hashes) - window + 1, 1))
    }
    return [(ngram_hashes[i], i) for i in sorted(min_positions)]


def compare_pairs(spark, pairs, compare_fn):
    pairs_df = create_df(spark, "one string, other string", pairs)
    fingerprints = pairs_df.select(
        winnow(col("one")).alias("one"), winnow(col("other")).alias("other")
    )
    return [row[0] for row in fingerprints.select(compare_fn(*fingerprints)).collect()]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (3, 7)])
def test_fingerprints_are_the_rightmost_window_minima(spark, gram, window):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "fingerprint"
    )
    result = fingerprint_documents(docs, gram, window)
    rows = result.collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert [tuple(entry) for entry in row.fingerprint] == reference_winnow(
            row.text, gram, window
        )
    assert_native_plan(result)


def test_twelve_word_overlap_always_matches_at_expected_position(spark):
    pairs = [
        (
            f"{random_text(n, n)} {random_text(99, 12)} {random_text(n + 100, 9)}",
            f"x y z {random_text(99, 12)} z y",
        )
        for n in range(40)
    ]
    for offset, pair_matches in enumerate(compare_pairs(spark, pairs, matches)):
        assert pair_matches and all(
            offset <= entry.position <= offset + 7 for entry in pair_matches
        )


def test_similarity_scales_with_overlap(spark):
    text = random_text(1, 800)
    pairs = [
        (text, text.replace(" ", "\n ")),
        (None, ""),
        (text, None),
        (text, random_text(2, 800)),
    ]
    *boundary_scores, half_overlap_score = compare_pairs(
        spark, [*pairs, (text, text[: len(text) // 2])], likeness
    )
    assert boundary_scores == [1.0, 1.0, 0.0, 0.0] and 0.4 < half_overlap_score < 0.6


def test_formats_fingerprint_and_handles_empty_input(spark):
    [(value, _)] = reference_winnow("a", 5, 8)
    assert compare_pairs(
        spark, [("a", "")], lambda left, _: format_fingerprint(left)
    ) == [f"{value % 2**64:X}@0"]
    assert fingerprint_documents(documents(spark, [])).collect() == []
