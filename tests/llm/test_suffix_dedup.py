"""Tests for substring deduplication against a brute-force index of the corpus substrings."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from varve.llm.arrays import to_byte_buffer
from varve.llm.prefix_free import LOCATION_DTYPE, PrefixFreeParser
from varve.llm.suffix_dedup import remove_duplicate_substrings

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"abcdefg"]), max_size=50
)


def brute_force_dedup(rows, length):
    texts = [
        (float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_seen = {}
    for doc_order, data in sorted(texts):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], doc_order)
    for row, (doc_order, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < doc_order:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield row[0], spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def run_suffix_dedup(docs, length, **options):
    rows = remove_duplicate_substrings(
        with_conflicting_columns(docs, "spans", "kept"), length, **options
    ).collect()
    return [(row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=1), st.sampled_from([12, 13, 50])
)
def test_prefix_free_suffix_array_matches_sorted_suffixes(texts, depth):
    locations = np.zeros(len(texts), LOCATION_DTYPE)
    locations["doc_order"] = range(len(texts))
    parser, suffixes = PrefixFreeParser(depth), []
    for phrases in parser.parse(*to_byte_buffer(pa.array(texts)), locations):
        phrase_idx, offsets, is_repeat = parser.suffix_array(phrases)
        starts = zip(
            phrases.places["doc_order"][phrase_idx],
            phrases.places["position"][phrase_idx] - offsets,
        )
        suffixes = [
            texts[text_idx][start : start + depth] for text_idx, start in starts
        ]
        assert list(is_repeat[1:]) == [
            prev == curr for prev, curr in zip(suffixes, suffixes[1:])
        ]
    assert suffixes == sorted(
        t[i : i + depth] for t in texts for i in range(len(t) - depth + 1)
    )


def test_edge_cases_match_brute_force(spark):
    actual = run_suffix_dedup(documents(spark, edge_case_documents()), 50)
    assert_same_rows(actual, brute_force_dedup(edge_case_documents(), 50))


def test_match_requires_min_length_within_one_document(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        (1, text[:50]),
        (2, text[50:]),
        (3, f" {text[:49]} "),
        (4, text),
        (5, text[:50] * 2),
    ]
    spans_by_id = {
        doc_id: spans
        for doc_id, spans, _ in run_suffix_dedup(documents(spark, rows).coalesce(1), 50)
    }
    assert spans_by_id == {1: (), 2: (), 3: (), 4: ((0, 50),), 5: ((0, 100),)}


@pytest.mark.parametrize(
    "length, passes, shard_phrases", [(50, 1, 300_000), (20, 2, 40)]
)
def test_sharding_and_skewed_triggers_do_not_affect_results(
    spark, length, passes, shard_phrases
):
    rng = random.Random(5)
    source_text = random_text(0, 300)
    boilerplate = "a line that a third of all texts hold"
    rows = []
    for doc_id in rng.sample(range(1000), 300):
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.randrange(120)]
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 4)}{boilerplate * (doc_id % 3 == 0)}{doc_id}{excerpt}",
            )
        )
    rows += [(1000 + n, source_text[:130]) for n in range(100)]
    docs = documents(spark, rows).repartition(8)
    actual = run_suffix_dedup(docs, length, passes=passes, shard_phrases=shard_phrases)
    assert_same_rows(actual, brute_force_dedup(rows, length))


def test_does_not_split_multibyte_characters(spark):
    shared_text = "-" * 12
    docs = documents(spark, [(1, f"ä{shared_text}😀"), (2, f"Ĥ{shared_text}🙂")])
    deduped = {
        doc_id: data
        for doc_id, _, data in run_suffix_dedup(
            docs, 12, whole_characters=True, passes=1
        )
    }
    assert deduped[2].decode() == "Ĥ🙂"


def test_handles_empty_input(spark):
    assert run_suffix_dedup(documents(spark, []), 50) == []
