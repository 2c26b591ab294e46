"""Tests that compare job output on sample data with Python or SQL reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import log10

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import expected_component_ids, lower_ascii, split_words
from tests.llm.test_bpe import load_tiktoken_encoding
from tests.llm.test_simhash import distance, simhash
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_same_rows, get_data_dir
from varve.llm import jobs
from varve.llm.__main__ import main
from varve.llm.bpe import default_ranks_path
from varve.llm.jobs_sql import PAGE_VERDICTS_SQL


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def digest(data):
    return sha256(data).hexdigest()


def test_page_verdicts_cli_matches_duckdb(spark, folder, tmp_path):
    main(["page_verdicts", "--data", folder, "--output", str(tmp_path / "out")])
    conn = duckdb.connect().register("pages", pq.read_table(f"{folder}/pages.parquet"))
    actual = spark.read.parquet(str(tmp_path / "out"))
    expected = conn.sql(PAGE_VERDICTS_SQL)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_repeated_passages(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            digest(deduped),
        )
        for doc_id, spans, deduped in brute_force_dedup(list(texts.items()), 50)
    ]
    assert_same_rows(jobs.repeated_passages(spark, folder), expected)


def test_near_duplicate_documents(spark, folder, texts):
    ids = list(texts)
    fingerprints = [simhash(text) for text in texts.values()]
    pairs = combinations(range(len(ids)), 2)
    groups = expected_component_ids(
        ids,
        [(a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 2],
    )
    expected = zip(ids, (f"{value % 2**64:016x}" for value in fingerprints), groups)
    assert_same_rows(jobs.near_duplicate_documents(spark, folder), expected)


def test_token_round_trip(spark, folder, texts):
    encoded = load_tiktoken_encoding(default_ranks_path()).encode_ordinary_batch(
        list(texts.values())
    )
    expected = [
        (doc_id, len(ids), digest(np.array(ids, "<u4")), digest(text.encode()))
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]
    assert_same_rows(jobs.token_round_trip(spark, folder), expected)


def test_base_scores_use_unigram_counts_from_training_split(spark, folder, texts):
    tokens = {
        doc_id: [*split_words(lower_ascii(text)), " end"]
        for doc_id, text in texts.items()
    }
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    actual = {
        row.doc_id: row[1:6]
        for row in jobs.document_likelihoods(spark, folder).collect()
    }
    for doc_id, doc_tokens in tokens.items():
        base_score = pytest.approx(
            sum(log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens),
            rel=1e-11,
        )
        num_in_vocab = sum(token in counts for token in doc_tokens)
        assert actual[doc_id] == (
            doc_id in held_out,
            len(doc_tokens),
            num_in_vocab,
            counts.total(),
            base_score,
        )
