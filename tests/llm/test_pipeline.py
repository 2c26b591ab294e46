"""Tests for each corpus pipeline stage, using synthetic documents mixed with edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_bpe import load_tiktoken_encoding
from tests.support import assert_same_rows, create_df
from varve.llm.bpe import default_ranks_path
from varve.llm.tables import store

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN_TEXTS = {n: random_text(n, 200) for n in range(100, 160)}
JUNK, COPY, QUOTING, EXCERPT = 200, 201, 202, 203
DIRTY_TEXTS = {
    JUNK: "$$ %% ## " * 30,
    COPY: CLEAN_TEXTS[100].replace(" ", "  "),
    QUOTING: f"{random_text(300, 150)} Q{CLEAN_TEXTS[101][:400]}Q {random_text(301, 150)}",
    EXCERPT: CLEAN_TEXTS[102][:300],
}


def write_input_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        *((doc_id, 1, None) for doc_id in CLEAN_TEXTS),
        (JUNK, 0, 0),
        (None, None, None),
    ]
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return the output rows of each stage, in stage order."""
    synthetic_rows = [
        (n, text, "en", f"site {n % 3}")
        for n, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    stage_outputs = []
    write_input_tables(spark, data_dir, [*synthetic_rows, *edge_case_documents()])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = store(
            stage(spark, with_conflicting_columns(docs, "spans", "kept"), data_dir),
            name,
        )
        stage_outputs.append(docs.collect())
    return stage_outputs


def get_texts_by_id(rows):
    return {
        row.doc_id: row.text for row in rows if row.doc_id in CLEAN_TEXTS | DIRTY_TEXTS
    }


def test_quality_filter_drops_junk_and_blank_documents(after):
    assert get_texts_by_id(after[0]).keys() == (CLEAN_TEXTS | DIRTY_TEXTS).keys() - {
        JUNK
    }
    assert all(split_words(row.text) for row in after[0])


def test_near_dedup_keeps_one_document_per_group(after):
    assert get_texts_by_id(after[1]).keys() == get_texts_by_id(after[0]).keys() - {COPY}
    assert [row.doc_id for row in after[1] if row.text == random_text(1, 60)] == [1]


def test_substring_dedup_keeps_only_first_occurrence(after):
    assert get_texts_by_id(after[2]) == CLEAN_TEXTS | {
        QUOTING: f"{random_text(300, 150)} QQ {random_text(301, 150)}"
    }
    assert all(row.n_chars == len(row.text) for row in after[2])


def test_mixing_samples_whole_documents_at_most_twice(after):
    sample_counts = Counter(after[3])
    assert set(sample_counts) <= set(after[2]) and set(sample_counts.values()) == {1, 2}


def test_every_mixed_document_is_encoded(after):
    encode = load_tiktoken_encoding(default_ranks_path()).encode_ordinary
    assert_same_rows(
        [(row.doc_id, row.n_tokens, *row.token_ids) for row in after[4]],
        [(row.doc_id, len(encode(row.text)), *encode(row.text)) for row in after[3]],
    )


def test_empty_input(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
