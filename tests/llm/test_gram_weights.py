"""Tests that models are materialized once, slice by slice, and are not shuffled during scoring."""

from types import SimpleNamespace

import pytest

from tests.llm.corpus import documents, random_text
from tests.llm.test_quality import ReferenceKneserNey
from tests.support import measure_shuffle_bytes, settings
from varve.llm.kneser_ney import KneserNey
from varve.llm.ngrams import BROADCAST_GRAMS_SETTING, Tokens
from varve.llm.shards import SHARD_RECORDS_SETTING
from varve.llm.suffix_tree import SuffixTree

DISTINCT_WORDS = [" ".join(f"w{n}x{k}" for k in range(500)) for n in range(20)]


def scoring_shuffle_bytes(spark, model):
    docs = documents(spark, [(1, "w0x0 w0x1 w0x2")])
    with settings(spark, {BROADCAST_GRAMS_SETTING: "0"}):
        return measure_shuffle_bytes(spark, lambda: model.score(docs).collect())


def test_scoring_does_not_shuffle_kneser_ney_model(spark):
    tables_before = spark.catalog.listTables()
    model = KneserNey.train(documents(spark, enumerate(DISTINCT_WORDS)))
    assert scoring_shuffle_bytes(spark, model) < 20_000
    assert spark.catalog.listTables() == tables_before


def test_scoring_does_not_shuffle_suffix_tree(spark):
    tree = SuffixTree.train(documents(spark, enumerate(DISTINCT_WORDS)))
    assert scoring_shuffle_bytes(spark, tree) < 20_000


def test_model_trained_in_slices_matches_reference(spark):
    train_texts = [None, "", *(random_text(n % 30, 5 + n) for n in range(40))]
    eval_texts = [*train_texts[:8], random_text(99, 200)]
    reference = ReferenceKneserNey(train_texts, 3)
    with settings(spark, {SHARD_RECORDS_SETTING: "300", BROADCAST_GRAMS_SETTING: "50"}):
        model = KneserNey.train(documents(spark, enumerate(train_texts)).coalesce(2))
        actual = (
            model.score(documents(spark, enumerate(eval_texts)))
            .orderBy("doc_id")
            .collect()
        )
    expected = [reference.perplexity(text) for text in eval_texts]
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-9)


def test_training_tokenizes_each_text_once_across_slices(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_tokenize = Tokens.of

    def tokenize_and_count(texts, lower_case):
        tokenized_count.add(len(texts))
        return original_tokenize(texts, lower_case)

    monkeypatch.setattr(
        "varve.llm.kneser_ney.Tokens", SimpleNamespace(of=tokenize_and_count)
    )
    with settings(spark, {SHARD_RECORDS_SETTING: "8000"}):
        KneserNey.train(
            documents(spark, enumerate(DISTINCT_WORDS)).coalesce(1), order=2
        )
    assert tokenized_count.value == len(DISTINCT_WORDS)
