"""Tests that texts with duplicate or null IDs stay distinct despite a 32-bit hash collision."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import documents, split_words
from tests.support import assert_same_rows
from varve.llm.kneser_ney import KneserNey
from varve.llm.mixing import cyclic_weights, mix_sources
from varve.llm.simhash import drop_near_duplicates
from varve.llm.suffix_dedup import remove_duplicate_substrings

# Synthetic texts that collide under Spark's ``hash``.
ONE = "ka th o ru o ru ver th mi lo ver"
OTHER = "sta mi ru th mi ka ver mi th sta"


@pytest.fixture
def twins(spark):
    docs = documents(spark, [(None, ONE), (None, OTHER)])
    assert docs.select(F.hash("text")).distinct().count() == 1
    return docs


def test_near_dedup_keeps_both_colliding_texts(twins):
    assert_same_rows(drop_near_duplicates(twins).select("text"), [(ONE,), (OTHER,)])


def test_source_mixing_keeps_both_colliding_texts(twins):
    mixed = mix_sources(twins, cyclic_weights(twins, [1])).texts(twins)
    assert_same_rows(mixed.select("text"), [(ONE,), (OTHER,)])


def test_colliding_texts_are_scored_separately(twins):
    scored = KneserNey.train(twins, order=1).score(twins.select("doc_id", "text"))
    assert_same_rows(
        scored.select("n_tokens"), [(len(split_words(t)) + 1,) for t in (ONE, OTHER)]
    )


def test_substring_dedup_removes_only_the_duplicated_text(spark, twins):
    deduped = remove_duplicate_substrings(
        documents(spark, [(1, ONE)]).union(twins), len(ONE)
    )
    actual = deduped.where("doc_id IS NULL").select("text", col("kept").cast("string"))
    assert_same_rows(actual, [(ONE, ""), (OTHER, OTHER)])
