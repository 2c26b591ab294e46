"""Tests for Kneser-Ney perplexity against a reference implementation, and for classifier accuracy."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    get_data_dir,
    create_df,
    settings,
)
from varve.llm.kneser_ney import KneserNey
from varve.llm.ngrams import BROADCAST_GRAMS_SETTING
from varve.llm.quality import classify_quality, drop_low_quality
from varve.llm.shards import SHARD_RECORDS_SETTING
from varve.llm.tables import read_table
from varve.session import get_shared_folder

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(split_words(text))
        )
        for length in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1.0, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, words):
        padded = [START] * (self.order - 1) + words + [END]
        return [tuple(padded[n : n + self.order]) for n in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = counts[ngram[-1]]
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / counts.total()

    def perplexity(self, text):
        words = split_words(text)
        tokens = [
            UNKNOWN if words[max(n - 2, 0) : n] == [w, w] else w
            for n, w in enumerate(words)
        ]
        neg_log_probs = [
            -math.log(self.probability(ngram)) for ngram in self.grams(tokens)
        ]
        return math.exp(sum(neg_log_probs) / len(neg_log_probs))


@pytest.mark.parametrize(
    "order, texts, broadcast", [(3, 40, 100), (4, 2, 0), (1, 40, 10**6)]
)
def test_perplexity_matches_reference(spark, order, texts, broadcast):
    training_texts = [None, *(random_text(n % 30, 5 + n) for n in range(texts))]
    eval_texts = [
        *training_texts[:5],
        random_text(99, 200),
        random_text(99, 200),
        "",
        "",
        "",
        "ka ka ka ka New Words",
    ]
    model = KneserNey.train(documents(spark, enumerate(training_texts)), order)
    eval_df = create_df(
        spark, "text string, said string", zip(eval_texts, eval_texts)
    ).coalesce(1)
    with settings(spark, {BROADCAST_GRAMS_SETTING: str(broadcast)}):
        actual = model.score(eval_df).collect()
    reference = ReferenceKneserNey(training_texts, order)
    assert Counter(row.said for row in actual) == Counter(eval_texts)
    for row in actual:
        assert row.n_tokens == len(split_words(row.said)) + 1
        assert row.perplexity == pytest.approx(reference.perplexity(row.said), rel=1e-9)


def test_classifier_is_accurate_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted = labels.where("quality = 1 AND doc_id % 2 = 0")
    predictions = classify_quality(docs, trusted).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_handles_edge_cases_and_languages_without_trusted_text(spark):
    clean_rows = [(100 + n, random_text(n, 150), "en", "web") for n in range(40)]
    low_quality_rows = [
        (200, "$$ %% ## " * 20, "en", "web"),
        (201, "$$ %% ## " * 20, "fr", "web"),
    ]
    docs = documents(spark, [*clean_rows, *low_quality_rows, *edge_case_documents()])
    docs = with_conflicting_columns(docs, "keep", "perplexity", "language", "gram")
    trusted = create_df(spark, "doc_id long", zip([None, 100, *range(100, 150)]))
    expected_ids = [*range(100, 140), 201, 1, 1, 5, 7, 7, None, None, -8]
    predictions = classify_quality(docs, trusted)
    assert predictions.count() == docs.count()
    assert_same_rows(predictions.where("keep").select("doc_id"), zip(expected_ids))
    assert_same_rows(
        drop_low_quality(docs, trusted).select("doc_id"), zip(expected_ids)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words")]], ids=["no rows", "nothing trusted"]
)
def test_handles_empty_training_set(spark, rows):
    predictions = classify_quality(
        documents(spark, rows), create_df(spark, "doc_id long", [])
    )
    assert_same_rows(predictions, [(1, "en", 3, 1.0, None, True)] * len(rows))


def test_model_trains_on_half_of_trusted_documents_regardless_of_count(spark):
    docs = documents(spark, [(n, f"a{n} b{n} c{n}") for n in range(6000)])
    with settings(spark, {SHARD_RECORDS_SETTING: "3000"}):
        perplexities = [
            row.perplexity for row in classify_quality(docs, docs).collect()
        ]
    held_out_perplexity = max(perplexities)
    assert (
        sum(perplexity < held_out_perplexity / 10 for perplexity in perplexities)
        == 3000
    )


def test_model_files_are_deleted_after_scoring(spark):
    def get_stored_bytes():
        shared_dir = Path(urlparse(get_shared_folder(spark)).path)
        return sum(file.stat().st_size for file in shared_dir.rglob("*.parquet"))

    docs = documents(
        spark, [(n, " ".join(f"w{n}x{k}" for k in range(500))) for n in range(40)]
    )
    bytes_before = get_stored_bytes()
    assert drop_low_quality(docs, docs).count() == 40
    assert get_stored_bytes() - bytes_before < 100_000


def test_selecting_small_trusted_set_does_not_shuffle_untrusted_texts(spark):
    docs = documents(
        spark, [(n, random_text(n, 20 if n < 4 else 2000)) for n in range(200)]
    )
    trusted = create_df(spark, "doc_id long", zip(range(4)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: classify_quality(docs, trusted).count()
            )
            < 100_000
        )
