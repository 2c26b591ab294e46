"""Tests for the suffix tree against a dict-based reference, and for its held-out likelihood gain."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir, settings, sum_stage_metric
from varve.llm.jobs import document_likelihoods
from varve.llm.ngrams import BROADCAST_GRAMS_SETTING
from varve.llm.shards import SHARD_RECORDS_SETTING
from varve.llm.suffix_tree import BACKOFFS, SuffixTree, TreeSettings

SETTINGS = TreeSettings(min_divergence=0.05)
COMMON_PHRASES = ["Red fox runs far", "old fox runs home", "a red hen sits"]
TRAINING_TEXTS = [
    None,
    *(
        f"{random_text(n, n % 20)} {COMMON_PHRASES[n % 3]} {random_text(n + 500, 3)}"
        for n in range(150)
    ),
]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for text in texts:
            for history, word in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][word] += 1
        self.tokens = self.following[()].total()
        self.backoff = {}
        self.nodes = {()}
        for context in sorted(self.following, key=len)[1:]:
            best_gain, self.backoff[context] = max(
                (self.gain(context, b), b) for b in BACKOFFS
            )
            if best_gain >= SETTINGS.min_divergence:
                self.nodes |= {context[start:] for start in range(len(context))}

    @staticmethod
    def steps(text):
        tokens = (" start", *split_words(lower_ascii(text)), " end")
        return [
            (tokens[max(n - SETTINGS.max_depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def gain(self, context, backoff):
        counts = self.following[context]
        denominator = max(counts.total() - len(counts) - 1, 1)
        ratios = {
            w: max(n - 2, 0) / denominator / self.chance(context[1:], w)
            for w, n in counts.items()
        }
        log_gains = (
            n * math.log((1 - backoff) * ratios[w] + backoff) for w, n in counts.items()
        )
        return sum(log_gains) / counts.total()

    def chance(self, context, word):
        counts = self.following[context]
        if not context:
            return (counts[word] + 0.1) / (self.tokens + 0.1 * (len(counts) + 1))
        context_prob = max(counts[word] - 1, 0) / max(counts.total() - len(counts), 1)
        backoff = self.backoff[context]
        return (1 - backoff) * context_prob + backoff * self.chance(context[1:], word)

    def scores(self, text):
        ngrams, base_score, score = self.steps(text), 0, 0
        for history, word in ngrams:
            while history not in self.nodes:
                history = history[1:]
            base_score += math.log10(self.chance((), word))
            score += math.log10(self.chance(history, word))
        return (
            len(ngrams),
            sum(word in self.following[()] for _, word in ngrams),
            base_score,
            score,
        )


@pytest.fixture(scope="module")
def tree(spark):
    return SuffixTree.train(documents(spark, enumerate(TRAINING_TEXTS)), SETTINGS)


@pytest.mark.parametrize("broadcast", [0, 30, 10**6])
def test_scoring_uses_longest_retained_suffix(spark, tree, broadcast):
    rows = [
        *edge_case_documents(),
        *enumerate([*TRAINING_TEXTS[:20], "RED fox runs home"], start=100),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "gain", "n_tokens")
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert [nodes.count() for nodes in tree.nodes] == [
        sum(len(node) == depth for node in reference.nodes) for depth in (1, 2, 3)
    ]
    assert ("red", "fox", "runs") in reference.nodes and len(reference.nodes) < len(
        reference.backoff
    )
    with settings(spark, {BROADCAST_GRAMS_SETTING: str(broadcast)}):
        actual = tree.score(docs).collect()
    assert_same_rows(
        [(*row[:3], round(row.base_score, 4), round(row.score, 4)) for row in actual],
        [
            (row[0], *(round(value, 4) for value in reference.scores(row[1])))
            for row in rows
        ],
    )


def test_learns_rare_contexts_regardless_of_corpus_size(spark, either_plan):
    rare_phrases = ["red fox runs far", "old fox runs home"]
    texts = [*rare_phrases * 3, *["ab " * 1_000] * 100]
    tree = SuffixTree.train(documents(spark, enumerate(texts)), SETTINGS)
    reference = ReferenceSuffixTree(texts)
    assert ("red", "fox", "runs") in reference.nodes
    actual = (
        tree.score(documents(spark, enumerate(rare_phrases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [reference.scores(p)[-1] for p in rare_phrases]
    )


def test_node_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    for node in reference.nodes:
        vocabulary = [*reference.following[()], " unknown"]
        assert sum(
            reference.chance(node, word) for word in vocabulary
        ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_text(spark):
    held_out = document_likelihoods(spark, get_data_dir("sf0.01")).where("held_out")
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain).first()[0] > 0.01


def test_handles_empty_input(spark, tree):
    empty_df = documents(spark, [])
    assert tree.score(empty_df).collect() == []
    untrained_scores = SuffixTree.train(empty_df).score(documents(spark, [(1, "a b")]))
    assert_same_rows(untrained_scores, [(1, 3, 0, 0.0, 0.0)])


def test_multiple_shards_and_passes_do_not_affect_scores(spark):
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    with settings(spark, {SHARD_RECORDS_SETTING: "300"}):
        sharded_tree = SuffixTree.train(docs, SETTINGS)
    with settings(spark, {SHARD_RECORDS_SETTING: "40", BROADCAST_GRAMS_SETTING: "0"}):
        actual = sharded_tree.score(docs).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(
        [reference.scores(t)[-1] for t in TRAINING_TEXTS]
    )


def test_scoring_shuffles_far_fewer_rows_than_tokens(spark, tree):
    docs = documents(spark, [(n, random_text(n, 1000)) for n in range(100)])
    with settings(spark, {BROADCAST_GRAMS_SETTING: "0"}):
        shuffle_records = sum_stage_metric(
            spark, lambda: tree.score(docs).collect(), "shuffleWriteRecords"
        )
    assert shuffle_records < 10_000


def test_training_shuffles_and_writes_far_fewer_rows_than_ngrams(spark):
    texts = [" ".join(f"w{n}x{k}" for k in range(500)) for n in range(20)]
    docs = documents(spark, enumerate(texts * 3))
    for metric in ("shuffleWriteRecords", "outputRecords"):
        assert sum_stage_metric(spark, lambda: SuffixTree.train(docs), metric) < 1_000


def test_scoring_writes_aggregates_but_not_lookup_requests(spark, tree):
    docs = documents(spark, [(n, random_text(n, 5000)) for n in range(20)])
    with settings(spark, {BROADCAST_GRAMS_SETTING: "0"}):
        assert (
            sum_stage_metric(spark, lambda: tree.score(docs).collect(), "outputBytes")
            < 50_000
        )
