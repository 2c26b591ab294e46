"""Tests for source mixing: exact quotas, unbiased quota splitting, and deterministic output."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate
from math import comb
from statistics import mean, pvariance

import pytest

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import FORCE_SKEW_CONF, assert_same_rows, create_df, settings
from varve.llm.hypergeometric import hypergeometric, split_quotas
from varve.llm.mixing import MixSettings, cyclic_weights, mix_sources

MIX_SETTINGS = MixSettings(
    total_share=1.5, max_epochs=2, block_words=16, blocks_per_shard=50
)
ROWS = [
    (n, random_text(n, 5 + n % 60), "en", ["a", "a", "b", "c", None][n % 5])
    for n in range(100)
]


def make_mix(docs, mix_settings=MIX_SETTINGS):
    return mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), mix_settings)


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | allocations
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_hypergeometric_matches_exact_inverse_cdf(spark):
    param_sets = [
        (0, 0, 0),
        (9, 9, 4),
        (9, 0, 4),
        (10, 3, 10),
        (20, 7, 12),
        (3000, 1000, 1500),
    ]
    cases = [
        (*params, prob)
        for params in param_sets
        for prob in (1e-6, 0.21, 0.52, 0.93, 0.999999)
    ]
    df = create_df(spark, "pool long, marked long, draws long, chance double", cases)
    for population, successes, draws, prob, actual in df.select(
        "*", hypergeometric(*df)
    ).collect():
        outcome_counts = (
            comb(successes, k) * comb(population - successes, draws - k)
            for k in range(draws + 1)
        )
        assert actual == sum(
            total / comb(population, draws) <= prob
            for total in accumulate(outcome_counts)
        )


def test_split_quotas_is_exact_and_matches_random_shuffle_statistics(spark):
    quotas = {1: 20_000, 2: 9_000, 3: 1_000, 4: 7}
    quotas_df = create_df(spark, "source_no int, quota long", quotas.items())
    indices = defaultdict(list)
    shard_sizes = Counter()
    first_source_quotas = []
    for shard, source_no, offset, quota in split_quotas(
        quotas_df, 100, seed=1
    ).collect():
        indices[source_no] += range(offset, offset + quota)
        shard_sizes[shard] += quota
        first_source_quotas += [quota] if source_no == 1 and shard < 300 else []
    assert all(
        sorted(indices[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert shard_sizes == {**dict.fromkeys(range(300), 100), 300: 7}
    assert mean(first_source_quotas) == pytest.approx(200 / 3, rel=0.01)
    assert pvariance(first_source_quotas) == pytest.approx(
        100 * 2 / 3 * 1 / 3, rel=0.25
    )


@pytest.mark.parametrize("rows", [ROWS, edge_case_documents()], ids=["plain", "odd"])
def test_every_source_meets_target_word_count(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "target", "taken", "weight"
    )
    usage = make_mix(docs, replace(MIX_SETTINGS, blocks_per_shard=500)).usage()
    targets = reference_targets(rows)
    sampled_words = Counter()
    actual = usage.collect()
    for row in actual:
        assert row.target == pytest.approx(targets[row.source])
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert_same_rows(
        [row[:2] for row in actual], [(r[0], len(split_words(r[1]))) for r in rows]
    )
    assert_native_plan(usage)


def test_shard_blocks_are_disjoint_and_deterministic(spark):
    docs = documents(spark, ROWS)
    mix = make_mix(docs)
    blocks = mix.blocks.collect()
    texts = mix.texts(docs).collect()
    assert len({(b.doc_id, b.epoch, b.first_word) for b in blocks}) == len(blocks)
    assert sorted(b.shard * 50 + b.position for b in blocks) == list(range(len(blocks)))
    assert {(row.shard, row.position): split_words(row.text) for row in texts} == {
        (b.shard, b.position): split_words(ROWS[b.doc_id][1])[b.first_word :][: b.words]
        for b in blocks
    }
    with settings(spark, FORCE_SKEW_CONF):
        assert_same_rows(
            make_mix(documents(spark, ROWS[::-1]).repartition(5)).blocks, blocks
        )


def test_blocks_reconstruct_long_and_duplicate_documents(spark, either_plan):
    long_text = " ".join(map(str, range(200_000)))
    docs = documents(spark, [(1, long_text), *[(2, "same again")] * 30])
    docs = with_conflicting_columns(docs, "blocks", "size", "words")
    mix_settings = MixSettings(block_words=50)
    texts = make_mix(docs, mix_settings).texts(docs)
    actual = texts.collect()
    parts = sorted(
        (row.text for row in actual if row.doc_id == 1), key=lambda t: int(t.split()[0])
    )
    assert "".join(parts) == long_text
    assert [row.text for row in actual if row.doc_id == 2] == ["same again"] * 30
    assert {(row.blocks, row.size, row.words) for row in actual} == {("clash",) * 3}
    assert_native_plan(texts)


def test_samples_whole_documents_and_skips_zero_or_missing_weights(spark):
    docs = documents(spark, ROWS)
    weights = create_df(
        spark, "source string, weight double", [("a", 1.0), (None, 1.0), ("b", 0.0)]
    )
    mix = mix_sources(docs, weights, MixSettings(total_share=0.3, block_words=None))
    sampled_words = Counter()
    for row in mix.texts(docs).collect():
        assert row.text == ROWS[row.doc_id][1]
        sampled_words[row.source] += len(split_words(row.text))
    target = 0.15 * sum(len(split_words(row[1])) for row in ROWS)
    assert set(sampled_words) == {"a", None} and all(
        abs(n - target) <= 33 for n in sampled_words.values()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_input(spark, rows):
    usage = make_mix(documents(spark, rows)).usage().drop("source", "shards")
    assert_same_rows(usage, [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows])
