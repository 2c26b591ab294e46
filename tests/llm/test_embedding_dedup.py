"""Tests for cover tree similarity search against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import expected_component_ids, with_conflicting_columns
from tests.support import assert_same_rows, measure_shuffle_bytes, create_df
from varve.llm.cover_tree import (
    CoverTree,
    DualTraversal,
    build_cover_tree,
    unit_vectors,
)
from varve.llm.embedding_dedup import group_similar_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centres = rng.choice(np.random.default_rng(0).normal(size=(12, dimensions)), count)
    noise_scale = rng.choice([0, 0.01, 0.3, 1], size=(count, 1))
    return centres + noise_scale * rng.normal(size=(count, dimensions))


def make_cover_tree(vectors):
    order, parents, level_sizes = build_cover_tree(vectors)
    return CoverTree(vectors[order], parents, level_sizes)


def grouped(spark, rows, **options):
    df = with_conflicting_columns(
        create_df(spark, EMBEDDING_SCHEMA, rows), "point", "vector", "kept"
    )
    return group_similar_vectors(df, **options)


def test_levels_satisfy_nesting_separation_and_covering_invariants():
    tree = make_cover_tree(make_clustered_vectors(1, 300, 4))
    for depth, (level, child_level) in enumerate(
        zip(tree.levels, tree.levels[1:]), start=1
    ):
        centres = tree.unit[: len(level.size)]
        children = tree.unit[: len(child_level.size)]
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2) + np.eye(
            len(centres)
        )
        parent_distances = np.linalg.norm(
            children - centres[level.node[: len(children)]], axis=1
        )
        assert list(level.node[: len(centres)]) == list(range(len(centres)))
        assert parent_distances.max() <= 2.0**-depth < centre_distances.min()


@pytest.mark.parametrize(
    "dimensions, threshold", [(2, 0.9), (5, 0.9), (64, 0.9), (8, 0.2)]
)
def test_dual_traversal_emits_each_similar_pair_once(dimensions, threshold):
    left_tree = make_cover_tree(make_clustered_vectors(1, 500, dimensions))
    right_tree = make_cover_tree(make_clustered_vectors(2, 400, dimensions))
    pair_counts = np.zeros((500, 400), int)
    for depth, left, right in DualTraversal(
        left_tree, right_tree, threshold
    ).linked_nodes():
        node_pair_counts = np.zeros_like(pair_counts)
        np.add.at(node_pair_counts, (left, right), 1)
        pair_counts += node_pair_counts[left_tree.level(depth).node][
            :, right_tree.level(depth).node
        ]
    assert np.array_equal(pair_counts, left_tree.unit @ right_tree.unit.T >= threshold)


@pytest.mark.parametrize("cell_values", [1 << 18, 120], ids=["one cell", "many cells"])
def test_degrees_and_groups_match_brute_force(spark, cell_values):
    vectors = np.vstack([make_clustered_vectors(3, 400, 6), np.ones((200, 6))])
    ids = np.random.default_rng(4).permutation(len(vectors)).tolist()
    cosines = unit_vectors(vectors) @ unit_vectors(vectors).T
    edges = [pair for pair in combinations(range(len(ids)), 2) if cosines[pair] >= 0.9]
    degree = Counter(row for pair in edges for row in pair)
    groups = expected_component_ids(ids, edges)
    assert_same_rows(
        grouped(spark, zip(ids, vectors.tolist()), cell_values=cell_values),
        [
            (ids[row], degree[row], group, ids[row] == group)
            for row, group in enumerate(groups)
        ],
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ]
    cases = [
        *((n, vector, 0, n, True) for n, vector in enumerate(invalid_vectors)),
        (10, [1e300, 0.0], 3, 10, True),
        (11, [1e-300, 0.0], 3, 10, False),
        (11, [1e-300, 0.0], 3, 10, False),
        (None, [1.0, 0.1], 3, 10, False),
        (None, [0.0, 1.0], 0, None, True),
        (12, [1.0, 0.0, 0.0], 0, 12, True),
        (20, [1.0, 0.0, 0.0, 0.0], 1, 20, True),
        (21, [9.0, 3.0, 3.0, 1.0], 1, 20, False),
        (22, [9.0, -3.0, -3.0, -1.000001], 0, 22, True),
    ]
    actual = grouped(spark, [case[:2] for case in cases])
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])


def test_empty_input(spark):
    assert grouped(spark, []).collect() == []


def test_shuffle_size_scales_linearly_when_nothing_can_be_pruned(spark):
    def get_shuffle_bytes(count):
        rows = enumerate(np.random.default_rng(5).normal(size=(count, 64)).tolist())
        return measure_shuffle_bytes(
            spark, lambda: grouped(spark, rows, cell_values=1 << 13).collect()
        )

    assert get_shuffle_bytes(2000) < 5 * get_shuffle_bytes(500)
