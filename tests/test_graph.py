"""Test connected components and shortest paths on chains too long for a fixed iteration count."""

from itertools import pairwise
from random import Random

from tests.support import assert_same_rows, create_df
from varve.operators.graph import connected_components, shortest_path_lengths


def test_connected_components_labels_shuffled_chains_and_star_with_min_node(spark):
    nodes = list(range(90))
    Random(1).shuffle(nodes)
    groups = [nodes[:50], nodes[50:70], nodes[70:]]
    star = [(node, max(groups[2])) for node in groups[2]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *star,
        *star,
        (100, 100),
        (1, None),
    ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_shortest_path_lengths_on_directed_cycle_with_sink_node(spark):
    nodes = range(11)
    edges = [(node, (node + 1) % 11) for node in nodes] + [
        (0, 99),
        (0, 99),
        (3, 3),
        (None, 1),
    ]
    cycle_paths = [(a, b, (b - a) % 11) for a in nodes for b in nodes if a != b]
    sink_paths = [(node, 99, -node % 11 + 1) for node in nodes]
    hops_df = shortest_path_lengths(
        create_df(spark, "source int, destination int", edges)
    )
    assert_same_rows(hops_df, cycle_paths + sink_paths)


def test_shortest_path_lengths_on_chain_long_enough_for_multi_hop_steps(spark):
    nodes = range(41)
    hops_df = shortest_path_lengths(
        create_df(spark, "source int, destination int", pairwise(nodes))
    )
    assert_same_rows(hops_df, [(a, b, b - a) for a in nodes for b in nodes if a < b])
