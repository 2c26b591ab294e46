"""Connected components and shortest path lengths, using iterative joins on materialized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from varve.operators.skew import (
    fits_broadcast_rows,
    many_to_many_join,
    find_hot_keys,
    with_key_aggregates,
)
from varve.session import materialize, get_shuffle_partitions

_STEPS_PER_PASS = 4


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with two columns of node ids. Roots get no row of their own. Uses the
    alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), whose iteration count grows logarithmically with path length.
    """
    id_cols = pairs.columns
    oriented = pairs.dropna().select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(oriented.where("node <> root").distinct(), "links")
    while not _is_forest_of_stars(edges):
        edges = materialize(_contract_edges(edges), "links")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        count("*").alias("degree"), expr("any(neighbour < node) AS is_leaf")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its neighbourhood's minimum."""
    node = col("node")
    neighbour = col("neighbour")
    smallest = col("smallest")
    aggregates = {"smallest": F.min(neighbour)}
    adjacency = _symmetrize_edges(edges)
    # Large-star never raises a node's count of smaller neighbours, so both steps share hot keys.
    hot_keys = find_hot_keys(adjacency, ["node"])
    large_star = (
        with_key_aggregates(adjacency, ["node"], aggregates, hot_keys)
        .where(neighbour > node)
        .select(neighbour.alias("node"), least(smallest, node).alias("neighbour"))
    )
    child = when(neighbour == smallest, node).otherwise(neighbour)
    small_star = with_key_aggregates(large_star, ["node"], aggregates, hot_keys)
    return small_star.select(child.alias("node"), smallest.alias("root")).distinct()


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count from each ``source`` to every other reachable ``destination``.

    Runs a breadth-first search over directed ``edges`` from all sources at once. Each step extends
    the frontier by one segment. Segments start as single edges, which is cheapest for dense graphs.
    Later they are known paths of up to an eighth of the depth, so long chains take few passes too.
    """
    spark, hops = edges.sparkSession, col("hops")
    shortest = materialize(
        _keep_shortest_paths(edges.withColumn("hops", lit(1))), "paths"
    )
    depth = 1
    while True:
        stride = max(1, depth // 8)
        max_hops, segment_count = shortest.agg(
            F.max(hops), count_if(hops <= stride)
        ).first()
        if max_hops != depth:
            return shortest
        segments = shortest.where(hops <= stride).toDF("via", "onward", "leg_hops")
        if fits_broadcast_rows(spark, segment_count):
            paths = shortest.repartition(get_shuffle_partitions(spark), "source")
            for _ in range(_STEPS_PER_PASS):
                paths = _extend_within_partitions(paths, broadcast(segments), depth)
                depth = depth + stride
        else:
            paths = _extend_by_shuffle(shortest, segments, depth)
            depth = depth + stride
        shortest = materialize(paths, "paths")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    by_endpoints = paths.where("source <> destination").groupBy("source", "destination")
    return by_endpoints.agg(F.min("hops").alias("hops"))


def _extend_within_partitions(
    paths: DataFrame, segments: DataFrame, depth: int
) -> DataFrame:
    """Extend the frontier by one step, preserving the partitioning by source to avoid a shuffle."""
    via = when(col("hops") == depth, col("destination"))
    extended = expr("struct(onward AS destination, hops + leg_hops AS hops)")
    candidates = inline(array(struct("destination", "hops"), extended))
    joined = paths.withColumn("via", via).join(segments, "via", "left")
    return _keep_shortest_paths(joined.select("source", candidates))


def _extend_by_shuffle(paths: DataFrame, segments: DataFrame, depth: int) -> DataFrame:
    frontier = paths.where(col("hops") == depth).withColumnRenamed("destination", "via")
    joined = many_to_many_join(frontier, segments, ["via"])
    return _keep_shortest_paths(
        paths.union(joined.selectExpr("source", "onward", "hops + leg_hops"))
    )
