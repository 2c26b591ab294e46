"""Near-duplicate embedding detection: a cosine similarity self-join by dual cover tree traversal.

The upper tree is stored as one table per level. Oversized nodes are split around well-separated
centres until each fits in a task; these leaf partitions are called cells. Joins expand node pairs
level by level, pruning them by covering radius. Each remaining cell pair goes to a task, which
continues the search in the cells' local cover trees. Dense clusters of near duplicates are accepted
at node level, so their links are counted without being materialized.

The result is exact, but the cost depends on the data. Pruning works well on clustered vectors and
not at all on vectors spread uniformly over many dimensions, where work is quadratic in the row
count. Vector storage stays linear, because tasks read the cells from a single stored copy.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    split,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from varve.llm.batches import MEGABYTE, limit_arrow_batches
from varve.llm.columns import uniform
from varve.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTraversal,
    cosine_to_distance,
    farthest_first,
    build_cover_tree,
    unit_vectors,
)
from varve.llm.tables import join_lookup_table, store
from varve.operators.graph import connected_components
from varve.session import checkpoint, get_shuffle_partitions

DEFAULT_COSINE_THRESHOLD = 0.9

_MAX_CHILDREN = 32
_CANDIDATE_CENTRES = 256
_BLOCK_BYTES = 32 * MEGABYTE
_CELL_SCHEMA = "node string, points array<long>, parents array<int>, levels array<int>, vectors binary"
_LINK_SCHEMA = "point long, links long, partner long"


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    cell_values: int = 1 << 18,
) -> DataFrame:
    """Group ``embeddings`` (``vec_id``, ``embedding``) by cosine similarity.

    Two rows are linked if their cosine, computed in double precision, is at least ``threshold``.
    Returns each row's ``vec_id``, ``n_links`` (its number of direct links), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Only vectors of the same dimension are compared. Each row is a separate point, so duplicate
    rows link to each other. A null id is kept only if its component has no non-null id. Other
    columns are ignored. ``cell_values`` limits the total number of vector elements per cell.
    """
    limit_arrow_batches(embeddings.sparkSession)
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vector = when(
        is_finite & exists(vector, lambda value: value != 0), vector
    ).alias("vector")
    point_id = monotonically_increasing_id().alias("point")
    rows = store(embeddings.select(point_id, "vec_id", valid_vector), "vectors")

    points, levels = _partition_into_cells(
        rows.where("vector IS NOT NULL").drop("vec_id"), cell_values
    )
    cell_pairs, accepted = _prune_node_pairs(levels, threshold)
    matches = _traverse_cell_pairs(points, cell_pairs, threshold)
    if accepted:
        matches = matches.union(
            _link_accepted_nodes(points, reduce(DataFrame.union, accepted))
        )
    links = store(matches, "links")

    roots = connected_components(links.select("point", "partner")).toDF("point", "root")
    link_counts = links.groupBy("point").agg((F.sum("links") - 1).alias("n_links"))
    joined = (
        rows.drop("vector")
        .join(link_counts, "point", "left")
        .join(roots, "point", "left")
    )
    with_roots = store(
        joined.withColumn("root", coalesce("root", "point")), "vector-roots"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    return join_lookup_table(
        with_roots, store(component_ids, "vector-groups"), ["root"], "inner"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _partition_into_cells(
    points: DataFrame, cell_values: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their cell as ``node``, and each level's nodes from the top down.

    A node's id is its path, starting with the dimension of its vectors. A node that is not split
    appears as its own child in the next level.
    """
    node, size = col("node"), col("size")
    capacity = ceil(cell_values / substring_index(node, "/", 1).cast("int"))
    pending = points.withColumns(
        {"node": F.size("vector").cast("string"), "distance": lit(2.0)}
    )
    roots = _summarize_nodes(pending).withColumn(
        "centre", lit(None).cast("array<double>")
    )
    levels = [store(roots.withColumn("parent", node), "nodes")]
    finalized = []
    for depth in count():
        pending = pending.select("node", "point", "vector")
        oversized = levels[-1].where(size > capacity)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending), levels
        oversized = oversized.select(
            "node", "size", ceil(size / capacity).alias("parts")
        )
        finalized.append(join_lookup_table(pending, oversized, ["node"], "left_anti"))
        pending, centres = _split_nodes(
            join_lookup_table(pending, oversized, ["node"], "inner"), depth
        )
        children = _summarize_nodes(pending).join(centres, "node")
        unsplit = levels[-1].where(size <= capacity).withColumn("parent", node)
        levels.append(store(children.unionByName(unsplit), "nodes"))


def _summarize_nodes(points: DataFrame) -> DataFrame:
    return points.groupBy("node").agg(
        F.count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.min("point").alias("point"),
    )


def _split_nodes(points: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Select centres from a sample of each node's points and assign every point to the nearest."""
    is_candidate = uniform(col("point"), lit(depth)) * col("size") < _CANDIDATE_CENTRES
    candidates = points.where(is_candidate).groupBy("node")
    centres = store(
        candidates.applyInArrow(
            _select_centres,
            "node string, parts long, child string, centre array<double>",
        ),
        "centres",
    )
    salt = pmod(xxhash64("point"), col("parts"))
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    groups = points.withColumn("part", salt).groupBy("node", "part")
    cogrouped = groups.cogroup(
        centres.withColumn("part", all_salts).groupBy("node", "part")
    )
    schema = "node string, point long, vector array<double>, distance double"
    child_centres = centres.select(
        col("node").alias("parent"), col("child").alias("node"), "centre"
    )
    return (
        store(cogrouped.applyInArrow(_assign_to_centres, schema), "divided"),
        child_centres,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _select_centres(candidates: pa.Table) -> pa.Table:
    normalized = unit_vectors(_to_matrix(candidates["vector"]))
    node = candidates["node"][0].as_py()
    parts = candidates["parts"][0].as_py()
    selected = islice(farthest_first(normalized), min(2 * parts, _MAX_CHILDREN))
    return pa.Table.from_pylist(
        [
            {
                "node": node,
                "parts": parts,
                "child": f"{node}/{index}",
                "centre": normalized[point],
            }
            for index, (point, _, _) in enumerate(selected)
        ]
    )


def _assign_to_centres(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Assign points to the nearest centre. Jitter spreads exact duplicates across tied centres."""
    if not len(points):
        return pa.table({})
    normalized = unit_vectors(_to_matrix(points["vector"]))
    centre_vectors = _to_matrix(centres["centre"])
    seed = [points["point"].to_numpy().min(), len(points["node"][0].as_py())]
    jitter = np.random.default_rng(seed).uniform(
        0, 1e-12, (len(normalized), len(centre_vectors))
    )
    nearest = (normalized @ centre_vectors.T + jitter).argmax(axis=1)
    return pa.table(
        {
            "node": centres["child"].take(nearest),
            "point": points["point"],
            "vector": points["vector"],
            "distance": np.linalg.norm(normalized - centre_vectors[nearest], axis=1),
        }
    )


def _prune_node_pairs(
    levels: list[DataFrame], threshold: float
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the cell pairs left undecided by pruning, and each level's fully linked node pairs."""
    max_distance = float(cosine_to_distance(threshold))
    left = col("one")
    right = col("other")
    radius_sum = left.radius + right.radius
    all_in_range = col("distance") + radius_sum <= max_distance - DISTANCE_TOLERANCE
    pairs = levels[0].select(col("node").alias("a"), col("node").alias("b"))
    accepted = []
    for nodes in levels[1:]:
        node_struct = struct("node", "size", "radius", "point", "centre")
        children = (
            pairs.join(
                nodes.select(col("parent").alias("a"), node_struct.alias("one")), "a"
            )
            .join(
                nodes.select(col("parent").alias("b"), node_struct.alias("other")), "b"
            )
            .where((col("a") != col("b")) | (left.node <= right.node))
            .withColumn(
                "distance", coalesce(_distance(left.centre, right.centre), lit(0.0))
            )
            .where(col("distance") - radius_sum <= max_distance + DISTANCE_TOLERANCE)
            .withColumns(
                {side: col(side).dropFields("centre") for side in ("one", "other")}
            )
        )
        candidates = store(children, "node-pairs")
        accepted.append(candidates.where(all_in_range))
        pairs = candidates.where(~all_in_range).select(
            left.node.alias("a"), right.node.alias("b")
        )
    return pairs, accepted


def _distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _link_accepted_nodes(points: DataFrame, accepted: DataFrame) -> DataFrame:
    """Expand fully linked node pairs into per-point link counts and connected component edges."""
    reversed_pairs = accepted.where("one.node <> other.node").select("other", "one")
    symmetric_pairs = accepted.select("one", "other").union(reversed_pairs)
    node_links = symmetric_pairs.groupBy("one.node").agg(
        F.sum("other.size").alias("links"), F.min("other.point").alias("partner")
    )
    depths = explode(sequence(lit(1), F.size(split("node", "/")))).alias("depth")
    ancestor = expr("substring_index(node, '/', depth)").alias("node")
    ancestors = points.select("point", "node", depths).select("point", ancestor)
    point_links = join_lookup_table(
        ancestors, store(node_links, "node-links"), ["node"], "inner"
    ).drop("node")
    return point_links.union(accepted.select("one.point", lit(0), "other.point"))


def _traverse_cell_pairs(
    points: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Run the dual-tree traversal on each pair of cells.

    Uses a block nested loop join: each task reads two blocks of cells and filters to the candidate
    pairs between them. An equi-join would shuffle a copy of a cell for every pair it belongs to.
    """
    cells = store(
        points.groupBy("node").applyInArrow(_build_cell_tree, _CELL_SCHEMA), "cells"
    )
    cell_count, total_bytes = cells.agg(F.count("*"), F.sum(length("vectors"))).first()
    min_blocks = min(
        cell_count, math.isqrt(get_shuffle_partitions(points.sparkSession))
    )
    block_count = max((total_bytes or 0) // _BLOCK_BYTES + 1, min_blocks)
    partners = pairs.groupBy(col("b").alias("node")).agg(
        collect_list("a").alias("partners")
    )
    with_partners = cells.select("node", struct("*").alias("cell")).join(
        partners, "node", "left"
    )
    blocks = checkpoint(with_partners.repartition(block_count))
    right_cells = blocks.select(col("cell").alias("other"), "partners")
    left_cells = blocks.select(col("cell").alias("one")).hint("shuffle_replicate_nl")
    is_candidate = array_contains("partners", col("one.node"))
    cell_pairs = right_cells.join(left_cells, is_candidate).select("one", "other")
    return cell_pairs.mapInArrow(
        partial(_search_cells, threshold=threshold), _LINK_SCHEMA
    )


def _build_cell_tree(points: pa.Table) -> pa.Table:
    vectors = _to_matrix(points["vector"])
    order, parents, level_sizes = build_cover_tree(vectors)
    return pa.table(
        {
            "node": points["node"][:1],
            "points": [points["point"].to_numpy()[order]],
            "parents": [parents],
            "levels": [np.array(level_sizes, np.int32)],
            "vectors": [vectors[order].tobytes()],
        }
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked point's link count, including self-links, and its local component root."""
    for left, right in (pair for batch in batches for pair in zip(*batch.columns)):
        ids = [cell["points"].values.to_numpy() for cell in (left, right)]
        links, roots = DualTraversal(
            _deserialize_tree(left), _deserialize_tree(right), threshold
        ).summary()
        points = np.concatenate(ids)
        linked = np.flatnonzero(links)
        if left["node"] == right["node"]:
            linked = linked[linked < len(ids[0])]
        yield pa.record_batch(
            {
                "point": points[linked],
                "links": links[linked],
                "partner": points[roots[linked]],
            }
        )


def _deserialize_tree(cell: pa.StructScalar) -> CoverTree:
    parents = cell["parents"].values.to_numpy()
    vectors = np.frombuffer(cell["vectors"].as_py()).reshape(len(parents), -1)
    return CoverTree(vectors, parents, cell["levels"].as_py())
