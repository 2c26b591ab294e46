"""A task-local cover tree, and a dual-tree traversal for cosine similarity search.

Vectors are normalized to the unit sphere, where a minimum cosine similarity is equivalent to a
maximum distance. Each level keeps the centres of the level above and adds more until every point
is within the level's radius of a centre; then the radius halves (Beygelzimer, Kakade and Langford,
2006).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from varve.llm.arrays import expand_group_indices, counts_to_offsets, union_sets

# Rounding tolerance for distance bounds, so borderline pairs are decided by their own cosine.
DISTANCE_TOLERANCE = 1e-6

# Start at radius 0.5: two larger balls would span the sphere, so nothing could be pruned.
_RADII = tuple(2.0**-level for level in range(1, 13))
_PAIRS_PER_STEP = 1 << 13
_TOP_NODES_PER_STEP = 128


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to prevent overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length. All vectors must be nonzero."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def farthest_first(normalized: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
    """Run a farthest-first traversal over unit vectors.

    Yields the index of each selected point, its distance to the nearest earlier selection, and
    an array mapping every point to the rank of its nearest earlier selection.
    """
    max_cosine = np.full(len(normalized), -2.0)
    nearest = np.zeros(len(normalized), np.int32)
    for rank in range(len(normalized)):
        point = int(max_cosine.argmin())
        yield point, math.sqrt(max(2 - 2 * max_cosine[point], 0)), nearest
        cosines = normalized @ normalized[point]
        nearest[cosines > max_cosine] = rank
        np.maximum(max_cosine, cosines, out=max_cosine)
        max_cosine[point] = np.inf


def build_cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Build a cover tree and return its insertion order, parents in that order, and level sizes.

    Each level is a prefix of the insertion order. The last level contains every point, regardless
    of how close together they are.
    """
    order, parents, level_sizes = [], [], []
    radii = list(_RADII)
    covering_centres = np.zeros(len(vectors), np.int32)
    for point, distance, nearest in farthest_first(unit_vectors(vectors)):
        while radii and distance <= radii[0]:
            radii.pop(0)
            level_sizes.append(len(order))
            covering_centres = nearest.copy()
        order.append(point)
        parents.append(covering_centres[point])
    return np.array(order), np.array(parents), [*level_sizes, len(order)]


@dataclass(frozen=True)
class _Level:
    """A tree level: each point's ``node``, and each node's ``radius``, ``size`` and child range."""

    node: np.ndarray
    radius: np.ndarray
    size: np.ndarray
    children: np.ndarray
    first_child: np.ndarray


class CoverTree:
    """A tree from :func:`build_cover_tree`. ``vectors`` must be in insertion order."""

    def __init__(
        self, vectors: np.ndarray, parents: np.ndarray, level_sizes: list[int]
    ):
        self.vectors = rescale_vectors(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.unit = self.vectors / np.sqrt(self.squares)[:, None]
        self.levels: list[_Level] = []
        node = np.arange(len(vectors))
        child_count = len(vectors)
        for count in reversed(level_sizes):
            parent = np.concatenate((np.arange(count), parents[count:child_count]))
            node, radius = parent[node], np.zeros(count)
            distances = np.linalg.norm(
                self.unit[count:] - self.unit[node[count:]], axis=1
            )
            np.maximum.at(radius, node[count:], distances)
            children = np.argsort(parent, kind="stable"), counts_to_offsets(
                np.bincount(parent)
            )
            self.levels.insert(0, _Level(node, radius, np.bincount(node), *children))
            child_count = count

    def level(self, depth: int) -> _Level:
        """Return the level at ``depth``. Past the last level, every point is its own only child."""
        return self.levels[min(depth, len(self.levels) - 1)]


class DualTraversal:
    """Finds all point pairs across two trees with cosine similarity at or above a threshold.

    A node pair is pruned if its lower distance bound is too large, and accepted in full if its
    upper distance bound is small enough. Only the remaining pairs are expanded.
    """

    def __init__(self, left_tree: CoverTree, right_tree: CoverTree, threshold: float):
        self._one = left_tree
        self._other = right_tree
        self._threshold = threshold
        self._reach = cosine_to_distance(threshold)

    def linked_nodes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(depth, left, right)`` for fully linked node pairs, covering each link once."""
        left_radii = self._one.level(0).radius
        right_radii = self._other.level(0).radius
        centres = self._other.unit[: len(right_radii)]
        for start in range(0, len(left_radii), _TOP_NODES_PER_STEP):
            radius = left_radii[start : start + _TOP_NODES_PER_STEP, None]
            cosines = self._one.unit[start : start + len(radius)] @ centres.T
            search_radius = (
                self._reach + radius + right_radii.max() + DISTANCE_TOLERANCE
            )
            candidates = np.flatnonzero(cosines >= 1 - search_radius**2 / 2)
            left, right = np.divmod(candidates, len(right_radii))
            lower_bound = (
                cosine_to_distance(cosines.ravel()[candidates])
                - radius[left, 0]
                - right_radii[right]
            )
            in_range = lower_bound <= self._reach + DISTANCE_TOLERANCE
            yield from self._descend(0, left[in_range] + start, right[in_range])

    def summary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's link count and component root, with the left tree's points first."""
        trees = (self._one, self._other)
        offset = len(self._one.unit)
        total = offset + len(self._other.unit)
        links = np.zeros(total, np.int64)
        roots = np.arange(total)
        links_by_depth = {}
        for depth, left, right in self.linked_nodes():
            node_links = links_by_depth.setdefault(depth, np.zeros(total, np.int64))
            np.add.at(node_links, left, self._other.level(depth).size[right])
            np.add.at(node_links, right + offset, self._one.level(depth).size[left])
            union_sets(roots, left, right + offset)
        for depth, node_links in links_by_depth.items():
            left_nodes, right_nodes = (tree.level(depth).node for tree in trees)
            node = np.concatenate((left_nodes, right_nodes + offset))
            links += node_links[node]
            linked = np.flatnonzero(node_links[node])
            union_sets(roots, linked, node[linked])
        return links, roots

    def _descend(
        self, depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        left_level = self._one.level(depth)
        right_level = self._other.level(depth)
        for start in range(0, len(left_nodes), _PAIRS_PER_STEP):
            left, right = (
                side[start : start + _PAIRS_PER_STEP]
                for side in (left_nodes, right_nodes)
            )
            products = np.einsum(
                "ij,ij->i", self._one.vectors[left], self._other.vectors[right]
            )
            cosine = products / np.sqrt(
                self._one.squares[left] * self._other.squares[right]
            )
            distance = cosine_to_distance(cosine)
            radius_sum = left_level.radius[left] + right_level.radius[right]

            is_leaf_pair = (left_level.size[left] == 1) & (right_level.size[right] == 1)
            all_in_range = distance + radius_sum <= self._reach - DISTANCE_TOLERANCE
            linked = np.where(is_leaf_pair, cosine >= self._threshold, all_in_range)
            if linked.any():
                yield depth, left[linked], right[linked]
            undecided = (
                ~is_leaf_pair
                & ~linked
                & (distance - radius_sum <= self._reach + DISTANCE_TOLERANCE)
            )
            for children, partners in _expand_node_pairs(
                left_level, left[undecided], right[undecided]
            ):
                for right_children, left_children in _expand_node_pairs(
                    right_level, partners, children
                ):
                    yield from self._descend(depth + 1, left_children, right_children)


def _expand_node_pairs(
    level: _Level, nodes: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each node's children with the node's partner, in batches of bounded size."""
    if not len(nodes):
        return
    counts = np.diff(level.first_child)[nodes]
    boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_STEP)) + 1
    for batch in np.split(np.arange(len(nodes)), boundaries):
        pair, offset = expand_group_indices(counts[batch])
        yield level.children[level.first_child[nodes[batch]][pair] + offset], partners[
            batch
        ][pair]
