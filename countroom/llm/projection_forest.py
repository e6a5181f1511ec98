"""A random projection forest for maximum inner product search.

Each node splits its points at the median of their projections onto a random direction. Points are
augmented with an extra coordinate that maps them onto a sphere, where maximizing the inner product
with a query is equivalent to minimizing the distance to it (Bachrach et al., 2014).

Trees are organized in groups. Trees in a group share their upper splits, which partition the points
into *branches*, and differ below them. All of a point's leaves in a group therefore lie in one
branch, so a search partitioned by branch shuffles the point once per group rather than per tree.

The sample size limits how many nodes can have their own direction. Lower levels use one direction
per level (Hyvönen et al., 2016) and split at the median of the nearest sampled ancestor.
This lets trees keep splitting their leaves as the table grows, at a roughly constant model size.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from countroom.llm.arrays import segment_ids, reduce_segments, run_bounds

# Number and depth of the subtrees in a branch, chosen so that its leaves fit in a 64-bit mask.
TREES_PER_GROUP = 4
BRANCH_DEPTH = 4


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees in heap layout: the root is 1, and node n has children 2n and 2n + 1.

    Leaf IDs are global to the forest and assigned in tree order.
    """

    radius: float
    directions: np.ndarray  # shape: (trees, sampled nodes, dimensions)
    medians: np.ndarray  # shape: (trees, sampled nodes)
    lower_directions: np.ndarray  # shape: (trees, lower levels, dimensions)
    lower_medians: np.ndarray  # shape: (trees, lower subtree roots, lower levels)

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        trees: int,
        depth: int,
        lower_levels: int = 0,
        seed: int = 0,
    ) -> "ProjectionForest":
        """Fit a forest whose leaves are roughly balanced on the data ``sample`` was drawn from.

        Each tree has ``depth`` sampled levels, then ``lower_levels`` with one direction per level.
        """
        rng = np.random.default_rng(seed)
        n_sampled = 1 << depth
        n_dims = sample.shape[1] + 1
        forest = cls(
            float(np.linalg.norm(sample, axis=1).max()),
            np.zeros((trees, n_sampled, n_dims), np.float32),
            np.zeros((trees, n_sampled), np.float32),
            np.zeros((trees, lower_levels, n_dims), np.float32),
            np.zeros((trees, n_sampled, lower_levels), np.float32),
        )
        points = forest._on_sphere(sample)
        shared_node_limit = forest.width >> BRANCH_DEPTH
        for tree in range(trees):
            points_by_node = {1: points}
            for node in range(1, n_sampled):
                node_points = points_by_node.pop(node)
                is_left = np.ones(len(node_points), bool)
                if len(node_points) > 1:
                    if tree % TREES_PER_GROUP and node < shared_node_limit:
                        forest.directions[tree, node] = forest.directions[
                            tree - 1, node
                        ]
                    else:
                        forest.directions[tree, node] = _random_direction(
                            node_points, rng
                        )
                    projections = node_points @ forest.directions[tree, node]
                    forest.medians[tree, node] = np.median(projections)
                    is_left = projections <= forest.medians[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[is_left],
                    node_points[~is_left],
                )
            if lower_levels:
                forest._grow_lower_levels(tree, list(points_by_node.values()), rng)
        return forest

    @property
    def width(self) -> int:
        """The number of leaves per tree."""
        return self.medians.shape[1] << self.lower_medians.shape[2]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        (n_trees, n_sampled), points = self.medians.shape, self._on_sphere(vectors)
        leaf_ids = np.empty((len(points), n_trees), np.int64)
        for tree in range(n_trees):
            node = np.ones(len(points), np.int64)
            for _ in range(n_sampled.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.directions[tree, node])
                node = 2 * node + (projections > self.medians[tree, node])
            medians = self.lower_medians[tree, node - n_sampled].T
            for is_right in self.lower_directions[tree] @ points.T > medians:
                node = 2 * node + is_right
            leaf_ids[:, tree] = (tree - 1) * self.width + node
        return leaf_ids

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, using one priority queue for all trees.

        A subtree's cost is the sum of squared distances to the splits crossed to reach it.
        """
        (n_trees, n_sampled), n_leaves = self.medians.shape, self.width
        point = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        get_sampled_margin = (self.directions @ point - self.medians).item
        get_projection = (self.lower_directions @ point).item
        get_median = self.lower_medians.item

        def get_lower_margin(tree: int, node: int) -> float:
            level = node.bit_length() - n_sampled.bit_length()
            return get_projection(tree, level) - get_median(
                tree, (node >> level) - n_sampled, level
            )

        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = (
                    get_sampled_margin(tree, node)
                    if node < n_sampled
                    else get_lower_margin(tree, node)
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node

    def branches(
        self, leaf_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group each list of leaves by branch. Return branch IDs, leaf bitmasks and new bounds."""
        n_leaves = self.width
        row_ids = segment_ids(bounds)
        tree, leaf_in_tree = np.divmod(leaf_ids.astype(np.int64), n_leaves)
        branch_in_group, leaf_in_branch = np.divmod(leaf_in_tree, 1 << BRANCH_DEPTH)
        branch_ids = tree // TREES_PER_GROUP * n_leaves + branch_in_group
        leaf_bits = 1 << ((tree % TREES_PER_GROUP << BRANCH_DEPTH) + leaf_in_branch)
        order = np.lexsort((branch_ids, row_ids))
        branch_bounds = run_bounds(row_ids, branch_ids[order])
        masks = reduce_segments(leaf_bits[order], branch_bounds, np.bitwise_or)
        return (
            branch_ids[order[branch_bounds[:-1]]],
            masks,
            np.searchsorted(branch_bounds, bounds),
        )

    def _grow_lower_levels(
        self, tree: int, points_by_node: list[np.ndarray], rng: np.random.Generator
    ) -> None:
        """Fit the lower levels of ``tree`` from the sample points at each lower subtree root."""
        nonempty_nodes = {
            node: points for node, points in enumerate(points_by_node) if len(points)
        }
        residuals = np.concatenate(
            [points - points.mean(axis=0) for points in nonempty_nodes.values()]
        )
        directions = self.lower_directions[tree]
        n_shared_levels = (
            max(len(directions) - BRANCH_DEPTH, 0) if tree % TREES_PER_GROUP else 0
        )
        directions[:n_shared_levels] = self.lower_directions[tree - 1, :n_shared_levels]
        for level in range(n_shared_levels, len(directions)):
            directions[level] = _uncorrelated_direction(
                residuals, directions[:level], rng
            )
        for node, points in nonempty_nodes.items():
            self.lower_medians[tree, node] = np.median(points @ directions.T, axis=0)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = (
            vectors / np.maximum(np.linalg.norm(vectors, axis=1), self.radius)[:, None]
        )
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def iter_shared_leaves(
    left_masks: np.ndarray, right_masks: np.ndarray, tree: int
) -> Iterator[tuple]:
    """Yield the indices into two arrays of a branch's bitmasks for each shared leaf of ``tree``."""
    shared_mask = np.bitwise_or.reduce(left_masks) & np.bitwise_or.reduce(right_masks)
    leaf_bits = 1 << np.arange(tree << BRANCH_DEPTH, (tree + 1) << BRANCH_DEPTH)
    for bit in leaf_bits[leaf_bits & shared_mask != 0]:
        yield np.flatnonzero(left_masks & bit), np.flatnonzero(right_masks & bit)


def _random_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the unit direction between two random points, so that splits adapt to the data.

    Jitter avoids a zero vector when the points are equal.
    """
    first, second = points[rng.choice(len(points), 2, replace=False)]
    direction = first - second + 1e-6 * rng.standard_normal(len(first))
    return direction / np.linalg.norm(direction)


def _uncorrelated_direction(
    residuals: np.ndarray, prev_directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a random direction decorrelated from ``prev_directions`` to keep splits balanced."""
    direction = rng.standard_normal(len(residuals)) @ residuals
    direction -= (
        np.linalg.lstsq(residuals @ prev_directions.T, residuals @ direction)[0]
        @ prev_directions
    )
    direction += 1e-6 * rng.standard_normal(len(direction))
    return direction / np.linalg.norm(direction)
