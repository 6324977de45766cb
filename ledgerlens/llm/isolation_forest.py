"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Points lie in the unit cube. Split thresholds are sampled from a node's full bounding box rather than
the range of its training points. A new point far from the training data is therefore isolated in an
empty leaf instead of following the same path as the outermost training point.
"""

from dataclasses import dataclass

import numpy as np

MAX_TREE_DEPTH = 12


def average_path_length(num_points: int) -> float:
    """Return the expected number of additional random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row, where node ``n`` has children ``2n`` and ``2n + 1``.

    Thresholds at and below a leaf are infinite, so traversal follows the left child down to the last level.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        shape = (trees, 2 << MAX_TREE_DEPTH)
        features = np.zeros(shape, np.int8)
        splits = np.full(shape, np.inf, np.float32)
        forest = cls(
            features,
            splits,
            np.zeros(shape, np.float32),
            average_path_length(sample_size),
        )
        for tree in range(trees):
            root_bounds = np.tile([0.0, 1.0], (points.shape[1], 1))
            stack = [
                (
                    1,
                    points[rng.choice(len(points), sample_size, replace=False)],
                    root_bounds,
                )
            ]
            while stack:
                node, node_points, bounds = stack.pop()
                depth = node.bit_length() - 1
                if depth == MAX_TREE_DEPTH or not len(node_points):
                    forest.path_lengths[tree, node << (MAX_TREE_DEPTH - depth)] = (
                        depth + average_path_length(len(node_points) + 1)
                    )
                    continue
                features[tree, node] = feature = rng.integers(len(bounds))
                left_bounds = bounds.copy()
                right_bounds = bounds.copy()
                splits[tree, node] = left_bounds[feature, 1] = right_bounds[
                    feature, 0
                ] = rng.uniform(*bounds[feature])
                is_above = node_points[:, feature] > splits[tree, node]
                stack += [
                    (2 * node, node_points[~is_above], left_bounds),
                    (2 * node + 1, node_points[is_above], right_bounds),
                ]
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1], higher for shorter paths. All are 0 if trained on fewer than two points."""
        if not self.usual_length:
            return np.zeros(len(points))
        total_lengths = np.zeros(len(points))
        flat_values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(MAX_TREE_DEPTH):
                nodes = 2 * nodes + (
                    flat_values[row_offsets + features[nodes]] > splits[nodes]
                )
            total_lengths += path_lengths[nodes]
        return np.exp2(-total_lengths / len(self.splits) / self.usual_length)
