"""Gradient boosting on squared error, using histograms that Spark aggregates over all training rows.

Row sampling, candidate splits and leaf values match MLlib's `GBTRegressor`, and the result is an MLlib model.
MLlib's own fit caches several new objects per row for every tree. Here the rows stay in `TrainingBlocks`, and only the
smaller child of each split is aggregated, because its sibling's histogram is derived by subtraction from the parent's.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from shelfcast.models.blocks import NodeSplit, BoostingStep, TrainingBlocks
from shelfcast.models.trees import (
    LEAF,
    TOLERANCE,
    Tree,
    to_mllib_model,
    require_finite,
    compute_split_gains,
)


class _Node(NamedTuple):
    rows: float
    weight: float
    residual: float

    @property
    def mean(self) -> float:
        return self.residual / self.weight if self.weight else 0.0


class _Tree(NamedTuple):
    nodes: list[_Node]
    branches: list[NodeSplit]


def fit_boosted_trees(
    df: DataFrame, n_rows: int, estimator: GBTRegressor
) -> GBTRegressionModel:
    """Fit on `bins`, `label` and `weight`. Sampling is positional, so partitioning and row order must be deterministic."""
    blocks = TrainingBlocks(
        df,
        n_rows,
        estimator.getMaxIter(),
        estimator.getSubsamplingRate(),
        estimator.getSeed(),
    )
    trees, weights = [], []
    try:
        for iteration in range(estimator.getMaxIter()):
            tree = _grow_tree(
                blocks, estimator.getMaxDepth(), estimator.getMinInstancesPerNode()
            )
            scale, weight = _get_scale_and_weight(iteration, estimator)
            blocks.advance(
                BoostingStep(
                    tree.branches,
                    scale * weight * np.array([node.mean for node in tree.nodes]),
                )
            )
            trees.append(_scale_tree(tree, scale))
            weights.append(weight)
    finally:
        blocks.release()
    return to_mllib_model(df.sparkSession, trees, weights, blocks.values, estimator)


def _get_scale_and_weight(
    iteration: int, estimator: GBTRegressor
) -> tuple[float, float]:
    """Return (scale, weight). The first tree fits the label; later ones fit twice the residual, weighted by step size."""
    return (2.0, estimator.getStepSize()) if iteration else (1.0, 1.0)


def _grow_tree(blocks: TrainingBlocks, max_depth: int, min_leaf_rows: int) -> _Tree:
    """Grow a tree breadth-first, running one Spark job per level."""
    (root,) = blocks.histograms([], [0])
    require_finite(root)
    nodes, branches, frontier = [_Node(*root[:, 0].sum(axis=1))], [], {0: root}
    for level in range(1, max_depth + 1):
        level_splits = []
        for node, histogram in frontier.items():
            if split := _find_best_split(histogram, min_leaf_rows):
                feature, last_left, children = split
                branches.append(NodeSplit(node, feature, last_left, left := len(nodes)))
                nodes += children
                level_splits.append(
                    (
                        histogram,
                        *sorted((left, left + 1), key=lambda child: nodes[child].rows),
                    )
                )
        if level == max_depth or not level_splits:
            break
        child_histograms = blocks.histograms(
            branches, [smaller for _, smaller, _ in level_splits]
        )
        frontier = {}
        for (parent, smaller, larger), histogram in zip(level_splits, child_histograms):
            frontier |= {
                smaller: histogram,
                larger: (parent - histogram) * (parent[0] > histogram[0]),
            }
    return _Tree(nodes, branches)


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[int, int, list[_Node]] | None:
    """Return the feature, bin code and children of the split that reduces squared error most (the first on ties)."""
    left = histogram.cumsum(axis=2)[:, :, :-1]
    right = histogram[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
    features, codes = np.nonzero(
        (np.minimum(left[0], right[0]) >= min_leaf_rows)
        & (np.minimum(left[1], right[1]) > 0)
    )
    left = left[:, features, codes]
    right = right[:, features, codes]
    gains = compute_split_gains(left, right)
    if not gains.any():
        return None
    best = np.argmax(gains >= gains.max() * (1 - TOLERANCE))
    return (
        int(features[best]),
        int(codes[best]),
        [_Node(*left[:, best]), _Node(*right[:, best])],
    )


def _scale_tree(tree: _Tree, scale: float) -> Tree:
    splits = np.full((len(tree.nodes), 3), LEAF)
    for node, *split in tree.branches:
        splits[node] = split
    return Tree((np.array(tree.nodes) * [1, 1, scale]).T, *splits.T)
