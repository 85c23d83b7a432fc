"""Histogram-based random forest training over all rows, with one Spark job per depth level across all trees.

Candidate splits and leaf values match MLlib's `RandomForestRegressor`, and the result is an MLlib model.
MLlib stores a bootstrap count and a node ID for every row and tree, and every task shuffles every bin of every node.
Here both are recomputed on each pass, and tasks shuffle only non-empty bins. Rows are range-partitioned by demand,
so most nodes receive rows from only a few tasks. Only the selected splits are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.blocks import (
    Block,
    Histogram,
    HistogramAccumulator,
    merge_histograms,
    cache_blocks,
)
from shelfcast.models.trees import (
    LEAF,
    TOLERANCE,
    Tree,
    to_mllib_model,
    require_finite,
    compute_split_gains,
)
from shelfcast.operators.features import MODEL_FEATURES

DEMAND_LEVEL_INDEX = MODEL_FEATURES.index("roll_mean_14")
MAX_ROWS_PER_TASK = 1_000_000
# Each task builds histograms for this many nodes at a time and emits them in groups.
NODES_PER_PASS = 2048
NODES_PER_GROUP = 32
GROUPS_PER_TASK = 128
DRAW_BITS = 16
MAX_DRAWS = 16


class PoissonBootstrap:
    """Bootstrap sampler that derives per-tree Poisson sample counts from each row's seeded hash (`ticket`)."""

    def __init__(self, estimator: RandomForestRegressor):
        self._seed = estimator.getSeed()
        mean = estimator.getSubsamplingRate()
        pmf = [
            math.exp(-mean) * mean**count / math.factorial(count)
            for count in range(MAX_DRAWS)
        ]
        self._counts = (
            np.cumsum(pmf)
            .searchsorted((np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS)
            .astype(np.uint8)
        )
        self._multipliers = np.random.PCG64(self._seed % 2**64).random_raw(
            estimator.getNumTrees()
        ) | np.uint64(1)

    def with_ticket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "ticket", F.xxhash64(F.lit(self._seed), F.monotonically_increasing_id())
        )

    def draws(self, tree_id: int, row_hashes: np.ndarray) -> np.ndarray:
        buckets = row_hashes.view(np.uint64) * self._multipliers[tree_id] >> np.uint64(
            64 - DRAW_BITS
        )
        return self._counts.take(buckets.view(np.int64))


class _LevelSplits(NamedTuple):
    """The splits of a tree's nodes at one depth. Children of the split nodes form the next level, in order."""

    feature: np.ndarray
    last_left: np.ndarray


def fit_random_forest(
    df: DataFrame, count: int, estimator: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Fit a random forest on `count` rows of `bins`, `label` and `weight`.

    Rows are sampled by position, so their partitioning and order must be deterministic.
    """
    spark = df.sparkSession
    bootstrap = PoissonBootstrap(estimator)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(count / MAX_ROWS_PER_TASK / num_cores)
    train_df = bootstrap.with_ticket(df).repartitionByRange(
        num_tasks, F.col("bins")[DEMAND_LEVEL_INDEX], "ticket"
    )
    blocks, bin_values = cache_blocks(train_df, ["ticket"], np.concatenate, num_tasks)
    try:
        trees = _grow_trees(
            blocks, np.cumsum([0, *map(len, bin_values)]), bootstrap, estimator
        )
    finally:
        blocks.unpersist()
    return to_mllib_model(spark, trees, [1.0] * len(trees), bin_values, estimator)


def _grow_trees(
    blocks: RDD,
    starts: np.ndarray,
    bootstrap: PoissonBootstrap,
    estimator: RandomForestRegressor,
) -> list[Tree]:
    levels, stats = (
        {tree_id: [] for tree_id in range(estimator.getNumTrees())} for _ in range(2)
    )
    find_splits = partial(
        _find_best_splits,
        starts,
        estimator.getMinInstancesPerNode() if estimator.getMaxDepth() else math.inf,
    )
    for _ in range(max(estimator.getMaxDepth(), 1)):
        growing = {
            tree_id: splits
            for tree_id, splits in levels.items()
            if _count_open_nodes(splits)
        }
        if not growing:
            break
        groups = {
            tree_id: range(0, _count_open_nodes(splits), NODES_PER_GROUP)
            for tree_id, splits in growing.items()
        }
        num_tasks = max(
            blocks.context.defaultParallelism,
            sum(map(len, groups.values())) // GROUPS_PER_TASK,
        )
        histograms = blocks.mapPartitions(
            partial(_histograms, starts, bootstrap, growing, NODES_PER_PASS)
        )
        best_splits = _collect_and_clean_shuffle(
            histograms.groupByKey(num_tasks).mapValues(find_splits)
        )
        for tree_id, offsets in groups.items():
            feature, last_left, node_stats, child_stats = map(
                np.hstack, zip(*(best_splits[tree_id, offset] for offset in offsets))
            )
            require_finite(node_stats)
            stats[tree_id] += (
                [child_stats] if levels[tree_id] else [node_stats, child_stats]
            )
            levels[tree_id] = [*levels[tree_id], _LevelSplits(feature, last_left)]
    return [
        _assemble_tree(levels[tree_id], np.hstack(stats[tree_id])) for tree_id in levels
    ]


def _collect_and_clean_shuffle(splits_rdd: RDD) -> dict:
    """Collect the splits and delete their shuffle files, which Spark would otherwise keep until garbage collection."""
    best_splits = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies(blocking=True)
    return best_splits


def _assemble_tree(levels: Sequence[_LevelSplits], node_stats: np.ndarray) -> Tree:
    leaf_level = np.full(_count_open_nodes(levels), LEAF)
    feature, last_left = map(
        np.hstack, zip(*levels, _LevelSplits(leaf_level, leaf_level))
    )
    return Tree(
        node_stats,
        feature,
        last_left,
        np.where(feature == LEAF, LEAF, 2 * np.cumsum(feature != LEAF) - 1),
    )


def _count_open_nodes(levels: Sequence[_LevelSplits]) -> int:
    return 2 * int(np.count_nonzero(levels[-1].feature != LEAF)) if levels else 1


def _iter_routing_tables(
    levels: Sequence[_LevelSplits],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's split features, threshold bin codes and left child indices.

    An extra sentinel node receives rows that have already reached a leaf.
    """
    for feature, last_left in levels:
        is_split = np.append(feature != LEAF, False)
        yield (
            np.append(feature, 0) * is_split,
            np.where(is_split, np.append(last_left, 0), np.iinfo(np.int32).max).astype(
                np.int32
            ),
            2 * np.where(is_split, np.cumsum(is_split) - 1, is_split.sum()),
        )


def _route_rows(
    codes: np.ndarray, routing_tables: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    row_ids = np.arange(codes.shape[1])
    node_ids = np.zeros_like(row_ids)
    for feature, last_left, left_child in routing_tables:
        row_codes = codes.take((feature * len(row_ids)).take(node_ids) + row_ids)
        node_ids = left_child.take(node_ids) + (row_codes > last_left.take(node_ids))
    return node_ids


def _histograms(
    starts: np.ndarray,
    bootstrap: PoissonBootstrap,
    growing: Mapping[int, Sequence[_LevelSplits]],
    nodes_per_pass: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[tuple[int, int], Histogram]]:
    """Yield one partition's partial histograms for all open nodes, keyed by tree ID and the group's first node."""
    blocks = [block._replace(codes=np.stack(block.codes)) for block in blocks]
    num_slots = min(nodes_per_pass, max(map(_count_open_nodes, growing.values())))
    acc = HistogramAccumulator(starts, num_slots + 1)
    for tree_id, levels in growing.items():
        routes = list(_iter_routing_tables(levels))
        num_nodes = _count_open_nodes(levels)
        for pass_start in range(0, num_nodes, num_slots):
            pass_end = min(pass_start + num_slots, num_nodes)
            node_slots = np.full(num_nodes + 1, num_slots)
            node_slots[pass_start:pass_end] = np.arange(pass_end - pass_start)
            for block in blocks:
                sample_counts = bootstrap.draws(tree_id, block.draws)
                row_ids = np.flatnonzero(sample_counts > 0)
                codes = block.codes.take(row_ids, axis=1)
                count = sample_counts.take(row_ids).astype(float)
                weight = (
                    None if block.weight is None else count * block.weight.take(row_ids)
                )
                acc.add(
                    node_slots.take(_route_rows(codes, routes)),
                    codes,
                    count,
                    weight,
                    block.residual.take(row_ids),
                )
            for group_start in range(pass_start, pass_end, NODES_PER_GROUP):
                group = slice(
                    group_start - pass_start,
                    min(group_start + NODES_PER_GROUP, pass_end) - pass_start,
                )
                if acc.has_rows(group) or not levels:
                    yield (tree_id, group_start), acc.drain(group)


def _find_best_splits(
    starts: np.ndarray, min_leaf_rows: float, parts: Iterable[Histogram]
) -> tuple[np.ndarray, ...]:
    """Find the split that reduces squared error the most for each node, choosing the first on ties.

    Return the split features, threshold bin codes, node statistics, and child statistics for the nodes that split.
    """
    histograms = merge_histograms(parts)
    num_bins = starts[-1]
    node_ids = np.arange(histograms.shape[1])
    flat_stats = histograms.reshape(3, -1)
    nonempty_bins = np.flatnonzero(flat_stats[0] > 0)
    for start, end in zip(starts, starts[1:]):
        histograms[:, :, start:end] = histograms[:, :, start:end].cumsum(axis=2)

    bin_features = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    offset_to_last_bin = starts[bin_features + 1] - 1 - np.arange(num_bins)

    def get_child_stats(split_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left_stats = flat_stats.take(split_bins, axis=1)
        return (
            left_stats,
            flat_stats.take(
                split_bins + offset_to_last_bin.take(split_bins % num_bins), axis=1
            )
            - left_stats,
        )

    left, right = get_child_stats(nonempty_bins)
    is_valid = (np.minimum(left[0], right[0]) >= min_leaf_rows) & (
        np.minimum(left[1], right[1]) > 0
    )
    gains = np.zeros((len(node_ids), num_bins))
    gains.put(
        nonempty_bins[is_valid],
        compute_split_gains(
            left.compress(is_valid, axis=1), right.compress(is_valid, axis=1)
        ),
    )
    max_gain = gains.max(axis=1)
    best_bin = (gains >= max_gain[:, None] * (1 - TOLERANCE)).argmax(axis=1)
    is_split = max_gain > 0
    child_stats = np.stack(
        get_child_stats((node_ids * num_bins + best_bin)[is_split]), axis=2
    ).reshape(3, -1)
    node_stats = histograms[:, :, starts[1] - 1].copy()
    return (
        np.where(is_split, bin_features[best_bin], LEAF),
        best_bin - starts[bin_features[best_bin]],
        node_stats,
        child_stats,
    )
