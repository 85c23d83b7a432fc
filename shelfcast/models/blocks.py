"""Training data cached as compact columnar blocks, and the Spark job that aggregates their histograms.

A row takes about 50 bytes and needs no JVM object. Task result size scales with the number of bins, not rows.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shelfcast.storage.shipping import ship_library

ROWS_PER_BLOCK = 60_000
# Boosting launches new tasks for every level of every tree, and each launch costs as much as scanning many rows.
ROWS_WORTH_A_TASK = 500_000
TREES_PER_REWRITE = 8
MAX_MERGE_FAN_IN = 32
DRAWS_PER_WORD = 30


class NodeSplit(NamedTuple):
    """A split of `node`: rows whose `feature` bin code is at most `last_left` go to `left`, the rest to `left + 1`."""

    node: int
    feature: int
    last_left: int
    left: int


class BoostingStep(NamedTuple):
    """A fitted tree's splits and each node's contribution to the prediction."""

    branches: Sequence[NodeSplit]
    outputs: np.ndarray


class Block(NamedTuple):
    """A block of rows. `codes` holds the dictionary-encoded features and `draws` the row sample for each tree."""

    codes: list[np.ndarray]
    residual: np.ndarray
    weight: np.ndarray | None
    draws: np.ndarray


class Histogram(NamedTuple):
    """One task's sparse histogram: a bitmap over nodes and bins, and the statistics of the non-empty bins."""

    shape: tuple[int, int]
    filled: np.ndarray
    rows: np.ndarray
    weight: np.ndarray | None
    total: np.ndarray


class HistogramAccumulator:
    """Accumulates a task's histograms, one per slot. Each concatenates all features' bins at the offsets in `starts`.

    The count and weighted residual are packed into a complex number, so that one operation updates both.
    """

    def __init__(self, starts: np.ndarray, slots: int):
        self._starts = starts
        self._sums = np.zeros((slots, starts[-1]), complex)
        self._weights: np.ndarray | None = None

    def add(
        self,
        slot_idx: np.ndarray,
        codes: Sequence[np.ndarray],
        count: np.ndarray | float,
        weight: np.ndarray | None,
        residual: np.ndarray,
    ) -> None:
        """Add each row `count` times. `weight` is the total across those repeats and defaults to `count` if None."""
        if weight is not None and self._weights is None:
            self._weights = self._sums.real.copy()
        weight = count if weight is None else weight
        if self._weights is not None:
            # An unpickled array has its own dtype instance, which makes `np.add.at` about 40x slower.
            weight = np.full(len(slot_idx), weight, float)
        slot_offsets = slot_idx * self._starts[-1]
        updates = np.empty(len(slot_idx), complex)
        updates.real, updates.imag = count, weight * residual
        for start, feature_codes in zip(self._starts, codes):
            bins = slot_offsets + feature_codes
            np.add.at(self._sums.ravel()[start:], bins, updates)
            if self._weights is not None:
                np.add.at(self._weights.ravel()[start:], bins, weight)

    def has_rows(self, slots: slice) -> bool:
        return self._sums[slots, : self._starts[1]].any()

    def drain(self, slots: slice = slice(None)) -> Histogram:
        """Return the histogram for `slots` and reset them."""
        non_empty = self._sums[slots].real > 0
        bins = np.flatnonzero(non_empty)

        def take_and_reset(stats: np.ndarray) -> np.ndarray:
            values = stats[slots].take(bins)
            stats[slots].put(bins, 0)
            return values

        sums = take_and_reset(self._sums)
        weight = None if self._weights is None else take_and_reset(self._weights)
        counts = sums.real.astype(np.min_scalar_type(int(sums.real.max(initial=0))))
        return Histogram(
            non_empty.shape, np.packbits(non_empty), counts, weight, sums.imag.copy()
        )


def merge_histograms(histograms: Iterable[Histogram]) -> np.ndarray:
    """Sum the count, weight and weighted residual across histograms, indexed by statistic, node and bin."""
    totals = np.zeros((3, *next(iter(histograms)).shape))
    for _, bitmap, counts, weight, residual_sum in histograms:
        bins = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        for stat, updates in zip(
            totals.reshape(3, -1),
            (counts, counts if weight is None else weight, residual_sum),
        ):
            stat[bins] += updates
    return totals


def cache_blocks(
    rows: DataFrame, draws: Sequence[str], pack: Callable, n_partitions: int
) -> tuple[RDD, list[np.ndarray]]:
    """Cache rows of `bins`, `label` and `weight` as blocks. Return them and each feature's sorted distinct values.

    `pack` combines the results of the SQL expressions `draws` into one array. The input is scanned once: each block is
    first dictionary-encoded locally, then remapped once the global dictionary is known.
    """
    ship_library(rows.sparkSession)
    training_df = rows.selectExpr(
        "bins", "double(label) AS label", "double(weight) AS weight", *draws
    )
    serialized = training_df.mapInArrow(
        partial(_batches_to_blocks, partial(_serialize_block, pack)), "block binary"
    ).rdd
    staged = (
        serialized.coalesce(n_partitions)
        .map(lambda row: pickle.loads(row.block))
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        values = staged.keys().treeReduce(
            lambda acc, x: list(map(np.union1d, acc, x)), _merge_depth(staged)
        )
        blocks = staged.map(partial(_remap_bin_codes, values)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        blocks.count()
    finally:
        staged.unpersist()
    return blocks, values


class TrainingBlocks:
    """Cached rows of `bins`, `label` and `weight` with their current boosting residuals. Call `release` after use."""

    def __init__(
        self, rows: DataFrame, count: int, trees: int, row_share: float, seed: int
    ):
        # These seeds make each tree sample the same rows as it would in MLlib.
        sample_exprs = {
            f"draw_{tree}": f"int(rand({seed + 1 + tree}) < {row_share}D)"
            for tree in range(trees)
        }
        flagged_df = rows.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in sample_exprs.items())
        )
        n_partitions = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(count / ROWS_WORTH_A_TASK),
        )
        blocks, self.values = cache_blocks(
            flagged_df,
            list(_pack_bits_sql(list(sample_exprs))),
            partial(_unpack_sample_masks, trees),
            n_partitions,
        )
        self._cached = [blocks]
        self._merge_depth = _merge_depth(blocks)
        self._steps: tuple[BoostingStep, ...] = ()

    def histograms(
        self, branches: Sequence[NodeSplit], nodes: Sequence[int]
    ) -> np.ndarray:
        """Sum count, weight and weighted residual over the next tree's sample, by node, statistic, feature and bin."""
        n_bins = np.array([len(values) for values in self.values])
        build_histograms = partial(
            _histograms, np.cumsum([0, *n_bins]), self._steps, branches, nodes
        )
        partial_histograms = self._cached[-1].mapPartitions(
            partial(_run_with_frozen_gc, build_histograms)
        )
        totals = partial_histograms.treeReduce(np.add, self._merge_depth).swapaxes(0, 1)
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        padded = np.zeros((len(nodes), 3, len(n_bins), n_bins.max()))
        padded[:, :, np.arange(n_bins.max()) < n_bins[:, None]] = totals
        return padded

    def advance(self, step: BoostingStep) -> None:
        """Subtract a tree's output from the residuals. Replaying a few trees is cheaper than re-caching after each."""
        self._steps += (step,)
        if len(self._steps) == TREES_PER_REWRITE:
            updated = self._cached[-1].map(partial(_after, self._steps))
            self._cached.append(updated.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self._steps = ()

    def release(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()


def _merge_depth(blocks: RDD) -> int:
    return 1 if blocks.getNumPartitions() <= MAX_MERGE_FAN_IN else 2


def _run_with_frozen_gc(work: Callable, blocks: Iterable[Block]) -> Iterator:
    _freeze_gc()
    return work(blocks)


@cache
def _freeze_gc() -> None:
    """Exclude loaded libraries from the worker's per-task GC, which would otherwise take as long as the task."""
    gc.collect()
    gc.freeze()


def _pack_bits_sql(bit_columns: Sequence[str]) -> Iterator[str]:
    """Yield SQL that bit-packs 0/1 columns. Sending a value to Python costs far more than generating it."""
    for start in range(0, len(bit_columns), DRAWS_PER_WORD):
        shifted = (
            f"shiftleft({name}, {bit})"
            for bit, name in enumerate(bit_columns[start : start + DRAWS_PER_WORD])
        )
        yield f"{' | '.join(shifted)} AS word_{start}"


def _unpack_sample_masks(trees: int, words: Sequence[np.ndarray]) -> np.ndarray:
    """Transpose each row's packed words (one bit per tree) into a bitmap for each tree (one bit per row)."""
    bit_positions = (divmod(tree, DRAWS_PER_WORD) for tree in range(trees))
    return np.stack(
        [np.packbits((words[word] & 1 << bit) != 0) for word, bit in bit_positions]
    )


def _batches_to_blocks(
    packed: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield packed(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield packed(pa.Table.from_batches(buffer))


def _serialize_block(pack: Callable, rows: pa.Table) -> pa.RecordBatch:
    bins = rows["bins"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    label, weight, *draws = (column.to_numpy() for column in rows.columns[1:])
    raw_codes, values = zip(
        *(pd.factorize(column, sort=True, use_na_sentinel=False) for column in bins.T)
    )
    codes = [
        column.astype(np.min_scalar_type(len(uniques)))
        for uniques, column in zip(values, raw_codes)
    ]
    block = Block(codes, label, None if (weight == 1).all() else weight, pack(draws))
    return pa.record_batch({"block": [pickle.dumps((list(values), block))]})


def _remap_bin_codes(
    values: Sequence[np.ndarray], draft: tuple[list[np.ndarray], Block]
) -> Block:
    block_values, block = draft
    mappings = (
        np.searchsorted(merged, local).astype(np.min_scalar_type(len(merged)))
        for merged, local in zip(values, block_values)
    )
    return block._replace(
        codes=[
            mapping.take(feature_codes)
            for mapping, feature_codes in zip(mappings, block.codes)
        ]
    )


def _route_rows(block: Block, branches: Sequence[NodeSplit]) -> np.ndarray:
    node_ids = np.zeros(len(block.residual), np.min_scalar_type(2 * len(branches)))
    for node, feature, last_left, left in branches:
        goes_right = (block.codes[feature] > last_left).view(np.uint8)
        node_ids += (node_ids == node).view(np.uint8) * (
            goes_right + node_ids.dtype.type(left - node)
        )
    return node_ids


def _after(steps: Sequence[BoostingStep], block: Block) -> Block:
    residual = block.residual.copy()
    for branches, outputs in steps:
        residual -= outputs.take(_route_rows(block, branches))
    return block._replace(residual=residual, draws=block.draws[len(steps) :])


def _histograms(
    starts: np.ndarray,
    steps: Sequence[BoostingStep],
    branches: Sequence[NodeSplit],
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Build a partition's histograms. Pending `steps` are applied only to selected rows, which are few below the root."""
    accumulator = HistogramAccumulator(starts, len(nodes))
    for block in blocks:
        is_sampled = np.unpackbits(
            block.draws[len(steps)], count=len(block.residual)
        ).view(bool)
        node_ids = _route_rows(block, branches)
        rows_by_node = [
            np.flatnonzero(is_sampled & (node_ids == node)) for node in nodes
        ]
        row_idx, slot_idx = np.concatenate(rows_by_node), np.repeat(
            np.arange(len(nodes)), list(map(len, rows_by_node))
        )
        codes = [feature_codes.take(row_idx) for feature_codes in block.codes]
        weight = None if block.weight is None else block.weight.take(row_idx)
        updated = _after(
            steps, Block(codes, block.residual.take(row_idx), weight, block.draws)
        )
        accumulator.add(slot_idx, codes, 1.0, weight, updated.residual)
    yield merge_histograms([accumulator.drain()])
