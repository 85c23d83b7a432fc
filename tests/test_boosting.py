"""Tests for block-based gradient boosting, the alternative to MLlib's fit, on synthetic data."""

import gc
import pickle
import time
import timeit
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import blocks, forecaster
from shelfcast.models.config import DEFAULT_BOOSTED
from shelfcast.models.forecaster import TrainingData
from shelfcast.operators.features import MODEL_FEATURES, TARGET
from shelfcast.storage.scratch import materialize


@pytest.fixture(scope="module")
def rows(spark):
    feature_cols = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), 400) / 10 for name in MODEL_FEATURES
    }
    df = spark.range(6000).withColumns(
        {"date": F.col("id") % 50, "item_code": F.expr("id DIV 50"), **feature_cols}
    )
    df = df.withColumn("price_lag_1", F.expr("if(id % 5 = 0, NULL, price_lag_1)"))
    demand_expr = "lag_1 * month / 20 + lag_7 + coalesce(price_lag_1, -30) + pmod(xxhash64(id), 1000) / 97"
    return materialize(df.withColumn(TARGET, F.expr(demand_expr)))


def test_task_updates_only_aggregated_rows_and_returns_one_histogram(monkeypatch):
    bin_codes = (np.arange(800) % 100 == 0).astype(np.uint8)
    full_sample_mask = np.full((2, 100), 255, np.uint8)
    partition = [
        blocks.Block([bin_codes], np.full(800, 5.0), weight, full_sample_mask)
        for weight in (None, np.full(800, 0.5), None)
    ]
    splits = [blocks.NodeSplit(0, 0, 0, 1)]
    updated_counts = []
    original_after = blocks._after
    monkeypatch.setattr(
        blocks,
        "_after",
        lambda steps, block: updated_counts.append(len(block.residual))
        or original_after(steps, block),
    )
    pending_steps = [blocks.BoostingStep(splits, np.array([0.0, 1.0, 2.0]))]
    (histogram,) = blocks._histograms(
        np.array([0, 2]), pending_steps, splits, [2], partition
    )
    assert updated_counts == [8, 8, 8]
    assert histogram.tolist() == [[[0, 24]], [[0, 20]], [[0, 20 * (5 - 2)]]]


def test_block_fit_scans_input_once(spark, rows, monkeypatch):
    training_data = TrainingData(rows)
    rows_read = spark.sparkContext.accumulator(0)
    binned_df = training_data._laid_out()
    instrumented_df = binned_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        binned_df.schema,
    )
    monkeypatch.setattr(training_data, "_laid_out", lambda: instrumented_df)
    monkeypatch.setattr(forecaster, "MIN_ROWS_IN_BLOCKS", 1)
    training_data.fit(replace(DEFAULT_BOOSTED, trees=1, depth=2))
    assert rows_read.value == training_data.count


def test_partition_count_scales_with_row_count_without_changing_model(
    rows, monkeypatch
):
    config = replace(DEFAULT_BOOSTED, trees=2, depth=2)
    training_data = TrainingData(rows)
    partition_counts = []
    original_advance = blocks.TrainingBlocks.advance

    def record_partition_count(
        self: blocks.TrainingBlocks, step: blocks.BoostingStep
    ) -> None:
        partition_counts.append(self._cached[-1].getNumPartitions())
        original_advance(self, step)

    monkeypatch.setattr(blocks.TrainingBlocks, "advance", record_partition_count)
    monkeypatch.setattr(forecaster, "MIN_ROWS_IN_BLOCKS", 1)
    expected = training_data.errors(training_data.fit(config))
    assert partition_counts == [1, 1]
    monkeypatch.setattr(blocks, "ROWS_WORTH_A_TASK", training_data.count // 2)
    assert training_data.errors(training_data.fit(config)) == pytest.approx(
        expected, abs=1e-9
    )
    assert partition_counts == [1, 1, 2, 2]


def test_deserialized_weights_do_not_slow_histogram_accumulation():
    rng = np.random.default_rng(1)
    original_weights = rng.random(50_000)
    bin_codes = list(rng.integers(0, 500, (8, 50_000), np.uint16))

    def time_accumulation(weights: np.ndarray) -> float:
        accumulate = partial(
            blocks.HistogramAccumulator(500 * np.arange(9), 1).add,
            np.zeros(len(weights), int),
            bin_codes,
            1.0,
            weights,
            original_weights,
        )
        return min(
            timeit.repeat(accumulate, timer=time.thread_time, repeat=7, number=1)
        )

    assert time_accumulation(
        pickle.loads(pickle.dumps(original_weights))
    ) < 4 * time_accumulation(original_weights)


def test_workers_exclude_imported_modules_from_gc_scans(rows, monkeypatch):
    def report_gc_tracking(bin_offsets: np.ndarray, *_) -> list[np.ndarray]:
        return [
            np.full(
                (3, 1, bin_offsets[-1]),
                any(obj is vars(np) for obj in gc.get_objects()),
            )
        ]

    training_data = TrainingData(rows)
    training_blocks = blocks.TrainingBlocks(
        training_data._laid_out(), training_data.count, trees=1, row_share=1.0, seed=1
    )
    monkeypatch.setattr(blocks, "_histograms", report_gc_tracking)
    gc_tracked = training_blocks.histograms([], [0])
    training_blocks.release()
    assert not gc_tracked.any()
