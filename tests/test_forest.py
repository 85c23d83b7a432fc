"""Test block-based random forest training against MLlib on synthetic data."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.errors import ShelfcastError
from shelfcast.models import forecaster, forest
from shelfcast.models.config import DEFAULT_FOREST, FOREST
from shelfcast.models.forecaster import TrainingData, Forecaster, ModelStore
from shelfcast.operators.features import MODEL_FEATURES, TARGET
from shelfcast.storage.location import Location
from shelfcast.storage.scratch import materialize, get_shared_folder

TWO_TREES = replace(DEFAULT_FOREST, trees=2, min_leaf_rows=20, split_spacing=1)


@pytest.fixture(scope="module")
def rows(spark):
    feature_cols = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), 40) for name in MODEL_FEATURES
    }
    df = spark.range(6000).withColumns(
        {"date": F.col("id") % 50, "item_code": F.expr("id DIV 50"), **feature_cols}
    )
    df = df.withColumn("price_lag_1", F.expr("if(id % 5 = 0, NULL, price_lag_1)"))
    demand_expr = "lag_1 * month / 20 + roll_mean_14 + coalesce(price_lag_1, -30) + pmod(xxhash64(id), 100003) / 9700"
    return materialize(df.withColumn(TARGET, F.expr(demand_expr)))


@pytest.fixture(autouse=True)
def in_blocks(monkeypatch):
    monkeypatch.setattr(forecaster, "MIN_ROWS_IN_BLOCKS", 1)


def add_feature_vector(binned_df):
    return binned_df.withColumn("features", array_to_vector("bins"))


def predictions(model, training_data: TrainingData) -> np.ndarray:
    return (
        model.transform(add_feature_vector(training_data._laid_out()))
        .select("prediction")
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("weight", "depth"), [("1", 9), ("if(roll_mean_14 < 20, 1, 0.25 + id % 7)", 3)]
)
def test_each_tree_matches_mllib_on_same_bootstrap_sample(
    spark, rows, weight, depth, tmp_path, monkeypatch
):
    config = replace(TWO_TREES, depth=depth)
    training_data = TrainingData(rows.withColumn("weight", F.expr(weight)))
    bootstrap = forest.PoissonBootstrap(config.estimator())
    table = bootstrap.with_ticket(training_data._laid_out()).toArrow()
    expected_models = []
    for tree_index in range(config.trees):
        sample = table.take(
            np.repeat(
                np.arange(len(table)),
                bootstrap.draws(tree_index, table["ticket"].to_numpy()),
            )
        )
        single_tree_estimator = config.estimator().setNumTrees(1).setBootstrap(False)
        expected_models.append(
            single_tree_estimator.fit(add_feature_vector(spark.createDataFrame(sample)))
        )

    monkeypatch.setattr(forest, "NODES_PER_PASS", forest.NODES_PER_GROUP)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    actual_model = Forecaster.load(
        FOREST,
        ModelStore(Location(spark, str(tmp_path))).fit(config, training_data).location,
    ).model
    assert [tree.numNodes for tree in actual_model.trees] == [
        model.totalNumNodes for model in expected_models
    ]
    expected_predictions = np.mean(
        [predictions(model, training_data) for model in expected_models], axis=0
    )
    assert predictions(actual_model, training_data) == pytest.approx(
        expected_predictions, abs=1e-9
    )


def test_forest_is_independent_of_row_order_and_partition_count(rows, monkeypatch):
    config = replace(TWO_TREES, depth=3)
    training_data = TrainingData(rows)
    expected = predictions(training_data.fit(config), training_data)
    monkeypatch.setattr(forest, "MAX_ROWS_PER_TASK", 400)
    assert predictions(
        TrainingData(rows.repartition(7)).fit(config), training_data
    ) == pytest.approx(expected, abs=1e-9)


def test_bootstrap_samples_with_replacement_independently_per_tree():
    row_seeds = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    bootstrap = forest.PoissonBootstrap(DEFAULT_FOREST.estimator())
    sample_counts = np.array(
        [
            bootstrap.draws(tree_index, row_seeds)
            for tree_index in range(DEFAULT_FOREST.trees)
        ]
    )
    assert np.bincount(sample_counts.ravel())[:4] / sample_counts.size == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6], abs=1e-3
    )
    assert abs(np.cov(sample_counts) - np.eye(len(sample_counts))).max() < 0.03


@pytest.mark.parametrize(("demand", "depth"), [("2.1D", 5), (TARGET, 0)])
def test_constant_demand_or_zero_depth_produces_root_only_trees(rows, demand, depth):
    training_data = TrainingData(rows.withColumn(TARGET, F.expr(demand)))
    model = training_data.fit(replace(TWO_TREES, depth=depth))
    assert model.totalNumNodes == TWO_TREES.trees
    assert predictions(model, training_data) == pytest.approx(
        training_data.rows.agg(F.avg("label")).first()[0], rel=0.03
    )


def test_fit_rejects_non_finite_demand(rows):
    training_data = TrainingData(
        rows.withColumn(TARGET, F.expr(f"if(id % 50 = 0, double('nan'), {TARGET})"))
    )
    with pytest.raises(ShelfcastError, match="finite"):
        training_data.fit(TWO_TREES)


def test_block_fit_cleans_up_checkpoints(spark, rows):
    get_shared_folder(spark)
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.children())
    TrainingData(rows).fit(replace(TWO_TREES, depth=1))
    assert set(checkpoint_dir.children()) == existing_checkpoints


def test_histogram_shuffle_files_are_removed_before_next_tree_level(
    spark, rows, monkeypatch
):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    shuffle_ids_by_level = []

    def record_shuffle_ids(_) -> None:
        shuffle_ids_by_level.append(
            set(re.findall(r"shuffle_(\d+)_", disk_manager.getAllFiles().mkString(" ")))
        )

    monkeypatch.setattr(forest, "require_finite", record_shuffle_ids)
    TrainingData(rows).fit(replace(TWO_TREES, trees=1, depth=3))
    assert (
        len(shuffle_ids_by_level) == 3
        and shuffle_ids_by_level[2]
        <= shuffle_ids_by_level[1]
        <= shuffle_ids_by_level[0]
    )
