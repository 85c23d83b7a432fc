import os
from pathlib import Path

import numpy as np
import pytest

from shelfcast.jobs import forecast, training
from shelfcast.models.experiment import Experiment
from shelfcast.operators.features import MODEL_FEATURES, build_features
from shelfcast.plans import common
from shelfcast.session import build_session
from shelfcast.storage.scratch import materialize
from tests.awkward_data import write_edge_case_tables
from tests.building import create_df
from tests.small_models import SMALL_BOOSTED, SMALL_FOREST


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC, to catch results that depend on the session time zone."""
    session = build_session(
        "shelfcast tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.broadcast.blockSize": "256k",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test. Original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def item_days(spark, awkward_dir):
    return materialize(common.item_days(spark, awkward_dir))


@pytest.fixture(scope="session")
def experiment(item_days, tmp_path_factory) -> Experiment:
    experiment = Experiment.prepare(
        build_features(item_days), str(tmp_path_factory.mktemp("experiment"))
    )
    training.fit(experiment, [SMALL_FOREST, SMALL_BOOSTED])
    training.mitigate(experiment)
    return experiment


@pytest.fixture(scope="session")
def final(experiment) -> forecast.FinalModel:
    return forecast.FinalModel(experiment)


@pytest.fixture(scope="session")
def predict(spark, final):
    """Return a function that scores test-supplied feature rows with the final model."""

    def predict_rows(rows: list[dict]) -> np.ndarray:
        schema = ", ".join(f"{name} double" for name in MODEL_FEATURES)
        features_df = create_df(
            spark, schema, ([row[name] for name in MODEL_FEATURES] for row in rows)
        )
        return (
            final.forecaster.predict(features_df).toArrow()["predicted_kg"].to_numpy()
        )

    return predict_rows
