"""Training, persistence and inference for MLlib tree models."""

from __future__ import annotations

import hashlib
import json
import math
import threading
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import MissingArtifactError, InsufficientDataError, ShelfcastError
from shelfcast.models.binning import bin_features, coarsen_bins, get_feature_encoding
from shelfcast.models.boosting import fit_boosted_trees
from shelfcast.models.config import BOOSTED, MODEL_CLASSES, TreeConfig
from shelfcast.models.forest import fit_random_forest
from shelfcast.models.trees import TreeModel
from shelfcast.operators.accuracy import compute_metrics
from shelfcast.operators.demand import ITEM_DAY_KEY
from shelfcast.operators.features import TARGET
from shelfcast.storage.location import Journal, Location, generate_unique_name
from shelfcast.storage.scratch import checkpoint

ENCODING_FILE = "input_encoding.json"
MIN_PARTITIONS = 4
MAX_ROWS_PER_PARTITION = 1_000_000
# Scheduling one more task costs about as much time as scanning this many rows.
ROWS_PER_TASK_OVERHEAD = 3_000
# Below this row count, the Python worker round trip at each tree level outweighs the gain from block-based training.
MIN_ROWS_IN_BLOCKS = 300_000


class TrainingData:
    """Feature rows prepared for MLlib. An optional `weight` column provides sample weights."""

    def __init__(self, features: DataFrame):
        weight = (
            F.col("weight").cast("float")
            if "weight" in features.columns
            else F.lit(1.0)
        )
        self.rows = features.select(
            *ITEM_DAY_KEY,
            bin_features().alias("bins"),
            F.col(TARGET).alias("label"),
            weight.alias("weight"),
        )
        self.count, digest = self.rows.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*self.rows.columns))
        ).first()
        self.fingerprint = f"{self.count}:{digest}"
        self._layout: DataFrame | None = None
        self._layout_lock = threading.Lock()

    def fit(self, config: TreeConfig) -> TreeModel:
        if not self.count:
            raise InsufficientDataError("there are no rows to fit a model on")
        train_df = self._laid_out().withColumn(
            "bins", coarsen_bins(F.col("bins"), config.split_spacing)
        )
        if self.count < MIN_ROWS_IN_BLOCKS:
            return config.estimator().fit(_vectorise(train_df))
        if config.family == BOOSTED:
            return fit_boosted_trees(train_df, self.count, config.estimator())
        return fit_random_forest(train_df, self.count, config.estimator())

    def errors(self, model: TreeModel) -> dict:
        scored_df = model.transform(_vectorise(self.rows))
        predictions = scored_df.selectExpr(
            "label AS actual_kg", "prediction AS predicted_kg"
        )
        return compute_metrics(predictions, ("n", "rmse", "mae")).first().asDict()

    def _laid_out(self) -> DataFrame:
        """Partition and sort the rows deterministically, because trees sample rows by position.

        Checkpoint only for MLlib, which reads the rows repeatedly. Block-based training caches its own compact copy.
        """
        with self._layout_lock:
            if self._layout is None:
                sorted_df = self.rows.repartition(
                    self._partitions(), *ITEM_DAY_KEY
                ).sortWithinPartitions(*ITEM_DAY_KEY)
                train_df = sorted_df.drop(*ITEM_DAY_KEY)
                self._layout = (
                    checkpoint(train_df)
                    if self.count < MIN_ROWS_IN_BLOCKS
                    else train_df
                )
            return self._layout

    def _partitions(self) -> int:
        """Scale partition count and size together, since each partition sends histograms at every tree level."""
        balanced_count = math.sqrt(self.count / ROWS_PER_TASK_OVERHEAD)
        return math.ceil(
            max(MIN_PARTITIONS, balanced_count, self.count / MAX_ROWS_PER_PARTITION)
        )


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and its storage location."""

    model: TreeModel
    location: Location

    @classmethod
    def load(cls, family: str, location: Location) -> Forecaster:
        if not location.exists():
            raise MissingArtifactError(f"there is no saved model at {location.path}")
        encoding_file = location / ENCODING_FILE
        if (
            not encoding_file.exists()
            or json.loads(encoding_file.read_text()) != get_feature_encoding()
        ):
            raise ShelfcastError(
                f"the model at {location.path} was fitted with another input encoding; refit it"
            )
        return cls(MODEL_CLASSES[family].load(location.path), location)

    @property
    def version(self) -> str:
        return self.location.name

    @property
    def tree_weights(self) -> list[float]:
        """The effective weight of each tree. MLlib reports 1 for random forest trees but averages their outputs."""
        weights = list(self.model.treeWeights)
        return (
            [1 / len(weights)] * len(weights)
            if isinstance(self.model, RandomForestRegressionModel)
            else weights
        )

    def predict(self, df: DataFrame, output: str = "predicted_kg") -> DataFrame:
        """Add an `output` column with the unclipped prediction for each row's features."""
        scored_df = self.model.transform(
            df.withColumn("features", array_to_vector(bin_features()))
        )
        return scored_df.withColumn(output, F.col("prediction")).drop(
            "features", "prediction"
        )


@dataclass(frozen=True)
class ModelStore:
    """A persistent cache of training results, keyed by config and a hash of all input rows.

    A rerun or restarted job reuses completed results. Any change to the data triggers a new fit.
    """

    folder: Location

    def fit(self, config: TreeConfig, training_data: TrainingData) -> Forecaster:
        journal = self._journal(config, training_data)
        if cached_record := journal.latest():
            return Forecaster.load(config.family, self.folder / cached_record["model"])
        forecaster = Forecaster(
            training_data.fit(config), self.folder / generate_unique_name(config.name)
        )
        forecaster.model.save(forecaster.location.path)
        (forecaster.location / ENCODING_FILE).create_text(
            json.dumps(get_feature_encoding())
        )
        journal.append({"model": forecaster.version})
        return forecaster

    def trial(
        self, config: TreeConfig, fitting: TrainingData, validation: TrainingData
    ) -> dict:
        """Return the validation metrics of a model trained on `fitting`. The model itself is not saved."""
        journal = self._journal(config, fitting, validation)
        if journal.latest() is None:
            journal.append(validation.errors(fitting.fit(config)))
        return journal.latest()

    def _journal(self, config: TreeConfig, *datasets: TrainingData) -> Journal:
        cache_key = " ".join(
            [
                repr(config),
                *get_feature_encoding(),
                *(dataset.fingerprint for dataset in datasets),
            ]
        )
        return Journal(
            self.folder
            / "_finished"
            / hashlib.sha256(cache_key.encode()).hexdigest()[:32]
        )


def _vectorise(df: DataFrame) -> DataFrame:
    return df.select(array_to_vector("bins").alias("features"), "label", "weight")
