"""An experiment directory holding a fixed train/holdout split, the models fitted on it, and their reports."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingArtifactError, ShelfcastError
from shelfcast.models.config import TreeConfig
from shelfcast.models.forecaster import TrainingData, Forecaster, ModelStore
from shelfcast.operators.accuracy import (
    CORE_METRICS,
    as_predictions,
    compute_metrics,
    seasonal_naive,
)
from shelfcast.operators.features import MODEL_FEATURES, FeatureTable, filter_encoding
from shelfcast.operators.splits import HOLDOUT_DAYS, Split, split_by_time
from shelfcast.operators.volumes import ItemSegments, with_inverse_volume_weight
from shelfcast.storage.location import Journal, Location, utc_now
from shelfcast.storage.published import Bundle, PublishedTable
from shelfcast.storage.scratch import materialize_summary

NAIVE = "seasonal_naive"
REWEIGHTED = "reweighted_trees"
FINAL = "final"


class Experiment:
    """An experiment stored in `folder`. New models are saved to `model_store`, which defaults to a subfolder."""

    def __init__(
        self, spark: SparkSession, folder: str, model_store: str | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.store = ModelStore(self._store_folder(model_store))
        self.log = Journal(self.folder / "experiment_log")
        self._model_store = model_store
        self._data = Bundle(self.folder / "data")
        self._loaded: dict[str, Forecaster] = {}

    @classmethod
    def prepare(
        cls,
        features: FeatureTable,
        folder: str,
        holdout_days: int = HOLDOUT_DAYS,
        model_store: str | None = None,
    ) -> Experiment:
        """Create an experiment by writing the train/holdout split and the category encoding."""
        experiment = cls(features.rows.sparkSession, folder, model_store)
        if experiment._data.exists():
            raise ShelfcastError(
                f"{folder} already holds an experiment, whose models belong to its own split"
            )
        train_df, holdout_df, cutoff = split_by_time(features.rows, holdout_days)
        tables = {
            "train": train_df,
            "holdout": holdout_df,
            "category_encoding": features.encoding,
        }
        stats_df = features.history.selectExpr(
            "count(*) AS rows", "min(date) AS first_date", "max(date) AS last_date"
        )
        metadata = {
            "holdout_days": holdout_days,
            "coverage": features.coverage,
            "history": stats_df.first().asDict(),
        }
        experiment._data.publish(tables, cutoff_date=cutoff, **metadata)
        return experiment

    @cached_property
    def split(self) -> Split:
        cutoff = self._data.manifest()["cutoff_date"]
        return Split(
            self._data.read("train"),
            self._data.read("holdout"),
            cutoff and date.fromisoformat(cutoff),
        )

    @property
    def holdout_period(self) -> tuple[date, date]:
        """The first and last dates of the holdout period."""
        cutoff = self.split.cutoff_date
        return cutoff + timedelta(1), cutoff + timedelta(
            self._data.manifest()["holdout_days"]
        )

    @property
    def history_summary(self) -> dict:
        """The `rows`, `items`, `categories`, `first_date` and `last_date` of the source item-day history."""
        counts_df = self.encoding.selectExpr(
            "sum(item_count) AS items", "count(*) AS categories"
        )
        return self._data.manifest()["history"] | counts_df.first().asDict()

    @cached_property
    def encoding(self) -> DataFrame:
        return self._data.read("category_encoding")

    @cached_property
    def trained_encoding(self) -> DataFrame:
        """The category encoding, filtered to categories present in the training set."""
        return materialize_summary(filter_encoding(self.split.train, self.encoding))

    @cached_property
    def segments(self) -> ItemSegments:
        return ItemSegments(self.split.train)

    def train(self, name: str, config: TreeConfig, reweighted: bool = False) -> dict:
        """Fit on the full training set, write the holdout predictions, and register the model under `name`."""
        train_df = self.split.train
        if reweighted:
            train_df = with_inverse_volume_weight(train_df, self.segments.volumes)
        forecaster = self.store.fit(config, TrainingData(train_df))
        self._loaded[forecaster.version] = forecaster
        predictions = self._predictions(name).publish(
            as_predictions(forecaster.predict(self.split.holdout))
        )
        record = {
            "fitted_as": name,
            "version": forecaster.version,
            "model_store": self._model_store,
            "config": asdict(config),
            "reweighted": reweighted,
            "inputs": list(MODEL_FEATURES),
            "category_encoding": f"data/{self._data.manifest()['version']}/category_encoding",
            "holdout_scores": compute_metrics(predictions, CORE_METRICS)
            .first()
            .asDict(),
        }
        self.log.append({"logged_at": utc_now(), "kind": "fit", **record})
        self.register(name, record)
        return record

    def register(self, name: str, record: dict) -> None:
        """Register a fitted model under `name`. Its existing aliases remain valid."""
        self._records(name).append({**record, "recorded_at": utc_now()})

    def has_model(self, name: str) -> bool:
        return self._records(name).latest() is not None

    def record(self, name: str) -> dict:
        """Return a model's saved metadata: version, config, feature order, encoding and holdout scores."""
        record = self._records(name).latest()
        if record is None:
            raise MissingArtifactError(
                f"the experiment in {self.folder.path} has no {name!r} model"
            )
        return record

    def model(self, name: str) -> Forecaster:
        record = self.record(name)
        if record["inputs"] != list(MODEL_FEATURES):
            raise ShelfcastError(
                f"the {name!r} model was fitted on other inputs: {record['inputs']}"
            )
        version = record["version"]
        if version not in self._loaded:
            self._loaded[version] = Forecaster.load(
                record["config"]["family"], self.model_location(name)
            )
        return self._loaded[version]

    def model_location(self, name: str) -> Location:
        record = self.record(name)
        return self._store_folder(record["model_store"]) / record["version"]

    def predictions(self, name: str) -> DataFrame:
        """Return a registered model's saved holdout predictions, or those of the seasonal-naive baseline."""
        if name == NAIVE:
            return seasonal_naive(self.split.holdout)
        return self._predictions(self.record(name)["fitted_as"]).read()

    def rescore(self, name: str) -> DataFrame:
        """Recompute the holdout predictions using the registered model."""
        return as_predictions(self.model(name).predict(self.split.holdout))

    def report(self, name: str) -> Bundle:
        return Bundle(self.folder / "reports" / name)

    def _store_folder(self, model_store: str | None) -> Location:
        return (
            Location(self.spark, model_store)
            if model_store
            else self.folder / "model_store"
        )

    def _predictions(self, name: str) -> PublishedTable:
        return PublishedTable(self.folder / "predictions" / name)

    def _records(self, name: str) -> Journal:
        return Journal(self.folder / "models" / name)
