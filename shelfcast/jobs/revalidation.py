"""Periodic revalidation: retrain on the extended history and promote the model only if it beats the serving version."""

import datetime
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingArtifactError, ShelfcastError
from shelfcast.models.config import DEFAULT_BOOSTED, TreeConfig
from shelfcast.models.forecaster import TrainingData, Forecaster, ModelStore
from shelfcast.operators.accuracy import as_predictions, compute_metrics
from shelfcast.operators.features import FeatureTable, with_category_index
from shelfcast.operators.forward import PredictFn, predict_seasonal_naive
from shelfcast.operators.splits import Fold
from shelfcast.storage.location import Journal, Location, utc_now
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import create_summary_df

BASELINE_VERSION = 0
DECISION_SCHEMA = (
    "round_no int, val_start date, val_end date, fit_rows bigint, val_rows bigint, baseline_rmse double,"
    " baseline_mae double, incumbent_version int, incumbent_rmse double, incumbent_mae double,"
    " candidate_rmse double, candidate_mae double, promoted boolean, serving_version int"
)


class ModelRegistry:
    """File-based registry of model versions that tracks the serving version. Version 0 is the seasonal-naive baseline.

    A version, its metrics and the promotion decision are committed in a single journal entry, so an interrupted
    revalidation registers nothing and is safe to retry. Nothing is ever overwritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_store: str | None = None
    ):
        self.folder = Location(spark, folder)
        self.store = ModelStore(self._store_folder(model_store))
        self._model_store = model_store
        self._journal = Journal(self.folder / "decisions")

    def revalidate(
        self,
        feature_table: FeatureTable,
        val_start: datetime.date,
        val_end: datetime.date,
        config: TreeConfig = DEFAULT_BOOSTED,
    ) -> dict:
        """Train the next version on all rows before the validation window.

        The new version is promoted only if its validation RMSE is strictly lower than the incumbent's.
        """
        entries = self._journal.entries()
        version = len(_get_candidate_entries(entries)) + 1
        incumbent_version = _get_serving_version(entries)
        if (
            incumbent_version != BASELINE_VERSION
            and val_start.isoformat() < self.record(incumbent_version)["val_start"]
        ):
            raise ShelfcastError(
                f"version {incumbent_version} has learnt from this window, so it cannot be compared there"
            )
        fold = Fold(version, val_start, val_end)
        snapshot = self._snapshot(version)
        snapshot_tables = snapshot.publish(
            {
                "fitting": feature_table.rows.filter(fold.fits_on()),
                "validation": feature_table.rows.filter(fold.validates_on()),
                "category_encoding": feature_table.encoding,
            }
        )
        training_data = TrainingData(snapshot_tables["fitting"])
        candidate = self.store.fit(config, training_data)
        predictors = {
            "baseline": predict_seasonal_naive,
            "incumbent": self.predictor(incumbent_version),
            "candidate": candidate.predict,
        }
        scores = {}
        for role, predict in predictors.items():
            metrics = compute_metrics(
                as_predictions(predict(snapshot_tables["validation"], "predicted_kg")),
                ("n", "rmse", "mae"),
            ).first()
            scores |= {
                "val_rows": metrics.n,
                f"{role}_rmse": metrics.rmse,
                f"{role}_mae": metrics.mae,
            }
        promoted = (
            scores["val_rows"] > 0
            and scores["candidate_rmse"] < scores["incumbent_rmse"]
        )
        entry = {
            "round_no": version,
            "val_start": val_start,
            "val_end": val_end,
            "fit_rows": training_data.count,
            **scores,
            "incumbent_version": incumbent_version,
            "promoted": promoted,
            "config": asdict(config),
            "model": candidate.version,
            "model_store": self._model_store,
            "snapshot": snapshot.manifest()["version"],
        }
        self._decide(entries, version if promoted else incumbent_version, **entry)
        return self.record(version)

    def roll_back(self, version: int) -> None:
        """Roll back to an earlier version after verifying that it still loads."""
        entries = self._journal.entries()
        self.predictor(version)
        self._decide(entries, version, rolled_back_from=_get_serving_version(entries))

    def serving_version(self) -> int:
        return _get_serving_version(self._journal.entries())

    def record(self, version: int) -> dict:
        """Return a trained version's parameters, metrics, timestamp, snapshot and promotion decision."""
        candidates = _get_candidate_entries(self._journal.entries())
        if not 1 <= version <= len(candidates):
            raise MissingArtifactError(
                f"{self.folder.path} has no fitted version {version}"
            )
        return candidates[version - 1]

    def predictor(self, version: int) -> PredictFn:
        """Return a saved version's predict function, which applies its training-time encoding to `category_code`."""
        if version == BASELINE_VERSION:
            return predict_seasonal_naive
        record = self.record(version)
        model = Forecaster.load(
            record["config"]["family"],
            self._store_folder(record["model_store"]) / record["model"],
        )
        encoding_df = self._snapshot(version).read("category_encoding")
        return lambda df, output_col: model.predict(
            with_category_index(df.drop("category_index"), encoding_df), output_col
        )

    def decisions(self) -> DataFrame:
        """Return one row per recorded revalidation."""
        rows = (
            entry
            | {
                name: datetime.date.fromisoformat(entry[name])
                for name in ("val_start", "val_end")
            }
            for entry in _get_candidate_entries(self._journal.entries())
        )
        return create_summary_df(self.folder.spark, rows, DECISION_SCHEMA)

    def _decide(
        self, prior_entries: list[dict], serving_version: int, **details
    ) -> None:
        """Commit a decision. Fails if another decision has been recorded since `prior_entries` was read."""
        self._journal.write(
            len(prior_entries) + 1,
            {"decided_at": utc_now(), **details, "serving_version": serving_version},
        )

    def _snapshot(self, version: int) -> Bundle:
        return Bundle(self.folder / "snapshots" / str(version))

    def _store_folder(self, model_store: str | None) -> Location:
        return (
            Location(self.folder.spark, model_store)
            if model_store
            else self.folder / "model_store"
        )


def _get_candidate_entries(entries: list[dict]) -> list[dict]:
    return [entry for entry in entries if "model" in entry]


def _get_serving_version(entries: list[dict]) -> int:
    return entries[-1]["serving_version"] if entries else BASELINE_VERSION
