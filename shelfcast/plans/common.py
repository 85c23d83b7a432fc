"""Upstream pipeline steps shared by the named queries."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import training
from shelfcast.jobs.forecast import FinalModel
from shelfcast.models.config import (
    BOOSTED,
    DEFAULT_BOOSTED,
    DEFAULT_FOREST,
    FOREST,
    TreeConfig,
)
from shelfcast.models.experiment import REWEIGHTED, Experiment
from shelfcast.operators import accuracy, demand, features, forward, ranges
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.splits import Split, split_by_time
from shelfcast.operators.volumes import ItemSegments
from shelfcast.session import map_concurrently
from shelfcast.sources.tables import read_table
from shelfcast.storage.scratch import materialize, new_scratch_folder, get_shared_folder

STANDARD_MODELS: Mapping[str, TreeConfig] = {
    FOREST: DEFAULT_FOREST,
    BOOSTED: DEFAULT_BOOSTED,
    REWEIGHTED: DEFAULT_BOOSTED,
}


def read_sales(
    spark: SparkSession, data_dir: str, feed: str = "till_records"
) -> tuple[DataFrame, DataFrame]:
    """Read a feed of till records and the item master."""
    return read_table(spark, data_dir, feed), read_table(spark, data_dir, "item_master")


def item_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-day demand without materializing it, for queries that read it once."""
    return demand.item_day_demand(*read_sales(spark, data_dir))


def materialize_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the item-day key, `earlier_rows` and the given columns. No other columns are computed."""
    history = features.with_history_features(item_days(spark, data_dir))
    return materialize(history.select(*demand.ITEM_DAY_KEY, "earlier_rows", *columns))


def build_split(spark: SparkSession, data_dir: str, *columns: str) -> Split:
    """Build the time-based split with the calendar features and the given columns."""
    return split_by_time(
        features.select_usable_days(materialize_history(spark, data_dir, *columns))
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    return features.build_features(item_days(spark, data_dir))


class Baseline:
    """The seasonal-naive forecast of the hold-out period."""

    columns = ("category_name", features.TARGET, "lag_7")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.history = materialize_history(spark, data_dir, *self.columns)
        self.split = split_by_time(features.select_usable_days(self.history))
        self.predictions = accuracy.seasonal_naive(self.split.holdout)

    @cached_property
    def segments(self) -> ItemSegments:
        return ItemSegments(self.split.train)

    @cached_property
    def tiered_predictions(self) -> DataFrame:
        """Predictions with volume tiers, materialized because medians and interval bounds need multiple passes."""
        return materialize(self.segments.with_tier(self.predictions))


class ForwardBaseline(Baseline):
    """A `Baseline` that also forecasts the next delivery day, with intervals from its own hold-out residuals."""

    columns = (*Baseline.columns, "avg_selling_price", "rows_back")

    def forecasts(self) -> DataFrame:
        features_df = materialize(
            forward.with_next_delivery_features(
                forward.build_item_histories(self.history)
            ).drop("recent")
        )
        bounds = ranges.compute_residual_bounds(self.tiered_predictions)
        forecasts = forward.build_forward_forecasts(
            features_df, forward.predict_seasonal_naive, self.segments.tiers, bounds
        )
        return forecasts.select(*forward.FORECAST_COLUMNS)


def get_shared_model_store(spark: SparkSession) -> str:
    return (get_shared_folder(spark) / "model_store").path


def create_experiment(feature_table: FeatureTable, *model_names: str) -> Experiment:
    """Create an experiment and train the given standard models concurrently.

    Experiments in the same Spark application share a model store, so queries over the same rows
    reuse the same fitted model.
    """
    spark = feature_table.rows.sparkSession
    experiment = Experiment.prepare(
        feature_table,
        new_scratch_folder(spark, "experiment"),
        model_store=get_shared_model_store(spark),
    )
    map_concurrently(
        spark,
        lambda name: experiment.train(name, STANDARD_MODELS[name], name == REWEIGHTED),
        model_names,
    )
    return experiment


def final_model(feature_table: FeatureTable) -> FinalModel:
    """Train the unweighted and reweighted boosted models and return the fairer one."""
    experiment = create_experiment(feature_table, BOOSTED, REWEIGHTED)
    training.mitigate(experiment)
    return FinalModel(experiment)
