"""Queries for model features, the time-based split and item volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_inputs
from shelfcast.operators import (
    cleaning,
    features,
    forward,
    monitoring,
    ranges,
    scenarios,
    splits,
    volumes,
)
from shelfcast.operators.demand import ITEM_DAY_KEY, get_sold_items
from shelfcast.operators.features import DEMAND_FEATURES, PRICE_FEATURES, TARGET
from shelfcast.plans import common
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.storage.scratch import materialize, new_scratch_folder
from shelfcast.streaming.features import ForwardFeatureStore

APPROX_RANK_ERROR = 0.002


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar features for each trading day."""
    sales_df = cleaning.standardise(read_table(spark, data_dir, "till_records")).dropna(
        subset=list(ITEM_DAY_KEY)
    )
    return (
        sales_df.select("date").distinct().withColumns(calendar_inputs(F.col("date")))
    )


def demand_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag, rolling and expanding-window demand features for each item-day, using only earlier days."""
    return features.with_history_features(common.item_days(spark, data_dir)).select(
        *ITEM_DAY_KEY, *DEMAND_FEATURES
    )


def price_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item-day's lagged price, rolling mean price and recent price change, using only earlier days."""
    return features.with_history_features(common.item_days(spark, data_dir)).select(
        *ITEM_DAY_KEY, *PRICE_FEATURES
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-to-index mapping shared by training, scoring and model explanation."""
    return features.build_category_encoding(
        get_sold_items(*common.read_sales(spark, data_dir))
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and the 17 leakage-safe features for each item-day with sufficient history."""
    return common.build_feature_table(spark, data_dir).rows


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item-days with and without sufficient history for the model, and report the date range covered."""
    return features.compute_feature_coverage(
        features.with_history_features(common.item_days(spark, data_dir))
    )


def forward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's model features for its next delivery day."""
    histories = materialize(
        forward.build_item_histories(common.item_days(spark, data_dir))
    )
    features_df = forward.forward_features(
        histories, features.build_category_encoding(histories)
    )
    return features_df.select(*forward.FORWARD_FEATURE_COLUMNS)


def stream_forward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest demand features and next delivery day, updated from the stream of till records."""
    store = ForwardFeatureStore(spark, new_scratch_folder(spark, "feature-stream"))
    store.follow(stream_table(spark, data_dir, "till_records")).awaitTermination()
    return store.features().drop(*features.CALENDAR_FEATURES, *PRICE_FEATURES)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table and the 90-day hold-out table, and return a summary of each."""
    return splits.describe_split(
        common.create_experiment(common.build_feature_table(spark, data_dir)).split
    )


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe three expanding-window validation folds within the training period."""
    train = common.build_split(spark, data_dir).train
    return splits.describe_folds(train, splits.build_rolling_origin_folds(train))


def leakage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the materialized split has no temporal overlap and that its lag features match past demand."""
    split = common.create_experiment(common.build_feature_table(spark, data_dir)).split
    return splits.check_leakage(split.train, split.holdout)


def volume_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign items to low, mid and high volume tiers by mean training demand."""
    return volumes.ItemSegments(common.build_split(spark, data_dir, TARGET).train).tiers


def top10_volume_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by total training demand, with their hold-out row counts."""
    split = common.build_split(spark, data_dir, TARGET)
    holdout_counts_df = split.holdout.groupBy("item_code").agg(
        F.count("*").alias("holdout_rows")
    )
    top_df = volumes.get_top_items(volumes.aggregate_item_volumes(split.train))
    return (
        top_df.join(holdout_counts_df, "item_code", "left")
        .fillna(0, "holdout_rows")
        .select(*top_df.columns, "holdout_rows")
    )


def inverse_volume_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample weight for each training row, upweighting low-volume items."""
    train = common.build_split(spark, data_dir, TARGET).train
    weighted_df = volumes.with_inverse_volume_weight(
        train, volumes.aggregate_item_volumes(train)
    )
    return weighted_df.select(*ITEM_DAY_KEY, "uncapped_weight", "weight")


def feature_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's exact reference range and default, for what-if controls."""
    return scenarios.compute_control_ranges(
        common.build_split(spark, data_dir, *DEMAND_FEATURES, *PRICE_FEATURES).train
    )


def approx_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's reference range in a single pass."""
    train = common.build_split(spark, data_dir, *DEMAND_FEATURES, *PRICE_FEATURES).train
    return ranges.compute_feature_ranges(train, rank_error=APPROX_RANK_ERROR)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the two monitored features between the training and hold-out periods."""
    return monitoring.input_drift(
        common.build_split(spark, data_dir, *monitoring.WATCHED_INPUTS)
    )
