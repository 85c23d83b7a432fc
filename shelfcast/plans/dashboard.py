"""Buyer dashboard queries that need no trained model. The underlying operators accept any model's forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    dashboard,
    features,
    forward,
    procurement,
    requests,
    scenarios,
    splits,
)
from shelfcast.plans import common
from shelfcast.plans.features import forward_features
from shelfcast.sources.tables import read_table
from shelfcast.storage.scratch import materialize, materialize_summary


def baseline_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's seasonal-naive forecast for its next delivery day, with interval, status and label."""
    return common.ForwardBaseline(spark, data_dir).forecasts()


def forecast_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by status: current forecast, older activity only, or no forecast."""
    return dashboard.count_by_status(_build_item_statuses(spark, data_dir))


def item_selector_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all items for the forecast explorer, with usable forecasts first."""
    return dashboard.build_selector_list(_build_item_statuses(spark, data_dir))


def forecast_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest current forecast and the largest expected increase and decrease."""
    return dashboard.build_highlights(baseline_forward_forecasts(spark, data_dir))


def top_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten active items with the highest forecast demand."""
    return dashboard.get_top_forecasts(baseline_forward_forecasts(spark, data_dir))


def forecast_overview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer's formatted forecast table for high-volume items and for all active items."""
    return dashboard.build_overview_table(baseline_forward_forecasts(spark, data_dir))


def tier_example_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one representative, recently active item per volume tier."""
    examples_df = dashboard.select_representative_items(
        materialize(baseline_forward_forecasts(spark, data_dir))
    )
    return examples_df.select(
        "volume_tier",
        "pool_size",
        "median_forecast_kg",
        "item_code",
        "display_label",
        "forecast_kg",
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each item's demand history and point forecast into one time series for charts."""
    baseline = common.ForwardBaseline(spark, data_dir)
    return dashboard.build_trend_series(baseline.history, baseline.forecasts())


def recent_trend_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's last 120 recorded days, with the latest linked to its forecast and prediction interval."""
    baseline = common.ForwardBaseline(spark, data_dir)
    return dashboard.build_recent_trend(baseline.history, baseline.forecasts())


def procurement_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an advisory one-day order range for each active item, adjusted for spoilage."""
    forecasts = baseline_forward_forecasts(spark, data_dir)
    return procurement.compute_order_ranges(
        forecasts, read_table(spark, data_dir, "loss_rates")
    )


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast request's validation status and, if valid, its model features."""
    history = common.materialize_history(spark, data_dir, "category_code")
    train = splits.split_by_time(features.select_usable_days(history)).train
    trained_encoding = materialize_summary(
        features.filter_encoding(train, features.build_category_encoding(history))
    )
    validated_df = requests.validate_requests(
        read_table(spark, data_dir, "score_requests"), trained_encoding
    )
    return validated_df.select("request_id", "status", *features.MODEL_FEATURES)


def whatif_scenario_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each what-if scenario's status and its item's features with the permitted overrides applied."""
    baselines = forward_features(spark, data_dir)
    return scenarios.build_scenario_features(
        read_table(spark, data_dir, "whatif_scenarios"), baselines
    )


def _build_item_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    histories = forward.build_item_histories(common.item_days(spark, data_dir))
    return forward.with_status(materialize(histories.drop("recent", "total_kg")))
