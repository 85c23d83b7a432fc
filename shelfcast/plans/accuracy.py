"""Accuracy queries for the seasonal-naive baseline. The underlying operators can evaluate any model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, fairness, monitoring, ranges, splits
from shelfcast.plans import common
from shelfcast.storage.scratch import materialize

APPROX_RANK_ERROR = 0.001


def baseline_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal-naive prediction and residual for each hold-out row."""
    predictions = common.Baseline(spark, data_dir).tiered_predictions
    return predictions.select(
        "date",
        "item_code",
        "category_name",
        "volume_tier",
        "actual_kg",
        "predicted_kg",
        "residual_kg",
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hold-out error overall and on the top ten items against the 20% MAPE target."""
    baseline = common.Baseline(spark, data_dir)
    return accuracy.evaluate_overall_and_top_items(
        baseline.segments.with_top_flag(materialize(baseline.predictions))
    )


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out error per category, lowest error first."""
    return accuracy.evaluate_by_category(
        materialize(common.Baseline(spark, data_dir).predictions)
    )


def error_by_volume_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out error per volume tier, to show whether low-volume items have higher error."""
    return accuracy.evaluate_by_tier(
        common.Baseline(spark, data_dir).tiered_predictions
    )


def error_near_zero_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hold-out error on item-days with demand below 2 kg against all other item-days."""
    return accuracy.evaluate_by_demand_level(
        materialize(common.Baseline(spark, data_dir).predictions)
    )


def near_zero_demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of hold-out demand with narrow bins around 2 kg."""
    return accuracy.build_near_zero_histogram(
        common.Baseline(spark, data_dir).predictions
    )


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-to-worst error gaps across tiers and categories, and whether they require mitigation."""
    return fairness.compute_tier_and_category_gaps(
        common.Baseline(spark, data_dir).tiered_predictions
    )


def demand_range_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each tier's 95% prediction interval on hold-out residuals and report its coverage and width."""
    predictions = common.Baseline(spark, data_dir).tiered_predictions
    return ranges.compute_range_coverage(
        predictions, ranges.compute_residual_bounds(predictions)
    )


def range_coverage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-sample interval coverage on the last 30 hold-out days, calibrating on the earlier ones."""
    return ranges.backtest_ranges(common.Baseline(spark, data_dir).tiered_predictions)


def approx_range_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tier's 95% prediction interval bounds in a single pass."""
    return ranges.compute_residual_bounds(
        common.Baseline(spark, data_dir).tiered_predictions, APPROX_RANK_ERROR
    )


def baseline_fold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline error per validation fold, which tuned models must improve on."""
    train = common.Baseline(spark, data_dir).split.train
    return accuracy.evaluate_by_fold(
        accuracy.seasonal_naive(train), splits.build_rolling_origin_folds(train)
    )


def weekly_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out error and the error gap between tiers for each week."""
    baseline = common.Baseline(spark, data_dir)
    return monitoring.weekly_errors(baseline.segments.label(baseline.predictions))
