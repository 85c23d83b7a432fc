"""Feature reference ranges and prediction intervals for demand forecasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import percent
from shelfcast.operators.features import NUMERIC_FEATURES
from shelfcast.operators.quantiles import approx_quantiles, exact_quantiles
from shelfcast.operators.splits import split_by_time
from shelfcast.storage.scratch import (
    broadcast_if_small,
    materialize_summary,
    create_summary_df,
)

FEATURE_QUANTILES = {"p5": 0.05, "p50": 0.5, "p95": 0.95}
RESIDUAL_QUANTILES = {"resid_q_lo": 0.025, "resid_q_hi": 0.975}
COVERAGE_TOLERANCE_KG = 1e-9
BACKTEST_DAYS = 30


def compute_feature_ranges(
    features: DataFrame,
    levels: Mapping[str, float] = FEATURE_QUANTILES,
    feature_cols: Sequence[str] = NUMERIC_FEATURES,
    rank_error: float = 0,
) -> DataFrame:
    """Return the value count and quantiles of each feature. Quantiles are exact unless `rank_error` is nonzero."""
    unpivoted_df = features.unpivot([], list(feature_cols), "feature", "value")
    quantiles_df = _compute_quantiles(
        unpivoted_df, "value", levels, "feature", rank_error
    )
    names_df = create_summary_df(
        features.sparkSession,
        ({"feature": name} for name in feature_cols),
        "feature string",
    )
    return names_df.join(quantiles_df, "feature", "left").fillna(0, "n")


def compute_residual_bounds(predictions: DataFrame, rank_error: float = 0) -> DataFrame:
    """Return the bounds of the central 95% of residuals per volume tier, exact unless `rank_error` is nonzero."""
    tiered_df = predictions.filter("volume_tier IS NOT NULL")
    return materialize_summary(
        _compute_quantiles(
            tiered_df, "residual_kg", RESIDUAL_QUANTILES, "volume_tier", rank_error
        )
    )


def with_demand_range(df: DataFrame, forecast_col: str, bounds: DataFrame) -> DataFrame:
    """Add the 95% prediction interval, with the lower bound clipped at 0. It is null for rows without a tier."""
    lower = F.col(forecast_col) + F.col("resid_q_lo")
    return df.join(
        broadcast_if_small(bounds.select("volume_tier", *RESIDUAL_QUANTILES)),
        "volume_tier",
        "left",
    ).select(
        *df.columns,
        F.when(lower < 0, 0.0).otherwise(lower).alias("range_lower_kg"),
        (F.col(forecast_col) + F.col("resid_q_hi")).alias("range_upper_kg"),
    )


def compute_range_coverage(predictions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the residual bounds, empirical coverage and prediction interval width for each tier."""
    intervals_df = with_demand_range(
        predictions.filter("volume_tier IS NOT NULL"), "predicted_kg", bounds
    )
    lower = F.col("range_lower_kg")
    upper = F.col("range_upper_kg")
    is_covered = F.col("actual_kg").between(
        lower - COVERAGE_TOLERANCE_KG, upper + COVERAGE_TOLERANCE_KG
    )
    width_pct = percent(upper - lower, F.col("predicted_kg"))
    means_df = intervals_df.groupBy("volume_tier").agg(
        percent(F.count_if(is_covered), F.count("*")).alias("coverage_pct"),
        F.avg(upper - lower).alias("mean_width_kg"),
        F.avg(width_pct).alias("mean_width_pct"),
    )
    medians_df = exact_quantiles(
        intervals_df, width_pct, {"median_width_pct": 0.5}, ["volume_tier"]
    ).drop("n")
    return bounds.join(means_df, "volume_tier").join(medians_df, "volume_tier", "left")


def backtest_ranges(
    predictions: DataFrame, test_days: int = BACKTEST_DAYS
) -> DataFrame:
    """Run `compute_range_coverage` on the last `test_days` days, with bounds calibrated only on earlier days.

    In-sample coverage is 95% by construction. This measures the out-of-sample coverage a buyer can expect.
    """
    calibration_df, test_df, _ = split_by_time(predictions, test_days)
    test_counts_df = test_df.groupBy("volume_tier").agg(F.count("*").alias("test_rows"))
    coverage_df = compute_range_coverage(
        test_df, compute_residual_bounds(calibration_df)
    ).withColumnRenamed("n", "calibration_rows")
    return test_counts_df.join(coverage_df, "volume_tier")


def _compute_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, float],
    group_col: str,
    rank_error: float,
) -> DataFrame:
    if rank_error:
        return approx_quantiles(df, F.col(value_col), levels, [group_col], rank_error)
    return exact_quantiles(df, F.col(value_col), levels, [group_col])
