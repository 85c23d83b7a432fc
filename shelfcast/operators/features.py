"""Feature engineering. To avoid leakage, each feature uses only data known before the day it describes.

Lags and rolling windows count an item's recorded days, not calendar days. All share one window spec, so they
cost one shuffle and one sort, and a window partition holds at most one row per calendar day.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_inputs
from shelfcast.operators.demand import ITEM_DAY_KEY
from shelfcast.operators.ordering import with_rank
from shelfcast.storage.scratch import broadcast_if_small, materialize

log = logging.getLogger(__name__)

TARGET = "daily_demand_kg"
CALENDAR_FEATURES = (
    "day_of_week",
    "is_weekend",
    "is_replenishment_day",
    "month",
    "day_of_year",
    "week_of_year",
)
DEMAND_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "roll_mean_7",
    "roll_mean_14",
    "roll_std_7",
    "item_expanding_mean_demand",
)
PRICE_FEATURES = ("price_lag_1", "price_roll_mean_7", "price_change_pct_7")
NUMERIC_FEATURES = (*CALENDAR_FEATURES, *DEMAND_FEATURES, *PRICE_FEATURES)
MODEL_FEATURES = (*NUMERIC_FEATURES, "category_index")

LAGS = (1, 7, 14)
MIN_HISTORY_ROWS = max(LAGS)
_HAS_MIN_HISTORY = f"earlier_rows >= {MIN_HISTORY_ROWS}"


class FeatureTable(NamedTuple):
    """Feature rows with their category encoding, coverage statistics and materialized source history."""

    rows: DataFrame
    encoding: DataFrame
    coverage: dict
    history: DataFrame


def build_features(item_days: DataFrame) -> FeatureTable:
    """Build the target and features for every item-day with enough history. Scans `item_days` once."""
    history = materialize(with_history_features(item_days))
    encoding = build_category_encoding(history)
    coverage = compute_feature_coverage(history).first().asDict()
    log.info("built model features: %s", coverage)
    features = with_category_index(select_usable_days(history), encoding)
    output_cols = (
        *ITEM_DAY_KEY,
        "category_code",
        "category_name",
        TARGET,
        *MODEL_FEATURES,
    )
    return FeatureTable(features.select(*output_cols), encoding, coverage, history)


def with_history_features(item_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the demand and price features, and each row's position in its item's history.

    `earlier_rows` counts the preceding rows, and `rows_back` is 1 on the latest row. These let a materialized
    history be reused for the time split and the forward features without another sort. The window is partitioned
    by item and the `by` columns.
    """
    window = Window.partitionBy("item_code", *by).orderBy("date")
    last_7, last_14, expanding = (
        window.rowsBetween(start, -1) for start in (-7, -14, Window.unboundedPreceding)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earlier_rows = F.row_number().over(window) - 1
    price_col = "avg_selling_price"
    previous_price = F.lag(price_col).over(window)
    return item_days.withColumns(
        {
            "earlier_rows": earlier_rows,
            "rows_back": (F.count("*").over(full_window) - earlier_rows).cast("int"),
            **{f"lag_{lag}": F.lag(TARGET, lag).over(window) for lag in LAGS},
            "roll_mean_7": F.when(earlier_rows >= 3, F.avg(TARGET).over(last_7)),
            "roll_mean_14": F.when(earlier_rows >= 5, F.avg(TARGET).over(last_14)),
            "roll_std_7": F.when(earlier_rows >= 3, F.stddev_samp(TARGET).over(last_7)),
            "item_expanding_mean_demand": F.when(
                earlier_rows >= 5, F.avg(TARGET).over(expanding)
            ),
            "price_lag_1": previous_price,
            "price_roll_mean_7": F.when(
                F.count(price_col).over(last_7) >= 3, F.avg(price_col).over(last_7)
            ),
            "price_change_pct_7": F.try_divide(
                previous_price, F.lag(price_col, 8).over(window)
            )
            - 1,
        }
    )


def select_usable_days(history: DataFrame) -> DataFrame:
    """Filter `with_history_features` output to rows with enough history for every lag, and add calendar features."""
    return history.filter(_HAS_MIN_HISTORY).withColumns(calendar_inputs(F.col("date")))


def build_category_encoding(items: DataFrame) -> DataFrame:
    """Build a zero-based category index from items or item-days, ordered by numeric code with unknown last."""
    categories = items.groupBy("category_code").agg(
        F.count_distinct("item_code").alias("item_count")
    )
    order_by = [
        F.col("category_code").try_cast("bigint").asc_nulls_last(),
        F.asc("category_code"),
    ]
    ranked = with_rank(categories, order_by, "rank")
    return ranked.selectExpr(
        "category_code", "rank - 1 AS category_index", "item_count"
    )


def filter_encoding(df: DataFrame, encoding: DataFrame) -> DataFrame:
    """Filter the encoding to the categories present in `df`."""
    return encoding.join(df.select("category_code").distinct(), "category_code")


def with_category_index(df: DataFrame, encoding: DataFrame) -> DataFrame:
    """Add `category_index`, which is null for categories missing from the encoding."""
    index_lookup = broadcast_if_small(
        encoding.select("category_code", "category_index")
    )
    return df.join(index_lookup, "category_code", "left").select(
        *df.columns, "category_index"
    )


def compute_feature_coverage(history: DataFrame) -> DataFrame:
    """Summarise `with_history_features` output in one row: usable and dropped row counts, and the usable date range."""
    return history.selectExpr(
        "count(*) AS rows_in",
        f"count_if({_HAS_MIN_HISTORY}) AS rows_out",
        f"count_if(NOT {_HAS_MIN_HISTORY}) AS rows_dropped",
        f"min(date) FILTER (WHERE {_HAS_MIN_HISTORY}) AS first_date",
        f"max(date) FILTER (WHERE {_HAS_MIN_HISTORY}) AS last_date",
    )
