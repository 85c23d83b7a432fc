"""Build the buyer dashboard tables from any model's forward forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_for_display
from shelfcast.operators.forward import STATUSES, filter_current, with_recency_rank
from shelfcast.operators.ordering import (
    select_lowest_scoring_item,
    get_top_rows,
    with_distributed_row_number,
)
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.stacking import explode_segments, union_by_name
from shelfcast.operators.volumes import TIERS
from shelfcast.storage.scratch import broadcast_if_small, materialize_summary

RANGE_COLUMNS = ("range_lower_kg", "range_upper_kg")
TREND_ROWS = 120
EXAMPLE_RECENCY_DAYS = 180


def count_by_status(items: DataFrame) -> DataFrame:
    """Count items per forecast status, including statuses with no items."""
    counts = items.agg(
        *(
            F.count_if(F.col("forecast_status") == status).alias(status)
            for status in STATUSES
        )
    )
    return counts.unpivot([], None, "forecast_status", "item_count")


def build_highlights(forecasts: DataFrame) -> DataFrame:
    """Build the three highlight cards: highest current forecast, largest increase and largest decrease."""
    candidates = filter_current(forecasts).selectExpr(
        "item_code",
        "display_label",
        """stack(3,
            'highest_forecast_demand', forecast_kg, -forecast_kg, 'kg',
            'largest_expected_increase', change_pct, -change_pct, 'pct',
            'largest_expected_decrease', change_pct, change_pct, 'pct'
        ) AS (highlight, amount, score, unit)""",
    )
    return select_lowest_scoring_item(candidates, "highlight", "score").select(
        "highlight",
        "item_code",
        "display_label",
        round_for_display(F.col("amount"), 1).alias("amount"),
        "unit",
    )


def get_top_forecasts(forecasts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the current items with the highest forecast demand."""
    top = get_top_rows(
        filter_current(forecasts),
        [F.desc("forecast_kg"), F.asc("item_code")],
        limit,
        "forecast_rank",
    )
    return top.select(
        "forecast_rank", "item_code", "display_label", "forecast_kg", *RANGE_COLUMNS
    )


def build_overview_table(forecasts: DataFrame) -> DataFrame:
    """Format current forecasts, ranking scope 'all' by label and 'high_volume' by descending forecast."""
    change_pct = round_for_display(F.col("change_pct"), 0)
    lower, upper = (round_for_display(F.col(name), 1) for name in RANGE_COLUMNS)
    high_volume_scope = F.when(F.col("volume_tier") == TIERS[-1], TIERS[-1])
    formatted = explode_segments(
        filter_current(forecasts), "scope", F.lit("all"), high_volume_scope
    ).select(
        "scope",
        "item_code",
        "display_label",
        round_for_display(F.col("forecast_kg"), 1).alias("forecast_kg"),
        round_for_display(F.col("recent_avg_kg"), 1).alias("recent_avg_kg"),
        F.when(change_pct.isNotNull(), F.format_string("%.0f%%", change_pct)).alias(
            "change_text"
        ),
        F.when(
            (lower + upper).isNotNull(), F.format_string("%.1f – %.1f kg", lower, upper)
        ).alias("range_text"),
    )
    is_all_scope = F.col("scope") == "all"
    order_by = [
        F.when(is_all_scope, F.col("display_label")).asc_nulls_last(),
        F.when(~is_all_scope, F.col("forecast_kg")).desc(),
        F.asc("item_code"),
    ]
    ranked = with_distributed_row_number(
        formatted, order_by, "sort_position", by=["scope"]
    )
    return ranked.select("scope", "item_code", "sort_position", *formatted.columns[2:])


def build_selector_list(items: DataFrame) -> DataFrame:
    """Rank all items for the explorer's item selector: usable forecasts first, then by label."""
    display_cols = ("display_label", "forecast_status", "last_known_date", "idle_days")
    priority = F.array_position(F.lit(list(STATUSES)), F.col("forecast_status"))
    order_by = [priority, F.asc_nulls_last("display_label"), F.asc("item_code")]
    ranked = with_distributed_row_number(
        items.select("item_code", *display_cols), order_by, "sort_position"
    )
    return ranked.select("item_code", "sort_position", *display_cols)


def build_trend_series(item_days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union each item's demand history with its forecast point."""
    history = item_days.selectExpr(
        "item_code",
        "'historical' AS series_type",
        "date",
        "daily_demand_kg AS demand_kg",
    )
    forecast_points = forecasts.selectExpr(
        "item_code",
        "'forecast' AS series_type",
        "forecast_date AS date",
        "forecast_kg AS demand_kg",
        *RANGE_COLUMNS,
    )
    return union_by_name([history, forecast_points])


def build_recent_trend(
    item_days: DataFrame, forecasts: DataFrame, rows_per_item: int = TREND_ROWS
) -> DataFrame:
    """Return the recent history of each item with a forecast, populating forecast columns on its latest row only."""
    forecast_cols = ("forecast_date", "forecast_kg", *RANGE_COLUMNS)
    recent_days = with_recency_rank(item_days).filter(
        F.col("rows_back") <= rows_per_item
    )
    available_forecasts = forecasts.filter("forecast_date IS NOT NULL").select(
        "item_code", *forecast_cols
    )
    return recent_days.join(
        broadcast_if_small(available_forecasts), "item_code"
    ).selectExpr(
        "item_code",
        "date",
        "rows_back",
        "daily_demand_kg AS demand_kg",
        *(f"if(rows_back = 1, {name}, NULL) AS {name}" for name in forecast_cols),
    )


def select_representative_items(forecasts: DataFrame) -> DataFrame:
    """Return the forecast row closest to each tier's median, adding `pool_size` and `median_forecast_kg`.

    Only recently sold items are eligible, unless a tier has none.
    """
    cutoff_date = forecasts.agg(
        F.date_sub(F.max("forecast_date"), EXAMPLE_RECENCY_DAYS)
    ).first()[0]
    is_recent = F.col("last_known_date") >= F.lit(cutoff_date).cast("date")
    tiered = forecasts.filter("forecast_kg IS NOT NULL AND volume_tier IS NOT NULL")
    tier_activity = materialize_summary(
        tiered.groupBy("volume_tier").agg(F.bool_or(is_recent).alias("has_recent"))
    )
    eligible = tiered.join(broadcast_if_small(tier_activity), "volume_tier").filter(
        is_recent == F.col("has_recent")
    )
    medians = exact_quantiles(
        eligible, F.col("forecast_kg"), {"median_forecast_kg": 0.5}, ["volume_tier"]
    )
    candidates = (
        eligible.join(broadcast_if_small(materialize_summary(medians)), "volume_tier")
        .withColumnRenamed("n", "pool_size")
        .withColumn(
            "distance", F.abs(F.col("forecast_kg") - F.col("median_forecast_kg"))
        )
    )
    return select_lowest_scoring_item(candidates, "volume_tier", "distance").drop(
        "has_recent", "distance"
    )
