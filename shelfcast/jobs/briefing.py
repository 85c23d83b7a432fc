"""Build the buyer's pre-delivery briefing from the saved final model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_to_grams
from shelfcast.jobs.forecast import FinalModel
from shelfcast.operators import dashboard, procurement
from shelfcast.operators.forward import FORECAST_COLUMNS, filter_current
from shelfcast.session import build_concurrently
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import materialize


def publish_buyer_briefing(
    model: FinalModel, item_days: DataFrame, loss_rates: DataFrame, output_path: str
) -> Bundle:
    """Publish the forecasts and six buyer-facing tables, all derived from a single scoring run."""
    spark = item_days.sparkSession
    forecasts_df = materialize(model.forecasts(item_days).select(*FORECAST_COLUMNS))
    table_builders = {
        "forward_forecasts": lambda: forecasts_df,
        "top_current_forecasts": lambda: dashboard.get_top_forecasts(forecasts_df),
        "forecast_highlights": lambda: dashboard.build_highlights(forecasts_df),
        "forecast_overview_table": lambda: dashboard.build_overview_table(forecasts_df),
        "item_selector_list": lambda: dashboard.build_selector_list(forecasts_df),
        "recent_trend_window": lambda: dashboard.build_recent_trend(
            item_days, forecasts_df
        ),
        "procurement_range": lambda: procurement.compute_order_ranges(
            forecasts_df, loss_rates
        ),
    }
    briefing = Bundle(Location(spark, output_path))
    briefing.publish(
        build_concurrently(spark, table_builders),
        model_version=model.forecaster.version,
    )
    return briefing


def build_order_sheet(briefing: Bundle) -> DataFrame:
    """Join the tables of a published briefing into one row per item with a current forecast."""
    tables = briefing.read_all()
    trends_by_item = tables["recent_trend_window"].groupBy("item_code")
    detail_dfs = (
        tables["top_current_forecasts"].select("item_code", "forecast_rank"),
        tables["forecast_overview_table"]
        .filter("scope = 'all'")
        .select("item_code", "sort_position", "change_text", "range_text"),
        trends_by_item.agg(
            F.count("*").alias("trend_rows"),
            F.min("date").alias("trend_start"),
            round_to_grams(F.sum("demand_kg")).alias("trend_demand_kg"),
        ),
        tables["procurement_range"].drop("forecast_date"),
    )
    order_sheet_df = filter_current(tables["forward_forecasts"]).select(
        "item_code",
        "display_label",
        "volume_tier",
        "forecast_date",
        "forecast_kg",
        *dashboard.RANGE_COLUMNS
    )
    for detail_df in detail_dfs:
        order_sheet_df = order_sheet_df.join(detail_df, "item_code", "left")
    return order_sheet_df
