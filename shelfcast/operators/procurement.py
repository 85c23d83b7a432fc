"""Procurement calculations: order quantities, spoilage allowances, wholesale prices and margins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.parsing import finite_or_null, parse_day, parse_number
from shelfcast.operators.forward import filter_current
from shelfcast.operators.stacking import union_by_name


def item_loss_rates(loss_rates: DataFrame) -> DataFrame:
    """Compute `loss_rate_pct` per item as the mean of its distinct parseable rates in [0, 100)."""
    rates = loss_rates.select(
        F.col("item_code").cast("string"),
        parse_number(F.trim("loss_rate_pct")).alias("rate"),
    )
    valid_rates = rates.filter(
        "item_code IS NOT NULL AND rate >= 0 AND rate < 100"
    ).distinct()
    return valid_rates.groupBy("item_code").agg(F.avg("rate").alias("loss_rate_pct"))


def aggregate_daily_quotes(wholesale_prices: DataFrame) -> DataFrame:
    """Compute `wholesale_price` per item and `price_date` as the mean of the distinct positive quotes."""
    quotes = wholesale_prices.select(
        F.col("item_code").cast("string"),
        parse_day(F.col("price_date")).alias("price_date"),
        finite_or_null(F.col("wholesale_price")).alias("price"),
    )
    valid_quotes = quotes.filter(
        "item_code IS NOT NULL AND price_date IS NOT NULL AND price > 0"
    ).distinct()
    return valid_quotes.groupBy("item_code", "price_date").agg(
        F.avg("price").alias("wholesale_price")
    )


def with_wholesale_price(
    item_days: DataFrame, wholesale_prices: DataFrame
) -> DataFrame:
    """Add the latest quote as of each day, its age, and the margin per kg. Future quotes are never used.

    The as-of join unions quotes with item-days and forward-fills the last quote, so each day matches
    at most one quote.
    """
    quotes = aggregate_daily_quotes(wholesale_prices).selectExpr(
        "item_code", "price_date AS date", "(price_date, wholesale_price) AS quote"
    )
    window = (
        Window.partitionBy("item_code")
        .orderBy("date", F.isnull("quote"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = union_by_name([item_days, quotes]).withColumn(
        "known", F.last("quote", ignorenulls=True).over(window)
    )
    return filled.filter("quote IS NULL").selectExpr(
        *item_days.columns,
        "known.*",
        "datediff(date, known.price_date) AS price_age_days",
        "avg_selling_price - known.wholesale_price AS margin_per_kg",
    )


def compute_order_ranges(forecasts: DataFrame, loss_rates: DataFrame) -> DataFrame:
    """Compute recommended order quantities that cover each current item's forecast after spoilage."""
    sellable_share = 1 - F.coalesce("loss_rate_pct", F.lit(0.0)) / 100

    def compute_order_quantity(demand_col: str) -> Column:
        return (
            F.when(F.col(demand_col) < 0, 0.0).otherwise(F.col(demand_col))
            / sellable_share
        )

    forecasts_with_rates = filter_current(forecasts).join(
        item_loss_rates(loss_rates), "item_code", "left"
    )
    return forecasts_with_rates.select(
        "item_code",
        "forecast_date",
        "loss_rate_pct",
        compute_order_quantity("forecast_kg").alias("order_kg"),
        compute_order_quantity("range_lower_kg").alias("order_lower_kg"),
        compute_order_quantity("range_upper_kg").alias("order_upper_kg"),
    )


def estimate_monthly_spoilage(
    item_days: DataFrame, wholesale_prices: DataFrame, loss_rates: DataFrame
) -> DataFrame:
    """Aggregate the quantity sold and the estimated spoilage quantity and cost per category and month."""
    sales_with_prices = with_wholesale_price(
        item_days.filter("daily_demand_kg > 0"), wholesale_prices
    )
    loss_sql = "daily_demand_kg * loss_rate_pct / (100 - loss_rate_pct)"
    measures = {
        "sold_kg": "daily_demand_kg",
        "loss_kg": loss_sql,
        "unrated_kg": "if(loss_rate_pct IS NULL, daily_demand_kg, NULL)",
        "loss_cost": f"{loss_sql} * wholesale_price",
    }
    return (
        sales_with_prices.join(item_loss_rates(loss_rates), "item_code", "left")
        .groupBy("category_code", F.trunc("date", "month").alias("month_start"))
        .agg(
            *(
                F.expr(f"coalesce(sum({sql}), 0D) AS {name}")
                for name, sql in measures.items()
            )
        )
    )
