"""Aggregate net daily demand per item, the base table for features, models and dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import last_delivery_day, next_delivery_day
from shelfcast.functions.numbers import round_to_grams
from shelfcast.functions.parsing import parse_day
from shelfcast.operators.cleaning import (
    attach_item_details,
    deduplicate_transactions,
    standardise,
)

ITEM_DAY_KEY = ("date", "item_code")
ITEM_DAY_COLUMNS = (
    *ITEM_DAY_KEY,
    "category_code",
    "category_name",
    "daily_demand_kg",
    "avg_selling_price",
    "transaction_count",
    "negative_net_demand_flag",
)

# Use only sums and counts so that aggregates from separate batches can be merged by addition.
ADDITIVE_TOTALS = {
    "quantity_sum": "sum(quantity_kg)",
    "transaction_count": "count(quantity_kg)",
    "price_sum": "sum(unit_price)",
    "price_count": "count(unit_price)",
}


def aggregate_daily_totals(
    transactions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate standardised transactions into `ADDITIVE_TOTALS` per date and item, including null keys."""
    agg_exprs = (F.expr(sql).alias(name) for name, sql in ADDITIVE_TOTALS.items())
    return transactions.groupBy(*ITEM_DAY_KEY, *by).agg(*agg_exprs, *extra_aggs)


def with_demand(totals: DataFrame) -> DataFrame:
    """Add the net demand, the unweighted mean price and the flag for days when returns exceeded sales."""
    return totals.withColumns(
        {
            "daily_demand_kg": round_to_grams(F.coalesce("quantity_sum", F.lit(0.0))),
            "avg_selling_price": F.try_divide("price_sum", "price_count"),
        }
    ).withColumn("negative_net_demand_flag", F.col("daily_demand_kg") < 0)


def as_item_days(
    totals: DataFrame, item_master: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert daily totals to item-day rows, dropping rows with a null date or item code."""
    valid_totals = totals.filter("date IS NOT NULL AND item_code IS NOT NULL")
    return attach_item_details(with_demand(valid_totals), item_master).select(
        *ITEM_DAY_COLUMNS, *passthrough_cols
    )


def item_day_demand(
    raw_sales: DataFrame, item_master: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build one row per item and day with transactions. `by` adds grouping columns, such as a store.

    Dates are parsed and categories joined after aggregation, when even the busiest item has only one row per day.
    Each valid date has only one string representation, so grouping by the raw string gives the same groups.
    """
    totals = aggregate_daily_totals(
        deduplicate_transactions(raw_sales, by).withColumnRenamed("sale_date", "date"),
        by=by,
    )
    key = F.struct(
        parse_day(F.col("date")).alias("date"),
        F.col("item_code").cast("string").alias("item_code"),
    )
    # `inline` blocks predicate pushdown of the null-key filter, which would parse every transaction's date at the scan.
    return as_item_days(
        totals.select(F.inline(F.array(key)), *by, *ADDITIVE_TOTALS), item_master, *by
    )


def get_sold_items(raw_sales: DataFrame, item_master: DataFrame) -> DataFrame:
    """Return the details of items with at least one item-day. Much cheaper than building the item-day table."""
    valid_sales = standardise(raw_sales).filter(
        "date IS NOT NULL AND item_code IS NOT NULL"
    )
    return attach_item_details(valid_sales.select("item_code").distinct(), item_master)


def describe_item_days(item_days: DataFrame) -> DataFrame:
    """Return a one-row profile of an item-day table: size, date range, negative-demand days and duplicate keys."""
    key_counts = item_days.groupBy(*ITEM_DAY_KEY).agg(
        F.count("*").alias("size"),
        F.count_if("negative_net_demand_flag").alias("negative"),
    )
    return key_counts.selectExpr(
        "coalesce(sum(size), 0) AS item_day_rows",
        "count(DISTINCT item_code) AS distinct_items",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "coalesce(sum(negative), 0) AS negative_item_days",
        "coalesce(bround(100 * sum(negative) / sum(size), 3), 0) AS negative_pct",
        "count_if(size > 1) AS repeated_keys",
    )


def aggregate_cycle_demand(item_days: DataFrame) -> DataFrame:
    """Aggregate demand per item and delivery cycle, giving the quantity that one order must cover."""
    cycle_start = F.col("cycle_start")
    return (
        item_days.withColumn("cycle_start", last_delivery_day(F.col("date")))
        .groupBy("item_code", "cycle_start")
        .agg(
            F.datediff(next_delivery_day(cycle_start), cycle_start).alias("cycle_days"),
            F.count("*").alias("recorded_days"),
            round_to_grams(F.sum("daily_demand_kg")).alias("demand_kg"),
            F.max("daily_demand_kg").alias("peak_day_kg"),
        )
    )
