"""Incrementally update each item's features for its next delivery day as till records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import GRAMS_PER_KG, sum_grams
from shelfcast.operators.demand import ITEM_DAY_KEY, with_demand
from shelfcast.operators.features import NUMERIC_FEATURES, TARGET
from shelfcast.operators.forward import (
    RECENT_DAY_COLUMNS,
    build_item_histories,
    with_next_delivery_features,
)
from shelfcast.operators.stacking import union_by_name
from shelfcast.storage.batched import BatchedTables, TableLayout
from shelfcast.storage.scratch import materialize
from shelfcast.streaming.demand import DemandStore, add_up, merge_transactions


def latest_versions(histories: DataFrame) -> DataFrame:
    """Return the latest record for each item, by batch ID."""
    latest_record = F.max_by(
        F.struct(*histories.columns), F.coalesce("batch", F.lit(-1))
    )
    return (
        histories.groupBy("item_code")
        .agg(latest_record.alias("latest"))
        .select("latest.*")
    )


class ForwardFeatureStore(DemandStore):
    """A `DemandStore` that also maintains per-item totals and recent days. Each batch writes only affected items."""

    layouts = {
        **DemandStore.layouts,
        "items": TableLayout(
            "item_code string, last_known_date date, n_history_rows bigint, total_kg double,"
            f" recent array<struct<date: date, {TARGET}: double, avg_selling_price: double>>, batch int",
            merge=latest_versions,
        ),
    }

    def update(self, tables: BatchedTables, batch_df: DataFrame, batch_id: int) -> None:
        committed_tables = self.tables()
        deltas_df = merge_transactions(tables, batch_df, batch_id)
        if not deltas_df.isEmpty():
            before_df = materialize(
                committed_tables.matching("item_days", deltas_df, ITEM_DAY_KEY)
            )
            histories = materialize(
                committed_tables.matching("items", deltas_df, ["item_code"])
            )
            updated_df = _update_item_histories(
                histories, before_df, add_up(before_df.unionByName(deltas_df))
            )
            tables.append("items", updated_df.withColumn("batch", F.lit(batch_id)))

    def features(self) -> DataFrame:
        """Return each item's next delivery date and the numeric features for that date."""
        features_df = with_next_delivery_features(self.tables().read("items"))
        return features_df.select(
            "item_code",
            "last_known_date",
            "n_history_rows",
            "forecast_date",
            *NUMERIC_FEATURES,
        )


def _update_item_histories(
    histories: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Update item histories from the before and after totals of changed item-days, without reading other days.

    Item-days are upserted but never deleted, so a day evicted from `recent` cannot re-enter it.
    """
    before_df, after_df = (
        with_demand(df).select("item_code", *RECENT_DAY_COLUMNS)
        for df in (before_df, after_df)
    )
    unchanged_df = histories.selectExpr("item_code", "inline(recent)").join(
        before_df, list(ITEM_DAY_KEY), "left_anti"
    )
    recent_df = build_item_histories(union_by_name([unchanged_df, after_df])).select(
        "item_code", "last_known_date", "recent"
    )
    contribution_dfs = [
        histories.selectExpr("item_code", "n_history_rows AS days", "total_kg AS kg"),
        before_df.selectExpr("item_code", "-1 AS days", f"-{TARGET} AS kg"),
        after_df.selectExpr("item_code", "1 AS days", f"{TARGET} AS kg"),
    ]
    totals_df = (
        union_by_name(contribution_dfs)
        .groupBy("item_code")
        .agg(
            F.sum("days").alias("n_history_rows"),
            (sum_grams(F.col("kg")) / GRAMS_PER_KG).alias("total_kg"),
        )
    )
    return recent_df.join(totals_df, "item_code")
