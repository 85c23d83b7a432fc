"""Incrementally update item-day demand from new and late-arriving transactions, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_day
from shelfcast.operators.cleaning import (
    deduplicate_transactions,
    should_partition_by_day,
    standardise,
)
from shelfcast.operators.demand import (
    ADDITIVE_TOTALS,
    ITEM_DAY_KEY,
    as_item_days,
    aggregate_daily_totals,
)
from shelfcast.sources.csv_files import Delivery
from shelfcast.sources.schemas import TRANSACTION_COLUMNS, as_ddl
from shelfcast.storage.batched import BatchedTables, TableLayout
from shelfcast.streaming.maintained import IncrementalTables


def add_up(changes: DataFrame) -> DataFrame:
    """Aggregate per-batch deltas into one row per item-day."""
    return changes.groupBy(*ITEM_DAY_KEY).agg(
        *(F.sum(column).alias(column) for column in ADDITIVE_TOTALS),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )


class DemandStore(IncrementalTables):
    """Item-day totals and their deduplicated transactions, built incrementally from raw till records.

    Duplicates share a sale date, so each batch deduplicates only against the dates it contains. It then
    appends a delta for each item-day without rewriting existing data. Late rows are counted, and late
    duplicates dropped, regardless of their delay.
    """

    layouts = {
        "transactions": TableLayout(
            as_ddl(TRANSACTION_COLUMNS),
            partition="CAST(replace(left(sale_date, 7), '-') AS int)",
            day="sale_date",
        ),
        "item_days": TableLayout(
            "date date, item_code string, quantity_sum double, transaction_count bigint,"
            " price_sum double, price_count bigint, first_batch int, last_batch int",
            partition="year(date) * 100 + month(date)",
            day="date",
            merge=add_up,
        ),
    }

    def update(self, tables: BatchedTables, batch_df: DataFrame, batch_id: int) -> None:
        merge_transactions(tables, batch_df, batch_id)

    def item_days(
        self, item_master_df: DataFrame, with_batches: bool = False
    ) -> DataFrame:
        """Return the current item-day table, optionally with the first and last batch that changed each row."""
        batch_columns = ("first_batch", "last_batch") if with_batches else ()
        return as_item_days(
            self.tables().read("item_days"), item_master_df, *batch_columns
        )


class CsvDemandStore(DemandStore):
    """A `DemandStore` that ingests CSV drops. Records rejected transaction files and ignores other sources."""

    layouts = {
        **DemandStore.layouts,
        "held_back": TableLayout(
            "file_id bigint, source_name string, file_name string, reason string, detail string"
        ),
    }

    def update(self, tables: BatchedTables, batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery.from_drops(batch_df.filter("source_name = 'transactions'"))
        loaded = delivery.load("transactions")
        tables.append("held_back", delivery.held_back([loaded]))
        merge_transactions(
            tables,
            loaded.records.withColumn("sale_date", F.col("sale_date").cast("string")),
            batch_id,
        )

    def held_back(self) -> DataFrame:
        return self.tables().read("held_back")


def merge_transactions(
    tables: BatchedTables, till_records_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append previously unseen transactions and their item-day deltas, and return the deltas."""
    valid_df = till_records_df.filter(
        parse_day(F.col("sale_date")).isNotNull() & F.col("item_code").isNotNull()
    )
    new_df = tables.unseen(
        "transactions", deduplicate_transactions(valid_df), TRANSACTION_COLUMNS
    )
    # Deduplicating against stored transactions may trigger a shuffle that loses the range partitioning.
    is_range_partitioned = tables.is_empty("transactions") and should_partition_by_day(
        valid_df
    )
    appended_df = tables.append("transactions", new_df, is_range_partitioned)
    deltas_df = aggregate_daily_totals(standardise(appended_df)).selectExpr(
        "*", f"{batch_id} AS first_batch", f"{batch_id} AS last_batch"
    )
    return tables.append("item_days", deltas_df)
