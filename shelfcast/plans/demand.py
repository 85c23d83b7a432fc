"""Queries that build, validate, publish and incrementally update item-day demand."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError
from shelfcast.jobs import build, governance, publish
from shelfcast.jobs.refresh import RefreshRun
from shelfcast.operators import cleaning, demand, procurement
from shelfcast.plans import common
from shelfcast.session import map_concurrently
from shelfcast.sources.schemas import TILL_FEEDS
from shelfcast.sources.tables import Sources, read_table, stream_table
from shelfcast.storage.location import Location
from shelfcast.storage.scratch import new_scratch_folder, create_summary_df
from shelfcast.streaming.demand import CsvDemandStore, DemandStore

# Scheduled refresh times, used by the incremental query as batch boundaries for the till records.
REFRESH_TIMES = ("2023-06-23T18:00:00Z", "2023-06-25T18:00:00Z", "2023-06-27T18:00:00Z")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed transactions joined to their item details. Unmatched transactions are kept."""
    return cleaning.clean_transactions(*common.read_sales(spark, data_dir))


def item_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net demand, mean price and transaction count per item and day."""
    return common.item_days(spark, data_dir)


def item_day_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the item-day table on demand, and return a one-row run summary."""
    summary = build.build_item_days(
        Sources.from_tables(spark, data_dir), new_scratch_folder(spark, "build")
    )
    return create_summary_df(spark, [summary], build.SUMMARY_SCHEMA)


def scheduled_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh and return its audit trail, which ends early if a quality gate fails."""
    refresh = RefreshRun(
        Sources.from_tables(spark, data_dir), new_scratch_folder(spark, "refresh")
    )
    with suppress(DataQualityError):
        refresh.run()
    return refresh.report()


def item_day_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every data quality rule for the item-days of each till feed."""

    def validate_feed(feed: str) -> list[dict]:
        candidate_df = demand.item_day_demand(*common.read_sales(spark, data_dir, feed))
        report = publish.validate_and_report(
            candidate_df, new_scratch_folder(spark, "quality")
        )
        return [{"feed": feed, **rule} for rule in report["rules"]]

    schema = (
        "feed string, rule string, blocking boolean, observed bigint, success boolean,"
        " suite_success_pct double, suite_success boolean"
    )
    return create_summary_df(
        spark,
        (
            rule
            for rules in map_concurrently(spark, validate_feed, TILL_FEEDS)
            for rule in rules
        ),
        schema,
    )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to publish each till feed's item-days in order, and report the published state after each attempt."""
    output_dir = new_scratch_folder(spark, "publish")
    table = publish.item_day_table(Location(spark, output_dir))
    attempts = []
    for attempt, feed in enumerate(TILL_FEEDS, 1):
        result = publish.publish_if_valid(
            demand.item_day_demand(*common.read_sales(spark, data_dir, feed)),
            output_dir,
        )
        published_rows, published_kg = 0, 0.0
        if table.current_version():
            published_rows, published_kg = (
                table.read()
                .selectExpr("count(*)", "round(sum(daily_demand_kg), 3)")
                .first()
            )
        attempts.append(
            {
                "attempt": attempt,
                "feed": feed,
                "candidate_rows": result["candidate_rows"],
                "rules_failed": result["evaluated"] - result["successful"],
                "promoted": result["status"] == publish.PASS,
                "published_rows": published_rows,
                "published_demand_kg": published_kg,
            }
        )
    schema = (
        "attempt int, feed string, candidate_rows bigint, rules_failed int, promoted boolean,"
        " published_rows bigint, published_demand_kg double"
    )
    return create_summary_df(spark, attempts, schema)


def governance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of transactions before and after cleaning, and log it with the PII scan."""
    sales_tables = common.read_sales(spark, data_dir)
    return governance.run_governance_checks(
        *sales_tables,
        demand.item_day_demand(*sales_tables),
        new_scratch_folder(spark, "governance")
    )


def item_day_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert item-day demand in batches, and return it with the first and last batch that changed each row."""
    till_records, item_master = common.read_sales(spark, data_dir)
    store = DemandStore(spark, new_scratch_folder(spark, "upsert"))
    pending_df = till_records
    for batch_id, refresh_time in enumerate(REFRESH_TIMES, 1):
        is_received = F.col("received_at") < F.lit(refresh_time).cast("timestamp")
        store.apply(pending_df.filter(is_received), batch_id)
        pending_df = till_records.filter(~is_received)
    store.apply(pending_df, len(REFRESH_TIMES) + 1)
    return store.item_days(item_master, with_batches=True)


def stream_item_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update item-day demand from the stream of till records, handling late and duplicate rows."""
    store = DemandStore(spark, new_scratch_folder(spark, "demand-stream"))
    store.follow(stream_table(spark, data_dir, "till_records")).awaitTermination()
    return store.item_days(read_table(spark, data_dir, "item_master"))


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update item-day demand by ingesting the branches' transaction CSV files as they arrive."""
    store = CsvDemandStore(spark, new_scratch_folder(spark, "file-stream"))
    store.follow(stream_table(spark, data_dir, "csv_drops")).awaitTermination()
    return store.item_days(read_table(spark, data_dir, "item_master"))


def replenishment_cycle_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each item's demand per delivery cycle, the period that one order must cover."""
    return demand.aggregate_cycle_demand(common.item_days(spark, data_dir))


def demand_with_wholesale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item-day with the wholesale price as of that date and the margin per kg."""
    item_days_df = common.item_days(spark, data_dir).select(
        *demand.ITEM_DAY_KEY, "daily_demand_kg", "avg_selling_price"
    )
    priced_df = procurement.with_wholesale_price(
        item_days_df, read_table(spark, data_dir, "wholesale_prices")
    )
    return priced_df.drop("avg_selling_price")


def spoilage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spoilage per category and month, in kg and at wholesale cost."""
    sources = Sources.from_tables(spark, data_dir)
    item_days_df = demand.item_day_demand(sources.till_records, sources.item_master)
    return procurement.estimate_monthly_spoilage(
        item_days_df, sources.wholesale_prices, sources.loss_rates
    )
