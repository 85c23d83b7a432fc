"""Ingestion and profiling queries over CSV files, raw tables and audit logs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import governance, intake
from shelfcast.operators import audit, cleaning, profiling
from shelfcast.operators.governance import scan_headers
from shelfcast.operators.stacking import union_with_label
from shelfcast.plans import common
from shelfcast.sources.csv_files import Delivery
from shelfcast.sources.schemas import TILL_FEEDS
from shelfcast.sources.tables import Sources, read_table
from shelfcast.storage.scratch import new_scratch_folder


def ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into typed tables and return loaded and quarantined counts per source."""
    return intake.ingest(
        _load_delivery(spark, data_dir), new_scratch_folder(spark, "ingest")
    )


def csv_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered file has its required columns and at least one record."""
    return _load_delivery(spark, data_dir).structure().drop("file_name")


def csv_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from the valid transaction files."""
    return _load_delivery(spark, data_dir).load("transactions").records


def csv_load_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from the valid item master files, preserving names verbatim."""
    return _load_delivery(spark, data_dir).load("item_master").records


def csv_load_wholesale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from the valid wholesale price files."""
    return _load_delivery(spark, data_dir).load("wholesale").records


def csv_load_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from the valid loss rate files, trimming padded headers and numbers."""
    return _load_delivery(spark, data_dir).load("loss_rate").records


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header names of every delivered file and flag those that indicate PII."""
    return scan_headers(_load_delivery(spark, data_dir).files)


def anonymize_loyalty_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the PII columns from the loyalty feed so it can be shared with analysts."""
    loyalty_df = read_table(spark, data_dir, "loyalty_till_records")
    return governance.anonymize(loyalty_df, new_scratch_folder(spark, "anonymize"))


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile report and return each raw source's size, duplicates, date range and value ranges."""
    return intake.profile(
        Sources.from_tables(spark, data_dir), new_scratch_folder(spark, "profile")
    )["sources"]


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values for every column of the four raw sources."""
    return profiling.missing_source_values(Sources.from_tables(spark, data_dir))


def transaction_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value of the sale-or-return and discount flags."""
    return profiling.flag_frequencies(read_table(spark, data_dir, "till_records"))


def unmatched_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sold item codes that are missing from the item master, and the rows they affect."""
    return profiling.unlisted_items(*common.read_sales(spark, data_dir))


def quantity_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each till feed for sales with negative quantities and returns with non-negative quantities."""
    feeds = {
        feed: cleaning.deduplicate_transactions(read_table(spark, data_dir, feed))
        for feed in TILL_FEEDS
    }
    checks = {
        feed: cleaning.check_quantity_signs(cleaning.standardise(df))
        for feed, df in feeds.items()
    }
    return union_with_label(checks, "feed")


def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the number of distinct items, item-days and rows in the two large sources."""
    estimates = {
        table: profiling.approx_cardinalities(
            read_table(spark, data_dir, table).drop("received_at"), date_col
        )
        for table, date_col in (
            ("till_records", "sale_date"),
            ("wholesale_prices", "price_date"),
        )
    }
    return union_with_label(estimates, "table_name")


def audit_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the branches' audit logs into typed events, flagging malformed lines."""
    return audit.parse_events(read_table(spark, data_dir, "audit_log_lines"))


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, duration and retry count of each past refresh."""
    return audit.summarise_runs(audit_log_events(spark, data_dir))


def _load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_drops(read_table(spark, data_dir, "csv_drops"))
