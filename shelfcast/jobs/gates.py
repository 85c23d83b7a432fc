"""Data quality checks that can fail a build or refresh before anything is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError
from shelfcast.operators.cleaning import UNMATCHED
from shelfcast.operators.demand import describe_item_days
from shelfcast.operators.profiling import source_sizes
from shelfcast.sources.tables import Sources
from shelfcast.storage.scratch import collect_summary_rows


def compute_source_metrics(sources: Sources) -> dict:
    """Compute the metrics for the RUN_STARTED audit event."""
    stats_by_table = {
        row["table_name"]: row for row in collect_summary_rows(source_sizes(sources))
    }
    return {
        "transaction_records": stats_by_table["till_records"]["row_count"],
        "item_master_records": stats_by_table["item_master"]["row_count"],
        "unreadable_dates": stats_by_table["till_records"]["unreadable_dates"],
        "empty_sources": [
            table_name
            for table_name, stats in stats_by_table.items()
            if not stats["row_count"]
        ],
    }


def compute_cleaning_metrics(counts_df: DataFrame, raw_row_count: int) -> dict:
    """Compute the metrics for the CLEANING_COMPLETED audit event.

    Each row of `counts_df` aggregates `records` cleaned transactions for one item, of which
    `wrong_signs` have an invalid sign.
    """
    metrics_df = counts_df.selectExpr(
        "coalesce(sum(records), 0) AS records",
        f"coalesce(sum(if({UNMATCHED}, records, 0)), 0) AS unmatched_item_master_records",
        f"count(DISTINCT if({UNMATCHED}, item_code, NULL)) AS unmatched_items",
        "coalesce(sum(wrong_signs), 0) AS wrong_signs",
    )
    return (
        metrics_df.withColumn("duplicates_removed", raw_row_count - F.col("records"))
        .first()
        .asDict()
    )


def require_non_empty_sources(source_metrics: dict) -> None:
    if source_metrics["empty_sources"]:
        raise DataQualityError(
            "empty_source", f"no rows in {source_metrics['empty_sources']}"
        )


def require_valid_dates(source_metrics: dict) -> None:
    if source_metrics["unreadable_dates"]:
        raise DataQualityError(
            "bad_date",
            f"{source_metrics['unreadable_dates']} sale dates aren't real yyyy-MM-dd days",
        )


def require_valid_signs(cleaning_metrics: dict) -> None:
    if cleaning_metrics["wrong_signs"]:
        raise DataQualityError(
            "bad_sign",
            f"{cleaning_metrics['wrong_signs']} sales are negative or returns not negative",
        )


def require_row_preserving_join(item_master: DataFrame) -> None:
    """Require unique item codes in the item master, since duplicate join keys would fan out transactions."""
    duplicate_count = item_master.selectExpr(
        "count(item_code) - count(DISTINCT item_code)"
    ).first()[0]
    if duplicate_count:
        raise DataQualityError(
            "repeated_item",
            f"{duplicate_count} repeated item codes would multiply transactions",
        )


def require_one_row_per_item_day(item_days: DataFrame) -> dict:
    """Require unique item-day keys, and return the table statistics computed for the check."""
    stats = describe_item_days(item_days).first().asDict()
    if stats["repeated_keys"]:
        raise DataQualityError(
            "repeated_item_day", f"{stats['repeated_keys']} item-days have several rows"
        )
    return stats
