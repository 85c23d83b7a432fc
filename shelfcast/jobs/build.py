"""Build the item-day table on demand."""

from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError
from shelfcast.jobs import gates
from shelfcast.jobs.publish import item_day_table
from shelfcast.operators.cleaning import (
    WRONG_SIGN,
    attach_item_details,
    deduplicate_transactions,
    standardise,
)
from shelfcast.operators.demand import as_item_days, aggregate_daily_totals
from shelfcast.sources.audit_log import AuditTrail
from shelfcast.sources.tables import Sources
from shelfcast.storage.location import Location
from shelfcast.storage.scratch import materialize

STATUS_WRITTEN = "written"
SUMMARY_SCHEMA = (
    "status string, raw_rows bigint, cleaned_rows bigint, duplicates_removed bigint, unmatched_rows bigint,"
    " unmatched_items bigint, item_day_rows bigint, distinct_items bigint, first_date date, last_date date,"
    " negative_item_days bigint, negative_pct double"
)


def build_item_days(sources: Sources, output_path: str) -> dict:
    """Validate, clean and aggregate the sources, and replace `<output_path>/item_day` if all quality checks pass.

    Returns a summary matching `SUMMARY_SCHEMA`, whose status is 'written' or the failed check's reason code.
    Transactions are deduplicated once and never persisted: the checks use counts aggregated with the daily totals.
    """
    location = Location(sources.till_records.sparkSession, output_path)
    audit_trail = AuditTrail.of_run(location)
    table = item_day_table(location)
    source_metrics = audit_trail.record(
        "RUN_STARTED", **gates.compute_source_metrics(sources)
    )

    transactions_df = standardise(deduplicate_transactions(sources.till_records))
    count_exprs = (
        F.count("*").alias("records"),
        F.count_if(F.expr(WRONG_SIGN)).alias("wrong_signs"),
    )
    totals_df = materialize(aggregate_daily_totals(transactions_df, *count_exprs))
    cleaning_metrics = gates.compute_cleaning_metrics(
        attach_item_details(totals_df, sources.item_master),
        source_metrics["transaction_records"],
    )
    summary = {
        "raw_rows": source_metrics["transaction_records"],
        "cleaned_rows": cleaning_metrics["records"],
        "duplicates_removed": cleaning_metrics["duplicates_removed"],
        "unmatched_rows": cleaning_metrics["unmatched_item_master_records"],
        "unmatched_items": cleaning_metrics["unmatched_items"],
    }
    try:
        gates.require_non_empty_sources(source_metrics)
        gates.require_valid_dates(source_metrics)
        gates.require_valid_signs(cleaning_metrics)
        gates.require_row_preserving_join(sources.item_master)
        audit_trail.record("CLEANING_COMPLETED", **cleaning_metrics)
        staged_version = table.stage(as_item_days(totals_df, sources.item_master))
        output_metrics = gates.require_one_row_per_item_day(table.read(staged_version))
    except DataQualityError as error:
        audit_trail.record("RUN_STOPPED", status=error.reason)
        return {"status": error.reason, **summary}

    audit_trail.record(
        "TRANSFORMATION_COMPLETED",
        item_day_records=output_metrics["item_day_rows"],
        negative_net_demand_flagged=output_metrics["negative_item_days"],
    )
    table.promote(staged_version)
    audit_trail.record(
        "OUTPUT_CREATED",
        path=table.folder.path,
        records=output_metrics["item_day_rows"],
    )
    return {"status": STATUS_WRITTEN, **summary, **output_metrics}
