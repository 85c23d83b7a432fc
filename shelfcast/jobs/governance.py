"""Governance checks for category representation and PII, recorded in the audit log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.cleaning import deduplicate_transactions, standardise
from shelfcast.operators.governance import (
    SHIFT_THRESHOLD_PP,
    find_pii_columns,
    compute_representation_shift,
)
from shelfcast.sources.audit_log import AuditTrail
from shelfcast.storage.location import Location
from shelfcast.storage.scratch import materialize_summary


def compute_bias_metrics(shifts_df: DataFrame) -> dict:
    """Compute the metrics for the BIAS_CHECK_COMPLETED audit event."""
    counts_df = shifts_df.selectExpr(
        "count(*) AS categories_checked", "count_if(flagged) AS categories_flagged"
    )
    return {**counts_df.first().asDict(), "threshold_pp": SHIFT_THRESHOLD_PP}


def compute_pii_scan_metrics(columns: Sequence[str]) -> dict:
    """Compute the metrics for the ANONYMIZATION_SCAN_COMPLETED audit event. Includes column names, never values."""
    pii_columns = find_pii_columns(columns)
    return {
        "columns_scanned": len(columns),
        "pii_columns_removed": len(pii_columns),
        "pii_columns": pii_columns,
    }


def run_governance_checks(
    till_records: DataFrame,
    item_master: DataFrame,
    item_days: DataFrame,
    output_path: str,
) -> DataFrame:
    """Run the bias check and PII scan, log both under `output_path`, and return the category shares."""
    audit_trail = AuditTrail.of_run(Location(till_records.sparkSession, output_path))
    shifts_df = materialize_summary(
        compute_representation_shift(
            till_records,
            standardise(deduplicate_transactions(till_records)),
            item_master,
        )
    )
    audit_trail.record("BIAS_CHECK_COMPLETED", **compute_bias_metrics(shifts_df))
    audit_trail.record(
        "ANONYMIZATION_SCAN_COMPLETED", **compute_pii_scan_metrics(item_days.columns)
    )
    return shifts_df


def anonymize(df: DataFrame, output_path: str) -> DataFrame:
    """Drop PII columns from `df` and record their names in the audit log under `output_path`."""
    scan_metrics = compute_pii_scan_metrics(df.columns)
    AuditTrail.of_run(Location(df.sparkSession, output_path)).record(
        "ANONYMIZATION_SCAN_COMPLETED", **scan_metrics
    )
    return df.drop(*scan_metrics["pii_columns"])
