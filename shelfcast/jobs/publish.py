"""Validate item-day tables and publish only those that pass."""

from pyspark.sql import DataFrame

from shelfcast.operators.quality import QualityBounds, validate
from shelfcast.sources.audit_log import AuditTrail
from shelfcast.storage.location import Journal, Location, utc_now
from shelfcast.storage.published import PublishedTable
from shelfcast.storage.scratch import collect_summary_rows

PASS, FAIL = "PASS", "FAIL"


def item_day_table(output_location: Location) -> PublishedTable:
    return PublishedTable(output_location / "item_day")


def validate_and_report(
    item_days_df: DataFrame, output_path: str, bounds: QualityBounds = QualityBounds()
) -> dict:
    """Run the data quality rules and append a JSON report to `<output_path>/validation`.

    The report has per-rule results under 'rules', and the overall status and counts under 'summary'.
    """
    rule_results = collect_summary_rows(validate(item_days_df, bounds))
    observed_by_rule = {result["rule"]: result["observed"] for result in rule_results}
    blocking_outcomes = [
        result["success"] for result in rule_results if result["blocking"]
    ]
    summary = {
        "status": PASS if all(blocking_outcomes) else FAIL,
        "evaluated": len(blocking_outcomes),
        "successful": sum(blocking_outcomes),
        "candidate_rows": observed_by_rule["row_count"],
        "monitored_negative_net_demand": observed_by_rule["negative_demand"],
    }
    report = {"validated_at": utc_now(), "summary": summary, "rules": rule_results}
    Journal(Location(item_days_df.sparkSession, output_path) / "validation").append(
        report
    )
    return report


def publish_if_valid(
    candidate_df: DataFrame, output_path: str, bounds: QualityBounds = QualityBounds()
) -> dict:
    """Stage a candidate table, validate the staged data, and promote it to `<output_path>/item_day` if it passes.

    Returns the validation summary. If validation fails or the job is interrupted, readers still see the previous table.
    """
    location = Location(candidate_df.sparkSession, output_path)
    audit_trail = AuditTrail.of_run(location)
    table = item_day_table(location)
    version = table.stage(candidate_df)
    summary = validate_and_report(table.read(version), output_path, bounds)["summary"]
    audit_trail.record("VALIDATION_COMPLETED", **summary)
    if summary["status"] == PASS:
        table.promote(version)
        audit_trail.record(
            "OUTPUT_CREATED", path=table.folder.path, records=summary["candidate_rows"]
        )
    return summary
