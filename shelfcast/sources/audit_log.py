"""Writer and reader for the JSON Lines audit trail of pipeline runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ordering import number_rows_by_block
from shelfcast.sources.schemas import get_table_schema
from shelfcast.sources.text_files import TextFiles
from shelfcast.storage.location import Journal, Location, generate_unique_name, utc_now
from shelfcast.storage.scratch import create_summary_df

LOG_SUFFIX = ".jsonl"


@dataclass(frozen=True)
class AuditTrail:
    """The audit events of one run. Events contain counts, paths and outcomes, never row-level data."""

    journal: Journal

    @classmethod
    def of_run(cls, output: Location, run_id: str | None = None) -> AuditTrail:
        """Return a run's audit trail under `<output>/audit`, or a new trail if `run_id` is omitted."""
        return cls(
            Journal(
                output
                / "audit"
                / f"{run_id or generate_unique_name('run')}{LOG_SUFFIX}",
                LOG_SUFFIX,
            )
        )

    def record(self, event: str, **context) -> dict:
        entry = {"timestamp": utc_now(), "event": event, **context}
        self.journal.append(entry)
        return entry

    def events(self) -> list[dict]:
        return self.journal.entries()


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all logs under a folder, with the `audit_log_lines` schema plus `log_path`.

    A log is a `*.jsonl` file, or a `*.jsonl` folder of such files. The result is empty if `folder` does not exist.
    """
    if not Location(spark, folder).exists():
        return create_summary_df(
            spark, [], f"{get_table_schema('audit_log_lines')}, log_path string"
        )
    lines_df = TextFiles.below(spark, folder, f"*{LOG_SUFFIX}").lines()
    lines_df = lines_df.withColumn(
        "log_path", F.regexp_replace("path", r"(?<=\.jsonl)/[^/]+\z", "")
    )
    return number_rows_by_block(
        lines_df, ["path", "block_start"], "line_no", by=["log_path"]
    ).selectExpr(
        "xxhash64(log_path) AS log_id",
        "CAST(line_no AS int) AS line_no",
        "line AS line_text",
        "log_path",
    )
