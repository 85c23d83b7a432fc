"""Scheduled refresh before each delivery: check sources, clean, aggregate, validate, publish, run governance checks."""

import datetime
import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError, ShelfcastError
from shelfcast.functions.calendar import DELIVERY_DAYS, REFRESH_HOUR
from shelfcast.functions.parsing import is_invalid_date
from shelfcast.jobs import gates
from shelfcast.jobs.governance import compute_bias_metrics, compute_pii_scan_metrics
from shelfcast.jobs.publish import FAIL, item_day_table, validate_and_report
from shelfcast.operators.cleaning import (
    WRONG_SIGN,
    attach_item_details,
    deduplicate_transactions,
    standardise,
)
from shelfcast.operators.demand import as_item_days, aggregate_daily_totals
from shelfcast.operators.governance import compute_representation_shift
from shelfcast.operators.quality import QualityBounds
from shelfcast.sources.audit_log import AuditTrail
from shelfcast.sources.pinning import pin_records, get_pinned_records
from shelfcast.sources.tables import Sources
from shelfcast.storage.location import Location
from shelfcast.storage.published import PublishedTable
from shelfcast.storage.scratch import create_summary_df

log = logging.getLogger(__name__)

# Cron expression (UTC) for the evening before each delivery.
SCHEDULE = f"0 {REFRESH_HOUR} * * SUN,TUE,FRI"

# Metrics shown in the run report, keyed by each stage's completion event, in execution order.
REPORTED_METRICS = {
    "RUN_STARTED": ("transaction_records", "item_master_records"),
    "CLEANING_COMPLETED": (
        "records",
        "duplicates_removed",
        "unmatched_item_master_records",
    ),
    "TRANSFORMATION_COMPLETED": ("item_day_records", "negative_net_demand_flagged"),
    "VALIDATION_COMPLETED": ("evaluated", "successful"),
    "OUTPUT_CREATED": ("records",),
    "BIAS_CHECK_COMPLETED": ("categories_checked", "categories_flagged"),
    "ANONYMIZATION_SCAN_COMPLETED": ("columns_scanned", "pii_columns_removed"),
}


def scheduled_run_id(now: datetime.datetime) -> str:
    """Return the ID of the latest scheduled run as of `now`. A restart before the next run is due gets the same ID."""
    run_date = (
        now.astimezone(datetime.timezone.utc) - datetime.timedelta(hours=REFRESH_HOUR)
    ).date()
    while (run_date.weekday() + 1) % 7 not in DELIVERY_DAYS.values():
        run_date -= datetime.timedelta(days=1)
    return f"refresh-{run_date}"


class RefreshRun:
    """A single refresh run, resumable with the same `run_id`.

    A stage is complete once its event is in the audit trail, and its output is persisted first. The audit
    trail therefore also acts as the checkpoint, and no event is written twice.

    The first stage pins the input for all later stages. Data that arrives afterwards is left for the next
    run; if it cannot be distinguished from the pinned rows, a resumed run fails instead of mixing the two.
    """

    def __init__(
        self,
        sources: Sources,
        output: str,
        run_id: str | None = None,
        bounds: QualityBounds = QualityBounds(),
    ):
        self.sources = sources
        self.bounds = bounds
        self.output = Location(sources.till_records.sparkSession, output)
        self.run_id = run_id or scheduled_run_id(
            datetime.datetime.now(datetime.timezone.utc)
        )
        self.trail = AuditTrail.of_run(self.output, self.run_id)
        self._cleaned = PublishedTable(
            self.output / "runs" / self.run_id / "cleaned_transactions"
        )
        self._item_master = PublishedTable(
            self.output / "runs" / self.run_id / "item_master"
        )
        self._item_days = item_day_table(self.output)
        self._finished: dict[str, dict] = {}

    def run(self) -> None:
        """Run pending stages. A failed quality gate raises `DataQualityError`, leaving the published table unchanged."""
        self._finished = {entry["event"]: entry for entry in self.trail.events()}
        stages = (
            self._start,
            self._clean,
            self._aggregate,
            self._validate,
            self._publish,
            self._govern,
            self._scan,
        )
        for event, stage in zip(REPORTED_METRICS, stages, strict=True):
            if event not in self._finished:
                self._finished[event] = self.trail.record(
                    event, **_with_one_retry(stage)
                )
            if self._finished[event].get("status") == FAIL:
                raise DataQualityError(
                    "failed_validation",
                    f"see the report in {self.output.path}/validation",
                )

    def report(self) -> DataFrame:
        """Return the persisted audit trail with one row per event and metric."""
        rows = (
            {**entry, "step_no": step_no, "figure": metric, "amount": entry[metric]}
            for step_no, entry in enumerate(self.trail.events(), 1)
            for metric in REPORTED_METRICS[entry["event"]]
        )
        schema = (
            "step_no int, event string, figure string, amount bigint, status string"
        )
        return create_summary_df(self.output.spark, rows, schema)

    def _start(self) -> dict:
        source_metrics = gates.compute_source_metrics(self.sources)
        gates.require_non_empty_sources(source_metrics)
        self._item_master.publish(self.sources.item_master)
        self._till_records, input_pin = pin_records(self.sources.till_records)
        return {**source_metrics, "input": input_pin}

    def _clean(self) -> dict:
        item_master_df = self._item_master.read()
        gates.require_row_preserving_join(item_master_df)
        deduplicated_df = deduplicate_transactions(self._till_records).withColumn(
            "unreadable_date", is_invalid_date(F.col("sale_date"))
        )
        cleaned_df = self._cleaned.publish(
            attach_item_details(standardise(deduplicated_df), item_master_df)
        )
        gates.require_valid_dates(
            {"unreadable_dates": cleaned_df.filter("unreadable_date").count()}
        )
        metrics_input_df = cleaned_df.selectExpr(
            "*", "1 AS records", f"CAST({WRONG_SIGN} AS int) AS wrong_signs"
        )
        cleaning_metrics = gates.compute_cleaning_metrics(
            metrics_input_df, self._finished["RUN_STARTED"]["transaction_records"]
        )
        gates.require_valid_signs(cleaning_metrics)
        return cleaning_metrics

    def _aggregate(self) -> dict:
        candidate_version = self._item_days.stage(
            as_item_days(
                aggregate_daily_totals(self._cleaned.read()), self._item_master.read()
            )
        )
        counts_df = self._item_days.read(candidate_version).selectExpr(
            "count(*) AS item_day_records",
            "count_if(negative_net_demand_flag) AS negative_net_demand_flagged",
        )
        return {**counts_df.first().asDict(), "candidate": candidate_version}

    def _validate(self) -> dict:
        return validate_and_report(
            self._item_days.read(self._candidate), self.output.path, self.bounds
        )["summary"]

    def _publish(self) -> dict:
        self._item_days.promote(self._candidate)
        return {
            "path": self._item_days.folder.path,
            "records": self._item_days.read().count(),
        }

    def _govern(self) -> dict:
        shifts_df = compute_representation_shift(
            self._till_records, self._cleaned.read(), self._item_master.read()
        )
        return compute_bias_metrics(shifts_df)

    def _scan(self) -> dict:
        return compute_pii_scan_metrics(self._item_days.read(self._candidate).columns)

    @cached_property
    def _till_records(self) -> DataFrame:
        return get_pinned_records(
            self.sources.till_records, self._finished["RUN_STARTED"].get("input")
        )

    @property
    def _candidate(self) -> str:
        return self._finished["TRANSFORMATION_COMPLETED"]["candidate"]


def _with_one_retry(stage: Callable[[], dict]) -> dict:
    try:
        return stage()
    except ShelfcastError:
        raise
    except Exception:
        log.warning("a stage failed and is tried once more", exc_info=True)
        return stage()
