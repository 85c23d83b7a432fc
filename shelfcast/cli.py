"""Command-line interface with one subcommand per job. Exits with status 1 on a `ShelfcastError`."""

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import DataQualityError, ShelfcastError
from shelfcast.jobs import (
    briefing,
    evidence,
    explain,
    forecast,
    governance,
    intake,
    publish,
    training,
)
from shelfcast.jobs.build import SUMMARY_SCHEMA, STATUS_WRITTEN, build_item_days
from shelfcast.jobs.model_card import publish_model_card
from shelfcast.jobs.monitor import monitor
from shelfcast.jobs.refresh import SCHEDULE, RefreshRun
from shelfcast.jobs.replay import replay_forecasts
from shelfcast.jobs.revalidation import ModelRegistry
from shelfcast.jobs.rollout import validate_rollout
from shelfcast.models.config import DEFAULT_BOOSTED, DEFAULT_FOREST
from shelfcast.models.experiment import Experiment
from shelfcast.models.tuning import CONCURRENT_FITS
from shelfcast.operators import audit
from shelfcast.operators.features import (
    build_features,
    select_usable_days,
    with_category_index,
    with_history_features,
)
from shelfcast.operators.quality import QualityBounds
from shelfcast.operators.splits import HOLDOUT_DAYS
from shelfcast.plans.catalog import discover_queries
from shelfcast.session import build_session
from shelfcast.sources.audit_log import read_log_lines
from shelfcast.sources.csv_files import Delivery
from shelfcast.sources.tables import (
    Sources,
    conform_to_schema,
    read_table,
    stream_table,
)
from shelfcast.storage.batched import BatchedTables
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle, PublishedTable, read_stored_table
from shelfcast.storage.scratch import create_summary_df
from shelfcast.streaming.demand import CsvDemandStore, DemandStore
from shelfcast.streaming.features import ForwardFeatureStore
from shelfcast.streaming.maintained import IncrementalTables
from shelfcast.streaming.scoring import ResponseStore

MAX_DISPLAY_ROWS = 100
ARGUMENTS = {
    "sources": {"help": "folder of source tables, each named <table>.parquet"},
    "files": {"help": "folder of delivered CSV files"},
    "logs": {"help": "folder of JSON-lines audit logs"},
    "table": {"help": "a published table or plain Parquet data"},
    "item_days": {"help": "the item-day table, such as <output of refresh>/item_day"},
    "experiment": {"help": "folder of one experiment"},
    "bundle": {"help": "folder of a bundle or report"},
    "store": {"help": "output folder of a stream"},
    "folder": {"help": "folder of a published table, a bundle or a stream"},
    "versions": {"help": "folder of numbered model versions"},
    "version": {
        "type": int,
        "help": "number of a model version; 0 is the seasonal-naive rule",
    },
    "first_day": {"type": date.fromisoformat, "help": "first day of the period"},
    "last_day": {"type": date.fromisoformat, "help": "last day of the period"},
    "output": {"help": "folder to write to; nothing in it is overwritten"},
    "name": {"help": "name of a table in the bundle"},
    "query": {
        "help": "a name from the `queries` command",
        "choices": list(discover_queries()),
        "metavar": "query",
    },
    "--output": {"help": "publish the result in this folder instead of printing it"},
    "--csv": {"action": "store_true", "help": "the sources are CSV files"},
    "--pattern": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SOURCE", "REGEX"),
        "help": "how a source's CSV files are named, if not after the source",
    },
    "--run-id": {
        "help": f"the run to start or resume; by default the last one due under '{SCHEDULE}'"
    },
    "--first-date": {"type": date.fromisoformat, "default": QualityBounds.first_date},
    "--last-date": {"type": date.fromisoformat, "default": QualityBounds.last_date},
    "--min-rows": {"type": int, "default": QualityBounds.min_rows},
    "--max-rows": {"type": int, "default": QualityBounds.max_rows},
    "--holdout-days": {"type": int, "default": HOLDOUT_DAYS},
    "--model-store": {"help": "folder of finished fits to share between experiments"},
    "--concurrent-fits": {
        "type": int,
        "default": CONCURRENT_FITS,
        "help": "tuning fits that run side by side",
    },
    "--item-days": {
        "help": "a current item-day table to judge the model on, instead of its hold-out rows"
    },
    "--no-tuning": {
        "action": "store_true",
        "help": "fit the default settings without cross-validation",
    },
    "--interval": {
        "help": "keep running at this interval, such as '5 minutes'; else stop when caught up"
    },
    "--files-per-batch": {"type": int},
}
SOURCE_OPTIONS = ("--csv", "--pattern")
BOUNDS_OPTIONS = ("--first-date", "--last-date", "--min-rows", "--max-rows")
STREAM_OPTIONS = ("--interval", "--files-per-batch")
STREAM_LAYOUTS = {
    **CsvDemandStore.layouts,
    **ForwardFeatureStore.layouts,
    **ResponseStore.layouts,
}


class CommandContext:
    """Parsed command-line arguments, with lazy access to the Spark session, inputs and outputs."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"shelfcast {self.args.command}"
        )

    def sources(self) -> Sources:
        if self.args.csv:
            return Sources.from_csv(
                self.spark, self.args.sources, dict(self.args.pattern)
            )
        return Sources.from_tables(self.spark, self.args.sources)

    def bounds(self) -> QualityBounds:
        return QualityBounds(
            self.args.first_date,
            self.args.last_date,
            self.args.min_rows,
            self.args.max_rows,
        )

    def table(self) -> DataFrame:
        return read_stored_table(Location(self.spark, self.args.table))

    def item_days(self) -> DataFrame:
        return read_stored_table(Location(self.spark, self.args.item_days))

    def bundle(self) -> Bundle:
        return Bundle(Location(self.spark, self.args.bundle))

    def experiment(self) -> Experiment:
        return Experiment(self.spark, self.args.experiment)

    def final_model(self) -> forecast.FinalModel:
        return forecast.FinalModel(self.experiment())

    def publish(self, df: DataFrame) -> None:
        PublishedTable(Location(self.spark, self.args.output)).publish(df)

    def follow(self, store: IncrementalTables, table_name: str) -> None:
        stream_df = stream_table(
            self.spark, self.args.sources, table_name, self.args.files_per_batch
        )
        store.follow(stream_df, self.args.interval).awaitTermination()


Command = Callable[[CommandContext], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("ingest", "files", "output", "--pattern")
def _ingest(call: CommandContext) -> None:
    """Ingest CSV files into one typed table per source, quarantining invalid files."""
    delivery = Delivery.from_folder(
        call.spark, call.args.files, dict(call.args.pattern)
    )
    _show(intake.ingest(delivery, call.args.output))


@command("profile", "sources", "output", *SOURCE_OPTIONS)
def _profile(call: CommandContext) -> None:
    """Profile the raw sources before any cleaning."""
    _show_all(intake.profile(call.sources(), call.args.output))


@command("build", "sources", "output", *SOURCE_OPTIONS)
def _build(call: CommandContext) -> None:
    """Build the item-day table on demand."""
    summary = build_item_days(call.sources(), call.args.output)
    _show(create_summary_df(call.spark, [summary], SUMMARY_SCHEMA))
    if summary["status"] != STATUS_WRITTEN:
        raise DataQualityError(summary["status"], "the item-day table was not replaced")


@command("refresh", "sources", "output", "--run-id", *SOURCE_OPTIONS, *BOUNDS_OPTIONS)
def _refresh(call: CommandContext) -> None:
    """Run or resume the scheduled refresh, which publishes only after validation."""
    refresh = RefreshRun(
        call.sources(), call.args.output, call.args.run_id, call.bounds()
    )
    try:
        refresh.run()
    finally:
        _show(refresh.report())


@command("validate", "item_days", "output", *BOUNDS_OPTIONS)
def _validate(call: CommandContext) -> None:
    """Validate a stored item-day table against the data quality rules."""
    report = publish.validate_and_report(
        call.item_days(), call.args.output, call.bounds()
    )
    print(report["summary"])
    if failed_rules := [
        rule["rule"] for rule in report["rules"] if not rule["success"]
    ]:
        raise DataQualityError("failed_validation", ", ".join(failed_rules))


@command("govern", "sources", "item_days", "output", *SOURCE_OPTIONS)
def _govern(call: CommandContext) -> None:
    """Compare category shares before and after cleaning, and scan the item-day table for PII columns."""
    sources = call.sources()
    _show(
        governance.run_governance_checks(
            sources.till_records,
            sources.item_master,
            call.item_days(),
            call.args.output,
        )
    )


@command("anonymize", "table", "output")
def _anonymize(call: CommandContext) -> None:
    """Publish a table with its PII columns dropped."""
    call.publish(governance.anonymize(call.table(), call.args.output))


@command("audit", "logs")
def _audit(call: CommandContext) -> None:
    """Show the outcome of each run in the audit log, latest first."""
    runs_df = audit.summarise_runs(
        audit.parse_events(read_log_lines(call.spark, call.args.logs))
    )
    _show(runs_df.orderBy("started_at", ascending=False))


@command(
    "train",
    "item_days",
    "experiment",
    "--holdout-days",
    "--model-store",
    "--no-tuning",
    "--concurrent-fits",
)
def _train(call: CommandContext) -> None:
    """Start an experiment: build features, split by time, tune both tree models and refit with the best parameters."""
    args = call.args
    features = build_features(call.item_days())
    print(features.coverage)
    experiment = Experiment.prepare(
        features, args.experiment, args.holdout_days, args.model_store
    )
    if args.no_tuning:
        _show(training.fit(experiment, [DEFAULT_FOREST, DEFAULT_BOOSTED]))
    else:
        _show(training.train(experiment, concurrent_fits=args.concurrent_fits))


@command("evaluate", "experiment")
def _evaluate(call: CommandContext) -> None:
    """Compare the baseline and both tree models, and check the split for leakage."""
    _show_all(training.evaluate(call.experiment()))


@command("explain", "experiment")
def _explain(call: CommandContext) -> None:
    """Write the boosted model's feature importance, example, counterfactual, sensitivity and fairness tables."""
    _show(explain.explain(call.experiment())["importance"].orderBy("importance_rank"))


@command("mitigate", "experiment")
def _mitigate(call: CommandContext) -> None:
    """Refit with higher sample weights for low-volume items, and select the final model."""
    _show(training.mitigate(call.experiment())["decision"])


@command("calibrate", "experiment")
def _calibrate(call: CommandContext) -> None:
    """Save the final model's prediction interval bounds per volume tier, and show their coverage."""
    _show(forecast.calibrate(call.final_model()))


@command("forecast", "experiment", "item_days", "output")
def _forecast(call: CommandContext) -> None:
    """Write every item's next-delivery forecast from the final model."""
    forecast.forecast(call.final_model(), call.item_days(), call.args.output)


@command("week-ahead", "experiment", "item_days", "output")
def _week_ahead(call: CommandContext) -> None:
    """Publish seven daily forecasts per active item."""
    call.publish(call.final_model().week_ahead(call.item_days()))


@command("score", "experiment", "table", "output")
def _score(call: CommandContext) -> None:
    """Score a table of forecast requests."""
    responses_df = forecast.score(
        call.final_model(),
        conform_to_schema(call.table(), "score_requests"),
        call.args.output,
    )
    _show(responses_df.groupBy("status").count())


@command("what-if", "experiment", "item_days", "table", "output")
def _what_if(call: CommandContext) -> None:
    """Publish the forecasts for a table of what-if scenarios."""
    call.publish(
        call.final_model().what_if(
            conform_to_schema(call.table(), "whatif_scenarios"), call.item_days()
        )
    )


@command("evidence", "experiment", "item_days", "output")
def _evidence(call: CommandContext) -> None:
    """Write the bundle of tables used by the dashboard."""
    _show(
        evidence.build_evidence(
            call.experiment(), call.item_days(), call.args.output
        ).read("model_scorecard")
    )


@command("model-card", "experiment", "output")
def _model_card(call: CommandContext) -> None:
    """Write a Markdown model card for the final model from the experiment's reports, and print its path."""
    print(publish_model_card(call.experiment(), call.args.output).path)


@command("brief", "experiment", "item_days", "sources", "output")
def _brief(call: CommandContext) -> None:
    """Publish buyer tables and order recommendations from the calibrated final model, and show the order sheet."""
    model = forecast.FinalModel.calibrated(call.experiment())
    loss_rates = read_table(call.spark, call.args.sources, "loss_rates")
    bundle = briefing.publish_buyer_briefing(
        model, call.item_days(), loss_rates, call.args.output
    )
    _show(briefing.build_order_sheet(bundle).orderBy("sort_position"))


@command("monitor", "experiment", "output", "--item-days")
def _monitor(call: CommandContext) -> None:
    """Publish the final model's weekly error and feature drift, and show the results flagged for review."""
    model, features_df = call.final_model(), None
    if call.args.item_days:
        all_features_df = with_category_index(
            select_usable_days(with_history_features(call.item_days())),
            model.experiment.encoding,
        )
        features_df = all_features_df.filter(
            all_features_df.date > model.experiment.split.cutoff_date
        )
    _show(
        monitor(model, call.args.output, features_df)["to_review"].orderBy(
            "week_start", ascending=False
        )
    )


@command("replay", "experiment", "sources", "first_day", "last_day", "output")
def _replay(call: CommandContext) -> None:
    """Backtest a past period's forecasts on point-in-time data, and show the error per delivery day."""
    args = call.args
    source_dfs = (
        read_table(call.spark, args.sources, table_name)
        for table_name in ("till_records", "item_master")
    )
    backtest = replay_forecasts(
        call.final_model(), *source_dfs, args.first_day, args.last_day, args.output
    )
    _show(backtest["daily_errors"].orderBy("forecast_date"))


@command("rollout", "experiment", "table", "sources", "output")
def _rollout(call: CommandContext) -> None:
    """Evaluate the final model against the baseline for each store in a point-of-sale feed."""
    item_master = read_table(call.spark, call.args.sources, "item_master")
    report = validate_rollout(
        call.final_model(), call.table(), item_master, call.args.output
    )
    _show(report["comparison"].orderBy("store_name", "segment"))


@command("revalidate", "versions", "item_days", "first_day", "last_day")
def _revalidate(call: CommandContext) -> None:
    """Train a new version on data before a period, and promote it if it beats the serving model on that period."""
    registry = ModelRegistry(call.spark, call.args.versions)
    registry.revalidate(
        build_features(call.item_days()), call.args.first_day, call.args.last_day
    )
    _show(registry.decisions())


@command("roll-back", "versions", "version")
def _roll_back(call: CommandContext) -> None:
    """Roll back to an earlier model version without retraining."""
    ModelRegistry(call.spark, call.args.versions).roll_back(call.args.version)


@command("stream-demand", "sources", "output", *STREAM_OPTIONS)
def _stream_demand(call: CommandContext) -> None:
    """Incrementally update item-day demand from a stream of point-of-sale records."""
    call.follow(DemandStore(call.spark, call.args.output), "till_records")


@command("stream-files", "sources", "output", *STREAM_OPTIONS)
def _stream_files(call: CommandContext) -> None:
    """Incrementally update item-day demand from a stream of branch transaction files."""
    call.follow(CsvDemandStore(call.spark, call.args.output), "csv_drops")


@command("stream-features", "sources", "output", *STREAM_OPTIONS)
def _stream_features(call: CommandContext) -> None:
    """Incrementally update each item's next-delivery features from a stream of point-of-sale records."""
    call.follow(ForwardFeatureStore(call.spark, call.args.output), "till_records")


@command("stream-requests", "experiment", "sources", "output", *STREAM_OPTIONS)
def _stream_requests(call: CommandContext) -> None:
    """Score a stream of forecast requests."""
    call.follow(ResponseStore(call.final_model(), call.args.output), "score_requests")


@command("publish-stream", "store", "sources", "output", *BOUNDS_OPTIONS)
def _publish_stream(call: CommandContext) -> None:
    """Publish a snapshot of a stream's item-day table if it passes validation."""
    item_master = read_table(call.spark, call.args.sources, "item_master")
    candidate_df = DemandStore(call.spark, call.args.store).item_days(item_master)
    summary = publish.publish_if_valid(candidate_df, call.args.output, call.bounds())
    print(summary)
    if summary["status"] != publish.PASS:
        raise DataQualityError(
            "failed_validation", "the item-day table was not replaced"
        )


@command("compact-stream", "store")
def _compact_stream(call: CommandContext) -> None:
    """Compact a stream's small micro-batch directories. Safe to run while the stream is active."""
    BatchedTables(Location(call.spark, call.args.store), STREAM_LAYOUTS).compact()


@command("superseded", "folder")
def _list_superseded(call: CommandContext) -> None:
    """List directories that no current table references. They can be deleted once in-flight reads finish."""
    location = Location(call.spark, call.args.folder)
    for store in (
        PublishedTable(location),
        Bundle(location),
        BatchedTables(location, STREAM_LAYOUTS),
    ):
        for path in store.superseded():
            print(path)


@command("show", "bundle", "name")
def _show_table(call: CommandContext) -> None:
    """Print the first rows of a table in a bundle."""
    _show(call.bundle().read(call.args.name))


@command("queries")
def _list_queries(call: CommandContext) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


@command("query", "query", "sources", "--output")
def _query(call: CommandContext) -> None:
    """Run a named query directly against the source tables."""
    result_df = discover_queries()[call.args.query](call.spark, call.args.sources)
    if call.args.output:
        call.publish(result_df)
    else:
        _show(result_df)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasting for perishable goods."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.run(CommandContext(args))
    except ShelfcastError as error:
        print(f"shelfcast {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_all(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        _show(df)
