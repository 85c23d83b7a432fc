import datetime
import json

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError
from shelfcast.jobs.build import build_item_days
from shelfcast.jobs.publish import item_day_table, publish_if_valid
from shelfcast.jobs.refresh import REPORTED_METRICS, RefreshRun, scheduled_run_id
from shelfcast.operators.audit import parse_events, summarise_runs
from shelfcast.operators.demand import item_day_demand
from shelfcast.operators.quality import QualityBounds, validate
from shelfcast.sources.audit_log import read_log_lines
from shelfcast.storage.location import Location
from shelfcast.storage.published import PublishedTable
from tests.building import (
    ARRIVAL_TIME,
    collect_by_key,
    day,
    create_df,
    make_sale,
    sources,
)

BOUNDS = QualityBounds(min_rows=1)
VALID_SALES = [make_sale(1), make_sale(1), make_sale(2, 2.0), make_sale(3, 4.0)]


def read_published_kg(spark, output) -> float:
    return (
        item_day_table(Location(spark, str(output)))
        .read()
        .agg(F.sum("daily_demand_kg"))
        .first()[0]
    )


def events(refresh: RefreshRun) -> list[str]:
    return [entry["event"] for entry in refresh.trail.events()]


def fail_promotion(monkeypatch, times: int) -> None:
    original_promote = PublishedTable.promote
    failures = iter(range(times))

    def flaky_promote(table: PublishedTable, version: str) -> None:
        if table.folder.name == "item_day" and next(failures, None) is not None:
            raise OSError("storage is unreachable")
        original_promote(table, version)

    monkeypatch.setattr(PublishedTable, "promote", flaky_promote)


@pytest.fixture
def output(spark, tmp_path) -> str:
    """Return an output directory seeded with a published item-day table totalling 99 kg."""
    seed_sources = sources(spark, [make_sale(kg=99.0)])
    item_day_table(Location(spark, str(tmp_path))).publish(
        item_day_demand(*seed_sources[:2])
    )
    return str(tmp_path)


def test_refresh_publishes_and_writes_audit_log_after_transient_failure(
    spark, output, monkeypatch
):
    fail_promotion(monkeypatch, times=1)
    RefreshRun(sources(spark, VALID_SALES), output, "run", BOUNDS).run()
    assert read_published_kg(spark, output) == 7.0
    run = summarise_runs(parse_events(read_log_lines(spark, f"{output}/audit"))).first()
    assert (run.outcome, run.event_count, run.retries, run.cleaned_records) == (
        "published",
        7,
        0,
        3,
    )


def test_restart_resumes_after_last_completed_stage(spark, output, monkeypatch):
    fail_promotion(monkeypatch, times=2)
    interrupted_run = RefreshRun(sources(spark, VALID_SALES), output, "run", BOUNDS)
    with pytest.raises(OSError):
        interrupted_run.run()
    events_before = interrupted_run.trail.events()
    assert len(events_before) == 4 and read_published_kg(spark, output) == 99.0

    resumed_run = RefreshRun(sources(spark, VALID_SALES), output, "run", BOUNDS)
    resumed_run.run()
    resumed_run.run()
    assert resumed_run.trail.events()[:4] == events_before
    assert events(resumed_run) == list(REPORTED_METRICS)
    assert read_published_kg(spark, output) == 7.0


def interrupt_after_first_stage(spark, output, monkeypatch) -> None:
    def fail(_) -> None:
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RefreshRun, "_clean", fail)
        RefreshRun(sources(spark, VALID_SALES), output, "run", BOUNDS).run()


def test_resumed_run_defers_late_arrivals_and_item_master_changes_to_next_run(
    spark, output, monkeypatch
):
    baseline_run = RefreshRun(
        sources(spark, VALID_SALES), f"{output}/other", "run", BOUNDS
    )
    baseline_run.run()
    interrupt_after_first_stage(spark, output, monkeypatch)

    late_arrival = ARRIVAL_TIME + datetime.timedelta(microseconds=1)
    new_sources = sources(
        spark,
        [
            *VALID_SALES,
            make_sale(kg=50.0, arrival=late_arrival),
            make_sale(date="03/01/2022", arrival=late_arrival),
        ],
    )
    resumed_run = RefreshRun(
        new_sources._replace(
            item_master=new_sources.item_master.filter("item_code = 1")
        ),
        output,
        "run",
        BOUNDS,
    )
    resumed_run.run()
    assert resumed_run.report().collect() == baseline_run.report().collect()
    assert read_published_kg(spark, output) == 7.0
    with pytest.raises(DataQualityError, match="bad_date"):
        RefreshRun(new_sources, output, "next run", BOUNDS).run()


@pytest.mark.parametrize(
    "sales",
    [
        [*VALID_SALES, make_sale(date="03/01/2022")],
        [*VALID_SALES[:-1], make_sale(3, 40.0)],
    ],
)
def test_resumed_run_fails_if_its_source_rows_changed(
    spark, output, monkeypatch, sales
):
    interrupt_after_first_stage(spark, output, monkeypatch)
    resumed_run = RefreshRun(sources(spark, sales), output, "run", BOUNDS)
    with pytest.raises(DataQualityError, match="source_changed"):
        resumed_run.run()
    assert (
        events(resumed_run) == ["RUN_STARTED"]
        and read_published_kg(spark, output) == 99.0
    )


@pytest.mark.parametrize(
    ("sales", "reason", "steps"),
    [
        ([], "empty_source", 0),
        ([make_sale(date="03/01/2022"), make_sale(kg=-1.0)], "bad_date", 1),
        ([make_sale(kg=0.0, kind="Return ")], "bad_sign", 1),
        ([make_sale(date="2031-01-01")], "failed_validation", 4),
    ],
)
def test_aborted_refresh_preserves_previous_table_and_fails_on_rerun(
    spark, output, sales, reason, steps
):
    refresh = RefreshRun(sources(spark, sales), output, "run", BOUNDS)
    for _ in range(2):
        with pytest.raises(DataQualityError, match=reason):
            refresh.run()
    assert events(refresh) == list(REPORTED_METRICS)[:steps]
    assert read_published_kg(spark, output) == 99.0


@pytest.mark.parametrize(
    ("sales", "status", "kg"),
    [
        ([], "empty_source", 99.0),
        ([make_sale(date="soon")], "bad_date", 99.0),
        ([make_sale(None, -1.0, date=None)], "bad_sign", 99.0),
        (
            [make_sale(), make_sale(None, None, ""), make_sale(date=None)],
            "written",
            1.0,
        ),
    ],
)
def test_build_replaces_table_only_if_quality_checks_pass(
    spark, output, sales, status, kg
):
    summary = build_item_days(sources(spark, sales), output)
    assert (summary["status"], summary["raw_rows"], "item_day_rows" in summary) == (
        status,
        len(sales),
        kg != 99.0,
    )
    assert read_published_kg(spark, output) == kg


def test_build_aborts_on_duplicate_item_master_keys(spark, output):
    valid_sources = sources(spark, VALID_SALES)
    sources_with_duplicates = valid_sources._replace(
        item_master=valid_sources.item_master.union(valid_sources.item_master)
    )
    assert build_item_days(sources_with_duplicates, output)["status"] == "repeated_item"


def test_invalid_candidate_is_reported_and_not_published(spark, output, tmp_path):
    candidate_df = item_day_demand(*sources(spark, VALID_SALES)[:2])
    assert publish_if_valid(candidate_df, output)["status"] == "FAIL"
    assert read_published_kg(spark, output) == 99.0
    report = json.loads((tmp_path / "validation" / "00000001.json").read_text())
    assert [rule["rule"] for rule in report["rules"] if not rule["success"]] == [
        "row_count"
    ]

    assert publish_if_valid(candidate_df, output, BOUNDS)["status"] == "PASS"
    assert read_published_kg(spark, output) == 7.0


def test_row_level_rules_count_violations(spark):
    rows = [
        (day(0), "1", -1.0),
        (day(0), "1", 1.0),
        (None, "2", 1.0),
        (day(0), None, 1.0),
        (day(9000), "", None),
    ]
    rules = collect_by_key(
        validate(
            create_df(
                spark, "date date, item_code string, daily_demand_kg double", rows
            ),
            BOUNDS,
        ),
        "rule",
    )
    assert {
        name: rule["observed"] for name, rule in rules.items() if not rule["success"]
    } == {
        "date_not_null": 1,
        "item_code_not_null": 1,
        "item_code_not_empty": 1,
        "key_unique": 2,
        "date_in_range": 1,
    }
    assert rules["negative_demand"]["observed"] == 1
    assert rules["row_count"]["suite_success_pct"] == pytest.approx(600 / 11)


@pytest.mark.parametrize(
    ("schema", "row", "failing"),
    [
        (
            "date date, item_code string",
            (day(0), "1"),
            {"demand_exists", "demand_is_double"},
        ),
        (
            "date string, item_code bigint, daily_demand_kg array<int>",
            ("soon", 1, [1]),
            {"date_in_range", "item_code_is_string", "demand_is_double"},
        ),
        (
            "item_code string, daily_demand_kg double",
            ("1", 1.0),
            {"date_exists", "date_not_null", "date_in_range", "key_unique"},
        ),
    ],
)
def test_missing_column_or_type_mismatch_fails_related_rules(
    spark, schema, row, failing
):
    rules = collect_by_key(validate(create_df(spark, schema, [row]), BOUNDS), "rule")
    assert {name for name, rule in rules.items() if not rule["success"]} == failing


@pytest.mark.parametrize(
    ("now", "due"),
    [
        ("2023-06-27T18:00+00:00", "2023-06-27"),
        ("2023-06-27T19:59+02:00", "2023-06-25"),
        ("2023-07-01T06:00+00:00", "2023-06-30"),
    ],
)
def test_run_id_uses_most_recent_scheduled_date(now, due):
    assert scheduled_run_id(datetime.datetime.fromisoformat(now)) == f"refresh-{due}"
