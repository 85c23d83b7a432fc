"""Test model deployment jobs against brute-force reference results. All customer details are synthetic."""

import datetime
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.cli import main
from shelfcast.errors import MissingArtifactError, InsufficientDataError, ShelfcastError
from shelfcast.jobs import briefing, forecast
from shelfcast.jobs.revalidation import ModelRegistry
from shelfcast.models.experiment import Experiment
from shelfcast.operators.features import MODEL_FEATURES, TARGET, build_features
from shelfcast.operators.forward import CURRENT
from shelfcast.plans.statements import build_statement
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from tests.building import collect_by_key, day, records
from tests.comparing import run_sql
from tests.small_models import SMALL_BOOSTED


@pytest.fixture
def copy(experiment, tmp_path) -> Experiment:
    return Experiment(
        experiment.spark,
        shutil.copytree(experiment.folder.path, str(tmp_path / "experiment")),
    )


def write_source_tables(
    till_records: pa.Table, source_dir: str, output_dir: Path
) -> str:
    shutil.copytree(
        source_dir, output_dir, ignore=shutil.ignore_patterns("till_records.parquet")
    )
    pq.write_table(till_records, output_dir / "till_records.parquet")
    return str(output_dir)


def run_and_read_bundle(spark, *cli_args) -> dict:
    """Run a CLI command and return the tables in its output bundle, whose path is the last argument."""
    assert main(list(map(str, cli_args))) == 0
    return Bundle(Location(spark, str(cli_args[-1]))).read_all()


def test_briefing_requires_calibration_and_writes_consistent_tables(
    spark, copy, final, item_days, awkward_dir, tmp_path
):
    item_days_dir = str(tmp_path / "days")
    output_dir = str(tmp_path / "briefing")
    item_days.write.parquet(item_days_dir)
    with pytest.raises(MissingArtifactError, match="no tier bounds"):
        forecast.FinalModel.calibrated(copy)
    assert (
        main(["calibrate", copy.folder.path])
        == main(["brief", copy.folder.path, item_days_dir, awkward_dir, output_dir])
        == 0
    )

    bundle = Bundle(Location(spark, output_dir))
    assert (
        len(bundle.read_all()) == 7
        and bundle.manifest()["model_version"] == final.forecaster.version
    )
    order_sheet = collect_by_key(briefing.build_order_sheet(bundle), "item_code")
    forecasts = collect_by_key(
        final.forecasts(item_days).where(F.col("forecast_status") == CURRENT),
        "item_code",
    )
    loss_rates = {
        row["item_code"]: row["loss_rate_pct"]
        for row in run_sql(build_statement("item_loss_rates"), awkward_dir)
    }
    top_items = sorted(
        forecasts,
        key=lambda item_code: (-forecasts[item_code]["forecast_kg"], item_code),
    )[:10]
    history = records(item_days.orderBy("date"))
    assert order_sheet.keys() == forecasts.keys()
    for item_code, row in order_sheet.items():
        trend_rows = [
            item_day for item_day in history if item_day["item_code"] == item_code
        ][-120:]
        assert all(
            row[column] == forecasts[item_code][column] for column in list(row)[:7]
        )
        assert row["forecast_rank"] == (
            top_items.index(item_code) + 1 if item_code in top_items else None
        )
        assert row["order_kg"] == pytest.approx(
            max(row["forecast_kg"], 0) / (1 - loss_rates.get(item_code, 0) / 100)
        )
        assert (row["trend_rows"], row["trend_start"]) == (
            len(trend_rows),
            trend_rows[0]["date"],
        )
        assert row["trend_demand_kg"] == pytest.approx(
            sum(item_day[TARGET] for item_day in trend_rows), abs=1e-9
        )


def test_replay_matches_point_in_time_rebuild(
    spark, final, predict, item_days, awkward_dir, tmp_path
):
    experiment = final.experiment
    report = run_and_read_bundle(
        spark,
        "replay",
        experiment.folder.path,
        awkward_dir,
        *experiment.holdout_period,
        tmp_path,
    )
    forecasts = records(report["forecasts"])
    final_item_days = collect_by_key(item_days, "date", "item_code")
    assert [row["forecast_kg"] for row in forecasts] == pytest.approx(
        predict(forecasts)
    )
    actuals = [
        final_item_days.get((row["forecast_date"], row["item_code"]), {}).get(TARGET)
        for row in forecasts
    ]
    assert [row["actual_kg"] for row in forecasts] == actuals
    assert sum(row["n"] for row in records(report["daily_errors"])) == len(
        actuals
    ) - actuals.count(None)

    delivery_dates = sorted({row["forecast_date"] for row in forecasts})
    all_sales = pq.read_table(f"{awkward_dir}/till_records.parquet")
    assert len(delivery_dates) == 38 and {
        date.weekday() for date in delivery_dates
    } == {0, 2, 5}
    for date in (*delivery_dates[::10], delivery_dates[-1]):
        refreshed_at = datetime.datetime.combine(
            date - datetime.timedelta(1), datetime.time(18), datetime.timezone.utc
        )
        received_sales = all_sales.filter(
            (pc.field("received_at") < refreshed_at)
            & (pc.field("sale_date") < str(date))
        )
        items = run_sql(
            build_statement("forward_features"),
            write_source_tables(received_sales, awkward_dir, tmp_path / str(date)),
        )
        latest_date = max(item["last_known_date"] for item in items)
        current_items = [
            item
            for item in items
            if item["forecast_date"]
            and (latest_date - item["last_known_date"]).days <= 90
        ]
        forecasts_by_item = {
            row["item_code"]: row for row in forecasts if row["forecast_date"] == date
        }
        assert forecasts_by_item.keys() == {item["item_code"] for item in current_items}
        for item in current_items:
            row, columns = forecasts_by_item[item["item_code"]], (
                "n_history_rows",
                *MODEL_FEATURES[6:-1],
            )
            assert [row[name] for name in columns] == pytest.approx(
                [item[name] for name in columns], abs=1e-9
            )
            assert (row["refreshed_at"], row["day_of_week"]) == (
                refreshed_at,
                date.weekday(),
            )


def test_rollout_evaluates_each_store_independently_and_excludes_pii(
    spark, final, predict, awkward_dir, tmp_path
):
    sales = pq.read_table(f"{awkward_dir}/till_records.parquet")
    sales_by_store = {
        "North": sales.slice(0, 4000),
        "north": sales.slice(2000),
        "New": sales.slice(0, 20),
        None: sales,
    }
    feed = pa.concat_tables(
        rows.append_column("store_name", pa.array([store] * len(rows), pa.string()))
        for store, rows in sales_by_store.items()
    )
    feed_path = tmp_path / "feed.parquet"
    pq.write_table(
        feed.append_column("customer_name", pa.array(["A. Nobody"] * len(feed))),
        feed_path,
    )
    report = run_and_read_bundle(
        spark,
        "rollout",
        final.experiment.folder.path,
        feed_path,
        awkward_dir,
        tmp_path / "report",
    )
    assert not any("customer_name" in df.columns for df in report.values())

    metrics_by_store = collect_by_key(
        report["comparison"].where("segment = 'all'"), "store_name"
    )
    category_indexes = dict(
        final.experiment.encoding.select("category_code", "category_index").collect()
    )
    assert metrics_by_store.keys() == {"North", "north", "New"}
    assert list(metrics_by_store["New"].values())[3:] == [0, 0, *[None] * 7]
    for i, store in enumerate(("North", "north")):
        features = run_sql(
            build_statement("model_features"),
            write_source_tables(sales_by_store[store], awkward_dir, tmp_path / str(i)),
        )
        holdout_rows = [
            row for row in features if row["date"] > final.experiment.split.cutoff_date
        ]
        actuals = np.array([row[TARGET] for row in holdout_rows])
        mae = abs(
            actuals
            - predict(
                [
                    row | {"category_index": category_indexes[row["category_code"]]}
                    for row in holdout_rows
                ]
            )
        ).mean()
        baseline_mae = abs(actuals - [row["lag_7"] for row in holdout_rows]).mean()
        metrics = [
            metrics_by_store[store][name] for name in ("n", "mae", "baseline_mae")
        ]
        assert metrics == pytest.approx([len(holdout_rows), mae, baseline_mae])
        assert metrics_by_store[store]["beats_baseline"] == (mae < baseline_mae)


def test_registry_promotes_only_better_models_and_rolls_back_to_any_version(
    spark, item_days, tmp_path
):
    feature_table = build_features(item_days)
    registry = ModelRegistry(spark, str(tmp_path))
    windows = [
        (datetime.date(2023, month, 1), datetime.date(2023, month, 30))
        for month in (4, 5, 7)
    ]
    good_config = replace(SMALL_BOOSTED, trees=1)
    underfit_config = replace(SMALL_BOOSTED, trees=1, depth=0)
    rounds = zip(windows, (good_config, underfit_config, good_config))
    first, second, third = (
        registry.revalidate(feature_table, *window, config) for window, config in rounds
    )
    decisions_df = registry.decisions().select(
        "round_no", "incumbent_version", "promoted", "serving_version"
    )
    assert decisions_df.collect() == [
        (1, 0, True, 1),
        (2, 1, False, 1),
        (3, 1, False, 1),
    ]
    assert first["incumbent_rmse"] == first["baseline_rmse"]
    assert (third["val_rows"], third["candidate_rmse"]) == (0, None)

    may_predictions = records(
        registry.predictor(1)(
            feature_table.rows.where(F.col("date").between(*windows[1])), "kg"
        )
    )
    assert second["incumbent_mae"] == pytest.approx(
        np.mean([abs(row["kg"] - row[TARGET]) for row in may_predictions])
    )
    snapshot_df = spark.read.parquet(
        str(tmp_path / "snapshots" / "2" / second["snapshot"] / "fitting")
    )
    assert snapshot_df.selectExpr("count(*)", "max(date)").first() == (
        second["fit_rows"],
        windows[0][1],
    )

    with pytest.raises(ShelfcastError, match="cannot be compared"):
        registry.revalidate(
            feature_table,
            datetime.date(2023, 3, 1),
            datetime.date(2023, 3, 30),
            good_config,
        )
    for version in (2, 0):
        assert (
            main(["roll-back", str(tmp_path), str(version)]) == 0
            and registry.serving_version() == version
        )
    assert main(["roll-back", str(tmp_path), "4"]) == 1 and registry.record(1) == first
    with pytest.raises(InsufficientDataError):
        registry.revalidate(feature_table, day(0), day(29), good_config)
