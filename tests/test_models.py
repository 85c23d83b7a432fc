"""Check model jobs against brute-force results, using small ensembles on the edge-case tables to limit runtime."""

import datetime
import functools
import itertools
import math
import shutil
import statistics
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.cli import main
from shelfcast.errors import MissingArtifactError, DataQualityError, ShelfcastError
from shelfcast.jobs import evidence, forecast, training
from shelfcast.models import forecaster
from shelfcast.models.binning import CONTINUOUS_FEATURES, bin_features
from shelfcast.models.config import BOOSTED, DEFAULT_BOOSTED, TUNING_GRID
from shelfcast.models.experiment import FINAL, NAIVE, REWEIGHTED, Experiment
from shelfcast.models.forecaster import (
    ENCODING_FILE,
    TrainingData,
    Forecaster,
    ModelStore,
)
from shelfcast.operators.fairness import AFTER, BEFORE, decide_mitigation
from shelfcast.operators.features import (
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    build_features,
)
from shelfcast.operators.requests import RESPONSE_COLUMNS
from shelfcast.operators.splits import build_rolling_origin_folds
from shelfcast.plans.statements import build_statement
from shelfcast.sources.tables import read_table
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.streaming.scoring import ResponseStore
from tests.building import collect_by_key, create_df, records
from tests.comparing import assert_same_rows, run_sql
from tests.running import run_stream_with_crash
from tests.small_models import SMALL_BOOSTED, SMALL_FOREST


def brute_force_shapley_values(
    tree: dict, bins: list[float]
) -> tuple[float, np.ndarray]:
    @functools.cache
    def expected_value(coalition: frozenset, node_id: int = 0) -> float:
        node = tree[node_id]
        children = (node.leftChild, node.rightChild)
        if node.leftChild < 0:
            return node.prediction
        if node.split.featureIndex in coalition:
            goes_right = (
                bins[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]
            )
            return expected_value(
                coalition & get_subtree_features(children[goes_right]),
                children[goes_right],
            )
        total = sum(
            tree[child].rawCount
            * expected_value(coalition & get_subtree_features(child), child)
            for child in children
        )
        return total / node.rawCount

    @functools.cache
    def get_subtree_features(node_id: int) -> frozenset:
        node = tree[node_id]
        if node.leftChild < 0:
            return frozenset()
        return (
            get_subtree_features(node.leftChild)
            | get_subtree_features(node.rightChild)
            | {node.split.featureIndex}
        )

    split_features = get_subtree_features(0)
    shapley_values = np.zeros(len(bins))
    for feature, size in itertools.product(split_features, range(len(split_features))):
        for subset in map(
            frozenset, itertools.combinations(split_features - {feature}, size)
        ):
            contribution = expected_value(subset | {feature}) - expected_value(subset)
            shapley_values[feature] += contribution / (
                len(split_features) * math.comb(len(split_features) - 1, size)
            )
    return expected_value(frozenset()), shapley_values


def test_week_ahead_matches_reference_recursive_forecast(
    final, item_days, awkward_dir, predict
):
    daily_rows = records(item_days.orderBy("date"))
    category_indexes = {
        row["item_code"]: row["category_index"]
        for row in run_sql(build_statement("forward_features"), awkward_dir)
    }
    histories = {
        row["item_code"]: [
            (day["daily_demand_kg"], day["avg_selling_price"])
            for day in daily_rows
            if day["item_code"] == row["item_code"]
        ]
        for row in run_sql(build_statement("current_forecasts"), awkward_dir)
    }

    def build_feature_row(item: str, date: datetime.date) -> dict:
        kg, prices = zip(*histories[item])
        weekday = date.weekday()
        flags = (int(weekday > 4), int(weekday in (0, 2, 5)))
        calendar = (weekday, *flags, date.month, int(f"{date:%j}"), int(f"{date:%V}"))
        demand = (
            kg[-1],
            kg[-7],
            kg[-14],
            np.mean(kg[-7:]),
            np.mean(kg[-14:]),
            np.std(kg[-7:]),
            np.mean(kg),
        )
        mean_price = None if None in prices[-7:] else np.mean(prices[-7:])
        price_change = (
            prices[-1] / prices[-8] - 1
            if prices[-8] and prices[-1] is not None
            else None
        )
        return dict(
            zip(
                MODEL_FEATURES,
                (
                    *calendar,
                    *demand,
                    prices[-1],
                    mean_price,
                    price_change,
                    category_indexes[item],
                ),
            )
        )

    actual = collect_by_key(final.week_ahead(item_days), "item_code", "horizon")
    assert len(actual) == 7 * len(histories)
    for horizon in range(1, 8):
        date = daily_rows[-1]["date"] + datetime.timedelta(horizon)
        for (item, history), kg in zip(
            histories.items(),
            predict([build_feature_row(item, date) for item in histories]),
        ):
            history.append((max(kg, 0), history[-1][1]))
            demand = [kg for kg, _ in history]
            _, _, forecast_date, *metrics = actual[item, horizon].values()
            assert forecast_date == date
            assert metrics == pytest.approx(
                [demand[-2], demand[-8], demand[-1], sum(demand[-horizon:])]
            )


def test_what_if_forecasts_score_scenario_features(
    spark, final, item_days, awkward_dir, predict
):
    actual = collect_by_key(
        final.what_if(read_table(spark, awkward_dir, "whatif_scenarios"), item_days),
        "scenario_id",
    )
    scenarios = run_sql(build_statement("whatif_scenario_inputs"), awkward_dir)
    items = run_sql(build_statement("forward_features"), awkward_dir)
    baselines = dict(zip((item["item_code"] for item in items), predict(items)))
    for scenario, kg in zip(scenarios, predict(scenarios)):
        _, _, status, *metrics = actual[scenario["scenario_id"]].values()
        assert status == scenario["status"]
        if status == "ok":
            baseline = baselines[scenario["item_code"]]
            expected = [
                round(baseline, 2),
                round(kg, 2),
                round(kg - baseline, 2),
                round(100 * (kg - baseline) / baseline, 1),
            ]
            assert metrics == pytest.approx(expected)
        else:
            assert metrics == [None] * 4


def test_batch_and_streaming_scoring_match_reference(
    spark, final, awkward_dir, predict, tmp_path, monkeypatch
):
    batch_df = forecast.score(
        final, read_table(spark, awkward_dir, "score_requests"), str(tmp_path / "batch")
    )
    responses = collect_by_key(batch_df, "request_id")
    requests = run_sql(build_statement("validate_score_requests"), awkward_dir)
    for request, kg in zip(requests, predict(requests)):
        expected = round(max(kg, 0), 3) if request["status"] == "valid" else None
        assert responses[request["request_id"]]["predicted_demand_kg"] == pytest.approx(
            expected
        )

    store = ResponseStore(final, str(tmp_path / "store"))
    run_stream_with_crash(
        spark, store, "score_requests", awkward_dir, tmp_path / "landing", monkeypatch
    )
    assert_same_rows(
        records(store.answers().select(*RESPONSE_COLUMNS)), records(batch_df)
    )
    assert batch_df.count() == len(requests)


def test_fit_is_invariant_to_row_order_and_floating_point_noise(
    spark, experiment, tmp_path
):
    noisy_df = experiment.split.train.repartition(7).withColumn(
        "price_change_pct_7", F.col("price_change_pct_7") + 1e-15
    )
    refit_model = ModelStore(Location(spark, str(tmp_path))).fit(
        SMALL_BOOSTED, TrainingData(noisy_df)
    )
    columns = ("date", "item_code", "predicted_kg")
    expected = records(experiment.predictions(BOOSTED).select(*columns))
    assert_same_rows(
        records(refit_model.predict(experiment.split.holdout).select(*columns)),
        expected,
    )


def test_store_reuses_model_only_for_identical_training_data(
    experiment, item_days, tmp_path
):
    def train_with_doubled_demand(date_filter, folder: str) -> str:
        modified_df = item_days.withColumn(
            "daily_demand_kg",
            F.col("daily_demand_kg") * F.when(date_filter, 2).otherwise(1),
        )
        store_path = experiment.store.folder.path
        new_experiment = Experiment.prepare(
            build_features(modified_df), str(tmp_path / folder), model_store=store_path
        )
        return new_experiment.train(BOOSTED, SMALL_BOOSTED)["version"]

    cutoff = experiment.split.cutoff_date
    original_version = experiment.record(BOOSTED)["version"]
    assert (
        train_with_doubled_demand(F.col("date") > cutoff, "holdout changed")
        == original_version
    )
    assert (
        train_with_doubled_demand(F.col("date") == cutoff, "train changed")
        != original_version
    )


def test_boosting_iteration_reduces_residual_by_learning_rate(experiment):
    config = replace(DEFAULT_BOOSTED, trees=2, depth=1, row_share=1.0)
    train_df = experiment.split.train.limit(400).withColumns(
        {name: F.lit(0) for name in MODEL_FEATURES}
    )
    row_id = F.monotonically_increasing_id()
    train_df = train_df.withColumns(
        {"month": row_id % 2, "day_of_week": F.floor(row_id / 2) % 2}
    )
    training_data = TrainingData(
        train_df.withColumn(
            "daily_demand_kg", F.expr("100D * month + 20 * day_of_week")
        )
    )
    assert training_data.errors(training_data.fit(config))["mae"] == pytest.approx(
        10 * (1 - config.learning_rate)
    )


def test_five_percent_increase_moves_continuous_features_to_higher_bin(spark):
    baseline_df = create_df(
        spark, "value double", zip(np.geomspace(0.3, 5000, 400).tolist())
    )

    def collect_binned_vectors(factor: float) -> np.ndarray:
        features_df = baseline_df.withColumns(
            {name: F.col("value") * factor for name in MODEL_FEATURES}
        )
        return np.array(
            [row[0] for row in features_df.select(bin_features()).collect()]
        )

    assert (collect_binned_vectors(1.05) > collect_binned_vectors(1))[
        :, [MODEL_FEATURES.index(name) for name in CONTINUOUS_FEATURES]
    ].all()


def test_boosted_trees_distinguish_two_percent_price_difference(experiment):
    train_df = experiment.split.train.limit(100).withColumns(
        {name: F.lit(0) for name in MODEL_FEATURES}
    )
    high_price_flag = F.monotonically_increasing_id() % 2
    training_data = TrainingData(
        train_df.withColumns(
            {"price_lag_1": 5 + 0.1 * high_price_flag, TARGET: 9.0 - high_price_flag}
        )
    )
    assert training_data.errors(training_data.fit(replace(DEFAULT_BOOSTED, trees=1)))[
        "mae"
    ] == pytest.approx(0)


def test_load_rejects_model_with_mismatched_input_encoding(experiment, monkeypatch):
    location = experiment.model(BOOSTED).location
    assert "log1p" in (location / ENCODING_FILE).read_text()
    monkeypatch.setattr("shelfcast.models.binning.STEPS_PER_LOG_UNIT", 10)
    with pytest.raises(ShelfcastError, match="another input encoding"):
        Forecaster.load(BOOSTED, location)


def test_reweighted_model_without_splits_predicts_weighted_mean(
    item_days, awkward_dir, tmp_path
):
    new_experiment = Experiment.prepare(build_features(item_days), str(tmp_path))
    zero_depth_config = replace(DEFAULT_BOOSTED, trees=1, depth=0, row_share=1.0)
    train_sql = f"SELECT * FROM ({build_statement('model_features')}) WHERE date <= '{new_experiment.split.cutoff_date}'"
    weighted_sql = f"({train_sql}) LEFT JOIN ({build_statement('inverse_volume_weights')}) USING (date, item_code)"
    mean_exprs = f"avg({TARGET}) AS {BOOSTED}, sum(weight * {TARGET}) / sum(weight) AS {REWEIGHTED}"
    (expected,) = run_sql(f"SELECT {mean_exprs} FROM {weighted_sql}", awkward_dir)
    assert expected[BOOSTED] > 2 * expected[REWEIGHTED]
    for name, mean in expected.items():
        new_experiment.train(name, zero_depth_config, reweighted=name == REWEIGHTED)
        assert new_experiment.predictions(name).first().predicted_kg == pytest.approx(
            mean
        )


def test_estimators_use_documented_hyperparameters():
    shallow_rf, deep_rf, shallow_gbt, deep_gbt = (
        config.estimator() for config in TUNING_GRID
    )
    rf_params = [
        (rf.getNumTrees(), rf.getMaxDepth(), rf.getMinInstancesPerNode())
        for rf in (shallow_rf, deep_rf)
    ]
    gbt_params = [
        (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize())
        for gbt in (shallow_gbt, deep_gbt)
    ]
    assert (rf_params, gbt_params) == (
        [(150, 8, 5), (150, 12, 3)],
        [(150, 4, 0.1 / 2), (200, 6, 0.05 / 2)],
    )
    assert shallow_gbt.getSubsamplingRate() == deep_gbt.getSubsamplingRate() == 0.8


def test_tuning_uses_rolling_origin_validation_and_logs_every_trial(experiment):
    grid = [
        replace(SMALL_FOREST, name="constant", depth=0),
        SMALL_FOREST,
        replace(SMALL_FOREST, name="twin"),
    ]
    results = training.tune(experiment, grid)
    assert [result["is_best"] for result in results] == [False, True, False]

    train_df, fold_rmses = experiment.split.train, []
    for fold in build_rolling_origin_folds(train_df):
        model = experiment.store.fit(
            SMALL_FOREST, TrainingData(train_df.filter(F.col("date") < fold.val_start))
        )
        predictions = records(
            model.predict(
                train_df.filter(F.col("date").between(fold.val_start, fold.val_end))
            )
        )
        errors = [row["predicted_kg"] - row["daily_demand_kg"] for row in predictions]
        fold_rmses.append(math.sqrt(statistics.fmean(error**2 for error in errors)))
    assert (results[1]["cv_rmse_mean"], results[1]["cv_rmse_std"]) == pytest.approx(
        (np.mean(fold_rmses), np.std(fold_rmses))
    )
    trials = [entry for entry in experiment.log.entries() if entry["kind"] == "trial"]
    assert [entry["parameters"]["depth"] for entry in trials] == [0, 5, 5]


def test_training_saves_best_model_per_family(item_days, awkward_dir, tmp_path):
    gbt_config = replace(SMALL_BOOSTED, trees=2)
    grid = [
        replace(SMALL_FOREST, name="flat", depth=0),
        SMALL_FOREST,
        gbt_config,
        replace(gbt_config, name="level", depth=0),
    ]
    new_experiment = Experiment.prepare(build_features(item_days), str(tmp_path))
    results = collect_by_key(training.train(new_experiment, grid), "model")
    for best_config in (SMALL_FOREST, gbt_config):
        assert (
            results[best_config.family]["config"]
            == new_experiment.record(best_config.family)["config"]["name"]
            == best_config.name
        )
    (baseline,) = run_sql(
        f"{build_statement('baseline_accuracy')} WHERE scope = 'overall'", awkward_dir
    )
    assert (results[NAIVE]["holdout_rows"], results[NAIVE]["rmse"]) == pytest.approx(
        (baseline["n"], baseline["rmse"])
    )
    assert results[NAIVE]["config"] is results[NAIVE]["cv_rmse_mean"] is None


@pytest.mark.parametrize(
    ("worst_after", "chosen"), [(49.0, AFTER), (50.0, BEFORE), (51.0, BEFORE)]
)
def test_mitigated_model_is_chosen_only_if_error_gap_strictly_decreases(
    spark, worst_after, chosen
):
    rows = [
        (BEFORE, "tier", 10.0),
        (BEFORE, "tier", 50.0),
        (AFTER, "tier", 10.0),
        (AFTER, "tier", worst_after),
    ]
    schema = "stage string, scope string, mape_pct double, n bigint, rmse double, mae double, r2 double, bias double"
    assert decide_mitigation(create_df(spark, schema, rows)).filter("chosen").select(
        "stage"
    ).collect() == [(chosen,)]


def test_bundle_is_not_written_if_score_is_not_reproducible(
    experiment, item_days, tmp_path
):
    experiment_copy = Experiment(
        experiment.spark,
        shutil.copytree(experiment.folder.path, str(tmp_path / "copy")),
    )
    record = experiment_copy.record(FINAL)
    experiment_copy.register(
        FINAL,
        record | {"holdout_scores": {"rmse": record["holdout_scores"]["rmse"] + 0.02}},
    )
    with pytest.raises(DataQualityError, match="rmse_final"):
        evidence.build_evidence(experiment_copy, item_days, str(tmp_path / "bundle"))
    assert not (tmp_path / "bundle").exists()


def test_missing_model_and_existing_experiment_raise_clear_errors(
    spark, experiment, item_days, tmp_path
):
    with pytest.raises(MissingArtifactError, match="no 'final' model"):
        forecast.FinalModel(Experiment(spark, str(tmp_path)))
    with pytest.raises(ShelfcastError, match="already holds"):
        Experiment.prepare(build_features(item_days), experiment.folder.path)


def test_evidence_cli_builds_bundle_without_modifying_experiment(
    experiment, item_days, tmp_path, capsys
):
    experiment_dir, bundle_dir, item_days_dir = (
        str(tmp_path / name) for name in ("copied experiment", "bundle", "days")
    )
    shutil.copytree(experiment.folder.path, experiment_dir)
    assert (
        Experiment(experiment.spark, experiment_dir)
        .model(FINAL)
        .location.path.startswith(experiment_dir)
    )
    item_days.write.parquet(item_days_dir)
    files_before = set(Path(experiment_dir).rglob("*"))
    assert main(["evidence", experiment_dir, item_days_dir, bundle_dir]) == 0
    assert set(Path(experiment_dir).rglob("*")) == files_before
    assert (
        Bundle(Location(experiment.spark, bundle_dir)).manifest()["model_version"]
        == experiment.model(FINAL).version
    )
    assert "seasonal_naive" in capsys.readouterr().out
