"""Queries that train, evaluate, explain and apply the tree models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import evidence, explain, forecast, training
from shelfcast.models import probing
from shelfcast.models.attribution import Explainer
from shelfcast.models.config import BOOSTED, FOREST
from shelfcast.models.experiment import REWEIGHTED, Experiment
from shelfcast.models.tuning import TUNING_SCHEMA
from shelfcast.operators import fairness
from shelfcast.operators.forward import FORECAST_COLUMNS
from shelfcast.operators.requests import RESPONSE_COLUMNS
from shelfcast.plans import common
from shelfcast.session import repartition_across_cores
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.storage.scratch import materialize, new_scratch_folder, create_summary_df
from shelfcast.streaming.scoring import ResponseStore


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every hold-out item-day with a random forest."""
    return _predict_holdout(spark, data_dir, FOREST)


def boosted_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every hold-out item-day with gradient-boosted trees."""
    return _predict_holdout(spark, data_dir, BOOSTED)


def reweighted_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every hold-out item-day with boosted trees fitted with higher weights on low-volume items."""
    return _predict_holdout(spark, data_dir, REWEIGHTED)


def tune_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of each configuration and identify the best per model family."""
    return create_summary_df(
        spark, training.tune(_create_experiment(spark, data_dir)), TUNING_SCHEMA
    )


def train_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune both model families, refit the best configurations and compare them with the baseline."""
    return training.train(_create_experiment(spark, data_dir))


def evaluate_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline and both tree models on the same rows: overall, by category, by tier and on the top ten."""
    return training.evaluate(_create_experiment(spark, data_dir, FOREST, BOOSTED))[
        "scores"
    ]


def model_selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best tree model for each accuracy criterion."""
    return training.evaluate(_create_experiment(spark, data_dir, FOREST, BOOSTED))[
        "model_selection"
    ]


def mitigate_volume_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted model before and after re-weighting, and select the final model."""
    return training.mitigate(_create_experiment(spark, data_dir, BOOSTED, REWEIGHTED))[
        "decision"
    ]


def mitigation_scores_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error per category and tier before and after re-weighting, to show which segments lose accuracy."""
    return training.mitigate(_create_experiment(spark, data_dir, BOOSTED, REWEIGHTED))[
        "scores"
    ]


def mitigation_effect_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of re-weighting on each error metric per tier and on the gap between tiers."""
    experiment = _create_experiment(spark, data_dir, BOOSTED, REWEIGHTED)
    before, after = (
        experiment.segments.with_tier(experiment.predictions(name))
        for name in (BOOSTED, REWEIGHTED)
    )
    return fairness.compute_mitigation_effect(before, after)


def reproduction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the saved models and hold-out table reproduce the metrics recorded at training time."""
    return evidence.check_reproduction(_build_final_model(spark, data_dir).experiment)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded accuracy metrics for the baseline, original and final models, overall and on the top ten."""
    return evidence.build_model_scorecard(
        _build_final_model(spark, data_dir).experiment
    )


def model_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, coverage and width of the final model's 95% prediction interval per tier."""
    return forecast.calibrate(_build_final_model(spark, data_dir))


def explain_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explainability job and return the boosted model's features ranked by importance."""
    return explain.explain(_create_experiment(spark, data_dir, BOOSTED))["importance"]


def local_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hold-out prediction of the boosted model into signed feature contributions."""
    experiment = _create_experiment(spark, data_dir, BOOSTED)
    return Explainer(experiment.model(BOOSTED)).contributions(experiment.split.holdout)


def extreme_prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions for the boosted model's highest and lowest hold-out predictions."""
    experiment = _create_experiment(spark, data_dir, BOOSTED)
    return explain.extreme_contributions(
        experiment.split.holdout, Explainer(experiment.model(BOOSTED))
    )


def surrogate_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top eight terms of a local linear surrogate with the Shapley values at the highest prediction."""
    experiment = _create_experiment(spark, data_dir, BOOSTED)
    forecaster = experiment.model(BOOSTED)
    peak_row = probing.extreme_row(experiment.split.holdout, forecaster.predict)
    return probing.surrogate_check(
        experiment.split.train, peak_row, Explainer(forecaster)
    )


def counterfactual_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest single-feature change that moves each item's peak forecast by at least 30%."""
    experiment = _create_experiment(spark, data_dir, BOOSTED)
    return probing.counterfactuals(
        experiment.split.holdout, experiment.model(BOOSTED).predict
    )


def sensitivity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the boosted model's predictions change when one key feature is scaled up or down."""
    experiment = _create_experiment(spark, data_dir, BOOSTED)
    return probing.sensitivity(
        experiment.split.holdout, experiment.model(BOOSTED).predict
    )


def forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main output: the final model's next-delivery forecast per item, with interval, status and label."""
    model, history_df = _build_final_model_and_history(spark, data_dir)
    return forecast.forecast(
        model, history_df, new_scratch_folder(spark, "forecasts")
    ).select(*FORECAST_COLUMNS)


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per active item recursively, using each prediction as history for the next day."""
    model, history_df = _build_final_model_and_history(spark, data_dir)
    return model.week_ahead(history_df)


def forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that raise and lower each item's next forecast, with a plain-language explanation."""
    model, forecasts_df = _build_final_forecasts(spark, data_dir)
    dated_df = repartition_across_cores(
        forecasts_df.filter("forecast_date IS NOT NULL"), "item_code"
    )
    drivers_df = Explainer(model.forecaster).with_drivers(dated_df)
    return drivers_df.select(
        "item_code",
        "forecast_date",
        "forecast_kg",
        "up_drivers",
        "up_kg",
        "down_drivers",
        "down_kg",
        "explanation",
    )


def explained_example_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one representative forecast per volume tier by a fixed rule, with its interval and drivers."""
    model, forecasts_df = _build_final_forecasts(spark, data_dir)
    return Explainer(model.forecaster).examples(forecasts_df)


def whatif_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each what-if scenario on its item's next forecast."""
    model, history_df = _build_final_model_and_history(spark, data_dir)
    return model.what_if(read_table(spark, data_dir, "whatif_scenarios"), history_df)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast request with the final model, rejecting invalid requests individually."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return forecast.score(
        _build_final_model(spark, data_dir),
        requests_df,
        new_scratch_folder(spark, "answers"),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request exactly once, with the same responses as batch scoring."""
    store = ResponseStore(
        _build_final_model(spark, data_dir), new_scratch_folder(spark, "answer-stream")
    )
    store.follow(stream_table(spark, data_dir, "score_requests")).awaitTermination()
    return store.answers().select(*RESPONSE_COLUMNS)


def evidence_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's evidence bundle and list its tables with their row counts."""
    tables = _build_evidence_manifest(spark, data_dir)["tables"]
    rows = ({"table_name": name, **entry} for name, entry in tables.items())
    return create_summary_df(spark, rows, "table_name string, row_count bigint")


def evidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundle's key metrics on accuracy, gaps, coverage, statuses and highlights as one flat table."""
    summary = _build_evidence_manifest(spark, data_dir)["summary"]
    return create_summary_df(
        spark,
        summary,
        "table_name string, subject string, figure string, amount double",
    )


def _create_experiment(spark: SparkSession, data_dir: str, *models: str) -> Experiment:
    return common.create_experiment(
        common.build_feature_table(spark, data_dir), *models
    )


def _predict_holdout(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    predictions_df = _create_experiment(spark, data_dir, model).predictions(model)
    return predictions_df.select("date", "item_code", "actual_kg", "predicted_kg")


def _build_final_model(spark: SparkSession, data_dir: str) -> forecast.FinalModel:
    return common.final_model(common.build_feature_table(spark, data_dir))


def _build_final_model_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[forecast.FinalModel, DataFrame]:
    feature_table = common.build_feature_table(spark, data_dir)
    return common.final_model(feature_table), feature_table.history


def _build_final_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[forecast.FinalModel, DataFrame]:
    model, history_df = _build_final_model_and_history(spark, data_dir)
    return model, materialize(model.forecasts(history_df))


def _build_evidence_manifest(spark: SparkSession, data_dir: str) -> dict:
    model, history_df = _build_final_model_and_history(spark, data_dir)
    return evidence.build_evidence(
        model.experiment, history_df, new_scratch_folder(spark, "evidence")
    ).manifest()
