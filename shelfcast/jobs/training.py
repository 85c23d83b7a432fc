"""Hyperparameter tuning, training, evaluation and bias mitigation for an experiment's forecast models."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from shelfcast.models.config import BOOSTED, FOREST, TUNING_GRID, TreeConfig
from shelfcast.models.experiment import FINAL, NAIVE, REWEIGHTED, Experiment
from shelfcast.models.tuning import CONCURRENT_FITS, cross_validate
from shelfcast.operators import accuracy
from shelfcast.operators.fairness import AFTER, BEFORE, decide_mitigation
from shelfcast.operators.splits import check_leakage
from shelfcast.operators.stacking import union_with_label
from shelfcast.session import map_concurrently
from shelfcast.storage.location import utc_now
from shelfcast.storage.scratch import (
    materialize,
    materialize_summary,
    create_summary_df,
)

RESULTS_SCHEMA = (
    "model string, config string, train_rows bigint, holdout_rows bigint, cv_rmse_mean double,"
    " rmse double, mae double, mape_pct double, r2 double, bias double"
)


def tune(
    experiment: Experiment,
    grid: Sequence[TreeConfig] = TUNING_GRID,
    concurrent_fits: int = CONCURRENT_FITS,
) -> list[dict]:
    """Cross-validate every configuration on the training set and append each trial to the experiment log."""
    results = cross_validate(
        experiment.split.train, grid, experiment.store, concurrent_fits
    )
    for config, result in zip(grid, results):
        experiment.log.append(
            {
                "logged_at": utc_now(),
                "kind": "trial",
                "parameters": asdict(config),
                **result,
            }
        )
    return results


def train(
    experiment: Experiment,
    grid: Sequence[TreeConfig] = TUNING_GRID,
    concurrent_fits: int = CONCURRENT_FITS,
) -> DataFrame:
    """Tune hyperparameters, then `fit` the best configuration for each model family."""
    results = tune(experiment, grid, concurrent_fits)
    best_cv_rmse = {
        result["config"]: result["cv_rmse_mean"]
        for result in results
        if result["is_best"]
    }
    return fit(
        experiment,
        [config for config in grid if config.name in best_cv_rmse],
        best_cv_rmse,
    )


def fit(
    experiment: Experiment,
    configs: Sequence[TreeConfig],
    cv_rmse: Mapping[str, float] | None = None,
) -> DataFrame:
    """Fit one model per family on the full training set, save it under the family name, and evaluate it once.

    Publishes and returns the holdout metrics for each model and the baseline.
    """

    def fit_model(config: TreeConfig) -> dict:
        return {
            "model": config.family,
            "config": config.name,
            "cv_rmse_mean": (cv_rmse or {}).get(config.name),
            **experiment.train(config.family, config)["holdout_scores"],
        }

    baseline_metrics = (
        accuracy.compute_metrics(experiment.predictions(NAIVE), accuracy.CORE_METRICS)
        .first()
        .asDict()
    )
    results = [
        {"model": NAIVE, **baseline_metrics},
        *map_concurrently(experiment.spark, fit_model, configs),
    ]
    row_counts = {
        "train_rows": experiment.split.train.count(),
        "holdout_rows": baseline_metrics["n"],
    }
    summary_df = create_summary_df(
        experiment.spark,
        ({**result, **row_counts} for result in results),
        RESULTS_SCHEMA,
    )
    return experiment.report("training").publish({"results": summary_df})["results"]


def evaluate(experiment: Experiment) -> dict[str, DataFrame]:
    """Compare the baseline and both saved tree models on the same holdout set, and check for data leakage."""
    split = experiment.split
    predictions_by_model = {
        NAIVE: experiment.predictions(NAIVE),
        **{name: experiment.rescore(name) for name in (FOREST, BOOSTED)},
    }
    predictions_df = materialize(union_with_label(predictions_by_model, "model"))
    scores_df = _scores_by_scope(experiment, predictions_df, "model")
    tables = {
        "predictions": predictions_df,
        "scores": scores_df,
        "model_selection": accuracy.select_best_model_by_criterion(scores_df),
        "leakage_checks": check_leakage(
            split.train, split.holdout, experiment.record(BOOSTED)["inputs"]
        ),
    }
    return experiment.report("evaluation").publish(
        tables, model_version=experiment.record(BOOSTED)["version"]
    )


def mitigate(experiment: Experiment) -> dict[str, DataFrame]:
    """Refit the boosted model with low-volume items upweighted, and register the fairer of the two as 'final'."""
    original_record = experiment.record(BOOSTED)
    if (
        not experiment.has_model(REWEIGHTED)
        or experiment.record(REWEIGHTED)["config"] != original_record["config"]
    ):
        experiment.train(
            REWEIGHTED, TreeConfig(**original_record["config"]), reweighted=True
        )

    model_by_stage = {BEFORE: BOOSTED, AFTER: REWEIGHTED}
    predictions_df = union_with_label(
        {stage: experiment.predictions(name) for stage, name in model_by_stage.items()},
        "stage",
    )
    scores_df = _scores_by_scope(experiment, predictions_df, "stage")
    decision_df = decide_mitigation(scores_df)
    selected_model = model_by_stage[decision_df.filter("chosen").first().stage]
    tables = {"decision": decision_df, "scores": scores_df}
    report = experiment.report("mitigation").publish(
        tables, final_model=selected_model, model_version=original_record["version"]
    )
    experiment.register(FINAL, experiment.record(selected_model))
    return report


def _scores_by_scope(
    experiment: Experiment, predictions_df: DataFrame, group_col: str
) -> DataFrame:
    return materialize_summary(
        accuracy.evaluate_by_scope(
            experiment.segments.label(predictions_df), [group_col]
        )
    )
