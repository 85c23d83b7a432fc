"""Build the dashboard bundle from an experiment's saved models without modifying them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataQualityError
from shelfcast.jobs.forecast import FinalModel
from shelfcast.models.attribution import Explainer
from shelfcast.models.config import BOOSTED
from shelfcast.models.experiment import FINAL, NAIVE, REWEIGHTED, Experiment
from shelfcast.operators import accuracy, dashboard, fairness
from shelfcast.operators.scenarios import compute_control_ranges
from shelfcast.operators.stacking import union_with_label
from shelfcast.session import map_concurrently
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import (
    materialize,
    materialize_summary,
    create_summary_df,
    collect_summary_rows,
)

# Check name -> (model, metric, absolute tolerance added to the relative tolerance).
REPRODUCTION_CHECKS = {
    "rmse_before": (BOOSTED, "rmse", 0.01),
    "mape_before": (BOOSTED, "mape_pct", 0.1),
    "rmse_final": (FINAL, "rmse", 0.01),
}
RELATIVE_TOLERANCE = 1e-5

# Table name -> (key columns, metric columns to include in the flat summary).
SUMMARY_COLUMNS = {
    "model_scorecard": (
        ("model", "scope"),
        ("n", "mae", "rmse", "r2", "mape_pct", "wape_pct", "median_ape_pct"),
    ),
    "fairness_gaps": (("dimension", "metric"), ("gap_pp",)),
    "model_range_coverage": (
        ("volume_tier",),
        ("coverage_pct", "mean_width_kg", "median_width_pct"),
    ),
    "forecast_status_counts": (("forecast_status",), ("item_count",)),
    "forecast_highlights": (("highlight", "item_code"), ("amount",)),
}


def check_reproduction(experiment: Experiment) -> DataFrame:
    """Reload the models and holdout set, and raise `DataQualityError` unless they reproduce the stored metrics."""
    reloaded = Experiment(experiment.spark, experiment.folder.path)
    recomputed_metrics = {
        name: accuracy.compute_metrics(
            reloaded.rescore(name), accuracy.SUMMARY_METRICS
        ).first()
        for name in (BOOSTED, FINAL)
    }

    checks = []
    for check_name, (name, metric, abs_tolerance) in REPRODUCTION_CHECKS.items():
        expected = reloaded.record(name)["holdout_scores"][metric]
        actual = recomputed_metrics[name][metric]
        checks.append(
            {
                "check_name": check_name,
                "n": recomputed_metrics[name].n,
                "stored_value": expected,
                "recomputed_value": actual,
                "allowed_difference": abs_tolerance,
                "passed": _is_within_tolerance(expected, actual, abs_tolerance),
            }
        )
    failed_checks = [check for check in checks if not check["passed"]]
    if failed_checks:
        raise DataQualityError("not_reproduced", str(failed_checks))
    schema = (
        "check_name string, n bigint, stored_value double, recomputed_value double,"
        " allowed_difference double, passed boolean"
    )
    return create_summary_df(experiment.spark, checks, schema)


def build_evidence(
    experiment: Experiment, item_days: DataFrame, output_path: str
) -> Bundle:
    """Publish the accuracy, fairness, prediction interval, forecast, explanation and trend tables as one bundle.

    Nothing is written unless the saved models reproduce their stored metrics. Forecasts are materialized
    once, so they are consistent across all tables.
    """
    reproduction_df = check_reproduction(experiment)
    final_model = FinalModel(experiment)
    forecasts_df = materialize(final_model.forecasts(item_days))
    segments = experiment.segments
    split = experiment.split
    boosted_df, reweighted_df = (
        segments.with_tier(experiment.predictions(name))
        for name in (BOOSTED, REWEIGHTED)
    )
    summary_builders = {
        "model_scorecard": lambda: build_model_scorecard(experiment),
        "mitigation_effect_by_tier": lambda: fairness.compute_mitigation_effect(
            boosted_df, reweighted_df
        ),
        "model_range_coverage": final_model.coverage,
        "explain_forecast_model": lambda: Explainer(
            experiment.model(BOOSTED)
        ).importance(split.holdout),
        "explained_example_forecasts": lambda: Explainer(
            final_model.forecaster
        ).examples(forecasts_df),
        "feature_reference_ranges": lambda: compute_control_ranges(split.train),
        "forecast_status_counts": lambda: dashboard.count_by_status(forecasts_df),
        "error_by_category": lambda: accuracy.evaluate_by_category(
            final_model.predictions
        ),
        "error_by_volume_tier": lambda: accuracy.evaluate_by_tier(
            final_model.predictions
        ),
        "error_near_zero_split": lambda: accuracy.evaluate_by_demand_level(
            final_model.predictions
        ),
        "forecast_highlights": lambda: dashboard.build_highlights(forecasts_df),
    }
    tables = dict(
        zip(
            summary_builders,
            map_concurrently(
                experiment.spark,
                lambda build: materialize_summary(build()),
                summary_builders.values(),
            ),
        )
    )
    tables |= {
        "reproduction_check": reproduction_df,
        "fairness_gaps": fairness.compute_error_gaps(
            tables["error_by_volume_tier"], tables["error_by_category"]
        ),
        "forward_forecasts": forecasts_df,
        "trend_series": dashboard.build_trend_series(item_days, forecasts_df),
    }
    bundle = Bundle(Location(experiment.spark, output_path))
    bundle.publish(
        tables,
        model_version=final_model.forecaster.version,
        summary=collect_summary_rows(build_flat_summary(tables)),
    )
    return bundle


def build_model_scorecard(experiment: Experiment) -> DataFrame:
    """Return rounded accuracy metrics for the baseline, the original boosted model and the final model."""
    models = {NAIVE: NAIVE, fairness.BEFORE: BOOSTED, FINAL: FINAL}
    predictions_df = union_with_label(
        {label: experiment.predictions(name) for label, name in models.items()}, "model"
    )
    return accuracy.build_scorecard(experiment.segments.with_top_flag(predictions_df))


def build_flat_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the bundle's summary metrics into rows of `table_name`, `subject`, `figure` and `amount`."""
    unpivoted_dfs = {
        name: tables[name]
        .select(
            F.concat_ws(" / ", *key_columns).alias("subject"),
            *(F.col(metric).cast("double") for metric in metric_columns)
        )
        .unpivot("subject", None, "figure", "amount")
        for name, (key_columns, metric_columns) in SUMMARY_COLUMNS.items()
    }
    return union_with_label(unpivoted_dfs, "table_name")


def _is_within_tolerance(
    expected: float | None, actual: float | None, abs_tolerance: float
) -> bool:
    if expected is None or actual is None:
        return expected is actual
    return abs(actual - expected) <= abs_tolerance + RELATIVE_TOLERANCE * abs(expected)
