"""Inference with the final model: prediction intervals, forward forecasts and request scoring."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import MissingArtifactError
from shelfcast.models.experiment import FINAL, Experiment
from shelfcast.operators import forward, ranges
from shelfcast.operators.requests import RESPONSE_COLUMNS, VALID, score_requests
from shelfcast.operators.scenarios import forecast_scenarios
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import materialize


class FinalModel:
    """Read-only wrapper around an experiment's final model and its calibrated prediction intervals."""

    def __init__(self, experiment: Experiment):
        self.experiment = experiment
        self.forecaster = experiment.model(FINAL)

    @classmethod
    def calibrated(cls, experiment: Experiment) -> FinalModel:
        """Load the final model with the tier bounds saved by `calibrate` instead of recomputing them."""
        model = cls(experiment)
        calibration_report = experiment.report("ranges")
        if (
            not calibration_report.exists()
            or calibration_report.manifest()["model_version"]
            != model.forecaster.version
        ):
            raise MissingArtifactError(
                f"the final model in {experiment.folder.path} has no tier bounds; calibrate it first"
            )
        model.bounds = calibration_report.read("tier_bounds")
        return model

    @cached_property
    def predictions(self) -> DataFrame:
        return materialize(
            self.experiment.segments.with_tier(self.experiment.predictions(FINAL))
        )

    @cached_property
    def bounds(self) -> DataFrame:
        return ranges.compute_residual_bounds(self.predictions)

    def coverage(self) -> DataFrame:
        """Return interval coverage, flagged `in_sample` because it is measured on the calibration rows."""
        return ranges.compute_range_coverage(self.predictions, self.bounds).withColumn(
            "in_sample", F.lit(True)
        )

    def forecasts(self, item_days: DataFrame) -> DataFrame:
        """Return each item's next-delivery forecast with its features. `item_days` may be newer than the model."""
        tiers = self.experiment.segments.tiers
        return forward.build_forward_forecasts(
            self._inputs(item_days), self.forecaster.predict, tiers, self.bounds
        )

    def what_if(self, scenarios_df: DataFrame, item_days: DataFrame) -> DataFrame:
        baselines_df = self.forecaster.predict(self._inputs(item_days), "forecast_kg")
        return forecast_scenarios(scenarios_df, baselines_df, self.forecaster.predict)

    def week_ahead(self, item_days: DataFrame) -> DataFrame:
        histories_df = materialize(forward.build_item_histories(item_days))
        return forward.forecast_recursively(
            histories_df, self.experiment.encoding, self.forecaster.predict
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Score the requests and return one response per request, tagged with the model version."""
        responses_df = score_requests(
            requests_df, self.experiment.trained_encoding, self.forecaster.predict
        )
        return responses_df.withColumn("model_version", F.lit(self.forecaster.version))

    def _inputs(self, item_days: DataFrame) -> DataFrame:
        features_df = forward.forward_features(
            forward.build_item_histories(item_days), self.experiment.encoding
        )
        return materialize(features_df.drop("recent"))


def calibrate(model: FinalModel) -> DataFrame:
    """Save each tier's prediction interval bounds with the underlying predictions, and return their coverage."""
    tables = {
        "predictions": model.predictions,
        "tier_bounds": model.bounds,
        "coverage": model.coverage(),
    }
    return model.experiment.report("ranges").publish(
        tables, model_version=model.forecaster.version
    )["coverage"]


def forecast(model: FinalModel, item_days: DataFrame, output_path: str) -> DataFrame:
    """Write the forward forecasts with their features, which what-if analysis and feature attribution need."""
    bundle = Bundle(Location(item_days.sparkSession, output_path))
    tables = {"forecasts": model.forecasts(item_days), "tier_bounds": model.bounds}
    return bundle.publish(tables, model_version=model.forecaster.version)["forecasts"]


def score(model: FinalModel, requests_df: DataFrame, output_path: str) -> DataFrame:
    """Score requests, write valid ones to `responses` and invalid ones to `rejections`, and return their union."""
    responses_df = materialize(model.answer(requests_df))
    is_valid = F.col("status") == VALID
    tables = {
        "responses": responses_df.filter(is_valid),
        "rejections": responses_df.filter(~is_valid),
    }
    published = Bundle(Location(requests_df.sparkSession, output_path)).publish(
        tables, model_version=model.forecaster.version
    )
    return (
        published["responses"]
        .unionByName(published["rejections"])
        .select(*RESPONSE_COLUMNS)
    )
