"""Measure forecast error gaps across volume tiers and categories, and evaluate re-weighting as a mitigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.accuracy import CORE_METRICS, MEDIAN_APE, compute_metrics
from shelfcast.operators.stacking import (
    explode_segments,
    union_by_name,
    union_with_label,
)
from shelfcast.storage.scratch import materialize_summary

BEFORE = "before_mitigation"
AFTER = "after_mitigation"
MITIGATION_THRESHOLD_PP = 25.0
GAP_METRICS = ("mape_pct", "wape_pct", "smape_pct", MEDIAN_APE)


def compute_error_gaps(tier_errors: DataFrame, category_errors: DataFrame) -> DataFrame:
    """Compute the best-to-worst gap in each percentage metric, across tiers and across categories.

    Groups are weighted equally regardless of size. Only the tier MAPE gap can trigger mitigation.
    """
    stats_sql = ", ".join(
        f"('{metric}', count({metric}), min({metric}), max({metric}))"
        for metric in GAP_METRICS
    )
    dimensions = {"tier": tier_errors, "category": category_errors}
    summaries = {
        name: errors.selectExpr(f"array({stats_sql}) AS spans")
        for name, errors in dimensions.items()
    }
    trigger_condition = f"dimension = 'tier' AND metric = 'mape_pct' AND gap_pp > {MITIGATION_THRESHOLD_PP}"
    return (
        union_with_label(summaries, "dimension")
        .selectExpr(
            "dimension", "inline(spans) AS (metric, segments, lowest_pct, highest_pct)"
        )
        .selectExpr("*", "highest_pct - lowest_pct AS gap_pp")
        .selectExpr("*", f"({trigger_condition}) IS TRUE AS mitigation_triggered")
    )


def compute_tier_and_category_gaps(predictions: DataFrame) -> DataFrame:
    """Compute error gaps directly from tiered predictions, aggregating both dimensions in the same passes."""
    stack_sql = "stack(2, 'tier', volume_tier, 'category', category_name) AS (dimension, segment)"
    segmented = predictions.selectExpr("*", stack_sql).filter("segment IS NOT NULL")
    errors = materialize_summary(
        compute_metrics(segmented, GAP_METRICS, ["dimension", "segment"])
    )
    return compute_error_gaps(
        errors.filter("dimension = 'tier'"), errors.filter("dimension = 'category'")
    )


def decide_mitigation(scores: DataFrame) -> DataFrame:
    """Summarise `evaluate_by_scope` output per `stage`, choosing the refit only if it narrows the tier gap."""
    tier_mape = "if(scope = 'tier', mape_pct, NULL)"
    agg_exprs = (
        *(
            f"max(if(scope = 'overall', {name}, NULL)) AS {name}"
            for name in CORE_METRICS
        ),
        f"max({tier_mape}) - min({tier_mape}) AS tier_gap_pp",
        "max(if(scope = 'top10', mape_pct, NULL)) AS top10_mape_pct",
    )
    stage_metrics = materialize_summary(
        scores.groupBy("stage").agg(*map(F.expr, agg_exprs))
    )
    gaps = dict(stage_metrics.select("stage", "tier_gap_pp").dropna().take(2))
    gap_narrowed = len(gaps) == 2 and gaps[AFTER] < gaps[BEFORE]
    return stage_metrics.withColumn(
        "chosen", F.col("stage") == (AFTER if gap_narrowed else BEFORE)
    )


def compute_mitigation_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the change in each error metric per tier, overall, and for the gap between tiers."""
    metrics = ("mae", *GAP_METRICS)
    predictions = union_with_label({"before": before, "after": after}, "stage")
    segmented = explode_segments(
        predictions, "segment", F.lit("overall"), F.col("volume_tier")
    )
    segment_metrics = materialize_summary(
        compute_metrics(segmented, ("n", *metrics), ["stage", "segment"])
        .unpivot(["stage", "segment", "n"], list(metrics), "metric", "value")
        .groupBy("segment", "metric", "n")
        .agg(
            *(
                F.expr(f"max(if(stage = '{stage}', value, NULL)) AS {stage}_value")
                for stage in ("before", "after")
            )
        )
    )
    gaps = (
        segment_metrics.filter("segment != 'overall'")
        .groupBy(F.lit("gap").alias("segment"), "metric")
        .agg(
            *(
                (F.max(name) - F.min(name)).alias(name)
                for name in ("before_value", "after_value")
            )
        )
    )
    return union_by_name([segment_metrics, gaps]).selectExpr(
        "*", "after_value - before_value AS delta"
    )
