"""Forecast accuracy metrics, overall and by segment, for any model's predictions.

A predictions table has `date`, `item_code`, `category_name`, `actual_kg`, `predicted_kg` and `residual_kg`.
Tier breakdowns also require `volume_tier`, and top-ten breakdowns require `in_top10`. Where supported,
`by` lists additional grouping columns, such as the model name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import percent
from shelfcast.operators.demand import ITEM_DAY_KEY
from shelfcast.operators.features import TARGET
from shelfcast.operators.ordering import with_rank
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.splits import Fold, get_validation_rows
from shelfcast.operators.stacking import explode_segments
from shelfcast.storage.scratch import materialize_summary

MAPE_TARGET_PCT = 20
NEAR_ZERO_KG = 2
NEAR_ZERO_BIN_EDGES_KG = (0, 0.5, 1, 1.5, 2, 2.5, 3, 5)

_ERROR = "abs(actual_kg - predicted_kg)"
_SQUARED_ERROR = f"{_ERROR} * {_ERROR}"
_PERCENT_ERROR = f"try_divide(100 * {_ERROR}, abs(actual_kg))"

# Every metric except the median is a single aggregate expression. Percentage errors skip rows with a zero denominator.
METRICS = {
    "n": "count(*)",
    "n_items": "count(DISTINCT item_code)",
    "mae": f"avg({_ERROR})",
    "rmse": f"sqrt(avg({_SQUARED_ERROR}))",
    "bias": "avg(predicted_kg - actual_kg)",
    "r2": f"if(min(actual_kg) < max(actual_kg), 1 - try_divide(avg({_SQUARED_ERROR}), var_pop(actual_kg)), NULL)",
    "mape_pct": f"avg({_PERCENT_ERROR})",
    "wape_pct": f"try_divide(100 * sum({_ERROR}), round(sum(actual_kg), 6))",
    "smape_pct": f"avg(try_divide(200 * {_ERROR}, abs(actual_kg) + abs(predicted_kg)))",
    "baseline_mae": "avg(abs(actual_kg - lag_7))",
    "near_zero_pct": f"try_divide(100 * count_if(actual_kg < {NEAR_ZERO_KG}), count(*))",
    "total_demand_kg": "round(sum(actual_kg), 6)",
}
MEDIAN_APE = "median_ape_pct"
SUMMARY_METRICS = ("n", "rmse", "mae", "mape_pct", "bias")
CORE_METRICS = ("n", "rmse", "mae", "mape_pct", "r2", "bias")
ERROR_METRICS = (
    "mae",
    "rmse",
    "bias",
    "r2",
    "mape_pct",
    MEDIAN_APE,
    "wape_pct",
    "smape_pct",
)

_MEETS_TARGET = (
    f"if(scope = 'top10', mape_pct <= {MAPE_TARGET_PCT}, NULL) AS meets_target"
)


def as_predictions(scored_df: DataFrame) -> DataFrame:
    """Convert feature rows with `predicted_kg` to a predictions table. A positive residual is an under-forecast."""
    return scored_df.selectExpr(
        *ITEM_DAY_KEY,
        "category_name",
        f"{TARGET} AS actual_kg",
        "predicted_kg",
        f"{TARGET} - predicted_kg AS residual_kg",
    )


def seasonal_naive(features: DataFrame) -> DataFrame:
    """Predict the demand observed seven recorded days earlier, as the baseline for all models."""
    return as_predictions(features.withColumn("predicted_kg", F.col("lag_7")))


def compute_metrics(
    predictions: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the named metrics per group. Median APE requires at least one grouping column."""
    metrics_df = predictions.groupBy(*by).agg(
        *(F.expr(f"{METRICS[m]} AS {m}") for m in metrics if m != MEDIAN_APE)
    )
    if MEDIAN_APE in metrics:
        medians_df = exact_quantiles(
            predictions, F.expr(_PERCENT_ERROR), {MEDIAN_APE: 0.5}, by
        )
        metrics_df = metrics_df.join(medians_df.drop("n"), list(by), "left")
    return metrics_df.select(*by, *metrics)


def evaluate_overall_and_top_items(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics overall and for the top ten items, and flag whether the top ten meet the MAPE target."""
    scoped_df = explode_segments(
        predictions, "scope", F.lit("overall"), F.when(F.col("in_top10"), "top10")
    )
    return compute_metrics(
        scoped_df, ("n", "n_items", *ERROR_METRICS), [*by, "scope"]
    ).selectExpr("*", _MEETS_TARGET)


def evaluate_by_category(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per category name, ranked by WAPE to expose poor results that overall metrics mask."""
    categorised_df = predictions.filter("category_name IS NOT NULL")
    metrics_df = compute_metrics(
        categorised_df, ("n", *ERROR_METRICS, "near_zero_pct"), ["category_name"]
    )
    return with_rank(
        metrics_df, [F.asc_nulls_last("wape_pct"), F.asc("category_name")], "wape_rank"
    )


def evaluate_by_tier(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics per volume tier, excluding items without a tier."""
    metrics = ("n", "n_items", *ERROR_METRICS, "near_zero_pct", "total_demand_kg")
    return compute_metrics(
        predictions.filter("volume_tier IS NOT NULL"), metrics, [*by, "volume_tier"]
    )


def evaluate_by_demand_level(predictions: DataFrame) -> DataFrame:
    """Compute error metrics for demand below 2 kg and at or above it. Near-zero demand inflates percentage errors."""
    level = F.when(F.col("actual_kg") < NEAR_ZERO_KG, f"below_{NEAR_ZERO_KG}kg")
    bucketed_df = predictions.withColumn(
        "demand_group", level.otherwise(f"at_or_above_{NEAR_ZERO_KG}kg")
    )
    metrics_df = compute_metrics(bucketed_df, ("n", *ERROR_METRICS), ["demand_group"])
    return metrics_df.withColumn(
        "share_pct", percent(F.col("n"), predictions.agg(F.count("*")).scalar())
    )


def build_near_zero_histogram(predictions: DataFrame) -> DataFrame:
    """Count item-days per narrow demand bin, including empty bins, to reveal any discontinuity at 2 kg."""
    edges = NEAR_ZERO_BIN_EDGES_KG
    bins_sql = ", ".join(
        f"({lower}D, {upper}D, count_if(actual_kg >= {lower}D AND actual_kg < {upper}D))"
        for lower, upper in zip(edges, edges[1:])
    )
    counts_df = predictions.selectExpr(f"array({bins_sql}) AS bins")
    return counts_df.selectExpr("inline(bins) AS (lower_kg, upper_kg, row_count)")


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable `scope` and `segment`: overall, top ten, category and tier."""
    scopes_sql = (
        "stack(4, 'overall', 'all', 'top10', if(in_top10, 'all', NULL), 'category', category_name,"
        " 'tier', volume_tier) AS (scope, segment)"
    )
    return df.selectExpr("*", scopes_sql).filter("segment IS NOT NULL")


def evaluate_by_scope(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the core metrics overall, for the top ten, per category and per tier in a single pass."""
    return compute_metrics(
        explode_scopes(predictions), CORE_METRICS, [*by, "scope", "segment"]
    ).selectExpr("*", _MEETS_TARGET)


def evaluate_by_fold(predictions: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Compute metrics per validation fold, plus the unweighted means and RMSE standard deviation across folds."""
    metrics_df = materialize_summary(
        compute_metrics(
            get_validation_rows(predictions, folds), SUMMARY_METRICS, ["fold"]
        )
    )
    cv_aggs = {
        "cv_rmse_mean": F.avg("rmse"),
        "cv_rmse_std": F.stddev_pop("rmse"),
        "cv_mae_mean": F.avg("mae"),
    }
    return metrics_df.withColumns(
        {name: metrics_df.agg(agg_expr).scalar() for name, agg_expr in cv_aggs.items()}
    )


def build_scorecard(predictions: DataFrame) -> DataFrame:
    """Return `evaluate_overall_and_top_items` per `model`, rounded for display after the target is checked."""
    decimals = {
        "mae": 2,
        "rmse": 2,
        "r2": 3,
        "mape_pct": 1,
        "wape_pct": 1,
        MEDIAN_APE: 1,
    }
    rounded_cols = (
        F.bround(name, scale).alias(name) for name, scale in decimals.items()
    )
    return evaluate_overall_and_top_items(predictions, ["model"]).select(
        "model", "scope", "n", "n_items", *rounded_cols, "meets_target"
    )


def select_best_model_by_criterion(scores: DataFrame) -> DataFrame:
    """Select the best tree family per criterion from per-`model` `evaluate_by_scope` output.

    Ties are resolved in favour of the random forest.
    """
    criteria = {
        "rmse": ("overall", "rmse"),
        "mae": ("overall", "mae"),
        "mape_pct": ("overall", "mape_pct"),
        "abs_bias": ("overall", "abs(bias)"),
        "top10_mape_pct": ("top10", "mape_pct"),
    }

    def build_score_sql(model: str, scope: str, metric_sql: str) -> str:
        return f"max(if(model = '{model}' AND scope = '{scope}', {metric_sql}, NULL))"

    rows_sql = ", ".join(
        f"('{name}', {build_score_sql('random_forest', *criterion)}, {build_score_sql('boosted_trees', *criterion)})"
        for name, criterion in criteria.items()
    )
    return (
        scores.selectExpr(f"array({rows_sql}) AS criteria")
        .selectExpr("inline(criteria) AS (criterion, forest_value, boosted_value)")
        .selectExpr(
            "*",
            """CASE WHEN boosted_value < forest_value THEN 'boosted_trees'
                    WHEN boosted_value >= forest_value THEN 'random_forest' END AS best_model""",
            "criterion = 'rmse' AS is_primary",
        )
    )
