"""What-if scenarios: override selected features and rescore an item's next forecast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import weekday_features
from shelfcast.functions.numbers import percent
from shelfcast.functions.parsing import finite_or_null
from shelfcast.operators.features import MODEL_FEATURES
from shelfcast.operators.forward import PredictFn
from shelfcast.operators.ranges import compute_feature_ranges
from shelfcast.storage.scratch import broadcast_if_small

# Overrides are limited to features that a buyer can interpret.
OVERRIDABLE_FEATURES = ("lag_1", "roll_mean_7", "price_lag_1", "day_of_week")


def compute_control_ranges(train: DataFrame) -> DataFrame:
    """Return each numeric feature's reference range and default, and whether it can be overridden."""
    return compute_feature_ranges(train).withColumn(
        "whatif_input", F.col("feature").isin(*OVERRIDABLE_FEATURES)
    )


def build_scenario_features(
    scenarios: DataFrame, baselines: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each scenario's `status` and, if it is 'ok', the item's features with overrides applied.

    `baselines` holds each item's `forecast_date`, model features and any `passthrough_cols`. The last override
    of a feature takes precedence. The weekend and delivery flags are recomputed from the resulting weekday.
    """
    items_df = baselines.select(
        "item_code",
        F.lit(True).alias("known"),
        "forecast_date",
        *MODEL_FEATURES,
        *passthrough_cols,
    )
    normalized_df = scenarios.withColumn("item_code", F.col("item_code").cast("string"))
    status = (
        F.when(F.col("known").isNull(), "unknown_item")
        .when(F.col("forecast_date").isNull(), "no_baseline")
        .when(F.exists("overrides", _is_forbidden), "forbidden_input")
        .when(F.exists("overrides", _has_invalid_value), "bad_value")
        .otherwise("ok")
    )
    override_exprs = {name: _apply_override(name) for name in OVERRIDABLE_FEATURES}
    override_exprs.update(
        weekday_features(override_exprs["day_of_week"].try_cast("int"))
    )
    return (
        normalized_df.join(broadcast_if_small(items_df), "item_code", "left")
        .withColumns({"status": status, **override_exprs})
        .selectExpr(
            "scenario_id",
            "item_code",
            "status",
            *(
                f"if(status = 'ok', {name}, NULL) AS {name}"
                for name in (*MODEL_FEATURES, *passthrough_cols)
            ),
        )
    )


def forecast_scenarios(
    scenarios: DataFrame, forecasts: DataFrame, predict: PredictFn
) -> DataFrame:
    """Compare each scenario's forecast with its item's baseline. `forecasts` holds `forecast_kg` and its features."""
    scored_df = predict(
        build_scenario_features(scenarios, forecasts, "forecast_kg"), "scenario_kg"
    )
    baseline = F.col("forecast_kg")
    scenario = F.when(F.col("status") == "ok", F.col("scenario_kg"))
    return scored_df.select(
        "scenario_id",
        "item_code",
        "status",
        F.bround(baseline, 2).alias("baseline_forecast_kg"),
        F.bround(scenario, 2).alias("scenario_forecast_kg"),
        F.bround(scenario - baseline, 2).alias("change_kg"),
        F.bround(percent(scenario - baseline, baseline), 1).alias("change_pct"),
    )


def _is_forbidden(entry: Column) -> Column:
    return entry.feature.isNull() | ~entry.feature.isin(*OVERRIDABLE_FEATURES)


def _has_invalid_value(entry: Column) -> Column:
    value = entry.new_value
    is_valid_day_of_week = value.between(0, 6) & (value % 1 == 0)
    return finite_or_null(value).isNull() | (
        (entry.feature == "day_of_week") & ~is_valid_day_of_week
    )


def _apply_override(name: str) -> Column:
    return F.expr(
        f"coalesce(try_element_at(filter(overrides, e -> e.feature = '{name}'), -1).new_value, {name})"
    )
