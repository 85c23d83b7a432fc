"""Validate the final model against other stores' demand before rolling it out to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.jobs.forecast import FinalModel
from shelfcast.operators.accuracy import compute_metrics
from shelfcast.operators.demand import ITEM_DAY_KEY, item_day_demand
from shelfcast.operators.features import (
    TARGET,
    select_usable_days,
    with_category_index,
    with_history_features,
)
from shelfcast.operators.stacking import explode_segments
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import materialize

STORE_COLUMN = "store_name"
COMPARISON_METRICS = (
    "n",
    "n_items",
    "rmse",
    "mae",
    "mape_pct",
    "wape_pct",
    "bias",
    "baseline_mae",
)


def validate_rollout(
    model: FinalModel,
    transactions_df: DataFrame,
    item_master_df: DataFrame,
    output_path: str,
) -> dict[str, DataFrame]:
    """Publish per-store `item_days`, `predictions` for the model's holdout period, and a baseline `comparison`.

    `transactions_df` has the standard transaction columns plus `store_name`; rows with a null store are dropped.
    No other columns are read, so PII cannot reach the output. History features are computed separately per store.
    """
    item_days_df = materialize(
        item_day_demand(
            transactions_df.filter(F.isnotnull(STORE_COLUMN)),
            item_master_df,
            by=[STORE_COLUMN],
        )
    )
    features_df = with_category_index(
        select_usable_days(with_history_features(item_days_df, by=[STORE_COLUMN])),
        model.experiment.encoding,
    )
    holdout_df = features_df.filter(
        F.col("date").between(*model.experiment.holdout_period)
        & F.isnotnull("category_index")
    )
    output_cols = (
        STORE_COLUMN,
        *ITEM_DAY_KEY,
        "category_code",
        F.col(TARGET).alias("actual_kg"),
        "predicted_kg",
        "lag_7",
    )
    predictions_df = materialize(
        model.forecaster.predict(holdout_df).select(*output_cols)
    )
    tables = {
        "item_days": item_days_df,
        "predictions": predictions_df,
        "comparison": _compare_to_baseline(item_days_df, predictions_df),
    }
    return Bundle(Location(transactions_df.sparkSession, output_path)).publish(
        tables, model_version=model.forecaster.version
    )


def _compare_to_baseline(
    item_days_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    def with_segments(df: DataFrame) -> DataFrame:
        return explode_segments(df, "segment", F.lit("all"), F.col("category_code"))

    group_cols = [STORE_COLUMN, "segment"]
    counts_df = (
        with_segments(item_days_df)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("item_days"))
    )
    metrics_df = counts_df.join(
        compute_metrics(with_segments(predictions_df), COMPARISON_METRICS, group_cols),
        group_cols,
        "left",
    )
    return metrics_df.fillna(0, ["n", "n_items"]).withColumn(
        "beats_baseline", F.col("mae") < F.col("baseline_mae")
    )
