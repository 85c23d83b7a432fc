"""Validation and scoring of forecast requests with caller-supplied feature values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_inputs
from shelfcast.functions.numbers import round_to_grams
from shelfcast.functions.parsing import finite_or_null, parse_day
from shelfcast.operators.features import (
    DEMAND_FEATURES,
    MODEL_FEATURES,
    with_category_index,
)
from shelfcast.operators.forward import PredictFn

VALID = "valid"
RESPONSE_COLUMNS = ("request_id", "status", "forecast_date", "predicted_demand_kg")

# Map request fields to model features. Missing optional values default to 0.
REQUIRED_FEATURE_FIELDS = {
    "demand_lag_1": "lag_1",
    "demand_lag_7": "lag_7",
    "demand_lag_14": "lag_14",
    "demand_roll_mean_7": "roll_mean_7",
    "demand_roll_mean_14": "roll_mean_14",
    "item_historical_avg_demand": "item_expanding_mean_demand",
}
OPTIONAL_FEATURE_FIELDS = {
    "demand_roll_std_7": "roll_std_7",
    "price_lag_1": "price_lag_1",
    "price_roll_mean_7": "price_roll_mean_7",
    "price_change_pct_7": "price_change_pct_7",
}


def validate_requests(requests: DataFrame, trained_encoding: DataFrame) -> DataFrame:
    """Deduplicate retries by `request_id` and return each request's `status` and, if valid, its model features.

    `trained_encoding` holds the categories seen during training; requests for other categories are rejected.
    """
    field_to_feature = {**REQUIRED_FEATURE_FIELDS, **OPTIONAL_FEATURE_FIELDS}
    parsed_df = requests.select(
        "request_id",
        "requested_at",
        F.col("forecast_date").isNull().alias("undated"),
        parse_day(F.col("forecast_date")).alias("forecast_date"),
        "category_code",
        *(
            finite_or_null(F.col(field)).alias(name)
            for field, name in field_to_feature.items()
        ),
    ).dropDuplicates(["request_id"])
    parsed_df = parsed_df.withColumn(
        "category_code", F.col("category_code").cast("string")
    )

    missing_condition = " OR ".join(
        f"{name} IS NULL"
        for name in ("category_code", *REQUIRED_FEATURE_FIELDS.values())
    )
    status_sql = f"""CASE WHEN undated OR {missing_condition} THEN 'missing_field'
                      WHEN forecast_date IS NULL THEN 'bad_date'
                      WHEN least({', '.join(DEMAND_FEATURES)}) < 0 THEN 'negative_value'
                      WHEN category_index IS NULL THEN 'unknown_category'
                      ELSE '{VALID}' END"""
    return (
        with_category_index(parsed_df, trained_encoding)
        .withColumns(
            {"status": F.expr(status_sql), **calendar_inputs(F.col("forecast_date"))}
        )
        .fillna(0.0, list(OPTIONAL_FEATURE_FIELDS.values()))
        .selectExpr(
            "request_id",
            "requested_at",
            "status",
            "forecast_date",
            *(
                f"if(status = '{VALID}', {name}, NULL) AS {name}"
                for name in MODEL_FEATURES
            ),
        )
    )


def score_requests(
    requests: DataFrame, trained_encoding: DataFrame, predict: PredictFn
) -> DataFrame:
    """Return one response per request, with a non-negative forecast if valid. Invalid requests don't affect others."""
    scored_df = predict(
        validate_requests(requests, trained_encoding), "predicted_demand_kg"
    )
    prediction = F.when(
        F.col("status") == VALID,
        round_to_grams(F.greatest("predicted_demand_kg", F.lit(0.0))),
    )
    return scored_df.withColumn("predicted_demand_kg", prediction).select(
        *RESPONSE_COLUMNS, "requested_at"
    )
