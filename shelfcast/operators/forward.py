"""Build features for each item's next delivery day and generate the forward forecast table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_inputs, next_delivery_day
from shelfcast.functions.numbers import GRAMS_PER_KG, percent, sum_grams
from shelfcast.operators.features import (
    LAGS,
    MIN_HISTORY_ROWS,
    MODEL_FEATURES,
    TARGET,
    with_category_index,
)
from shelfcast.operators.ranges import with_demand_range
from shelfcast.operators.volumes import with_tier

# Takes a feature DataFrame and an output column name, and adds predictions in that column.
PredictFn = Callable[[DataFrame, str], DataFrame]

# Status labels shown to the buyer, ordered from most to least usable.
CURRENT = "Current forecast"
OLDER = "Older activity — treat with caution"
UNAVAILABLE = "No forecast available"
STATUSES = (CURRENT, OLDER, UNAVAILABLE)
MAX_IDLE_DAYS = 90

RECENT_DAY_COLUMNS = ("date", TARGET, "avg_selling_price")
FORWARD_FEATURE_COLUMNS = (
    "item_code",
    "last_known_date",
    "n_history_rows",
    "forecast_date",
    *MODEL_FEATURES,
)
FORECAST_COLUMNS = (
    "item_code",
    "category_name",
    "display_label",
    "volume_tier",
    "last_known_date",
    "forecast_date",
    "idle_days",
    "forecast_status",
    "forecast_kg",
    "range_lower_kg",
    "range_upper_kg",
    "previous_day_kg",
    "recent_avg_kg",
    "change_pct",
)


def with_recency_rank(item_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `rows_back` if it is missing: 1 for an item's latest row, 2 for the previous one, and so on."""
    if "rows_back" in item_days.columns:
        return item_days
    recency_window = Window.partitionBy("item_code", *by).orderBy(F.desc("date"))
    return item_days.withColumn("rows_back", F.row_number().over(recency_window))


def build_item_histories(item_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per item, with totals and a `recent` array of its last 14 recorded days, newest first."""
    category_cols = [
        name for name in ("category_code", "category_name") if name in item_days.columns
    ]
    recent_day = F.when(
        F.col("rows_back") <= MIN_HISTORY_ROWS, F.struct(*RECENT_DAY_COLUMNS)
    )
    return (
        with_recency_rank(item_days, by)
        .groupBy("item_code", *by, *category_cols)
        .agg(
            F.max("date").alias("last_known_date"),
            F.count("*").alias("n_history_rows"),
            (sum_grams(F.col(TARGET)) / GRAMS_PER_KG).alias("total_kg"),
            F.sort_array(F.collect_list(recent_day), asc=False).alias("recent"),
        )
    )


def with_next_delivery_features(histories: DataFrame) -> DataFrame:
    """Add `forecast_date` and its numeric features. All are null for items with insufficient history."""
    has_min_history = F.col("n_history_rows") >= MIN_HISTORY_ROWS
    df = histories.withColumn(
        "forecast_date",
        F.when(has_min_history, next_delivery_day(F.col("last_known_date"))),
    )
    return df.withColumns(
        {
            name: F.when(has_min_history, expr)
            for name, expr in build_next_day_features().items()
        }
    )


def forward_features(histories: DataFrame, encoding: DataFrame) -> DataFrame:
    """Apply `with_next_delivery_features` and add the category index used in training."""
    features = with_category_index(with_next_delivery_features(histories), encoding)
    return features.withColumn(
        "category_index",
        F.when(F.col("forecast_date").isNotNull(), F.col("category_index")),
    )


def with_status(items: DataFrame) -> DataFrame:
    """Add `display_label`, `idle_days` and `forecast_status` to item histories. All are model-independent."""
    latest_date = items.agg(F.max("last_known_date")).scalar()
    label = F.concat("category_name", F.lit(" — Item "), F.right("item_code", F.lit(6)))
    status = (
        F.when(F.col("n_history_rows") < MIN_HISTORY_ROWS, UNAVAILABLE)
        .when(F.col("idle_days") <= MAX_IDLE_DAYS, CURRENT)
        .otherwise(OLDER)
    )
    enriched = items.withColumns(
        {
            "display_label": label,
            "idle_days": F.datediff(latest_date, "last_known_date"),
        }
    )
    return enriched.withColumn("forecast_status", status)


def filter_current(forecasts: DataFrame) -> DataFrame:
    """Filter to recently sold items with enough history to forecast."""
    return forecasts.filter(F.col("forecast_status") == CURRENT)


def predict_seasonal_naive(features: DataFrame, output: str) -> DataFrame:
    """Use the demand from seven recorded days earlier as the prediction. This `PredictFn` needs no training."""
    return features.withColumn(output, F.col("lag_7"))


def build_forward_forecasts(
    features: DataFrame, predict: PredictFn, tiers: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Build each item's unclipped forecast with its range, status and label, followed by the feature columns."""
    forecast = F.when(F.col("forecast_date").isNotNull(), F.col("forecast_kg"))
    scored = predict(with_status(features), "forecast_kg").withColumn(
        "forecast_kg", forecast
    )
    recent_avg = F.col("roll_mean_7")
    return (
        with_demand_range(with_tier(scored, tiers), "forecast_kg", bounds)
        .withColumns(
            {
                "previous_day_kg": F.col("lag_1"),
                "recent_avg_kg": recent_avg,
                "change_pct": percent(F.col("forecast_kg") - recent_avg, recent_avg),
            }
        )
        .select(
            *FORECAST_COLUMNS,
            *(name for name in MODEL_FEATURES if name in features.columns),
        )
    )


def forecast_recursively(
    histories: DataFrame, encoding: DataFrame, predict: PredictFn, days: int = 7
) -> DataFrame:
    """Forecast each current item for the days after the data ends, feeding every forecast back in as demand.

    Each item's state is stored in its own row, so all horizons are computed in one stage without a shuffle.
    Prices are assumed to stay at their last recorded level.
    """
    state = with_category_index(filter_current(with_status(histories)), encoding)
    state = state.withColumn(
        "forecast_date", F.date_add("last_known_date", "idle_days")
    )
    date_update = {"forecast_date": F.date_add("forecast_date", 1)}
    feature_exprs = build_next_day_features()
    forecast_day = f"(forecast_date AS date, forecast_kg AS {TARGET}, recent[0].avg_selling_price AS avg_selling_price)"
    state_updates = {
        "recent": F.expr(
            f"array_prepend(slice(recent, 1, {MIN_HISTORY_ROWS - 1}), {forecast_day})"
        ),
        "total_kg": F.expr("total_kg + forecast_kg"),
        "n_history_rows": F.expr("n_history_rows + 1"),
        "cumulative_kg": F.expr("cumulative_kg + forecast_kg"),
    }
    state = state.withColumn("cumulative_kg", F.lit(0.0))
    horizons = range(1, days + 1)
    for horizon in horizons:
        state = predict(
            state.withColumns(date_update).withColumns(feature_exprs), "forecast_kg"
        )
        state = state.withColumn(
            "forecast_kg", F.expr("greatest(forecast_kg, 0D)")
        ).withColumns(state_updates)
        result_struct = f"({horizon} AS horizon, forecast_date, lag_1, lag_7, forecast_kg, cumulative_kg)"
        state = state.withColumn(f"day_{horizon}", F.expr(result_struct))
    return state.select(
        "item_code", F.inline(F.array(*(f"day_{horizon}" for horizon in horizons)))
    )


def build_next_day_features() -> dict[str, Column]:
    """Return expressions that compute the numeric features for `forecast_date` from an item history.

    Unlike in training, `roll_std_7` is a population standard deviation, and any null price makes the price mean null.
    """
    demand = f"recent.{TARGET}"
    price = "recent.avg_selling_price"

    def sum_sql(array_col: str, days: int, term: str = "x") -> str:
        return f"aggregate(slice({array_col}, 1, {days}), 0D, (so_far, x) -> so_far + {term})"

    # Round away floating-point error so that a week whose sales and returns cancel out averages exactly 0.
    feature_sql = {
        **{f"lag_{lag}": f"get({demand}, {lag - 1})" for lag in LAGS},
        "roll_mean_7": f"round({sum_sql(demand, 7)}, 9) / 7",
        "roll_mean_14": f"round({sum_sql(demand, 14)}, 9) / 14",
        "roll_std_7": f"sqrt({sum_sql(demand, 7, f'pow(x - {sum_sql(demand, 7)} / 7, 2)')} / 7)",
        "item_expanding_mean_demand": "total_kg / n_history_rows",
        "price_lag_1": f"get({price}, 0)",
        "price_roll_mean_7": f"{sum_sql(price, 7)} / 7",
        "price_change_pct_7": f"try_divide(get({price}, 0), get({price}, 7)) - 1",
    }
    return {
        **calendar_inputs(F.col("forecast_date")),
        **{name: F.expr(sql) for name, sql in feature_sql.items()},
    }
