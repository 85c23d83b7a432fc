import pytest

from shelfcast.operators import dashboard, procurement
from shelfcast.operators.forward import CURRENT, OLDER, UNAVAILABLE
from shelfcast.storage.scratch import create_summary_df
from tests.building import collect_by_key, day, create_df, table

FORECAST_SCHEMA = (
    "item_code string, display_label string, volume_tier string, last_known_date date, forecast_date date,"
    " forecast_status string, forecast_kg double, range_lower_kg double, range_upper_kg double,"
    " recent_avg_kg double, change_pct double"
)
FORECAST_DEFAULTS = {
    "volume_tier": "mid_volume",
    "forecast_status": CURRENT,
    "last_known_date": day(0),
    "forecast_date": day(2),
}


def forecasts(spark, **items: dict):
    return create_summary_df(
        spark,
        (
            {**FORECAST_DEFAULTS, "item_code": code, **overrides}
            for code, overrides in items.items()
        ),
        FORECAST_SCHEMA,
    )


def test_overview_rounds_half_to_even_without_negative_zero(spark):
    wide_range = {"range_lower_kg": 0.25 + 1e-12, "range_upper_kg": 1234.5}
    forecasts_df = forecasts(
        spark,
        a={
            "forecast_kg": 0.35,
            "recent_avg_kg": -0.04,
            "change_pct": -0.4,
            **wide_range,
        },
        b={"forecast_kg": 1.0, "change_pct": 12.5},
    )
    rows = collect_by_key(dashboard.build_overview_table(forecasts_df), "item_code")
    assert [str(value) for value in list(rows["a"].values())[4:]] == [
        "0.4",
        "0.0",
        "0%",
        "0.2 – 1234.5 kg",
    ]
    assert (rows["b"]["change_text"], rows["b"]["range_text"]) == ("12%", None)


def test_highlights_treat_float_noise_as_tie_and_skip_nulls_and_inactive_items(spark):
    forecasts_df = forecasts(
        spark,
        a={"forecast_kg": 5.0},
        b={"forecast_kg": 5 + 1e-12},
        c={"forecast_kg": 9.0, "forecast_status": OLDER},
    )
    assert dashboard.build_highlights(forecasts_df).collect() == [
        ("highest_forecast_demand", "a", None, 5.0, "kg")
    ]


def test_count_by_status_includes_zero_counts(spark):
    assert dict(dashboard.count_by_status(forecasts(spark, a={})).collect()) == {
        CURRENT: 1,
        OLDER: 0,
        UNAVAILABLE: 0,
    }


def test_representative_items_fall_back_to_inactive_only_when_tier_has_no_recent_items(
    spark,
):
    forecasts_df = forecasts(
        spark,
        a={"forecast_kg": 2.0, "last_known_date": day(-179)},
        b={"forecast_kg": 1.0, "last_known_date": day(-178)},
        c={"forecast_kg": 3.0},
        d={
            "forecast_kg": 0.5,
            "last_known_date": day(-400),
            "volume_tier": "low_volume",
        },
    )
    representatives_df = dashboard.select_representative_items(forecasts_df).select(
        "volume_tier", "pool_size", "item_code"
    )
    assert set(representatives_df.collect()) == {
        ("mid_volume", 2, "b"),
        ("low_volume", 1, "d"),
    }


def test_orders_are_adjusted_by_mean_of_distinct_valid_loss_rates(spark):
    loss_rates_df = table(
        spark,
        "loss_rates",
        [(1, None, rate) for rate in ("10", " 10.0 ", "30", "100", "12%", None)],
    )
    forecasts_df = forecasts(
        spark,
        **{"1": {"forecast_kg": 8.0, "range_lower_kg": 4.0}, "2": {"forecast_kg": -1.0}}
    )
    orders = collect_by_key(
        procurement.compute_order_ranges(forecasts_df, loss_rates_df).drop(
            "forecast_date"
        ),
        "item_code",
    )
    assert list(orders["1"].values()) == [
        "1",
        20.0,
        pytest.approx(10),
        pytest.approx(5),
        None,
    ]
    assert list(orders["2"].values()) == ["2", None, 0.0, None, None]


def test_wholesale_price_uses_latest_valid_quote_as_of_each_date(spark):
    quotes_df = table(
        spark,
        "wholesale_prices",
        [(str(day(1)), 1, 2.0), (str(day(2)), 1, 0.0), (str(day(4)), 1, 3.0)],
    )
    sales_rows = [(day(offset), "1", 5.0) for offset in (0, 1, 3)]
    item_days_df = create_df(
        spark, "date date, item_code string, avg_selling_price double", sales_rows
    )
    priced_df = (
        procurement.with_wholesale_price(item_days_df, quotes_df)
        .orderBy("date")
        .select("price_age_days", "margin_per_kg")
    )
    assert priced_df.collect() == [(None, None), (0, 3.0), (2, 3.0)]
