"""Boundary tests for business rules, with manually calculated expected values."""

import pytest

from shelfcast.jobs.intake import profile
from shelfcast.operators import (
    accuracy,
    dashboard,
    fairness,
    procurement,
    ranges,
    volumes,
)
from shelfcast.operators.cleaning import (
    check_quantity_signs,
    select_source_columns,
    standardise,
)
from shelfcast.operators.features import MODEL_FEATURES
from shelfcast.operators.forward import CURRENT, OLDER, UNAVAILABLE, with_status
from shelfcast.operators.requests import REQUIRED_FEATURE_FIELDS, validate_requests
from shelfcast.operators.scenarios import build_scenario_features
from shelfcast.plans import features
from shelfcast.plans.statements import build_statement
from shelfcast.sources.schemas import get_table_schema
from shelfcast.sources.tables import Sources
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from shelfcast.storage.scratch import create_summary_df
from tests.building import (
    collect_by_key,
    day,
    create_df,
    records,
    make_sale,
    sources,
    table,
)
from tests.comparing import assert_same_rows, run_sql


def test_current_status_requires_14_history_rows_and_at_most_90_idle_days(spark):
    items = [("a", day(100), 13), ("b", day(10), 14), ("c", day(9), 14)]
    schema = "item_code string, last_known_date date, n_history_rows bigint, category_name string"
    status_df = (
        with_status(create_df(spark, schema, items))
        .orderBy("item_code")
        .select("idle_days", "forecast_status")
    )
    assert status_df.collect() == [(0, UNAVAILABLE), (90, CURRENT), (91, OLDER)]


@pytest.mark.parametrize(
    ("worst", "triggered"), [(35.0, []), (35.5, [("tier", "mape_pct", 25.5)])]
)
def test_only_tier_mape_gap_above_25_points_triggers_mitigation(
    spark, worst, triggered
):
    schema = ", ".join(f"{metric} double" for metric in fairness.GAP_METRICS)
    tier_metrics_df = create_df(
        spark, schema, [(10.0, 0.0), (20.0, 0.0), (worst, 99.0)]
    )
    gaps_df = fairness.compute_error_gaps(
        tier_metrics_df, create_df(spark, schema, [(0.0,), (99.0,)])
    )
    assert (
        gaps_df.filter("mitigation_triggered")
        .select("dimension", "metric", "gap_pp")
        .collect()
        == triggered
    )


def test_histogram_bins_include_lower_edge_only(spark):
    demand_df = create_df(
        spark, "actual_kg double", zip([-0.001, 0.0, 0.499, 0.5, 2.0, 3.0, 4.999, 5.0])
    )
    assert [
        row.row_count for row in accuracy.build_near_zero_histogram(demand_df).collect()
    ] == [2, 1, 0, 0, 1, 0, 2]


def test_top_items_breaks_ties_lexicographically_by_item_code(spark):
    totals = [(f"7{i}", 50.0 - i) for i in range(9)] + [("9", 1.0), ("10", 1.0)]
    top_items_df = volumes.get_top_items(
        create_df(spark, "item_code string, total_demand_kg double", totals)
    )
    assert top_items_df.orderBy("volume_rank").collect()[8:] == [
        (9, "78", 42.0),
        (10, "10", 1.0),
    ]


def test_trend_keeps_last_120_recorded_days_and_joins_forecast_to_latest_only(spark):
    demand_rows = [(item, day(2 * i), 1.0) for item in "ab" for i in range(121)]
    schema = "item_code string, forecast_date date, forecast_kg double, range_lower_kg double, range_upper_kg double"
    forecasts_df = create_df(spark, schema, [("a", day(243), 3.0), ("b", None)])
    trend_df = dashboard.build_recent_trend(
        create_df(
            spark, "item_code string, date date, daily_demand_kg double", demand_rows
        ),
        forecasts_df,
    )
    assert trend_df.selectExpr("count(*)", "min(date)", "max(item_code)").first() == (
        120,
        day(2),
        "a",
    )
    assert trend_df.filter("forecast_kg = 3").select("date", "rows_back").collect() == [
        (day(240), 1)
    ]


def test_request_status_reports_first_validation_error(spark):
    valid_request = {
        "forecast_date": "2023-07-01",
        "category_code": 7,
        **dict.fromkeys(REQUIRED_FEATURE_FIELDS, 0.0),
    }
    invalid_fields = [
        ("demand_lag_7", None),
        ("forecast_date", "soon"),
        ("demand_lag_1", -0.1),
        ("category_code", 8),
    ]
    rows = (
        {**valid_request, **dict(invalid_fields[i:]), "request_id": i} for i in range(5)
    )
    encoding_df = create_df(
        spark, "category_code string, category_index int", [("7", 0)]
    )
    validated_df = validate_requests(
        create_summary_df(spark, rows, get_table_schema("score_requests")), encoding_df
    )
    statuses = [row.status for row in validated_df.orderBy("request_id").collect()]
    assert statuses == [
        "missing_field",
        "bad_date",
        "negative_value",
        "unknown_category",
        "valid",
    ]


def test_scenario_reports_first_validation_error_and_applies_last_override(spark):
    feature_schema = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    items = [("1", None), ("2", day(0), *[0.0] * len(MODEL_FEATURES))]
    baselines_df = create_df(
        spark, f"item_code string, forecast_date date, {feature_schema}", items
    )
    invalid_overrides = [("day_of_week", 7.0), ("lag_7", 1.0)]
    valid_overrides = [("lag_1", 1.0), ("day_of_week", 5.0), ("lag_1", 2.0)]
    rows = [
        (0, 3, invalid_overrides),
        (1, 1, invalid_overrides),
        (2, 2, invalid_overrides),
        (3, 2, invalid_overrides[:1]),
        (4, 2, valid_overrides),
    ]
    actual = (
        build_scenario_features(table(spark, "whatif_scenarios", rows), baselines_df)
        .orderBy("scenario_id")
        .collect()
    )
    accepted = actual[-1]
    assert [row.status for row in actual] == [
        "unknown_item",
        "no_baseline",
        "forbidden_input",
        "bad_value",
        "ok",
    ]
    assert (
        accepted.lag_1,
        accepted.is_weekend,
        accepted.is_replenishment_day,
        accepted.lag_7,
    ) == (2.0, 1, 1, 0.0)


def test_spoilage_rate_applies_to_purchased_rather_than_sold_quantity(spark):
    demand_rows = [
        (day(0), "1", "A", 8.0),
        (day(2), "1", "A", 4.0),
        (day(3), "1", "A", -4.0),
        (day(2), "2", "A", 5.0),
    ]
    schema = "date date, item_code string, category_code string, daily_demand_kg double, avg_selling_price double"
    spoilage_df = procurement.estimate_monthly_spoilage(
        create_df(spark, schema, demand_rows),
        table(spark, "wholesale_prices", [(str(day(1)), 1, 3.0)]),
        table(spark, "loss_rates", [(1, "Kale", "20")]),
    )
    assert spoilage_df.collect() == [("A", day(-2), 17.0, 3.0, 5.0, 3.0)]


def test_backtest_calibrates_prediction_intervals_on_earlier_days_only(spark):
    residuals = [(0, float(residual)) for residual in range(-20, 21)] + [
        (1, 19.0),
        (1, 19.5),
        (30, -19.0),
        (30, -50.0),
    ]
    rows = [
        (day(offset), "low_volume", 100 + residual, 100.0, residual)
        for offset, residual in residuals
    ]
    schema = "date date, volume_tier string, actual_kg double, predicted_kg double, residual_kg double"
    metric_columns = (
        "calibration_rows",
        "test_rows",
        "resid_q_lo",
        "resid_q_hi",
        "coverage_pct",
        "mean_width_kg",
    )
    actual = (
        ranges.backtest_ranges(create_df(spark, schema, rows))
        .select(*metric_columns)
        .first()
    )
    assert tuple(actual) == pytest.approx((41, 4, -19, 19, 50, 38))


def test_profile_writes_all_tables(spark, tmp_path):
    profile(
        sources(
            spark, [make_sale(1), make_sale(1), make_sale(3, None), make_sale(2, -1.0)]
        ),
        str(tmp_path),
    )
    profile_tables = Bundle(Location(spark, str(tmp_path))).read_all()
    assert {name: df.count() for name, df in profile_tables.items()} == {
        "sources": 4,
        "missing_values": 17,
        "flag_frequencies": 2,
        "sign_counts": 1,
        "categories": 2,
        "unlisted_items": 1,
    }
    assert profile_tables["sign_counts"].first() == (4, 0, 0, 1, 0, False)


def test_pre_aggregation_does_not_change_profile_results(spark, awkward_dir, tmp_path):
    raw_sources = Sources.from_tables(spark, awkward_dir)
    profile_tables = profile(raw_sources, str(tmp_path))
    assert (
        profile_tables["sign_counts"].first()
        == check_quantity_signs(
            standardise(select_source_columns(raw_sources.till_records))
        ).first()
    )
    statements = {
        "missing_values": build_statement("missing_value_report"),
        "flag_frequencies": build_statement("transaction_value_counts"),
        "unlisted_items": build_statement("unmatched_item_codes"),
    }
    for name, sql in statements.items():
        assert_same_rows(records(profile_tables[name]), run_sql(sql, awkward_dir))


def test_leakage_check_detects_date_overlap_in_published_split(
    spark, small_dir, monkeypatch
):
    original_publish = Bundle.publish

    def publish_with_overlap(bundle: Bundle, tables: dict, **metadata) -> dict:
        return original_publish(
            bundle,
            tables | {"train": tables["train"].union(tables["holdout"].limit(1))},
            **metadata,
        )

    monkeypatch.setattr(Bundle, "publish", publish_with_overlap)
    assert not collect_by_key(features.leakage_checks(spark, small_dir), "check_name")[
        "no_shared_dates"
    ]["passed"]
