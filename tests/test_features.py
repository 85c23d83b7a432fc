import statistics

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.operators import accuracy, features, forward, splits, volumes
from tests.building import collect_by_key, day, create_df, records

ITEM_DAY_SCHEMA = (
    "date date, item_code string, category_code string, category_name string,"
    " daily_demand_kg double, avg_selling_price double"
)


def history(spark, demands, prices=None, gap=1):
    prices = prices or [2.0] * len(demands)
    rows = [
        (day(i * gap), "1", "940", "Gourds", float(kg), prices[i])
        for i, kg in enumerate(demands)
    ]
    return create_df(spark, ITEM_DAY_SCHEMA, rows)


def get_usable_days(item_days_df):
    return features.select_usable_days(features.with_history_features(item_days_df))


def compute_volumes(spark, demands: dict[str, list[float]]):
    rows = [
        (day(i), item, "940", "Gourds", float(kg))
        for item in demands
        for i, kg in enumerate(demands[item])
    ]
    train_df = create_df(spark, ITEM_DAY_SCHEMA, rows)
    return train_df, volumes.aggregate_item_volumes(train_df)


def test_history_features_require_minimum_row_count_regardless_of_date_gaps(spark):
    rows = records(
        features.with_history_features(history(spark, range(16), gap=3)).orderBy("date")
    )
    feature_names = (*features.DEMAND_FEATURES, *features.PRICE_FEATURES)
    assert [sum(row[name] is None for row in rows) for name in feature_names] == [
        1,
        7,
        14,
        3,
        5,
        3,
        5,
        1,
        3,
        8,
    ]
    expected = [14, 8, 1, 11, 7.5, statistics.stdev(range(8, 15)), 7, 2, 2, 0]
    assert [rows[15][name] for name in feature_names] == pytest.approx(expected)


def test_features_do_not_leak_same_day_or_future_values(spark):
    def collect_features(kg: float, price: float) -> list:
        item_days_df = history(spark, [*range(20), kg, 1], [2.0] * 20 + [price, 2.0])
        return (
            get_usable_days(item_days_df)
            .orderBy("date")
            .select(*features.NUMERIC_FEATURES)
            .collect()
        )

    baseline = collect_features(5, 2.0)
    perturbed = collect_features(500, 9.0)
    assert baseline[:-1] == perturbed[:-1] and baseline[-1] != perturbed[-1]


def test_price_change_is_null_when_base_price_is_zero(spark):
    last_row = (
        features.with_history_features(history(spark, range(9), [0.0] + [2.0] * 8))
        .orderBy(F.desc("date"))
        .first()
    )
    assert last_row.price_change_pct_7 is None


def test_category_encoding_sorts_numerically_with_unknown_last(spark):
    items_df = create_df(
        spark,
        "item_code string, category_code string",
        [("1", "3100"), ("2", "UNKNOWN"), ("3", "940")],
    )
    assert features.build_category_encoding(items_df).collect() == [
        ("940", 0, 1),
        ("3100", 1, 1),
        ("UNKNOWN", 2, 1),
    ]


def test_forward_features_match_training_features_for_next_row(spark):
    demands = [kg * kg % 11 for kg in range(21)]
    prices = [2.0 + i % 3 for i in range(21)]
    train_row = (
        get_usable_days(history(spark, demands, prices)).orderBy(F.desc("date")).first()
    )
    forward_row = forward.with_next_delivery_features(
        forward.build_item_histories(history(spark, demands[:-1], prices))
    ).first()
    shared_features = [
        name
        for name in (*features.DEMAND_FEATURES, *features.PRICE_FEATURES)
        if name != "roll_std_7"
    ]
    assert [forward_row[name] for name in shared_features] == pytest.approx(
        [train_row[name] for name in shared_features]
    )
    assert forward_row.roll_std_7 == pytest.approx(statistics.pstdev(demands[-8:-1]))
    assert (forward_row.last_known_date.weekday(), forward_row.forecast_date) == (
        5,
        day(21),
    )


@pytest.mark.parametrize(("count", "tiers"), [(5, "llmhh"), (4, "llmh"), (2, "lh")])
def test_tiers_use_quantile_boundaries_not_equal_sized_buckets(spark, count, tiers):
    _, volumes_df = compute_volumes(
        spark, {str(mean): [mean] for mean in range(1, count + 1)}
    )
    assert (
        "".join(
            row.volume_tier[0]
            for row in volumes.assign_volume_tiers(volumes_df)
            .orderBy("item_code")
            .collect()
        )
        == tiers
    )


def test_equal_means_share_tier_despite_floating_point_error(spark):
    _, volumes_df = compute_volumes(
        spark, {"a": [0.01], "b": [0.15], "c": [0.1, 0.2], "d": [1], "e": [2]}
    )
    tiers = collect_by_key(volumes.assign_volume_tiers(volumes_df), "item_code")
    assert tiers["b"]["volume_tier"] == tiers["c"]["volume_tier"] == "low_volume"


def test_tiers_require_distinct_boundaries(spark):
    with pytest.raises(InsufficientDataError):
        volumes.assign_volume_tiers(
            compute_volumes(spark, {"a": [1], "b": [1], "c": [1], "d": [2]})[1]
        )


def test_weights_are_normalized_and_capped_and_exclude_negative_volume_items(spark):
    train_df, volumes_df = compute_volumes(
        spark, {"tiny": [0], "large": [9] * 199, "returned": [-1, -1]}
    )
    weights = collect_by_key(
        volumes.with_inverse_volume_weight(train_df, volumes_df), "item_code"
    )
    assert weights.keys() == {"tiny", "large"}
    assert weights["tiny"]["uncapped_weight"] + 199 * weights["large"][
        "uncapped_weight"
    ] == pytest.approx(200)
    assert (
        weights["tiny"]["weight"]
        == weights["large"]["weight"]
        == weights["large"]["uncapped_weight"]
    )


def test_folds_round_start_dates_up_and_skip_empty_windows(spark):
    train_df = history(spark, range(302))
    assert [fold.val_start for fold in splits.build_rolling_origin_folds(train_df)] == [
        day(180),
        day(226),
        day(271),
    ]
    with_gap_df = train_df.filter(~F.col("date").between(day(226), day(255)))
    assert [fold.fold for fold in splits.build_rolling_origin_folds(with_gap_df)] == [
        1,
        3,
    ]


def test_folds_require_210_day_span(spark):
    assert len(splits.build_rolling_origin_folds(history(spark, range(211)))) == 3
    with pytest.raises(InsufficientDataError):
        splits.build_rolling_origin_folds(history(spark, range(210)))


def test_leakage_checks_detect_injected_leakage(spark):
    train_df, holdout_df, cutoff_date = splits.split_by_time(
        get_usable_days(history(spark, range(60))), holdout_days=10
    )
    assert (cutoff_date, holdout_df.count()) == (day(49), 10)

    def get_failed_checks(*args) -> set[str]:
        return {
            row.check_name
            for row in splits.check_leakage(*args).filter("NOT passed").collect()
        }

    assert get_failed_checks(train_df, holdout_df) == set()
    assert get_failed_checks(
        train_df, holdout_df.withColumn("lag_7", F.col("daily_demand_kg"))
    ) == {"lag_7_matches", "all_lags_match"}
    assert get_failed_checks(train_df.union(holdout_df), holdout_df) >= {
        "train_before_holdout",
        "no_shared_dates",
    }
    assert get_failed_checks(train_df, holdout_df, ["daily_demand_kg"]) == {
        "target_not_an_input",
        "required_inputs_present",
    }


def test_metrics_skip_zero_denominators_and_are_null_when_undefined(spark):
    rows = [
        ("mixed", 0.0, 1.0),
        ("mixed", 2.0, 1.0),
        ("mixed", 4.0, 5.0),
        ("zeros", 0.0, 0.0),
    ]
    predictions_df = create_df(
        spark, "name string, actual_kg double, predicted_kg double", rows
    )
    metrics = collect_by_key(
        accuracy.compute_metrics(predictions_df, accuracy.ERROR_METRICS, ["name"]),
        "name",
    )
    smape = (200 + 200 / 3 + 200 / 9) / 3
    assert list(metrics["mixed"].values())[1:] == pytest.approx(
        [1, 1, 1 / 3, 1 - 3 / 8, 37.5, 37.5, 50, smape]
    )
    assert list(metrics["zeros"].values())[1:] == [
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    ]
