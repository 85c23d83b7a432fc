"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest
from shelfcast.plans.accuracy import approx_range_calibration
from shelfcast.plans.features import approx_feature_ranges
from shelfcast.plans.intake import approx_source_cardinalities
from shelfcast.plans.statements import build_statement
from tests.building import collect_by_key, records, table
from tests.comparing import run_sql


def assert_within_rank_error(
    row: dict, values: list[float], quantiles: dict[str, float], rank_error: float
) -> None:
    assert row["n"] == len(values)
    tolerance = rank_error + 2 / len(values)
    for column, quantile in quantiles.items():
        lower, upper = np.quantile(
            values, [max(quantile - tolerance, 0), min(quantile + tolerance, 1)]
        )
        assert lower - 1e-6 <= row[column] <= upper + 1e-6


def test_approx_feature_ranges_are_within_rank_error(spark, medium_dir):
    train_rows = run_sql(build_statement("train_days"), medium_dir)
    estimates = records(approx_feature_ranges(spark, medium_dir))
    assert len(estimates) == 16
    for row in estimates:
        values = [
            item_day[row["feature"]]
            for item_day in train_rows
            if item_day[row["feature"]] is not None
        ]
        assert_within_rank_error(
            row, values, {"p5": 0.05, "p50": 0.5, "p95": 0.95}, 0.005
        )


def test_approx_range_calibration_is_within_rank_error(spark, medium_dir):
    holdout_rows = run_sql(build_statement("baseline_holdout_forecast"), medium_dir)
    estimates = records(approx_range_calibration(spark, medium_dir))
    assert len(estimates) == 3
    for row in estimates:
        residuals = [
            item_day["residual_kg"]
            for item_day in holdout_rows
            if item_day["volume_tier"] == row["volume_tier"]
        ]
        assert_within_rank_error(
            row, residuals, {"resid_q_lo": 0.025, "resid_q_hi": 0.975}, 0.002
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_source_cardinalities_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_by_key(
        approx_source_cardinalities(spark, data_dir), "table_name"
    )
    for table_name, date_col in (
        ("till_records", "sale_date"),
        ("wholesale_prices", "price_date"),
    ):
        rows = run_sql(f"SELECT * FROM {table_name}", data_dir)
        distinct_by_column = {
            "approx_items": {row["item_code"] for row in rows} - {None},
            "approx_item_days": {
                key
                for row in rows
                if None not in (key := (row[date_col], row["item_code"]))
            },
            "approx_distinct_rows": {repr(row | {"received_at": None}) for row in rows},
        }
        assert estimates[table_name]["row_count"] == len(rows)
        for column, distinct_values in distinct_by_column.items():
            assert estimates[table_name][column] == pytest.approx(
                len(distinct_values), rel=0.05, abs=2
            )
