import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SourceError
from shelfcast.functions.parsing import parse_day
from shelfcast.operators import cleaning, demand
from shelfcast.sources.tables import conform_to_schema, read_table, stream_table
from tests.building import (
    ARRIVAL_TIME,
    day,
    create_df,
    item_master,
    records,
    make_sale,
    table,
)


def clean_sales(spark, sales) -> list[dict]:
    return records(
        cleaning.clean_transactions(
            table(spark, "till_records", sales), item_master(spark)
        )
    )


def item_days(spark, sales) -> list[dict]:
    return records(
        demand.item_day_demand(table(spark, "till_records", sales), item_master(spark))
    )


def test_deduplicates_resent_records_but_keeps_spelling_variants(spark):
    late_arrival = ARRIVAL_TIME + datetime.timedelta(90)
    rows = clean_sales(
        spark,
        [
            make_sale(),
            make_sale(),
            make_sale(arrival=late_arrival),
            make_sale(kind="\tSale\N{NO-BREAK SPACE}"),
        ],
    )
    assert [row["sale_or_return"] for row in rows] == ["sale", "sale"]


def test_nan_and_infinity_are_deduplicated_as_null(spark):
    rows = clean_sales(
        spark,
        [make_sale(kg=None), make_sale(kg=float("nan")), make_sale(kg=float("-inf"))],
    )
    assert [row["quantity_kg"] for row in rows] == [None]


def test_unmatched_transactions_default_to_unknown_category(spark):
    master_df = table(
        spark, "item_master", [(1, None, 940, None), (2, "Morel", None, "Fungi")]
    )
    sales_df = table(
        spark,
        "till_records",
        [make_sale(1), make_sale(2), make_sale(3), make_sale(None)],
    )
    result_df = cleaning.clean_transactions(sales_df, master_df).select(
        *master_df.columns
    )
    assert set(result_df.collect()) == {
        ("1", None, "940", None),
        ("2", "Morel", "UNKNOWN", "Unknown"),
        ("3", "Unknown", "UNKNOWN", "Unknown"),
        (None, "Unknown", "UNKNOWN", "Unknown"),
    }


def test_parse_day_accepts_only_valid_strict_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2023-1-01",
        " 2023-01-01",
        "2023-01-01\n",
        "2023-01",
        "0000-01-01",
        "",
        None,
    ]
    parsed_df = create_df(spark, "text string", zip(date_strings)).select(
        parse_day(F.col("text"))
    )
    assert [parsed for (parsed,) in parsed_df.collect()] == [
        datetime.date(2024, 2, 29)
    ] + [None] * 8


@pytest.mark.parametrize(
    ("kg", "kind", "consistent"),
    [
        (-2.0, "return", True),
        (None, "return", True),
        (-1.0, "swap", True),
        (0.0, " RETURN", False),
        (-1.0, "sale", False),
    ],
)
def test_checks_quantity_sign_against_transaction_type(spark, kg, kind, consistent):
    sales_df = table(
        spark, "till_records", [make_sale(kg=10.0), make_sale(kg=kg, kind=kind)]
    )
    assert (
        cleaning.check_quantity_signs(cleaning.standardise(sales_df)).first().consistent
        is consistent
    )


def test_returns_are_netted_and_mean_price_is_unweighted(spark):
    sales = [
        make_sale(kg=20.0, price=2.0),
        make_sale(kg=-2.0, price=4.0, kind="return"),
        make_sale(kg=None, price=9.0),
    ]
    (row,) = item_days(spark, sales)
    assert (
        row["daily_demand_kg"],
        row["avg_selling_price"],
        row["transaction_count"],
    ) == (18.0, 5.0, 2)


def test_offsetting_quantities_sum_to_exactly_zero(spark):
    (row,) = item_days(
        spark,
        [
            make_sale(kg=0.3),
            make_sale(kg=-0.1, kind="return"),
            make_sale(kg=-0.2, kind="return"),
        ],
    )
    assert (str(row["daily_demand_kg"]), row["negative_net_demand_flag"]) == (
        "0.0",
        False,
    )


def test_negative_net_demand_is_flagged_and_kept(spark):
    (row,) = item_days(spark, [make_sale(kg=-5.0, kind="return")])
    assert (row["daily_demand_kg"], row["negative_net_demand_flag"]) == (-5.0, True)


def test_aggregates_by_item_and_date_and_drops_null_keys(spark):
    sales = [
        make_sale(1),
        make_sale(1, 2.0),
        make_sale(2),
        make_sale(1, None, "2022-01-04"),
        make_sale(None),
        make_sale(date="soon"),
    ]
    actual = {
        (row["date"], row["item_code"], row["daily_demand_kg"])
        for row in item_days(spark, sales)
    }
    assert actual == {(day(0), "1", 3.0), (day(0), "2", 1.0), (day(1), "1", 0.0)}


def test_cycles_run_from_one_delivery_day_to_the_next(spark):
    rows = [(day(offset), "1", offset + 1.0) for offset in range(7)]
    week_df = create_df(
        spark, "date date, item_code string, daily_demand_kg double", rows
    )
    cycles_df = demand.aggregate_cycle_demand(week_df).select(
        "cycle_start", "cycle_days", "demand_kg"
    )
    assert set(cycles_df.collect()) == {
        (day(0), 2, 3.0),
        (day(2), 3, 12.0),
        (day(5), 2, 13.0),
    }


def test_source_error_names_missing_column_or_table(spark, tmp_path):
    with pytest.raises(SourceError, match="category_name"):
        conform_to_schema(item_master(spark).drop("category_name"), "item_master")
    for reader in (read_table, stream_table):
        with pytest.raises(SourceError, match="item_master.parquet"):
            reader(spark, str(tmp_path), "item_master")


def test_conform_to_schema_casts_types_and_keeps_extra_columns(spark):
    schema = "item_code string, item_name string, loss_rate_pct double, note string"
    source_df = create_df(spark, schema, [("7", "a", 1.5, "b")])
    assert conform_to_schema(source_df, "loss_rates").collect() == [
        (7, "a", "1.5", "b")
    ]
