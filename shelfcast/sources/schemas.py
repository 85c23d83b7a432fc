"""Declared schemas of the source tables, and the layouts of delivered CSV files."""

from typing import Literal, NamedTuple

TRANSACTION_COLUMNS = {
    "sale_date": "string",
    "sale_time": "string",
    "item_code": "bigint",
    "quantity_kg": "double",
    "unit_price": "double",
    "sale_or_return": "string",
    "discount_flag": "string",
}

TABLES = {
    "till_records": {**TRANSACTION_COLUMNS, "received_at": "timestamp"},
    "item_master": {
        "item_code": "bigint",
        "item_name": "string",
        "category_code": "bigint",
        "category_name": "string",
    },
    "wholesale_prices": {
        "price_date": "string",
        "item_code": "bigint",
        "wholesale_price": "double",
    },
    "loss_rates": {
        "item_code": "bigint",
        "item_name": "string",
        "loss_rate_pct": "string",
    },
    "loyalty_till_records": {"record_id": "bigint", **TRANSACTION_COLUMNS},
    "csv_drops": {
        "file_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "forecast_date": "string",
        "category_code": "bigint",
        "demand_lag_1": "double",
        "demand_lag_7": "double",
        "demand_lag_14": "double",
        "demand_roll_mean_7": "double",
        "demand_roll_mean_14": "double",
        "demand_roll_std_7": "double",
        "item_historical_avg_demand": "double",
        "price_lag_1": "double",
        "price_roll_mean_7": "double",
        "price_change_pct_7": "double",
    },
    "whatif_scenarios": {
        "scenario_id": "bigint",
        "item_code": "bigint",
        "overrides": "array<struct<feature:string,new_value:double>>",
    },
    "audit_log_lines": {"log_id": "bigint", "line_no": "int", "line_text": "string"},
}
TILL_FEEDS = ("till_records", "loyalty_till_records")


class CsvColumn(NamedTuple):
    """A required CSV header, its target column name, and the type it is parsed as."""

    header: str
    name: str
    kind: Literal["text", "day", "code", "number"]


# Required CSV columns for each source.
CSV_LAYOUTS = {
    "item_master": (
        CsvColumn("Item Code", "item_code", "code"),
        CsvColumn("Item Name", "item_name", "text"),
        CsvColumn("Category Code", "category_code", "code"),
        CsvColumn("Category Name", "category_name", "text"),
    ),
    "transactions": (
        CsvColumn("Date", "sale_date", "day"),
        CsvColumn("Time", "sale_time", "text"),
        CsvColumn("Item Code", "item_code", "code"),
        CsvColumn("Quantity Sold (kilo)", "quantity_kg", "number"),
        CsvColumn("Unit Selling Price (RMB/kg)", "unit_price", "number"),
        CsvColumn("Sale or Return", "sale_or_return", "text"),
        CsvColumn("Discount (Yes/No)", "discount_flag", "text"),
    ),
    "wholesale": (
        CsvColumn("Date", "price_date", "day"),
        CsvColumn("Item Code", "item_code", "code"),
        CsvColumn("Wholesale Price (RMB/kg)", "wholesale_price", "number"),
    ),
    "loss_rate": (
        CsvColumn("Item Code", "item_code", "code"),
        CsvColumn("Item Name", "item_name", "text"),
        CsvColumn("Loss Rate (%)", "loss_rate_pct", "number"),
    ),
}
SOURCES_WITH_PADDED_HEADERS = ("loss_rate",)

SOURCE_TO_TABLE = {
    "item_master": "item_master",
    "transactions": "till_records",
    "wholesale": "wholesale_prices",
    "loss_rate": "loss_rates",
}


def as_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def get_table_schema(table: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return as_ddl(TABLES[table])
