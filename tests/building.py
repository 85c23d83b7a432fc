"""Helpers for building small synthetic test tables."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import TABLES, get_table_schema
from shelfcast.sources.tables import Sources
from shelfcast.storage.scratch import create_summary_df

ARRIVAL_TIME = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)
MONDAY = datetime.date(2022, 1, 3)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLES["whatif_scenarios"]["overrides"]: pa.list_(
        pa.struct({"feature": pa.string(), "new_value": pa.float64()})
    ),
}


def day(offset: int) -> datetime.date:
    return MONDAY + datetime.timedelta(offset)


def make_sale(
    item=1,
    kg=1.0,
    date="2022-01-03",
    time="09:00:00.000",
    price=4.0,
    kind="sale",
    arrival=ARRIVAL_TIME,
) -> tuple:
    return date, time, item, kg, price, kind, "No", arrival


def create_df(spark, schema: str, rows) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_summary_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def table(spark, table_name: str, rows) -> DataFrame:
    return create_df(spark, get_table_schema(table_name), rows)


def item_master(spark) -> DataFrame:
    return table(
        spark,
        "item_master",
        [(1, "Kale", 3100, "Leaves"), (2, "Marrow", 940, "Gourds")],
    )


def sources(spark, sales) -> Sources:
    return Sources(
        table(spark, "till_records", sales),
        item_master(spark),
        table(spark, "wholesale_prices", [("2022-01-03", 1, 2.0)]),
        table(spark, "loss_rates", [(1, "Kale", "5")]),
    )


def write_table(path: Path, table_name: str, rows) -> None:
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in records(df)
    }
