"""Read the raw sources and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import SourceError
from shelfcast.sources.csv_files import UNKNOWN_SOURCE, Delivery
from shelfcast.sources.schemas import (
    CSV_LAYOUTS,
    SOURCE_TO_TABLE,
    TABLES,
    get_table_schema,
)
from shelfcast.storage.location import Location


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`, which may be one file or a folder of files."""
    return conform_to_schema(
        spark.read.parquet(_locate_table(spark, folder, table).path), table
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types. Missing columns raise `SourceError`; extra columns are kept."""
    expected_types = TABLES[table]
    actual_types = dict(df.dtypes)
    missing = [name for name in expected_types if name not in actual_types]
    if missing:
        raise SourceError(f"{table} lacks the required columns {missing}")
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<folder>/<table>.parquet` as a streaming file source."""
    reader = spark.readStream.schema(get_table_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source accepts a single file only if the path is a glob.
    return reader.parquet(f"{folder}/{{{_locate_table(spark, folder, table).name}}}")


class Sources(NamedTuple):
    """The four raw sources of a refresh."""

    till_records: DataFrame
    item_master: DataFrame
    wholesale_prices: DataFrame
    loss_rates: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(*(read_table(spark, folder, table) for table in cls._fields))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, patterns: Mapping[str, str] | None = None
    ) -> Sources:
        """Read a folder of CSV files. Dates and loss rates remain strings, matching the table schemas.

        A refresh requires complete data, so a file that matches no source, lacks required columns or contains
        unparseable numbers raises `SourceError`.
        """
        delivery = Delivery.from_folder(spark, folder, patterns)
        invalid_file = (
            delivery.structure()
            .filter(f"missing_columns != '' OR status = '{UNKNOWN_SOURCE}'")
            .first()
        )
        if invalid_file and invalid_file.status == UNKNOWN_SOURCE:
            raise SourceError(
                f"{invalid_file.file_name} belongs to none of the sources {list(CSV_LAYOUTS)}"
            )
        if invalid_file:
            raise SourceError(
                f"{invalid_file.file_name} lacks the required columns {invalid_file.missing_columns}"
            )
        table_dfs = {}
        for source, table in SOURCE_TO_TABLE.items():
            string_columns = [
                column.name
                for column in CSV_LAYOUTS[source]
                if TABLES[table][column.name] == "string"
            ]
            result = delivery.load(source, string_columns)
            unreadable_file = result.unreadable_files.first()
            if unreadable_file:
                raise SourceError(
                    f"{unreadable_file.file_name} has an unreadable value in {unreadable_file.detail}"
                )
            table_dfs[table] = result.records.drop("file_id", "record_no")
        return cls(**table_dfs)


def _locate_table(spark: SparkSession, folder: str, table: str) -> Location:
    location = Location(spark, folder) / f"{table}.parquet"
    if not location.exists():
        raise SourceError(f"{location.path} does not exist")
    return location
