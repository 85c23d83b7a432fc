"""Validate delivered CSV files and parse them into typed records, quarantining invalid files individually."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import SourceError
from shelfcast.functions.csv_text import first_line, split_fields, split_lines
from shelfcast.functions.parsing import parse_code, parse_day, parse_number
from shelfcast.operators.ordering import number_rows_by_block
from shelfcast.sources.schemas import CSV_LAYOUTS, SOURCES_WITH_PADDED_HEADERS
from shelfcast.sources.text_files import TextFiles
from shelfcast.storage.location import Location
from shelfcast.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_summary,
)

FILE_COLUMNS = ("file_id", "source_name", "file_name")
UNREADABLE = "unreadable_value"
UNKNOWN_SOURCE = "unknown_source"
CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_PARSERS = {"day": parse_day, "code": parse_code, "number": parse_number}


class LoadResult(NamedTuple):
    """The typed records from a source's valid files, and the files that contain an unparseable value."""

    records: DataFrame
    unreadable_files: DataFrame


@dataclass(frozen=True)
class Delivery:
    """A set of CSV files, split into fields.

    `files` has `FILE_COLUMNS`, `header` and `record_count`. `records_of(source)` returns the records from the source's
    files that have all required columns: `FILE_COLUMNS`, `record_no`, `fields`, and the required columns' `positions`.
    """

    files: DataFrame
    records_of: Callable[[str], DataFrame]

    @classmethod
    def from_drops(cls, drops_df: DataFrame) -> Delivery:
        """Build a delivery from a table with one row per file and its contents in `csv_text`. Needs no shuffle."""
        text = F.col("csv_text")

        # Rebuild on every call: sources load in parallel, and threads must not share Spark's lambda variables.
        def with_header() -> DataFrame:
            return drops_df.withColumn("header", split_fields(first_line(text)))

        def get_records(source: str) -> DataFrame:
            exploded = F.posexplode(F.transform(split_lines(text), split_fields)).alias(
                "record_no", "fields"
            )
            lines_df = _with_column_positions(with_header(), source).select(
                *FILE_COLUMNS, "positions", exploded
            )
            return lines_df.filter("record_no > 0").withColumn(
                "record_no", F.col("record_no").cast("bigint")
            )

        record_count = F.greatest(F.array_size(split_lines(text)) - 1, F.lit(0)).cast(
            "bigint"
        )
        return cls(
            with_header().select(
                *FILE_COLUMNS, "header", record_count.alias("record_count")
            ),
            get_records,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, patterns: Mapping[str, str] | None = None
    ) -> Delivery:
        """Read the `*.csv` files (case-insensitive) under a folder. Files may be compressed and of any size.

        Each file is assigned to the source whose pattern matches its name, falling back to its parent folder's name.
        `patterns` maps sources to regular expressions; the default is a case-insensitive search for the source name.
        """
        if not Location(spark, folder).exists():
            raise SourceError(f"{folder} does not exist")
        text_files = TextFiles.below(spark, folder, CSV_GLOB)
        lines_df = (
            text_files.lines()
            .filter("line != ''")
            .select(
                F.xxhash64("path").alias("file_id"),
                "block_start",
                split_fields(F.col("line")).alias("fields"),
            )
        )
        lines_df = number_rows_by_block(
            lines_df, ["block_start"], "line_no", by=["file_id"]
        )
        lines_df = lines_df.select(
            "file_id", (F.col("line_no") - 1).alias("record_no"), "fields"
        )
        paths_df = text_files.paths().select(
            F.xxhash64("path").alias("file_id"),
            _infer_source(F.col("path"), patterns or {}).alias("source_name"),
            F.col("path").alias("file_name"),
        )
        headers_df = lines_df.filter("record_no = 0").select(
            "file_id", F.col("fields").alias("header")
        )
        counts_df = lines_df.groupBy("file_id").agg(
            F.max("record_no").alias("record_count")
        )
        files_df = paths_df.join(headers_df, "file_id", "left").join(
            counts_df, "file_id", "left"
        )
        files_df = materialize(files_df.fillna(0, "record_count"))

        def get_records(source: str) -> DataFrame:
            positions_df = _with_column_positions(files_df, source).select(
                *FILE_COLUMNS, "positions"
            )
            return lines_df.filter("record_no > 0").join(
                broadcast_if_small(positions_df), "file_id"
            )

        return cls(files_df, get_records)

    def structure(self) -> DataFrame:
        """Check that each file has its source's required columns and at least one record. Returns one row per file."""
        empty = F.array().cast("array<string>")
        missing = F.array_except(
            F.coalesce(_required_headers(), empty), F.coalesce(_header_names(), empty)
        )
        status = (
            F.when(~F.col("source_name").isin(*CSV_LAYOUTS), UNKNOWN_SOURCE)
            .when(F.col("header").isNull(), "no_header")
            .when(F.col("missing_columns") != "", "missing_columns")
            .when(F.col("record_count") == 0, "no_records")
            .otherwise("ok")
        )
        checked_df = self.files.withColumn(
            "missing_columns", F.array_join(missing, "|")
        )
        return checked_df.select(
            *FILE_COLUMNS, status.alias("status"), "missing_columns", "record_count"
        )

    def load(self, source: str, string_columns: Collection[str] = ()) -> LoadResult:
        """Load a source's structurally valid files by header name. Any unparseable value quarantines the whole file.

        Empty and missing fields become null. Columns in `string_columns` are left unparsed. The parsed result is
        materialized, so each record is parsed only once.
        """
        layout = CSV_LAYOUTS[source]
        raw_df = self.records_of(source).selectExpr(
            *FILE_COLUMNS,
            "record_no",
            *(
                f"nullif(get(fields, positions[{i}] - 1), '') AS {column.name}"
                for i, column in enumerate(layout)
            ),
        )
        parsed_cols, error_flags = {}, []
        for column in layout:
            if column.kind != "text" and column.name not in string_columns:
                trimmed = F.trim(column.name)
                parsed_cols[column.name] = _PARSERS[column.kind](trimmed)
                error_flags.append((trimmed != "") & parsed_cols[column.name].isNull())

        parsed_df = materialize(
            raw_df.withColumn("faulty", reduce(operator.or_, error_flags)).withColumns(
                parsed_cols
            )
        )
        first_error = F.concat(F.lit("record "), F.min("record_no")).alias("detail")
        invalid_files_df = materialize_summary(
            parsed_df.filter("faulty").groupBy(*FILE_COLUMNS).agg(first_error)
        )
        valid_df = parsed_df.join(
            broadcast_if_small(invalid_files_df.select("file_id")),
            "file_id",
            "left_anti",
        )
        return LoadResult(
            valid_df.drop("source_name", "file_name", "faulty"), invalid_files_df
        )

    def held_back(self, load_results: Iterable[LoadResult]) -> DataFrame:
        """List the quarantined files, which produced no records, each with a `reason` and a `detail`."""
        quarantined_df = (
            self.structure()
            .filter("status != 'ok'")
            .selectExpr(*FILE_COLUMNS, "status AS reason", "missing_columns AS detail")
        )
        for result in load_results:
            quarantined_df = quarantined_df.unionByName(
                result.unreadable_files.withColumn("reason", F.lit(UNREADABLE))
            )
        return quarantined_df


def _required_headers() -> Column:
    return F.coalesce(
        *(
            F.when(
                F.col("source_name") == source,
                F.lit([column.header for column in layout]),
            )
            for source, layout in CSV_LAYOUTS.items()
        )
    )


def _header_names() -> Column:
    is_padded = F.col("source_name").isin(*SOURCES_WITH_PADDED_HEADERS)
    return F.when(
        is_padded, F.transform("header", lambda name: F.trim(name))
    ).otherwise(F.col("header"))


def _with_column_positions(files_df: DataFrame, source: str) -> DataFrame:
    """Keep a source's files that have all required columns, adding each column's first header position (1-based)."""
    headers = _header_names()
    positions = F.array(
        *(
            F.array_position(headers, column.header).cast("int")
            for column in CSV_LAYOUTS[source]
        )
    )
    source_files_df = files_df.filter(F.col("source_name") == source).withColumn(
        "positions", positions
    )
    return source_files_df.filter(
        F.size(F.array_except(_required_headers(), headers)) == 0
    )


def _infer_source(path: Column, patterns: Mapping[str, str]) -> Column:
    matches = (
        F.when(
            F.substring_index(path, "/", -depth).rlike(
                patterns.get(source, f"(?i){source}")
            ),
            source,
        )
        for depth in (1, 2)
        for source in CSV_LAYOUTS
    )
    return F.coalesce(*matches, F.lit("unknown"))
