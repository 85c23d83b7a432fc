"""Clean till records: deduplicate, standardise types, and join item details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import count_rows
from shelfcast.functions.parsing import (
    finite_or_null,
    lower_case,
    parse_day,
    strip_whitespace,
)
from shelfcast.sources.schemas import TRANSACTION_COLUMNS
from shelfcast.storage.scratch import broadcast_if_small, estimate_num_partitions

UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_NAME = "Unknown"
# In a hash table, a till record takes over fifteen times its size in Parquet.
STORED_BYTES_PER_PART = 2 * 2**20
# Spark's default bypass-merge shuffle threshold. With more partitions, each task buffers and sorts all its input,
# so partitions grow to their maximum size before the partition count increases further.
MAX_STREAMED_PARTITIONS = 200
MAX_STORED_BYTES_PER_PART = 32 * 2**20

# SQL predicates on standardised transactions.
NEGATIVE_SALE = "sale_or_return = 'sale' AND quantity_kg < 0"
NON_NEGATIVE_RETURN = "sale_or_return = 'return' AND quantity_kg >= 0"
WRONG_SIGN = f"({NEGATIVE_SALE}) OR ({NON_NEGATIVE_RETURN})"
UNMATCHED = f"category_code = '{UNKNOWN_CODE}'"


def select_source_columns(till_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the seven transaction key columns and `extra_cols`, nulling NaN or infinite quantities and prices."""
    numeric_cols = {
        name: finite_or_null(F.col(name)) for name in ("quantity_kg", "unit_price")
    }
    return till_records.select(*TRANSACTION_COLUMNS, *extra_cols).withColumns(
        numeric_cols
    )


def repartition_for_dedup(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition large `select_source_columns` output for grouping by transaction.

    The shuffle key is the whole row, which avoids skew by item or day. Nearly all rows are distinct, so aggregating
    a large table's input partitions directly would spill; the rows are split into small partitions first.
    Range partitioning by day and item lets each task aggregate its item-days before the next shuffle.
    """
    if not should_partition_by_day(df):
        return df
    return df.repartitionByRange(
        _parts(df),
        *dict.fromkeys(("sale_date", "item_code", *by, *TRANSACTION_COLUMNS)),
    )


def should_partition_by_day(df: DataFrame) -> bool:
    """Return whether the input is large enough for `repartition_for_dedup` to range-partition it by day."""
    return _parts(df) > df.sparkSession.sparkContext.defaultParallelism


def deduplicate_transactions(
    till_records: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicate transactions. Rows are compared before standardisation, so spelling variants are kept.

    Rows that differ in the `by` columns, such as a store, are never treated as duplicates.
    """
    return repartition_for_dedup(
        select_source_columns(till_records, *by), by
    ).distinct()


def standardise(transactions: DataFrame) -> DataFrame:
    """Replace `sale_date` with a parsed `date`, cast `item_code` to string, and trim and lowercase `sale_or_return`."""
    transaction_type = F.col("sale_or_return")
    normalised = lower_case(strip_whitespace(transaction_type))
    return transactions.withColumns(
        {
            "sale_date": parse_day(F.col("sale_date")),
            "item_code": F.col("item_code").cast("string"),
            "sale_or_return": F.when(
                transaction_type.isin("sale", "return"), transaction_type
            ).otherwise(normalised),
        }
    ).withColumnRenamed("sale_date", "date")


def attach_item_details(df: DataFrame, item_master: DataFrame) -> DataFrame:
    """Left join `item_name`, `category_code` and `category_name` onto a DataFrame with a string `item_code`.

    Rows whose item is null, unmatched or has no category are kept and assigned the unknown category.
    """
    lookup_df = item_master.selectExpr(
        "CAST(item_code AS string) AS item_code",
        "item_name",
        "CAST(category_code AS string) AS category_code",
        "category_name",
    )
    is_unmatched = F.col("category_code").isNull()
    return df.join(broadcast_if_small(lookup_df), "item_code", "left").select(
        *df.columns,
        F.coalesce("item_name", F.when(is_unmatched, UNKNOWN_NAME)).alias("item_name"),
        F.coalesce("category_code", F.lit(UNKNOWN_CODE)).alias("category_code"),
        F.when(is_unmatched, UNKNOWN_NAME)
        .otherwise(F.col("category_name"))
        .alias("category_name"),
    )


def clean_transactions(till_records: DataFrame, item_master: DataFrame) -> DataFrame:
    """Deduplicate and standardise transactions, then join item details. Rows with nulls or wrong signs are kept."""
    return attach_item_details(
        standardise(deduplicate_transactions(till_records)), item_master
    )


def check_quantity_signs(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary of whether standardised sales are non-negative and returns are negative.

    Net demand relies on this sign convention.
    """
    conditions = {
        "sale_rows": "sale_or_return = 'sale'",
        "return_rows": "sale_or_return = 'return'",
        "other_rows": "(sale_or_return IN ('sale', 'return')) IS NOT TRUE",
        "sale_rows_negative": NEGATIVE_SALE,
        "return_rows_not_negative": NON_NEGATIVE_RETURN,
    }
    counts_df = transactions.agg(
        *(
            count_rows(transactions, F.expr(sql)).alias(name)
            for name, sql in conditions.items()
        )
    )
    return counts_df.selectExpr(
        "*", "sale_rows_negative + return_rows_not_negative = 0 AS consistent"
    )


def _parts(df: DataFrame) -> int:
    capped_partitions = min(
        estimate_num_partitions(df, STORED_BYTES_PER_PART), MAX_STREAMED_PARTITIONS
    )
    return max(
        capped_partitions, estimate_num_partitions(df, MAX_STORED_BYTES_PER_PART)
    )
