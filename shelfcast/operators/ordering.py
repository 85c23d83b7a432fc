"""Row numbering and top-N selection without moving a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage.scratch import (
    MAX_SUMMARY_ROWS,
    broadcast_if_small,
    materialize,
    materialize_summary,
)

TIE_TOLERANCE = 1e-9


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, numbered from 1 in `output_col`."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_distributed_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a `row_number` for groups of any size, using a range-partitioned sort and per-partition offsets."""
    sorted_df = df.orderBy(*by, *order_by).withColumn("_range", F.spark_partition_id())
    return number_rows_by_block(sorted_df, ["_range"], output_col, by).drop("_range")


def with_rank(
    summary: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number an aggregate's rows from 1, using one window if it is small and `with_distributed_row_number` if not."""
    materialized = materialize_summary(summary)
    if materialized.isLocal():
        return get_top_rows(materialized, order_by, MAX_SUMMARY_ROWS, output_col)
    return with_distributed_row_number(materialized, order_by, output_col).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def number_rows_by_block(
    df: DataFrame, block_cols: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1, preserving their physical order.

    Rows with the same `by` and `block_cols` values must be contiguous within one partition, and `block_cols` must
    define the order of a group's blocks. Rows are numbered in place; only one offset per block is shuffled.
    """
    indexed = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    blocks = indexed.groupBy(*by, *block_cols).agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*by).orderBy(*block_cols)
    ) - F.col("size")
    offsets = materialize_summary(
        blocks.select(
            *by, *block_cols, (rows_before - F.col("first") + 1).alias("_offset")
        )
    )
    return (
        indexed.join(broadcast_if_small(offsets), [*by, *block_cols])
        .withColumn(output_col, F.col("_serial") + F.col("_offset"))
        .drop("_serial", "_offset")
    )


def select_lowest_scoring_item(
    candidates: DataFrame, by: str, score_col: str
) -> DataFrame:
    """Return the lowest-scoring row per group, breaking ties within `TIE_TOLERANCE` by lowest item code."""
    min_scores = materialize_summary(
        candidates.groupBy(by).agg(F.min(score_col).alias("_lowest"))
    )
    tied = candidates.join(broadcast_if_small(min_scores), by).filter(
        F.col(score_col) - F.col("_lowest") <= TIE_TOLERANCE
    )
    selected_row = F.min_by(F.struct(*candidates.columns), "item_code")
    return tied.groupBy(by).agg(selected_row.alias("winner")).select("winner.*")
