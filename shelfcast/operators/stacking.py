"""Helpers to union DataFrames and explode rows into segments."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column with each DataFrame's key."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def explode_segments(df: DataFrame, output_col: str, *segments: Column) -> DataFrame:
    """Emit each row once per non-null segment expression, so all segments can be processed in a single pass."""
    return df.withColumn(output_col, F.explode(F.array(*segments))).filter(
        F.col(output_col).isNotNull()
    )
