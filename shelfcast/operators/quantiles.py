"""Exact quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. Here each pass only builds a
histogram: the first finds the bucket containing a target rank, and later passes subdivide that bucket until one
value remains. Two passes handle tens of millions of rows per group, and each additional pass multiplies
that by `SUBCELLS`. Inputs known to be small are counted by distinct value in a single pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.parsing import finite_or_null
from shelfcast.storage.scratch import (
    broadcast_if_small,
    estimate_input_bytes,
    materialize_summary,
)

BUCKETS_PER_LOG_UNIT = 256
SUBCELLS = 65_536
SINGLE_PASS_BYTES = 2**20


def bucketise(value: Column) -> Column:
    """Return an order-preserving, log-scale bucket ID. Buckets are 0.4% wide, so 364,000 cover all doubles."""
    return (F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT).cast("int")


def exact_quantiles(
    df: DataFrame,
    value: Column,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    frequency: Column | None = None,
) -> DataFrame:
    """Compute each group's count `n` of finite values and one linearly interpolated quantile per entry of `levels`.

    `frequency` is the number of times each row is counted. Group keys must not be null, and groups with no
    finite values are omitted.
    """
    values = (
        df.select(
            *by,
            finite_or_null(value.cast("double")).alias("value"),
            (F.lit(1) if frequency is None else frequency).alias("frequency"),
        )
        .filter("value IS NOT NULL")
        .withColumn("cell", bucketise(F.col("value")))
    )
    key = [*by, "level", "side"]
    bucket_cols = (
        ("cell", "value")
        if estimate_input_bytes(df) <= SINGLE_PASS_BYTES
        else ("cell",)
    )
    targets = _filter_target_buckets(
        _with_target_ranks(_build_histogram(values, *by, *bucket_cols), levels, by), key
    )
    while not (unresolved := targets.filter("low < high")).isEmpty():
        candidates = values.join(broadcast_if_small(unresolved), [*by, "cell"]).filter(
            "value BETWEEN low AND high"
        )
        sub_bucket = F.expr(
            f"if(size <= {SUBCELLS}, value, floor((value - low) / (high - low) * {SUBCELLS}))"
        )
        refined = _build_histogram(
            candidates, *key, "n", "cell", "rank", sub_bucket.alias("subcell")
        )
        targets = _filter_target_buckets(
            _with_running_counts(refined, key), key
        ).unionByName(targets.filter("low = high"))

    quantiles = (_interpolate(level).alias(name) for name, level in levels.items())
    return targets.groupBy(*by).agg(F.max("n").alias("n"), *quantiles)


def approx_quantiles(
    df: DataFrame,
    value: Column,
    levels: Mapping[str, float],
    by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass. Each rank is off by at most `rank_error` times `n`."""
    value = finite_or_null(value.cast("double"))
    estimates = F.percentile_approx(value, list(levels.values()), round(1 / rank_error))
    aggregated = df.groupBy(*by).agg(
        F.count(value).alias("n"), estimates.alias("estimates")
    )
    return aggregated.select(
        *by, "n", *(F.get("estimates", i).alias(name) for i, name in enumerate(levels))
    )


def _build_histogram(values: DataFrame, *group_cols: Column | str) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        F.sum("frequency").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _with_running_counts(buckets: DataFrame, key: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("low")
    running_count, total = (
        F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    return buckets.withColumns(
        {"rows_before": running_count - F.col("size"), "total": total}
    )


def _with_target_ranks(
    buckets: DataFrame, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Replicate the buckets for the two zero-based ranks that bracket each quantile."""
    per_level = buckets.withColumn(
        "level", F.explode(F.lit(sorted({float(level) for level in levels.values()})))
    )
    position = "level * (total - 1)"
    ranks_sql = f"stack(2, 'below', floor({position}), 'above', ceil({position})) AS (side, rank)"
    return _with_running_counts(per_level, [*by, "level"]).selectExpr(
        "*", "total AS n", ranks_sql
    )


def _filter_target_buckets(buckets: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the bucket containing each target rank. A rank at either end of its bucket resolves immediately."""
    matched = buckets.withColumn("rank", F.expr("rank - rows_before")).filter(
        "rank >= 0 AND rank < size"
    )
    bounds = (
        "if(rank = size - 1, high, low) AS low",
        "if(rank = 0, low, high) AS high",
    )
    return materialize_summary(
        matched.selectExpr(*key, "n", "cell", "rank", "size", *bounds)
    )


def _interpolate(level: float) -> Column:
    lower, upper = (
        f"max(if(level = {level}D AND side = '{side}', low, NULL))"
        for side in ("below", "above")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({level}D * (max(n) - 1) % 1)")
