"""Item sales volumes in the training period: volume tiers, top ten items and sample weights."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.numbers import GRAMS_PER_KG, sum_grams
from shelfcast.operators.features import TARGET
from shelfcast.operators.ordering import get_top_rows
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.storage.scratch import broadcast_if_small, materialize

TIERS = ("low_volume", "mid_volume", "high_volume")
TOP_ITEMS = 10
WEIGHT_CAP_QUANTILE = 0.99


def aggregate_item_volumes(train: DataFrame) -> DataFrame:
    """Return the row count, total demand and mean demand per item. Sums are exact, so equal means compare equal."""
    total_grams = sum_grams(F.col(TARGET))
    row_count = F.count("*")
    return materialize(
        train.groupBy("item_code").agg(
            row_count.alias("train_rows"),
            (total_grams / GRAMS_PER_KG).alias("total_demand_kg"),
            (total_grams / (row_count * GRAMS_PER_KG)).alias("mean_demand_kg"),
        )
    )


def assign_volume_tiers(volumes: DataFrame) -> DataFrame:
    """Bin items into tertiles by mean demand. An item on a bin edge is assigned to the lower tier."""
    mean = F.col("mean_demand_kg")
    item_count, *edges = exact_quantiles(
        volumes, mean, {"min": 0, "low": 1 / 3, "high": 2 / 3, "max": 1}
    ).first()
    if item_count and len(set(edges)) < len(edges):
        raise InsufficientDataError(
            f"the items' mean demands are too alike for three tiers; the edges are {edges}"
        )
    tier = (
        F.when(mean <= edges[1], TIERS[0])
        .when(mean <= edges[2], TIERS[1])
        .otherwise(TIERS[2])
    )
    return volumes.select("item_code", "train_rows", mean, tier.alias("volume_tier"))


def get_top_items(volumes: DataFrame) -> DataFrame:
    """Return the ten items with the highest total demand, on which the accuracy target is measured."""
    top_df = get_top_rows(
        volumes,
        [F.desc("total_demand_kg"), F.asc("item_code")],
        TOP_ITEMS,
        "volume_rank",
    )
    return top_df.select("volume_rank", "item_code", "total_demand_kg")


def with_tier(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add `volume_tier`, which is null for items without training rows."""
    return df.join(
        broadcast_if_small(tiers.select("item_code", "volume_tier")),
        "item_code",
        "left",
    )


def with_inverse_volume_weight(train: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add sample weights of 1 / (item mean + 1), normalized to a mean of 1, to upweight low-volume items.

    `weight` is capped at a high quantile so that a few very low-volume items cannot dominate. Items with a mean
    of -1 or less have no positive weight, so their rows are dropped. The scale and cap are computed from the
    per-item table, with each item weighted by its row count.
    """
    eligible_df = volumes.filter("mean_demand_kg > -1")
    raw_weight = 1 / (F.col("mean_demand_kg") + 1)
    row_count = F.col("train_rows")
    uncapped_weight = (
        raw_weight
        / eligible_df.agg(F.sum(raw_weight * row_count) / F.sum(row_count)).first()[0]
    )
    cap = (
        exact_quantiles(
            eligible_df,
            uncapped_weight,
            {"cap": WEIGHT_CAP_QUANTILE},
            frequency=row_count,
        )
        .first()
        .cap
    )
    weights_df = eligible_df.select(
        "item_code",
        uncapped_weight.alias("uncapped_weight"),
        F.least(uncapped_weight, F.lit(cap)).alias("weight"),
    )
    return train.join(broadcast_if_small(weights_df), "item_code")


class ItemSegments:
    """The volume tiers and top ten items of a training table, each computed lazily and cached."""

    def __init__(self, train: DataFrame):
        self.volumes = aggregate_item_volumes(train)

    @cached_property
    def tiers(self) -> DataFrame:
        return assign_volume_tiers(self.volumes)

    @cached_property
    def top_codes(self) -> list[str]:
        return [
            row.item_code
            for row in get_top_items(self.volumes).select("item_code").take(TOP_ITEMS)
        ]

    def with_tier(self, df: DataFrame) -> DataFrame:
        return with_tier(df, self.tiers)

    def with_top_flag(self, df: DataFrame) -> DataFrame:
        return df.withColumn("in_top10", F.col("item_code").isin(self.top_codes))

    def label(self, df: DataFrame) -> DataFrame:
        """Add both `volume_tier` and `in_top10`."""
        return self.with_top_flag(self.with_tier(df))
