"""Connected components by iterative graph contraction, using only DataFrame operations.

In each iteration, every node is labelled with the lowest-priority node among itself and its neighbours, using
random priorities, and nodes with the same label are merged (Lacki, Mirrokni and Wlodarczyk, "Connected components
at scale via local contractions", 2018). The graph shrinks by a constant factor per iteration, even on long chains.
Neighbours are only aggregated, never collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.storage.scratch import estimate_input_bytes, materialize

MAX_UNSHUFFLED_BYTES = 2**20


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row per connected node, given edges with bigint endpoints `a` and `b`.

    Each component is identified by one of its nodes. Duplicate edges and self-loops are ignored.
    """
    edges_df = _materialize(_deduplicate_edges(input_edges_df))
    label_history = []
    while not edges_df.isEmpty():
        labels_df = _materialize(
            _neighbourhood_labels(edges_df, seed=len(label_history))
        )
        edges_df = _materialize(_deduplicate_edges(relabel_edges(edges_df, labels_df)))
        label_history.append(labels_df)
    if not label_history:
        return edges_df.toDF("node", "component")
    components_df = label_history.pop()
    for labels_df in reversed(label_history):
        components_df = remap_components(labels_df, components_df)
    return materialize(components_df) if label_history else components_df


def relabel_edges(edges_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their component IDs. Both endpoints must be present in `components_df`."""
    for endpoint in ("a", "b"):
        lookup_df = components_df.select(F.col("node").alias(endpoint), "component")
        edges_df = (
            edges_df.join(lookup_df, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return edges_df


def remap_components(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each row's `component` with the one it was merged into in `mapping_df`, if any."""
    successors_df = mapping_df.select(
        F.col("node").alias("component"), F.col("component").alias("successor")
    )
    joined_df = df.join(successors_df, "component", "left")
    return joined_df.withColumn(
        "component", F.coalesce("successor", "component")
    ).select(*df.columns)


def _materialize(table: DataFrame) -> DataFrame:
    """Materialize a table, coalescing it to one partition if small to avoid shuffles in the final iterations."""
    materialized_df = materialize(table)
    return (
        materialized_df.coalesce(1)
        if estimate_input_bytes(materialized_df) <= MAX_UNSHUFFLED_BYTES
        else materialized_df
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _neighbourhood_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    candidate_label = F.when(
        hash_priority("a") < hash_priority("b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), candidate_label.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", hash_priority("offer")).alias("component")
    )
