"""Group similar lines into connected components by joining on bucket keys, using only DataFrame operations.

Each fingerprint is split into blocks. Two fingerprints within Hamming distance `k` differ in at most `k` blocks, so
they share a bucket for at least one combination of blocks (Manku et al., "Detecting near-duplicates for web crawling",
2007). This only finds lines with nearly the same words, so lines are also bucketed by `line_sketches`, regardless of
fingerprint distance. Within a bucket, each line is first compared only with its neighbour, which connects most of a
cluster in linear time. Pairs still in different components are then compared, so no connection is missed.
Large buckets are split into tiles.
"""

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import (
    remap_components,
    connected_components,
    relabel_edges,
)
from shelfcast.llm.line_simhash import FINGERPRINT_BITS, allowed_edits, is_edit_similar
from shelfcast.llm.line_sketches import assign_ngram_buckets, assign_deletion_buckets
from shelfcast.storage.scratch import broadcast_if_small, materialize

COLLISIONS_PER_BUCKET = 4
MAX_MATCHING_BLOCKS = 5
# Unrelated lines share frequent words, so matching on a single block causes too many collisions across a corpus.
PREFILTER_BLOCKS = 2


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Near-duplicate settings. Lines that share a bucket match if their edit similarity is at least `min_similarity`.

    Fingerprints within Hamming distance `max_distance` always share a bucket. A larger `sketch_size` improves recall
    for long lines at a higher cost. `tile_rows` does not affect results.
    """

    max_distance: int = 3
    min_similarity: float = 0.8
    tile_rows: int = 256
    sketch_size: int = 48

    def masks(self, n_fingerprints: int, least_agreeing: int = 1) -> list[int]:
        """Return one bitmask per block combination. Larger inputs get more and wider masks to keep buckets small."""
        for n_matching in range(least_agreeing, MAX_MATCHING_BLOCKS + 1):
            n_blocks = self.max_distance + n_matching
            if n_fingerprints <= COLLISIONS_PER_BUCKET * 2 ** (
                FINGERPRINT_BITS * n_matching / n_blocks
            ):
                break
        blocks = [
            sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
            for block in range(n_blocks)
        ]
        return [
            sum(combination)
            for combination in itertools.combinations(blocks, n_matching)
        ]

    def near(self, left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)) <= self.max_distance

    def worth_verifying(self, left: str, right: str) -> Column:
        """Build a prefilter that needs no text for two bucket members, given as struct names or table aliases.

        Aligning the bucket's n-grams and then the line ends costs at least one edit per character of shift,
        which gives a lower bound on the edit distance.
        """

        def column_pair(field: str) -> tuple[Column, Column]:
            return F.col(f"{left}.{field}"), F.col(f"{right}.{field}")

        early, late, end = (
            left_pos - right_pos
            for left_pos, right_pos in map(column_pair, ("early", "late", "length"))
        )
        min_edits = F.abs(early) + F.abs(late - early) + F.abs(end - late)
        return self.near(*column_pair("fingerprint")) & (
            min_edits <= allowed_edits(*column_pair("length"), self.min_similarity)
        )


def group_similar_lines(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return the lines that have a candidate match, each labelled with its connected `component`.

    `lines` must be a materialized table of distinct lines with a unique `node`, `fingerprint`, `text` and `length`.
    """
    members = materialize(_assign_buckets(lines, config))
    nodes = (
        members.select("line.node").distinct().withColumn("component", F.col("node"))
    )
    neighbour_edges = materialize(_pairs_to_edges(_neighbour_pairs(members, config)))
    nodes = materialize(
        remap_components(
            nodes, connected_components(_verify_edges(neighbour_edges, lines, config))
        )
    )
    unchecked_edges = _pairs_to_edges(
        _pairs_across_groups(members, nodes, config)
    ).join(neighbour_edges, ["a", "b"], "left_anti")
    nodes = remap_components(
        nodes,
        connected_components(
            relabel_edges(_verify_edges(unchecked_edges, lines, config), nodes)
        ),
    )
    return lines.join(nodes, "node")


def _explode_masks(masks: list[int]) -> Column:
    return F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")


def _bucket_key(fingerprint_col: str, mask_col: str) -> Column:
    return F.xxhash64(mask_col, F.col(fingerprint_col).bitwiseAND(F.col(mask_col)))


def _assign_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return a row for each `bucket` where a `line` has a candidate match. Most of a line's buckets are singletons."""
    masked_df = lines.select(
        "*",
        _explode_masks(config.masks(lines.count(), least_agreeing=PREFILTER_BLOCKS)),
    )
    simhash_df = masked_df.select(
        "node",
        "length",
        "fingerprint",
        _bucket_key("fingerprint", "mask").alias("bucket"),
    )
    deletion_df = assign_deletion_buckets(lines, config.min_similarity)
    ngram_df = assign_ngram_buckets(lines, config.min_similarity, config.sketch_size)
    # Self-join before the union; joining afterwards would compute and shuffle each bucket type twice.
    return reduce(
        DataFrame.union,
        (_filter_candidates(df, config) for df in (simhash_df, deletion_df, ngram_df)),
    )


def _filter_candidates(members: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Keep members that pass the prefilter against another member of the same bucket.

    Missing columns default to 0, so they exclude no candidates.
    """
    fields = ["node", "length", "fingerprint", "early", "late"]
    members = members.withColumns(
        {field: F.lit(0) for field in fields if field not in members.columns}
    )
    # Keep both sides of the self-join identical so Spark reuses the shuffle.
    left = members.alias("own")
    right = members.alias("other").hint("merge")
    join_condition = (F.col("own.bucket") == F.col("other.bucket")) & (
        F.col("own.node") != F.col("other.node")
    )
    candidates = left.join(
        right, join_condition & config.worth_verifying("own", "other"), "left_semi"
    )
    return candidates.select("bucket", F.struct(*fields).alias("line"))


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("bucket", "line.node"), "n_tiles")


def _neighbour_pairs(members: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Pair each line with the previous line in its tile, ordered by fingerprint and length."""
    tile_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / config.tile_rows).alias("n_tiles")
    )
    members = members.join(
        broadcast_if_small(materialize(tile_counts.filter("n_tiles > 1"))),
        "bucket",
        "left",
    )
    # Hash bucket and tile into one key. With bucket as a separate key, Spark would reuse the join's partitioning.
    tile_window = Window.partitionBy(F.xxhash64("bucket", _tile_id()))
    previous_line = F.lag("line").over(
        tile_window.orderBy("line.fingerprint", "line.length", "line.node")
    )
    return members.withColumn("other", previous_line).filter(
        config.worth_verifying("line", "other")
    )


def _pairs_across_groups(
    members: DataFrame, nodes: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Pair lines outside their bucket's largest component with lines from the bucket's other components.

    The largest component is never joined to itself.
    """
    labelled_df = members.withColumn("node", F.col("line.node")).join(
        broadcast_if_small(nodes), "node"
    )
    members = labelled_df.select(
        "bucket", F.col("line").withField("component", F.col("component")).alias("line")
    )
    bucket_stats = (
        members.groupBy("bucket", "line.component")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_groups"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.sum("count") / config.tile_rows).alias("n_tiles"),
        )
    )
    bucket_stats = materialize(bucket_stats.filter("n_groups > 1").drop("n_groups"))
    members = materialize(members.join(broadcast_if_small(bucket_stats), "bucket"))
    tiled_df = members.select(
        "bucket", _tile_id().alias("tile"), "largest", F.col("line").alias("other")
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile")
    replicated_df = members.filter("line.component != largest").select(
        "bucket", all_tiles, "line"
    )
    pairs = replicated_df.join(tiled_df, ["bucket", "tile"]).filter(
        config.worth_verifying("line", "other")
    )
    return pairs.filter("other.component = largest OR line.component < other.component")


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    node_cols = "line.node", "other.node"
    return pairs.select(
        F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b")
    ).distinct()


def _verify_edges(
    edges: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            lines.select(
                F.col("node").alias(endpoint), F.col("text").alias(f"text_{endpoint}")
            ),
            endpoint,
        )
    return edges.filter(
        is_edit_similar(F.col("text_a"), F.col("text_b"), config.min_similarity)
    ).select("a", "b")
