"""Hamming self-join of 64-bit fingerprints using anchor points (Afrati et al., "Fuzzy joins using MapReduce", 2012).

Anchors are the codewords of a covering code: the Hamming code on bits 1 to 63, with bit 0 unconstrained. Its covering
radius is 1, so every fingerprint is at most one bit from its nearest anchor. Each fingerprint probes every anchor
within the covering radius plus the threshold, which includes the nearest anchor of each of its neighbours, and is
compared with the fingerprints assigned to that anchor. An anchor has at most 64, regardless of corpus size or skew.

At threshold 2 a fingerprint probes about 683 anchors. To reduce shuffle volume, anchors are partitioned by their low
bits; a fingerprint is replicated once per partition it probes, about 52 in total, and expanded to anchors after the
shuffle. Skewed partitions are split into subpartitions by anchor hash, so no task holds an entire hot cluster.

In column and attribute names, `district` is a partition, `ward` is a subpartition and `visits` is a probe count.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import equi_join_indices, splitmix64_mix
from shelfcast.llm.workers import prepare_workers
from shelfcast.storage.scratch import broadcast_if_small, materialize

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
MAX_THRESHOLD = 3
MIN_PARTITION_BITS = 10
MAX_PARTITION_BITS = 40
FINGERPRINTS_PER_TASK = 250_000
PROBES_PER_SUBPARTITION = 2_000_000
PROBES_PER_BATCH = 100_000


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 64-bit word's syndrome: the XOR of its set-bit positions. Anchors have syndrome 0."""
    syndromes = np.zeros(len(words), np.uint64)
    for parity_bit in range(6):
        parity_mask = np.uint64(
            sum(1 << bit for bit in range(FINGERPRINT_BITS) if bit >> parity_bit & 1)
        )
        syndromes |= (np.bitwise_count(words & parity_mask) & 1) << parity_bit
    return syndromes


def find_nearest_anchors(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's nearest anchor by flipping the bit indicated by its syndrome, if nonzero."""
    error_bit = compute_syndromes(fingerprints)
    return fingerprints ^ ((error_bit != 0).astype(np.uint64) << error_bit)


@dataclass(frozen=True)
class Covering:
    """Maps fingerprints to the anchors they probe and the partitions containing those anchors."""

    threshold: int
    district_bits: int

    @classmethod
    def for_count(
        cls, threshold: int, n_fingerprints: int, probes_per_subpartition: int
    ) -> "Covering":
        """Create a covering with enough partitions that a typical one gets at most half of `probes_per_subpartition`."""
        hamming_ball_size = sum(
            math.comb(FINGERPRINT_BITS, distance)
            for distance in range(COVERING_RADIUS + threshold + 1)
        )
        n_partitions = (
            2
            * n_fingerprints
            * hamming_ball_size
            // FINGERPRINT_BITS
            // probes_per_subpartition
        )
        return cls(
            threshold,
            min(max(n_partitions.bit_length(), MIN_PARTITION_BITS), MAX_PARTITION_BITS),
        )

    @property
    def district_mask(self) -> np.uint64:
        return np.uint64(2**self.district_bits - 1)

    def districts(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (fingerprint index, partition ID, probe count) for every partition each fingerprint probes."""
        routing_keys, probe_counts = _distinct_routes(self)
        row_indices, route_indices = equi_join_indices(
            compute_syndromes(fingerprints),
            routing_keys >> np.uint64(self.district_bits),
        )
        return (
            row_indices,
            (fingerprints[row_indices] ^ routing_keys[route_indices])
            & self.district_mask,
            probe_counts[route_indices],
        )

    def anchors(
        self, fingerprints: np.ndarray, partition_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (fingerprint index, anchor) for every anchor each fingerprint probes in its given partition."""
        routing_keys, flip_masks = _flips_by_route(self)
        row_indices, mask_indices = equi_join_indices(
            self.route(fingerprints) ^ partition_ids, routing_keys
        )
        return row_indices, fingerprints[row_indices] ^ flip_masks[mask_indices]

    def route(self, words: np.ndarray) -> np.ndarray:
        """Pack each 64-bit word's syndrome and low bits into a routing key.

        XORing a word with a flip mask yields an anchor if their syndromes match.
        """
        return (compute_syndromes(words) << np.uint64(self.district_bits)) | (
            words & self.district_mask
        )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    threshold: int,
    probes_per_subpartition: int = PROBES_PER_SUBPARTITION,
) -> DataFrame:
    """Return distinct edges (`a`, `b`) with the same connected components as all pairs within `threshold` bits.

    `fingerprints_df` must be materialized, with distinct bigint values in its `fingerprint` column. Each subpartition
    reduces its matching pairs to a spanning forest, so a dense cluster never emits all of its pairs.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"the bit distance must be from 0 to {MAX_THRESHOLD}")
    prepare_workers(fingerprints_df.sparkSession)
    n_fingerprints = fingerprints_df.count()
    covering = Covering.for_count(threshold, n_fingerprints, probes_per_subpartition)
    # Spark sizes tasks by input bytes, which would give each task far too many fingerprints to replicate.
    n_tasks = max(
        n_fingerprints // FINGERPRINTS_PER_TASK,
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _to_uint64(batch["fingerprint"])
            row_indices, partition_ids, probe_counts = covering.districts(fingerprints)
            yield _to_int64_batch(
                fingerprint=fingerprints[row_indices],
                district=partition_ids,
                visits=probe_counts,
            )

    def assign_subpartitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, partition_ids, n_subpartitions = (
                _to_uint64(batch[name])
                for name in ("fingerprint", "district", "n_wards")
            )
            row_indices, anchors = covering.anchors(fingerprints, partition_ids)
            packed_keys = np.unique(
                (row_indices.astype(np.uint64) << np.uint64(32))
                | splitmix64_mix(anchors) % n_subpartitions[row_indices]
            )
            row_indices, subpartition_ids = np.divmod(packed_keys, np.uint64(2**32))
            yield _to_int64_batch(
                fingerprint=fingerprints[row_indices],
                district=partition_ids[row_indices],
                n_wards=n_subpartitions[row_indices],
                ward=subpartition_ids,
            )

    def build_spanning_forest(subpartition: pa.Table) -> pa.Table:
        partition_id, n_subpartitions, subpartition_id = (
            np.uint64(subpartition[name][0].as_py())
            for name in ("district", "n_wards", "ward")
        )
        fingerprints = np.sort(_to_uint64(subpartition["fingerprint"]))
        row_indices, anchors = covering.anchors(fingerprints, partition_id)
        if n_subpartitions > 1:
            in_subpartition = (
                splitmix64_mix(anchors) % n_subpartitions == subpartition_id
            )
            row_indices = row_indices[in_subpartition]
            anchors = anchors[in_subpartition]
        roots = _compare_at_anchors(fingerprints, row_indices, anchors, threshold)
        is_non_root = roots != np.arange(len(fingerprints))
        return pa.Table.from_batches(
            [
                _to_int64_batch(
                    a=fingerprints[is_non_root], b=fingerprints[roots[is_non_root]]
                )
            ]
        )

    repartitioned_df = fingerprints_df.repartition(n_tasks, "fingerprint")
    replicated_df = repartitioned_df.mapInArrow(
        assign_partitions, "fingerprint bigint, district bigint, visits bigint"
    )
    subpartition_count_col = F.ceil(F.sum("visits") / probes_per_subpartition).alias(
        "n_wards"
    )
    skewed_partitions_df = materialize(
        replicated_df.groupBy("district")
        .agg(subpartition_count_col)
        .filter("n_wards > 1")
    )
    assignments_df = replicated_df.join(
        broadcast_if_small(skewed_partitions_df), "district", "left_anti"
    ).selectExpr("fingerprint", "district", "1L AS n_wards", "0L AS ward")
    if not skewed_partitions_df.isEmpty():
        skewed_rows_df = replicated_df.join(
            broadcast_if_small(skewed_partitions_df), "district"
        )
        assignments_df = assignments_df.union(
            skewed_rows_df.mapInArrow(
                assign_subpartitions,
                "fingerprint long, district long, n_wards long, ward long",
            )
        )
    return (
        assignments_df.groupBy("district", "ward")
        .applyInArrow(build_spanning_forest, "a bigint, b bigint")
        .distinct()
    )


def _compare_at_anchors(
    fingerprints: np.ndarray,
    row_indices: np.ndarray,
    anchors: np.ndarray,
    threshold: int,
) -> np.ndarray:
    """Compare each probe with the fingerprints assigned to its anchor.

    Returns the union-find root index of each fingerprint.
    """
    nearest_probes = np.flatnonzero(
        anchors == find_nearest_anchors(fingerprints)[row_indices]
    )
    nearest_probes = nearest_probes[np.argsort(anchors[nearest_probes])]
    build_anchors = anchors[nearest_probes]
    build_rows = row_indices[nearest_probes]
    roots = np.arange(len(fingerprints))
    for start in range(0, len(anchors), PROBES_PER_BATCH):
        probe_indices, build_indices = equi_join_indices(
            anchors[start : start + PROBES_PER_BATCH], build_anchors
        )
        left = row_indices[start + probe_indices]
        right = build_rows[build_indices]
        within_threshold = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= threshold
        )
        roots = _union_roots(roots, left[within_threshold], right[within_threshold])
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


@cache
def _flips_by_route(covering: Covering) -> tuple[np.ndarray, np.ndarray]:
    """Return (routing key, flip mask) for all masks with at most radius plus threshold bits set, sorted by key."""
    bit_masks = [1 << bit for bit in range(FINGERPRINT_BITS)]
    weights = range(COVERING_RADIUS + covering.threshold + 1)
    flip_masks = np.array(
        [
            sum(set_bits)
            for weight in weights
            for set_bits in itertools.combinations(bit_masks, weight)
        ],
        np.uint64,
    )
    flip_masks = flip_masks[np.argsort(covering.route(flip_masks))]
    return covering.route(flip_masks), flip_masks


@cache
def _distinct_routes(covering: Covering) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_flips_by_route(covering)[0], return_counts=True)


def _to_uint64(column) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _to_int64_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: values.view(np.int64) for name, values in columns.items()}
    )
