"""Size-balanced sharding that never splits a group, using minimax contiguous partitioning. DataFrame API only.

Groups are sorted by SHA-256 digest, which also shuffles the corpus deterministically. A binary search finds the
minimum capacity at which greedy packing fits all groups into the shards, and that packing defines the cut points.
The cumulative sizes stay in Spark: each iteration collects a bounded number of them to the driver, narrowing
the interval around each cut point until all cut points are exact.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import doc_id, doc_key, doc_text, join_decisions
from shelfcast.operators.ordering import with_distributed_row_number
from shelfcast.storage.scratch import broadcast_if_small, materialize

PROBES_PER_CUT = 256
MAX_PROBES_PER_STEP = 2**16


class Boundary(NamedTuple):
    """A boundary between two groups, given as the cumulative group, byte and row counts before it."""

    groups: int
    bytes: int
    rows: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    probes_per_cut: int = PROBES_PER_CUT,
) -> DataFrame:
    """Return a manifest with one row per input row: `key`, `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    A row's size is the UTF-8 byte length of its text plus one for a separator. Rows with the same `group` value
    (the text by default) go to the same shard; null texts and group values are treated as empty strings. The
    result minimizes the largest shard size over all contiguous partitions. Slots are numbered from 0 within each
    shard, ordered by group and then by id with nulls last, and duplicate rows each get their own slot. A group
    that exceeds the capacity gets a dedicated shard so that it cannot inflate the others. If there are fewer
    groups than shards, the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = (
        doc_text() if group is None else F.coalesce(group.cast("string"), F.lit(""))
    )
    doc_stats = materialize(
        docs.select(
            doc_key(),
            doc_id(),
            (F.octet_length(doc_text()).cast("bigint") + 1).alias("size"),
            F.crc32(doc_text()).alias("text_crc32"),
            F.unhex(F.sha2(group_key, 256)).alias("digest"),
        )
    )
    n_probes = max(min(probes_per_cut, MAX_PROBES_PER_STEP // n_shards), 2)
    shard_starts = [
        0,
        *(
            cut.rows
            for cut in _minimax_cuts(
                _compute_boundaries(doc_stats), n_shards, n_probes
            )[:-1]
        ),
    ]
    sort_cols = [
        F.col("digest"),
        F.col("doc_id").asc_nulls_last(),
        F.col("key.text_hash"),
    ]
    ranked = with_distributed_row_number(doc_stats, sort_cols, "position").withColumn(
        "position", F.col("position") - 1
    )
    ranked = ranked.withColumn(
        "shard", _interval_index(F.col("position"), shard_starts, 0, len(shard_starts))
    )
    slot = F.col("position") - F.lit(shard_starts).cast("array<bigint>")[F.col("shard")]
    return ranked.select(
        "key", "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `doc_id`, `text` and `slot` to a new Parquet dataset, partitioned by shard and sorted by slot.

    Each shard is written by multiple tasks, each covering a range of its slots.
    """
    distinct_docs = docs.select(doc_id(), doc_text()).distinct()
    assignments = manifest.select("key", "shard", "slot")
    sharded_docs = join_decisions(
        distinct_docs, materialize(assignments), "inner"
    ).select("row.*", "shard", "slot")
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_boundaries(doc_stats: DataFrame) -> DataFrame:
    """Return the `Boundary` after each group, along with the group's `size`.

    Digests are uniformly distributed, so equal-width digest ranges hold about the same number of groups. Running
    totals are computed within each range, and only one offset row per range is needed to make them global.
    """
    n_ranges = int(doc_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading_bits = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    groups = doc_stats.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    groups = groups.withColumns(
        {"groups": F.lit(1), "range": F.shiftright(leading_bits * n_ranges, 32)}
    )
    range_totals = groups.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in Boundary._fields)
    )
    offset_cols = [
        (F.sum(name).over(Window.orderBy("range")) - F.col(name)).alias(name)
        for name in Boundary._fields
    ]
    offsets = materialize(
        range_totals.select("range", F.struct(*offset_cols).alias("before"))
    )
    window = (
        Window.partitionBy("range")
        .orderBy("digest")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsums = [
        (F.col("before")[name] + F.sum(name).over(window)).alias(name)
        for name in Boundary._fields
    ]
    return materialize(
        groups.join(broadcast_if_small(offsets), "range").select(
            *cumsums, F.col("bytes").alias("size")
        )
    )


def _minimax_cuts(
    boundaries: DataFrame, n_shards: int, n_probes: int
) -> list[Boundary]:
    """Return the end boundary of each non-empty shard.

    Intervals whose boundaries have not been fetched are assumed to be splittable at any byte, which gives a lower
    bound on the capacity. Once no cut falls inside such an interval, the capacity is both feasible and minimal.
    """
    summary = boundaries.agg(
        *(F.max(name) for name in (*Boundary._fields, "size"))
    ).first()
    *totals, max_group_size = summary
    if max_group_size is None:
        return []
    known = [Boundary(0, 0, 0), Boundary(*totals)]
    if max_group_size * n_shards >= known[-1].bytes:
        # Only the largest groups can need a dedicated shard, and they must not be treated as splittable intervals.
        largest = [
            row.groups
            for row in boundaries.orderBy(F.desc("size"), "groups").take(n_shards)
        ]
        known = sorted(
            {
                *known,
                *_fetch_boundaries(
                    boundaries, {end - lag for end in largest for lag in (0, 1)}
                ),
            }
        )
    while True:
        offsets = [boundary.bytes for boundary in known]
        cuts = _greedy_cuts(
            known,
            offsets,
            _find_min_capacity(known, offsets, n_shards, max_group_size),
            n_shards,
        )
        cut_indices = [bisect_right(offsets, cut) - 1 for cut in cuts]
        unresolved = [
            (known[idx], known[idx + 1])
            for idx, cut in zip(cut_indices, cuts)
            if offsets[idx] != cut
        ]
        if not unresolved:
            return [known[idx] for idx in cut_indices]
        known = sorted(
            {
                *known,
                *_fetch_boundaries(boundaries, _probe_points(unresolved, n_probes)),
            }
        )


def _find_min_capacity(
    known: Sequence[Boundary],
    offsets: Sequence[int],
    n_shards: int,
    max_group_size: int,
) -> int:
    low = 1
    high = -(-offsets[-1] // n_shards) + max_group_size
    while low < high:
        middle = (low + high) // 2
        if _greedy_cuts(known, offsets, middle, n_shards)[-1] == offsets[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _greedy_cuts(
    known: Sequence[Boundary], offsets: Sequence[int], capacity: int, n_shards: int
) -> list[int]:
    """Greedily fill shards up to `capacity`, with at least one group each, and return their end byte offsets."""
    cuts = [0]
    while len(cuts) <= n_shards and cuts[-1] < offsets[-1]:
        next_cut = min(cuts[-1] + capacity, offsets[-1])
        idx = bisect_right(offsets, next_cut) - 1
        if offsets[idx] < next_cut and known[idx + 1].groups == known[idx].groups + 1:
            next_cut = offsets[idx] if offsets[idx] > cuts[-1] else offsets[idx + 1]
        cuts.append(next_cut)
    return cuts[1:]


def _probe_points(
    intervals: Sequence[tuple[Boundary, Boundary]], n_probes: int
) -> set[int]:
    """Sample about `n_probes` group numbers per cut, evenly spaced over its interval.

    Short intervals are widened to include adjacent groups.
    """
    points = set()
    for start, end in set(intervals):
        budget = n_probes * intervals.count((start, end))
        width = end.groups - start.groups
        margin = max(budget - width, 0) // 2
        points.update(
            range(start.groups - margin, end.groups + margin, -(-width // budget))
        )
    return points


def _fetch_boundaries(
    boundaries: DataFrame, group_numbers: Iterable[int]
) -> list[Boundary]:
    matched = boundaries.filter(
        f"groups IN ({', '.join(f'{number}L' for number in group_numbers)})"
    )
    return [Boundary(*row) for row in matched.select(*Boundary._fields).collect()]


def _interval_index(
    position: Column, starts: Sequence[int], low: int, high: int
) -> Column:
    """Build a binary search expression for the index of the last start that is at most `position`."""
    if high - low == 1:
        return F.lit(low)
    middle = (low + high) // 2
    left = _interval_index(position, starts, low, middle)
    right = _interval_index(position, starts, middle, high)
    return F.when(position < starts[middle], left).otherwise(right)
