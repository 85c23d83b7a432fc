"""Partitioned Parquet tables with exactly-once writes of numbered batches.

A batch writes only to new folders, then commits by appending one journal entry that lists the folders in each
partition. The batch is not visible until that entry exists, so it is safe to retry.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ShelfcastError
from shelfcast.storage.location import Journal, Location, generate_unique_name, utc_now
from shelfcast.storage.scratch import broadcast_if_small, materialize, create_summary_df

MAX_FOLDERS_PER_PARTITION = 16
UNPARTITIONED = "0"


class TableLayout(NamedTuple):
    """A table's DDL schema and the SQL expression for its partition number, which must be low-cardinality (e.g. month).

    Files are sorted by the `day` column, so that lookups can skip the other days in a partition. If batches
    append updates to existing rows, `merge` reduces them to one row per key.
    """

    schema: str
    partition: str = UNPARTITIONED
    day: str | None = None
    merge: Callable[[DataFrame], DataFrame] = lambda df: df


class BatchedTables:
    """The tables in a folder as of the last committed batch, plus the current batch's uncommitted changes."""

    def __init__(self, folder: Location, layouts: Mapping[str, TableLayout]):
        self._folder = folder
        self._layouts = layouts
        self._journal = Journal(folder / "_batches")
        _, self._last_batch, self._committed = self._latest()
        self._parts = set(self._committed)

    def applied_batches(self) -> list[int]:
        return list(dict.fromkeys(entry["batch"] for entry in self._journal.entries()))

    def is_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed.

        Batch IDs must increase, so a lower ID that was never applied raises an error instead of counting as a replay.
        """
        if self._last_batch is None or batch_id > self._last_batch:
            return False
        if batch_id == self._last_batch or batch_id in self.applied_batches():
            return True
        raise ShelfcastError(f"batch {batch_id} cannot follow batch {self._last_batch}")

    def commit(self, batch_id: int | None) -> None:
        """Commit the pending changes, making them visible to readers.

        A concurrent batch and compaction may commit in either order. Two batches conflict, as do two compactions
        of the same folders.
        """
        version, last_batch_id, current = self._latest()
        removed = self._committed - self._parts
        if (
            batch_id is not None and last_batch_id != self._last_batch
        ) or not removed <= current:
            raise FileExistsError(
                f"another writer has committed to {self._folder.path}"
            )
        parts = (current - removed) | (self._parts - self._committed)
        tables = {}
        for part in sorted(parts):
            tables.setdefault(part.table, {}).setdefault(part.partition, []).append(
                part.path
            )
        batch_id = last_batch_id if batch_id is None else batch_id
        self._journal.write(
            version + 1, {"batch": batch_id, "applied_at": utc_now(), "tables": tables}
        )
        self._last_batch, self._committed, self._parts = batch_id, parts, set(parts)

    def is_empty(self, table: str) -> bool:
        return not self._paths(table)

    def read(self, table: str) -> DataFrame:
        return self._layouts[table].merge(self._open(table, self._paths(table)))

    def append(
        self, table: str, df: DataFrame, clustered_by_day: bool = False
    ) -> DataFrame:
        """Append rows and return them as read back from storage.

        Set `clustered_by_day` to skip the shuffle when `df` is already range-partitioned by day.
        """
        layout = self._layouts[table]
        relative_path = f"{table}/{generate_unique_name('batch')}"
        target = self._folder / relative_path
        df = df.withColumn("part", F.expr(layout.partition))
        if layout.day:
            # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
            clustered_df = df if clustered_by_day else df.hint("rebalance", "part")
            df = clustered_df.sortWithinPartitions("part", layout.day)
        df.write.partitionBy("part").parquet(target.path)
        names = (name for name in target.children() if name.startswith("part="))
        new_parts = [
            _PartitionFolder(
                table, name.removeprefix("part="), f"{relative_path}/{name}"
            )
            for name in names
        ]
        self._parts.update(new_parts)
        return self._open(table, [part.path for part in new_parts])

    def matching(
        self, table: str, df: DataFrame, join_keys: Collection[str]
    ) -> DataFrame:
        """Return the table's rows whose key occurs in the materialized `df`, using a null-safe semi join.

        Only the days present in `df` are read. If `df` is small, its keys are broadcast to avoid shuffling the table.
        """
        layout = self._layouts[table]
        if layout.day and self._paths(table):
            day_to_part = dict(
                df.selectExpr(layout.day, f"CAST({layout.partition} AS string)")
                .distinct()
                .collect()
            )
            stored_df = self._open(table, self._paths(table, set(day_to_part.values())))
            stored_df = stored_df.filter(
                F.col(layout.day).isin(list(day_to_part)) | F.isnull(layout.day)
            )
        else:
            stored_df = self._open(table, self._paths(table))
        keys_df = broadcast_if_small(df.select(*join_keys))
        return layout.merge(
            stored_df.join(
                keys_df,
                _build_join_conditions(stored_df, keys_df, join_keys),
                "left_semi",
            )
        )

    def unseen(
        self, table: str, df: DataFrame, join_keys: Collection[str]
    ) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        if self.is_empty(table):
            return df
        df = materialize(df)
        existing_df = materialize(
            self.matching(table, df, join_keys).select(*join_keys)
        )
        return df.join(
            broadcast_if_small(existing_df),
            _build_join_conditions(df, existing_df, join_keys),
            "left_anti",
        )

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact each partition with more than `max_folders` folders into a single folder, then commit."""
        for table, layout in self._layouts.items():
            counts = Counter(
                part.partition for part in self._parts if part.table == table
            )
            if to_compact := self._paths(
                table,
                {partition for partition in counts if counts[partition] > max_folders},
            ):
                self._parts = {
                    part for part in self._parts if part.path not in to_compact
                }
                self.append(table, layout.merge(self._open(table, to_compact)))
        if self._parts != self._committed:
            self.commit(None)

    def superseded(self) -> list[str]:
        """List the folders referenced by earlier commits but not the latest. Folder age is not a reliable indicator."""
        snapshots = [_get_partition_folders(entry) for entry in self._journal.entries()]
        return sorted(
            {
                (self._folder / part.path).path
                for snapshot in snapshots
                for part in snapshot - snapshots[-1]
            }
        )

    def _latest(self) -> tuple[int, int | None, set[_PartitionFolder]]:
        version = len(self._journal)
        entry = (
            self._journal.read(version) if version else {"batch": None, "tables": {}}
        )
        return version, entry["batch"], _get_partition_folders(entry)

    def _paths(self, table: str, partitions: Collection[str] | None = None) -> set[str]:
        table_parts = (part for part in self._parts if part.table == table)
        return {
            part.path
            for part in table_parts
            if partitions is None or part.partition in partitions
        }

    def _open(self, table: str, paths: Collection[str]) -> DataFrame:
        spark = self._folder.spark
        schema = self._layouts[table].schema
        if not paths:
            return create_summary_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *((self._folder / path).path for path in sorted(paths))
        )


class _PartitionFolder(NamedTuple):
    table: str
    partition: str
    path: str


def _get_partition_folders(entry: dict) -> set[_PartitionFolder]:
    flattened = (
        (table, *item)
        for table, partitions in entry["tables"].items()
        for item in partitions.items()
    )
    return {
        _PartitionFolder(table, partition, path)
        for table, partition, paths in flattened
        for path in paths
    }


def _build_join_conditions(
    left_df: DataFrame, right_df: DataFrame, join_keys: Collection[str]
) -> list[Column]:
    return [left_df[name].eqNullSafe(right_df[name]) for name in join_keys]
