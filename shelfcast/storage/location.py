"""Path utilities for Hadoop-compatible file systems, and an append-only JSON journal built on them."""

from __future__ import annotations

import itertools
import json
import uuid
from bisect import bisect_left
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def utc_now() -> str:
    """Return the current UTC time as an ISO-8601 string with offset."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and retries and sorts by creation time."""
    return (
        f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


@dataclass(frozen=True)
class Location:
    """A write-once file or directory path. Supports create and read, but not overwrite or delete."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a small file to a hidden temporary path, then rename it so readers never see a partial write."""
        file_system, path = self._resolve()
        _, tmp_path = (
            Location(self.spark, path.getParent().toString())
            / generate_unique_name(".draft")
        )._resolve()
        stream = file_system.create(tmp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(tmp_path, path):
            raise (
                FileExistsError(self.path)
                if file_system.exists(path)
                else OSError(f"cannot create {self.path}")
            )

    def create_table(self, df: DataFrame) -> DataFrame:
        """Write `df` to this path as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Journal:
    """An append-only log of JSON entries, stored one per file because object stores do not support appends."""

    folder: Location
    suffix: str = ".json"

    def __len__(self) -> int:
        """Count entries by exponential search to avoid a directory listing. Relies on contiguous numbering."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda seq_num: not self._file(seq_num).exists()
        )

    def write(self, seq_num: int, entry: dict) -> None:
        """Write an entry at the given 1-based sequence number. Raises `FileExistsError` if it already exists."""
        self._file(seq_num).create_text(json.dumps(entry, default=str) + "\n")

    def read(self, seq_num: int) -> dict:
        return json.loads(self._file(seq_num).read_text())

    def append(self, entry: dict) -> None:
        for seq_num in itertools.count(len(self) + 1):
            with suppress(FileExistsError):
                return self.write(seq_num, entry)

    def entries(self) -> list[dict]:
        return [self.read(seq_num) for seq_num in range(1, len(self) + 1)]

    def latest(self) -> dict | None:
        last_seq_num = len(self)
        return self.read(last_seq_num) if last_seq_num else None

    def _file(self, seq_num: int) -> Location:
        return self.folder / f"{seq_num:08d}{self.suffix}"
