"""Shared test helpers for running batch and streaming queries."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans.catalog import discover_queries
from shelfcast.sources.tables import stream_table
from shelfcast.storage.batched import BatchedTables
from tests.building import records


def run_queries_concurrently(
    spark, cases: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], Future]:
    """Run (query name, data directory) cases concurrently. Futures defer each error to the test that reads it."""

    def run_query(query_name: str, data_dir: str) -> list[dict]:
        return records(discover_queries()[query_name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


def run_stream_with_crash(
    spark, store, table_name: str, data_dir: str, landing_dir, monkeypatch
) -> None:
    """Stream a table as three overlapping files, crashing between the write and commit of the second micro-batch."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    chunk_size = source_table.num_rows // 3
    (landing_dir / f"{table_name}.parquet").mkdir(parents=True)

    def ingest_file(file_number: int, offset: int, length: int | None) -> None:
        pq.write_table(
            source_table.slice(offset, length),
            landing_dir / f"{table_name}.parquet" / f"{file_number}.parquet",
        )
        store.follow(
            stream_table(spark, str(landing_dir), table_name, files_per_batch=1)
        ).awaitTermination()

    def fail_commit(*_) -> None:
        raise OSError("power cut")

    ingest_file(1, 2 * chunk_size, None)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(BatchedTables, "commit", fail_commit)
        ingest_file(2, 3, 2 * chunk_size + 9)
    ingest_file(3, 0, 6)
    assert store.tables().applied_batches() == [0, 1, 2]
