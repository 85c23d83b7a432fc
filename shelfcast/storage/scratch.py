"""Materialize intermediate results so they are computed once and survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import ShelfcastError
from shelfcast.storage.location import Location, generate_unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_SUMMARY_ROWS = 5_000
MAX_BROADCAST_BYTES = 16 * 2**20
# The size that Spark reports for a table without statistics.
UNKNOWN_BYTES = 2**63 - 1

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return this application's checkpoint subdirectory, which is accessible to all executors."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = configured_dir or _get_local_checkpoint_folder(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return (
        Location(spark, configured_dir or sc.getCheckpointDir())
        / f"shelfcast-{sc.applicationId}"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (get_shared_folder(spark) / generate_unique_name(label)).path


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of a reused DataFrame by writing it to the shared directory.

    Unlike an RDD checkpoint, Parquet supports column pruning and predicate pushdown for each reader.
    """
    spark = df.sparkSession
    return Location(spark, new_scratch_folder(spark, "table")).create_table(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage while preserving partitioning and row order, which a Parquet round trip would lose."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate in driver memory, or to storage if it exceeds `MAX_SUMMARY_ROWS`."""
    spark = summary.sparkSession
    java_rows = summary._jdf.toDF().takeAsList(MAX_SUMMARY_ROWS + 1)
    if len(java_rows) > MAX_SUMMARY_ROWS:
        return materialize(summary)
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_rows, summary._jdf.schema()), spark
    )


def collect_summary_rows(summary: DataFrame) -> list[dict]:
    """Collect a small aggregate as dicts. Raises instead of truncating if it exceeds `MAX_SUMMARY_ROWS`."""
    rows = summary.take(MAX_SUMMARY_ROWS + 1)
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ShelfcastError(f"expected a summary of at most {MAX_SUMMARY_ROWS} rows")
    return [row.asDict(recursive=True) for row in rows]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables from plan statistics, without running a job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def estimate_num_partitions(df: DataFrame, input_bytes_per_partition: int) -> int:
    """Estimate a partition count from the input size, with a minimum of one partition per core."""
    input_bytes = estimate_input_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        max(parallelism, input_bytes // input_bytes_per_partition)
        if input_bytes < UNKNOWN_BYTES
        else parallelism
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its source tables are small.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(lookup_df)
        if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def _get_local_checkpoint_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ShelfcastError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    return checkpoint_dir
