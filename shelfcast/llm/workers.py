"""Helpers for applying Python functions to texts on the executors in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.documents import doc_text
from shelfcast.storage.shipping import ship_library

SLICE_BYTES = 2**19
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    text_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices of about `slice_bytes` of text. It must return its output columns keyed by name.

    Texts are never split, so worker memory scales with the longest text rather than the size of the table.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, text_column, slice_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, unchanged. Requires one scan and no shuffle.

    Only the texts are sent to Python, sliced as in `map_texts`, so the other columns may have any name or type.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        chunks = slice_batch(pa.record_batch({"text": texts}), "text", SLICE_BYTES)
        mask = [
            is_match
            for chunk in chunks
            for is_match in predicate(as_strings(chunk["text"])).tolist()
        ]
        pa.default_memory_pool().release_unused()
        return pa.array(mask, pa.bool_())

    return docs.where(matches_predicate(doc_text()))


def slice_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose `column` exceeds `max_bytes` by at most the size of its last value."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    for start, length in zip(starts, np.diff(starts, append=len(sizes))):
        yield batch.slice(start, length)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8. Spark does not validate its strings, so invalid bytes are replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable by the Python workers and limit the Arrow batch size.

    Several copies of each batch are held off-heap. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    ship_library(spark)
