"""Exact deduplication by comparing full texts in Patricia tries.

Each input batch is first deduplicated map-side, so a text with millions of copies is shuffled only once per
batch. Texts are then partitioned by length and content hash and their bytes inserted into one trie per
partition, whose terminal nodes hold the smallest id. A trie that exceeds its memory budget spills whole
subtrees to shared storage, and these are repartitioned in another pass. Input rows are joined back to their
group on the SHA-256 digest of the text, so no duplicate group is ever collected in one place.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.documents import doc_id, doc_key, doc_text, deduplicate_by_group
from shelfcast.llm.radix_trie import NODE_BYTES, Entry, RadixTrie
from shelfcast.llm.workers import SLICE_BYTES, prepare_workers, slice_batch
from shelfcast.storage.scratch import estimate_input_bytes, materialize

TRIE_BYTES = 128 * 2**20
TRIE_BYTES_PER_STORED_BYTE = 3
MAX_PARTITIONS = 2**22
OUTPUT_BATCH_BYTES = 4 * 2**20
ENTRY_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "owner": pa.int64(),
        "copies": pa.int64(),
        "settled": pa.bool_(),
    }
)


def find_exact_duplicate_groups(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared byte for byte; null and empty texts form one group. `keep` selects whether the row with the
    smallest or largest id is retained. A null id is retained only if every id in its group is null. Repeated rows
    all count toward `group_size` and get the same `kept` value.
    """
    return _assign_duplicate_groups(docs, keep, trie_bytes).drop("key")


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return exactly one row per distinct text, unchanged. Ties on `doc_id` are broken arbitrarily."""
    group_members = _assign_duplicate_groups(docs, keep, TRIE_BYTES).where(
        "group_size > 1"
    )
    return deduplicate_by_group(docs, group_members.selectExpr("key", "kept AS stays"))


def _assign_duplicate_groups(docs: DataFrame, keep: str, trie_bytes: int) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    prepare_workers(docs.sparkSession)
    # Tries store the smallest id. Inverting all bits reverses the sort order, and inverting again restores the id.
    xor_mask = F.lit(-1 if keep == "largest" else 0)
    entries = docs.select(
        doc_text().cast("binary").alias("content"),
        doc_id().bitwiseXOR(xor_mask).alias("owner"),
        F.lit(1).alias("copies"),
    )
    groups = _aggregate_distinct_texts(entries, trie_bytes).select(
        F.col("content").alias("digest"),
        F.col("owner").bitwiseXOR(xor_mask).alias("keep_id"),
        "copies",
    )
    doc_digests = docs.select(
        doc_key(), doc_id(), F.unhex(F.sha2(doc_text(), 256)).alias("digest")
    )
    return doc_digests.join(groups, "digest", "left").select(
        "key",
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _aggregate_distinct_texts(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one fully aggregated entry per distinct text, with the text's SHA-256 digest as its `content`."""
    schema = from_arrow_schema(ENTRY_SCHEMA)

    def preaggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie = RadixTrie()
            for entry in _batches_to_entries([batch]):
                trie.insert(*entry)
            yield from _entries_to_batches(trie.entries(), settled=False)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        yield from _entries_to_batches(
            _insert_with_spill(trie, _batches_to_entries(batches), trie_bytes),
            settled=False,
        )
        hashed_entries = (
            (hashlib.sha256(text).digest(), min_id, count)
            for text, min_id, count in trie.entries()
        )
        yield from _entries_to_batches(hashed_entries, settled=True)

    pending = entries.mapInArrow(preaggregate_batches, schema)
    completed = []
    for attempt in itertools.count():
        partition_keys = F.octet_length("content"), F.xxhash64(
            F.lit(attempt), "content"
        )
        partitioned = pending.repartition(
            _estimate_partition_count(pending, trie_bytes), *partition_keys
        )
        pass_result = materialize(partitioned.mapInArrow(aggregate_partition, schema))
        completed.append(pass_result.where("settled"))
        pending = pass_result.where("NOT settled")
        if pending.isEmpty():
            return reduce(DataFrame.union, completed)


def _estimate_partition_count(entries: DataFrame, trie_bytes: int) -> int:
    """Estimate a partition count that makes spills rare, using the session setting if the input size is unknown."""
    configured = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = math.ceil(
        estimate_input_bytes(entries)
        * TRIE_BYTES_PER_STORED_BYTE
        / max(trie_bytes, SLICE_BYTES)
    )
    return max(configured, needed) if needed <= MAX_PARTITIONS else configured


def _insert_with_spill(
    trie: RadixTrie, entries: Iterable[Entry], max_bytes: int
) -> Iterator[Entry]:
    """Insert entries into the trie, yielding those in subtrees spilled to stay within `max_bytes`."""
    for entry in entries:
        if trie.insert(*entry):
            yield from trie.spill(max_bytes)
        else:
            yield entry


def _batches_to_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        for batch_slice in slice_batch(batch, "content", SLICE_BYTES):
            yield from zip(
                *(
                    batch_slice[name].to_pylist()
                    for name in ("content", "owner", "copies")
                )
            )


def _entries_to_batches(
    entries: Iterable[Entry], settled: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append((*entry, settled))
        buffered_bytes += len(entry[0]) + NODE_BYTES
        if buffered_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), ENTRY_SCHEMA)
