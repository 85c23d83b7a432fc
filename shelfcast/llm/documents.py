"""Document keys and helpers for joining per-document decisions back to the input rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage.scratch import broadcast_if_small, materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Build the document join key. Unlike `doc_id` alone, it is never null and distinguishes texts sharing an id."""
    return F.struct(doc_id(), F.xxhash64(doc_text()).alias("text_hash")).alias("key")


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join a materialized table of decisions to the documents on `key`.

    Each input row is wrapped in a `row` struct to avoid column name collisions. A small decisions table is
    broadcast; otherwise the documents are shuffled once.
    """
    return docs.select(doc_key(), F.struct("*").alias("row")).join(
        broadcast_if_small(decisions), "key", how
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `key` is not in the materialized table `rejected`."""
    return join_decisions(docs, rejected.select("key"), "left_anti").select("row.*")


def deduplicate_by_group(docs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Keep exactly one row of `docs` per duplicate group, even if the retained key occurs more than once.

    `group_members` has the `key` of every row in a multi-row group, and a `stays` flag marking the one to keep.
    """
    duplicate_keys = materialize(
        group_members.groupBy("key", "stays").count().filter("NOT stays OR count > 1")
    )
    unique_docs = drop_rejected(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        join_decisions(docs, repeated_keys, "left_semi")
        .withColumn("copy_no", row_num)
        .filter("copy_no = 1")
    )
    return unique_docs.union(deduplicated.select("row.*"))
