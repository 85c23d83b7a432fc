"""Near-duplicate document detection using SimHash fingerprints, with covering code anchors as join keys."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import expand_ranges, lengths_to_offsets
from shelfcast.llm.components import remap_components, connected_components
from shelfcast.llm.covering import PROBES_PER_SUBPARTITION, find_hamming_edges
from shelfcast.llm.documents import KEY_TYPE, doc_key, doc_text, deduplicate_by_group
from shelfcast.llm.workers import as_bytes, map_texts
from shelfcast.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `key` and 64-bit SimHash `fingerprint`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is 1 if it is set in more than half of
    the XXH64 hashes of the text's shingles, including duplicates. A text shorter than a shingle is treated as
    a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        return {
            "key": batch["key"],
            "fingerprint": _compute_fingerprints(
                as_bytes(batch["text"]), shingle_words
            ),
        }

    return map_texts(
        docs.select(doc_key(), doc_text()),
        fingerprint_batch,
        f"key {KEY_TYPE}, fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    probes_per_subpartition: int = PROBES_PER_SUBPARTITION,
) -> DataFrame:
    """Return one row per input row: `doc_id`, `fingerprint`, `component_id` and `group_size`.

    Documents are connected when the Hamming distance between their fingerprints is at most `max_distance`, with
    no false negatives. `component_id` is the smallest id in the connected component, and is null only if every
    id in it is null. Null, empty and whitespace-only texts all have fingerprint 0, so they form one group.
    Duplicate rows count towards `group_size`.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, probes_per_subpartition
    )
    return members.select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, leaving it unchanged.

    Ties between different texts are broken by text hash. Among duplicate rows, an arbitrary one is kept.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, PROBES_PER_SUBPARTITION
    ).filter("group_size > 1")
    return deduplicate_by_group(
        docs, members.selectExpr("key", "key = keeper AS stays")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, probes_per_subpartition: int
) -> DataFrame:
    """Find connected components over distinct fingerprints, then label and count all rows, including duplicates."""
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, probes_per_subpartition)
    )
    members = remap_components(
        fingerprints.withColumn("component", F.col("fingerprint")), components
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    groups = members.groupBy("component").agg(
        min_key.alias("keeper"), F.count("*").alias("group_size")
    )
    return members.join(
        materialize(groups.filter("group_size > 1")), "component", "left"
    ).select(
        "key",
        "fingerprint",
        F.coalesce("keeper", "key").alias("keeper"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    normalized = [b" ".join([*text.lower().split(), b""]) for text in texts]
    buffer = b"".join(normalized)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )
    text_word_offsets = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) for text in normalized])
    )
    n_words = np.diff(text_word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_indices, start_words = expand_ranges(text_word_offsets[:-1], n_shingles)
    ends = (
        word_starts[
            np.minimum(start_words + shingle_words, text_word_offsets[text_indices + 1])
        ]
        - 1
    )
    shingles = [
        buffer[start:end]
        for start, end in zip(word_starts[start_words].tolist(), ends.tolist())
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)),
        "<u8",
        len(shingles),
    )
    majority_bits = (
        2 * _bit_counts(hashes, text_indices, len(texts)) > n_shingles[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _bit_counts(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count how many of each text's hashes have each bit set, using one histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    offsets = text_indices * 256
    histograms = (
        np.bincount(offsets + byte, minlength=n_texts * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [histogram.reshape(n_texts, 256) @ byte_to_bits for histogram in histograms]
    )
