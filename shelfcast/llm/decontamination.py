"""Benchmark decontamination: detect short benchmark items inside long documents.

The containment of an item in a document is the fraction of the item's distinct word shingles that occur anywhere
in the document. MinHash estimates Jaccard similarity instead, which tends to zero as documents grow, so the search
is partitioned by size (following Zhu et al., "LSH Ensemble", 2016). Items are grouped into size classes of up to
1, 2, 4, 8, ... shingles. For each class, a document is split into windows of that size, and a window that matches
an item on any MinHash value produces a candidate pair. The number of hash functions per class depends on its item
sizes and the threshold. Candidates are then verified by computing exact containment on the words.

The index is broadcast, so document text is never shuffled during the search.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    expand_ranges,
    equi_join_indices,
    splitmix64_mix,
    lengths_to_offsets,
)
from shelfcast.llm.documents import KEY_TYPE, doc_key, doc_text, drop_rejected
from shelfcast.llm.words import WordBatch, letters_and_digits
from shelfcast.llm.workers import as_strings, filter_texts, map_texts
from shelfcast.storage.scratch import broadcast_if_small, materialize

BYTES_PER_ITEM = 64
FILTER_SLOTS_PER_MINHASH = 16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching and indexing settings for benchmark leak detection.

    `miss_rate` bounds the false negative probability for an item at exactly `threshold`; it is far lower for a
    fully contained item. The benchmark is indexed in blocks of about `block_bytes`, each requiring one corpus scan.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 8 * 2**20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate must be shares above 0, and shingles must have words"
            )

    def hash_functions(self, item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to meet `miss_rate`.

        A collision requires the item's minimum-hash shingle to occur in the document (probability `threshold`)
        and to also have the minimum hash in its window.
        """
        collision_prob = self.threshold * item_size / (item_size + window_size)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row (`key`, `item_id`, `containment`) for each benchmark item found in each input row.

    `benchmark` must have `item_id` and `text` columns. Text is tokenized into lowercase runs of letters and digits,
    so matching ignores case, spacing and punctuation. Items and documents shorter than one shingle, including null
    and empty ones, never match. An item without an id is reported with a null `item_id`.
    """
    return _scan_for_leaks(docs, _broadcast_indexes(benchmark, config))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the maximum `containment` (0 if clean) and `leaks` for each input row."""
    leak = F.struct("item_id", "containment")
    grouped_leaks = find_leaks(docs, benchmark, config).groupBy("key")
    leaks_by_doc = materialize(
        grouped_leaks.agg(F.array_sort(F.collect_set(leak)).alias("leaks"))
    )
    return (
        docs.select(doc_key())
        .join(broadcast_if_small(leaks_by_doc), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias(
                "containment"
            ),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. An empty benchmark drops nothing.

    If the benchmark fits in one block, rows are filtered without a shuffle. Otherwise, leaks from all blocks are
    materialized and anti-joined to the documents, so that no worker holds more than one index.
    """
    indexes = _broadcast_indexes(benchmark, config)
    if len(indexes) > 1:
        return drop_rejected(
            docs, materialize(_scan_for_leaks(docs, indexes).select("key").distinct())
        )

    def compute_clean_mask(texts: list[str]) -> np.ndarray:
        contaminated_indices = [
            text_idx for text_idx, _, _ in indexes[0].value.leaks(texts)
        ]
        return np.isin(np.arange(len(texts)), contaminated_indices, invert=True)

    return filter_texts(docs, compute_clean_mask)


class _SizeClass:
    """MinHash index for items with more than `window_size / 2` and at most `window_size` distinct shingles."""

    def __init__(
        self,
        window_size: int,
        shingles: dict[int, np.ndarray],
        config: LeakSearchConfig,
    ):
        sizes = [len(hashes) for hashes in shingles.values()]
        seeds = np.arange(
            1, config.hash_functions(min(sizes), window_size) + 1, dtype=np.uint64
        )
        self.window = window_size
        self.multipliers = splitmix64_mix(seeds).astype(np.uint32) | 1
        all_hashes = np.concatenate(list(shingles.values()))
        starts = lengths_to_offsets(sizes)[:-1]
        minhashes = np.stack(
            [
                np.minimum.reduceat(all_hashes * multiplier, starts)
                for multiplier in self.multipliers
            ]
        )
        self.sieve = np.zeros(
            2 ** (FILTER_SLOTS_PER_MINHASH * minhashes.size).bit_length(), bool
        )
        self.sieve[minhashes & np.uint32(len(self.sieve) - 1)] = True
        buckets = (np.arange(len(minhashes))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.items = np.array(list(shingles), np.int32)[order % len(sizes)]

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text index, item index) pairs with a MinHash collision.

        The shingle hashes of text `i` are `hashes[offsets[i] : offsets[i + 1]]`.
        """
        n_windows = -(-np.diff(offsets) // self.window)
        text_indices, window_numbers = expand_ranges(
            np.zeros_like(n_windows), n_windows
        )
        positions = (
            offsets[text_indices]
            + window_numbers * self.window
            + np.arange(self.window)[:, None]
        )
        windows = hashes[np.minimum(positions, offsets[text_indices + 1] - 1)]
        minhashes = np.stack(
            [(windows * multiplier).min(axis=0) for multiplier in self.multipliers]
        )
        hash_fn_ids, window_ids = np.nonzero(
            self.sieve.take(minhashes & np.uint32(len(self.sieve) - 1))
        )
        hits, entries = equi_join_indices(
            hash_fn_ids << 32 | minhashes[hash_fn_ids, window_ids], self.buckets
        )
        return set(
            zip(text_indices[window_ids[hits]].tolist(), self.items[entries].tolist())
        )


class _SizeBucket:
    """Index of one benchmark block, with size classes for candidate search and normalized text for verification."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        words = WordBatch(as_strings(items["text"]), letters_and_digits())
        hashes, offsets = _shingle_hashes(words, config.shingle_words)
        shingles_by_window = defaultdict(dict)
        for item_idx in np.flatnonzero(np.diff(offsets)).tolist():
            distinct_hashes = np.unique(
                hashes[offsets[item_idx] : offsets[item_idx + 1]]
            )
            shingles_by_window[1 << (len(distinct_hashes) - 1).bit_length()][
                item_idx
            ] = distinct_hashes
        self.search = config
        self.classes = [
            _SizeClass(size, shingles, config)
            for size, shingles in shingles_by_window.items()
        ]
        self.ids = items["item_id"].to_pylist()
        self.texts = [
            " ".join(words.spelled(item_idx)) for item_idx in range(len(items))
        ]

    def leaks(self, texts: Sequence[str]) -> Iterator[tuple[int, int | None, float]]:
        """Yield (text index, item id, containment) for each candidate pair that meets the threshold."""
        shingle_size = self.search.shingle_words
        words = WordBatch(texts, letters_and_digits())
        hashes, offsets = _shingle_hashes(words, shingle_size)
        candidates_by_text = defaultdict(list)
        for size_class in self.classes:
            for text_idx, item_idx in size_class.candidates(hashes, offsets):
                candidates_by_text[text_idx].append(item_idx)
        for text_idx, item_indices in candidates_by_text.items():
            doc_shingles = _shingles(words.spelled(text_idx), shingle_size)
            for item_idx in item_indices:
                item_shingles = _shingles(self.texts[item_idx].split(" "), shingle_size)
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                if containment >= self.search.threshold:
                    yield text_idx, self.ids[item_idx], containment


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct benchmark rows into blocks of about `block_bytes` and collect one at a time."""
    items = benchmark.select(F.col("item_id").cast("bigint"), doc_text())
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).distinct().toArrow()


def _broadcast_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> list[Broadcast]:
    sc = benchmark.sparkSession.sparkContext
    return [
        sc.broadcast(_SizeBucket(block, config))
        for block in _iter_benchmark_blocks(benchmark, config.block_bytes)
    ]


def _scan_for_leaks(docs: DataFrame, indexes: Sequence[Broadcast]) -> DataFrame:
    texts = docs.select(doc_key(), doc_text())
    return reduce(DataFrame.union, (_scan(texts, index) for index in indexes))


def _scan(texts: DataFrame, index: Broadcast) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> dict:
        leaks = list(index.value.leaks(as_strings(batch["text"])))
        row_indices, item_ids, scores = zip(*leaks) if leaks else ((), (), ())
        return {
            "key": batch["key"].take(pa.array(row_indices, pa.int64())),
            "item_id": item_ids,
            "containment": scores,
        }

    return map_texts(
        texts, scan_batch, f"key {KEY_TYPE}, item_id bigint, containment double"
    )


def _shingle_hashes(
    words: WordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, _, hashes = words.grams(shingle_size)
    return hashes.astype(np.uint32), np.searchsorted(
        text_indices, np.arange(len(words.first))
    )


def _shingles(words: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(shingle_size))))
