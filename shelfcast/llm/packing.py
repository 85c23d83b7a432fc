"""Pack tokenized documents into as few fixed-length training sequences as possible, splitting only oversized ones.

The packing plan is built from the histogram of piece lengths, which has at most `capacity` rows for any corpus size.
Pieces are then numbered with a distributed sort and joined to the plan by row number to get their sequence and offset.
"""

import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.arrays import expand_ranges, lengths_to_offsets
from shelfcast.llm.documents import doc_id, doc_text
from shelfcast.llm.linear_grouping import Placement, tightest_plan
from shelfcast.llm.word_tokenizer import (
    LOOKUP_BYTES,
    WordCache,
    WordTokenizer,
    supports_word_tokenization,
    broadcast_vocabulary,
)
from shelfcast.llm.workers import as_strings, map_texts
from shelfcast.operators.ordering import with_distributed_row_number
from shelfcast.storage.scratch import broadcast_if_small, materialize, create_summary_df

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
CACHE_BYTES = 24 * 2**20
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of `capacity` tokens. The last piece may be shorter.

    Output columns: `doc_id`, `piece` (zero-based), `start` and `length` in tokens, `ids_crc32` of the little-endian
    32-bit ids, and `ids` unless `with_ids` is false. Null or empty text yields one piece containing only `end_id`.
    The vocabulary may be any `tokenizers` JSON file; its truncation and padding settings are disabled.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    end_id_bytes = array("i", [end_id]).tobytes()

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoded = [
            ids + end_id_bytes for ids in _get_encoder(vocabulary.value)(batch["text"])
        ]
        n_tokens = np.array([len(ids) // len(end_id_bytes) for ids in encoded])
        row_indices, piece_indices = expand_ranges(
            np.zeros_like(n_tokens), -(-n_tokens // capacity)
        )
        lengths = np.minimum(n_tokens[row_indices] - piece_indices * capacity, capacity)
        ids = np.frombuffer(b"".join(encoded), np.int32).astype("<i4")
        offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ],
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        }

    schema = f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA
    return map_texts(
        docs.select(doc_id(), doc_text()),
        tokenize_batch,
        schema,
        slice_bytes=LOOKUP_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row from `tokenize_into_pieces` a zero-based `sequence_id` and an `offset`, leaving no gaps.

    Equal-length pieces are assigned in `doc_id` order, nulls last. Pieces of duplicate rows are packed once per copy.
    """
    materialized_df = materialize(pieces)
    histogram = dict(
        materialized_df.groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
        .collect()
    )
    plan = tightest_plan(histogram, capacity)
    fields = ", ".join(f"{name}: bigint" for name in Placement._fields)
    rules = create_summary_df(
        materialized_df.sparkSession,
        ({"rule": rule._asdict()} for rule in plan),
        f"rule struct<{fields}>",
    )
    sort_order = [
        F.desc("row.length"),
        F.asc_nulls_last("row.doc_id"),
        F.asc("row.piece"),
        F.asc("row.ids_crc32"),
    ]
    numbered_df = with_distributed_row_number(
        materialized_df.select(F.struct("*").alias("row")), sort_order, "position"
    )
    rank = F.col("position") - 1 - F.col("rule.first_piece")
    join_condition = (
        (F.col("row.length") == F.col("rule.length"))
        & (rank >= 0)
        & (rank < F.col("rule.count"))
    )
    joined_df = numbered_df.join(broadcast_if_small(rules), join_condition).withColumn(
        "rank", rank
    )
    row = F.col("row").withField(
        "sequence_id", F.expr("rule.first_sequence + rank div rule.per_sequence")
    )
    row = row.withField(
        "offset", F.expr("rule.offset + rank % rule.per_sequence * rule.length")
    )
    return joined_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `sequence_id`, token `ids`, and its pieces' `offsets` and `doc_ids`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes each text as packed 32-bit token ids.

    Uses a per-word cache if the vocabulary supports it, and otherwise tokenizes each text in full.
    """
    if supports_word_tokenization(definition):
        word_tokenizer = WordTokenizer(definition)
        return WordCache(
            lambda word: array("i", word_tokenizer.ids(word)).tobytes(), CACHE_BYTES
        ).joined
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> list[bytes]:
        return [
            array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            for text in as_strings(texts)
        ]

    return encode
