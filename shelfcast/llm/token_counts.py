"""Exact token counts for every prefix of each text, so truncation and budget checks need no re-tokenization."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.documents import doc_id, doc_text
from shelfcast.llm.prefix_counter import PrefixCounter
from shelfcast.llm.word_tokenizer import (
    LOOKUP_BYTES,
    supports_word_tokenization,
    broadcast_vocabulary,
)
from shelfcast.llm.workers import map_texts


def prefix_token_counts(
    docs: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Return one row per input row: `doc_id`, `text`, `n_tokens` and the `prefix_tokens` array.

    `prefix_tokens[i]` is the exact token count of the first `i` code points, excluding BOS and EOS tokens.
    It is not monotonic: completing a word can lower the count. A null text becomes an empty string with counts
    [0]. No shuffle is required. The result can be persisted and queried with the functions below.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    if not supports_word_tokenization(vocabulary.value):
        raise ValueError("prefix counts need a byte-pair vocabulary with word ends")

    def count_tokens(batch: pa.RecordBatch) -> dict:
        prefix_counts = _get_prefix_counter(vocabulary.value).counts(batch["text"])
        offsets = lengths_to_offsets([len(counts) for counts in prefix_counts]).astype(
            np.int32
        )
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "n_tokens": [counts[-1] for counts in prefix_counts],
            "prefix_tokens": pa.ListArray.from_arrays(
                offsets, np.concatenate(prefix_counts)
            ),
        }

    schema = "doc_id bigint, text string, n_tokens bigint, prefix_tokens array<int>"
    return map_texts(
        docs.select(doc_id(), doc_text()),
        count_tokens,
        schema,
        slice_bytes=LOOKUP_BYTES,
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` code points, or of the whole text if it is shorter."""
    last_index = F.size("prefix_tokens") - 1
    return F.col("prefix_tokens")[
        F.greatest(F.least(F.lit(n_chars), last_index), F.lit(0))
    ]


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens. A negative budget is treated as 0."""
    max_tokens = F.greatest(F.lit(budget), F.lit(0))
    fits_reversed = F.transform(
        F.reverse("prefix_tokens"), lambda count: count <= max_tokens
    )
    position_from_end = F.when(F.col("n_tokens") <= max_tokens, 1).otherwise(
        F.array_position(fits_reversed, True)
    )
    return F.size("prefix_tokens") - position_from_end


def truncate_to_budget(prefix_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix within the token budget.

    Takes the output of `prefix_token_counts` and returns `doc_id`, the truncated `text` and its `n_tokens`.
    """
    return prefix_counts.withColumn(
        "n_chars", max_prefix_length(budget).cast("int")
    ).select(
        "doc_id",
        F.left("text", "n_chars").alias("text"),
        tokens_in_prefix(F.col("n_chars")).cast("bigint").alias("n_tokens"),
    )


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)
