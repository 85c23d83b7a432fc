"""Detect license statements using n-gram matching and diagonal voting.

Every word n-gram of every document is hashed and joined to the template n-grams. Each match votes for its
diagonal: its position in the document minus its position in the template. An exact quotation puts all of its votes
on one diagonal, and each inserted or deleted word shifts the rest to an adjacent one, so nearby diagonals are
merged into bands. Bands with enough votes become candidate spans, which are aligned with the template word by word.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import KEY_TYPE, doc_id, doc_key, doc_text
from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.llm.words import WordBatch, ascii_separated
from shelfcast.llm.workers import as_strings, map_texts
from shelfcast.storage.scratch import broadcast_if_small, materialize, create_summary_df

PHRASE_NGRAM_SIZE = 2
NOTICE_NGRAM_SIZE = 4
MAX_DRIFT_WORDS = 8
MIN_VOTE_RATIO = 0.15
MIN_SIMILARITY = 0.8
FINDING_TYPE = (
    "struct<template: int, label: string, start_word: bigint, end_word: bigint, start_char: bigint, "
    "end_char: bigint, similarity: double>"
)


class _Pattern(NamedTuple):
    """A tokenized template and its matching parameters."""

    label: str
    words: list[str]
    width: int
    drift: int
    min_votes: int
    min_similarity: float

    def grams(self) -> np.ndarray:
        """Return the n-gram hash at each position in the template."""
        return WordBatch([" ".join(self.words)], ascii_separated()).grams(self.width)[2]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `findings`, in text order, for each input row.

    Each finding has the template's index and label, and its span in words and in code points, zero-based with
    exclusive ends. Similarity is twice the matching word count divided by the total words in span and template.
    Only non-alphanumeric ASCII characters delimit words, and only A-Z is lowercased. Every occurrence of a
    verbatim template is reported, including overlapping ones. Null and empty texts have no words and no findings.
    """
    patterns = [_build_pattern(template, min_similarity) for template in templates]
    texts = docs.select(doc_id(), doc_text())
    spans = materialize(_find_candidate_spans(_count_diagonal_votes(texts, patterns)))

    def verify_batch(batch: pa.RecordBatch) -> dict:
        words = WordBatch(as_strings(batch["text"]), ascii_separated())
        indexed_spans = enumerate(batch["spans"].to_pylist())
        findings = [
            _verify_spans(words, text_idx, doc_spans or (), patterns)
            for text_idx, doc_spans in indexed_spans
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": batch["n_words"],
            "findings": findings,
        }

    candidates = _prefilter_texts(texts, patterns).join(
        broadcast_if_small(spans), "key", "left"
    )
    candidates = candidates.selectExpr(
        "key.doc_id", "n_words", "spans", "if(spans IS NULL, '', text) AS text"
    )
    return map_texts(
        candidates,
        verify_batch,
        f"doc_id bigint, n_words bigint, findings array<{FINDING_TYPE}>",
    )


def _build_pattern(template: Template, min_similarity: float) -> _Pattern:
    words = WordBatch([template.text], ascii_separated()).spelled(0)
    if not words:
        raise ValueError(f"the template for {template.label!r} has no words")
    ngram_size = (
        NOTICE_NGRAM_SIZE
        if len(words) >= NOTICE_NGRAM_SIZE
        else min(len(words), PHRASE_NGRAM_SIZE)
    )
    n_ngrams = len(words) - ngram_size + 1
    if template.verbatim:
        return _Pattern(template.label, words, ngram_size, 0, n_ngrams, 1.0)
    max_drift = min(MAX_DRIFT_WORDS, len(words) // 3)
    return _Pattern(
        template.label,
        words,
        ngram_size,
        max_drift,
        math.ceil(MIN_VOTE_RATIO * n_ngrams),
        min_similarity,
    )


def _build_template_ngrams(
    spark: SparkSession, patterns: Sequence[_Pattern]
) -> DataFrame:
    def iter_rows() -> Iterator[dict]:
        for template_idx, pattern in enumerate(patterns):
            settings = {
                "length": len(pattern.words),
                "drift": pattern.drift,
                "min_votes": pattern.min_votes,
            }
            for position, ngram_hash in enumerate(
                pattern.grams().view(np.int64).tolist()
            ):
                yield {
                    "gram": ngram_hash,
                    "template": template_idx,
                    "template_place": position,
                    **settings,
                }

    schema = "gram bigint, template int, template_place int, length int, drift int, min_votes int"
    return create_summary_df(spark, iter_rows(), schema)


def _count_diagonal_votes(texts: DataFrame, patterns: Sequence[_Pattern]) -> DataFrame:
    """Count the votes on each diagonal. N-grams are joined map-side, so only the matches are shuffled."""
    ngram_sizes = sorted({pattern.width for pattern in patterns}) or [PHRASE_NGRAM_SIZE]

    def hash_ngrams(batch: pa.RecordBatch) -> dict:
        words = WordBatch(as_strings(batch["text"]), ascii_separated())
        hash_arrays = []
        for ngram_size in ngram_sizes:
            text_indices, _, hashes = words.grams(ngram_size)
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            hash_arrays.append(pa.ListArray.from_arrays(offsets, hashes.view(np.int64)))
        return {
            "key": pa.concat_arrays([batch["key"]] * len(ngram_sizes)),
            "grams": pa.concat_arrays(hash_arrays),
        }

    hashed = map_texts(
        texts.select(doc_key(), "text"),
        hash_ngrams,
        f"key {KEY_TYPE}, grams array<bigint>",
    )
    ngrams = hashed.select("key", F.posexplode("grams").alias("place", "gram"))
    matches = ngrams.join(
        broadcast_if_small(_build_template_ngrams(texts.sparkSession, patterns)), "gram"
    )
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    # Count distinct template positions per diagonal so that duplicate rows are not counted twice.
    vote_count = F.size(F.collect_set("template_place")).alias("votes")
    return matches.groupBy(
        "key", "template", "length", "drift", "min_votes", diagonal
    ).agg(vote_count)


def _find_candidate_spans(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return each document's candidate word ranges, padded for drift."""
    window = Window.partitionBy("key").orderBy("template", "diagonal")
    same_template = F.lag("template").over(window) == F.col("template")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(window) <= F.col("drift")
    flagged = diagonals.withColumn(
        "opens_band", F.when(same_template & within_drift, 0).otherwise(1)
    )
    bands = flagged.withColumn("band", F.sum("opens_band").over(window)).groupBy(
        "key", "template", "band"
    )
    spans = bands.agg(
        F.greatest(F.min(F.col("diagonal") - F.col("drift")), F.lit(0)).alias("start"),
        F.max(F.col("diagonal") + F.col("length") + F.col("drift")).alias("end"),
        (F.sum("votes") >= F.max("min_votes")).alias("elected"),
    )
    span = F.struct("template", "start", "end")
    return (
        spans.filter("elected").groupBy("key").agg(F.collect_list(span).alias("spans"))
    )


def _prefilter_texts(texts: DataFrame, patterns: Sequence[_Pattern]) -> DataFrame:
    """Return each row's `key`, `n_words` and `text`, blanking `text` unless it contains a template n-gram.

    Other texts cannot have a candidate span, so the join shuffles only the matching texts, however many spans exist.
    """
    ngram_sizes = {pattern.width for pattern in patterns}
    template_hashes = pa.array(
        [ngram for pattern in patterns for ngram in pattern.grams().tolist()],
        pa.uint64(),
    )

    def prefilter_batch(batch: pa.RecordBatch) -> dict:
        words = WordBatch(as_strings(batch["text"]), ascii_separated())
        has_match = np.zeros(len(batch), bool)
        for ngram_size in ngram_sizes:
            text_indices, _, hashes = words.grams(ngram_size)
            has_match[
                text_indices[
                    pc.is_in(hashes, template_hashes).to_numpy(zero_copy_only=False)
                ]
            ] = True
        return {
            "key": batch["key"],
            "n_words": words.counts,
            "text": pc.if_else(has_match, batch["text"], ""),
        }

    return map_texts(
        texts.select(doc_key(), "text"),
        prefilter_batch,
        f"key {KEY_TYPE}, n_words bigint, text string",
    )


def _verify_spans(
    words: WordBatch, text_idx: int, spans: Sequence[dict], patterns: Sequence[_Pattern]
) -> list[dict]:
    """Align each span with its template, trim it to the matching range, and keep it if it meets `min_similarity`."""
    findings = {}
    for span in spans:
        pattern = patterns[span["template"]]
        span_words = words.spelled(text_idx, span["start"], span["end"])
        *blocks, _ = SequenceMatcher(
            None, span_words, pattern.words, autojunk=False
        ).get_matching_blocks()
        if not blocks:
            continue
        start = span["start"] + blocks[0].a
        end = span["start"] + blocks[-1].a + blocks[-1].size
        similarity = (
            2 * sum(block.size for block in blocks) / (end - start + len(pattern.words))
        )
        if similarity >= pattern.min_similarity:
            findings[start, span["template"]] = {
                "template": span["template"],
                "label": pattern.label,
                "start_word": start,
                "end_word": end,
                "start_char": words.starts[words.first[text_idx] + start]
                - words.text_starts[text_idx],
                "end_char": words.ends[words.first[text_idx] + end - 1]
                - words.text_starts[text_idx],
                "similarity": similarity,
            }
    return [findings[key] for key in sorted(findings)]
