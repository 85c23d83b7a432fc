"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Sentences are scored from their words and word stems, and the scores are combined by noisy-or. Training needs only
document-level labels, but the model still identifies the toxic sentences, and a toxic sentence is never diluted
by a long, clean text. Scores depend only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import expand_ranges, lengths_to_offsets
from shelfcast.llm.documents import KEY_TYPE, doc_id, doc_key, doc_text
from shelfcast.llm.noisy_or import (
    MAX_BIAS,
    Bags,
    fit_noisy_or,
    logit_to_hazard,
    hazard_to_probability,
)
from shelfcast.llm.words import WordBatch, to_code_points, letters_and_digits
from shelfcast.llm.workers import as_strings, filter_texts, map_texts
from shelfcast.session import repartition_across_cores
from shelfcast.storage.scratch import broadcast_if_small, materialize

THRESHOLD = 0.5
SHORTEST_STEM, LONGEST_STEM = 3, 12
# Hard stops always end a sentence. Soft stops do so unless immediately followed by a word.
HARD_STOPS = to_code_points("\n。！？")
SOFT_STOPS = to_code_points(".!?")
MIN_TOXIC_EXAMPLES = 2
MIN_LIFT = 3
MIN_G_STATISTIC = 6.0
G_STATISTIC_PER_LOGIT = 5.0
# A harmless word can reach this G-statistic by chance, or this fraction of the maximum through near-duplicate texts.
CHANCE_EVIDENCE, CHANCE_EVIDENCE_SHARE = 20.0, 0.1
L1_PENALTY = 0.01


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for training, which uses a deterministic random sample of distinct, untruncated labelled texts."""

    max_examples: int = 20_000
    max_text_bytes: int = 256 * 2**20
    max_features: int = 5_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word and stem hashes (`features`) and their contributions to a sentence's logit (`weights`)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and labels with no matching document are ignored. A text with multiple labels is deduplicated and
    treated as toxic if any label is. Without both toxic and clean examples, the model classifies everything as clean.
    """
    examples = _sample_training_data(docs, labels, limits)
    features, g_statistics = _select_features(examples, limits.max_features)
    if not len(features):
        return ToxicityModel(features, g_statistics, MAX_BIAS)
    weights, bias = fit_noisy_or(
        _build_bags(examples, features), *_compute_priors(g_statistics)
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per input row with `key`, `doc_id`, a `score` from 0 to 1 and the flagged `sentences`.

    A sentence is flagged if it reaches `THRESHOLD`, or is the highest-scoring sentence of a document that does.
    Each has a `start` and exclusive `end` in code points, and its own `score`. A text without words, including
    a null or empty one, scores 0. Requires no shuffle.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences(as_strings(batch["text"]))
        sentence_scores, text_scores = sentences.scores(model)
        return {
            "key": batch["key"],
            "score": text_scores,
            "sentences": sentences.offending(sentence_scores, text_scores),
        }

    schema = f"key {KEY_TYPE}, score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
    scored = map_texts(docs.select(doc_key(), doc_text()), score_batch, schema)
    return scored.select("key", "key.doc_id", "score", "sentences")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Requires no shuffle."""
    return filter_texts(
        docs, lambda texts: _Sentences(texts).scores(model)[1] < threshold
    )


class _Sentences:
    """A batch of texts split into sentences. Features are computed once per distinct word."""

    def __init__(self, texts: Sequence[str]):
        words = self.words = WordBatch(texts, letters_and_digits())
        sep_idx = np.flatnonzero(words.folded[:-1] == 0)
        sep_chars = words.characters[sep_idx]
        stops = sep_idx[
            np.isin(sep_chars, HARD_STOPS)
            | (np.isin(sep_chars, SOFT_STOPS) & (words.folded[sep_idx + 1] == 0))
        ]
        self.bounds = np.unique(
            np.append(np.searchsorted(words.starts, stops), len(words.starts))
        )
        self.text_of = np.searchsorted(words.first, self.bounds[:-1], "right") - 1
        self.type_of, word_hashes = pd.factorize(words.hashes)
        example_idx = np.zeros(len(word_hashes), np.int64)
        example_idx[self.type_of] = np.arange(len(self.type_of))
        starts = words.starts[example_idx]
        lengths = words.ends[example_idx] - words.starts[example_idx]
        n_stems = np.clip(lengths - SHORTEST_STEM, 0, LONGEST_STEM - SHORTEST_STEM + 1)
        types, stem_lengths = expand_ranges(
            np.full_like(n_stems, SHORTEST_STEM), n_stems
        )
        # Invert the bits so that a stem does not collide with an identically spelled whole word.
        stem_hashes = ~words.range_hashes(starts[types], starts[types] + stem_lengths)
        self.n_types = len(word_hashes)
        self.types = np.concatenate([np.arange(self.n_types), types])
        self.hashes = np.concatenate([word_hashes, stem_hashes])

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for `features`, which must be unique."""
        feature_idx = pd.Index(features).get_indexer(self.hashes)
        matched = np.flatnonzero(feature_idx >= 0)
        matched = matched[np.argsort(self.types[matched])]
        match_counts = np.bincount(self.types[matched], minlength=self.n_types)
        word_idx, match_idx = expand_ranges(
            lengths_to_offsets(match_counts)[self.type_of], match_counts[self.type_of]
        )
        sentence_idx = np.searchsorted(self.bounds, word_idx, "right") - 1
        return _distinct_pairs(sentence_idx, feature_idx[matched[match_idx]])

    def scores(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each sentence and the noisy-or of those scores for each text."""
        sentence_idx, feature_idx = self.occurrences(model.features)
        hazards = logit_to_hazard(
            model.bias
            + np.bincount(sentence_idx, model.weights[feature_idx], len(self.text_of))
        )
        return hazard_to_probability(hazards), hazard_to_probability(
            np.bincount(self.text_of, hazards, len(self.words.counts))
        )

    def offending(
        self, sentence_scores: np.ndarray, text_scores: np.ndarray
    ) -> pa.ListArray:
        max_scores = np.zeros(len(text_scores))
        np.maximum.at(max_scores, self.text_of, sentence_scores)
        thresholds = np.where(
            text_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        flagged = np.flatnonzero(sentence_scores >= thresholds[self.text_of])
        text_offsets = self.words.text_starts[self.text_of[flagged]]
        starts = self.words.starts[self.bounds[flagged]]
        ends = self.words.ends[self.bounds[flagged + 1] - 1]
        spans = [starts - text_offsets, ends - text_offsets, sentence_scores[flagged]]
        return self.by_text(
            flagged, pa.StructArray.from_arrays(spans, ["start", "end", "score"])
        )

    def by_text(self, sentence_idx: np.ndarray, values) -> pa.ListArray:
        """Group `values` into one list per text. `sentence_idx` gives each value's sentence and must be ascending."""
        offsets = np.searchsorted(
            self.text_of[sentence_idx], np.arange(len(self.words.first))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pd.unique(left << 32 | right), 2**32)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits
) -> DataFrame:
    """Sample the labelled training texts. Keys are sampled first, so that only the selected texts are shuffled."""
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("boolean")).dropna()
    labelled = docs.select(
        doc_id(), doc_key(), F.octet_length(doc_text()).alias("size")
    ).join(valid_labels, "doc_id")
    grouped = labelled.groupBy("key.text_hash", "size")
    deduplicated = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sampled = deduplicated.orderBy("text_hash").limit(limits.max_examples)
    sampled = sampled.withColumn(
        "bytes_so_far", F.sum("size").over(Window.orderBy("text_hash"))
    )
    selected = sampled.where(F.col("bytes_so_far") <= limits.max_text_bytes)
    selected = materialize(
        selected.select(F.struct("doc_id", "text_hash").alias("key"), "toxic")
    )
    texts = docs.select(doc_key(), doc_text()).join(broadcast_if_small(selected), "key")
    return materialize(repartition_across_cores(texts.distinct(), "key"))


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most strongly associated with toxic texts, sorted by hash, and their G-test statistics."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.uint64), np.zeros(0)

    def count_features(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences(as_strings(batch["text"]))
        features = pd.unique(sentences.hashes)
        sentence_idx, feature_idx = sentences.occurrences(features)
        text_idx, feature_idx = _distinct_pairs(
            sentences.text_of[sentence_idx], feature_idx
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        return {
            "feature": features.view(np.int64),
            "toxic": np.bincount(feature_idx[is_toxic], minlength=len(features)),
            "clean": np.bincount(feature_idx[~is_toxic], minlength=len(features)),
        }

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0)
            for n in (toxic, clean)
        )

    counts = map_texts(
        examples.select("text", "toxic"),
        count_features,
        "feature bigint, toxic bigint, clean bigint",
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    total_toxic = F.lit(class_counts[True])
    total_clean = F.lit(class_counts[False])
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    candidates = counts.where(
        (toxic >= MIN_TOXIC_EXAMPLES)
        & (toxic * total_clean >= MIN_LIFT * clean * total_toxic)
    )
    scored = candidates.withColumn(
        "evidence", 2 * (alt_log_likelihood - log_likelihood(total_toxic, total_clean))
    )
    top_features = (
        scored.where(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    selected = top_features.toArrow()
    features, indices = np.unique(
        selected["feature"].to_numpy().view(np.uint64), return_index=True
    )
    return features, selected["evidence"].to_numpy()[indices]


def _compute_priors(
    g_statistics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's initial weight, prior weight and L1 penalty for deviating from the prior.

    The prior is nonzero only for G-statistics above chance. Higher ones are penalised less, as in the adaptive lasso.
    """
    chance_level = max(CHANCE_EVIDENCE, CHANCE_EVIDENCE_SHARE * g_statistics.max())
    initial, prior = (
        np.clip(g / G_STATISTIC_PER_LOGIT, 0, -MAX_BIAS)
        for g in (g_statistics, g_statistics - chance_level)
    )
    return initial, prior, L1_PENALTY * (g_statistics.max() / g_statistics) ** 2


def _build_bags(examples: DataFrame, features: np.ndarray) -> Bags:
    """Encode the examples as bags of feature occurrences, in an order that is independent of partitioning."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences(as_strings(batch["text"]))
        sentence_idx, feature_idx = sentences.occurrences(features)
        order = np.lexsort((feature_idx, sentence_idx))
        return {
            "text_hash": batch["text_hash"],
            "toxic": batch["toxic"],
            "size": np.bincount(sentences.text_of, minlength=len(batch)),
            "holders": sentences.by_text(sentence_idx, sentence_idx[order]),
            "features": sentences.by_text(sentence_idx, feature_idx[order]),
        }

    schema = "text_hash bigint, toxic boolean, size bigint, holders array<int>, features array<int>"
    encoded = map_texts(
        examples.select("key.text_hash", "toxic", "text"), encode_batch, schema
    ).toArrow()
    encoded = encoded.sort_by("text_hash")
    bag_idx = pc.list_parent_indices(encoded["holders"])
    sentence_idx = pc.list_flatten(encoded["holders"])
    instance_idx, instance_keys = pd.factorize(
        bag_idx.to_numpy() << 32 | sentence_idx.to_numpy()
    )
    feature_idx = pc.list_flatten(encoded["features"]).to_numpy()
    return Bags(
        encoded["toxic"].to_numpy(),
        encoded["size"].to_numpy(),
        instance_keys >> 32,
        instance_idx,
        feature_idx,
    )
