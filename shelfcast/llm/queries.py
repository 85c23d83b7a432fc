"""Named queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import build_contamination_report
from shelfcast.llm.exact_dedup import find_exact_duplicate_groups
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.license_scan import scan_licenses
from shelfcast.llm.license_templates import BASE_PHRASES, TEMPLATES
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.packing import pack_pieces, tokenize_into_pieces
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.simhash import find_near_duplicate_groups
from shelfcast.llm.token_counts import max_prefix_length, prefix_token_counts
from shelfcast.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

NUM_SHARDS = 16
CONTEXT_TOKENS = 2048
HOLDOUT_MODULUS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return build_contamination_report(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    `grown_shard` is null because byte-balanced sharding has no stable assignment when a shard is added.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "sentences"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        tokenize_into_pieces(
            read_corpus_table(spark, data_dir, "documents"), with_ids=False
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many of its characters fit in the context window."""
    return prefix_token_counts(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last base license matches.

    `score` is the highest similarity among the document's findings, or 0 if there are none.
    """

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("findings", lambda x: x.template.isin(base_template_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("findings.label").alias("labels"),
        F.coalesce(F.array_max("findings.similarity"), F.lit(0.0)).alias("score"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the latest document (largest id) as the one to keep."""
    return find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
