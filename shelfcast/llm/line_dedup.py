"""Removing repeated and nearly repeated lines across a whole corpus. DataFrame operations only.

Lines meet as hashes. Their texts are compared only where they share a bucket, and documents are rewritten from lists
of line numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import doc_key, doc_text, join_decisions
from shelfcast.llm.line_groups import LineSimilarityConfig, group_similar_lines
from shelfcast.llm.line_simhash import (
    WORD_PATTERN,
    normalized_words,
    simhash,
    word_hashes,
)
from shelfcast.storage.scratch import broadcast_if_small, materialize

# A normalised line is identified by its SimHash together with a hash of its words in order.
LINE_KEY_COLUMNS = ["fingerprint", "digest"]


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """One row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed` and `removed_lines`, from 0.

    Lines end at line feeds and are normalised to their lower-case words. Equal forms, and forms that
    `similarity` links directly or in a chain, make a group, of which only the first occurrence by `doc_id` and
    line number stays, also within one document. Lines without letters or digits always stay, and what stays is
    not altered. A null text stays null and has no lines. Repeated rows count as one document.
    """
    return _apply_line_removals(docs.select("doc_id", "text"), similarity).select(
        "key.doc_id",
        "text",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """The input's rows and columns with the texts of `dedup_lines`. A document that loses all its words goes."""
    rewritten = _apply_line_removals(docs, similarity).filter("emptied IS NOT TRUE")
    return rewritten.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _apply_line_removals(
    docs: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    rows = join_decisions(
        docs, _find_lines_to_remove(docs, similarity), "left"
    ).withColumns(
        {
            "lines": _split_lines(F.col("row.text").cast("string")),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )
    kept_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    remainder = F.array_join(
        F.transform(kept_numbers, lambda number: F.col("lines")[number]), "\n"
    )
    return rows.withColumn(
        "text",
        F.when(F.size("removed_lines") > 0, remainder).otherwise(F.col("row.text")),
    )


def _find_lines_to_remove(
    docs: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """For each document that loses lines: its `key`, the `removed_lines`, and whether it is `emptied`."""
    occurrences = _explode_lines(docs.select(doc_key(), doc_text()))
    forms = _aggregate_distinct_lines(occurrences)
    grouped = materialize(
        group_similar_lines(forms, similarity).select(
            *LINE_KEY_COLUMNS, "first", "component"
        )
    )
    keepers = materialize(
        grouped.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    outranked = (
        grouped.join(keepers, "component")
        .filter("first != keeper")
        .select(*LINE_KEY_COLUMNS, "keeper")
    )
    repeated = forms.filter("count > 1").select(
        *LINE_KEY_COLUMNS, F.col("first").alias("keeper")
    )
    contested = materialize(
        repeated.union(outranked)
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(F.min("keeper").alias("keeper"))
    )
    removed = occurrences.join(broadcast_if_small(contested), LINE_KEY_COLUMNS).filter(
        "place != keeper"
    )
    numbers = F.array_sort(F.collect_set("place.line_no")).alias("removed_lines")
    per_document = removed.groupBy("place.key", "n_worded").agg(numbers)
    return materialize(
        per_document.selectExpr(
            "key", "removed_lines", "size(removed_lines) = n_worded AS emptied"
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Every line that has words: its form and `text`, its `place` in the corpus, and how many its document has."""
    split = texts.select("key", _split_lines(F.col("text")).alias("lines"))
    counted = split.withColumn(
        "n_worded", F.size(F.filter("lines", lambda line: line.rlike(WORD_PATTERN)))
    )
    lines = counted.select(
        "key", "n_worded", F.posexplode_outer("lines").alias("line_no", "line")
    )
    lines = lines.withColumn("words", normalized_words(F.col("line")))
    hashed = lines.withColumn("hashes", word_hashes(F.col("words"))).select(
        F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key", "line_no").alias(
            "place"
        ),
        "n_worded",
        simhash(F.col("hashes")).alias("fingerprint"),
        F.when(F.size("words") > 0, F.xxhash64("words")).alias("digest"),
        F.array_join("words", " ").alias("text"),
    )
    # Filtering before the write would be pushed below the projections, and normalise every line twice.
    return materialize(hashed).filter("digest IS NOT NULL")


def _aggregate_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Each distinct form with its `first` place, its `count`, its `text` and `length`, and a unique `node` number."""
    forms = occurrences.groupBy(*LINE_KEY_COLUMNS).agg(
        F.min("place").alias("first"),
        F.count("*").alias("count"),
        F.first("text").alias("text"),
    )
    return materialize(
        forms.withColumns(
            {"length": F.length("text"), "node": F.monotonically_increasing_id()}
        )
    )
