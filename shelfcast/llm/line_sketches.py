"""Character-based bucket keys for finding lines within a small edit distance, using only DataFrame operations.

Short lines are keyed by every deletion variant within their edit limit, which gives no false negatives.
Longer lines are keyed by pairs of character n-grams that are adjacent in hash order (bottom-k MinHash with bands of
two). This can miss similar pairs, mainly when edits are spread across most of their words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.line_simhash import UTF32_BYTES, allowed_edits, evaluate_once

# Minimum length of the longer line -> n-gram size. Long unrelated lines share too many short n-grams.
NGRAM_SIZES = {20: 4, 40: 5, 80: 6, 160: 8}


def assign_deletion_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return `node`, `length` and `bucket` for lines too short for n-grams. Similar lines always share a bucket."""

    def expand_variants(variants: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(variants, _deletion_variants)))

    deletion_steps = F.array_repeat(
        F.lit(0), allowed_edits(F.col("length"), F.col("length"), min_similarity)
    )
    variants = F.aggregate(
        deletion_steps, F.array("text").cast("array<string>"), expand_variants
    )
    short_lines = lines.filter(F.col("length") < min(NGRAM_SIZES))
    exploded_df = short_lines.select(
        "node", "length", F.explode(variants).alias("remnant")
    )
    return exploded_df.select("node", "length", F.xxhash64("remnant").alias("bucket"))


def assign_ngram_buckets(
    lines: DataFrame, min_similarity: float, sketch_size: int
) -> DataFrame:
    """Return `node`, `length`, `bucket` and the positions of the bucket's two n-grams in the line (`early`, `late`)."""
    sized_df = lines.select(
        "node", "length", "text", F.explode(_ngram_sizes(min_similarity)).alias("size")
    )
    hashed_df = sized_df.select(
        "node", "length", _ngram_hashes(F.col("text"), F.col("size")).alias("grams")
    )
    sketch_df = hashed_df.withColumn(
        "sketch", F.slice(F.sort_array(F.array_distinct("grams")), 1, sketch_size)
    )
    # A non-outer explode would add a filter on the sketch, causing it to be computed twice.
    exploded_df = sketch_df.select(
        "*", F.posexplode_outer("sketch").alias("rank", "gram")
    )
    band = F.col("gram"), F.col("sketch")[(F.col("rank") + 1) % F.size("sketch")]
    positions = [F.array_position("grams", ngram).cast("int") for ngram in band]
    early = F.least(*positions).alias("early")
    late = F.greatest(*positions).alias("late")
    return exploded_df.select(
        "node",
        "length",
        F.xxhash64(*band, positions[0] < positions[1]).alias("bucket"),
        early,
        late,
    )


def _deletion_variants(text: Column) -> Column:
    """Return every single-character deletion of the text, plus the text itself."""
    length = F.length(text)
    return F.transform(
        F.sequence(F.lit(1), length + 1), lambda pos: F.overlay(text, F.lit(""), pos, 1)
    )


def _ngram_hashes(text: Column, size: Column) -> Column:
    """Hash every character n-gram of length `size`, after padding the text with a space at each end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.length(padded) - size, F.lit(0)) * UTF32_BYTES + 1,
        F.lit(UTF32_BYTES),
    )
    # A fixed-width encoding allows slicing an n-gram without scanning from the start of the line.
    return evaluate_once(
        F.encode(padded, "UTF-32"),
        lambda encoded: F.transform(
            starts, lambda start: F.xxhash64(encoded.substr(start, size * UTF32_BYTES))
        ),
    )


def _ngram_sizes(min_similarity: float) -> Column:
    """Return the n-gram sizes for the line's own length and for any longer lines it could match."""
    length, sizes = F.col("length"), []
    for (start, size), end in zip(NGRAM_SIZES.items(), [*list(NGRAM_SIZES)[1:], 2**31]):
        within_edit_limit = start - length <= allowed_edits(
            length, F.lit(start), min_similarity
        )
        sizes.append(F.when(within_edit_limit & (length < end), size))
    return F.array_compact(F.array(*sizes))
