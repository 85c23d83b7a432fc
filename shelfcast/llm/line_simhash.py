"""Column expressions for line normalization, SimHash fingerprints and edit similarity."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BITS = 63
# Counter widths that divide the fingerprint evenly: narrow for per-chunk subtotals, wider for per-line totals.
NARROW_WIDTH = 3
TOTAL_WIDTHS = (9, 21, 63)
NARROW_CAPACITY = 2**NARROW_WIDTH - 1
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
UTF32_BYTES = 4
MAX_SEGMENT_CHARACTERS = 8
# Below this range the exact distance is cheaper than its bounds. Above it, segments can shift far enough to match
# by chance.
MIN_SCREENED_EDITS, MAX_SCREENED_EDITS = 32, 1_000


def normalized_words(line: Column) -> Column:
    """Extract the line's lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(line), F.lit(WORD_PATTERN), 0)


def word_hashes(words: Column) -> Column:
    """Return the distinct word hashes, so that frequent words do not make unrelated lines look similar."""
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def simhash(hashes: Column) -> Column:
    """Compute a SimHash in which each of the low 63 bits is 1 if it is set in more than half of the hashes.

    Counters are packed into a bigint so that one addition counts many bit positions. Hashes are summed in chunks of
    seven using narrow counters, then the subtotals are summed in the narrowest counters that fit the hash count.
    """
    n_hashes = F.size(hashes)
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(n_hashes, F.lit(1)), F.lit(NARROW_CAPACITY)
    )

    def sum_chunks(chunks: Column, shift: int) -> Column:
        return F.transform(
            chunks,
            lambda chunk: _sum_masked_bits(
                chunk, F.lit(shift), _counter_lsb_mask(NARROW_WIDTH)
            ),
        )

    def majority_vote(subtotals: Column) -> Column:
        *narrower_widths, max_width = TOTAL_WIDTHS
        result = _majority_bits(subtotals, n_hashes, max_width)
        for width in reversed(narrower_widths):
            result = F.when(
                n_hashes < 2**width, _majority_bits(subtotals, n_hashes, width)
            ).otherwise(result)
        return result

    chunks = F.transform(
        chunk_starts, lambda start: F.slice(hashes, start, NARROW_CAPACITY)
    )
    return evaluate_once(
        evaluate_once(
            chunks,
            lambda col: F.array(
                *(sum_chunks(col, shift) for shift in range(NARROW_WIDTH))
            ),
        ),
        majority_vote,
    )


def allowed_edits(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    """Return the maximum edit distance for which 1 - distance / longer length is at least `min_similarity`."""
    return F.floor((1 - min_similarity) * F.greatest(length, other_length) + 1e-9).cast(
        "int"
    )


def is_edit_similar(text: Column, other: Column, min_similarity: float) -> Column:
    """Check whether the character edit distance between two normalized lines is within `allowed_edits`.

    Short lines are compared directly. For longer lines, the unmatched segment count gives a lower bound and the
    word-by-word distance an upper bound. The exact distance is computed only when both are inconclusive, after
    stripping common leading and trailing words.
    """
    max_edits = allowed_edits(F.length(text), F.length(other), min_similarity)
    words = F.split(text, " "), F.split(other, " ")

    def is_trimmed_similar(trimmed: Column) -> Column:
        texts = (
            F.array_join(F.array_append(trimmed[side], ""), " ") for side in (0, 1)
        )
        return F.call_function("levenshtein", *texts, max_edits) >= 0

    trimmed = evaluate_once(
        evaluate_once(F.array(*words), _strip_common_prefix_and_reverse),
        _strip_common_prefix_and_reverse,
    )

    def is_within_limit(limit: Column) -> Column:
        is_candidate = (limit > MAX_SCREENED_EDITS) | (
            count_unmatched_segments(text, other, min_similarity) <= limit
        )
        bounded_match = is_candidate & (
            (_wordwise_edit_distance(*words) <= limit)
            | evaluate_once(trimmed, is_trimmed_similar)
        )
        direct_match = F.call_function("levenshtein", text, other, limit) >= 0
        return F.when(limit < MIN_SCREENED_EDITS, direct_match).otherwise(bounded_match)

    return evaluate_once(max_edits, is_within_limit)


def count_unmatched_segments(
    text: Column, other: Column, min_similarity: float
) -> Column:
    """Split `text` into consecutive segments and count those not found in `other` within the allowed shift.

    An edit breaks at most one segment, so similar lines have at most `allowed_edits` unmatched segments. In unrelated
    lines nearly all segments are unmatched, which exceeds that limit. The search window accounts for the edits needed
    both to shift a segment and to realign the line ends.
    """
    segment_size = max(
        math.ceil(1 / max(1 - min_similarity, 1 / MAX_SEGMENT_CHARACTERS) - 1e-9) - 1, 1
    )
    step = segment_size * UTF32_BYTES
    max_edits = allowed_edits(F.length(text), F.length(other), min_similarity)
    max_left_shift = F.shiftright(max_edits + F.length(text) - F.length(other), 1)
    # Segments start at the last byte of their first character, because its other bytes are mostly zero.
    starts = F.sequence(
        F.lit(UTF32_BYTES),
        F.greatest(F.length(text) - segment_size + 1, F.lit(1)) * UTF32_BYTES,
        F.lit(step),
    )
    encoded = F.struct(
        F.encode(text, "UTF-32").alias("text"),
        F.encode(F.concat(F.repeat(F.lit(" "), max_left_shift), other), "UTF-32").alias(
            "other"
        ),
        ((max_edits + segment_size) * UTF32_BYTES).alias("reach"),
    )

    def is_unmatched(pair: Column, start: Column) -> Column:
        segment = pair["text"].substr(start, F.lit(step - UTF32_BYTES + 1))
        return ~F.contains(pair["other"].substr(start, pair["reach"]), segment)

    n_unmatched = evaluate_once(
        encoded,
        lambda pair: F.size(F.filter(starts, lambda start: is_unmatched(pair, start))),
    )
    return F.least(n_unmatched, F.floor(F.length(text) / segment_size))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two word arrays and reverse each."""
    matches = F.array_append(
        F.zip_with(pair[0], pair[1], lambda word, other: word.eqNullSafe(other)), False
    )
    return evaluate_once(
        F.array_position(matches, False).cast("int"),
        lambda start: F.transform(
            pair, lambda words: F.reverse(F.slice(words, start, F.size(words)))
        ),
    )


def _wordwise_edit_distance(words: Column, other_words: Column) -> Column:
    def word_distance(word: Column, other: Column) -> Column:
        distance = F.coalesce(
            F.levenshtein(word, other), F.length(F.coalesce(word, other)) + 1
        )
        return F.when(word == other, 0).otherwise(distance)

    return _sum_over(F.zip_with(words, other_words, word_distance), lambda cost: cost)


def _counter_lsb_mask(width: int) -> int:
    """Return a mask with the least significant bit of each packed counter set."""
    return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, width))


def _sum_over(values: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda acc, value: acc + func(value)
    )


def _sum_masked_bits(values: Column, shift: Column, mask: int) -> Column:
    return _sum_over(
        values,
        lambda value: F.call_function("shiftright", value, shift).bitwiseAND(mask),
    )


def _majority_bits(subtotals: Column, n_hashes: Column, width: int) -> Column:
    """Compute the majority vote per bit position. Each counter is biased so a majority carries into its top bit."""
    bias = (2 ** (width - 1) - 1 - F.shiftright(n_hashes, 1)).cast(
        "bigint"
    ) * _counter_lsb_mask(width)

    def bits_at(shift: Column, offset: Column) -> Column:
        totals = bias + _sum_masked_bits(
            subtotals[shift], offset, NARROW_CAPACITY * _counter_lsb_mask(width)
        )
        return F.call_function(
            "shiftleft",
            F.shiftright(totals, width - 1).bitwiseAND(_counter_lsb_mask(width)),
            shift + offset,
        )

    shifts = F.expr(f"sequence(0, {NARROW_WIDTH - 1})")
    offsets = F.expr(f"sequence(0, {width - 1}, {NARROW_WIDTH})")
    return _sum_over(
        shifts, lambda shift: _sum_over(offsets, lambda offset: bits_at(shift, offset))
    )
