"""Counts, rounding and ratios that are deterministic regardless of Spark's summation order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS_PER_KG = 1000
ROW_WEIGHT_COLUMN = "_stands_for"


def round_to_grams(kg: Column) -> Column:
    """Round a weight in kg to the nearest gram, so that offsetting amounts net to exactly 0."""
    return F.round(kg, 3)


def sum_grams(kg: Column) -> Column:
    """Sum weights as whole grams. Integer-valued doubles sum exactly, regardless of order."""
    return F.sum(F.rint(kg * GRAMS_PER_KG))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def round_for_display(value: Column, decimals: int) -> Column:
    """Round half to even, first removing floating-point error that would otherwise break ties."""
    return F.bround(F.round(value, 9), decimals)


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Count rows matching the optional `condition`, weighted by `ROW_WEIGHT_COLUMN` if `df` has it."""
    weight = F.col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in df.columns else F.lit(1)
    return F.coalesce(
        F.sum(weight if condition is None else F.when(condition, weight)), F.lit(0)
    )
