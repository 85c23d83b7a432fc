"""Strict parsers for raw string columns. Each returns null for malformed values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
CODE_PATTERN = r"\A\d{1,18}\z"
NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
# The date and the time must each use either all of their separators or none.
TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)T(\d\d)(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including the tabs and no-break spaces that `trim` keeps."""
    return F.btrim(text, F.lit(WHITESPACE))


def lower_case(text: Column) -> Column:
    """Lowercase text. ASCII bypasses `lower`, whose first call takes seconds per executor to build Unicode tables."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Check whether the text is non-empty but cannot be parsed by `parse_day`."""
    return (text != "") & parse_day(text).isNull()


def parse_code(text: Column) -> Column:
    """Parse an item or category code of 1 to 18 digits."""
    return F.when(text.rlike(CODE_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and an optional fractional part."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. A UTC offset is required, so the session time zone has no effect."""
    normalized = F.regexp_replace(text, TIMESTAMP_PATTERN, "$1-$3-$4T$5:$7:$8.$9$10")
    with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00."))
    return F.when(text.rlike(TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
