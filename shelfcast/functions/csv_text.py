"""Column expressions for splitting CSV text into lines and fields.

Spark's CSV reader binds columns by position and needs one schema for all files. Branch stores can reorder
and add columns, so lines are split here and columns are resolved by header name downstream.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?+[^,]*+)'
_FIRST_LINE = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED_PART = rf'\A"({_INSIDE_QUOTES})"?'


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines. Every LF or CRLF ends a line, even inside quotes."""
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.array_remove(F.split(body, r"\r?\n"), "")


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or null, without splitting the rest of the file."""
    return F.nullif(F.regexp_extract(text, _FIRST_LINE, 1), F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into fields, removing CSV quoting but otherwise leaving values unchanged."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"')
    )
    return F.concat(unescaped, F.regexp_replace(field, _QUOTED_PART, ""))
