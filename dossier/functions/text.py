"""String helpers shared by the catalog operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters of Unicode category Zs (space separators such as
# U+0020, U+00A0 and U+3000); tabs and newlines are not in this category.  The
# anchors are the very start and end of the text (Java's $ would also match
# before a final newline).
_EDGE_SPACE_SEPARATORS = r"\A\p{Zs}+|\p{Zs}+\z"

# A plain ASCII identifier, anchored at the very start and end of the text.
IDENTIFIER_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\z"

_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def strip_space_separators(col: Column) -> Column:
    """Remove Unicode space separators from both ends of a string."""
    return F.regexp_replace(col, _EDGE_SPACE_SEPARATORS, "")


def blank_to_null(col: Column) -> Column:
    """NULL when the string is empty."""
    return F.nullif(col, F.lit(""))


def or_empty(col: Column) -> Column:
    """The string, or '' when NULL."""
    return F.coalesce(col, F.lit(""))


def is_identifier(col: Column) -> Column:
    """True when the whole text is a plain ASCII identifier."""
    return col.rlike(IDENTIFIER_PATTERN)


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character unchanged."""
    return F.translate(col, _LOWER_ASCII, _UPPER_ASCII)


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character unchanged."""
    return F.translate(col, _UPPER_ASCII, _LOWER_ASCII)


def words(col: Column) -> Column:
    """Underscores read as spaces, for search text."""
    return F.replace(col, F.lit("_"), F.lit(" "))


def sql_literal(col: Column) -> Column:
    """A SQL string literal: wrapped in single quotes with each quote doubled; NULL as the word NULL."""
    quoted = F.concat(F.lit("'"), F.replace(col, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(quoted, F.lit("NULL"))


def sql_integer(col: Column) -> Column:
    """A SQL integer literal; NULL as the word NULL."""
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("NULL"))


def id_part(col: Column) -> Column:
    """A part of a composite id, with '_' standing for NULL."""
    return F.coalesce(col, F.lit("_"))


def utc_timestamp(iso_text: Column) -> Column:
    """ISO text as a timestamp with its microseconds, read as UTC unless it names an offset; NULL when it is neither."""
    zoned = F.when(iso_text.rlike(r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"), iso_text).otherwise(F.concat(iso_text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def sql_text(value: str) -> str:
    """A Spark SQL string literal for a fixed text, such as a comment or a location."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
