"""String column expressions. Lengths are measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches Unicode letters, numbers and underscores. Java's \w is ASCII only, and its Unicode variant
# also matches combining marks.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words(text: Column | str) -> Column:
    """Extract words in order. Apostrophes, hyphens and combining marks act as delimiters."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def characters(text: Column | str) -> Column:
    """Split a non-empty string into code points."""
    return F.split(text, "")


def starts_with_ignoring_case(text: Column | str, prefix: str) -> Column:
    """Check for a prefix after lowercasing both strings. The comparison is accent-sensitive."""
    return F.startswith(F.lower(text), F.lit(prefix.lower()))


def split_distinct(text: Column | str, separator: str) -> Column:
    """Split on a literal separator and return the distinct non-empty values, untrimmed."""
    return F.array_distinct(F.array_remove(F.split(text, rf"\Q{separator}\E"), ""))


def escape_line_ends(text: Column | str) -> Column:
    """Replace CR and LF with backslash escapes so that the text fits on one line."""
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit(r"\r")), F.lit("\n"), F.lit(r"\n")
    )


def shown(value: Column, quote: str = "") -> Column:
    """Format a value as an optionally quoted, unescaped string. Null becomes unquoted ``None``."""
    return F.coalesce(
        F.concat(F.lit(quote), value.cast("string"), F.lit(quote)), F.lit("None")
    )
