"""Text sanitization and word tokenization shared by all operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgraft.functions.names import column

# Words are delimited by ASCII whitespace only, so a non-breaking space is part of a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(column_name).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in a text."""
    return F.size(words(text)).cast("long")
