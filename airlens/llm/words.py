"""The one definition of a word that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: space, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"

_BLANK_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; empty for a NULL or blank text."""
    trimmed = F.trim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _BLANK_RUN)) \
        .otherwise(F.array().cast("array<string>"))
