"""Word tokenization as Column expressions, with an equivalent helper for Python map functions."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, collate, lit, lower, replace, split

# The only token delimiters are space, tab, line feed, carriage return and form feed.
SEPARATOR_PATTERN = "[ \t\n\r\f]+"
# Words excluded from all word counts.
STOP_WORDS = ("the", "to")


def lower_case_tokens(text: Column) -> Column:
    """Split text into non-empty lowercase tokens."""
    # Without the collation, the result would depend on the locale of the executor's JVM.
    lowercase_text = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return array_remove(split(lowercase_text, SEPARATOR_PATTERN), "")


def remove_commas(token: Column) -> Column:
    """Remove all commas from a token. A comma-only token becomes an empty string."""
    return replace(token, lit(","), lit(""))


def split_words(text: str, stop_words: Collection[str] = STOP_WORDS) -> list[str]:
    """Tokenize a string like the Column expressions above, keeping order and dropping stop words."""
    words = [
        token.replace(",", "")
        for token in re.split(SEPARATOR_PATTERN, text.lower())
        if token
    ]
    return [word for word in words if word not in stop_words]
