"""Column expressions for words, shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII white space: what separates whole words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Runs of ASCII characters that are neither letters nor digits; all other characters form words.
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where a lambda uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column, separator: str) -> Column:
    """The pieces of ``text`` between runs of ``separator``; none for NULL or empty text."""
    return F.coalesce(F.array_remove(F.split(text, separator), ""), F.array().cast("array<string>"))


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and every other character as it is."""
    low = F.lower(word)
    return (
        F.when(low == word, word)
        .when(F.octet_length(word) == F.char_length(word), low)
        .otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))
    )
