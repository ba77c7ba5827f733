"""Quality rules: a table of thresholds compiled into one projection.

Each document gets a few counts (words, characters, symbols, repeated lines and
repeated passages) and ratios of them.  ``RULES`` states the range allowed for
each ratio; a document is kept if it passes the basic checks and every rule.
Everything is a column expression, so a plan has one scan and no shuffle.

NULL and empty texts have no words, all counts are 0, and they fail the basic
checks.  Repeated rows get the same verdict each.  Other columns pass through;
a column named like one of the results is replaced.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import WHITE_SPACE, let, words


class Rule(NamedTuple):
    """Documents whose ``measure`` lies outside ``least`` to ``most`` are rejected."""

    measure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", 0.0, 0.25),
    Rule("stop_word_ratio", 0.04, 0.95),
    Rule("repeated_line_ratio", 0.0, 0.5),
)

#: Very common words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "au", "aux", "avec", "ce", "dans", "des", "du", "elle", "est", "et", "il", "la", "le", "les", "ne", "par", "pas",
    "pour", "que", "qui", "sur", "un", "une",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
    "al", "con", "de", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 20
#: Words of a passage that counts as repeated when it stands twice in a text.
PASSAGE = 8
MAX_REPEATED_PERCENT = 30


def _words_in_repeated_passages(found: Column) -> Column:
    """How many words lie in passages of ``PASSAGE`` words that occur more than once.

    Hashes of 2, 4 and 8 consecutive words are built from each other.  Only
    where two are equal are they sorted to find the places; the covered words
    are then summed from the gaps between consecutive places.
    """

    def paired(hashes: Column, distance: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + distance))))

    def covered(passages: Column) -> Column:
        placed = F.array_sort(F.transform(passages, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(
                p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(p, k - 1)["h"]))
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(PASSAGE)), F.lit(PASSAGE))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    single = F.transform(found, lambda w: F.xxhash64(w))
    all_passages = paired(paired(paired(single, 1), 2), 4)
    passages = F.slice(all_passages, F.lit(1), F.greatest(F.size(found) - (PASSAGE - 1), F.lit(0)))
    return let(
        passages,
        lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), covered(p)).otherwise(F.lit(0)),
    )


def _measures(text: Column, found: Column) -> Column:
    """A struct of the counts that rules and reports use."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("new"))).alias("lines"),
        _words_in_repeated_passages(found).cast("long").alias("n_repeat_words"),
        F.size(F.filter(found, lambda w: w.isin(*set(STOP_WORDS)))).alias("stop_words"),
    )


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with the counts, ``base_failed``, one measure per rule and ``kept``."""
    m = F.col("_m")
    n_words = m["n_words"]

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

    measured = docs.withColumn("_m", let(words(F.col(text), WHITE_SPACE), lambda w: _measures(F.col(text), w)))
    measured = measured.withColumns(
        {
            "n_words": n_words,
            "word_chars": m["word_chars"],
            "n_symbols": m["n_symbols"],
            "n_dup_lines": F.coalesce(m["lines"]["all"] - m["lines"]["new"], F.lit(0)).cast("long"),
            "n_repeat_words": m["n_repeat_words"],
            "mean_word_length": ratio(m["word_chars"], n_words),
            "symbols_per_word": ratio(m["n_symbols"], n_words),
            "stop_word_ratio": ratio(m["stop_words"], n_words),
            "repeated_line_ratio": ratio(m["lines"]["all"] - m["lines"]["new"], m["lines"]["all"]),
            "base_failed": (n_words < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words),
        }
    )
    passed = reduce(lambda a, b: a & b, (F.col(r.measure).between(r.least, r.most) for r in rules), F.lit(True))
    return measured.withColumn("kept", ~F.col("base_failed") & passed).drop("_m")
