"""Spelling variants: words one edit apart, and the commoner spelling that each may stand for.

Words are compared along a sorted list.  The edit matrix of a word against the next
one keeps its rows as far as that shares its first letters with the one before.
Only three cells of a row can hold at most one edit.  Once all of them hold more,
no word with these first letters is near, and the scan goes on behind them.

Two words one edit apart share the first or the last half of their letters.  So a
list holds the words that share such a half, and many lists are scanned at once.
Only different words are in a list, so frequent ones don't make it longer.

NULL and empty words count as no words.  Ties go to the word that comes first in
code-point order.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import ascii_lower
from clickwise.storage import fresh_dir

#: Shorter words are near too many others to tell a slip from another word.
LEAST_LETTERS = 5
#: Rarer words are left out.
LEAST_COUNT = 3
#: How many times as common as a word its form has to be.
RATIO = 2


def letter_runs(text: Column) -> Column:
    """The longest runs of letters A to Z and À to ÿ, with A to Z in lower case; none for NULL."""
    runs = F.array_remove(F.split(ascii_lower(text), "[^a-zÀ-ÿ]+"), "")
    return F.coalesce(runs, F.array().cast("array<string>"))


def count_words(words: DataFrame) -> DataFrame:
    """``(word, n)`` for the words of the column ``word`` that are long and common enough."""
    kept = words.where(F.char_length("word") >= LEAST_LETTERS)
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_places(letters: np.ndarray, lengths: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of words one edit apart, the first word before the second.

    ``letters`` has a row for each word, ending in two zeros at least; the rows are
    sorted and differ.  ``shared`` tells how many first letters a word shares with
    the one before, -1 where a new list begins, and ends in -1.  All words scan the
    rest of their lists side by side.
    """
    fewer = np.arange(1, len(shared) + 1)
    fewer[-1] = len(shared) - 1
    while (longer := (shared[fewer] >= shared) & (shared >= 0)).any():
        fewer[longer] = fewer[fewer[longer]]
    # Cells of each row: the word's letters less one, as many, and one more.  Against itself, a word needs no edit.
    rows = np.empty((*letters.shape, 3), np.uint8)
    rows[:] = (1, 0, 1)
    word, other = np.arange(len(letters)), np.arange(1, len(letters) + 1)
    depth = shared[other]
    found = [(word[:0], word[:0])]
    while (open_ := depth >= 0).any():
        word, other, depth = word[open_], other[open_], depth[open_]
        letter = letters[other, depth]
        less, same, more = rows[word, depth].T
        less = np.minimum(less + (letter != letters[word, depth - 1]), same + 1)
        same = np.minimum(np.minimum(same + (letter != letters[word, depth]), more + 1), less + 1)
        more = np.minimum(more + (letter != letters[word, depth + 1]), same + 1)
        depth = depth + 1
        cells = np.stack((less, same, more), axis=1)
        rows[word, depth] = cells
        over, whole = cells.min(axis=1) > 1, depth == lengths[other]
        at = lengths[word] - depth + 1
        near = whole & (at >= 0) & (at <= 2)
        near[near] = cells[near, at[near]] <= 1
        found.append((word[near], other[near]))
        # On to the next word, or behind all that share the letters so far.
        on = over | whole
        following, limit = other[on] + 1, np.where(over[on], depth[on], letters.shape[1])
        while (alike := shared[following] >= limit).any():
            following[alike] = fewer[following[alike]]
        other[on], depth[on] = following, shared[following]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _near_in_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """The near words within lists of words of almost equal length, both ways."""
    shorter = int(rows["shorter"].iat[0])
    half, width = shorter // 2, shorter + 3
    words, lengths = rows["letters"].to_numpy(), rows["letters"].map(len).to_numpy()
    letters = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), "<u4").reshape(-1, width)
    shared = np.full(len(rows) + 1, -1)
    shared[1:-1] = (letters[1:] != letters[:-1]).argmax(axis=1)
    backwards = rows["backwards"].to_numpy()
    shared[1:-1][(shared[1:-1] < half) | (backwards[1:] != backwards[:-1])] = -1
    a, b = near_places(letters, lengths, shared)
    # Longer pairs belong to other lists, and pairs that also share their first half to the lists of that.
    kept = np.minimum(lengths[a], lengths[b]) == shorter
    both = backwards[a].copy()
    for i in range(1, half + 1):
        both &= letters[a, lengths[a] - i] == letters[b, lengths[b] - i]
    a, b = a[kept & ~both], b[kept & ~both]
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    back = backwards[a]
    near = pd.DataFrame({"word": words[a], "near": words[b], "near_n": rows["n"].to_numpy()[b]})
    near.loc[back, ["word", "near"]] = near.loc[back, ["word", "near"]].map(lambda w: w[::-1])
    return near


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_near_in_lists`` for each length; its rows follow one another, perhaps over several batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        for shorter, rows in batch.groupby("shorter", sort=True):
            if rest and rest[0]["shorter"].iat[0] != shorter:
                yield _near_in_lists(pd.concat(rest, ignore_index=True))
                rest = []
            rest.append(rows)
    if rest:
        yield _near_in_lists(pd.concat(rest, ignore_index=True))


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each word of ``(word, n)``, which has each word once, all words one edit apart."""
    length = F.char_length("word")
    lists = (
        counts.where("word != ''")
        .select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
        .select("n", "shorter", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("letters"))
    )
    half = F.substring("letters", F.lit(1), F.floor(F.col("shorter") / 2).cast("int"))
    return (
        lists.withColumn("_half", half)
        .repartition("shorter", "backwards", "_half")
        .drop("_half")
        .sortWithinPartitions("shorter", "backwards", "letters")
        .mapInPandas(_near_words, "word string, near string, near_n long")
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms (``word``, ``form``) lead in the end.

    Each step doubles how far a word has come.  A form is at least twice as common
    as its word, so there are few steps.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = fresh_dir(spark, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots.join(further, "root", "left").write.parquet(path)
        roots = spark.read.parquet(path)
        if roots.where("_next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``counts`` (``word``, ``n``; each word once) with the spelling that each word may stand for.

    ``n_near`` counts the words one edit apart.  ``form`` is the commonest of them, if
    it is at least ``RATIO`` times as common as the word, and ``form_n`` its count.
    ``root`` is where following forms ends, the word itself without a form.
    """
    spark = counts.sparkSession
    path = fresh_dir(spark, "word-counts")
    counts.select("word", "n").write.parquet(path)
    counts = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    common = -F.col("_best.less") >= RATIO * F.col("n")
    path = fresh_dir(spark, "spelling-forms")
    counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("_best.near")).alias("form"),
        F.when(common, -F.col("_best.less")).alias("form_n"),
    ).write.parquet(path)
    forms = spark.read.parquet(path)
    roots = _last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
