"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

from clickwise.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f for w, f in form.items() if f and counts[f] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def found_variants(counts) -> list[tuple]:
    columns = ("word", "n", "n_near", "form", "form_n", "root")
    return [tuple(r) for r in spelling_variants.spelling_variants(counts).select(*columns).collect()]


def test_dense_words_match_all_pairs(spark):
    chance, counts = random.Random(8), {}
    # Made-up words of few letters, so that most have neighbours, ties and chains of forms.
    for length, letters in ((1, "abc"), (2, "abc"), (5, "abc"), (6, "ab"), (7, "aéÿ"), (12, "ab"), (300, "a")):
        for _ in range(150):
            counts["".join(chance.choices(letters, k=length + chance.randrange(2)))] = 2 ** chance.randrange(9)
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = found_variants(rows)
    assert len(found) == len(counts)
    assert set(found) == plain_variants(counts)


def test_counts_leave_out_short_and_rare_words(spark):
    words = ["house"] * 3 + ["hous"] * 9 + ["mouse"] * 2 + [None, ""] * 5
    found = spelling_variants.count_words(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert [tuple(r) for r in found.collect()] == [("house", 3)]


def test_letter_runs(spark):
    texts = [("Don't STOP ÀÉ-été×ß, İx 12a",), ("",), (None,), (" 7 ",)]
    runs = spark.createDataFrame(texts, "text string").select(spelling_variants.letter_runs("text").alias("runs"))
    assert [r.runs for r in runs.collect()] == [["don", "t", "stop", "ÀÉ", "été×ß", "x", "a"], [], [], []]


def test_no_words(spark):
    assert found_variants(spark.createDataFrame([], "word string, n long")) == []
    assert found_variants(spark.createDataFrame([("", 3), (None, 3)], "word string, n long").where("word != ''")) == []
