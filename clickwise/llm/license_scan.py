"""License notices found by an exact set-similarity join of texts with templates.

Templates are short licence phrases and notices.  Their tokens are ordered by
how often they occur in the whole corpus, rarest first.  A text block that holds
the needed share of a template's tokens must hold one of the template's first
few (prefix filter), so only the surroundings of those rare tokens are compared.
Blocks with too few template tokens are skipped (length filter); together they
miss nothing.

Phrases must also stand word for word; notices may miss some of their tokens.
NULL and empty texts have no words and no label.  Repeated rows are scanned
each.  Only the columns named in ``keep`` are returned beside the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import NON_WORD, let, words
from clickwise.storage import fresh_dir


class Template(NamedTuple):
    """A licence's wording; ``containment`` is the share of its tokens a block must hold."""

    label: str
    text: str
    containment: float
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", 1.0, phrase=True),
    Template("apache-2", "apache license version 2", 1.0, phrase=True),
    Template("cc-by-nc", "cc by nc", 1.0, phrase=True),
)

NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", 0.8),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", 0.8),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license", 0.8),
)

PREFIX_SCHEMA = (
    "term string, offset int, label string, phrase boolean, needed int, terms array<string>, wording array<string>"
)


def _template_words(text: Column, vocabulary: Sequence[str]) -> Column:
    """``n_words`` and the places of vocabulary terms, in text order.

    The Kelvin sign is the one other character whose lower case is an ASCII
    letter; it becomes another letter first, so that it matches nothing.
    """

    def placed(word: Column, at: Column) -> Column:
        return F.when(word.isin(*vocabulary), F.struct(word.alias("term"), at.alias("at")))

    return let(
        words(F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u0138"))), NON_WORD),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.array_compact(F.transform(w, placed)).alias("found")),
    )


def _prefixes(templates: Sequence[Template], counts: dict[str, int]) -> list[tuple]:
    """One row for each rare token by which blocks of a template are found."""
    rows = []
    for t in templates:
        wording = t.text.split()
        terms = sorted(set(wording), key=lambda w: (counts.get(w, 0), w))
        needed = math.ceil(t.containment * len(terms) - 1e-9)
        for term in terms[: len(terms) - needed + 1]:
            rows.append((term, wording.index(term), t.label, t.phrase, needed, terms, wording))
    return rows


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Per document: word count, phrase places, labels and the best containment."""
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    path = fresh_dir(spark, "license-terms")
    docs.select(
        F.struct(*keep).alias("_doc"), _template_words(F.col("text"), vocabulary).alias("_w")
    ).select("_doc", "_w.*", F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    stored = spark.read.parquet(path)

    # One row for each vocabulary term at most.
    counts = dict(
        stored.select(F.explode("found.term").alias("term")).groupBy("term").count().collect()
    )
    found_by = _prefixes(templates, counts)
    prefixes = F.broadcast(spark.createDataFrame(found_by, PREFIX_SCHEMA))
    rare, reach = sorted({row[0] for row in found_by}), max(len(t.text.split()) for t in templates)

    def surroundings(hit: Column, i: Column) -> Column:
        """A rare term with the terms around it, so that no row carries a whole text's terms."""
        near = F.slice("found", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1)
        return F.when(hit["term"].isin(*rare), F.struct(hit["term"].alias("term"), hit["at"].alias("at"), near.alias("near")))

    block = F.filter("near", lambda x: F.abs(x["at"] - F.col("at")) < F.size("wording"))
    start = F.col("at") - F.col("offset")
    verbatim = F.forall(
        F.transform("wording", lambda w, k: F.struct(w.alias("w"), (start + k).alias("at"))),
        lambda x: F.exists("_block", lambda y: (y["term"] == x["w"]) & (y["at"] == x["at"])),
    )
    candidates = (
        stored.where(F.size("found") > 0)
        .select("_row", F.explode(F.array_compact(F.transform("found", surroundings))).alias("_hit"))
        .select("_row", "_hit.*")
        .join(prefixes, "term")
        .withColumn("_block", block)
        .where(F.size("_block") >= F.col("needed"))
        .withColumn("_shared", F.size(F.array_intersect("terms", F.col("_block.term"))))
        .where(F.col("_shared") >= F.col("needed"))
        .where(~F.col("phrase") | verbatim)
        .select("_row", "label", "phrase", start.cast("long").alias("_start"), (F.col("_shared") / F.size("terms")).alias("_share"))
    )
    place = F.when(F.col("phrase"), F.col("_start"))
    matches = candidates.groupBy("_row").agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("_share").alias("score"),
    )

    def joined(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias(labels)

    return stored.drop("found").join(matches, "_row", "left").select(
        "_doc.*",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        joined("base_labels"),
        joined("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
