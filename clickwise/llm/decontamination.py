"""Benchmark passages in training texts, found through a positional inverted index.

The index holds a posting ``(term, row, pos)`` for every place in the corpus of
every term that benchmark items use, and one posting with the length of each
document.  It is stored in the checkpoint folder.  Items are cut into windows of
ten consecutive words; a shorter item is one window.  For each window the
postings of its two rarest terms are shifted by the terms' offsets and
intersected, and the places that remain are checked against the postings of all
its words.  Places where the whole window stands are exact matches; those where
only the rare terms stand at their distance are proximity matches.

Texts and items that are NULL or have no words match nothing.  Items with equal
windows all count.  Repeated documents are matched each; an item without an id
marks words but is not listed.  Only the columns named in ``keep`` are returned
beside the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import NON_WORD, ascii_lower, words
from clickwise.operators.dimensions import broadcast_if_small
from clickwise.storage import stored

WINDOW = 10
#: How many of a window's rarest terms are intersected before its other words are checked.
LEADING_TERMS = 2
#: The term of the postings that hold document lengths.
LENGTH = ""


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, window, terms)``: one row for each window of each item."""
    terms = F.transform(words(F.col("text"), NON_WORD), ascii_lower)
    width = F.least(F.size("_w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("_w") - width + 1)
    return (
        items.select("item_id", terms.alias("_w"))
        .where(F.size("_w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_w", i, width))).alias("terms"))
        .select("item_id", F.xxhash64(F.array_join("terms", " ")).alias("window"), "terms")
    )


def build_index(docs: DataFrame, terms: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Store and return the postings of ``terms`` (one column ``term``) in ``docs``."""
    spark = docs.sparkSession
    wanted = terms.union(spark.range(1).select(F.lit(LENGTH).alias("term")))
    is_length = F.col("_word") == LENGTH
    postings = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("_doc"), "text")
        .select("row", "_doc", F.posexplode(F.concat(words(F.col("text"), NON_WORD), F.array(F.lit(LENGTH)))).alias("pos", "_word"))
        .select("row", "pos", ascii_lower(F.col("_word")).alias("term"), F.when(is_length, F.col("_doc")).alias("doc"))
        .join(broadcast_if_small(wanted), "term")
    )
    return stored(postings, "positional-index")


def _all_set(bits: Column, width: Column) -> Column:
    return bits == F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def find_places(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Store and return ``(row, window, start, width, exact)``: where windows or their rarest terms stand.

    ``windows`` has one row for each distinct ``window`` with its ``terms``.
    """
    postings = index.where(F.col("term") != LENGTH).select("term", "row", "pos")
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    leading = (
        windows.select("window", F.size("terms").alias("width"), F.posexplode("terms").alias("offset", "term"))
        .join(frequency, "term")
        .groupBy("window", "width", "term")
        .agg(F.min("offset").alias("offset"), F.first("n").alias("n"))
        .groupBy("window", "width")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("n", "term", "offset"))), 1, LEADING_TERMS).alias("rarest"))
        .select("window", "width", F.size("rarest").alias("leads"), F.posexplode("rarest").alias("lead", "_t"))
        .select("window", "width", "leads", "lead", "_t.term", "_t.offset")
    )
    aligned = (
        postings.join(broadcast_if_small(leading), "term")
        .select("row", "window", "width", "leads", "lead", (F.col("pos") - F.col("offset")).alias("start"))
        .where("start >= 0")
        .groupBy("row", "window", "width", "leads", "start")
        .agg(F.bit_or(_bit(F.col("lead"))).alias("_bits"))
        .where(_all_set(F.col("_bits"), F.col("leads")))
        .select("row", "window", "width", "start")
    )
    wanted = aligned.join(broadcast_if_small(windows), "window").select(
        "row", "window", "width", "start", F.posexplode("terms").alias("_k", "term")
    )
    wanted = wanted.withColumn("pos", F.col("start") + F.col("_k"))
    places = (
        wanted.join(postings.withColumn("_there", F.lit(True)), ["row", "pos", "term"], "left")
        .groupBy("row", "window", "width", "start")
        .agg(F.bit_or(F.when(F.col("_there"), _bit(F.col("_k"))).otherwise(F.lit(0).cast("long"))).alias("_bits"))
        .select("row", "window", "start", "width", _all_set(F.col("_bits"), F.col("width")).alias("exact"))
    )
    return stored(places, "passages")


def find_contamination(
    docs: DataFrame, items: DataFrame, keep: Sequence[str] = ("doc_id",), window: int = WINDOW
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, ``item_ids``, ``n_near`` (proximity matches) and ``contaminated``."""
    of_items = stored(item_windows(items, window), "item-windows")
    windows = of_items.groupBy("window").agg(F.first("terms").alias("terms"))
    index = build_index(docs, windows.select(F.explode("terms").alias("term")).distinct(), keep)
    places = find_places(index, windows)

    exact = places.where("exact")
    hits = (
        exact.select("row", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("width") - 1)).alias("pos"))
        .distinct()
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    found = (
        exact.select("row", "window")
        .distinct()
        .join(broadcast_if_small(of_items.select("window", "item_id").distinct()), "window")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    near = places.where("not exact").groupBy("row").agg(F.count(F.lit(1)).alias("n_near"))
    zero = F.lit(0).cast("long")
    return (
        index.where(F.col("term") == LENGTH)
        .select("row", "doc", F.col("pos").cast("long").alias("n_words"))
        .join(hits, "row", "left")
        .join(found, "row", "left")
        .join(near, "row", "left")
        .select(
            "doc.*",
            "n_words",
            F.coalesce("n_hit", zero).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("n_near", zero).alias("n_near"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain a passage of a benchmark item."""
    marked = docs.withColumn("_text", F.xxhash64("text"))
    found = find_contamination(marked, items, keep=("doc_id", "_text")).where("contaminated")
    found = broadcast_if_small(found.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_found")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_found"))
    return marked.join(found, same, "left_anti").drop("_text")
