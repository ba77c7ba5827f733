"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  A budget of more than the source holds first
takes complete epochs of the source; the rest is filled with documents drawn by
Efraimidis and Spirakis' method: each document gets an exponential key divided
by its quality weight, and the smallest keys are taken until their summed sizes
reach the budget.  The keys are hashes of the documents, so a repeated run
draws the same ones.

A source may hold a large share of all documents.  Its running sums are
therefore built in two steps: sums per range of keys, about as many ranges as
documents in each, then running sums inside the ranges.

Documents of a NULL source form a source of their own.  Empty and NULL texts
have size 0 and take no part of a budget.  Repeated rows are documents each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.text import WHITE_SPACE
from clickwise.storage import fresh_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE_SPACE), "")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """A weight from 0.2 to 1 that falls with the share of mark-up and filler symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>=]"))
    return F.coalesce(F.greatest(F.lit(0.2), 1 - 10 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(
    totals: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` to ``totals``, which has one row per ``source`` with its ``source_size``.

    Sources in code-point order, NULL last, get ``weights`` in turn and divide
    ``share`` times all words by them.  No source goes over ``max_epochs``
    times its size; what it can't take is divided among the others.  Once the
    sources are ordered by the level at which they fill up, the final level is
    the highest of the levels that remain after filling each source before it.
    The windows span all sources: one short row each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    cap = F.col("source_size") * F.lit(float(max_epochs))
    full_at = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, everything = full_at.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def earlier(x: str) -> Column:
        return F.coalesce(F.sum(x).over(before), F.lit(0.0))

    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - earlier("_cap")) / (F.sum("_weight").over(everything) - earlier("_weight"))
    return (
        totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("_cap", cap)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_cap", "_full_at", "_level")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``times``, how often the mix takes each document.

    ``docs`` has ``source``, ``size``, ``quality`` (the weight of the draw) and
    ``draw``, a long that is spread evenly and stays with the document.  It is
    stored once in the checkpoint folder, as three passes read it.
    """
    spark = docs.sparkSession
    uniform = (F.pmod(F.col("draw"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    path = fresh_dir(spark, "mix")
    docs = docs.drop("source_size", "target", "times")
    docs.withColumn("_key", -F.log(uniform) / F.col("quality")).write.parquet(path)
    stored = spark.read.parquet(path)

    totals = stored.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(totals, weights, share, max_epochs).withColumns(
        {
            "_epochs": F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)),
            "_ranges": F.ceil(F.sqrt("_docs")),
        }
    )
    targets = targets.withColumnRenamed("source", "_source").drop("_docs")
    ranged = stored.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_range", F.floor((1 - F.exp(-F.col("_key"))) * F.col("_ranges"))
    )

    sums = ranged.groupBy("_source", "_range").agg(F.sum("size").alias("_sum"))
    ahead = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("_source").alias("_s"),
        F.col("_range").alias("_r"),
        F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"),
    )
    inside = Window.partitionBy("_source", "_range").orderBy("_key", "draw").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_ahead") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    left = F.col("target") - F.col("_epochs") * F.col("source_size")
    return (
        ranged.join(sums, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .withColumn("_drawn", (F.col("size") > 0) & (before + F.col("size") / 2 <= left))
        .withColumn("times", (F.col("_epochs") + F.col("_drawn").cast("long")).cast("int"))
        .drop("_key", "_source", "_epochs", "_ranges", "_range", "_s", "_r", "_ahead", "_drawn")
    )


def drawing_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``size``, ``quality`` and ``draw`` that ``mix_sources`` needs."""
    return docs.withColumns(
        {
            "size": word_count(F.col("text")),
            "quality": quality_weight(F.col("text")),
            "draw": F.xxhash64("doc_id", "text"),
        }
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each of ``docs`` as often as the mix takes it, with all columns as they are."""
    carried = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "text", "source")
    mixed = mix_sources(drawing_columns(carried).drop("doc_id", "text"))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("_doc.*")
