"""Near duplicates by Order MinHash and banded alignment.

Two texts are near duplicates when their edit similarity is at least 0.8: one
minus the number of words to insert, delete or replace, over the words of the
longer text.  Each text gets ``SKETCHES`` sketches: the ``MINIMA`` smallest hashes
of its pieces, in text order, where a repeated piece counts by its occurrence.
Pieces have three words, in short texts two or one, since there an edit touches a
larger share of them.  A text just above such a limit gets sketches of both
lengths, so that it meets shorter ones.  Texts that share a sketch form a bucket.

Candidate pairs are aligned in rounds.  First each text is compared with one
other, the smallest by checksum in all its buckets, which settles most families
of copies.  Texts linked by similar pairs, directly or through others, form a
class.  In buckets that still hold several classes, each text is then compared
with the one of another class whose words are most like its own, twice over.  The
last round takes every pair that is left: texts of one bucket and different
classes.  Pairs whose word counts alone need too many edits are never aligned.  So
all similar texts that share a sketch end in one class, and a family of any size
gives few pairs per text.  Exact copies are one text throughout.

Two texts that share no sketch are not compared.  At a similarity of 0.8, with
words replaced at random places, about 99 in 100 pairs share one; more alike pairs
hardly ever miss.  Edits spread evenly over a long text leave fewer whole pieces
and can keep more such pairs apart.

NULL texts are in no class but their own.  Texts without words are duplicates
only of equal texts.  Repeated rows are copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.byte_words import mixed, word_hashes
from clickwise.storage import stored

SIMILARITY = 0.8
#: Words in a piece, for texts of at least so many words.
PIECES = {0: 1, 10: 2, 50: 3}
SKETCHES = 40
MINIMA = 2
#: Diagonals tried first; true near duplicates rarely drift further.
NARROW_BAND = 48
#: Counters in the profile of a text's words.
PROFILE = 256
#: Larger buckets are compared in blocks of about so many texts.
BLOCK = 4000
#: Ranks of pieces, and pairs of texts, that are held at once; a single long text or large block may need more.
RANKED, PAIRS = 1 << 16, 1 << 12


def piece_sizes(words: int) -> list[int]:
    """Words in the pieces of a text, for each length that a similar text no longer than it can have."""
    least = math.ceil(SIMILARITY * words - 1e-9)
    return sorted({max(size for limit, size in PIECES.items() if limit <= n) for n in (least, words)})


def order_min_hashes(words: np.ndarray, sketches: int = SKETCHES, minima: int = MINIMA) -> np.ndarray:
    """The sketches of a text given as word hashes; none if it has no words."""
    if not len(words):
        return np.zeros(0, np.int64)
    return np.concatenate([_sketches_of(words, size, sketches, minima) for size in piece_sizes(len(words))])


def _sketches_of(words: np.ndarray, size: int, sketches: int, minima: int) -> np.ndarray:
    """The sketches by pieces of ``size`` words."""
    pieces = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        pieces = pieces * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(pieces)]
    order = np.argsort(pieces, kind="stable")
    ordered = pieces[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    if not first.all():
        place = np.arange(len(ordered))
        pieces[order] += (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64)
    pieces = mixed(pieces)
    found = np.arange(sketches, dtype=np.uint64)
    keys = found * np.uint64(0x2545F4914F6CDD1D)
    step = max(1, RANKED // len(pieces))
    for some in (slice(at, at + step) for at in range(0, sketches, step)):
        for places in _least_places(pieces, keys[some], minima):
            found[some] = found[some] * np.uint64(0x9E3779B97F4A7C15) + pieces[places]
    return (found ^ np.uint64(1 << 63)).view(np.int64)


def _least_places(pieces: np.ndarray, keys: np.ndarray, minima: int) -> np.ndarray:
    """A column for each key: the places of the ``minima`` pieces that it ranks lowest, in text order."""
    if len(pieces) <= minima:
        return np.repeat(np.arange(len(pieces))[:, None], len(keys), axis=1)
    ranked = (pieces ^ keys[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    places = np.empty((minima, len(keys)), np.int64)
    for row in places:
        row[:] = ranked.argmin(axis=1)
        ranked[np.arange(len(keys)), row] = np.iinfo(np.uint64).max
    return np.sort(places, axis=0)


def edits_within(a: list[int], b: list[int], most: int) -> int | None:
    """Fewest edits that turn ``a`` into ``b``, if at most ``most``.

    Only the ``most`` cells on either side of the diagonal of the edit matrix can be
    on a way so short.  This band of a column is kept as the bits of two integers,
    where it goes up and where it goes down, and slides along the diagonal, then
    ends on the last row.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return None
    most = min(most, len(a))
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    width = 2 * most + 2
    full, diagonal = (1 << width) - 1, 1 << (width - 1)
    up, down, edits, row = full & ~((1 << (most + 1)) - 1), 0, most, diagonal >> 1
    limit, turn = 2 * most + len(b) - len(a), len(a) - most
    for j, x in enumerate(b):
        start = j - most - 1
        same = (places.get(x, 0) >> start if start > 0 else places.get(x, 0) << -start) & full
        level = ((((same & up) + up) ^ up) | same | down) & full
        right_up, right_down = down | ((level | up) ^ full), level & up
        if j < turn:
            if not level & diagonal:
                edits += 1
                if edits > limit:
                    return None
        else:
            edits += bool(right_up & row) - bool(right_down & row)
            row >>= 1
        level >>= 1
        up, down = right_down | ((level | right_up) ^ full), level & right_up
    return edits if edits <= most else None


def edit_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Edit similarity of two texts given as word hashes, or 0 if it is below ``least``."""
    longer = max(len(a), len(b))
    if not longer:
        return 0.0
    most = int((1 - least) * longer + 1e-9)
    if abs(len(a) - len(b)) > most:
        return 0.0
    _, ids = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ids[: len(a)], ids[len(a) :]
    shared = np.minimum(np.bincount(x, minlength=ids.max() + 1), np.bincount(y, minlength=ids.max() + 1)).sum()
    if longer - shared > most:
        return 0.0
    # Equal words at both ends never need an edit.
    shorter = min(len(x), len(y))
    unlike = np.flatnonzero(x[:shorter] != y[:shorter])
    start = unlike[0] if len(unlike) else shorter
    unlike = np.flatnonzero(x[start:][::-1][: shorter - start] != y[start:][::-1][: shorter - start])
    end = unlike[0] if len(unlike) else shorter - start
    left, right = x[start : len(x) - end].tolist(), y[start : len(y) - end].tolist()
    edits = edits_within(left, right, min(NARROW_BAND, most))
    if edits is None and most > NARROW_BAND:
        edits = edits_within(left, right, most)
    return 0.0 if edits is None else 1 - edits / longer


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [word_hashes(text) for text in batch["text"]]
        yield pd.DataFrame(
            {"id": batch["text_id"], "words": [len(w) for w in words], "sketches": [order_min_hashes(w) for w in words]}
        )


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        alike = [edit_similarity(word_hashes(a), word_hashes(b)) for a, b in zip(batch["text_a"], batch["text_b"])]
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": alike})


def word_profile(words: np.ndarray) -> np.ndarray:
    """How many words fall to each of ``PROFILE`` counters, 255 at most.

    An edit changes two counters by one at most, up and down, so two profiles bound the edits from below.
    """
    return np.minimum(np.bincount((words % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE), 255).astype(np.uint8)


def _profiles(texts: pd.Series) -> pd.Series:
    return pd.Series([word_profile(word_hashes(t)).tobytes() for t in texts], index=texts.index, dtype=object)


def _block_pairs(block: dict[str, np.ndarray], nearest: bool) -> Iterator[tuple[int, int]]:
    """Places of the pairs of texts in ``block`` that differ in class and may be similar.

    Pairs are taken between the two parts of a bucket, or within the only one, and
    only in the first of all buckets that they share.  With ``nearest``, each text
    comes with the one that needs the fewest edits by their profiles.
    """
    if not nearest:
        own = block["sketches"].tolist()
        shared = np.full((len(own), max(map(len, own))), np.iinfo(np.int64).max)
        for row, sketches in zip(shared, own):
            row[: len(sketches)] = sketches
    part, words, label = block["part"], block["words"], block["label"]
    profiles = np.frombuffer(b"".join(block["profile"]), np.uint8).reshape(-1, PROFILE).astype(np.int16)
    within = block["low"][0] == block["high"][0]
    left, right = (np.arange(len(part)) if within else np.flatnonzero(part == block[end][0]) for end in ("low", "high"))
    if not len(right):
        return
    step = max(1, PAIRS // len(right))
    for some in (left[at : at + step, None] for at in range(0, len(left), step)):
        most = (1 - SIMILARITY) * np.maximum(words[right], words[some]) + 1e-9
        open_ = (label[right] != label[some]) & (np.abs(words[right] - words[some]) <= most)
        if within and not nearest:
            open_ &= right > some
        row, column = np.nonzero(open_)
        change = profiles[right[column]] - profiles[some[row, 0]]
        edits = (np.abs(change).sum(axis=1) + np.abs(change.sum(axis=1))) // 2
        fits = edits <= most[row, column]
        row, column = row[fits], column[fits]
        if nearest:
            effort = np.full(most.shape, np.inf)
            effort[row, column] = edits[fits] / most[row, column]
            row = np.unique(row)
            yield from zip(some[row, 0], right[effort[row].argmin(axis=1)])
        else:
            for i in np.unique(row):
                others = right[column[row == i]]
                theirs = shared[others]
                first = theirs[np.arange(len(theirs)), np.isin(theirs, own[some[i, 0]]).argmax(axis=1)]
                yield from ((some[i, 0], j) for j in others[first == block["sketch"][0]])


def _candidates(batches: Iterator[pd.DataFrame], nearest: bool) -> Iterator[pd.DataFrame]:
    """The pairs of each block; the rows of a block follow one another, perhaps over several batches."""

    def pairs(rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
        columns = {name: rows[name].to_numpy() for name in rows} | {"label": pd.factorize(rows["label"])[0]}
        ids, found = columns["id"], []
        for start, end in zip(ends[:-1], ends[1:]):
            block = {name: values[start:end] for name, values in columns.items()}
            found += [(ids[start + i], ids[start + j]) for i, j in _block_pairs(block, nearest)]
        return pd.DataFrame([(min(p), max(p)) for p in found], columns=["a", "b"], dtype=object)

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
        keys = rows[["sketch", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        rest = rows.iloc[starts[-1] :]
        yield pairs(rows, starts)
    if rest is not None:
        yield pairs(rest, np.array([0, len(rest)]))


def text_id(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _sketches_of_several(members: DataFrame) -> DataFrame:
    """The sketches that different texts share.

    Most sketches belong to one text, so all that is compared is one number for each id: such rows are small and need no sort.
    """
    number = F.xxhash64("text.id")
    ends = members.groupBy("sketch").agg(F.min(number).alias("_least"), F.max(number).alias("_most"))
    return ends.where("_least != _most").select("sketch")


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Store and return ``(sketch, text)`` for every sketch that different texts share.

    ``text`` holds the id of a text and its number of words.
    """
    sketched = texts.mapInPandas(_sketched, "id binary, words int, sketches array<long>")
    members = stored(sketched.select(F.struct("id", "words").alias("text"), F.explode("sketches").alias("sketch")), "sketches")
    return stored(members.join(_sketches_of_several(members), "sketch", "left_semi").distinct(), "shared-buckets")


def _smallest_partners(shared: DataFrame) -> DataFrame:
    """Each text with the smallest text of all its buckets, unless their lengths alone differ by too many words."""
    longer = F.greatest("a.words", "b.words")
    smallest = shared.groupBy("sketch").agg(F.min("text").alias("first"))
    return (
        shared.join(smallest, "sketch")
        .groupBy(F.col("text").alias("a"))
        .agg(F.min("first").alias("b"))
        .where("a != b")
        .where(longer - F.least("a.words", "b.words") <= (1 - SIMILARITY) * longer + 1e-9)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )


def _pairs_between_classes(shared: DataFrame, labels: DataFrame, texts: DataFrame, nearest: bool) -> DataFrame:
    """Pairs (a, b) of texts that share a bucket but no class and may be similar; with ``nearest`` few for each text."""
    labelled = shared.join(labels, F.col("text.id") == F.col("node"), "left")
    members = stored(labelled.select("sketch", "text.*", F.coalesce("label", "text.id").alias("label")), "bucket-classes")
    several = (
        members.groupBy("sketch")
        .agg(F.min("label").alias("_first"), F.max("label").alias("_last"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
        .where("_first != _last")
        .select("sketch", "parts")
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    blocks = (
        members.join(several, "sketch")
        .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("_other"))
        .select("sketch", "id", "words", "label", "part", F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high"))
        .join(texts.select(F.col("text_id").alias("id"), "profile", *([] if nearest else ["sketches"])), "id")
        .repartition("sketch", "low", "high")
        .sortWithinPartitions("sketch", "low", "high")
    )
    return blocks.mapInPandas(lambda batches: _candidates(batches, nearest), "a binary, b binary").distinct()


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Store and return those of ``pairs`` (a, b) whose texts are near duplicates."""
    aligned = (
        pairs.join(texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(_aligned, "a binary, b binary, similarity double")
        .where(F.col("similarity") > 0)
    )
    return stored(aligned, "similar-pairs")


def text_classes(docs: DataFrame) -> DataFrame:
    """``(node, label)`` for every text that has near duplicates: its ``text_id`` and that of its class."""
    texts = docs.where("text is not null").select(text_id(F.col("text")).alias("text_id"), F.col("text").cast("binary").alias("text"))
    shared = _shared_buckets(texts)
    wanted = shared.groupBy(F.col("text.id").alias("text_id")).agg(F.sort_array(F.collect_list("sketch")).alias("sketches"))
    profile = F.pandas_udf(_profiles, "binary")
    candidates = texts.join(wanted, "text_id").dropDuplicates(["text_id"])
    texts = stored(candidates.withColumn("profile", profile("text")), "candidate-texts")
    labels = connected(_similar(_smallest_partners(shared), texts))
    for nearest in (True, True, False):
        labels = linked_classes(labels, _similar(_pairs_between_classes(shared, labels, texts, nearest), texts))
    return labels


def linked_classes(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``labels`` (node, label) after also linking the ``pairs`` (a, b); only the classes that these touch are followed."""
    if pairs.isEmpty():
        return labels
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    labels = labels.union(nodes.join(labels, "node", "left_anti").select("node", "node"))
    ends = pairs.select("a", "b")
    for end in ("a", "b"):
        ends = ends.join(labels.toDF(end, f"_{end}"), end)
    links = ends.where("_a != _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
    merged = connected(links).toDF("label", "_to")
    return stored(labels.join(merged, "label", "left").select("node", F.coalesce("_to", "label").alias("label")), "linked-classes")


def connected(pairs: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node that each node of ``pairs`` (a, b) is linked to.

    Each step takes the smallest label among a node's neighbours and then that
    label's own label, so that long chains shorten by half.  Every step is a
    table in the checkpoint folder, which also tells whether a label changed.
    """
    links = stored(pairs.select("a", "b").union(pairs.select("b", "a")).toDF("node", "other"), "links")
    labels = links.groupBy("node").agg(F.min("other").alias("label")).select("node", F.least("node", "label").alias("label"))
    labels = stored(labels, "labels")
    while True:
        near = (
            links.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("_near"))
        )
        nearest = labels.join(near, "node").select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("_to"))
        step = nearest.join(labels.select(F.col("node").alias("_to"), "label"), "_to").select(
            "node", F.least("label", "_to").alias("label"), (F.col("_old") != F.col("_to")).alias("_changed")
        )
        step = stored(step, "labels")
        labels = step.drop("_changed")
        if step.where("_changed").isEmpty():
            return labels


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_id, class_id, class_size)``, a row per document; ``class_id`` is its class's smallest doc_id."""
    labels = text_classes(docs)
    ids = docs.select("doc_id", text_id(F.col("text")).alias("text_id"))
    labelled = ids.join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
    labelled = stored(labelled.select("doc_id", "text_id", F.coalesce("label", "text_id").alias("label")), "classes")
    classes = (
        labelled.where("label is not null")
        .groupBy("label")
        .agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    )
    return labelled.join(classes, "label", "left").select(
        "doc_id",
        "text_id",
        F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest doc_id, once.

    Documents with a NULL text or in a class without any doc_id stay.
    """
    copies = (
        duplicate_classes(docs)
        .where("text_id is not null and class_size > 1 and class_id is not null")
        .select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"), F.col("doc_id").eqNullSafe(F.col("class_id")).alias("_first"))
        .distinct()
    )
    marked = docs.withColumn("_text", text_id(F.col("text"))).join(
        copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_text_id")), "left"
    )
    single, first = marked.where("_first is null"), marked.where("_first").dropDuplicates(["_id"])
    return single.unionByName(first).select(*docs.columns)
