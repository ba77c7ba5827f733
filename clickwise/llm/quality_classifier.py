"""A quality classifier trained without labels.

Simple heuristics, the labellers, vote on every document: good, bad or no
opinion.  Only the number of documents with each combination of votes is
gathered, at most ``3 ** len(LABELLERS)`` of them.  Expectation-maximisation on
these counts estimates how often each labeller votes which way for good documents
and for each kind of bad ones, and so the probability that a combination of votes means a good
document.  With these probabilities as labels, a linear scorer over hashed byte
n-grams and votes is trained on a bounded sample of different texts, long ones
by a stretch of them; it then judges every whole text.

NULL, empty and blank texts get score 0 and are rejected.  Repeated rows get
the same score.  Other columns pass through; one named ``quality_score`` is
replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different texts of which the scorer learns, about; and how many bytes it reads of each at most.
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 50_000
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
NGRAM = 4
VOTE_EVERY = 30
#: Keeps estimated shares above 0; more of it would slowly move bad documents into the good class.
TINY = 1e-3
#: Added to lengths in shares, so that one capital or full stop does not condemn a short text.
ROOM = 20
ACCEPT = 0.5

LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
UPPER = np.array([65 <= b <= 90 for b in range(256)])
LOWER = np.array([97 <= b <= 122 for b in range(256)])
SPACE = np.array([b in b" \t\n\r\v\f" for b in range(256)])
SYMBOLS = np.array([b in b"#$%&*+/<=>@\\^_`{|}~" for b in range(256)])
MARKS = np.array([b in b"!?" for b in range(256)])


def _by_limits(value: float, good: float, bad: float) -> int:
    """1 up to ``good``, -1 from ``bad``, 0 between them."""
    return 1 if value <= good else -1 if value >= bad else 0


def _stutter(text: bytes) -> float:
    """Share of words equal to the word before them."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / len(words)


def _repeated_lines(text: bytes) -> float:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0


def _word_length(n: np.ndarray) -> float:
    return (n.sum() - n[SPACE].sum()) / (1 + n[SPACE].sum())


#: Each labeller gets a text and how often each byte occurs in it.
LABELLERS: tuple[Callable[[bytes, np.ndarray], int], ...] = (
    lambda text, n: _by_limits(n[SYMBOLS].sum() / (ROOM + len(text)), 0.01, 0.04),
    lambda text, n: _by_limits(n[UPPER].sum() / (ROOM + n[UPPER].sum() + n[LOWER].sum()), 0.15, 0.5),
    lambda text, n: _by_limits(n[MARKS].sum() / (ROOM + len(text)), 0.005, 0.03),
    lambda text, n: _by_limits((~LETTERS & ~SPACE) @ n / (ROOM + len(text)), 0.08, 0.2),
    lambda text, n: _by_limits(abs(_word_length(n) - 5.5), 2.5, 6.0),
    lambda text, n: _by_limits(_repeated_lines(text), 0.1, 0.4),
    lambda text, n: _by_limits(_stutter(text), 0.1, 0.3),
)


def votes(text: bytes | None) -> int:
    """The labellers' votes as one number, a base-3 digit each; -1 for a text without words."""
    if not text or text.isspace():
        return -1
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return sum((label(text, n) + 1) * 3**i for i, label in enumerate(LABELLERS))


def stretch(text: bytes, size: int) -> bytes:
    """``size`` bytes from a place in ``text`` that depends on its content; all of a shorter text."""
    start = zlib.crc32(text) % max(1, len(text) - size + 1)
    return text[start : start + size]


def vote_meanings(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that each pattern of votes means a good document, by expectation-maximisation.

    Documents are bad in different ways, which different labellers see.  So
    there is one class of good documents and one bad class for each labeller,
    which starts from the documents that this labeller calls bad.
    """
    cast = (patterns[:, None] // 3 ** np.arange(len(LABELLERS))) % 3
    bad = (cast == 0) / np.maximum(1, (cast == 0).sum(axis=1, keepdims=True))
    member = np.hstack((1.0 - bad.sum(axis=1, keepdims=True), bad))
    for _ in range(steps):
        evidence = np.zeros_like(member)
        for k in range(member.shape[1]):
            weight = member[:, k] * counts
            evidence[:, k] = np.log(weight.sum() + TINY)
            for i in range(len(LABELLERS)):
                shares = np.bincount(cast[:, i], weights=weight, minlength=3) + TINY
                evidence[:, k] += np.log(shares / shares.sum())[cast[:, i]]
        member = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    return member[:, 0]


def _features(text: bytes) -> np.ndarray:
    """Hash buckets of all byte n-grams of a text, and of the votes on it as often as one in ``VOTE_EVERY``."""
    letters = np.frombuffer(text.ljust(NGRAM), np.uint8).astype(np.uint32)
    size = len(letters) - NGRAM + 1
    grams = sum(letters[i : i + size] << np.uint32(8 * i) for i in range(NGRAM))
    cast = (votes(text) // 3 ** np.arange(len(LABELLERS))) % 3 + 3 * np.arange(len(LABELLERS))
    found = np.concatenate((grams, np.repeat(cast.astype(np.uint32), size // VOTE_EVERY + 1)))
    return ((found * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16)


class LinearScorer:
    """Logistic regression on the shares of hashed features in a text."""

    SCALE = 30.0

    def __init__(self) -> None:
        self.weights = np.zeros(BUCKETS)
        self.bias = 0.0

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 6, steps: int = 300, batch: int = 64) -> LinearScorer:
        """Learn in at least ``epochs`` passes and about ``steps`` steps, so that few texts are enough.

        The features of all texts stand in one block of memory, which is given back as a whole.
        """
        parts = max(1, len(texts) // batch)
        block, ends = bytearray(), [0]
        for text in texts:
            block += _features(text).data
            ends.append(len(block) // 2)
        grams = np.split(np.frombuffer(block, np.uint16), ends[1:-1])
        seen, bias_seen, random = np.full(BUCKETS, 1e-6), 1e-6, np.random.default_rng(7)
        for _ in range(max(epochs, steps // parts)):
            for rows in np.array_split(random.permutation(len(texts)), parts):
                found = np.concatenate([grams[i] for i in rows])
                lengths = np.array([len(grams[i]) for i in rows])
                starts = np.cumsum(lengths) - lengths
                raw = self.SCALE * np.add.reduceat(self.weights[found], starts) / lengths + self.bias
                error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]
                slope = np.bincount(found, np.repeat(error / lengths, lengths), BUCKETS) * self.SCALE / len(rows)
                seen += slope**2
                self.weights -= 0.1 * slope / np.sqrt(seen)
                bias_seen += error.mean() ** 2
                self.bias -= 0.1 * error.mean() / np.sqrt(bias_seen)
        return self

    def score(self, text: bytes | None) -> float:
        if not text or text.isspace():
            return 0.0
        raw = self.SCALE * self.weights[_features(text)].mean() + self.bias
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> LinearScorer:
    """Weigh the labellers' votes over all of ``docs``, then fit the scorer to a sample."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [votes(t) for t in batch["text"]]})

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The votes on each whole text, with a stretch of it."""
        for batch in batches:
            yield pd.DataFrame({"votes": [votes(t) for t in batch["text"]], "text": [stretch(t, sample_bytes) for t in batch["text"]]})

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    cast = texts.mapInPandas(vote, "votes int").groupBy("votes").count().where("votes >= 0").toPandas()
    if not len(cast):
        return LinearScorer()
    cast = cast.sort_values("votes")
    meaning = dict(zip(cast["votes"], vote_meanings(cast["votes"].to_numpy(), cast["count"].to_numpy())))
    # Copies count once, so that they neither fill nor empty the sample.
    different = texts.agg(F.count_distinct(F.xxhash64("text"))).first()[0]
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, sample_rows / different) * (1 << 30))
    sample = texts.where("text is not null").where(picked).dropDuplicates(["text"])
    sample = sample.mapInPandas(examples, "votes int, text binary").where("votes >= 0").toPandas()
    rows = sorted((bytes(t), v) for t, v in zip(sample["text"], sample["votes"]))
    return LinearScorer().fit([t for t, _ in rows], np.array([meaning[v] for _, v in rows])) if rows else LinearScorer()


def score_documents(docs: DataFrame, scorer: LinearScorer | None = None) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a document is good."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer or train(docs))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("quality_score", score(F.col("text").cast("binary")))
