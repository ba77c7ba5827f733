"""Language identification by a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters of several widths slide
over the bytes of a window; the best match of each filter goes into a softmax
over the languages.  As the input bytes are one-hot, a filter is a table of
weights for each position and byte value, and applying it is a lookup.  A text's
language is that with the highest probability over all its windows.

The network is trained with numpy on windows from a bounded sample of labelled
documents.  NULL texts and texts without a letter get the language ``und`` and
score 0.  Repeated rows get the same answer.  Other columns pass through, except
that ``lang_pred`` and ``score`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled documents sampled for each language, about, and windows taken from each.
SAMPLE_PER_LANGUAGE = 500
WINDOWS_PER_TEXT = 4
#: Windows classified at a time.
CHUNK = 512

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def to_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, A-Z in lower case, the last row filled up with zeros."""
    rows = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    rows[: len(text)] = _LOWER[np.frombuffer(text, np.uint8)]
    return rows.reshape(-1, WINDOW)


class ByteNetwork:
    """Filters of each width, the largest response of each, and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        found = []
        for table in self.filters:
            size = WINDOW - len(table) + 1
            total = table[0].take(windows[:, :size], axis=0)
            for i in range(1, len(table)):
                total += table[i].take(windows[:, i : i + size], axis=0)
            found.append(total)
        return found

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        raw = pooled @ self.out + self.bias
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        chunks = [windows[i : i + CHUNK] for i in range(0, len(windows), CHUNK)]
        return np.concatenate([self._softmax(np.hstack([r.max(axis=1) for r in self._responses(c)])) for c in chunks])

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 1000, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
        """Adam on cross-entropy; only the best match of each filter passes its error back."""
        weights = [*self.filters, self.out, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        random = np.random.default_rng(5)
        for step in range(1, steps + 1):
            rows = random.integers(len(windows), size=batch)
            x, n = windows[rows], len(rows)
            responses = self._responses(x)
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.hstack([r.max(axis=1) for r in responses])
            error = self._softmax(pooled)
            error[np.arange(n), labels[rows]] -= 1
            error /= n
            back = (error @ self.out.T).reshape(n, len(WIDTHS), FILTERS)
            slopes = [np.zeros_like(f) for f in self.filters] + [pooled.T @ error, error.sum(axis=0)]
            for k, width in enumerate(WIDTHS):
                for i in range(width):
                    letters = np.take_along_axis(x, best[k] + i, axis=1)
                    np.add.at(slopes[k][i], (letters, np.arange(FILTERS)[None, :]), back[:, k])
            for w, s, m, q in zip(weights, slopes, mean, square):
                m += 0.1 * (s - m)
                q += 0.001 * (s * s - q)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Language and probability of each text, none of them empty."""
        windows = [to_windows(t) for t in texts]
        starts = np.cumsum([0, *[len(w) for w in windows[:-1]]])
        lengths = np.array([len(t) for t in texts], np.float64)
        filled = np.concatenate([np.full(len(w), WINDOW) for w in windows])
        filled[starts + [len(w) - 1 for w in windows]] = [(len(t) - 1) % WINDOW + 1 for t in texts]
        shares = np.add.reduceat(self.probabilities(np.concatenate(windows)) * filled[:, None], starts) / lengths[:, None]
        best = shares.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(shares.max(axis=1), 0, 1).tolist()


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit a network to a sample of ``labelled`` (``text`` and ``lang``), about evenly by language; None without any.

    Copies of a text count once, so that they neither fill nor empty the sample.
    """
    labelled = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select("text", "lang")
    distinct = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in distinct.collect()}
    if not counts:
        return None
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, min(1.0, per_language / n)) for k, n in counts.items()], "lang string, share double")
    uniform = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    places = F.array(*[F.floor(F.length("text") * i / WINDOWS_PER_TEXT).cast("int") + 1 for i in range(WINDOWS_PER_TEXT)])
    sample = (
        labelled.join(F.broadcast(shares), "lang")
        .where(uniform < F.col("share"))
        .dropDuplicates(["lang", "text"])
        .select("lang", F.transform(F.array_distinct(places), lambda p: F.substring(F.col("text"), p, F.lit(WINDOW))).alias("parts"))
        .toPandas()
    )
    languages = sorted(counts)
    rows = sorted((lang, part) for lang, parts in zip(sample["lang"], sample["parts"]) for part in parts if part)
    windows = np.concatenate([to_windows(part.encode())[:1] for _, part in rows])
    return ByteNetwork(languages).fit(windows, np.array([languages.index(lang) for lang, _ in rows]))


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; without a network every language is unknown."""
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(network is not None)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
            known = np.flatnonzero(texts.notna())
            for i in range(0, len(known), 64):
                rows = known[i : i + 64]
                languages, scores = shared.value.predict([texts.iloc[r] for r in rows])
                found.iloc[rows, 0], found.iloc[rows, 1] = languages, scores
            yield found

    answer = predict(F.when(has_letters, F.col("text").cast("binary")))
    return docs.withColumn("_answer", answer).withColumns(
        {"lang_pred": F.col("_answer.lang_pred"), "score": F.col("_answer.score")}
    ).drop("_answer")
