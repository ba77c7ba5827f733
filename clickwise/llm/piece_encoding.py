"""SentencePiece ids of whole texts, found from the last piece of every prefix, and their way back.

Byte-pair merging gives every prefix of a text one encoding, so one last piece.
A sequence of pieces is the encoding of its text if and only if each two
neighbours are: merging runs the same way inside a pair as inside the text, until
a merge crosses from one piece to the next.  So the last piece of a prefix is the
one that ends there, as an automaton over all pieces finds it, and goes with the
last piece of the prefix before it.  Whether two pieces go together is worked out
once.  The ids are then read from the end backwards.  Work grows with the length
of a text, also for one long word.

No piece holds a blank after another character, so texts are cut before blanks,
and the ids of recent words are kept.

Models are those of type BPE with byte fallback and without pieces defined by the
user.  NULL counts as empty text, which has only the begin and the end id.
Repeated rows are encoded each.  Other columns pass through, except those named as
results.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
#: How sentencepiece writes a blank.
BLANK = "▁"
#: Words whose ids a worker keeps, the longest of them, and pairs of pieces that it keeps.
KEPT_WORDS, KEPT_LENGTH, KEPT_PAIRS = 300_000, 64, 200_000
#: Below every score: pieces that never merge.
NEVER = float("-inf")


class Pieces:
    """The pieces of a model, and texts as their ids."""

    def __init__(self, model: bytes) -> None:
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(p.is_byte, self.bytes)):
            raise ValueError("the model has no byte fallback")
        special = (p.is_control, p.is_unknown, p.is_byte)
        self.ids = {p.id_to_piece(i): i for i in range(len(p)) if not any(is_(i) for is_ in special)}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.together: dict[tuple[str, str], bool] = {}
        self.word_ids = _Words(self)
        self.word = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        """Matches what can be encoded apart: blanks and the characters behind them, or an ASCII character that no piece joins."""
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            return re.compile(r"(?s).+")
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joined))
        return re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+|[{alone}]")

    @lru_cache(maxsize=100_000)
    def merges(self, piece: str) -> tuple[list[float], list[str], list[str]]:
        """How ``piece`` is put together from its characters, best scored pair first and leftmost of equals.

        Returns the score of each merge, and the first and the last part before each merge and at the end.
        """
        parts, done = list(piece), []
        first, last = [parts[0]], [parts[-1]]
        while True:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=NEVER)
            if best == NEVER:
                return [*done, NEVER], first, last
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            done.append(best)
            first.append(parts[0])
            last.append(parts[-1])

    def go_together(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before`` ("" at the start of a text).

        Follows the merges of both side by side, until one would join them.
        """
        right, first, _ = self.merges(piece)
        if not before:
            return first[-1] == piece
        left, _, last = self.merges(before)
        i = j = 0
        while True:
            a, b, between = left[i], right[j], self.scores.get(last[i] + first[j], NEVER)
            if between > a and between >= b:
                return False
            if a == b == NEVER:
                return first[-1] == piece
            if a >= b:
                i += 1
            else:
                j += 1

    def last_pieces(self, text: str) -> list[str]:
        """The last piece of the encoding of each prefix, by its length, for all prefixes that the whole encoding rests on.

        Characters that no piece covers stand for themselves.
        """
        ending = [[] for _ in range(len(text) + 1)]
        for end, piece in self.automaton.iter(text):
            ending[end + 1].append(piece)
        last, together, open_ = [""] * (len(text) + 1), self.together, [len(text)]
        while open_:
            end = open_[-1]
            for piece in ending[end]:
                start = end - len(piece)
                before = last[start]
                if start and not before:
                    open_.append(start)
                    break
                fits = together.get((before, piece))
                if fits is None:
                    if len(together) >= KEPT_PAIRS:
                        together.clear()
                    fits = together[before, piece] = self.go_together(before, piece)
                if fits:
                    last[end] = piece
                    open_.pop()
                    break
            else:
                last[end] = text[end - 1]
                start = end - 1
                open_.pop()
                if start and not last[start]:
                    open_.append(start)
        return last

    def encode_word(self, word: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        last, end, found = self.last_pieces(word), len(word), []
        while end:
            piece = last[end]
            end -= len(piece)
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in reversed(piece.encode())]
        return struct.pack(f"<{len(found)}I", *reversed(found))

    def encode(self, text: str) -> bytes:
        """The ids of a text with the begin and end ids, as little-endian 32-bit integers."""
        begin, end = (struct.pack("<I", i) for i in (self.processor.bos_id(), self.processor.eos_id()))
        words = self.word.findall(self.processor.normalize(text)) if text else ()
        return b"".join((begin, *map(self.word_ids.__getitem__, words), end))

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


class _Words(dict):
    """The ids of recent words."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        ids = self.pieces.encode_word(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, check: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``: the ids of ``text``, packed as little-endian unsigned 32-bit integers.

    With ``check`` also with ``decoded``, the text that the ids stand for, from the same pass.
    """

    @F.pandas_udf("piece_ids binary, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [pieces(model).encode(t or "") for t in texts]
            yield pd.DataFrame({"piece_ids": ids, "decoded": map(pieces(model).decode, ids) if check else None}, dtype=object)

    names = ["piece_ids", "decoded"] if check else ["piece_ids"]
    return docs.withColumn("_pieces", encoded(F.col("text"))).withColumns({n: F.col(f"_pieces.{n}") for n in names}).drop("_pieces")


def decode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``: the text that ``piece_ids`` stand for."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([pieces(model).decode(i) for i in ids], dtype=object)

    return docs.withColumn("decoded", decoded(F.col("piece_ids")))
