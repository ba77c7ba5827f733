"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments of some hundred characters where a blank follows a
letter or digit.  A tokenizer that splits its input there can't join tokens over
such a place, so a text has as many tokens as its segments together.  A segment
tree over them holds the characters and tokens of each subtree.  An edit finds
its segments by descending the tree, encodes only these, with a neighbour where
the edit touched their boundary, and updates the sums above them.

NULL and empty texts have no tokens; an edit of a NULL text edits an empty one.
Edits reaching past the end of a text stop there.  Repeated rows are edited
each.  Other columns pass through, except those named as results.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 800
#: A segment that edits have made this much longer is cut again.
OVERLONG = 4 * SEGMENT
RANKS = "byte_bpe_50k.tiktoken"
#: How the tokenizer of the rank file splits a text before it joins bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "size int, chars array<int>, tokens array<int>"

_CUT = re.compile(r"(?<=[^\W_])(?= )")


@lru_cache(maxsize=2)
def token_counter(ranks: str) -> Callable[[str], int]:
    """Counts the tokens of a text with the byte-pair ranks in a file."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def segments(text: str) -> list[str]:
    """``text`` cut into pieces of about ``SEGMENT`` characters or more."""
    cuts = [0]
    while found := _CUT.search(text, cuts[-1] + SEGMENT):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """Characters and tokens of a text's segments; node ``i`` has the children ``2 * i`` and ``2 * i + 1``."""

    def __init__(self, size: int, chars: list[int], tokens: list[int]) -> None:
        self.size, self.chars, self.tokens = size, chars, tokens

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << (len(chars) - 1).bit_length()
        tree = cls(size, [0] * size + chars + [0] * (size - len(chars)), [0] * size + tokens + [0] * (size - len(chars)))
        for i in range(size - 1, 0, -1):
            tree._sum(i)
        return tree

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, or the last one, and where it starts."""
        i, start = 1, 0
        at = max(0, min(at, self.chars[1] - 1))
        while i < self.size:
            i *= 2
            if at - start >= self.chars[i]:
                start += self.chars[i]
                i += 1
        return i - self.size, start

    def set(self, segment: int, chars: int, tokens: int) -> None:
        i = segment + self.size
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def edit(self, text: str, start: int, length: int, insert: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``length`` characters from ``start``; returns the new text and how much of it was encoded."""
        start = max(0, min(start, len(text)))
        end = min(len(text), start + max(0, length))
        changed = text[:start] + insert + text[end:]
        grown = len(changed) - len(text)
        first, low = self.find(start)
        last, high = self.find(end - 1 if end > start else start)
        high += self.chars[last + self.size]
        while low > 0 and not _CUT.match(changed, low):
            first, low = self.find(low - 1)
        while high < len(text) and not _CUT.match(changed, high + grown):
            last, start_of_last = self.find(high)
            high = start_of_last + self.chars[last + self.size]
        region = changed[low : high + grown]
        if len(region) > OVERLONG:
            pieces = segments(region)
            leaves = slice(self.size, 2 * self.size)
            chars, tokens = self.chars[leaves], self.tokens[leaves]
            chars[first : last + 1], tokens[first : last + 1] = map(len, pieces), map(count, pieces)
            kept = [(c, t) for c, t in zip(chars, tokens) if c] or [(0, 0)]
            self.__dict__.update(TokenTree.of([c for c, _ in kept], [t for _, t in kept]).__dict__)
        else:
            for i in range(first + 1, last + 1):
                self.set(i, 0, 0)
            self.set(first, len(region), count(region))
        return changed, len(region)


def tree_of(text: str, count: Callable[[str], int]) -> TokenTree:
    pieces = segments(text)
    return TokenTree.of([len(p) for p in pieces], [count(p) for p in pieces])


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_tree``; ``ranks`` is the rank file, by default in ``TOKENIZER_DIR``."""

    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = token_counter(_ranks(ranks))
        for texts in batches:
            trees = [tree_of(t or "", count) for t in texts]
            yield pd.DataFrame([(t.size, t.chars, t.tokens) for t in trees], columns=["size", "chars", "tokens"])

    counted = docs.withColumn("token_tree", build(F.col("text")))
    return counted.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))


def apply_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to texts counted by ``count_tokens``.

    ``edits`` is an array of ``(start, length, insert)``, applied in order, each
    to the text as the edits before it left it.  ``text``, ``token_tree`` and
    ``n_tokens`` are updated; ``chars_encoded`` tells how much text was encoded.
    """
    result = f"text string, tree struct<{TREE.replace(' ', ':').replace(',:', ',')}>, chars_encoded long"

    @F.pandas_udf(result)
    def edited(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        count = token_counter(_ranks(ranks))
        for texts, trees, edits in batches:
            rows = []
            for text, (size, chars, tokens), changes in zip(texts, trees.itertuples(index=False), edits):
                tree, encoded = TokenTree(size, list(map(int, chars)), list(map(int, tokens))), 0
                for change in changes if changes is not None else ():
                    text, n = tree.edit(text or "", change["start"], change["length"], change["insert"] or "", count)
                    encoded += n
                rows.append((text, {"size": tree.size, "chars": tree.chars, "tokens": tree.tokens}, encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "chars_encoded"])

    return (
        counted.withColumn("_edited", edited("text", "token_tree", "edits"))
        .withColumns(
            {
                "text": F.col("_edited.text"),
                "token_tree": F.col("_edited.tree"),
                "n_tokens": F.col("_edited.tree.tokens")[1].cast("long"),
                "chars_encoded": F.col("_edited.chars_encoded"),
            }
        )
        .drop("_edited", "edits")
    )
