"""Plain Python versions of the corpus operators' definitions, and small made-up documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WHOLE = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PARAGRAPH = (
    "The old mill stood by the river for a hundred years and the wheel of it turned in the water "
    "until the last miller of the valley closed the door and went to live with his son in the town."
)


def odd_rows() -> list[tuple]:
    """Made-up documents: NULLs, empty and very long texts, ties, repeated rows, control characters."""
    long = " ".join(f"word{i * 7919 % 4001}" for i in range(30_000))
    texts = [
        None, "", " \t\n\x0b ", "one", PARAGRAPH, PARAGRAPH, PARAGRAPH.upper(), f"{PARAGRAPH}\n{PARAGRAPH}\n{PARAGRAPH}",
        long, "\x00nul \x00 in a text", "Élan élan ÉLAN Kelvin kelvin", "a b a b", "#$%& ||| <x> " * 9,
        "line\n\nline\r\nline\n \nline", "Released under the MIT License. CC BY-NC 4.0, cc by nc",
    ]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", None, None, None), (None, None, None, None, None)]


def whole_words(text: str | None) -> list[str]:
    return WHOLE.findall(text or "")


def terms(text: str | None) -> list[str]:
    return ALNUM.findall((text or "").translate(UPPER))


def repeated_passage_words(words: list[str], length: int = 8) -> int:
    places = defaultdict(list)
    for i in range(len(words) - length + 1):
        places[tuple(words[i : i + length])].append(i)
    return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(length)})


def repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if WHOLE.search(x)]
    return len(lines) - len(set(lines))


def overlap(text: str | None, items: list[tuple], length: int = 10) -> tuple[int, set[str]]:
    """Words of ``text`` in windows of items, and the items' ids."""
    words, hit, ids = terms(text), set(), set()
    at = defaultdict(list)
    for i, w in enumerate(words):
        at[w].append(i)
    for item_id, item in items:
        wording = terms(item)
        width = min(len(wording), length)
        for k in range(len(wording) - width + 1 if wording else 0):
            for i in at[wording[k]]:
                if words[i : i + width] == wording[k : k + width]:
                    hit.update(range(i, i + width))
                    if item_id is not None:
                        ids.add(str(item_id))
    return len(hit), ids


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    words = terms(text)
    return [
        (i, label)
        for phrase, label in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


def counted(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
