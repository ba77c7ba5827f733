"""Near duplicates, languages, archives, quality scores and token counts on small made-up inputs."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from plain import PARAGRAPH, SCHEMA, counted
from pyspark.sql import functions as F

from clickwise.llm import language, near_duplicates, quality_classifier, token_counts, warc
from clickwise.llm.byte_words import mixed, word_hashes


def edited(words: list[str], edits: int, seed: int) -> str:
    """Replace, drop or add ``edits`` words."""
    chance, words = random.Random(seed), list(words)
    for _ in range(edits):
        at = chance.randrange(len(words))
        words[at : at + chance.randrange(2)] = ["new%d" % chance.randrange(999)] * chance.randrange(2)
    return " ".join(words)


def plain_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_word_hashes_follow_words():
    same = [word_hashes(t.encode()) for t in ("One, two;two Élan", "one TWO two Élan.", "\none\x00two two--Élan")]
    assert all((x == same[0]).all() for x in same) and len(same[0]) == 4
    assert same[0][1] == same[0][2] != same[0][0]
    assert len(word_hashes(b"")) == len(word_hashes(b" .,\n")) == 0


def test_edit_similarity_is_exact_above_the_limit():
    chance = random.Random(1)
    for seed in range(60):
        words = [str(chance.randrange(30)) for _ in range(chance.randrange(5, 90))]
        other = edited(words, chance.randrange(25), seed).split()
        longer = max(len(words), len(other))
        expected = 1 - plain_distance(words, other) / longer
        found = near_duplicates.edit_similarity(word_hashes(" ".join(words).encode()), word_hashes(" ".join(other).encode()))
        assert found == pytest.approx(expected if expected >= 0.8 else 0.0)


def test_a_moved_block_needs_the_wide_band():
    words = [f"w{i}" for i in range(1000)]
    a, b = (word_hashes(" ".join(w).encode()) for w in (words, [f"x{i}" for i in range(150)] + words))
    assert near_duplicates.edit_similarity(a, b) == pytest.approx(1 - 150 / 1150)


@pytest.fixture(scope="module")
def families(spark):
    """Made-up families of near copies, one of them large, and texts that only share a passage."""
    chance, rows = random.Random(5), []
    for family in range(12):
        words = [f"f{family}w{chance.randrange(400)}" for _ in range(200)]
        for copy in range(80 if family == 0 else 4):
            rows.append((family * 1000 + copy, edited(words, copy % 9, family * 1000 + copy), "en", "a", 1))
    for i in range(40):
        rows.append((50_000 + i, PARAGRAPH + " " + " ".join(f"own{i}word{k}" for k in range(80)), "en", "a", 1))
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_families_become_classes(families):
    for r in near_duplicates.duplicate_classes(families).collect():
        assert r.class_id == (r.doc_id if r.doc_id >= 50_000 else r.doc_id // 1000 * 1000)


@pytest.mark.parametrize("length", [5, 10, 12, 20, 50, 60, 300])
def test_pairs_at_the_limit_share_a_sketch(length):
    """Made-up pairs with a fifth of the words replaced or left out at random places."""
    chance, met = random.Random(length), 0
    for pair in range(200):
        words = [f"p{pair}w{i}" for i in range(length)]
        other = list(words)
        for i in sorted(chance.sample(range(length), length // 5), reverse=True):
            other[i : i + 1] = [f"new{i}"] if pair % 2 else []
        a, b = (set(near_duplicates.order_min_hashes(word_hashes(" ".join(w).encode()))) for w in (words, other))
        met += bool(a & b)
    assert met >= 190


def plain_sketches(words: list[int], size: int) -> list[int]:
    """Sketches by pieces of ``size`` words, a piece and a sketch at a time."""
    wrap, seen, pieces = 1 << 64, {}, []
    for i in range(len(words) - size + 1):
        piece = size
        for word in words[i : i + size]:
            piece = (piece * 0x9E3779B97F4A7C15 + word) % wrap
        seen[piece] = seen.get(piece, -1) + 1
        pieces.append(int(mixed(np.array([(piece + seen[piece]) % wrap], np.uint64))[0]))
    found = []
    for seed in range(near_duplicates.SKETCHES):
        key = seed * 0x2545F4914F6CDD1D % wrap
        ranked = sorted(range(len(pieces)), key=lambda i: (pieces[i] ^ key) * 0xD6E8FEB86659FD93 % wrap)
        sketch = seed
        for i in sorted(ranked[: near_duplicates.MINIMA]):
            sketch = (sketch * 0x9E3779B97F4A7C15 + pieces[i]) % wrap
        found.append(sketch - (1 << 63))
    return found


@pytest.mark.parametrize("at_once", [1, 700, 1 << 16])
def test_sketches_follow_their_definition(monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "RANKED", at_once)
    for text in ("", "one", "one two", "a a a", "a b a b a b a b a b a b", " ".join(f"w{i % 70}" for i in range(130))):
        words = word_hashes(text.encode())
        expected = [x for size in near_duplicates.piece_sizes(len(words)) for x in plain_sketches(words.tolist(), size)] if len(words) else []
        assert near_duplicates.order_min_hashes(words).tolist() == expected


def test_a_long_text_is_not_ranked_for_all_sketches_at_once():
    words = mixed(np.arange(500_000, dtype=np.uint64))
    tracemalloc.start()
    near_duplicates.order_min_hashes(words)
    assert tracemalloc.get_traced_memory()[1] < 12 * words.nbytes
    tracemalloc.stop()


def test_shared_sketches_are_found_without_sorting(spark):
    rows = [(1, b"a"), (1, b"a"), (2, b"a"), (2, b"b"), (2, b"b"), (3, b"c")]
    members = spark.createDataFrame([(sketch, (text, 5)) for sketch, text in rows], "sketch long, text struct<id: binary, words: int>")
    found = near_duplicates._sketches_of_several(members)
    assert [r.sketch for r in found.collect()] == [2]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("at_once", [1, 1 << 12])
def test_pairs_of_a_block_that_spans_batches(monkeypatch, at_once):
    """Made-up blocks: texts of two classes, one text too long for the others and one with other words."""
    monkeypatch.setattr(near_duplicates, "PAIRS", at_once)
    profile = [near_duplicates.word_profile(np.arange(n, dtype=np.uint64)).tobytes() for n in (100, 98, 95, 200)]
    other = near_duplicates.word_profile(np.arange(100, 200, dtype=np.uint64)).tobytes()
    texts = [(b"a", 100, b"x", profile[0]), (b"b", 98, b"y", profile[1]), (b"c", 95, b"y", profile[2]), (b"d", 200, b"z", profile[3]), (b"e", 100, b"e", other)]
    rows = pd.DataFrame(
        [(sketch, *text, 0, 0, 0, np.array([7, 8])) for sketch in (7, 8) for text in texts],
        columns=["sketch", "id", "words", "label", "profile", "part", "low", "high", "sketches"],
    )
    for nearest, expected in ((True, [(b"a", b"b"), (b"a", b"b"), (b"a", b"c")] * 2), (False, [(b"a", b"b"), (b"a", b"c")])):
        for cut in (3, 5, 8):
            batches = iter([rows[:cut].reset_index(drop=True), rows[cut:].reset_index(drop=True)])
            found = pd.concat(list(near_duplicates._candidates(batches, nearest)))
            assert sorted(zip(found["a"], found["b"])) == sorted(expected)


def test_a_family_unlike_one_another_joins_its_original(spark):
    """Made-up copies with 12 % of the words replaced: each is similar to the original, few to one another."""
    chance = random.Random(3)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for copy in range(1000):
        replaced = set(chance.sample(range(200), 24))
        texts.append(" ".join(f"c{copy}w{i}" if i in replaced else w for i, w in enumerate(original)))
    sketches = [set(near_duplicates.order_min_hashes(word_hashes(t.encode()))) for t in texts]
    meet = {i for i, s in enumerate(sketches) if s & sketches[0]}
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id for r in near_duplicates.duplicate_classes(docs).collect() if r.class_id == 0}
    assert len(meet) > 900 and meet <= found


def test_pairs_are_found_across_blocks(spark, families, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    test_families_become_classes(families)


def test_one_of_each_class_stays(families, odd_docs):
    kept = near_duplicates.drop_duplicates(families.union(families))
    assert sorted(r.doc_id for r in kept.where("doc_id < 50000").collect()) == [1000 * i for i in range(12)]
    assert kept.columns == families.columns
    odd = near_duplicates.drop_duplicates(odd_docs).collect()
    assert sum(r.text is None for r in odd) == 2
    assert [r.doc_id for r in odd if r.text and r.text.lower() == PARAGRAPH.lower()] == [4]


def test_labels_reach_the_end_of_a_chain(spark):
    chain = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.label for r in near_duplicates.connected(chain).collect()} == {0}


def test_each_step_along_a_chain_is_computed_once(spark):
    chain = spark.range(9).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    status, group = spark.sparkContext.statusTracker(), f"chain-{random.random()}"
    spark.sparkContext.setJobGroup(group, "labels of a chain")
    try:
        near_duplicates.connected(chain)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(status.getJobIdsForGroup(group)) <= 30


def test_languages_of_held_out_documents(tables, odd_docs):
    docs = tables["documents"].withColumn("score", F.lit("clash"))
    network = language.train(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1"), network)
    assert found.where("lang_pred = lang").count() >= 0.95 * found.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd_docs, network).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2))
    assert all(0 <= score <= 1 for _, score in odd.values())
    assert language.identify(odd_docs, language.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_copies_neither_fill_nor_empty_the_language_sample(spark, monkeypatch):
    """Made-up texts: one has 3,000 copies, 100 have none."""
    texts = ["the same short text"] * 3000 + [f"a text of its own with the number {i}" for i in range(100)]
    docs, seen = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"), []
    monkeypatch.setattr(language.ByteNetwork, "fit", lambda self, windows, labels: seen.extend(map(bytes, windows)) or self)
    language.train(docs, per_language=50)
    assert len(set(seen)) > 25 and max(map(seen.count, seen)) < 10


def test_windows_hold_the_whole_text():
    text = bytes(range(1, 256)) * 5
    assert language.to_windows(text).ravel()[: len(text)].tobytes() == text.lower()


def test_quality_scores_against_labels(tables, odd_docs, no_docs):
    scorer = quality_classifier.train(tables["documents"])
    judged = quality_classifier.score_documents(tables["documents"], scorer).join(tables["labels"], "doc_id")
    right = judged.where((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).count()
    assert right >= 0.9 * judged.count()
    odd = {r.doc_id: r.quality_score for r in quality_classifier.score_documents(odd_docs, scorer).collect()}
    assert odd[0] == odd[1] == odd[2] == 0 and odd[4] > 0.5 > odd[12]
    assert quality_classifier.score_documents(no_docs).count() == 0


def test_learning_holds_few_bytes_for_each_byte_of_text():
    texts = [random.Random(i).randbytes(20_000) for i in range(400)]
    tracemalloc.start()
    quality_classifier.LinearScorer().fit(texts, np.arange(400) % 2, epochs=1, steps=1, batch=4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * sum(map(len, texts))


def test_votes_are_weighed_by_accuracy():
    good = sum(2 * 3**i for i in range(len(quality_classifier.LABELLERS)))
    patterns = np.array([good, good - 2, good - 1])
    meaning = quality_classifier.vote_meanings(patterns, np.array([900, 80, 20]))
    assert meaning[0] > 0.95 and meaning[1] < 0.1 and meaning[2] > 0.5


#: Made-up pages: copies, none, empty, long ones, and text that looks like archive records.
PAGES = [
    (1, "http://a/1", "<p>same</p>"), (2, "http://a/2 x", "<p>same</p>"), (3, None, None), (4, "http://a/4", ""),
    (5, "http://a/5", "é" * 70_000), (6, "http://a/6", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n" * 900),
    (7, "http://a/7\r\nWARC/1.1\r\n", "\r\n\r\n0\r\n\r\n"), (None, "http://a/8", "<p>same</p>"), (5, "http://a/5", "é" * 70_000),
]


def test_archives_give_back_every_page(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages.withColumn("digest", F.lit("clash")), f"{scratch}/archive")
    found = warc.read_pages(spark, f"{scratch}/archive").collect()
    expected = [
        (i, "revisit", {2: 1, 4: 3}[i], None) if i in (2, 4) else (i, "response", None, (html or "").encode())
        for i, _, html in PAGES
    ]
    assert counted((*r[:3], r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload)) for r in found) == counted(expected)


def test_a_missing_segment_is_an_error(spark, scratch):
    warc.write_archive(spark.createDataFrame(PAGES[4:5], "page_id long, url string, html string"), f"{scratch}/archive")
    records = warc.read_records(spark, f"{scratch}/archive")
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassemble(records.where("segment is null or segment != 3")).collect()


def test_digest_and_chunks(spark):
    payloads = [b"", b"abc", bytes(range(256)) * 100]
    rows = spark.createDataFrame([(p,) for p in payloads], "p binary").select("p", warc.payload_digest(F.col("p"))).collect()
    assert {bytes(r[0]): r[1] for r in rows} == {p: base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads}
    assert warc.unchunked(b"3;x=y\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"


def count_of(text: str) -> int:
    return token_counts.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))(text)


def test_counts_after_edits_equal_counts_from_scratch():
    chance = random.Random(3)
    parts = [" the", "mill ", "\n\n", "  ", "é", "x1", "'s", ".", " ", "word" * 9, " ", "\x1c"]
    for _ in range(60):
        text = "".join(chance.choice(parts) for _ in range(chance.choice([0, 3, 900, 4000])))
        tree = token_counts.tree_of(text, count_of)
        assert tree.total == count_of(text)
        for _ in range(8):
            start, length = chance.randrange(len(text) + 5), chance.choice([0, 1, 7, 3000])
            insert = "".join(chance.choice(parts) for _ in range(chance.choice([0, 1, 4, 2000])))
            expected = text[:start] + insert + text[start + length :]
            text, _ = tree.edit(text, start, length, insert, count_of)
            assert text == expected and tree.total == count_of(text) and tree.chars[1] == len(text)


def test_edits_encode_little_of_a_long_text(odd_docs):
    edits = "array(struct(1000 as start, 3 as length, 'new' as insert), struct(0 as start, 0 as length, '' as insert))"
    docs = odd_docs.withColumn("edits", F.expr(f"case when doc_id != 3 then {edits} end"))
    for r in token_counts.apply_edits(token_counts.count_tokens(docs)).collect():
        assert r.n_tokens == count_of(r.text or "")
        assert r.chars_encoded < 8000
    assert token_counts.count_tokens(odd_docs.limit(0)).count() == 0
