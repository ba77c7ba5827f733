"""Rules, overlap with benchmarks, licences, shards and mixes against plain Python versions."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from plain import PARAGRAPH, counted, overlap, phrase_places, repeated_lines, repeated_passage_words, terms, whole_words
from pyspark.sql import functions as F

from clickwise.llm import decontamination, license_scan, mixing, quality_rules, sharding


def both(odd_docs, tables):
    return odd_docs.unionByName(tables["documents"])


def test_rule_counts_match_plain_python(odd_docs, tables):
    docs = both(odd_docs, tables)
    found = quality_rules.apply_rules(docs.withColumn("kept", F.lit("clash")).withColumn("N_WORDS", F.lit(1)))
    expected = []
    for r in docs.collect():
        words, text = whole_words(r.text), r.text or ""
        n, repeated = len(words), repeated_passage_words(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        failed = n < 20 or 100 * repeated > 30 * n
        expected.append((r.doc_id, n, sum(map(len, words)), symbols, repeated_lines(r.text), repeated, failed))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted(found.select(*columns).collect()) == counted(expected)
    assert found.where("base_failed and kept").count() == 0
    assert found.where("kept is null").count() == 0


def test_rules_keep_prose_and_reject_filler(spark):
    filler = "the&&& of*** mill$$$ " * 20
    docs = spark.createDataFrame([(1, PARAGRAPH), (2, filler)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.apply_rules(docs).collect()} == {1: True, 2: False}


def test_benchmark_overlap_matches_plain_python(spark, odd_docs, tables):
    # Made-up items: one within the made-up texts, a single word, repeated ids, no id, no words.
    items = [(900, PARAGRAPH[30:150]), (901, "One"), (901, "élan"), (None, "kelvin"), (902, None), (903, "?!")]
    items += [tuple(r) for r in tables["benchmark"].select("item_id", "text").collect()]
    docs = both(odd_docs, tables)
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    expected = []
    for r in docs.collect():
        hit, ids = overlap(r.text, items)
        expected.append((r.doc_id, len(terms(r.text)), hit, ",".join(sorted(ids)), hit > 0))
    rows = found.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ","), "contaminated").collect()
    assert counted(rows) == counted(expected)
    assert sum(x[4] for x in expected) > 5


def test_one_changed_word_is_a_proximity_match(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, item.replace("zeta", "other")), (2, item), (3, "zeta " * 5)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.contaminated, r.n_near) for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {1: (False, 1), 2: (True, 0), 3: (False, 0)}


def test_license_phrases_match_plain_python(spark, odd_docs, tables):
    phrases = {t.text: t.label for t in license_scan.PHRASES}
    # Made-up texts: phrases over line ends, many in a row, and one with its words in another order.
    more = [(50, "Under\nthe MIT\nLicense"), (51, "cc by nc " * 500), (52, "license mit the under"), (53, "under the mit licenſe")]
    docs = both(odd_docs, tables).select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    expected = []
    for r in docs.collect():
        places = phrase_places(r.text, phrases)
        starts = [i for i, _ in places]
        labels = ",".join(sorted({x for _, x in places}))
        expected.append((r.doc_id, len(terms(r.text)), len(places), min(starts, default=None), max(starts, default=None), labels))
    found = license_scan.scan_licenses(docs).drop("labels", "score")
    assert counted(found.collect()) == counted(expected)


def test_notices_are_found_with_some_words_missing(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [(1, f"{PARAGRAPH} {notice}"), (2, notice.replace("hereby ", "")), (3, notice[:40]), (4, PARAGRAPH)]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.base_labels, r.labels) for r in found} == {1: ("", "mit"), 2: ("", "mit"), 3: ("", ""), 4: ("", "")}


def test_best_fit_decreasing_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    sizes = [(i * 7919) % 997 + 1 for i in range(500)]
    expected, rooms = [0] * len(sizes), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, k) for k, room in enumerate(rooms) if room >= sizes[i]]
        k = min(fits)[1] if fits else len(rooms)
        rooms[k:] = rooms[k:] or [2000]
        rooms[k] -= sizes[i]
        expected[i] = k
    assert sharding.best_fit_decreasing(sizes, 2000) == expected


def test_shards_are_even_whole_and_gapless(odd_docs, tables):
    docs = tables["documents"].unionByName(tables["documents"].withColumn("doc_id", F.col("doc_id") + 1000))
    rows = sharding.shard_documents(docs.withColumn("slot", F.lit("clash")), 5).collect()
    assert Counter((r.doc_id, zlib.crc32(r.text.encode())) for r in rows) == Counter(
        (r.doc_id, zlib.crc32(r.text.encode())) for r in docs.collect()
    )
    shards, slots, size = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        shards[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
        size[r.shard] += len(r.text.encode()) + 8
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.03 * min(size.values()) and set(size) == set(range(5))
    odd = sharding.shard_documents(odd_docs, 3)
    assert counted(odd.select("doc_id", "text").collect()) == counted(odd_docs.select("doc_id", "text").collect())


def test_stored_texts_get_their_slots_without_a_shuffle(spark, odd_docs, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sharding.shard_documents(odd_docs, 3).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def plain_targets(sizes: dict) -> dict:
    """Share the budget by weight; stop sources at twice their size and share what is over, until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while True:
        level = left / (sum(weight[s] for s in free) or 1)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= over


def test_mix_meets_the_targets(odd_docs, tables):
    docs = both(odd_docs, tables).withColumn("target", F.lit("clash"))
    rows = mixing.mix_sources(mixing.drawing_columns(docs)).collect()
    again = mixing.mix_sources(mixing.drawing_columns(docs.repartition(7))).collect()
    assert counted((r.doc_id, r.size, r.times) for r in rows) == counted((r.doc_id, r.size, r.times) for r in again)
    assert len(rows) == docs.count()
    sizes, taken, largest, target = Counter(), Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(whole_words(r.text)) and 0 <= r.times <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(sizes))
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(
        F.lit("a").alias("source"),
        F.lit(1).cast("long").alias("size"),
        F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.25).alias("quality"),
        F.xxhash64("id").alias("draw"),
    )
    n = {r.quality: r["count"] for r in mixing.mix_sources(docs, share=0.25).where("times > 0").groupBy("quality").count().collect()}
    assert sum(n.values()) == 1000 and n[1.0] > 2.5 * n[0.25]


def test_no_documents(no_docs, tables):
    assert quality_rules.apply_rules(no_docs).count() == 0
    assert decontamination.find_contamination(no_docs, tables["benchmark"]).count() == 0
    assert decontamination.find_contamination(tables["documents"], tables["benchmark"].limit(0)).where("contaminated").count() == 0
    assert license_scan.scan_licenses(no_docs).count() == 0
    assert sharding.shard_documents(no_docs, 4).count() == 0
    assert mixing.mix_sources(mixing.drawing_columns(no_docs)).count() == 0
