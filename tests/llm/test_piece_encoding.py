"""Piece ids against those of the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from clickwise.llm import piece_encoding, queries


@pytest.fixture(scope="module")
def pieces():
    return piece_encoding.pieces(piece_encoding.read_model())


def same_as_library(pieces, text: str) -> bool:
    return np.frombuffer(pieces.encode(text), "<u4").tolist() == pieces.processor.encode(text, add_bos=True, add_eos=True)


def test_random_texts_encode_as_in_the_library(pieces):
    chance = random.Random(3)
    known = sorted(pieces.ids)
    # Made-up strings of pieces, blanks, control characters and characters that no piece covers.
    odd = [" ", "   ", "\n", "\t", "\x00", "▁", "<s>", "<0x41>", "é", "é", "①", "🎉", "﻿", "中文"]
    for _ in range(20_000):
        parts = [chance.choice(odd) if chance.random() < 0.4 else chance.choice(known).replace("▁", " ") for _ in range(chance.randrange(12))]
        text = "".join(parts)
        assert same_as_library(pieces, text), text


def test_one_long_word_encodes_as_in_the_library(pieces):
    chance = random.Random(4)
    assert same_as_library(pieces, "".join(chance.choices("abcdefghij", k=100_000)))
    assert same_as_library(pieces, " " * 5_000 + "a" * 5_000)


def test_documents_come_back(spark, odd_docs, no_docs):
    model = piece_encoding.read_model()
    docs = odd_docs.withColumnRenamed("lang", "piece_ids").withColumnRenamed("source", "decoded")
    found = piece_encoding.decode_texts(piece_encoding.encode_texts(docs, model), model).collect()
    assert len(found) == odd_docs.count()
    assert all(r.decoded == (r.text or "") for r in found)
    assert piece_encoding.encode_texts(no_docs, model).count() == 0


def test_checksums(spark, scratch, odd_docs, pieces):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id is not null").collect()}
    for r in queries.piece_ids(spark, scratch).where("doc_id is not null").collect():
        ids = pieces.processor.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(pieces.processor.decode(ids).encode()).hexdigest()
