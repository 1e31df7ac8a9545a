"""Packed sequences put together again give every document's ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, size):
    tokenizer = Tokenizer.from_file(FILE)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == size or (at < size and at & (at - 1) == 0)


def test_every_id_lies_in_one_piece(spark):
    """Invented texts with odd words, white space, special-token strings, and a very long text."""
    rng = random.Random(2)
    words = ["The", "the", "don't", "Straße", "é", "é", "İ", "x1y22", "...", "日本語", "<|endoftext|>", "a b", "'s", "H̱"]
    texts = {i: rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randrange(0, 300))) for i in range(80)}
    texts |= {100: None, 101: "", 102: " \n", 103: " ".join(rng.choices(words, k=9000))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    check(packing.pack_documents(docs, FILE).collect(), texts, 2048)
    check(packing.pack_documents(docs, FILE, size=64).collect(), texts, 64)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string, place string"
    assert packing.pack_documents(spark.createDataFrame([], schema), FILE).count() == 0
    rows = packing.pack_documents(spark.createDataFrame([(None, "a b", "x")], schema), FILE).collect()
    assert sum(r.length for r in rows) == 3


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = packing.hilbert_place(points, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
