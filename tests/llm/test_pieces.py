"""Piece encoding of whole texts: every document comes back, white space included, with SentencePiece's own ids."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

from tidepool.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_document_and_its_white_space_come_back(spark):
    """Invented texts, some with characters that no piece holds."""
    texts = ["The  tokenization of\n\n  unbelievable\twords ", "straße déjà-vu 日本語 🦜🦜 \x01", "a" * 350, None, "", " \n", "The The", "The The"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pieces.encode_documents(docs, MODEL).collect()}
    assert [found[i].decoded for i in range(len(texts))] == texts
    assert found[3].ids is None and found[4].ids == [] and found[6].ids == found[7].ids
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0


def test_ids_are_those_of_sentencepiece(spark, sf001):
    """All documents, and invented texts with long words and runs of spaces."""
    texts = ["vipa", "ab" * 300, "unbelievable" * 40, "日本語の文章" * 60, "a▁b", "\tx\r\n  y", *(" " * n + "x" + " " * n for n in range(50))]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect() if r.text]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert {r.doc_id: r.ids for r in pieces.encode_documents(docs, MODEL).collect()} == dict(enumerate(own))
