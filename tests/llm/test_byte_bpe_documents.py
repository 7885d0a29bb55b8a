"""Encoding and decoding whole tables of documents gives every text back."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import decode_documents, encode_and_decode, encode_documents

RANKS = {bytes([i]): i for i in range(256)} | {b"th": 256, b" th": 257, b"the": 258, b" the": 259}


def test_texts_come_back(spark):
    texts = ["the cat, the hat", None, "", " the\n\tthe é 猫 " * 3000, "the cat, the hat"] + [f"row {i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    want = {i: (t or "").encode() for i, t in enumerate(texts)}
    encoded = encode_documents(docs, RANKS)
    once = {r.doc_id: r for r in encode_and_decode(docs, RANKS).collect()}
    twice = {r.doc_id: r for r in decode_documents(encoded, RANKS).collect()}
    assert {i: bytes(r.decoded) for i, r in once.items()} == want
    assert once == twice
    assert (once[0].n_tokens, once[0].ids.split(",")[0]) == (len(once[0].ids.split(",")), "258")
    assert (once[1].n_tokens, once[1].ids) == (once[2].n_tokens, once[2].ids) == (0, "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(docs, RANKS).count() == 0
