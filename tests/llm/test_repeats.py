"""Repeat removal on small made-up documents."""

from __future__ import annotations

from ledgerline.llm.repeats import remove_repeats


def test_documents_without_an_id(spark):
    passage = "a passage that several documents share word for word"
    texts = [(None, f"First {passage} one"), (None, f"Second: {passage}, two"), (0, f"Third - {passage}; three"), (2**60 + 1, "Nothing that repeats in here")]
    found = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), length=30).collect()
    assert sorted(((r.doc_id, bytes(r.kept).decode()) for r in found), key=str) == sorted(
        [(None, "First one"), (None, "Second:, two"), (0, "Third -; three"), (2**60 + 1, "Nothing that repeats in here")], key=str
    )
