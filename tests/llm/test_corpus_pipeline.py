"""Stages of the training corpus pipeline on small tables with repeated ids and rows."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, found string"
LONG = " ".join(f"word{i}" for i in range(200))


def kept(docs):
    return sorted(map(tuple, docs.collect()), key=str)


def test_exact_copies_leave_other_texts_of_their_id(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "b", "y"), (3, "c", None), (3, "c", None), (None, "d", "z"), (4, None, "n"), (5, "", "e")]
    docs = spark.createDataFrame(rows, COLUMNS)
    expected = [(1, "a", "x"), (2, "b", "y"), (3, "c", None), (None, "d", "z"), (5, "", "e")]
    assert kept(corpus_pipeline.drop_exact_copies(spark, docs, "")) == sorted(expected, key=str)
    assert kept(corpus_pipeline.drop_exact_copies(spark, docs.limit(0), "")) == []


def test_one_document_of_each_near_group_stays(spark):
    rows = [(1, "quite another text than the rest", "x"), (1, LONG, "x"), (1, LONG + " ", "y"), (2, LONG.upper(), "y"), (None, "a text without an id", "z")]
    docs = spark.createDataFrame(rows, COLUMNS)
    left = kept(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert len(left) == 3
    assert sum(text.strip().lower() == LONG for _, text, _ in left) == 1
    assert kept(corpus_pipeline.drop_near_copies(spark, docs.limit(0), "")) == []
