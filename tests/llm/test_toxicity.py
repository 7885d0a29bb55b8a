"""The classifier learns a marker from labelled texts and finds it in held-out ones."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from ledgerline.llm.toxicity import fit_on_labels, toxicity_score


def test_held_out_texts_are_told_apart(spark):
    # Made-up words stand for insults.
    random.seed(2)
    words = ["".join(random.choices("aeiou", k=3)) for _ in range(80)]
    rows, labels = [], []
    for i in range(400):
        toxic = int(i % 4 == 0)
        text = random.choices(words, k=40) + ["zzkrw", "qvxgrr"] * (2 * toxic)
        random.shuffle(text)
        rows.append((i, " ".join(text), 0.5))
        labels.append((i, toxic if i % 50 else None))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1002, "a", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    model = fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(F.col("text"), model)).collect()}
    held_out = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    right = [(got[i] >= 0.5) == (i % 4 == 0) for i in held_out]
    assert sum(right) / len(right) > 0.95
    assert got[1000] == got[1001] == got[1002] < 0.5


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit_on_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity_score(F.col("text"), model)).first()[0] < 0.5
