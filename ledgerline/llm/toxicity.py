"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes ratios.

A text's features are the counts of its character n-grams, hashed into buckets. The log
ratio of a bucket's frequency in toxic and in other training texts scales it; buckets
whose ratio could well be chance are left out, so that the few telling n-grams of a long
text are not drowned by all the others. A logistic regression is fitted on what remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

NGRAMS = (3, 4, 5)
BUCKET_BITS = 17
#: Bound on the training texts of each label; beyond it, those with the lowest hashed ids are used.
TRAIN_ROWS_PER_LABEL = 5000
FIT_TASKS = 12
HELD_OUT_FOLDS = 5
#: Standard errors by which a bucket's log ratio must differ from zero.
MIN_DEVIATION = 3.0
#: A toxic training text counts as much as this many others.
TOXIC_WEIGHT = 3.0
RIDGE = 1e-4
#: Keeps the features of a text with hardly any telling n-gram short.
NORM_FLOOR = 25.0
#: Characters whose n-grams are hashed at once.
STRETCH = 1 << 20


class Model(NamedTuple):
    """``slot`` of each bucket (-1: left out); log ``ratio`` and ``weight`` of each slot; ``bias``."""

    slot: np.ndarray
    ratio: np.ndarray
    weight: np.ndarray
    bias: float


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's character n-grams, repeats included.

    Letters are lower-cased, and one space stands for any white space and for both ends.
    """
    chars = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for start in range(0, len(chars), STRETCH):
        part = chars[start : start + STRETCH + max(NGRAMS) - 1]
        rolled = part
        for n in range(2, min(max(NGRAMS), len(part)) + 1):
            rolled = rolled[:-1] * np.uint32(0x9E3779B1) + part[n - 1 :]
            if n in NGRAMS:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                yield (mixed >> np.uint32(32 - BUCKET_BITS))[:STRETCH]


def scaled_features(text: str, slot: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """The text's features by slot: log counts times log ratios, brought to about unit length."""
    counts = np.zeros(len(ratio), dtype=np.int64)
    for buckets in ngram_buckets(text):
        slots = slot[buckets]
        counts += np.bincount(slots[slots >= 0], minlength=len(ratio))
    values = np.log1p(counts) * ratio
    return values / np.sqrt(values @ values + NORM_FLOOR)


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0


def training_rows(labels: DataFrame, per_label: int, id_col: str, label_col: str) -> DataFrame:
    """train_id, label and weight of the training documents, at most ``per_label`` of each label.

    The weight restores each label's real frequency. Labels other than 0 and 1 are skipped.
    """
    usable = (
        labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col)))
        .groupBy(F.col(id_col).alias("train_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    picked = [
        usable.where(F.col("label") == label)
        .orderBy(F.xxhash64("train_id"), "train_id")
        .limit(per_label)
        .withColumn("weight", F.lit(max(1.0, totals.get(label, 0) / per_label)))
        for label in (0, 1)
    ]
    return picked[0].unionByName(picked[1])


def bucket_frequencies(texts: DataFrame) -> DataFrame:
    """bucket, toxic, clean: the number of texts of each label that hold the bucket."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for part in parts:
            for label, text in zip(part["label"], part["text"], strict=True):
                held = np.zeros(1 << BUCKET_BITS, dtype=bool)
                for buckets in ngram_buckets(text):
                    held[buckets] = True
                found[label] += held
        bucket = np.flatnonzero(found.any(axis=0))
        yield pd.DataFrame({"bucket": bucket, "clean": found[0, bucket], "toxic": found[1, bucket]})

    by_task = texts.select("label", "text").mapInPandas(count, "bucket int, clean long, toxic long")
    return by_task.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling_buckets(texts: DataFrame, n_toxic: int, n_clean: int) -> pd.DataFrame:
    """bucket and log ratio of the buckets that differ between the labels by more than chance."""
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = F.log(toxic / (n_toxic + 1)) - F.log(clean / (n_clean + 1))
    error = F.sqrt(1 / toxic + 1 / clean)
    return (
        bucket_frequencies(texts)
        .select("bucket", ratio.alias("ratio"), error.alias("error"))
        .where(F.abs("ratio") >= MIN_DEVIATION * F.col("error"))
        .orderBy("bucket")
        .toPandas()
    )


def fit(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit the classifier on the texts that ``training`` (train_id, label, weight) names.

    ``training`` must be small enough to broadcast. Without texts of both labels, or
    without n-grams that tell them apart, the model knows only how common the labels are.
    """
    named = docs.select(F.col(id_col).alias("train_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = named.join(F.broadcast(training), "train_id").select("label", "weight", "text")
    texts = stored(rows.repartition(FIT_TASKS), "toxicity-texts")
    known = {r["label"]: r for r in texts.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    slot = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    n_clean, n_toxic = (known[label]["n"] if label in known else 0 for label in (0, 1))
    told = telling_buckets(texts, n_toxic, n_clean) if n_clean and n_toxic else pd.DataFrame({"bucket": [], "ratio": []})
    ratio = told["ratio"].to_numpy(dtype=float)
    if not len(told):
        clean, toxic = (known[label]["weight"] if label in known else 0.0 for label in (0, 1))
        prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
        return Model(slot, ratio, ratio, prior if toxic else min(prior, -0.1))
    slot[told["bucket"]] = np.arange(len(told))

    @F.udf(VectorUDT())
    def features(text: str) -> SparseVector:
        values = scaled_features(text, slot, ratio)
        held = np.flatnonzero(values)
        return SparseVector(len(values), held, values[held])

    weight = F.col("weight") * F.when(F.col("label") == 1, TOXIC_WEIGHT).otherwise(1.0)
    vectors = texts.select(F.col("label").cast("double").alias("label"), weight.alias("weight"), features("text").alias("features"))
    regression = LogisticRegression(weightCol="weight", regParam=RIDGE, standardization=False, maxIter=50)
    fitted = regression.fit(stored(vectors, "toxicity-features"))
    return Model(slot, ratio, fitted.coefficients.toArray(), float(fitted.intercept))


def toxicity_score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            logits = np.array([scaled_features(t, model.slot, model.ratio) @ model.weight for t in part], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits + model.bias, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = TRAIN_ROWS_PER_LABEL) -> Model:
    """Fit on the ``toxic`` labels outside the held-out fold."""
    training = stored(training_rows(labels, per_label, "doc_id", "toxic"), "toxicity-training")
    return fit(docs, training)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score, prediction and fold of every document: doc_id, held_out, score, predicted.

    The score is 0 to 1, higher where toxic is likelier; ``predicted`` is 1 from 0.5.
    """
    docs = read_table(spark, root, "documents")
    model = fit_on_labels(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
