"""Training corpus from raw documents, in five stages.

Toxic documents go, then exact copies, then near copies; sources are mixed to equal
shares, and the texts are encoded as token ids. Every stage takes the documents that
its predecessor kept, and its result is stored before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the classifier, fitted on the labels table, scores below 0.5."""
    model = toxicity.fit_on_labels(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of rows with equal texts, the one with the largest id.

    Rows are told apart by id and text, so an id that stands for several texts loses only
    the texts that another row keeps. Of rows that repeat both, one stays.
    """
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text_sha256")).alias("key"), F.struct("*").alias("doc"))
    found = exact_dedup.exact_duplicates(docs).groupBy(F.struct("doc_id", "text_sha256").alias("found"))
    copies = stored(found.agg(F.max("kept").alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "exact-copies")
    alone = rows.join(copies, F.col("key") == F.col("found"), "left_anti").select("doc")
    # Mostly an empty table; stored by itself, it is small enough to spare the documents a second shuffle.
    repeats = stored(copies.where("stays"), "repeated-rows")
    repeated = rows.join(repeats, F.col("key") == F.col("found"), "left_semi").groupBy("key").agg(F.min("doc").alias("doc"))
    return alone.unionByName(repeated.select("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of documents with close fingerprints, the one with the smallest id.

    Rows are told apart by id and text, as an id may stand for several texts.
    """
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    copies = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("found")), "near-copies")
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    return rows.join(copies, F.col("key") == F.col("found"), "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents repeated so that every source has the same share of the characters."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens, ids and the digest of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.encode_and_decode(docs, ranks).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
