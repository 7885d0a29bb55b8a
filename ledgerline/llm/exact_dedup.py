"""Exact duplicate documents by deterministic block naming.

Every text is cut into blocks of a fixed number of characters. All blocks are sorted
and numbered, equal blocks alike; then adjacent numbers of a document are paired and
the pairs numbered the same way, until each document has one number left. Two texts
get the same (level, number) exactly when they are equal: no hash decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

BLOCK_CHARS = 4096
CARRIED = ["row_id", "doc_id", "text_sha256", "n_blocks", "pos"]
NUMBERED = "row_id long, doc_id long, text_sha256 string, n_blocks int, pos int, part int, rank long"


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``name``: the dense rank of their ``keys`` over the whole table.

    Keys are sorted by a hash first and by their value within it, so only hashes are
    sampled to lay out the ranges. Rows are range-partitioned by hash and row: a key that
    a third of all rows share spreads over many tasks. Each task ranks its own sorted rows
    and adds one summary row (its first and last key, its number of keys); the summaries,
    one per task, give every task the rank at which it starts. Should two different keys
    with one hash meet at the edge of a task, the order is laid out anew with another hash.
    """
    for seed in count():
        hashed = rows.withColumn("hash", F.xxhash64(F.lit(seed), *keys))
        local, starts = _ranked_by_task(hashed, ["hash", *keys])
        starts = stored(starts, "first-names")
        if starts.where("torn").isEmpty():
            # One row per task of the numbering stage: its size is bounded by the partition count.
            return (
                local.where("row_id is not null")
                .join(F.broadcast(starts), "part")
                .select(*CARRIED, (F.col("start") + F.col("rank")).alias("name"))
            )


def _ranked_by_task(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with their rank within their task, and the rank at which each task starts."""
    key_type = ", ".join(f"{side}_{k} {rows.schema[k].dataType.simpleString()}" for side in ("first", "last") for k in keys)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first = last = None
        at = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            changed = np.zeros(batch.num_rows, dtype=bool)
            for k in keys:
                col = batch.column(k)
                changed[1:] |= pc.not_equal(col.slice(1), col.slice(0, len(col) - 1)).to_numpy(zero_copy_only=False)
            head = [batch.column(k)[0].as_py() for k in keys]
            changed[0] = last is not None and head != last
            ranks = at + np.cumsum(changed)
            first = first or head
            last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
            at = int(ranks[-1])
            columns = [batch.column(c) for c in CARRIED]
            columns += [pa.array(np.full(batch.num_rows, part, dtype=np.int32)), pa.array(ranks.astype(np.int64))]
            columns += [pa.nulls(batch.num_rows, batch.column(k).type) for _ in range(2) for k in keys]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        if last is not None:
            types = [batch.column(k).type for k in keys]
            edges = [pa.array([v], t) for v, t in zip([*first, *last], types * 2, strict=True)]
            empty = [pa.nulls(1, batch.column(c).type) for c in CARRIED]
            summary = [*empty, pa.array([part], pa.int32()), pa.array([at + 1], pa.int64()), *edges]
            yield pa.RecordBatch.from_arrays(summary, names=names)

    names = [*CARRIED, "part", "rank", *(f"{side}_{k}" for side in ("first", "last") for k in keys)]
    placed = rows.repartitionByRange(keys[0], "row_id", "pos").sortWithinPartitions(*keys)
    local = stored(placed.select(*CARRIED, *keys).mapInArrow(rank, f"{NUMBERED}, {key_type}"), "block-names")
    order = Window.orderBy("part")
    same = F.lit(True)
    for k in keys:
        same &= F.lag(f"last_{k}").over(order) == F.col(f"first_{k}")
    torn = (F.lag(f"last_{keys[0]}").over(order) == F.col(f"first_{keys[0]}")) & ~same
    starts = (
        local.where("row_id is null")
        .withColumn("continues", F.coalesce(same, F.lit(False)).cast("long"))
        .withColumn("torn", F.coalesce(torn, F.lit(False)))
        .select("part", "torn", (F.sum(F.col("rank") - F.col("continues")).over(order) - F.col("rank")).alias("start"))
    )
    return local, starts


def document_identities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per input row: row_id, doc_id, text_sha256, level and name.

    Rows have the same (level, name) exactly when their texts are equal. A null text
    counts as empty. Repeated rows keep a row each (``row_id`` tells them apart).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id_col).cast("long").alias("doc_id"),
        text.alias("text"),
        F.greatest(F.lit(1), F.ceil(F.char_length(text) / block_chars)).cast("int").alias("n_blocks"),
    )
    cut = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda i: F.col("text").substr(i * block_chars + 1, F.lit(block_chars)),
    )
    blocks = whole.select("row_id", "doc_id", F.sha2("text", 256).alias("text_sha256"), "n_blocks", F.posexplode(cut).alias("pos", "block"))
    names = _numbered(blocks, ["block"])
    level = 0
    done = []
    while True:
        done.append(names.where("n_blocks = 1").select("row_id", "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        rest = names.where("n_blocks > 1")
        if rest.isEmpty():
            break
        side = F.col("pos") % 2
        pairs = rest.groupBy("row_id", (F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max("doc_id").alias("doc_id"),
            F.max("text_sha256").alias("text_sha256"),
            F.ceil(F.max("n_blocks") / 2).cast("int").alias("n_blocks"),
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = _numbered(pairs, ["left", "right"])
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the document that stays for its text.

    Of equal texts the row with the largest id stays (of rows that repeat that id, one).
    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text in UTF-8, a
    null text counting as empty); an empty table gives no rows.
    """
    named = stored(document_identities(docs, id_col, text_col), "identities")
    groups = (
        named.groupBy("level", "name")
        .agg(F.max(F.struct("doc_id", "row_id")).alias("stays"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    stays = F.coalesce(F.col("stays"), F.struct("doc_id", "row_id"))
    return named.join(groups, ["level", "name"], "left").select(
        "doc_id",
        stays["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (stays["row_id"] == F.col("row_id")).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """:func:`exact_duplicates` over the whole documents table."""
    return exact_duplicates(read_table(spark, root, "documents"))
