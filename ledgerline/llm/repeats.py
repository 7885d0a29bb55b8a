"""Removal of byte strings that repeat across or within documents.

A string of ``length`` bytes is repeated if it starts anywhere else too. The decision is
made on a generalised suffix order built column by column: every round puts one more
symbol in front of every text piece, the symbols in the current order of the pieces are
that round's part of the collection's Burrows-Wheeler transform, their stable sort is
the next order, and common prefix lengths are updated along with it. Symbols are read
from a sequential scratch file, column block by column block.

To keep one task's collection small, texts are first cut at anchors: of all short grams
within a string, the one with the least hash. Equal strings have equal anchors at equal
places, so pieces meet by anchor, and symbols are compared at the same distance from it
only. Pieces whose anchor occurs once hold no repeated string and go no further; equal
pieces travel as one with their number of copies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

LENGTH = 400
GRAM = 64
#: Bytes of a text whose anchors are searched at once, a power of two.
STRETCH = 1 << 20
COLUMNS_AT_ONCE = 32
BASE = 0x9E3779B97F4A7C15 | 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    size = STRETCH + 1
    up, down = (np.full(size, x, dtype=np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def anchored_runs(data: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of starts of ``length``-byte strings that have the same anchor.

    Yields arrays of each run's first start, number of starts, distance from the first
    start to the anchor, and anchor hash.
    """
    gram = min(GRAM, length)
    for begin in range(0, max(0, len(data) - length + 1), STRETCH - length):
        part = np.frombuffer(data, dtype=np.uint8, offset=begin, count=min(STRETCH - 1, len(data) - begin))
        up, down = _powers()
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        hashes = (sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        low = np.uint64(STRETCH - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, wide = 1, length - gram + 1
        while 2 * width <= wide:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wide:
            least = np.minimum(least[: len(least) - (wide - width)], least[wide - width :])
        least = least[: STRETCH - length]
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        anchor = (least[first] & low).astype(np.int64)
        yield begin + first, np.diff(np.append(first, len(least))), anchor - first, hashes[anchor]


def runs_of(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of each text, with its anchor's hash and a signature of its bytes."""

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for doc_id, text_key, text in zip(part["doc_id"], part["text_key"], part["text"], strict=True):
                data = text.encode()
                for start, starts, offset, anchor in anchored_runs(data, length):
                    ends = (start + starts + length - 1).tolist()
                    signature = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends, strict=True)]
                    n = len(start)
                    out.append((np.full(n, doc_id), np.full(n, text_key), start, starts, offset, anchor.view(np.int64), np.array(signature, np.uint64).view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(RUN, map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return docs.mapInPandas(cut, "doc_id long, text_key long, start int, starts int, offset int, anchor long, signature long")


RUN = ["doc_id", "text_key", "start", "starts", "offset", "anchor", "signature"]


def repeated_starts(first: np.ndarray, starts: np.ndarray, end: np.ndarray, copies: np.ndarray, symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns at which a ``length``-byte string starts that another piece has too.

    Row i of ``symbols`` is a piece with bytes in columns ``first[i]`` to ``end[i]``;
    strings that start in its first ``starts[i]`` columns are judged. Returns the piece,
    first column and last column of each range of repeated starts.
    """
    pieces, width = symbols.shape
    order = np.arange(pieces)
    common = np.zeros(pieces + 1, dtype=np.int32)  # with the piece before; the last one is a stop
    repeated = np.zeros(pieces, dtype=bool)
    turns: list[tuple[np.ndarray, np.ndarray]] = []
    for stop in range(width, 0, -COLUMNS_AT_ONCE):
        begin = max(0, stop - COLUMNS_AT_ONCE)
        block = np.ascontiguousarray(symbols[:, begin:stop].T)
        for column in range(stop - 1, begin - 1, -1):
            there = (first <= column) & (column < end)
            transform = np.where(there, block[column - begin].astype(np.uint16) + 1, 0)[order]
            moved = np.argsort(transform, kind="stable")
            sorted_symbols = transform[moved]
            between = np.minimum.reduceat(common, moved + 1)
            same = (sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] > 0)
            common[1:-1] = np.where(same, between[:-1] + 1, 0)
            order = order[moved]
            shared = np.empty(pieces, dtype=bool)
            shared[order] = (common[:-1] >= length) | (common[1:] >= length)
            now = (shared | (copies > 1)) & (first <= column) & (column < first + starts)
            turned = np.flatnonzero(now != repeated)
            turns.append((turned, np.full(len(turned), column)))
            repeated = now
    open_now = np.flatnonzero(repeated)
    turns.append((open_now, np.full(len(open_now), -1)))
    piece, column = (np.concatenate(x) for x in zip(*turns, strict=True))
    by_piece = np.lexsort((-column, piece))
    piece, column = piece[by_piece], column[by_piece]
    return piece[::2], column[1::2] + 1, column[::2]


def compare_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated starts (anchor, signature, low, high) of pieces that share anchors."""
    reach = length - min(GRAM, length)
    width = reach + length

    def construct(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with tempfile.TemporaryFile() as scratch:
            known = []
            for part in parts:
                rows = np.zeros((len(part), width), dtype=np.uint8)
                for row, offset, data in zip(rows, part["offset"], part["data"], strict=True):
                    row[reach - offset : reach - offset + len(data)] = np.frombuffer(data, dtype=np.uint8)
                scratch.write(rows.data)
                known.append(part[["anchor", "signature", "starts", "offset", "copies"]])
            if not sum(map(len, known)):
                return
            scratch.flush()
            table = pd.concat(known, ignore_index=True)
            first = reach - table["offset"].to_numpy()
            starts = table["starts"].to_numpy()
            symbols = np.memmap(scratch, dtype=np.uint8, mode="r", shape=(len(table), width))
            piece, low, high = repeated_starts(first, starts, first + starts + length - 1, table["copies"].to_numpy(), symbols, length)
            found = table.iloc[piece]
            yield pd.DataFrame({"anchor": found["anchor"].to_numpy(), "signature": found["signature"].to_numpy(), "low": low - first[piece], "high": high - first[piece]})

    return pieces.repartition("anchor").mapInPandas(construct, "anchor long, signature long, low int, high int")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, text_key and ``spans`` (start and end in bytes) of texts that hold repeated strings."""
    runs = stored(runs_of(texts, length), "runs")
    distinct = runs.groupBy("anchor", "signature").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "starts", "offset")).alias("one")
    )
    same_anchor = Window.partitionBy("anchor")
    candidates = stored(
        distinct.withColumn("variants", F.count("*").over(same_anchor))
        .withColumn("all_copies", F.sum("copies").over(same_anchor))
        .where("all_copies > 1")
        .select("anchor", "signature", "copies", "variants", "one.*"),
        "repeat-candidates",
    )
    whole = candidates.where("variants = 1").select("anchor", "signature", F.lit(0).alias("low"), (F.col("starts") - 1).alias("high"))
    wanted = (
        candidates.where("variants > 1")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("anchor", "signature", "copies", "start", "starts", "offset")).alias("pieces"))
    )

    def take(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for text, pieces in zip(part["text"], part["pieces"], strict=True):
                data = text.encode()
                out = pd.DataFrame(list(pieces))
                out["data"] = [data[a : a + n + length - 1] for a, n in zip(out["start"], out["starts"], strict=True)]
                yield out.drop(columns="start")

    pieces = (
        texts.join(wanted, ["doc_id", "text_key"])
        .select("text", "pieces")
        .mapInPandas(take, "anchor long, signature long, copies long, starts int, offset int, data binary")
    )
    ranges = stored(whole.unionByName(compare_pieces(pieces, length)), "repeat-ranges")
    return (
        runs.join(ranges, ["anchor", "signature"])
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end"))).alias("spans"))
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that a repeated ``length``-byte string covers.

    Texts are UTF-8 bytes; a null text counts as empty, and rows that repeat are copies of
    each other. Strings never cross documents, overlaps count, and all strings are judged
    on the input. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the remaining bytes).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc_id = F.col(id_col).cast("long")
    # Joins need keys that are never null, so a missing id becomes 0 and is told apart by the text key.
    texts = docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"), F.xxhash64(text, doc_id.isNull()).alias("text_key"), text.alias("text")
    )

    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, no_id, text, spans in zip(part["doc_id"], part["no_id"], part["text"], part["spans"], strict=True):
                data = text.encode()
                kept, n_spans, at, end = [], 0, 0, -1
                for a, b in sorted((s["start"], s["end"]) for s in (() if spans is None else spans)):
                    if a > end:
                        n_spans += 1
                        kept.append(data[at:a])
                    at = end = max(end, b)
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id, no_id, len(data), len(data) - len(kept), n_spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "no_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        texts.join(repeated_spans(texts.drop("no_id"), length), ["doc_id", "text_key"], "left")
        .select("doc_id", "no_id", "text", "spans")
        .mapInPandas(remove, "doc_id long, no_id boolean, n_bytes long, n_removed long, n_spans long, kept binary")
        .select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Removal counts, the digest of the remaining bytes and the remaining text for the whole documents table.

    Removal may cut a character in two; what is left of it shows as U+FFFD in ``text``.
    """
    removed = remove_repeats(read_table(spark, root, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))
