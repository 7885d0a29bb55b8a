"""Benchmark questions and answers that occur in training documents.

Texts are compared as words in lower case. Every ten consecutive words of a benchmark
item are a window, and all windows together make one Aho-Corasick automaton, whose
symbols are whole words. A document is read once from front to back, and what matches
is mapped back to its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

WINDOW = 10
#: Windows that one automaton holds (some 100 bytes a word). A larger benchmark is
#: searched in several passes over the documents, so memory stays bounded.
WINDOWS_AT_ONCE = 200_000

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes of words stay, A-Z in lower case; all other ASCII becomes a space.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")

HITS = "array<struct<first_word: int, end_word: int, start: int, end: int>>"


def item_windows(items: DataFrame, size: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``words`` of every window with the ``item_id`` it comes from.

    An item with fewer words than a window is one window; an item without words has none.
    """
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = F.filter(F.split(F.translate(F.col(text_col), LETTERS, LETTERS.lower()), separators), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.select(F.col(id_col).cast("string").alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
        .distinct()
    )


def automaton(windows: list[tuple[list[str], str | None]]) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Numbers of all words in the windows, and the automaton over these numbers.

    Each match gives the window's number of words and the items that have it.
    """
    numbers: dict[bytes, int] = {}
    items: dict[tuple[int, ...], set[str]] = {}
    for words, item_id in windows:
        symbols = tuple(numbers.setdefault(w.encode(), len(numbers) + 1) for w in words)
        items.setdefault(symbols, set()).update([] if item_id is None else [item_id])
    found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for symbols, names in items.items():
        found.add_word(symbols, (len(symbols), names))
    found.make_automaton()
    return numbers, found


def hit_spans(text: bytes, covered: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Maximal ranges of hit words with their places in ``text``, counted in characters."""
    spans: list[list[int]] = []
    for first, end in sorted(covered):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([first, end])
    places = [m.span() for m in WORD.finditer(text.translate(NORMAL))]
    out, at, characters = [], 0, 0
    for first, end in spans:
        ends = []
        for byte in (places[first][0], places[end - 1][1]):
            characters += len(text[at:byte].decode())
            at = byte
            ends.append(characters)
        out.append((first, end, *ends))
    return out


def scan(texts: DataFrame, windows: list[tuple[list[str], str | None]]) -> DataFrame:
    """``n_words``, the ``hits`` of the windows and the ``items`` they come from, for every text."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, machine = automaton(windows)
        number = numbers.get
        for part in parts:
            rows = []
            for text in part["text"]:
                words = text.translate(NORMAL).split()
                covered, items = [], set()
                if words and numbers:
                    for last, (length, names) in machine.iter(tuple([number(w, 0) for w in words])):
                        covered.append((last + 1 - length, last + 1))
                        items |= names
                rows.append((len(words), hit_spans(text, covered) if covered else [], list(items)))
            yield part[["doc_id", "text_key"]].assign(**dict(zip(("n_words", "hits", "items"), zip(*rows, strict=True), strict=True))) if rows else part[[]]

    return texts.mapInPandas(read, f"doc_id string, text_key long, n_words long, hits {HITS}, items array<string>")


def joined_hits(hits: Column) -> Column:
    """``hits`` in order, those that touch joined to one."""

    def add(done: Column, hit: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.when(hit["end_word"] > last["end_word"], hit).otherwise(last)
        wider = F.struct(last["first_word"].alias("first_word"), longer["end_word"].alias("end_word"), last["start"].alias("start"), longer["end"].alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))
        return F.when((F.size(done) > 0) & (hit["first_word"] <= F.try_element_at(done, F.lit(-1))["end_word"]), joined).otherwise(F.concat(done, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.array().cast(HITS), add)


def benchmark_hits(
    docs: DataFrame, items: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", windows_at_once: int = WINDOWS_AT_ONCE
) -> DataFrame:
    """Where windows of benchmark items occur in documents, one row per input row.

    Returns doc_id, n_words, n_hit (words inside any occurrence), ``hits`` (maximal ranges
    of hit words, with ``start`` and ``end`` in characters of the original text) and
    ``items`` (ids of the items with occurring windows, sorted as text). A null or empty
    text has no words. Rows that repeat get equal results each. An item without an id marks
    words but isn't named; items that share an id count as one. Without items nothing is hit.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # As text, ids stay exact in pandas even where some are missing.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    windows = stored(item_windows(items, size), "benchmark-windows")
    passes = max(1, -(-windows.count() // windows_at_once))
    share = F.pmod(F.xxhash64("words", "item_id"), F.lit(passes))
    found, *others = (scan(texts, [tuple(w) for w in windows.where(share == i).select("words", "item_id").collect()]) for i in range(passes))
    if others:
        further = (
            reduce(DataFrame.unionAll, others)
            .where("size(hits) > 0")
            .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
            .agg(F.flatten(F.collect_set("hits")).alias("more_hits"), F.flatten(F.collect_set("items")).alias("more_items"))
        )
        found = found.join(further, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
            "doc_id",
            "n_words",
            joined_hits(F.concat("hits", F.coalesce("more_hits", F.array()))).alias("hits"),
            F.array_distinct(F.concat("items", F.coalesce("more_items", F.array()))).alias("items"),
        )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end_word"] - hit["first_word"])
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", n_hit.alias("n_hit"), "hits", F.array_sort("items").alias("items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark table, and in which of its items."""
    found = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
