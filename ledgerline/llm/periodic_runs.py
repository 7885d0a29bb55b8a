"""Stretches of text that repeat with a period, such as looping generated text.

A run is a stretch of words that equals itself shifted by its period, at least two
periods long, and that no neighbouring word extends. Many texts are searched together.
Their words are recompressed: in turn, blocks of one symbol and pairs of symbols become
new symbols, until each text is a few symbols long. Equal stretches are compressed alike
but for their ends, so the resulting grammar tells how far two places agree in about as
many steps as it has levels. Places to compare come from a harmonic grid: for every
period p, words p apart at every p-th place, as no run of that period fits between them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
#: Words searched together, and places compared at once; they bound memory, not results.
WORDS_AT_ONCE = 500_000
PLACES_AT_ONCE = 300_000
#: Texts of this many symbols are not compressed further.
SHORT = 8

RUNS = "array<struct<start: long, length: long, period: long>>"


@dataclass
class Level:
    """One sequence of symbols, and how its symbols make up those of the next level.

    ``above`` is the symbol of the next level that each symbol belongs to, and ``begin``
    the first symbol of each of those; both have one entry more, for the end.
    """

    symbols: np.ndarray
    blocks: bool = False
    above: np.ndarray | None = None
    begin: np.ndarray | None = None

    def step(self, a: np.ndarray, b: np.ndarray, side: int) -> np.ndarray:
        """Symbols that surely agree next to the places ``a`` and ``b`` if the next one does."""
        if not self.blocks:
            return np.ones(len(a), dtype=np.int64)
        left = [abs(self.begin[self.above[x + side] + 1 + side] - x) for x in (a, b)]
        return np.minimum(*left)


def _renamed(first: np.ndarray, second: np.ndarray, names: int) -> tuple[np.ndarray, int]:
    """New names, from ``names`` on, for pairs of numbers; equal pairs get equal names."""
    pairs, name = np.unique(first * (max(names, int(second.max(initial=0))) + 1) + second, return_inverse=True)
    return name + names, names + len(pairs)


def recompress(symbols: np.ndarray, stops: int) -> list[Level]:
    """Levels of the run-length grammar of ``symbols``; those below ``stops`` part the texts and stay single."""
    levels, names, rng = [Level(symbols)], int(symbols.max()) + 1, np.random.default_rng(0)
    while np.diff(np.flatnonzero(symbols < stops)).max(initial=0) > SHORT:
        blocks = not levels[-1].blocks and bool((symbols[1:] == symbols[:-1]).any())
        first = np.ones(len(symbols) + 1, dtype=bool)
        if blocks:
            first[1:-1] = symbols[1:] != symbols[:-1]
        else:
            left = rng.integers(0, 2, names).astype(bool)[symbols]
            text = symbols >= stops
            first[1:-1] = ~(left[:-1] & ~left[1:] & text[:-1] & text[1:])
        level, begin = levels[-1], np.flatnonzero(first)
        level.blocks, level.begin, level.above = blocks, begin, np.cumsum(first) - 1
        size, upper = np.diff(begin), symbols[begin[:-1]]
        many = np.flatnonzero(size > 1)
        upper[many], names = _renamed(upper[many], size[many] if blocks else symbols[begin[many] + 1], names)
        symbols = upper
        levels.append(Level(symbols))
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, side: int) -> np.ndarray:
    """How many words agree after the places ``a`` and ``b`` (side 0), or before them (side -1).

    A place is the gap before the word of that number. Queries rise through the levels
    while both places are gaps there too, and once symbols differ go down to the word.
    """
    towards, origin = 1 + 2 * side, a
    query = np.arange(len(a))
    parted = []
    for level in levels:
        ends, risen = [], []
        while len(query):
            same = level.symbols[a + side] == level.symbols[b + side]
            ends.append((query[~same], a[~same], b[~same]))
            query, a, b = query[same], a[same], b[same]
            if level.above is not None:
                up, vp = level.above[a], level.above[b]
                rise = (level.begin[up] == a) & (level.begin[vp] == b)
                risen.append((query[rise], up[rise], vp[rise]))
                query, a, b = query[~rise], a[~rise], b[~rise]
            step = towards * level.step(a, b, side)
            a, b = a + step, b + step
        parted.append(ends)
        if not risen:
            break
        query, a, b = (np.concatenate(x) for x in zip(*risen, strict=True))
    above = None
    for level, ends in zip(levels[len(parted) - 1 :: -1], reversed(parted), strict=True):
        if above is not None:
            query, a, b = above[0], level.begin[above[1]], level.begin[above[2]]
            same = level.symbols[a + side] == level.symbols[b + side]
            step = np.zeros(len(a), dtype=np.int64)
            step[same] = towards * level.step(a[same], b[same], side)
            ends.append((query, a + step, b + step))
        above = tuple(np.concatenate(x) for x in zip(*ends, strict=True)) if ends else (query[:0], a[:0], b[:0])
    reached = np.empty(len(origin), dtype=np.int64)
    reached[above[0]] = above[1]
    return abs(reached - origin)


def find_runs(symbols: np.ndarray, stops: int, longest: int, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of start, length and smallest period of all runs, in this order.

    Texts lie one after another in ``symbols``, each between two of the symbols below
    ``stops``, which occur once each. ``longest`` is the length of the longest text.
    """
    levels = recompress(symbols, stops)
    found = [np.empty((0, 3), dtype=np.int64)]

    def compare(places: list[np.ndarray], periods: list[int]) -> None:
        at = np.concatenate(places)
        period = np.repeat(periods, [len(p) for p in places])
        start = at - agreement(levels, at, at + period, -1)
        length = at + agreement(levels, at, at + period, 0) + period - start
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[run])

    places, periods, waiting = [], [], 0
    for period in range(1, longest // 2 + 1):
        grid = max(period, least - period)
        later = symbols[period::grid]
        at = np.flatnonzero(symbols[::grid][: len(later)] == later) * grid
        if len(at):
            places.append(at)
            periods.append(period)
            waiting += len(at)
            if waiting >= PLACES_AT_ONCE:
                compare(places, periods)
                places, periods, waiting = [], [], 0
    if places:
        compare(places, periods)
    runs = np.concatenate(found)
    # A run shows up under multiples of its period too, with the same ends.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort(runs.T[[2, 0]])]


def texts_with_runs(texts: list[list[bytes]], least: int = LEAST_WORDS) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text, given as words: its runs, and the words left when each run keeps one period."""
    numbers: defaultdict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    sizes = np.array([len(words) for words in texts])
    begin = np.append(0, np.cumsum(sizes + 1)) + 1
    symbols = np.empty(begin[-1], dtype=np.int64)
    symbols[begin - 1] = np.arange(len(begin))
    for at, words in zip(begin, texts, strict=False):
        symbols[at : at + len(words)] = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    runs = find_runs(symbols, len(begin), int(sizes.max(initial=0)), least)
    cuts = np.searchsorted(runs[:, 0], begin)
    for i, words in enumerate(texts):
        mine = runs[cuts[i] : cuts[i + 1]] - [begin[i], 0, 0]
        if len(mine):
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in mine:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        yield mine, b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of at least ``least`` words in each text, one row per input row.

    Words lie between white space and are compared exactly. Returns doc_id, ``runs``
    (start in words from 0, length and smallest period, by start and period) and
    ``collapsed``: the text's words without those that any run has after its first period,
    joined by spaces. A null or empty text has no words, no runs and an empty ``collapsed``.
    Rows that repeat get equal results.
    """

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids, texts, waiting = [], [], 0
            for i, (doc_id, text) in enumerate(zip(part["doc_id"], part["text"], strict=True), 1):
                ids.append(doc_id)
                texts.append(text.split())
                waiting += len(texts[-1])
                if waiting >= WORDS_AT_ONCE or i == len(part):
                    rows = [([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()], kept) for runs, kept in texts_with_runs(texts, least)]
                    yield pd.DataFrame(rows, columns=["runs", "collapsed"]).assign(doc_id=ids)
                    ids, texts, waiting = [], [], 0

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # As text, ids stay exact in pandas even where some are missing.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), text.alias("text"))
    found = texts.mapInPandas(search, f"doc_id string, runs {RUNS}, collapsed binary")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of its runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
