"""Phrases whose words occur together far more often than apart, per language.

Every word of a text starts a suffix of up to four words. Suffixes travel to the task of
their leading words, which sorts pointers to them by multikey three-way quicksort: a
partition is split by one symbol at a time into less, equal and greater, and the equal
part goes on with the next symbol. The size of an equal part is the count of the words
read so far. A part with fewer suffixes than a phrase needs is abandoned.

Leading words that are too common for one task are spread by further words. Their own
counts are then sums over tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000

#: Suffixes that one task sorts at once, and bytes of text that are cut into suffixes at once.
SUFFIXES_AT_ONCE = 1_000_000
BYTES_AT_ONCE = 4_000_000
#: Share of the documents, and least number of characters, read to find leading words that
#: must be spread. It decides where suffixes are counted, never the counts.
SAMPLED_SHARE, SAMPLED_CHARACTERS = 0.01, 20_000_000

#: A byte that UTF-8 never has stands for the end of a piece.
STOP = b"\xff"
#: A-Z in lower case, tabs as spaces, and the end of a piece for ``. , ; : ! ?`` and line ends.
NORMAL = bytes(0xFF if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())


def suffixes_of(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words of a normalised text, its distinct suffixes as word numbers, and their counts.

    Row d of the suffixes has word d of each; 0 stands for the end of a piece.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[STOP]
    tokens = text.replace(STOP, b" " + STOP + b" ").split()
    symbols = np.zeros(len(tokens) + LONGEST, dtype=np.int64)
    symbols[: len(tokens)] = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    rows = [symbols[: len(tokens)]]
    for depth in range(1, LONGEST):
        rows.append(np.where(rows[-1] > 0, symbols[depth : depth + len(tokens)], 0))
    suffixes = np.stack(rows)[:, rows[0] > 0]
    base = len(numbers)
    order = np.lexsort((suffixes[2] * base + suffixes[3], suffixes[0] * base + suffixes[1]))
    suffixes = suffixes[:, order]
    first = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0))[: len(order)])
    return list(numbers), suffixes[:, first], np.diff(np.append(first, len(order)))


def prefix_hashes(lang: str, words: list[bytes], suffixes: np.ndarray) -> np.ndarray:
    """Hashes of the first one, two, ... words of each suffix, together with its language."""
    of_word = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    hashes = np.empty(suffixes.shape, dtype=np.uint64)
    last = np.uint64(xxhash.xxh3_64_intdigest(lang))
    for depth, symbols in enumerate(suffixes):
        last = (last ^ of_word[symbols]) * np.uint64(0x9E3779B97F4A7C15)
        last ^= last >> np.uint64(32)
        hashes[depth] = last
    return hashes


def routes(hashes: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The hash that decides where each suffix is counted: that of its shortest prefix not to be spread."""
    route, open_ = hashes[0].copy(), np.ones(hashes.shape[1], dtype=bool)
    for shorter, longer in zip(hashes, hashes[1:], strict=False):
        open_ &= np.isin(shorter, spread)
        route[open_] = longer[open_]
    return route


def texts_by_language(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Languages with normalised texts of about ``BYTES_AT_ONCE`` bytes each."""
    for part in parts:
        for lang, texts in part.groupby("lang")["text"]:
            waiting, size = [], 0
            for text in texts:
                waiting.append(text.translate(NORMAL))
                size += len(text)
                if size >= BYTES_AT_ONCE:
                    yield lang, STOP.join(waiting)
                    waiting, size = [], 0
            yield lang, STOP.join(waiting)


def common_prefixes(texts: DataFrame, characters: int) -> np.ndarray:
    """Hashes of leading words with so many suffixes that one task should not sort them all."""
    share = min(1.0, max(SAMPLED_SHARE, SAMPLED_CHARACTERS / max(1, characters)))
    # Words have five characters or so; a quarter of a task's suffixes may share leading words.
    least = SUFFIXES_AT_ONCE / 4 * share

    def tally(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in texts_by_language(parts):
            words, suffixes, counts = suffixes_of(text)
            part = len(text) / max(1.0, characters * share)
            for hashes in prefix_hashes(lang, words, suffixes)[:-1]:
                prefix, at = np.unique(hashes, return_inverse=True)
                size = np.bincount(at, counts, len(prefix)).astype(np.int64)
                large = size >= least * part / 4
                yield pd.DataFrame({"prefix": prefix[large].view(np.int64), "size": size[large]})

    sizes = texts.sample(share, seed=0).mapInPandas(tally, "prefix long, size long")
    common = sizes.groupBy("prefix").agg(F.sum("size").alias("size")).where(F.col("size") >= least)
    return np.array([r.prefix for r in common.select("prefix").collect()], dtype=np.int64).view(np.uint64)


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Prefixes that begin at least ``least`` suffixes: one such suffix, symbols, occurrences.

    Multikey three-way quicksort over pointers to the suffixes; nothing is moved but pointers.
    """
    parts = [(np.arange(suffixes.shape[1]), 0)]
    while parts:
        pointers, depth = parts.pop()
        symbols = suffixes[depth][pointers]
        pivot = symbols[len(symbols) // 2]
        for side in (np.less, np.equal, np.greater):
            part = pointers[side(symbols, pivot)]
            size = int(counts[part].sum())
            if size < least:
                continue
            if side is not np.equal:
                parts.append((part, depth))
            elif pivot > 0:
                yield int(part[0]), depth + 1, size
                if depth + 1 < len(suffixes):
                    parts.append((part, depth + 1))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, phrase, words and occurrences of all phrases of up to four words with ``least`` or more.

    A further row per language, without a phrase, counts all its words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text.cast("binary").alias("text"))
    characters = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = 1 + characters // (5 * SUFFIXES_AT_ONCE)
    spread = common_prefixes(texts, characters)

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in texts_by_language(parts):
            words, suffixes, counts = suffixes_of(text)
            bucket = (routes(prefix_hashes(lang, words, suffixes), spread) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rows = []
            for chunk in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(chunk):
                    used, numbers = np.unique(suffixes[:, chunk], return_inverse=True)
                    small = np.min_scalar_type(len(used))
                    rows.append((bucket[chunk[0]], lang, b" ".join([words[i] for i in used]), numbers.astype(small).tobytes(), counts[chunk].astype(np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "lang", "words", "suffixes", "counts"])

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        numbers[STOP]
        langs = sorted(set(group["lang"]))
        parts, sizes, found = [], [], []
        for lang, words, suffixes, counts in zip(group["lang"], group["words"], group["suffixes"], group["counts"], strict=True):
            number = np.fromiter(map(numbers.__getitem__, words.split(b" ")), dtype=np.int32)
            sizes.append(np.frombuffer(counts, dtype=np.uint32).astype(np.int64))
            local = np.frombuffer(suffixes, dtype=f"u{len(suffixes) // LONGEST // len(sizes[-1])}").reshape(LONGEST, -1)
            parts.append(np.concatenate([np.full((1, local.shape[1]), langs.index(lang) + 1, dtype=np.int32), number[local]]))
        suffixes, counts, words = np.concatenate(parts, axis=1), np.concatenate(sizes), list(numbers)
        del parts, sizes

        def phrase(suffix: int, size: int) -> str:
            return b" ".join([words[i] for i in suffixes[1 : 1 + size, suffix]]).decode()

        for i, lang in enumerate(langs, 1):
            mine = np.flatnonzero(suffixes[0] == i)
            found.append((lang, None, 0, int(counts[mine].sum())))
            if len(spread):
                hashes = prefix_hashes(lang, words, suffixes[1:, mine])
                for size, prefixes in enumerate(hashes[:-1], 1):
                    there = np.flatnonzero(np.isin(prefixes, spread) & (suffixes[size, mine] > 0))
                    _, one, at = np.unique(prefixes[there], return_index=True, return_inverse=True)
                    spread_counts = np.bincount(at, counts[mine[there]], len(one)).astype(np.int64).tolist()
                    found += [(lang, phrase(mine[there[k]], size), size, n) for k, n in zip(one, spread_counts, strict=True)]
        partial = {row[:2] for row in found}
        for suffix, symbols, size in frequent_prefixes(suffixes, counts, least):
            row = (langs[suffixes[0, suffix] - 1], phrase(suffix, symbols - 1), symbols - 1, size)
            if symbols > 1 and row[:2] not in partial:
                found.append(row)
        return pd.DataFrame(found, columns=["lang", "phrase", "words", "occurrences"])

    routed = texts.mapInPandas(route, "bucket long, lang string, words binary, suffixes binary, counts binary")
    counted = routed.groupBy("bucket").applyInPandas(sort, "lang string, phrase string, words int, occurrences long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("occurrences").alias("occurrences")).where((F.col("occurrences") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how firmly they hold together.

    A phrase is cut after each of its words. With a its occurrences and l and r those of the
    two parts, the cut scores a million times 2a / (l + r), rounded down; the weakest cut
    counts. Phrases lie within pieces between punctuation or line ends, in lower case for
    A-Z. A phrase that mostly occurs inside one longer phrase is left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null
    language is ``und``; a null or empty text has no words; rows that repeat all count. A
    table without frequent phrases gives an empty result.
    """
    counts = stored(phrase_counts(docs, least, text_col, lang_col), "phrase-counts")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("occurrences").alias("a"), F.split("phrase", " ").alias("w"))

    def part(first: int | F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("w", first, size), " ")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    sides = F.array(
        F.struct(F.lit("l").alias("side"), part(1, F.col("k")).alias("part")),
        F.struct(F.lit("r").alias("side"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("part")),
    )
    parts = cut.select("lang", "phrase", "a", "k", F.explode(sides).alias("s")).select("lang", "phrase", "a", "k", "s.*")
    known = counts.where("words between 1 and 3").select("lang", F.col("phrase").alias("part"), "occurrences")
    both = parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
    cuts = both.agg(*[F.max(F.when(F.col("side") == s, F.col("occurrences"))).alias(s) for s in ("l", "r")])
    # Products may pass 64 bits, so they are decimals; div cuts the fraction off exactly.
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: part(first, size)),
        )
    )
    inside = phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    longest = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * ABSORBED_PERCENT
    alone = weakest.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
    n = counts.where("phrase is null").select("lang", F.col("occurrences").alias("n"))
    return ranked.join(n, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """:func:`collocations` of the documents table."""
    return collocations(read_table(spark, root, "documents"))
