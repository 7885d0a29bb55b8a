"""SimHash near-duplicates with pivot distance tables.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes of its
word shingles. Fingerprints that differ in few bits agree in at least two of some
blocks of bits; those that do meet in one run of a sorted table. Within a run, each
fingerprint's distances to many reference fingerprints (pivots) are computed once: by
the triangle inequality, a pair whose distances to any pivot differ by more than the
limit cannot be close. Survivors are verified by their real distance. A run reports
links that connect its close fingerprints, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import component_roots
from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, size=16, dtype=np.uint64)
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint; words are runs without ASCII white space, A-Z in lower case.

    A text with fewer words than a shingle has one shingle, a text without words zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = ends[at : at + SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:], part, strict=False)], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return computed(F.coalesce(text, F.lit("")))


def block_masks(max_bits: int) -> list[int]:
    """Masks of two out of ``max_bits + 2`` bit blocks: close fingerprints agree under one of them."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def connecting_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints at most ``max_bits`` apart that connect all such fingerprints.

    Each found fingerprint leaves the pool, so a dense run needs few comparisons and
    gives one link less than it has members.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    pool = np.arange(len(prints))
    while len(pool) > 1:
        waiting, pool = [pool[0]], pool[1:]
        while waiting and len(pool):
            at = waiting.pop()
            possible = np.flatnonzero(np.abs(table[pool] - table[at]).max(axis=1) <= max_bits)
            close = possible[np.bitwise_count(prints[pool[possible]] ^ prints[at]) <= max_bits]
            if len(close):
                found = pool[close]
                yield np.full(len(found), prints[at]), prints[found]
                waiting.extend(found)
                pool = np.delete(pool, close)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Only distinct fingerprints are compared, so copies cost nothing, and one run holds at
    most the fingerprints that differ in the bits outside its two blocks.
    """
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(block_masks(max_bits))])
    runs = (
        prints.select("fingerprint", F.explode(bands).alias("run"))
        .select("run.band", "run.agreed", "fingerprint")
        .repartition("band", "agreed")
        .sortWithinPartitions("band", "agreed")
    )

    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links_of(band: np.ndarray, agreed: np.ndarray, found: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (agreed[1:] != agreed[:-1]))) if len(found) else np.empty(0, int)
            sizes = np.diff(np.append(starts, len(found)))
            first = starts[sizes == 2]
            a, b = found[first], found[first + 1]
            table = [np.bitwise_count(x[:, None] ^ PIVOTS).astype(np.int8) for x in (a, b)]
            near = np.abs(table[0] - table[1]).max(axis=1, initial=0) <= max_bits
            near[near] = np.bitwise_count(a[near] ^ b[near]) <= max_bits
            pairs = [(a[near], b[near])]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                pairs += connecting_links(found[start : start + size], max_bits)
            left, right = (np.concatenate(side).view(np.int64) for side in zip(*pairs, strict=True))
            return pd.DataFrame({"a": left, "b": right})

        open_run: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for part in parts:
            if part.empty:
                continue
            band, agreed, found = part["band"].to_numpy(), part["agreed"].to_numpy(), part["fingerprint"].to_numpy().view(np.uint64)
            breaks = np.flatnonzero((band[1:] != band[:-1]) | (agreed[1:] != agreed[:-1])) + 1
            if open_run and (open_run[-1][0][-1], open_run[-1][1][-1]) != (band[0], agreed[0]):
                breaks = np.append(0, breaks)
            if len(breaks):
                last = breaks[-1]
                open_run.append((band[:last], agreed[:last], found[:last]))
                yield links_of(*(np.concatenate(x) for x in zip(*open_run, strict=True)))
                open_run = []
                band, agreed, found = band[last:], agreed[last:], found[last:]
            open_run.append((band, agreed, found))
        if open_run:
            yield links_of(*(np.concatenate(x) for x in zip(*open_run, strict=True)))

    return runs.mapInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. Null and empty texts have fingerprint zero and are linked like any other.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = component_roots(close_fingerprints(distinct, max_bits), "a", "b")
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """:func:`near_duplicates` over the whole documents table."""
    return near_duplicates(read_table(spark, root, "documents"))
