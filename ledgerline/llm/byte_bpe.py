"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

The split pattern cuts a text into words. Each distinct word of a task is encoded once:
its bytes are folded by the lowest-ranked merge until none applies. Decoding
concatenates the byte strings of the ids. The rank map is a fixed file of some ten
thousand entries, which every task gets as a literal.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

#: How the vocabulary's texts were split before merges were learned.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct words that a task remembers at least before it forgets older ones; it bounds memory, not results.
REMEMBERED_WORDS = 200_000
#: Bytes from which a word's pairs are kept in a heap; below, searching a list is faster.
LONG_WORD = 100
#: Documents whose ids a task holds at once.
ROWS_AT_ONCE = 128


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the adjacent pair of the lowest rank, leftmost first, until none is left."""
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return merge_long_word(word, ranks)
    none, rank = len(ranks) + 256, ranks.get
    cuts = list(range(len(word) + 1))
    pairs = [rank(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        del cuts[at + 1], pairs[at]
        if at < len(pairs):
            pairs[at] = rank(word[cuts[at] : cuts[at + 2]], none)
        if at:
            pairs[at - 1] = rank(word[cuts[at - 1] : cuts[at + 1]], none)
    return [ranks[word[a:b]] for a, b in pairwise(cuts)]


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """:func:`merge_word` in n log n: a heap of pairs over a linked list."""
    ends = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    live = [True] * len(word)
    while heap:
        _, at, end = heapq.heappop(heap)
        right = ends[at]
        if not live[at] or right >= len(word) or ends[right] != end:
            continue
        live[right] = False
        ends[at] = end
        if end < len(word):
            before[end] = at
            if (rank := ranks.get(word[at : ends[end]])) is not None:
                heapq.heappush(heap, (rank, at, ends[end]))
        if (left := before[at]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    return [ranks[word[i : ends[i]]] for i in range(len(word)) if live[i]]


class WordEncoder(dict):
    """Word to its ids in decimal, joined by commas; encoded when first met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, str] = {}

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED_WORDS:
            # Words in use come back from the older ones when they are next met.
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = ",".join(map(str, merge_word(word.encode(), self.ranks)))
        self[word] = ids
        return ids


def encoder(ranks: dict[bytes, int], pattern: str = PATTERN) -> Callable[[str], tuple[int, str]]:
    """Function from a text to its number of ids and the ids in decimal, joined by commas."""
    words, known = regex.compile(pattern), WordEncoder(ranks)

    def encode(text: str) -> tuple[int, str]:
        ids = ",".join(map(known.__getitem__, words.findall(text)))
        return ids.count(",") + 1 if ids else 0, ids

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """Function from ids joined by commas to the bytes that they stand for."""
    pieces = {str(rank): token for token, rank in ranks.items()}
    return lambda ids: b"".join([pieces[i] for i in ids.split(",")]) if ids else b""


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _slices(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for at in range(0, len(part), ROWS_AT_ONCE):
            yield part.iloc[at : at + ROWS_AT_ONCE]


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN
) -> DataFrame:
    """One row per input row: doc_id and ``ids``, the token ids in decimal, joined by commas.

    A null text counts as empty and has no ids. ``n_tokens`` counts them.
    """

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoded = encoder(ranks, pattern)
        for part in _slices(parts):
            found = pd.DataFrame([encoded(t) for t in part["text"]], columns=["n_tokens", "ids"])
            yield found.assign(doc_id=part["doc_id"].to_numpy())

    return _texts(docs, id_col, text_col).mapInPandas(encode, "doc_id long, n_tokens long, ids string")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ids stand for."""

    @F.pandas_udf("binary")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoded = decoder(ranks)
        for ids in parts:
            yield ids.map(decoded)

    return encoded.withColumn("decoded", decode("ids"))


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN
) -> DataFrame:
    """:func:`encode_documents` with ``decoded``, the bytes decoded from the ids, in one pass.

    The ids do not travel to a second Python process, and a task holds only few
    documents' ids and bytes at once.
    """

    def both(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoded, decoded = encoder(ranks, pattern), decoder(ranks)
        for part in _slices(parts):
            found = pd.DataFrame([encoded(t) for t in part["text"]], columns=["n_tokens", "ids"])
            yield found.assign(doc_id=part["doc_id"].to_numpy(), decoded=[decoded(ids) for ids in found["ids"]])

    return _texts(docs, id_col, text_col).mapInPandas(both, "doc_id long, n_tokens long, ids string, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return encode_and_decode(docs, read_ranks(rank_file)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """:func:`token_digests` over the documents table; ``TOKENIZER_DIR`` names the default folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, root, "documents"), os.path.join(folder, RANK_FILE))
