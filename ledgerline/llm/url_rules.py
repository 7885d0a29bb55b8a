"""URL filter: host and path rules matched by a bit-parallel wildcard automaton.

A rule such as ``example.net/en/`` covers its host and all subdomains where the path
starts with the rule's path. Each rule becomes two glob patterns over the canonical URL
(host in lower case, then the path): ``example.net/en/*`` and ``*.example.net/en/*``,
where a star before the first slash matches within the host only. All patterns are
packed into one multiword bit mask, and a Shift-And step per character moves every
pattern of every URL of a batch at once.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

#: (verdict, rule): the longest rule that fits a URL decides.
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
DEFAULT_VERDICT = "allow"
HOST_STAR, ANY_STAR = "host*", "any*"


class Automaton(NamedTuple):
    """Bit masks over all patterns; state words are little-endian 64-bit words."""

    start: np.ndarray  # (words,): the state before the first character
    step: np.ndarray  # (256, words): states that may be entered on a byte
    stay: np.ndarray  # (256, words): states that may be kept on a byte
    accept: np.ndarray  # (patterns, words): the last state of each pattern
    rule: np.ndarray  # (patterns,): the rule of each pattern


def patterns(rule: str) -> list[list[int | str]]:
    """The rule's two globs as lists of bytes and stars."""
    literal = [*rule.encode()]
    return [[*literal, ANY_STAR], [HOST_STAR, ord("."), *literal, ANY_STAR]]


def compile_rules(rules: list[str]) -> Automaton:
    """Pack the patterns of all rules, one start bit and one bit per literal byte each."""
    globs = [(i, glob) for i, rule in enumerate(rules) for glob in patterns(rule)]
    n_bits = sum(1 + sum(isinstance(x, int) for x in glob) for _, glob in globs)
    bits = {k: np.zeros((256, n_bits), dtype=bool) for k in ("step", "stay")}
    start, accept = np.zeros((1, n_bits), dtype=bool), np.zeros((len(globs), n_bits), dtype=bool)
    at = 0
    for row, (_, glob) in enumerate(globs):
        start[0, at] = True
        for token in glob:
            if isinstance(token, int):
                at += 1
                bits["step"][token, at] = True
            else:
                bits["stay"][:, at] = True
                if token == HOST_STAR:
                    bits["stay"][ord("/"), at] = False
        accept[row, at] = True
        at += 1
    return Automaton(_words(start)[0], _words(bits["step"]), _words(bits["stay"]), _words(accept), np.array([i for i, _ in globs]))


def _words(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), dtype=bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def longest_match(urls: list[bytes], automaton: Automaton, lengths: np.ndarray) -> np.ndarray:
    """For each canonical URL the index of the longest rule that fits, or -1.

    ``lengths`` holds the rules' lengths; of equally long ones the first wins.
    """
    size = np.array([len(u) for u in urls], dtype=np.int64)
    order = np.argsort(-size, kind="stable")
    text = np.frombuffer(b"".join(urls) + b"\0", dtype=np.uint8)
    begin = (np.cumsum(size) - size)[order]
    size = size[order]
    state = np.tile(automaton.start, (len(urls), 1))
    final = np.bitwise_or.reduce(automaton.accept, axis=0)
    live = np.arange(len(urls))
    at = 0
    while True:
        live = live[size[live] > at]
        if at % 32 == 0:  # a URL whose only states are final ones cannot change any more
            live = live[(state[live] & ~final).any(axis=1)]
        if not len(live):
            break
        byte, old = text[begin[live] + at], state[live]
        moved = old << np.uint64(1)
        moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
        state[live] = (moved & automaton.step[byte]) | (old & automaton.stay[byte])
        at += 1
    best = np.full(len(urls), -1)
    for accept, rule in zip(automaton.accept, automaton.rule, strict=True):
        hit = (state & accept).any(axis=1)
        longer = hit & ((best < 0) | (lengths[rule] > lengths[best]))
        best[longer] = rule
    out = np.empty(len(urls), dtype=np.int32)
    out[order] = best
    return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = DEFAULT_VERDICT,
) -> DataFrame:
    """One row per input row: page_id, host, path, the deciding rule (or null), verdict.

    Where no rule fits, which includes null and malformed URLs, the verdict is
    ``default``. Repeated rows are judged each; an empty table gives no rows.
    """
    texts = [rule for _, rule in rules]
    automaton, lengths = compile_rules(texts), np.array([len(t) for t in texts])

    @F.pandas_udf("int")
    def deciding(canonical: pd.Series) -> pd.Series:
        return pd.Series(longest_match([u.encode() for u in canonical], automaton, lengths))

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "which", deciding(F.concat("host", "path"))
    )
    look_up = lambda values: F.when(F.col("which") >= 0, F.get(F.array(*map(F.lit, values)), F.col("which")))
    return judged.select(
        "page_id",
        "host",
        "path",
        look_up(texts).alias("rule"),
        F.coalesce(look_up([verdict for verdict, _ in rules]), F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """:func:`judge_urls` over the whole pages table."""
    return judge_urls(read_table(spark, root, "pages"))
