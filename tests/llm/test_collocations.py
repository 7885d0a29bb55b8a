"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import collocations as module
from ledgerline.llm.collocations import collocations


def plain_collocations(docs, least, top):
    counts, total = {}, Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for n in range(1, min(4, len(words) - i) + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i : i + n])] += 1
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {
            q[i : i + n] for q, b in found.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= 80 * found[q[i : i + n]]
        }
        scored = []
        for p, a in found.items():
            if p not in absorbed:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("at_once", [1_000_000, 200])
def test_equal_to_plain_counting(spark, monkeypatch, at_once):
    # With few suffixes at once, many tasks share the work and common words are spread.
    monkeypatch.setattr(module, "SUFFIXES_AT_ONCE", at_once)
    random.seed(4)
    words = ["the", "The", "of", "état", "x\x00", "New", "York", "9"]
    docs = []
    for i in range(150):
        text = "".join(w + random.choice([" ", " ", " ", "\t ", ", ", "\n", "-"]) for w in random.choices(words, range(8, 0, -1), k=random.randrange(80)))
        docs.append((random.choice(["en", "fr", None, "und"]), text + "this passage stands in all of them"))
    docs += [("en", None), ("en", ""), ("xx", "rare"), ("en", "the " * 3000), ("en", "the of " * 500), ("en", "the of " * 500)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string").repartition(5)
    got = collocations(table, least=10, top=40).collect()
    want = plain_collocations(docs, 10, 40)
    assert len(want) > 60
    assert sorted(tuple(r) for r in got) == want


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
