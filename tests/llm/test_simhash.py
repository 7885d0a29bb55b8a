"""SimHash links against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerline.llm.simhash import close_fingerprints, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, limit):
    """Smallest id reachable from each id over links of at most ``limit`` bits."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= limit and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprint_is_the_bitwise_majority():
    for text in ("", "  ", "One", "one two three", "A b c d", "x " * 50, "É a\u00a0b c d e f\vg\x1ch i"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_of_edited_texts(spark):
    random.seed(3)
    words = ["".join(random.choices("abcdefg", k=4)) for _ in range(300)]
    base = [random.choices(words, k=400) for _ in range(6)]
    rows = [(900, None, 1), (901, "", 1), (902, "\n", 1), (903, "one", 1), (904, "ONE", 1)]
    for i in range(90):
        text = base[i % 6].copy()
        for _ in range(i // 12):
            text[random.randrange(400)] = random.choice(words)
        rows.append((i, " ".join(text), 1))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3)).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == least_reachable(prints, 4)


def test_links_connect_a_dense_cloud_without_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 1 << 63))
    cloud = {centre ^ sum(1 << int(b) for b in rng.choice(63, size=int(rng.integers(0, 4)), replace=False)) for _ in range(400)}
    links = close_fingerprints(spark.createDataFrame([(x,) for x in cloud], "fingerprint long")).collect()
    prints = {x: x for x in cloud}
    joined = {x: x for x in cloud}

    def top(x):
        while joined[x] != x:
            x = joined[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 4
        joined[max(top(a), top(b))] = min(top(a), top(b))
    assert {x: top(x) for x in cloud} == least_reachable(prints, 4)
    assert len(links) < 15 * len(cloud)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
