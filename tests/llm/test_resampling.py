"""Draws by likeness to a target, against a plain version of the rule."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from odd_rows import frame, table

from eventflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 50


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in found]


def drawn(texts, target, percent, longest, least_words):
    every, wanted = [runs(t, longest) for t in texts], [runs(t, longest) for t in target]
    s, t = (Counter(b for _, found in rows for b in found) for rows in (every, wanted))
    total = lambda c: sum(c.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t)))) for b in range(BUCKETS)]
    rows = {}
    for i, (_, found) in enumerate(every):
        noise = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
    order = sorted((i for i in rows if every[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_draws(spark):
    pick = random.Random(1)
    words = ["a", "The", "élan", "x9", "B2b", "漢字", "longestwordofall", "under_score", "it's"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 40))) for _ in range(200)] + [None, "", "?!", "z" * 3000, "A-b  a-B " * 2000]
    target = ["the élan of it", "x9 x9", None]
    for longest in (1, 3):
        found = resampling.resampled(table(spark, texts), table(spark, target), percent=30, buckets=BUCKETS, longest=longest, least_words=5)
        got = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()}
        assert got == drawn(texts, target, 30, longest, 5)


def test_values_of_words_of_any_length():
    data = np.frombuffer(bytes(range(1, 256)) * 20, np.uint8)
    start = np.arange(0, 700)
    end = start + np.arange(700) % 300 + 1
    assert resampling.crc32s(data, start, end).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, end)]


def test_repeated_null_and_no_rows(spark):
    odd = frame(spark, [(None, "a b"), (None, None), (5, "a b"), (5, "a b")])
    rows = resampling.resampled(odd, odd.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3] and len(rows) == 4
    assert resampling.resampled(odd.limit(0), odd).count() == 0
