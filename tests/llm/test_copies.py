"""Copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from odd_rows import frame, passages, table

from eventflow.llm import exact_dedup, induced_sort, jaccard_join, recompression, suffix_dedup
from eventflow.llm.exact_dedup import LOWER, UPPER

WORDS = ["a", "b", "the", "É", "Zed", "x9", "a"]


def without_windows(texts, width, split, join):
    """What is left of each text, and how much went, when every window seen before is removed."""
    seen, found = set(), {}
    for i, text in enumerate(texts):
        units = split(text or "")
        gone = np.zeros(len(units), bool)
        for k in range(len(units) - width + 1):
            window = tuple(units[k : k + width])
            if window in seen:
                gone[k : k + width] = True
            seen.add(window)
        kept = join([u for u, out in zip(units, gone) if not out])
        found[i] = (len(units), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    return found


def test_repeated_words(spark):
    texts = passages(1, 150, WORDS, [0, 5, 19, 20, 21, 60])
    want = without_windows(texts, 20, lambda t: t.encode().split(), b" ".join)
    got = recompression.without_repeats(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == want


def test_repeated_bytes(spark):
    texts = passages(2, 80, WORDS, [0, 30, 60, 200])
    want = without_windows(texts, 100, lambda t: list(t.encode()), bytes)
    got = suffix_dedup.without_repeated_bytes(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got} == want


def test_a_shard_is_sorted_in_parts_that_divide_no_name(monkeypatch):
    sizes = []
    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", lambda data, depth: sizes.append(len(data)) or induced_sort.sorted_suffixes(data, depth))
    rows = [(k // 3, 90 - k, 0, b"%04d" % (k // 3) * 5) for k in range(90)]
    names = ["name", "id", "start", "piece"]
    table = pa.table(dict(zip(names, map(list, zip(*rows)))))
    found = suffix_dedup.first_windows(iter(table.to_batches(max_chunksize=7)), 20, limit=200)
    # Of three equal pieces, the one with the smallest id stays.
    assert sorted(i for batch in found for i in batch["id"].to_pylist()) == [90 - k for k in range(89, 0, -3)]
    assert len(sizes) > 5 and sum(sizes) == 1800 and max(sizes) <= 200 + 60


@pytest.mark.parametrize("memory", [8_000_000, 10])
def test_suffixes_in_order_also_from_disk(memory, monkeypatch):
    monkeypatch.setattr(induced_sort.SymbolQueue.__init__, "__defaults__", (memory,))
    for text in (b"", b"a", b"aaaaaaaa", b"abracadabra" * 3, bytes(range(256)) + b"mississippi"):
        order, common = induced_sort.sorted_suffixes(np.frombuffer(text, np.uint8), 6)
        heads = [text[i : i + 6] for i in order]
        assert sorted(order) == list(range(len(text))) and heads == sorted(heads, reverse=True)
        for a, b, n in zip(heads, heads[1:], common[1:]):
            assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1] or n == 6


def similar(texts, percent, length=3):
    sets = []
    for text in texts:
        words = (text or "").translate(str.maketrans(UPPER, LOWER)).encode().split()
        sets.append({tuple(words[k : k + length]) for k in range(max(len(words) - length + 1, min(len(words), 1)))})
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent, length", [(90, 3), (80, 5)])
@pytest.mark.parametrize("block", [200_000, 60])
def test_similar_documents(spark, block, percent, length, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = []
    for g in range(25):
        words = [f"w{(g * 31 + k * k) % 97}" for k in range([1, 2, 3, 12, 20, 45][g % 6])]
        texts += [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in (len(words), len(words) - 1, 0)]
    texts += [None, "", " ", texts[9], texts[9].upper()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(table(spark, texts), percent, length).collect()}
    assert got == similar(texts, percent, length)


@pytest.mark.parametrize("percent", [90, 80])
def test_many_short_texts_that_differ_in_a_number(spark, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS", 20)
    line = "a line of a log that ends in a number such as"
    texts = [f"{line} {k}" for k in range(150)] + [f"{line} {k} {k % 7}" for k in range(60)] + [line]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(table(spark, texts), percent).collect()}
    assert got == similar(texts, percent)


def test_exact_duplicates(spark):
    texts = passages(3, 40, WORDS, [0, 1, 2])
    documents = table(spark, texts).toPandas()  # DuckDB reads it by name
    want = duckdb.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    for capacity in (1_000_000, 2):
        got = exact_dedup.exact_duplicates(table(spark, texts), capacity=capacity).collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables_and_null_ids(spark):
    operators = [exact_dedup.exact_duplicates, jaccard_join.similar_documents, recompression.without_repeats, suffix_dedup.without_repeated_bytes]
    # Two texts with the same id and length, of which both lose something.
    odd = frame(spark, [(None, "x " * 200), (None, None), (5, "x " * 200 + "a"), (5, "x " * 200 + "b"), (5, "y")])
    for operator in operators:
        assert operator(table(spark, ["x"]).limit(0)).count() == 0
        ids = defaultdict(int)
        for row in operator(odd).collect():
            ids[row["doc_id"]] += 1
        assert ids == {None: 2, 5: 3}, operator


def test_linked_sets_share_their_first_shingles():
    pick = np.random.default_rng(10)
    for _ in range(3000):
        percent = int(pick.choice([50, 80, 90]))
        both, a, b = (int(pick.integers(1, high)) for high in (120, 12, 12))
        order = pick.permutation(both + a + b)
        one, other = set(order[: both + a]), set(order[:both]) | set(order[both + a :])
        if 100 * both < percent * (both + a + b):
            continue
        (taken_a, needed_a), (taken_b, needed_b) = (jaccard_join.first_shingles(np.array([len(s)]), percent) for s in (one, other))
        shared = set(sorted(one)[: taken_a[0]]) & set(sorted(other)[: taken_b[0]])
        assert len(shared) >= max(needed_a[0], needed_b[0])
