"""Token counts, packing, classifiers and benchmark leaks."""

from __future__ import annotations

import random
import zlib

import numpy as np
from odd_rows import frame, table
from tokenizers import Tokenizer

from eventflow.llm import decontamination, languages, packing, quality, token_counts, toxicity
from eventflow.llm.shared import tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
ODD = [None, "", " ", "don't  stop\n\n now", "x" * 5000, "½ ² Ⅷ ٣ \x1c\x85 漢字 😀", "a<|endoftext|>b", "Straße élan", "0123 4567 " * 900]


def test_token_counts(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    got = token_counts.token_counts(table(spark, ODD), tokenizer_file(VOCABULARY)).collect()
    for row in got:
        text = ODD[row["doc_id"]] or ""
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), tokens, tokens > 512)
    assert len(got) == len(ODD)


def test_packing_is_a_round_trip(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    rows = packing.pack(table(spark, ODD), tokenizer_file(VOCABULARY), size=64).toPandas()
    for i, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    placed = rows.sort_values(["sequence_id", "offset"])
    end = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == end - placed["length"]).all() and end.max() <= 64


def test_ids_of_very_long_runs():
    vocabulary = tokenizer_file(VOCABULARY)
    blanks = " " * 2_000_000
    longest, shorter, tail = (len(ids) // 4 for ids in packing.encoded([blanks + "a<|endoftext|>", blanks[1:], " a<|endoftext|>"], vocabulary))
    assert longest == shorter - 1 + tail
    tokenizer, pick = Tokenizer.from_file(vocabulary), random.Random(3)
    texts = ["".join(pick.choices([" ", "  ", "\n", "a", "the", "'ll", "'", "12", "é", "--", "<|endoftext|>", "\u3000"], k=20)) for _ in range(500)]
    for text, ids in zip(texts, packing.encoded(texts, vocabulary)):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]


def test_sum_of_squares_follows_its_rule():
    pick = random.Random(4)
    lengths, size, gaps = [pick.randint(1, 20) for _ in range(300)], 20, []
    sequence, offset = packing.sum_of_squares(np.array(lengths), size)
    squares = lambda g: sum(g.count(k) ** 2 for k in range(1, size))
    for length, place, at in zip(lengths, sequence, offset):
        options = [squares([*gaps[:k], gaps[k] - length, *gaps[k + 1 :]]) for k in range(len(gaps)) if gaps[k] >= length]
        options.append(squares([*gaps, size - length]))
        if place == len(gaps):
            gaps.append(size)
        assert gaps[place] == size - at >= length
        gaps[place] -= length
        assert squares(gaps) == min(options)


def test_packing_wastes_no_sequence():
    pick = np.random.default_rng(11)
    for size in (20, 100):
        for _ in range(30):
            lengths = np.sort(pick.integers(1, size, pick.integers(1, 400)))[::-1]
            sequence, offset = packing.packed_tightly(lengths, size)
            assert sequence.max() <= packing.best_fit(lengths, size).max()
            assert set(sequence) == set(range(sequence.max() + 1)) and np.bincount(sequence, lengths).max() <= size
            spans = sorted(zip(sequence, offset, offset + lengths))
            assert all(b[1] == (a[2] if a[0] == b[0] else 0) for a, b in zip([(-1, 0, 0), *spans], spans))


def test_packing_keeps_large_ids_beside_null_ones(spark):
    docs = frame(spark, [(2**60 + 1, "a"), (None, "b"), (None, None), (2**60 + 1, "c")])
    rows = packing.pack(docs, tokenizer_file(VOCABULARY), size=64).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == [str(2**60 + 1)] * 2 + ["None"] * 2
    assert packing.pack(docs.limit(0), tokenizer_file(VOCABULARY)).count() == 0


def test_leaks_in_any_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "x y z u v w q r s t")], "item_id bigint, text string")
    docs = ["Before. " + item.upper() + "! After", "seven eight nine ten eleven twelve, and one two three four five six", "one two three four", None, ""]
    got = {(r["doc_id"], r["item_id"]): (r["covered"], r["tiles"]) for r in decontamination.leaks(table(spark, docs), benchmark).collect()}
    assert got == {(0, 1): (1.0, 1), (1, 1): (1.0, 2)}
    assert decontamination.leaks(table(spark, docs), benchmark.limit(0)).count() == 0


def test_tiles_do_not_overlap():
    pick = random.Random(6)
    for _ in range(200):
        item, text = ([pick.randint(1, 3) for _ in range(pick.randint(0, 30))] for _ in range(2))
        marked = decontamination.tiles(item, text, 3)
        for side in (1, 2):
            places = [m[side] + k for m in marked for k in range(m[0])]
            assert len(places) == len(set(places))
        assert all(item[i : i + n] == text[j : j + n] and n >= 3 for n, i, j in marked)


def test_quality_and_toxicity_learn_from_labels(spark):
    pick = random.Random(7)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("alo", "ine", "urk", "eft")]
    clean = [" ".join(pick.choices(words, k=30)) for _ in range(150)]
    junk = [" ".join(w + "$$$" for w in pick.choices(words, k=30)) for _ in range(60)]
    rude = [" ".join([*pick.choices(words, k=28), "blockhead", "nitwit"]) for _ in range(60)]  # made-up insults
    examples = lambda bad, mark: spark.createDataFrame([(i, t, mark if i < len(bad) else 1 - mark) for i, t in enumerate(bad + clean)], "id bigint, text string, label int")
    docs = table(spark, [clean[0][::-1], "balo$$$ dine$$$ furk$$$", "balo nitwit dine", None, ""])
    good = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, quality.fit(examples(junk, 0))).collect()}
    assert good[1] < 0.3 and good[3] == good[4] == 0.5
    bad = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, toxicity.fit(examples(rude, 1))).collect()}
    assert bad[2]["predicted"] == 1 and bad[2]["evidence"] and bad[0]["predicted"] == bad[3]["predicted"] == bad[4]["predicted"] == 0


def test_nearest_examples_are_exact():
    pick = np.random.default_rng(8)
    vectors = np.abs(pick.normal(size=(300, 12))) * (pick.random((300, 12)) < 0.3)
    vectors = vectors[vectors.any(1)]
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    n = len(vectors)
    index = toxicity.BlockMaxIndex(np.arange(12, dtype=np.uint64), np.ones(12), vectors, np.ones(n), np.zeros(n), np.arange(n), 0.1)
    for query in vectors[:40]:
        place = np.flatnonzero(query)
        _, cosines = index.nearest(place, query[place])
        want = np.sort(vectors @ query)[::-1][: toxicity.NEAREST]
        assert np.allclose(cosines, want[want > 0][: len(cosines)], atol=1e-5) and len(cosines) == (want > 0).sum()


def test_mixed_languages(spark):
    pick = random.Random(9)
    make = lambda parts, n: " ".join("".join(pick.choices(parts, k=3)) for _ in range(n))
    north, south = ["sk", "ur", "ov", "ng"], ["la", "mi", "to", "ée"]
    known = spark.createDataFrame([(make(north, 60), "north") for _ in range(30)] + [(make(south, 60), "south") for _ in range(30)], "text string, lang string")
    names, model = languages.learn(known)
    docs = table(spark, [make(north, 20), make(south, 90) + " " + make(north, 40), None, "", "12 !?"])
    got = {r["doc_id"]: r for r in languages.document_mixtures(docs, names, model).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["north", "south", "und", "und", "und"]
    assert set(got[0]["languages"]) == {"north"} and abs(got[1]["languages"]["north"] - 40 / 130) < 0.1
    assert languages.document_mixtures(docs.limit(0), names, model).count() == 0
