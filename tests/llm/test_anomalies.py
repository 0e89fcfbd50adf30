"""Rule statistics against regular expressions, and verdicts that follow the labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from odd_rows import frame, passages, table
from pyspark.sql import functions as F

from eventflow.llm import anomalies


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    texts = passages(5, 60, ["a", "b\n", "é", "\n", "#x$", "漢字", "\r\n", "c"], [0, 1, 3, 40])
    texts += ["a\n\n\na\na \n b\nb", "\n", "x" * 100_000, "one two three\n" * 5000]
    rows = anomalies.rule_statistics(table(spark, texts), anomalies.grow(np.zeros((0, 3))), 2.0).collect()
    for row in rows:
        want = counted(texts[row["doc_id"]])
        assert tuple(row[k] for k in anomalies.STATISTICS) == want
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) == (not row["kept"])
    assert len(rows) == len(texts)


def test_unlike_documents_are_rejected(spark):
    pick = random.Random(2)
    words = [a + b for a in "bdfgklmnprst" for b in ("alo", "ine", "urk", "eft", "omba")]
    plain = lambda: " ".join(pick.choices(words, k=pick.randint(60, 200)))
    marked = lambda: " ".join(w + pick.choice(["", "##", "$"]) for w in pick.choices(words, k=80))
    rows = [(i, marked() if i % 10 == 0 else plain(), int(i % 10 != 0)) for i in range(600)]
    examples = spark.createDataFrame(rows, "id bigint, text string, label int")
    forest, threshold = anomalies.fit(examples)
    texts = [plain() for _ in range(100)] + [marked() for _ in range(100)]
    kept = {r["doc_id"]: r["kept"] for r in anomalies.rule_statistics(table(spark, texts), forest, threshold).collect()}
    assert sum(kept[i] for i in range(100)) >= 90 and sum(kept[i] for i in range(100, 200)) <= 5
    # Without labels of both kinds, only the base rules reject.
    assert anomalies.fit(examples.where("label = 1"))[1] == anomalies.fit(examples.limit(0))[1] == np.inf


def test_every_labelled_document_counts(spark, tmp_path):
    # Made-up texts of 60 words. Bad ones are so few, and so placed, that the first 20,000 by a hash of the id hold none.
    ids = [r["id"] for r in spark.range(21_000).orderBy(F.xxhash64("id")).collect()]
    bad = F.col("doc_id").isin(ids[-300:])
    words = F.expr("transform(sequence(1, 60), i -> substring(hex(xxhash64(doc_id, i)), 1, 4 + pmod(hash(doc_id, i), 5)))")
    docs = spark.range(21_000).withColumnRenamed("id", "doc_id").select("doc_id", F.array_join(words, " ").alias("text"))
    docs = docs.withColumn("text", F.when(bad, F.replace("text", F.lit(" "), F.lit("#$ "))).otherwise(F.col("text")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (~bad).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = anomalies.document_rule_statistics(spark, str(tmp_path)).groupBy(bad.alias("bad")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    share = {r["bad"]: r["kept"] for r in kept.collect()}
    assert share[True] == 0 and share[False] > 0.9


def test_paths_lead_through_the_splits():
    rows = np.random.default_rng(3).normal(size=(400, 3))
    forest = anomalies.grow(rows)
    for row, found in zip(rows[:20], anomalies.anomaly(forest, rows[:20])):
        total = 0
        for statistic, value, length in zip(*forest):
            node = 0
            while node < len(value):
                node = 2 * node + (2 if row[statistic[node]] > value[node] else 1)
            total += length[node - len(value)]
        assert np.isclose(found, 2 ** -(total / anomalies.TREES / anomalies._expected_path(anomalies.SAMPLE)))
    far = anomalies.anomaly(forest, np.array([[9.0, 9, 9], [0, 0, 0]]))
    assert far[0] > 0.6 > 0.5 > far[1]


def test_repeated_null_and_no_rows(spark):
    forest = anomalies.grow(np.zeros((0, 3)))
    odd = frame(spark, [(None, "a b"), (None, None), (5, "a b"), (5, "a b")])
    assert sorted(str(r["doc_id"]) for r in anomalies.rule_statistics(odd, forest, 2.0).collect()) == ["5", "5", "None", "None"]
    assert anomalies.rule_statistics(odd.limit(0), forest, 2.0).count() == 0
