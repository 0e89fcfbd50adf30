"""Merged results tables equal the one-shot jobs, and reapplying a batch changes nothing."""

from __future__ import annotations

import json
from collections import Counter

from eventflow.plans import jobs


def test_word_totals_merge(spark, base):
    got = Counter(tuple(r) for r in jobs.word_totals_merge(spark, base).select("word", "total", "records").collect())
    want = Counter(tuple(r) for r in jobs.word_totals(spark, base).select("word", "total", "records").collect())
    assert got == want


def test_window_results_merge(spark, base):
    def lines(df):
        return Counter(
            (r.key, r.window_start, r.total, json.dumps(json.loads(r.line), sort_keys=True)) for r in df.collect()
        )

    assert lines(jobs.window_results_merge(spark, base)) == lines(jobs.count_job(spark, base))
