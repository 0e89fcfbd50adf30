"""Hourly loads, corrections, alerts, result lines and the comparison of watermark policies against the plain-Python model."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import model as M
import pandas as pd
import pytest

from eventflow.operators import watermarks, windows
from eventflow.plans import jobs
from eventflow.sources.topics import ALL_TOPICS

HOUR_US = 3_600_000_000


def ms(ts: datetime) -> int:
    return (ts.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)


def test_hourly_loads_account_for_every_row(spark, base):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for topic in ALL_TOPICS:
        for row in M.read(base, topic):
            want[topic, M.arrival_us(row["arrival_ts"]) // HOUR_US][0] += 1
        for row in M.stage(base, topic):
            counts = want[topic, row["arr_us"] // HOUR_US]
            counts[1] += 1
            counts[2 if row["reason"] == "" else 3 if row["reason"] else 4] += 1
    got = {(r["topic"], ms(r["hour_start"]) // 3_600_000): [r[k] for k in ("rows", "messages", "skipped", "rejected", "typed")] for r in jobs.stage_topics_hourly(spark, base).collect()}
    assert got == want


def test_corrected_totals(spark, base):
    published, flags = M.count_job(base, "idle")
    late, every = defaultdict(list), Counter()
    for m in M.valid(base, "count_msgs"):
        window = m["key"], M.window_start(m["event_ms"])
        every[window] += m["count"]
        if flags[m["source_partition"], m["seq"]][0]:
            late[window].append(m["count"])
    want = {w: (published[w][0] if w in published else None, len(c), sum(c), every[w]) for w, c in late.items()}
    found = jobs.correct_window_totals(spark, base).collect()
    assert {(r["key"], r["window_start_ms"]): (r["published_total"], r["late_messages"], r["late_total"], r["corrected_total"]) for r in found} == want


def test_lag_loss_curve(spark, base):
    msgs, high, second, behind = M.valid(base, "count_msgs"), 0, None, []
    reached = 0  # by all seconds before the message's own
    for m in msgs:
        if m["arr_us"] // 1_000_000 != second:
            second, reached = m["arr_us"] // 1_000_000, high
        high = max(high, m["event_ms"])
        behind.append((reached - (M.window_start(m["event_ms"]) + M.W - 1), m))
    want = {}
    for lag in jobs.LAGS_MS:
        late = [m for b, m in behind if b >= lag]
        want[lag] = len(late), sum(m["count"] for m in late), len({m["key"] for m in late}), len(late) / len(msgs)
    found = jobs.lag_loss_curve(spark, base).collect()
    assert {r["lag_ms"]: (r["late"], r["late_total"], r["late_keys"], r["late_share"]) for r in found} == want
    assert want[1000][0] == jobs.late_rows_bounded_lag(spark, base).count()


def report(base, policy, per_key):
    """What compare_watermark_policies says of a policy, message by message."""
    msgs = M.valid(base, "count_msgs")
    fired, flags = M.count_job(base, policy, per_key)
    late = [m for m in msgs if flags[m["source_partition"], m["seq"]][0]]
    waiting = [m for m in msgs if not flags[m["source_partition"], m["seq"]][0] and (m["key"], M.window_start(m["event_ms"])) not in fired]
    ticks = {}
    for key in {k for k, _ in fired} if per_key else [None]:
        own = [m for m in msgs if key in (None, m["key"])]
        if policy == "per_record":
            ticks[key], high = [], -math.inf
            for m in own:
                if m["event_ms"] > high:
                    high = m["event_ms"]
                    ticks[key].append((m["arr_us"] // 1000, high - M.L))
        else:
            ticks[key] = M.simulate(own, policy)["ticks"]
    delays = sorted(next(t for t, wm in ticks[key if per_key else None] if wm >= start + M.W - 1) - start - M.W for key, start in fired)
    rank = lambda share: delays[math.ceil(len(delays) * share) - 1] if delays else None
    return len(msgs), len(late), sum(m["count"] for m in late), len(waiting), len(fired), rank(Fraction(1, 2)), rank(Fraction(99, 100))


def test_policies_compared(spark, base):
    got = {r["policy"]: tuple(r)[1:] for r in jobs.compare_watermark_policies(spark, base).collect()}
    policies = {"idle": ("idle", False), "key_clock": ("idle", True), "stalled": ("stalled", False), "bounded_lag": ("bounded", False), "per_record": ("per_record", False)}
    assert got == {name: report(base, *policy) for name, policy in policies.items()}


def test_result_lines(spark, base):
    got = defaultdict(list)
    for r in jobs.result_text_lines(spark, base).collect():
        got[r["job"]].append(json.dumps(json.loads(r["line"]), sort_keys=True))
    for name, job in (("count", jobs.count_job), ("pattern", jobs.pattern_job)):
        assert sorted(got[name]) == sorted(json.dumps(json.loads(r["line"]), sort_keys=True) for r in job(spark, base).collect())
    assert sorted(map(float, got["average"])) == pytest.approx(sorted(r["avg_value"] for r in jobs.average_job(spark, base).collect()))


def test_metric_baseline_alerts(spark, base):
    by_minute = defaultdict(lambda: [0, 0])
    for m in M.valid(base, "metric_msgs"):
        minute = by_minute[m["key"], m["arr_us"] // 60_000_000]
        minute[0] += m["value"]
        minute[1] += 1
    want = {}
    for (key, minute), (total, n) in by_minute.items():
        before = [by_minute[key, k] for k in range(minute - 10, minute) if (key, k) in by_minute]
        low, n_low = sum(b[0] for b in before), sum(b[1] for b in before)
        if low > 0 and Fraction(total, n) > 2 * Fraction(low, n_low):
            want[key, minute * 60_000] = n, total / n, n_low, low / n_low
    found = jobs.metric_baseline_alerts(spark, base).collect()
    assert {(r["key"], ms(r["minute_start"])): (r["n"], r["avg_value"], r["baseline_n"], r["baseline_avg"]) for r in found} == want


def test_twice_the_baseline_is_no_alert(spark):
    at = datetime(2026, 3, 9, 6)
    rows = [("k", at, 3, 3), ("k", at + timedelta(minutes=10), 2, 1), ("k", at + timedelta(minutes=11), 10**15, 1), ("j", at, 1, 3), ("j", at + timedelta(minutes=1), 3, 4)]
    partials = spark.createDataFrame(rows, "key string, window_start timestamp, sum_value long, n long")
    assert [(r["key"], r["n"], r["baseline_n"]) for r in windows.baseline_alerts(partials).orderBy("key").collect()] == [("j", 4, 3), ("k", 1, 1)]


def test_many_clocks_share_a_lookup():
    ticks = pd.DataFrame([("a", 1000, 0), ("a", 9000, 4999), ("a", 9500, 4999), ("b", 2000, 9999)], columns=[watermarks.CLOCK, "tick_ms", "wm_ms"])
    windows = pd.DataFrame([("a", 0), ("a", 5000), ("b", 0), ("b", 5000), ("c", 0)], columns=[watermarks.CLOCK, "window_start_ms"])
    found = watermarks._fire_lookup(watermarks.Clock())(ticks, windows)
    got = {(clock, start): None if pd.isna(fire) else fire for clock, start, fire in found.itertuples(index=False)}
    assert got == {("a", 0): 9000, ("a", 5000): None, ("b", 0): 2000, ("b", 5000): 2000, ("c", 0): None}
