"""Every named job against the plain-Python model, on the odd tables and the smallest scale."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import model as M
import pandas as pd
import pytest

from eventflow.plans import jobs


def ms(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return int(ts.value // 1_000_000)


def rows(df) -> list:
    return df.collect()


def same(actual: dict, expected: dict):
    missing = [k for k in expected if k not in actual]
    extra = [k for k in actual if k not in expected]
    diff = [(k, actual[k], expected[k]) for k in actual if k in expected and actual[k] != expected[k]]
    assert not missing and not extra and not diff, (missing[:3], extra[:3], diff[:3])


# ------------------------------------------------------------------ staging

STAGED = [
    ("count_msgs", jobs.extract_count_fields, ["key", "count", "event_ms"]),
    ("metric_msgs", jobs.extract_metric_fields, ["key", "value"]),
    ("pattern_msgs", jobs.parse_pattern_events, ["event_id", "type", "name", "device"]),
    ("word_msgs", jobs.ingest_word_records, ["word", "count"]),
]


@pytest.mark.parametrize("topic,job,cols", STAGED, ids=[s[0] for s in STAGED])
def test_typed_tables(spark, base, topic, job, cols):
    got = {(r.source_partition, r.seq): tuple(r[c] for c in cols) for r in rows(job(spark, base))}
    want = {(r["source_partition"], r["seq"]): tuple(r[c] for c in cols) for r in M.valid(base, topic)}
    same(got, want)


def test_quarantine_and_counts(spark, base):
    got = {(r.topic, r.source_partition, r.seq): (r.reason, r.text) for r in rows(jobs.reject_quarantine(spark, base))}
    staged = {t: M.stage(base, t) for t in M.TOPICS}
    want = {
        (t, r["source_partition"], r["seq"]): (r["reason"], r["text"])
        for t, rs in staged.items()
        for r in rs
        if r["reason"]
    }
    same(got, want)
    per = Counter()
    totals = Counter()
    for t, rs in staged.items():
        for r in rs:
            totals[(t, r["source_partition"])] += 1
            if r["reason"] is not None:
                per[(t, r["source_partition"], r["reason"])] += 1
    got = {(r.topic, r.source_partition, r.reason): (r.messages, round(r.share, 12)) for r in rows(jobs.reject_counts(spark, base))}
    want = {k: (v, round(v / totals[k[:2]], 12)) for k, v in per.items()}
    same(got, want)


def test_read_topic_text_and_log_reports(spark, base):
    distinct = M.distinct_rows(base)
    got = {(r.topic, r.source_partition, r.seq): r.text for r in rows(jobs.read_topic_text(spark, base))}
    same(got, {(r["topic"], r["source_partition"], r["seq"]): r["text"] for r in distinct})

    copies = Counter((r["topic"], r["source_partition"], r["seq"]) for r in M.raw_rows(base))
    got = {(r.topic, r.source_partition, r.seq): r.copies for r in rows(jobs.replayed_rows(spark, base))}
    same(got, {k: v for k, v in copies.items() if v > 1})

    by_part = defaultdict(list)
    for r in distinct:
        by_part[(r["topic"], r["source_partition"])].append(r)
    want = {}
    for k, rs in by_part.items():
        n_rows = sum(copies[(k[0], k[1], r["seq"])] for r in rs)
        seqs = [r["seq"] for r in rs]
        want[k] = (n_rows, len(rs), n_rows - len(rs), min(seqs), max(seqs), max(seqs) - min(seqs) + 1 - len(rs),
                   sum(r["bytes"] for r in rs))
    got = {
        (r.topic, r.source_partition): (r.rows, r.messages, r.replayed, r.first_seq, r.last_seq, r.missing, r.bytes)
        for r in rows(jobs.partition_summary(spark, base))
    }
    same(got, want)

    rate = defaultdict(lambda: [0, 0])
    for r in distinct:
        w = r["arr_us"] - r["arr_us"] % 2_000_000
        rate[(r["topic"], w)][0] += 1
        rate[(r["topic"], w)][1] += r["bytes"]
    got = {(r.topic, ms(r.window_start) * 1000): (r.messages, r.bytes) for r in rows(jobs.arrival_rate_windows(spark, base))}
    same(got, {k: tuple(v) for k, v in rate.items()})

    want = {}
    for topic in list(M.TOPICS) + ["all"]:
        arr = sorted(r["arr_us"] for r in distinct if topic in ("all", r["topic"]))
        for a, b in zip(arr, arr[1:]):
            if b - a >= 10_000_000:
                want[(topic, a)] = (b, b - a)
    got = {(r.topic, ms(r.gap_start) * 1000 + pd.Timestamp(r.gap_start).microsecond % 1000): (0, r.gap_us)
           for r in rows(jobs.quiet_periods(spark, base))}
    same({k: v[1] for k, v in got.items()}, {k: v[1] for k, v in want.items()})


def test_producer_retry_pairs(spark, base):
    distinct = [r for r in M.distinct_rows(base) if r["text"]]
    groups = defaultdict(list)
    for r in distinct:
        groups[(r["topic"], r["source_partition"], r["text"])].append(r)
    want = {}
    for (t, p, _), rs in groups.items():
        for r in rs:
            earlier = [o["seq"] for o in rs if o["seq"] < r["seq"] and 0 <= r["arr_us"] - o["arr_us"] <= 3_000_000]
            if earlier:
                want[(t, p, r["seq"])] = min(earlier)
    got = {(r.topic, r.source_partition, r.seq): r.first_seq for r in rows(jobs.producer_retry_pairs(spark, base))}
    same(got, want)


# ------------------------------------------------------------------ averaging and totals


def test_average_and_rollup(spark, base):
    metrics = M.valid(base, "metric_msgs")
    acc = defaultdict(lambda: [0, 0])
    minute = defaultdict(lambda: [0, 0])
    for r in metrics:
        acc[(r["key"], r["arr_us"] - r["arr_us"] % 2_000_000)][0] += r["value"]
        acc[(r["key"], r["arr_us"] - r["arr_us"] % 2_000_000)][1] += 1
        minute[(r["key"], r["arr_us"] - r["arr_us"] % 60_000_000)][0] += r["value"]
        minute[(r["key"], r["arr_us"] - r["arr_us"] % 60_000_000)][1] += 1
    got = {(r.key, ms(r.window_start) * 1000): (r.n, r.avg_value, ms(r.window_end) - ms(r.window_start))
           for r in rows(jobs.average_job(spark, base))}
    same(got, {k: (v[1], v[0] / v[1], 2000) for k, v in acc.items()})
    got = {(r.key, ms(r.minute_start) * 1000): (r.sum_value, r.n, r.avg_value) for r in rows(jobs.rollup_average_partials(spark, base))}
    same(got, {k: (v[0], v[1], v[0] / v[1]) for k, v in minute.items()})


def test_totals(spark, base):
    got = {(r.source_partition, r.seq, r.is_add): (r.word, r.total) for r in rows(jobs.totals_job(spark, base))}
    want = M.totals_changelog(base)
    same(got, want)
    recs = M.valid(base, "word_msgs")
    totals = defaultdict(lambda: [0, 0])
    for r in recs:
        totals[r["word"]][0] += r["count"]
        totals[r["word"]][1] += 1
    got = {r.word: (r.total, r.records) for r in rows(jobs.word_totals(spark, base))}
    same(got, {k: tuple(v) for k, v in totals.items()})
    # Law: the last add of each word equals its total.
    last_add = {}
    for r in recs:
        ident_add = (r["source_partition"], r["seq"], True)
        if ident_add in want:
            last_add[r["word"]] = want[ident_add][1]
    assert last_add == {k: v[0] for k, v in totals.items()}
    got = {(r.source_partition, r.seq): (r.is_add, r.word, r["count"]) for r in rows(jobs.word_table_changelog(spark, base))}
    same(got, {(r["source_partition"], r["seq"]): (True, r["word"], r["count"]) for r in recs})


# ------------------------------------------------------------------ watermark policies

POLICIES = [
    (jobs.count_job, jobs.late_rows_idle_flush, "idle", False),
    (jobs.count_job_key_clock, jobs.late_rows_key_clock, "idle", True),
    (jobs.count_job_stalled, jobs.late_rows_stalled_flush, "stalled", False),
    (jobs.count_job_bounded_lag, jobs.late_rows_bounded_lag, "bounded", False),
    (jobs.count_job_punctuated, jobs.late_rows_per_record, "per_record", False),
]


@pytest.mark.parametrize("job,late_job,policy,per_key", POLICIES, ids=[p[0].__name__ for p in POLICIES])
def test_count_jobs(spark, base, job, late_job, policy, per_key):
    want_rows, late = M.count_job(base, policy, per_key)
    got = {(r.key, ms(r.window_start)): (r.total, json.loads(r.line)) for r in rows(job(spark, base))}
    same(got, want_rows)
    got = {(r.source_partition, r.seq): r.watermark_ms for r in rows(late_job(spark, base))}
    same(got, {k: v[1] for k, v in late.items() if v[0]})


def test_clock_traces_and_fire_times(spark, base):
    msgs = M.valid(base, "count_msgs")
    for policy, job in (("idle", jobs.idle_flush_trace), ("stalled", jobs.stalled_flush_trace)):
        sim = M.simulate(msgs, policy)
        got = {ms(r.tick_ts): (r.max_before_ms, r.max_after_ms, r.watermark_ms) for r in rows(job(spark, base))}
        same(got, {t: (m, p, p - 1000) for t, m, p in sim["flushes"]})
    got = {(r.key, ms(r.window_start)): (ms(r.fire_ts), r.delay_ms) for r in rows(jobs.window_fire_times(spark, base))}
    same(got, M.fire_times(base))


def test_watermark_series(spark, base):
    msgs = M.valid(base, "count_msgs")
    wm, want = None, {}
    for r in msgs:
        before = wm
        wm = r["event_ms"] - 1000 if wm is None else max(wm, r["event_ms"] - 1000)
        want[(r["source_partition"], r["seq"])] = (r["event_ms"], before, wm)
    got = {(r.source_partition, r.seq): (r.event_ms, r.watermark_before_ms, r.watermark_ms)
           for r in rows(jobs.per_record_watermarks(spark, base))}
    same(got, want)

    first = msgs[0]["arr_us"] // 1_000_000
    last = msgs[-1]["arr_us"] // 1_000_000
    want = {}
    for s in range(first, last + 2):
        before = [r for r in msgs if r["arr_us"] < s * 1_000_000]
        m = max([0] + [r["event_ms"] for r in before])
        want[s * 1000] = (len(before), m, m - 1000)
    got = {ms(r.tick_ts): (r.messages_before, r.max_event_ms, r.watermark_ms) for r in rows(jobs.bounded_lag_watermarks(spark, base))}
    same(got, want)


def test_late_share_by_hour(spark, base):
    msgs = M.valid(base, "count_msgs")
    flags = {p: M.count_job(base, p)[1] for p in ("idle", "stalled", "bounded", "per_record")}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in msgs:
        h = r["arr_us"] - r["arr_us"] % 3_600_000_000
        ident = (r["source_partition"], r["seq"])
        want[h][0] += 1
        for i, p in enumerate(("idle", "stalled", "bounded", "per_record")):
            want[h][i + 1] += int(flags[p][ident][0])
    got = {ms(r.hour_start) * 1000: (r.messages, r.late_idle, r.late_stalled, r.late_bounded, r.late_per_record)
           for r in rows(jobs.late_share_by_hour(spark, base))}
    same(got, {k: tuple(v) for k, v in want.items()})


# ------------------------------------------------------------------ documents


def test_documents(spark, base):
    msgs = {(r["source_partition"], r["seq"]): r for r in M.valid(base, "count_msgs")}
    got = {(r.source_partition, r.seq): json.loads(r.line) for r in rows(jobs.serialize_documents(spark, base))}
    same(got, {k: M.strip_nulls(r["doc"]) for k, r in msgs.items()})
    got = {(r.source_partition, r.seq): json.loads(r.doc) for r in rows(jobs.normalize_count_field(spark, base))}
    same(got, {k: {**r["doc"], "count": r["count"]} for k, r in msgs.items()})
    got = {(r.source_partition, r.seq): (r.window_start_ms, r.window_end_ms, r.expiry_ms) for r in rows(jobs.label_window_expiry(spark, base))}
    same(got, {k: (M.window_start(r["event_ms"]), M.window_start(r["event_ms"]) + 5000, M.window_start(r["event_ms"]) + 6000)
               for k, r in msgs.items()})

    windows = defaultdict(list)
    for r in M.valid(base, "count_msgs"):
        windows[(r["key"], M.window_start(r["event_ms"]))].append(r)
    want = {}
    for k, rs in windows.items():
        total = sum(r["count"] for r in rs)
        line = M.set_count(rs[0]["text"], total) if len(rs) > 1 else json.loads(rs[0]["text"])
        want[k] = (len(rs), total, line)
    got = {(r.key, ms(r.window_start)): (r.messages, r.total, json.loads(r.line)) for r in rows(jobs.event_window_first_total(spark, base))}
    same(got, want)


# ------------------------------------------------------------------ keys and lateness


def test_key_reports(spark, base):
    counts = M.valid(base, "count_msgs")
    metrics = M.valid(base, "metric_msgs")
    want = {}
    for topic, rs in (("count_msgs", counts), ("metric_msgs", metrics)):
        by_key = defaultdict(list)
        for r in rs:
            by_key[r["key"]].append(r["arr_us"])
        for k, a in by_key.items():
            want[(topic, k)] = (len(a), min(a), max(a))
    got = {(r.topic, r.key): (r.messages, ms(r.first_arrival) * 1000 + pd.Timestamp(r.first_arrival).microsecond % 1000,
                              ms(r.last_arrival) * 1000 + pd.Timestamp(r.last_arrival).microsecond % 1000)
           for r in rows(jobs.messages_per_key(spark, base))}
    same(got, want)

    c = Counter(r["key"] for r in counts)
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:20]
    got = [(r.rank, r.key, r.messages, r.share) for r in rows(jobs.top_keys(spark, base))]
    assert sorted(got) == [(i + 1, k, n, n / len(counts)) for i, (k, n) in enumerate(ranked)]

    hh = {r.key: r.share for r in rows(jobs.heavy_hitters_approx(spark, base))}
    n = len(counts)
    for k, v in c.items():
        if v / n >= 0.01:
            assert k in hh
        if v / n < 0.009:
            assert k not in hh
    for k, s in hh.items():
        assert abs(s - c[k] / n) <= 0.001

    import unicodedata

    want = {}
    for topic, rs in (("count_msgs", counts), ("metric_msgs", metrics)):
        per = Counter(r["key"] for r in rs)
        norm = defaultdict(list)
        for k in per:
            norm[unicodedata.normalize("NFC", k).strip().lower()].append(k)
        for nk, ks in norm.items():
            if len(ks) > 1:
                for k in ks:
                    want[(topic, k)] = (nk, per[k])
    got = {(r.topic, r.key): (r.norm_key, r.messages) for r in rows(jobs.key_spelling_variants(spark, base))}
    same(got, want)


def test_lateness_reports(spark, base):
    counts = M.valid(base, "count_msgs")
    lags = defaultdict(list)
    for r in counts:
        lags[r["key"]].append(r["arr_us"] // 1000 - r["event_ms"])
    want = {}
    for k, ls in lags.items():
        s = sorted(ls)
        want[k] = (len(ls), sum(x > 1000 for x in ls), max(ls), s[math.ceil(len(s) / 2) - 1], sum(x < 0 for x in ls))
    got = {r.key: (r.messages, r.over_1s, r.max_lag_ms, r.median_lag_ms, r.future) for r in rows(jobs.lateness_by_key(spark, base))}
    same(got, want)

    by_part = defaultdict(list)
    for r in counts:
        by_part[r["source_partition"]].append(r)
    want = {}
    for p, rs in by_part.items():
        rs.sort(key=lambda r: r["seq"])
        hi, ooo, worst = None, 0, 0
        for r in rs:
            if hi is not None and r["event_ms"] < hi:
                ooo += 1
                worst = max(worst, hi - r["event_ms"])
            hi = r["event_ms"] if hi is None else max(hi, r["event_ms"])
        want[p] = (len(rs), ooo, worst)
    got = {r.source_partition: (r.messages, r.out_of_order, r.max_regress_ms) for r in rows(jobs.out_of_order_by_partition(spark, base))}
    same(got, want)

    hours = defaultdict(list)
    for r in counts:
        hours[r["arr_us"] - r["arr_us"] % 3_600_000_000].append(r)
    for r in rows(jobs.lateness_quantiles_approx(spark, base)):
        hs = hours[ms(r.hour_start) * 1000]
        s = sorted(x["arr_us"] // 1000 - x["event_ms"] for x in hs)
        assert r.messages == len(hs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(1, 0.01 * len(s))
    for r in rows(jobs.distinct_keys_approx(spark, base)):
        hs = hours[ms(r.hour_start) * 1000]
        assert r.messages == len(hs)
        exact = len({x["key"] for x in hs})
        assert abs(r.approx_keys - exact) <= 0.05 * exact

    spells, run, m = [], [], 0
    for r in counts:
        if r["event_ms"] <= m:
            run.append((r, m))
        else:
            spells.append(run)
            run = []
            m = r["event_ms"]
    spells.append(run)
    want = {}
    for sp in spells:
        if len(sp) >= 2 and sp[-1][0]["arr_us"] - sp[0][0]["arr_us"] >= 30_000_000:
            want[sp[0][0]["arr_us"]] = (sp[-1][0]["arr_us"], len(sp), sp[0][1])
    got = {ms(r.start_ts) * 1000 + pd.Timestamp(r.start_ts).microsecond % 1000:
           (ms(r.end_ts) * 1000 + pd.Timestamp(r.end_ts).microsecond % 1000, r.messages, r.frozen_ms)
           for r in rows(jobs.stalled_clock_periods(spark, base))}
    same(got, want)


def test_json_field_inventory(spark, base):
    want = Counter()
    for r in M.distinct_rows(base):
        doc = M.strict_object(r["text"]) if r["text"] else None
        if doc is not None:
            for k, v in doc.items():
                want[(r["topic"], k, M.json_type(v))] += 1
    got = {(r.topic, r.field, r.json_type): r.messages for r in rows(jobs.json_field_inventory(spark, base))}
    same(got, dict(want))


# ------------------------------------------------------------------ patterns


def test_patterns(spark, base):
    got = {(r.start_partition, r.start_seq): (r.middle_partition, r.middle_seq, r.end_partition, r.end_seq, json.loads(r.line))
           for r in rows(jobs.pattern_job(spark, base))}
    want = M.matches(base)
    same(got, want)
    got = {(r.start_partition, r.start_seq): (r.middle_partition, r.middle_seq, r.end_partition, r.end_seq, json.loads(r.line))
           for r in rows(jobs.pattern_job_by_device(spark, base))}
    want_dev = M.matches(base, by_device=True)
    same(got, want_dev)

    events = M.ordered_events(base)
    fla = M.first_later_a(events)
    got = {(r.source_partition, r.seq): (r.end_partition, r.end_seq) for r in rows(jobs.first_later_name_a(spark, base))}
    same(got, {(e["source_partition"], e["seq"]): (fla[i] or (None, None)) for i, e in enumerate(events)})

    want = {}
    for i, e in enumerate(events):
        nxt = events[i + 1] if i + 1 < len(events) else None
        want[(e["source_partition"], e["seq"])] = (
            nxt and nxt["source_partition"], nxt and nxt["seq"], bool(nxt) and e["event_id"] == 1 and nxt["type"] == 1
        )
    got = {(r.source_partition, r.seq): (r.next_partition, r.next_seq, r.start_next) for r in rows(jobs.next_event_pairs(spark, base))}
    same(got, want)

    got = {(r.source_partition, r.seq): (r.is_start, r.is_middle, r.is_end) for r in rows(jobs.pattern_step_tags(spark, base))}
    same(got, {(e["source_partition"], e["seq"]): (e["event_id"] == 1, e["type"] == 1, e["name"] == "a") for e in events})

    want = {}
    for i, e in enumerate(events):
        key = (e["source_partition"], e["seq"])
        if e["event_id"] != 1 or key in M.matches(base):
            continue
        nxt = events[i + 1] if i + 1 < len(events) else None
        if nxt is not None and nxt["type"] == 1:
            want[key] = ("waiting", nxt["seq"])
        else:
            want[key] = ("no_middle", None)
    got = {(r.source_partition, r.seq): (r.state, r.middle_seq) for r in rows(jobs.pattern_open_starts(spark, base))}
    same(got, want)

    arrival = {(e["source_partition"], e["seq"]): (e["device"], e["arr_us"]) for e in events}
    per = defaultdict(lambda: [0, set()])
    for start, m in want_dev.items():
        dev, a = arrival[start]
        h = a - a % 3_600_000_000
        per[(dev, h)][0] += 1
        per[(dev, h)][1].add((m[2], m[3]))
    got = {(r.device, ms(r.hour_start) * 1000): (r.matches, r.distinct_ends) for r in rows(jobs.pattern_matches_by_device_hour(spark, base))}
    same(got, {k: (v[0], len(v[1])) for k, v in per.items()})
