"""A plain-Python model of the jobs, message by message, for checking the Spark jobs.

Everything here is deliberately naive: it walks the messages in order and
keeps the clocks, totals and partial matches in local variables. It reads
the same parquet tables with pyarrow and never touches Spark.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INVALID = object()


def read(base: str, topic: str) -> list[dict]:
    return pq.read_table(f"{base}/{topic}.parquet").to_pylist()


def arrival_us(ts) -> int:
    import datetime as _dt

    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    d = ts - epoch
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def text_of(row: dict, topic: str):
    if topic == "word_msgs":
        p = row["payload"]
        return None if p is None else bytes(p).decode("utf-8", "replace")
    return row["raw"]


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate name")
    return dict(pairs)


def _no_constant(_):
    raise ValueError("not JSON")


def strict_object(text):
    """The parsed object when text is exactly one strict JSON object, else None."""
    if text is None or text.startswith("﻿"):
        return None
    try:
        v = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def lenient(doc: dict, name: str, missing_zero: bool = True):
    if name not in doc or doc[name] is None or doc[name] == "":
        return 0 if missing_zero else INVALID
    v = doc[name]
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else INVALID
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return INVALID
        i = int(v)
        return i if LONG_MIN <= i <= LONG_MAX else INVALID
    if isinstance(v, str):
        d = v.replace(",", "")
        if re.fullmatch(r"[+-]?[0-9]+", d):
            i = int(d)
            return i if LONG_MIN <= i <= LONG_MAX else INVALID
    return INVALID


def key_of(doc: dict, name: str, required: bool):
    if name not in doc or doc[name] is None:
        return (None, not required)
    v = doc[name]
    if isinstance(v, bool):
        return (None, False)
    if isinstance(v, str):
        return (v, True)
    if isinstance(v, (int, float)):
        return (json.dumps(v), True)
    return (None, False)


SPEC = {
    "count_msgs": ("key", True, [("count", "count")], "timestamp"),
    "metric_msgs": ("key", True, [("value", "value")], None),
    "pattern_msgs": ("name", False, [("eventId", "event_id"), ("type", "type")], None),
    "word_msgs": ("word", False, [("count", "count")], None),
}


def stage(base: str, topic: str) -> list[dict]:
    """Every distinct message with ``reason`` (None valid, "" skipped) and typed fields."""
    key_member, required, ints, ts_member = SPEC[topic]
    seen = set()
    out = []
    for row in read(base, topic):
        ident = (row["source_partition"], row["seq"])
        if ident in seen:
            continue
        seen.add(ident)
        text = text_of(row, topic)
        rec = {
            "source_partition": row["source_partition"],
            "seq": row["seq"],
            "arrival_ts": row["arrival_ts"],
            "arr_us": arrival_us(row["arrival_ts"]),
            "text": text,
        }
        if text is None or text == "":
            rec["reason"] = ""
            out.append(rec)
            continue
        doc = strict_object(text)
        if doc is None:
            rec["reason"] = "bad_json"
            out.append(rec)
            continue
        rec["doc"] = doc
        key, ok = key_of(doc, key_member, required)
        rec[key_member if key_member != "key" else "key"] = key
        reason = None if ok else "bad_key"
        for member, col in ints:
            v = lenient(doc, member)
            if v is INVALID or (topic == "pattern_msgs" and not (-(2**31) <= v < 2**31)):
                reason = reason or "bad_int"
                v = None
            rec[col] = v
        if ts_member:
            v = lenient(doc, ts_member, missing_zero=False)
            if v is INVALID:
                reason = reason or "bad_timestamp"
                v = None
            rec["event_ms"] = v
        if topic == "pattern_msgs":
            d = doc.get("device")
            rec["device"] = d if isinstance(d, str) else None
        rec["reason"] = reason
        out.append(rec)
    return out


def valid(base: str, topic: str) -> list[dict]:
    rows = [r for r in stage(base, topic) if r["reason"] is None]
    rows.sort(key=lambda r: (r["arr_us"], r["source_partition"], r["seq"]))
    return rows


# ---------------------------------------------------------------- clocks

W, L, TICK = 5000, 1000, 1000


def window_start(e: int) -> int:
    return e - (e % W)


def simulate(msgs: list[dict], policy: str) -> dict:
    """Run one clock over messages in order; returns late flags, watermarks, flushes, ticks and final wm."""
    late, wm_at = {}, {}
    flushes, tick_wm = [], []
    m = p = a = 0
    wm = None if policy == "per_record" else -L
    if not msgs:
        return {"late": late, "wm": wm_at, "flushes": flushes, "ticks": tick_wm, "final": wm}
    next_tick = (msgs[0]["arr_us"] // 1000 // TICK) * TICK

    def tick(t):
        nonlocal m, a, wm
        if policy in ("idle", "stalled") and p > m and t - a > p - m:
            flushes.append((t, m, p))
            m, a = p, t
        if policy != "per_record":
            wm = m - L
            tick_wm.append((t, wm))

    for msg in msgs:
        t = msg["arr_us"] // 1000
        while policy != "per_record" and next_tick <= t:
            tick(next_tick)
            next_tick += TICK
        e = msg["event_ms"]
        ident = (msg["source_partition"], msg["seq"])
        wm_at[ident] = wm
        late[ident] = wm is not None and window_start(e) + W - 1 <= wm
        if policy == "per_record":
            wm = e - L if wm is None else max(wm, e - L)
            continue
        if policy == "stalled":
            if e > m:
                m, a = e, t
        else:
            m = max(m, e)
            if policy == "idle":
                a = t
        p = max(p, (m // W) * W + W + L)
    if policy in ("idle", "stalled"):
        while p > m:
            tick(next_tick)
            next_tick += TICK
    elif policy == "bounded":
        tick(next_tick)
    return {"late": late, "wm": wm_at, "flushes": flushes, "ticks": tick_wm, "final": wm}


def set_count(text: str, total: int) -> dict:
    doc = json.loads(text)
    doc["count"] = total
    return doc


def count_job(base: str, policy: str, per_key: bool = False) -> tuple[dict, dict]:
    """Result rows keyed by (key, window_start_ms) and the late flags."""
    msgs = valid(base, "count_msgs")
    groups = defaultdict(list)
    for msg in msgs:
        groups[msg["key"] if per_key else ""].append(msg)
    rows, late_all = {}, {}
    for g, gm in groups.items():
        sim = simulate(gm, policy)
        late_all.update({k: (v, sim["wm"][k]) for k, v in sim["late"].items()})
        kept = defaultdict(list)
        for msg in gm:
            if not sim["late"][(msg["source_partition"], msg["seq"])]:
                kept[(msg["key"], window_start(msg["event_ms"]))].append(msg)
        for (key, ws), ms in kept.items():
            if sim["final"] is None or ws + W - 1 > sim["final"]:
                continue
            total = sum(x["count"] for x in ms)
            line = set_count(ms[0]["text"], total) if len(ms) > 1 else json.loads(ms[0]["text"])
            rows[(key, ws)] = (total, line)
    return rows, late_all


def fire_times(base: str) -> dict:
    msgs = valid(base, "count_msgs")
    sim = simulate(msgs, "idle")
    rows, _ = count_job(base, "idle")
    out = {}
    for (key, ws) in rows:
        fire = next(t for t, wm in sim["ticks"] if wm >= ws + W - 1)
        out[(key, ws)] = (fire, fire - ws - W)
    return out


# ---------------------------------------------------------------- patterns


def matches(base: str, by_device: bool = False) -> dict:
    events = valid(base, "pattern_msgs")
    groups = defaultdict(list)
    for ev in events:
        groups[ev["device"] if by_device else ""].append(ev)
    out = {}
    for g, evs in groups.items():
        for i, ev in enumerate(evs):
            if ev["event_id"] != 1 or i + 1 >= len(evs) or evs[i + 1]["type"] != 1:
                continue
            for k in range(i + 2, len(evs)):
                if evs[k]["name"] == "a":
                    mid, end = evs[i + 1], evs[k]
                    line = [{"eventId": ev["event_id"], "type": ev["type"]}]
                    if ev["name"] is not None:
                        line[0]["name"] = ev["name"]
                    out[(ev["source_partition"], ev["seq"])] = (
                        mid["source_partition"],
                        mid["seq"],
                        end["source_partition"],
                        end["seq"],
                        line,
                    )
                    break
    return out


# ---------------------------------------------------------------- totals


def totals_changelog(base: str) -> dict:
    recs = valid(base, "word_msgs")
    totals: dict = {}
    out = {}
    for r in recs:
        w = r["word"]
        ident = (r["source_partition"], r["seq"])
        if w not in totals:
            totals[w] = r["count"]
            out[ident + (True,)] = (w, totals[w])
        elif r["count"] != 0:
            out[ident + (False,)] = (w, totals[w])
            totals[w] += r["count"]
            out[ident + (True,)] = (w, totals[w])
    return out


# ---------------------------------------------------------------- reports

TOPICS = ("count_msgs", "metric_msgs", "pattern_msgs", "word_msgs")


def raw_rows(base: str) -> list[dict]:
    out = []
    for t in TOPICS:
        for r in read(base, t):
            body = r["payload"] if t == "word_msgs" else r["raw"]
            nbytes = 0 if body is None else (len(bytes(body)) if t == "word_msgs" else len(body.encode("utf-8")))
            out.append(
                {
                    "topic": t,
                    "source_partition": r["source_partition"],
                    "seq": r["seq"],
                    "arr_us": arrival_us(r["arrival_ts"]),
                    "bytes": nbytes,
                    "text": text_of(r, t),
                }
            )
    return out


def distinct_rows(base: str) -> list[dict]:
    seen, out = set(), []
    for r in raw_rows(base):
        k = (r["topic"], r["source_partition"], r["seq"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def strip_nulls(v):
    if isinstance(v, dict):
        return {k: strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [strip_nulls(x) for x in v]
    return v


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def ordered_events(base: str) -> list[dict]:
    return valid(base, "pattern_msgs")


def first_later_a(events: list[dict]) -> list:
    nxt, out = None, [None] * len(events)
    for i in range(len(events) - 1, -1, -1):
        out[i] = nxt
        if events[i]["name"] == "a":
            nxt = (events[i]["source_partition"], events[i]["seq"])
    return out
