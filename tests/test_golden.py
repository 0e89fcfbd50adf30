"""Small hand-built cases that pin each rule of the jobs.

All rows here are made up for the tests. Times are epoch milliseconds, so
arrival 100 is 1970-01-01 00:00:00.100 UTC.
"""

from __future__ import annotations

import datetime as dt
import json

from eventflow.operators import changelog, patterns, staging, watermarks, windows
from eventflow.sources.topics import envelope_schema

EPOCH = dt.datetime(1970, 1, 1)


def topic_rows(spark, rows, body="raw"):
    """(arrival ms, seq, body) tuples as topic rows of partition 0."""
    data = [(0, seq, EPOCH + dt.timedelta(milliseconds=at), b) for at, seq, b in rows]
    return spark.createDataFrame(data, envelope_schema(body))


def ms(ts) -> int:
    return int((ts - EPOCH).total_seconds() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)


def test_average_over_arrival_windows(spark):
    df = topic_rows(
        spark,
        [
            (0, 0, '{"key":"a","value":10}'),
            (500, 1, '{"key":"a","value":"5"}'),  # a quoted number is read
            (900, 2, '{"key":"b","value":7.9}'),  # a fraction is truncated
            (1999, 3, '{"key":"a"}'),  # a missing value counts as 0
            (2000, 4, '{"key":"a","value":4}'),  # the boundary opens the next window
            (2100, 5, ""),  # skipped
            (2200, 6, "{bad"),  # rejected
        ],
    )
    out = windows.window_average(staging.valid_messages(df, "metric_msgs"), size_ms=2000)
    got = {(ms(r.window_start), r.key): (r.n, r.avg_value) for r in out.collect()}
    assert got == {(0, "a"): (3, 5.0), (0, "b"): (1, 7.0), (2000, "a"): (1, 4.0)}
    reasons = {r.seq: r.reason for r in staging.quarantine(df, "metric_msgs").collect()}
    assert reasons == {6: "bad_json"}


def test_first_message_carries_the_total(spark):
    df = topic_rows(
        spark,
        [
            (0, 0, '{"key":"a","count":1,"timestamp":3000,"tag":{"x":[1]}}'),
            (1, 1, '{"key":"a","count":2,"timestamp":1000,"tag":"other"}'),
            (2, 2, '{"key":"b","timestamp":4999}'),
            (3, 3, '{"key":"a","count":4,"timestamp":5000}'),
        ],
    )
    msgs = staging.valid_messages(df, "count_msgs", keep_text=True)
    got = {(r.key, ms(r.window_start)): (r.total, json.loads(r.line)) for r in windows.event_window_first_total(msgs).collect()}
    assert got == {
        ("a", 0): (3, {"key": "a", "count": 3, "timestamp": 3000, "tag": {"x": [1]}}),
        ("b", 0): (0, {"key": "b", "timestamp": 4999}),  # one message: unchanged, still no count
        ("a", 5000): (4, {"key": "a", "count": 4, "timestamp": 5000}),
    }


def count_rows(spark, rows):
    return topic_rows(
        spark, [(at, i, json.dumps({"key": "k", "count": c, "timestamp": ts})) for i, (at, ts, c) in enumerate(rows)]
    )


def totals(spark, df, policy):
    msgs = staging.valid_messages(df, "count_msgs", keep_text=True)
    return {ms(r.window_start): r.total for r in watermarks.count_job(msgs, policy).collect()}


def late_seqs(spark, df, policy):
    msgs = staging.valid_messages(df, "count_msgs")
    return sorted(r.seq for r in watermarks.late_rows(msgs, policy).collect())


def test_late_records_under_each_policy(spark):
    df = count_rows(spark, [(100, 1000, 1), (1100, 5998, 2), (2100, 2000, 10), (3100, 5999, 4), (3200, 2500, 1000), (4100, 3000, 100)])
    # Bounded lag: the watermark moves at ticks only, so the record at 3200 still counts.
    assert totals(spark, df, watermarks.BOUNDED) == {0: 1011}
    assert late_seqs(spark, df, watermarks.BOUNDED) == [5]
    # Per record: the record at 3100 moves the watermark to 4999 at once.
    assert totals(spark, df, watermarks.PER_RECORD) == {0: 11}
    assert late_seqs(spark, df, watermarks.PER_RECORD) == [4, 5]
    # The flush clocks also close the second window once the stream goes quiet.
    assert totals(spark, df, watermarks.IDLE) == {0: 1011, 5000: 6}
    assert totals(spark, df, watermarks.STALLED) == {0: 1011, 5000: 6}


def test_idle_against_stalled(spark):
    df = count_rows(spark, [(100, 3000, 1), (2100, 3000, 10), (4100, 3000, 100)])
    assert totals(spark, df, watermarks.BOUNDED) == {}
    assert totals(spark, df, watermarks.IDLE) == {0: 111}
    assert totals(spark, df, watermarks.STALLED) == {0: 11}
    assert late_seqs(spark, df, watermarks.STALLED) == [2]
    msgs = staging.valid_messages(df, "count_msgs")
    fires = {ms(r.window_start): ms(r.fire_ts) for r in watermarks.fire_times(msgs, watermarks.IDLE).collect()}
    assert fires == {0: 8000}
    flushes = [ms(r.tick_ts) for r in watermarks.flush_trace(msgs, watermarks.STALLED).collect()]
    assert sorted(flushes) == [4000, 10000]  # the dropped record still arms a second flush


def test_overlapping_pattern_matches(spark):
    events = [(1, 0, "x"), (1, 1, "x"), (2, 1, "a"), (2, 0, "b"), (2, 0, "a"), (1, 0, "x"), (2, 0, "a"), (1, 1, "x"), (2, 1, "a")]
    df = topic_rows(
        spark, [(i * 10, i, json.dumps({"eventId": e, "type": t, "name": n})) for i, (e, t, n) in enumerate(events)]
    )
    out = patterns.match(staging.valid_messages(df, "pattern_msgs"))
    got = {(r.start_seq, r.middle_seq, r.end_seq): json.loads(r.line) for r in out.collect()}
    assert got == {
        (0, 1, 2): [{"eventId": 1, "name": "x", "type": 0}],
        (1, 2, 4): [{"eventId": 1, "name": "x", "type": 1}],
    }


def test_changelog_retracts_and_skips_unchanged(spark):
    df = topic_rows(
        spark,
        [(0, 0, b'{"word":"a","count":10}'), (1, 1, b'{"word":"b","count":1}'), (2, 2, b'{"word":"a","count":5}'), (3, 3, b'{"word":"a","count":0}')],
        body="payload",
    )
    out = changelog.retract_changelog(staging.valid_messages(df, "word_msgs"))
    got = sorted((r.seq, r.is_add, r.word, r.total) for r in out.collect())
    assert got == [(0, True, "a", 10), (1, True, "b", 1), (2, False, "a", 10), (2, True, "a", 15)]
