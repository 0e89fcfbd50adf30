"""Messages survive equal arrival times, late copies, lagging partitions, clock changes and absurd event times.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from replay import deliver

from eventflow.operators import staging, watermarks
from eventflow.plans import jobs
from eventflow.sources.topics import envelope_schema, read_topic_stream
from eventflow.streaming import  sequences
from eventflow.streaming import jobs as streaming

NOON = dt.datetime(2026, 3, 9, 12, 0, 0, tzinfo=dt.timezone.utc)


def test_average_keeps_ties_copies_and_lagging_partitions(spark, tmp_path):
    message = lambda part, seq, at, value: (part, seq, at, f'{{"key": "k", "value": {value}}}')
    late = NOON + dt.timedelta(seconds=20)
    batches = [
        [message(0, 1, NOON, 1)],
        [message(0, 2, NOON, 2)],
        [message(0, 3, late, 9)],
        [message(1, 1, NOON, 3), message(0, 1, NOON, 1)],
        [(0, 9, NOON + dt.timedelta(hours=1), None)],
        [(0, 10, NOON + dt.timedelta(hours=1), None)],
    ]
    deliver(spark, str(tmp_path / "in"), batches, "raw")
    stream = read_topic_stream(spark, str(tmp_path / "in"), "metric_msgs", max_files_per_trigger=1, folder=True)
    streaming.average_stream(stream, str(tmp_path / "out"), str(tmp_path / "chk")).awaitTermination()
    got = {(r["n"], r["avg_value"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {(3, 2.0), (1, 9.0)}


def test_state_has_the_parts_asked_for(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    deliver(spark, str(tmp_path / "in"), [[(0, 1, NOON, '{"key": "k", "value": 1}')]], "raw")
    stream = read_topic_stream(spark, str(tmp_path / "in"), "metric_msgs", folder=True)
    with streaming.state_partitions(spark, 3):
        query = streaming.average_stream(stream, str(tmp_path / "out"), str(tmp_path / "chk"))
    query.awaitTermination()
    assert sorted(p.name for p in (tmp_path / "chk/state/0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_hourly_merge_across_a_clock_change(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        start = dt.datetime(2026, 11, 1, 4, 30, tzinfo=dt.timezone.utc)
        rows = [(0, i, start + dt.timedelta(hours=i), bytearray(f'{{"word": "w", "count": {10**i}}}'.encode())) for i in range(4)]
        spark.createDataFrame(rows, envelope_schema("payload")).write.parquet(str(tmp_path / "word_msgs.parquet"))
        once = [tuple(r) for r in jobs.word_totals(spark, str(tmp_path)).collect()]
        assert [tuple(r) for r in jobs.word_totals_merge(spark, str(tmp_path)).select(*jobs.word_totals(spark, str(tmp_path)).columns).collect()] == once
        assert 1111 in once[0]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_event_times_beyond_any_timestamp(spark, tmp_path):
    at = int(NOON.timestamp() * 1000)
    rows = [(0, i, NOON, f'{{"key": "k", "count": 1, "timestamp": {ms}}}') for i, ms in enumerate([at, 10**17, 2**63 - 1])]
    spark.createDataFrame(rows, envelope_schema("raw")).write.parquet(str(tmp_path / "count_msgs.parquet"))
    assert [r["total"] for r in jobs.count_job(spark, str(tmp_path)).collect()] == [1]
    msgs = staging.valid_messages(spark.read.parquet(str(tmp_path / "count_msgs.parquet")), "count_msgs")
    assert {r["seq"] for r in watermarks.without_window(msgs).collect()} == {1, 2}


def seconds(n: float) -> dt.timedelta:
    return dt.timedelta(seconds=n)


def timed(part, seq, after, event_after, count=1, key="k"):
    """A message that arrives ``after`` noon with an event time of its own."""
    event = int(NOON.timestamp() * 1000 + event_after * 1000)
    return part, seq, NOON + seconds(after), f'{{"key": "{key}", "count": {count}, "timestamp": {event}}}'


TICKS = [[(0, 900, NOON + seconds(7200), None)], [(0, 901, NOON + seconds(7300), None)]]


def test_event_windows_keep_stragglers(spark, tmp_path):
    batches = [[timed(0, 1, 0, 0)], [timed(0, 2, 1, 4.5, 10)], [timed(0, 3, 2, 1, 100), timed(0, 2, 1, 4.5, 10)], [timed(0, 4, 3, 2, 1000)], [timed(0, 5, 9, 20)], [timed(0, 6, 10, 21)]]
    deliver(spark, str(tmp_path / "in"), batches, "raw")
    stream = read_topic_stream(spark, str(tmp_path / "in"), "count_msgs", max_files_per_trigger=1, folder=True)
    streaming.event_window_sums_stream(stream, str(tmp_path / "out"), str(tmp_path / "chk")).awaitTermination()
    assert [(r["total"], r["messages"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(1111, 4)]


def test_pattern_events_are_parsed_before_the_scans(spark, tmp_path, monkeypatch):
    event = lambda seq, kind, name: (0, seq, NOON + dt.timedelta(seconds=seq), f'{{"eventId": {kind}, "type": {kind}, "name": "{name}"}}')
    deliver(spark, str(tmp_path / "in"), [[event(1, 1, "c"), event(2, 1, "c")], [event(2, 1, "c"), event(3, 0, "a")]], "raw")
    plans, advance = [], sequences.advance

    def watched(state, events, *rest):
        plans.append(events._jdf.queryExecution().analyzed().toString())
        return advance(state, events, *rest)

    monkeypatch.setattr(sequences, "advance", watched)
    stream = read_topic_stream(spark, str(tmp_path / "in"), "pattern_msgs", max_files_per_trigger=1, folder=True)
    sequences.pattern_stream(stream, str(tmp_path / "out"), str(tmp_path / "chk")).awaitTermination()
    assert [(r.start_seq, r.middle_seq, r.end_seq) for r in sequences.matches(spark, str(tmp_path / "out")).collect()] == [(1, 2, 3)]
    assert plans and not any("parse_json" in plan for plan in plans)
