"""Event-time windows closed by watermark policies, with per-message lateness.

Four policies decide when a window ``[s, s + W)`` of event time closes
(it fires once the watermark reaches ``s + W - 1``) and which messages come
too late (a message is dropped when its window has already fired when it
arrives):

``bounded``     at every whole second of arrival time the watermark becomes
                the highest event time so far minus the lag ``L``;
``per_record``  after every message the watermark may rise to its event
                time minus ``L``;
``idle``        as ``bounded``, but a clock ``(M, P, A)`` also forces the
                open window closed when no message has arrived for long
                enough: a message sets ``M = max(M, e)``,
                ``P = max(P, end(M) + L)`` and ``A = t``; a tick at whole
                second ``T`` flushes (``M = P, A = T``) when ``P > M`` and
                ``T - A > P - M``;
``stalled``     as ``idle``, but a message sets ``A`` only when it raises
                ``M``, so windows also close while messages keep arriving
                with an event time that does not advance.

The flush clocks are sequential, but their state only changes at arrival
seconds. Messages are therefore reduced to one summary row per clock and
arrival second (bounded by the time span, not by the number of messages),
the clock runs over those rows in ``applyInPandas`` per clock group (the
whole topic, or one key), and the watermark in force during each second is
joined back to the messages on the second. The scan's pandas code touches
only the summaries; every per-message step stays in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.operators import ordered

IDLE = "idle"
STALLED = "stalled"
BOUNDED = "bounded"
PER_RECORD = "per_record"
POLICIES = (IDLE, STALLED, BOUNDED, PER_RECORD)

CLOCK = "_clock"


@dataclass(frozen=True)
class Clock:
    """Window size, lag and tick in milliseconds, and the clock scope."""

    window_ms: int = 5000
    lag_ms: int = 1000
    tick_ms: int = 1000
    per_key: bool = False


def arrival_ms(col: str = "arrival_ts") -> Column:
    """Arrival time in epoch milliseconds, truncated."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(1000)).cast("long")


def window_start_ms(event_ms: Column, window_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window holding ``event_ms``; negative times floor too."""
    return event_ms - F.pmod(event_ms - F.lit(offset_ms), F.lit(window_ms))


#: Event times beyond this many milliseconds from 1970 have no timestamp, so no window can hold them.
LATEST_EVENT_MS = 9_000_000_000_000_000


def has_window() -> Column:
    return F.col("event_ms").between(-LATEST_EVENT_MS, LATEST_EVENT_MS)


def without_window(msgs: DataFrame) -> DataFrame:
    """Valid messages that no window can hold, with the reason; they move no clock and count in no total."""
    return msgs.where(~has_window()).withColumn("reason", F.lit("event time out of range"))


def prepare(msgs: DataFrame, clock: Clock) -> DataFrame:
    """Add arrival ms, arrival tick index, window start and the clock group to valid messages.

    Messages that no window can hold are left out; see :func:`without_window`. Arrival times,
    event times and keys are never null here. Saying so spares a second read of the topic: joins on the tick
    would otherwise add that condition to one of their sides, and the sides no longer share a shuffle.
    """
    group = F.col("key") if clock.per_key else F.lit("")
    return (
        msgs.where(has_window())
        .withColumn("t_ms", arrival_ms())
        .withColumn("tick_idx", F.floor(F.col("t_ms") / F.lit(clock.tick_ms)).cast("long"))
        .withColumn("window_start_ms", window_start_ms(F.col("event_ms"), clock.window_ms))
        .withColumn(CLOCK, group.cast("string"))
        .where(F.col("tick_idx").isNotNull() & F.col("window_start_ms").isNotNull() & F.col(CLOCK).isNotNull())
    )


# Rows the clock scan emits: the watermark in force while a tick interval's
# messages arrive, every watermark change at a tick, and every forced flush;
# every row also carries the clock's final watermark.
_SCAN_SCHEMA = (
    f"{CLOCK} string, kind string, tick_idx long, tick_ms long, wm_ms long, m_before long, m_after long, "
    "final_wm long"
)


def run_clock(policy, w, lag, tick, ticks, max_e, a_t, state, until_ms, emit):
    """Advance one clock over per-tick summaries, oldest first; returns the new state.

    ``state`` is ``(m, p, a, prev)``: highest event time, expiry, last
    activity and the last tick index with messages (None before any).
    ``until_ms`` bounds the trailing ticks after the last summary: None runs
    them until the clock settles (the input is complete), a number runs the
    ticks at or before that arrival time. ``emit(kind, tick_idx, tick_ms,
    wm, before, after)`` receives ``in``, ``tick`` and ``flush`` rows.
    """
    m, p, a, prev = state
    flushing = policy in (IDLE, STALLED)

    def flush_tick(lo_tick_ms):
        # First tick at or after lo whose distance from A exceeds P - M.
        return max(lo_tick_ms, ((a + p - m) // tick + 1) * tick)

    for i in range(len(ticks)):
        s = int(ticks[i])
        if prev is not None and flushing and p > m:
            t_flush = flush_tick((prev + 1) * tick)
            if t_flush <= s * tick:
                emit("flush", t_flush // tick, t_flush, p - lag, m, p)
                emit("tick", t_flush // tick, t_flush, p - lag, None, None)
                m, a = p, t_flush
        emit("in", s, s * tick, m - lag, None, None)
        e = int(max_e[i])
        if policy == STALLED:
            if e > m:
                m = e
                a = int(a_t[i])
        else:
            m = max(m, e)
            a = int(a_t[i])
        p = max(p, (m // w) * w + w + lag)
        emit("tick", s + 1, (s + 1) * tick, m - lag, None, None)
        prev = s
    if prev is not None and flushing and p > m:
        t_flush = flush_tick((prev + 1) * tick)
        if until_ms is None or t_flush <= until_ms:
            emit("flush", t_flush // tick, t_flush, p - lag, m, p)
            emit("tick", t_flush // tick, t_flush, p - lag, None, None)
            m, a = p, t_flush
    return m, p, a, prev


def _scan(policy: str, clock: Clock):
    """The clock as a pandas function over the per-tick summaries of one or more clock groups."""
    w, lag, tick = clock.window_ms, clock.lag_ms, clock.tick_ms

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([CLOCK, "tick_idx"], kind="stable")
        cols = (CLOCK, "kind", "tick_idx", "tick_ms", "wm_ms", "m_before", "m_after", "final_wm")
        out = {c: [] for c in cols}
        groups = pdf[CLOCK].to_numpy()
        ticks = pdf["tick_idx"].to_numpy(np.int64)
        max_e = pdf["max_e"].to_numpy(np.int64)
        a_t = pdf["a_t"].to_numpy(np.int64)
        cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        for lo, hi in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(groups)]])):
            if hi <= lo:
                continue
            g = groups[lo]
            first_row = len(out["kind"])

            def emit(kind, i, t, wm, before, after):
                for c, v in zip(cols[:-1], (g, kind, i, t, wm, before, after)):
                    out[c].append(v)

            m, _, _, _ = run_clock(policy, w, lag, tick, ticks[lo:hi], max_e[lo:hi], a_t[lo:hi], (0, 0, 0, None), None, emit)
            out["final_wm"].extend([m - lag] * (len(out["kind"]) - first_row))
        return pd.DataFrame(
            {
                CLOCK: pd.Series(out[CLOCK], dtype=object),
                "kind": pd.Series(out["kind"], dtype=object),
                **{c: pd.array(out[c], dtype="Int64") for c in cols[2:]},
            }
        )

    return run


def clock_trace(prepared: DataFrame, policy: str, clock: Clock) -> DataFrame:
    """Run a tick-driven clock (idle, stalled or bounded) over prepared messages.

    Returns the scan rows: ``in`` (watermark in force during a tick
    interval), ``tick`` (watermark after a tick) and ``flush`` (forced
    flushes), each with ``final_wm``, the watermark once ticks have run past
    the clock's last message.

    Messages are first reduced to one row per clock and arrival tick. With
    one clock per key, keys are hashed into as many scan groups as the
    session has shuffle partitions, so a scan group holds many keys and a
    hot key still contributes at most one row per tick.
    """
    if policy not in (IDLE, STALLED, BOUNDED):
        raise ValueError(f"not a tick-driven policy: {policy}")
    if policy == STALLED:
        # A is the arrival of the first message reaching the tick's highest event time.
        first_max = F.min(F.struct((-F.col("event_ms")).alias("neg_e"), F.col("t_ms").alias("t")))
        summary = prepared.groupBy(CLOCK, "tick_idx").agg(first_max.alias("_fm")).select(
            CLOCK, "tick_idx", (-F.col("_fm.neg_e")).alias("max_e"), F.col("_fm.t").alias("a_t")
        )
    else:
        summary = prepared.groupBy(CLOCK, "tick_idx").agg(
            F.max("event_ms").alias("max_e"), F.max("t_ms").alias("a_t")
        )
    if clock.per_key:
        groups = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        bucket = F.pmod(F.xxhash64(CLOCK), F.lit(groups))
    else:
        bucket = F.lit(0)
    return summary.withColumn("_scan_group", bucket).groupBy("_scan_group").applyInPandas(
        _scan(policy, clock), _SCAN_SCHEMA
    )


def _with_late_flag(prepared: DataFrame, wm_in: DataFrame, clock: Clock) -> DataFrame:
    end_minus_one = F.col("window_start_ms") + F.lit(clock.window_ms - 1)
    return prepared.join(wm_in, [CLOCK, "tick_idx"], "left").withColumn(
        "late", end_minus_one <= F.col("watermark_ms")
    )


def flag_late(prepared: DataFrame, policy: str, clock: Clock, trace: DataFrame | None = None) -> DataFrame:
    """Add ``watermark_ms`` (in force when the message arrives) and ``late`` to prepared messages."""
    if policy == PER_RECORD:
        d = prepared.withColumn("_wm_candidate", F.col("event_ms") - F.lit(clock.lag_ms))
        d = ordered.running_max(
            d,
            "_wm_candidate",
            "watermark_ms",
            partition_by=[CLOCK] if clock.per_key else (),
            inclusive=False,
        ).drop("_wm_candidate")
        end_minus_one = F.col("window_start_ms") + F.lit(clock.window_ms - 1)
        d = d.withColumn("late", F.coalesce(end_minus_one <= F.col("watermark_ms"), F.lit(False)))
        final = (F.max("event_ms") - F.lit(clock.lag_ms)).alias("final_wm")
        if clock.per_key:
            return d.join(prepared.groupBy(CLOCK).agg(final), [CLOCK], "left")
        return d.withColumn("final_wm", prepared.agg(final).scalar())
    trace = trace if trace is not None else clock_trace(prepared, policy, clock)
    wm_in = trace.where(F.col("kind") == "in").select(
        CLOCK, "tick_idx", F.col("wm_ms").alias("watermark_ms"), "final_wm"
    )
    return _with_late_flag(prepared, wm_in, clock)


def fired_windows(flagged: DataFrame, clock: Clock, with_text: bool = True) -> DataFrame:
    """Per key and window: totals over kept messages and the first kept message, for windows that fired.

    A window fires when its clock's final watermark reaches its end - 1 ms;
    the final watermark travels on every flagged message.
    """
    aggs = [F.count(F.lit(1)).alias("messages"), F.sum("count").alias("total"), F.max("final_wm").alias("final_wm")]
    if with_text:
        aggs.append(F.min_by(F.col("text"), F.struct("arrival_ts", "source_partition", "seq")).alias("first_text"))
    end_minus_one = F.col("window_start_ms") + F.lit(clock.window_ms - 1)
    return (
        flagged.where(~F.col("late"))
        .where(end_minus_one <= F.col("final_wm"))
        .groupBy(CLOCK, "key", "window_start_ms")
        .agg(*aggs)
        .drop("final_wm")
    )


def window_line(first_text: Column, messages: Column, total: Column, first_doc: Column | None = None) -> Column:
    """The first message as JSON, with ``count`` set to the total when the window holds more than one.

    ``first_doc`` is the parsed first message when already at hand.
    """
    doc = J.strict_object(first_text) if first_doc is None else first_doc
    replaced = F.to_json(J.with_member(doc, "count", total))
    return F.when(messages > 1, replaced).otherwise(first_text)


def window_rows(fired: DataFrame, clock: Clock) -> DataFrame:
    """Result rows of a count job: key, window bounds, total and the result line."""
    start = F.timestamp_millis(F.col("window_start_ms"))
    end = F.timestamp_millis(F.col("window_start_ms") + F.lit(clock.window_ms))
    fired = J.with_strict_object(fired, "first_text", "first_doc")
    return fired.select(
        "key",
        start.alias("window_start"),
        end.alias("window_end"),
        F.col("total").cast("long").alias("total"),
        window_line(F.col("first_text"), F.col("messages"), F.col("total"), F.col("first_doc")).alias("line"),
    )


def count_job(msgs: DataFrame, policy: str, clock: Clock = Clock()) -> DataFrame:
    """Sum of ``count`` per key and event-time window under a watermark policy.

    ``msgs`` are valid timed-count messages once each, with ``text``.
    """
    prepared = prepare(msgs, clock)
    flagged = flag_late(prepared, policy, clock)
    return window_rows(fired_windows(flagged, clock), clock)


def late_rows(msgs: DataFrame, policy: str, clock: Clock = Clock()) -> DataFrame:
    """Messages dropped as late, with the watermark in force when each arrived."""
    prepared = prepare(msgs, clock)
    return (
        flag_late(prepared, policy, clock)
        .where(F.col("late"))
        .select("source_partition", "seq", "key", "event_ms", "window_start_ms", "watermark_ms")
    )


def flush_trace(msgs: DataFrame, policy: str, clock: Clock = Clock()) -> DataFrame:
    """Every forced flush of a flush clock: tick, highest event time before and after, new watermark."""
    prepared = prepare(msgs, clock)
    trace = clock_trace(prepared, policy, clock)
    return trace.where(F.col("kind") == "flush").select(
        F.timestamp_millis("tick_ms").alias("tick_ts"),
        F.col("m_before").alias("max_before_ms"),
        F.col("m_after").alias("max_after_ms"),
        F.col("wm_ms").alias("watermark_ms"),
    )


def _fire_lookup(clock: Clock):
    def run(ticks: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
        # A clock's watermark never falls, so the first row of each value is the tick that reached it.
        ticks = ticks.sort_values(["wm_ms", "tick_ms"]).drop_duplicates([CLOCK, "wm_ms"])
        windows = windows.assign(wm_ms=windows["window_start_ms"] + (clock.window_ms - 1)).sort_values("wm_ms")
        found = pd.merge_asof(windows, ticks[[CLOCK, "wm_ms", "tick_ms"]], on="wm_ms", by=CLOCK, direction="forward")
        return found.assign(fire_ms=found["tick_ms"].astype("Int64"))[[CLOCK, "window_start_ms", "fire_ms"]]

    return run


def fire_lookup(trace: DataFrame, starts: DataFrame, clock: Clock) -> DataFrame:
    """The tick at which each distinct window start of a clock fires: clock, window_start_ms, fire_ms.

    Clocks are looked up in as many groups as the session has shuffle partitions, since there may be one for each key.
    """
    ticks = trace.where(F.col("kind") == "tick").select(CLOCK, "tick_ms", "wm_ms")
    group = F.pmod(F.xxhash64(CLOCK), F.lit(int(trace.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))).alias("_group")
    found = ticks.groupBy(group).cogroup(starts.select(CLOCK, "window_start_ms").groupBy(group))
    return found.applyInPandas(_fire_lookup(clock), f"{CLOCK} string, window_start_ms long, fire_ms long")


def fire_times(msgs: DataFrame, policy: str, clock: Clock = Clock()) -> DataFrame:
    """When each emitted (key, window) fires: the first tick whose watermark reaches the window end - 1 ms.

    The distinct window starts of a clock group and its watermark changes
    are both bounded by the time span, so they meet in a cogrouped pandas
    lookup; the per-window result then joins back to the keys.
    """
    prepared = prepare(msgs, clock)
    trace = clock_trace(prepared, policy, clock)
    flagged = flag_late(prepared, policy, clock, trace)
    fired = fired_windows(flagged, clock, with_text=False)
    lookup = fire_lookup(trace, fired.select(CLOCK, "window_start_ms").distinct(), clock)
    return (
        fired.join(lookup, [CLOCK, "window_start_ms"], "inner")
        .select(
            "key",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("fire_ms").alias("fire_ts"),
            (F.col("fire_ms") - F.col("window_start_ms") - F.lit(clock.window_ms)).alias("delay_ms"),
        )
    )


def bounded_lag_ticks(msgs: DataFrame, clock: Clock = Clock()) -> DataFrame:
    """The bounded-lag watermark at every whole second from the first message to one past the last.

    One row per tick, empty seconds included; the tick table is bounded by
    the time span.
    """
    prepared = prepare(msgs, clock)
    per_tick = prepared.groupBy("tick_idx").agg(F.count(F.lit(1)).alias("n"), F.max("event_ms").alias("max_e"))
    order = ordered.Window.orderBy("tick_idx")
    so_far = order.rowsBetween(ordered.Window.unboundedPreceding, ordered.Window.currentRow)
    state = per_tick.select(
        "tick_idx",
        F.lag("tick_idx").over(order).isNull().alias("first"),
        F.lead("tick_idx", 1).over(order).alias("next"),
        F.sum("n").over(so_far).alias("n"),
        F.greatest(F.max("max_e").over(so_far), F.lit(0)).alias("max_e"),
    )
    # Messages of tick interval i count from tick i + 1 to the tick that begins the next interval with messages.
    # The first interval also yields the tick at its own begin, before any message.
    begin = F.col("tick_idx") + F.when(F.col("first"), 0).otherwise(1)
    ticks = state.withColumn("at", F.explode(F.sequence(begin, F.coalesce("next", F.col("tick_idx") + 1))))
    before_any = F.col("at") == F.col("tick_idx")
    max_before = F.when(before_any, 0).otherwise(F.col("max_e"))
    return ticks.select(
        F.timestamp_millis(F.col("at") * F.lit(clock.tick_ms)).alias("tick_ts"),
        F.when(before_any, 0).otherwise(F.col("n")).cast("long").alias("messages_before"),
        max_before.cast("long").alias("max_event_ms"),
        (max_before - F.lit(clock.lag_ms)).cast("long").alias("watermark_ms"),
    )


def per_record_watermarks(msgs: DataFrame, clock: Clock = Clock()) -> DataFrame:
    """The per-message watermark before and after each message in global arrival order."""
    d = msgs.withColumn("_cand", F.col("event_ms") - F.lit(clock.lag_ms))
    d = ordered.running_max(d, "_cand", "watermark_before_ms", inclusive=False)
    after = F.greatest(F.col("watermark_before_ms"), F.col("_cand"))
    return d.select("source_partition", "seq", "event_ms", "watermark_before_ms", after.alias("watermark_ms"))
