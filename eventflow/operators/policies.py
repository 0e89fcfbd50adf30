"""What a watermark policy costs: messages lost, windows left open, and how long results take.

A clock that is told each second's highest event time governs all policies
but one, so what a policy does to a message follows from a table with one
row per second, and what it does to all messages from one pass over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.watermarks import BOUNDED, CLOCK, PER_RECORD, Clock, clock_trace, fire_lookup, flag_late, prepare, without_window
from eventflow.sources.topics import ORDER


def lag_losses(msgs: DataFrame, lags_ms: Sequence[int], clock: Clock = Clock()) -> DataFrame:
    """Messages that the bounded-lag watermark would drop with each lag: lag_ms, late, late_total, late_keys, late_share.

    A message is saved by every lag above the one at which its window has just closed. So each
    message is looked at once, and its key adds it up for all lags.
    """
    flagged = flag_late(prepare(msgs, clock), BOUNDED, Clock(clock.window_ms, 0, clock.tick_ms))
    behind = F.col("watermark_ms") - F.col("window_start_ms") - (clock.window_ms - 1)
    rows = flagged.select("key", "count", behind.alias("behind"))
    # What no window can hold is never late, but it counts as a message.
    rows = rows.unionByName(without_window(msgs).select("key", "count", F.lit(None).cast("long").alias("behind")))
    late = {lag: F.coalesce(F.col("behind") >= lag, F.lit(False)) for lag in lags_ms}
    by_key = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        *(F.count(F.when(c, 1)).alias(f"late_{lag}") for lag, c in late.items()),
        *(F.sum(F.when(c, F.col("count")).otherwise(0)).alias(f"total_{lag}") for lag, c in late.items()),
    )
    totals = by_key.agg(
        F.sum("messages").alias("messages"),
        *(
            F.struct(
                F.lit(lag).cast("long").alias("lag_ms"),
                F.coalesce(F.sum(f"late_{lag}"), F.lit(0)).alias("late"),
                F.coalesce(F.sum(f"total_{lag}"), F.lit(0)).cast("long").alias("late_total"),
                F.count(F.when(F.col(f"late_{lag}") > 0, 1)).alias("late_keys"),
            ).alias(f"lag_{lag}")
            for lag in lags_ms
        ),
    )
    curve = totals.select("messages", F.inline(F.array(*(f"lag_{lag}" for lag in lags_ms))))
    return curve.select("lag_ms", "late", "late_total", "late_keys", F.try_divide("late", "messages").alias("late_share"))


def window_sums(msgs: DataFrame, policy: str, clock: Clock = Clock()) -> DataFrame:
    """Per key and window: kept and late messages and the sums of their counts, and whether the window has ``fired``."""
    return _window_sums(flag_late(prepare(msgs, clock), policy, clock), clock)


def _window_sums(flagged: DataFrame, clock: Clock) -> DataFrame:
    late = F.coalesce("late", F.lit(False))
    fired = F.max("final_wm") >= F.col("window_start_ms") + (clock.window_ms - 1)
    return flagged.groupBy(CLOCK, "key", "window_start_ms").agg(
        F.count(F.when(~late, 1)).alias("messages"),
        F.sum(F.when(~late, F.col("count"))).cast("long").alias("total"),
        F.count(F.when(late, 1)).alias("late"),
        F.coalesce(F.sum(F.when(late, F.col("count"))), F.lit(0)).cast("long").alias("late_total"),
        fired.alias("fired"),
    )


def _fired_per_message(prepared: DataFrame, starts: DataFrame, clock: Clock) -> DataFrame:
    """When each window start fires if every message may raise the watermark: on arrival of the first that passes its end."""
    passed = F.floor((F.col("event_ms") - clock.lag_ms + 1) / clock.window_ms) * clock.window_ms
    first = prepared.groupBy(passed.alias("end_ms")).agg(F.min(F.struct(*ORDER, "t_ms")).alias("first"))
    ends = starts.select((F.col("window_start_ms") + clock.window_ms).alias("end_ms"), F.lit(None).cast(first.schema["first"].dataType).alias("first"), "window_start_ms")
    rows = first.withColumn("window_start_ms", F.lit(None).cast("long")).unionByName(ends)
    # One row for each window of the time span.
    from_here = Window.orderBy(F.col("end_ms").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("fire_ms", F.min("first").over(from_here)["t_ms"]).where("window_start_ms IS NOT NULL")
    return found.select(F.lit("").alias(CLOCK), "window_start_ms", "fire_ms")


def policy_report(msgs: DataFrame, policy: str, clock: Clock = Clock()) -> DataFrame:
    """One row on a policy: messages, late, late_total, waiting, windows, median_delay_ms, p99_delay_ms.

    ``waiting`` counts kept messages whose window never fires. A delay is the time from a
    window's end until it fires. Its ranks are exact: delays are counted, not sorted.
    """
    prepared = prepare(msgs, clock)
    trace = None if policy == PER_RECORD else clock_trace(prepared, policy, clock)
    sums = _window_sums(flag_late(prepared, policy, clock, trace), clock)
    outside = without_window(msgs).select(
        F.lit("").alias(CLOCK), "key", F.lit(None).cast("long").alias("window_start_ms"), F.lit(1).cast("long").alias("messages"), F.col("count").alias("total"),
        *(F.lit(0).cast("long").alias(k) for k in ("late", "late_total")), F.lit(False).alias("fired"),
    )
    # Windows that start together under one clock fire together.
    closed = F.col("fired") & (F.col("messages") > 0)
    starts = sums.unionByName(outside).groupBy(CLOCK, "window_start_ms").agg(
        F.sum(F.col("messages") + F.col("late")).alias("messages"),
        F.sum("late").alias("late"),
        F.sum("late_total").alias("late_total"),
        F.sum(F.when(~F.col("fired"), F.col("messages")).otherwise(0)).alias("waiting"),
        F.count(F.when(closed, 1)).alias("windows"),
    )
    fired = starts.where("windows > 0").select(CLOCK, "window_start_ms", "windows")
    times = _fired_per_message(prepared, fired, clock) if policy == PER_RECORD else fire_lookup(trace, fired.select(CLOCK, "window_start_ms"), clock)
    delays = fired.join(times, [CLOCK, "window_start_ms"]).groupBy((F.col("fire_ms") - F.col("window_start_ms") - clock.window_ms).alias("delay")).agg(F.sum("windows").alias("n"))
    ranked = delays.select("delay", F.sum("n").over(Window.orderBy("delay")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
    at = lambda percent: F.min(F.when(F.col("upto") >= F.ceil(F.col("all") * percent / 100), F.col("delay"))).cast("long")
    ranks = ranked.agg(at(50).alias("median_delay_ms"), at(99).alias("p99_delay_ms"))
    counts = [F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in ("messages", "late", "late_total", "waiting", "windows")]
    whole = starts.agg(*counts)
    return whole.select("*", *(ranks.select(k).scalar().alias(k) for k in ranks.columns))
