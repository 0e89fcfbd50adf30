"""Tumbling-window aggregations over arrival time and event time.

Windows are epoch-aligned and half-open, ``[start, start + size)``. Empty
windows produce no row. Every aggregate here is algebraic (sums, counts,
``min_by``), so Spark computes partial aggregates before the shuffle and
a hot key costs one partial row per input partition, not one row per
message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.operators.watermarks import has_window, window_line, window_start_ms


def arrival_window_start(size_ms: int, col: str = "arrival_ts") -> Column:
    """Start of the arrival-time window of ``size_ms`` holding ``col``, as a timestamp."""
    us = F.unix_micros(F.col(col))
    size_us = size_ms * 1000
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_partials(metrics: DataFrame, size_ms: int = 2000, value: str = "value") -> DataFrame:
    """Per key and arrival window: ``sum_value`` and ``n`` (a missing value counts 0 and counts in n).

    These (sum, count) partials merge exactly: any coarser window's mean is
    the sum of sums over the sum of counts.
    """
    return (
        metrics.withColumn("window_start", arrival_window_start(size_ms))
        .groupBy("key", "window_start")
        .agg(F.sum(value).cast("long").alias("sum_value"), F.count(F.lit(1)).alias("n"))
    )


def window_average(metrics: DataFrame, size_ms: int = 2000, value: str = "value") -> DataFrame:
    """Mean of ``value`` per key and arrival window, with the window bounds and message count."""
    partials = window_partials(metrics, size_ms, value)
    return partials.select(
        "key",
        "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(size_ms / 1000.0))).alias("window_end"),
        "n",
        (F.col("sum_value") / F.col("n")).cast("double").alias("avg_value"),
    )


def rollup_partials(partials: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """Merge stored window partials into coarser windows; exact because sums and counts add."""
    return (
        partials.withColumn("minute_start", arrival_window_start(size_ms, "window_start"))
        .groupBy("key", "minute_start")
        .agg(F.sum("sum_value").cast("long").alias("sum_value"), F.sum("n").cast("long").alias("n"))
        .withColumn("avg_value", (F.col("sum_value") / F.col("n")).cast("double"))
    )


def baseline_alerts(partials: DataFrame, minutes: int = 10, times: int = 2) -> DataFrame:
    """Minutes in which a key's mean is above ``times`` its mean over the ``minutes`` before.

    ``partials`` are stored (sum, count) states of any grain up to a minute. Each message weighs
    the same in the baseline. Means are compared as products of whole numbers, so one of exactly
    ``times`` the baseline is no alert; nor is any without a baseline above 0.
    """
    by_minute = rollup_partials(partials, 60_000).withColumn("minute", F.floor(F.unix_seconds("minute_start") / 60).cast("long"))
    before = Window.partitionBy("key").orderBy("minute").rangeBetween(-minutes, -1)
    rows = by_minute.withColumn("baseline_sum", F.sum("sum_value").over(before)).withColumn("baseline_n", F.sum("n").over(before))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    above = whole("sum_value") * whole("baseline_n") > whole("baseline_sum") * (F.col("n") * times).cast("decimal(19,0)")
    return rows.where((F.col("baseline_sum") > 0) & above).select(
        "key", "minute_start", "n", "avg_value", "baseline_n", (F.col("baseline_sum") / F.col("baseline_n")).cast("double").alias("baseline_avg")
    )


def event_window_first_total(msgs: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per key and event-time window, over all messages: count, total and the first message with the total.

    ``msgs`` are valid timed-count messages with ``text``; nothing is late.
    """
    first = F.min_by(F.col("text"), F.struct("arrival_ts", "source_partition", "seq"))
    agg = (
        msgs.where(has_window())
        .withColumn("window_start_ms", window_start_ms(F.col("event_ms"), size_ms))
        .groupBy("key", "window_start_ms")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("count").cast("long").alias("total"), first.alias("first_text"))
    )
    agg = J.with_strict_object(agg, "first_text", "first_doc")
    return agg.select(
        "key",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
        "messages",
        "total",
        window_line(F.col("first_text"), F.col("messages"), F.col("total"), F.col("first_doc")).alias("line"),
    )


def arrival_rate(messages: DataFrame, size_ms: int = 2000) -> DataFrame:
    """Messages and body bytes per topic and arrival window; ``messages`` has topic and ``bytes``."""
    return (
        messages.withColumn("window_start", arrival_window_start(size_ms))
        .groupBy("topic", "window_start")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("long").alias("bytes"))
    )
