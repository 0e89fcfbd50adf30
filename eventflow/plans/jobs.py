"""Named jobs over a folder of topic tables.

Each job takes a ``SparkSession`` and the folder holding the topic tables
(``count_msgs``, ``metric_msgs``, ``pattern_msgs``, ``word_msgs``, one
parquet table each) and returns a ``DataFrame``; nothing is collected.
Sinks (folders, result tables, checkpoints) are written by the functions in
:mod:`eventflow.plans.sinks` and :mod:`eventflow.streaming`.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.operators import changelog, monitoring, patterns, policies, rules, staging, watermarks, windows
from eventflow.operators.watermarks import Clock
from eventflow.plans import loads, sinks
from eventflow.session import fresh_folder, use_utc
from eventflow.sources.topics import ALL_TOPICS, ENVELOPE, as_text, body_bytes, once_per_message, read_topic

COUNT_WINDOW = Clock(window_ms=5000, lag_ms=1000, tick_ms=1000)
COUNT_WINDOW_PER_KEY = Clock(window_ms=5000, lag_ms=1000, tick_ms=1000, per_key=True)


def _topic(spark: SparkSession, base: str, topic: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, base, topic)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read below the session's checkpoint folder, and return it."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ staging


def extract_count_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed timed-count rows: key, lenient count and event time in epoch ms."""
    return staging.typed_table(_topic(spark, base, "count_msgs"), "count_msgs")


def extract_metric_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed metric rows: key and lenient value."""
    return staging.typed_table(_topic(spark, base, "metric_msgs"), "metric_msgs")


def parse_pattern_events(spark: SparkSession, base: str) -> DataFrame:
    """Pattern events bound to (event_id, type, name) with typed defaults, plus device."""
    events = staging.typed_table(_topic(spark, base, "pattern_msgs"), "pattern_msgs")
    return events.select(*ENVELOPE, "event_id", "type", "name", "device")


def ingest_word_records(spark: SparkSession, base: str) -> DataFrame:
    """Word-count byte messages decoded into (word, count) rows, registered as the view ``word_records``."""
    table = staging.typed_table(_topic(spark, base, "word_msgs"), "word_msgs")
    table.createOrReplaceTempView("word_records")
    return spark.table("word_records")


def read_topic_text(spark: SparkSession, base: str) -> DataFrame:
    """All four topics as one text stream with the envelope, once per message."""
    frames = [as_text(_topic(spark, base, t), t).withColumn("topic", F.lit(t)) for t in ALL_TOPICS]
    return once_per_message(_union(frames)).select(
        "topic", *ENVELOPE, "text"
    )


def reject_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every message no staging job can accept, with the first failing check."""
    return _union([staging.quarantine(_topic(spark, base, t), t) for t in ALL_TOPICS])


def _statuses(spark: SparkSession, base: str) -> DataFrame:
    return _union([staging.statuses(_topic(spark, base, t), t) for t in ALL_TOPICS])


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Skipped and rejected messages per topic, partition and reason, with their share."""
    return monitoring.reject_counts(_statuses(spark, base))


def _raw_rows(spark: SparkSession, base: str) -> DataFrame:
    return _union(
        [
            _topic(spark, base, t).select(F.lit(t).alias("topic"), *ENVELOPE, body_bytes(t).alias("bytes"))
            for t in ALL_TOPICS
        ]
    )


def replayed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more than once as identical rows."""
    return monitoring.replayed_rows(_raw_rows(spark, base))


def producer_retry_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Messages repeating the body of an earlier message of their partition within 3 seconds."""
    return monitoring.producer_retry_pairs(read_topic_text(spark, base), within_seconds=3)


def stage_topics_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Load all topics into hourly tables, and account for every row by what the tables then hold.

    The first hour is loaded once more at the end, which changes nothing.
    """
    root = fresh_folder(spark, "topics")
    for topic in ALL_TOPICS:
        rows = _topic(spark, base, topic)
        loads.load_topic(rows, topic, root)
        first = rows.select(F.min(loads.arrival_hour())).scalar()
        loads.load_topic(rows.where(loads.arrival_hour() == first), topic, root)
    return loads.load_report(spark, root)


# ------------------------------------------------------------------ inputs of the jobs


def count_messages(spark: SparkSession, base: str, keep_text: bool = False) -> DataFrame:
    return staging.valid_messages(_topic(spark, base, "count_msgs"), "count_msgs", keep_text=keep_text)


def metric_messages(spark: SparkSession, base: str) -> DataFrame:
    return staging.valid_messages(_topic(spark, base, "metric_msgs"), "metric_msgs")


def pattern_events(spark: SparkSession, base: str) -> DataFrame:
    return staging.valid_messages(_topic(spark, base, "pattern_msgs"), "pattern_msgs")


def word_records(spark: SparkSession, base: str) -> DataFrame:
    return staging.valid_messages(_topic(spark, base, "word_msgs"), "word_msgs")


def messages_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages per exact key in the timed-count and metric topics."""
    counts = count_messages(spark, base).select(F.lit("count_msgs").alias("topic"), "key", "arrival_ts")
    metrics = metric_messages(spark, base).select(F.lit("metric_msgs").alias("topic"), "key", "arrival_ts")
    return monitoring.messages_per_key(counts.unionByName(metrics))


# ------------------------------------------------------------------ averaging


def average_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean value per metric key and 2-second arrival window."""
    return windows.window_average(metric_messages(spark, base), size_ms=2000)


def average_partials(spark: SparkSession, base: str) -> DataFrame:
    """The stored form of the average: (sum, count) per key and 2-second window."""
    return windows.window_partials(metric_messages(spark, base), size_ms=2000)


def rollup_average_partials(spark: SparkSession, base: str) -> DataFrame:
    """2-second average partials, stored once and rolled up to exact 1-minute means."""
    return windows.rollup_partials(_written(average_partials(spark, base), "average-partials"), size_ms=60_000)


def metric_baseline_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Minutes in which a metric key's mean is more than twice its mean over the ten minutes before."""
    partials = _written(average_partials(spark, base), "average-partials")
    return windows.baseline_alerts(partials, minutes=10, times=2)


# ------------------------------------------------------------------ count jobs


def count_job(spark: SparkSession, base: str) -> DataFrame:
    """Count job under the idle-flush watermark with one clock for the stream."""
    return watermarks.count_job(count_messages(spark, base, keep_text=True), watermarks.IDLE, COUNT_WINDOW)


def count_job_key_clock(spark: SparkSession, base: str) -> DataFrame:
    """Count job under the idle-flush watermark with one clock per key."""
    return watermarks.count_job(count_messages(spark, base, keep_text=True), watermarks.IDLE, COUNT_WINDOW_PER_KEY)


def count_job_stalled(spark: SparkSession, base: str) -> DataFrame:
    """Count job under the stalled-flush watermark."""
    return watermarks.count_job(count_messages(spark, base, keep_text=True), watermarks.STALLED, COUNT_WINDOW)


def count_job_bounded_lag(spark: SparkSession, base: str) -> DataFrame:
    """Count job under the plain bounded-lag watermark."""
    return watermarks.count_job(count_messages(spark, base, keep_text=True), watermarks.BOUNDED, COUNT_WINDOW)


def count_job_punctuated(spark: SparkSession, base: str) -> DataFrame:
    """Count job under the per-message watermark."""
    return watermarks.count_job(count_messages(spark, base, keep_text=True), watermarks.PER_RECORD, COUNT_WINDOW)


def late_rows_idle_flush(spark: SparkSession, base: str) -> DataFrame:
    return watermarks.late_rows(count_messages(spark, base), watermarks.IDLE, COUNT_WINDOW)


def late_rows_key_clock(spark: SparkSession, base: str) -> DataFrame:
    return watermarks.late_rows(count_messages(spark, base), watermarks.IDLE, COUNT_WINDOW_PER_KEY)


def late_rows_stalled_flush(spark: SparkSession, base: str) -> DataFrame:
    return watermarks.late_rows(count_messages(spark, base), watermarks.STALLED, COUNT_WINDOW)


def late_rows_bounded_lag(spark: SparkSession, base: str) -> DataFrame:
    return watermarks.late_rows(count_messages(spark, base), watermarks.BOUNDED, COUNT_WINDOW)


def late_rows_per_record(spark: SparkSession, base: str) -> DataFrame:
    return watermarks.late_rows(count_messages(spark, base), watermarks.PER_RECORD, COUNT_WINDOW)


def per_record_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Watermark before and after every timed-count message under the per-message policy."""
    return watermarks.per_record_watermarks(count_messages(spark, base), COUNT_WINDOW)


def bounded_lag_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Bounded-lag watermark at every whole second of the stream."""
    return watermarks.bounded_lag_ticks(count_messages(spark, base), COUNT_WINDOW)


def idle_flush_trace(spark: SparkSession, base: str) -> DataFrame:
    """Every forced flush of the idle-flush clock."""
    return watermarks.flush_trace(count_messages(spark, base), watermarks.IDLE, COUNT_WINDOW)


def stalled_flush_trace(spark: SparkSession, base: str) -> DataFrame:
    """Every forced flush of the stalled-flush clock."""
    return watermarks.flush_trace(count_messages(spark, base), watermarks.STALLED, COUNT_WINDOW)


def window_fire_times(spark: SparkSession, base: str) -> DataFrame:
    """When each window of the live count job fires, and its delay after the window end."""
    return watermarks.fire_times(count_messages(spark, base), watermarks.IDLE, COUNT_WINDOW)


def late_share_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: valid messages and those dropped as late under each policy.

    The three tick-driven clocks each yield a small per-second watermark
    table that joins onto the messages by second; the per-message policy is
    a bucketed running maximum over the same rows.
    """
    prepared = watermarks.prepare(count_messages(spark, base), COUNT_WINDOW)
    end_minus_one = F.col("window_start_ms") + F.lit(COUNT_WINDOW.window_ms - 1)
    d = prepared
    for policy in (watermarks.IDLE, watermarks.STALLED, watermarks.BOUNDED):
        wm_in = (
            watermarks.clock_trace(prepared, policy, COUNT_WINDOW)
            .where(F.col("kind") == "in")
            .select(watermarks.CLOCK, "tick_idx", F.col("wm_ms").alias(f"wm_{policy}"))
        )
        d = d.join(wm_in, [watermarks.CLOCK, "tick_idx"], "left").withColumn(
            f"late_{policy}", end_minus_one <= F.col(f"wm_{policy}")
        )
    d = watermarks.flag_late(d, watermarks.PER_RECORD, COUNT_WINDOW).withColumnRenamed("late", "late_per_record")
    return d.groupBy(monitoring.hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[
            F.count(F.when(F.col(f"late_{p}"), 1)).alias(f"late_{p}")
            for p in (watermarks.IDLE, watermarks.STALLED, watermarks.BOUNDED, watermarks.PER_RECORD)
        ],
    )


#: Watermark lags worth comparing, from none to an hour.
LAGS_MS = (0, 1_000, 2_000, 5_000, 10_000, 30_000, 60_000, 300_000, 600_000, 1_800_000, 3_600_000)


def lag_loss_curve(spark: SparkSession, base: str) -> DataFrame:
    """How many timed-count messages the bounded-lag count job would lose with each lag."""
    return policies.lag_losses(count_messages(spark, base), LAGS_MS, COUNT_WINDOW)


def compare_watermark_policies(spark: SparkSession, base: str) -> DataFrame:
    """One row per watermark policy: what it loses, what it leaves open, and how long its results take."""
    msgs = _written(count_messages(spark, base), "count-messages")
    compared = {
        "idle": (watermarks.IDLE, COUNT_WINDOW),
        "key_clock": (watermarks.IDLE, COUNT_WINDOW_PER_KEY),
        "stalled": (watermarks.STALLED, COUNT_WINDOW),
        "bounded_lag": (watermarks.BOUNDED, COUNT_WINDOW),
        "per_record": (watermarks.PER_RECORD, COUNT_WINDOW),
    }
    return _union([policies.policy_report(msgs, policy, clock).select(F.lit(name).alias("policy"), "*") for name, (policy, clock) in compared.items()])


def correct_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Add the messages that the live count job dropped as late to the totals it published; returns the corrections.

    Both go into one table of totals below the session's checkpoint folder: what was published
    first, then the late sums. Each is merged once under a name of its own; the corrections are
    offered again to show that a rerun changes nothing.
    """
    sums = _written(policies.window_sums(count_messages(spark, base), watermarks.IDLE, COUNT_WINDOW), "window-sums")
    published = F.when(F.col("fired") & (F.col("messages") > 0), F.col("total"))
    table = fresh_folder(spark, "corrected-totals")
    late = sums.where("late > 0")
    merges = {"published": sums.where(published.isNotNull()), "late": late.withColumn("total", F.col("late_total"))}
    for name in ("published", "late", "late"):
        updates = merges[name].select("key", "window_start_ms", "total")
        sinks.merge_batch(spark, table, name, updates, sinks.WINDOW_TOTALS_SCHEMA, ["key", "window_start_ms"], sinks.add_corrections)
    corrected = sinks.read_merged(spark, table, sinks.WINDOW_TOTALS_SCHEMA).withColumnRenamed("total", "corrected_total")
    listed = late.select("key", "window_start_ms", published.alias("published_total"), F.col("late").alias("late_messages"), "late_total")
    return listed.join(corrected, ["key", "window_start_ms"])


def result_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """The results of the average, count and pattern jobs, written as text and read back line by line."""
    root = fresh_folder(spark, "result-lines")
    for name, job in (("average", average_job), ("count", count_job), ("pattern", pattern_job)):
        sinks.write_lines(job(spark, base), f"{root}/job={name}")
    return spark.read.schema("value string, job string").text(root).select("job", F.col("value").alias("line"))


def event_window_first_total(spark: SparkSession, base: str) -> DataFrame:
    """Per key and 5-second event window, with nothing late: count, total and the first message."""
    return windows.event_window_first_total(count_messages(spark, base, keep_text=True), size_ms=5000)


def label_window_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Each timed-count message with its 5-second window and the window's expiry."""
    msgs = count_messages(spark, base)
    start = watermarks.window_start_ms(F.col("event_ms"), 5000, 0)
    return msgs.select(
        "source_partition",
        "seq",
        "key",
        "event_ms",
        start.alias("window_start_ms"),
        (start + 5000).alias("window_end_ms"),
        (start + 5000 + 1000).alias("expiry_ms"),
    )


def normalize_count_field(spark: SparkSession, base: str) -> DataFrame:
    """Each valid timed-count document with ``count`` replaced by its lenient integer."""
    msgs = staging.valid_messages(_topic(spark, base, "count_msgs"), "count_msgs", keep_doc=True)
    doc = F.to_json(J.with_member(F.col("doc"), "count", F.col("count")))
    return msgs.select("source_partition", "seq", doc.alias("doc"))


def serialize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each valid timed-count document as compact JSON with null members omitted at every depth."""
    msgs = staging.valid_messages(_topic(spark, base, "count_msgs"), "count_msgs", keep_doc=True)
    return msgs.select("source_partition", "seq", J.drop_null_members(F.col("doc")).alias("line"))


def lateness_by_key(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.lateness_by_key(count_messages(spark, base))


def out_of_order_by_partition(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.out_of_order_by_partition(count_messages(spark, base))


def stalled_clock_periods(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.stalled_clock_periods(count_messages(spark, base))


def top_keys(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.top_keys(count_messages(spark, base), k=20)


def heavy_hitters_approx(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.heavy_hitters(count_messages(spark, base), min_share=0.01, error=0.001)


def distinct_keys_approx(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.distinct_keys_by_hour(count_messages(spark, base))


def lateness_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.lateness_quantiles(count_messages(spark, base))


def key_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    counts = count_messages(spark, base).select(F.lit("count_msgs").alias("topic"), "key")
    metrics = metric_messages(spark, base).select(F.lit("metric_msgs").alias("topic"), "key")
    return monitoring.key_spelling_variants(counts.unionByName(metrics))


# ------------------------------------------------------------------ log health


def partition_summary(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.partition_summary(_raw_rows(spark, base))


def arrival_rate_windows(spark: SparkSession, base: str) -> DataFrame:
    rows = once_per_message(_raw_rows(spark, base))
    return windows.arrival_rate(rows, size_ms=2000)


def quiet_periods(spark: SparkSession, base: str) -> DataFrame:
    rows = once_per_message(_raw_rows(spark, base))
    return monitoring.quiet_periods(rows, min_gap_seconds=10)


def json_field_inventory(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.json_field_inventory(read_topic_text(spark, base))


# ------------------------------------------------------------------ patterns


def pattern_step_tags(spark: SparkSession, base: str) -> DataFrame:
    return patterns.step_tags(pattern_events(spark, base))


def next_event_pairs(spark: SparkSession, base: str) -> DataFrame:
    return patterns.next_event_pairs(pattern_events(spark, base))


def first_later_name_a(spark: SparkSession, base: str) -> DataFrame:
    return patterns.first_later_end(pattern_events(spark, base))


def pattern_job(spark: SparkSession, base: str) -> DataFrame:
    """Global matches of: eventId 1, immediately type 1, later name "a"."""
    return patterns.match(pattern_events(spark, base)).drop("arrival_ts")


def pattern_job_by_device(spark: SparkSession, base: str) -> DataFrame:
    """The same pattern matched within each device's events."""
    return patterns.match(pattern_events(spark, base), partition_by=["device"]).drop("arrival_ts")


#: Sequences that raise an alert on a device.
DEVICE_ALERTS = Path(__file__).with_name("device_alerts.json")


def pattern_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Every sequence of a device's events that one of the alert rules describes."""
    events = _written(pattern_events(spark, base), "pattern-events")
    found = rules.matches(events, rules.parse_rules(DEVICE_ALERTS.read_text(encoding="utf-8")))
    return _written(found, "pattern-alerts")


def pattern_open_starts(spark: SparkSession, base: str) -> DataFrame:
    return patterns.open_starts(pattern_events(spark, base))


def pattern_matches_by_device_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per-device matches per device and hour of the start event."""
    m = patterns.match(pattern_events(spark, base), partition_by=["device"])
    return m.groupBy("device", monitoring.hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("end_partition", "end_seq").alias("distinct_ends"),
    )


# ------------------------------------------------------------------ totals


def totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Running total of count per word as an add/retract changelog."""
    return changelog.retract_changelog(word_records(spark, base), "word", "count")


def word_table_changelog(spark: SparkSession, base: str) -> DataFrame:
    return changelog.append_only_changelog(word_records(spark, base), "word", "count")


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    return changelog.grouped_totals(word_records(spark, base), "word", "count")


def _arrival_hours(rows: DataFrame) -> list[int]:
    """Hours since 1970 in UTC in which anything arrived; as numbers, no clock change can merge two of them."""
    hour = F.floor(F.unix_seconds("arrival_ts") / 3600)
    return [r[0] for r in rows.select(hour.alias("hour")).distinct().orderBy("hour").collect()]


def _of_hour(rows: DataFrame, hour: int) -> DataFrame:
    start, end = (F.timestamp_seconds(F.lit(h * 3600)) for h in (hour, hour + 1))
    return rows.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end))


def word_totals_merge(spark: SparkSession, base: str) -> DataFrame:
    """Per-word totals kept in a merged table, fed one arrival hour at a time.

    Each hour's sums are merged under the batch name ``hour=<number since 1970 in UTC>``; the
    first hour is then offered again to show that a rerun changes nothing.
    The table lives below the session's checkpoint folder.
    """
    table = fresh_folder(spark, "word-totals")
    records = word_records(spark, base)
    hours = _arrival_hours(records)
    for h in hours + hours[:1]:
        sums = changelog.grouped_totals(_of_hour(records, h), "word", "count")
        sinks.merge_batch(spark, table, f"hour={h}", sums, sinks.WORD_TOTALS_SCHEMA, ["word"], sinks.add_word_totals)
    return sinks.read_merged(spark, table, sinks.WORD_TOTALS_SCHEMA)


def window_results_merge(spark: SparkSession, base: str) -> DataFrame:
    """Idle-flush count results upserted by (key, window_start), one arrival hour per batch.

    The clock and open windows carry from hour to hour in a state folder;
    after the last hour a closing step lets the clock run out. Each batch's
    fired windows are merged into the results table under the batch name,
    and the first hour is offered again to show that a rerun is a no-op.
    """
    from eventflow.streaming import count_job as incremental

    state = fresh_folder(spark, "count-state")
    fired = fresh_folder(spark, "count-fired")
    table = fresh_folder(spark, "count-results")
    rows = _topic(spark, base, "count_msgs")
    batches = [(f"hour={h}", _of_hour(rows, h), -1) for h in _arrival_hours(rows)]
    batches.append(("closing", rows.where(F.lit(False)), None))
    for i, (name, batch, until) in enumerate(batches):
        out = incremental.advance(spark, batch, i, state, fired, until_ms=until)
        sinks.merge_batch(spark, table, name, out, sinks.COUNT_RESULTS_SCHEMA, ["key", "window_start"], sinks.upsert_rows)
    sinks.merge_batch(spark, table, batches[0][0], spark.createDataFrame([], sinks.COUNT_RESULTS_SCHEMA), sinks.COUNT_RESULTS_SCHEMA, ["key", "window_start"], sinks.upsert_rows)
    return sinks.read_merged(spark, table, sinks.COUNT_RESULTS_SCHEMA)
