"""The jobs as Structured Streaming queries over a topic stream.

Every query reads a stream with the envelope schema (a Kafka topic through
:func:`eventflow.sources.topics.read_kafka_topic`, or replayed files through
:func:`eventflow.sources.topics.read_topic_stream`), keeps its offsets and
state under a checkpoint folder and writes to a sink that is exactly-once
with that checkpoint, so a stopped query resumes without losing or
repeating output.

Arrival time stands in for processing time. A quiet stream only moves the
arrival-time watermark when something arrives, so the average job accepts
clock ticks: rows with an arrival time and a null body (for example from a
``rate`` source, or a broker heartbeat). Staging skips them, but they pass
the watermark first and close the windows that are due.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import staging


def clock_ticks(spark: SparkSession, rows_per_second: int = 1, body: str = "raw") -> DataFrame:
    """A stream of clock ticks in the envelope shape: arrival time now, null body."""
    body_type = "binary" if body == "payload" else "string"
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().select(
        F.lit(-1).cast("int").alias("source_partition"),
        F.col("value").alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        F.lit(None).cast(body_type).alias(body),
    )


#: How far a log partition may trail the others before its messages count as copies of forgotten ones.
TOLERATED_LAG = "10 minutes"


def valid_stream(stream: DataFrame, topic: str, delay: str = TOLERATED_LAG, keep_text: bool = False) -> DataFrame:
    """Valid messages of a topic stream, once per message, with an arrival-time watermark.

    Messages are told apart by partition and offset. Their identities are kept
    until the arrival-time watermark, which trails the newest message by
    ``delay``, has passed them; so equal arrival times and partitions that lag
    by less than ``delay`` lose nothing. Rows that come later still are dropped
    and counted in the query's progress as ``numRowsDroppedByWatermark``.
    """
    watermarked = stream.withWatermark("arrival_ts", delay)
    staged = staging.stage(watermarked, topic, keep_text=keep_text)
    return staging.valid(staged).dropDuplicatesWithinWatermark(["source_partition", "seq"])


def rejects(stream: DataFrame, topic: str) -> DataFrame:
    """Rejected messages of a topic stream with topic, text and reason (copies included)."""
    staged = staging.stage(stream, topic, keep_text=True)
    return staged.where(F.col("reason").isNotNull() & (F.col("reason") != staging.SKIPPED)).select(
        F.lit(topic).alias("topic"), "source_partition", "seq", "arrival_ts", "text", "reason"
    )


def quarantine_stream(stream: DataFrame, topic: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run alongside a job: append every rejected message, with its reason, to a quarantine folder."""
    return _start(rejects(stream, topic), sink, checkpoint, "append", available_now)


#: State in RocksDB, which state processors need and which may exceed memory. A batch saves what it changed, not
#: whole files, and writes a row without looking for it first, as counting the rows of state would need.
_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def rocksdb_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started here keep their state in RocksDB."""
    return _session_settings(spark, _ROCKSDB)


def state_partitions(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """Queries started here for the first time divide their state, and the work of each batch, into ``count`` parts.

    Each batch loads and saves every part, however little is in it. So the number should follow the
    cores, not the volume of data as it does for tables. A query keeps its number when it is resumed.
    """
    return _session_settings(spark, {"spark.sql.shuffle.partitions": str(count)})


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).format(fmt).option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


# ------------------------------------------------------------------ average


def average_rows(stream: DataFrame, size: str = "2 seconds", delay: str = "1 minute") -> DataFrame:
    """Mean value per metric key and arrival window, emitted once, ``delay`` after the window has passed.

    The delay is what a log partition may trail the others by.
    """
    msgs = valid_stream(stream, "metric_msgs", delay)
    agg = msgs.groupBy(F.window("arrival_ts", size).alias("w"), "key").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "key",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n",
        (F.col("s") / F.col("n")).cast("double").alias("avg_value"),
    )


def average_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the averaging job continuously, appending each closed window to a parquet folder."""
    return _start(average_rows(stream), sink, checkpoint, "append", available_now)


# ------------------------------------------------------------------ event-time window sums


def event_window_sums(stream: DataFrame, size: str = "5 seconds", lag: str = "1 second") -> DataFrame:
    """Sum of count per key in event-time windows with the engine's own watermark.

    Spark decides lateness per micro-batch with the previous batch's
    watermark and fires a window when the watermark reaches its end.
    """
    staged = staging.valid(staging.stage(stream, "count_msgs")).withColumn(
        "event_ts", F.timestamp_millis(F.col("event_ms"))
    )
    # Copies fall together with their message in its window, so a straggler counts as long as that is open.
    once = staged.withWatermark("event_ts", lag).groupBy(F.window("event_ts", size).alias("w"), "key", "source_partition", "seq").agg(
        F.max("count").alias("count")
    )
    agg = once.groupBy(F.window(F.window_time("w"), size).alias("w"), "key").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("messages"))
    return agg.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "messages")


def event_window_sums_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(event_window_sums(stream), sink, checkpoint, "append", available_now)
