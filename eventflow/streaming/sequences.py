"""Sequence patterns matched live, by the ordered scans of the table job on one micro-batch after another.

What a batch needs from all earlier ones is small: the last event of each
group, since its next one may be the middle of a match, and the partial
matches that wait for their end. Both are tables, written as one version per
batch; a batch that runs again after a stop reads the version before its own
and writes the same results. No task holds more than a second of events, and
a group may be the whole stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import ordered, staging
from eventflow.operators.patterns import Pattern, default_pattern, null_safe_groups, start_line
from eventflow.plans.sinks import newest_version
from eventflow.sources.topics import ORDER
from eventflow.streaming.jobs import TOLERATED_LAG

_PLACE = "source_partition int, seq long, arrival_ts timestamp"
#: Everything a batch writes: results, and what the next batch reads.
_ROW = (
    f"kind string, device string, {_PLACE}, line string, middle struct<{_PLACE}>, end struct<{_PLACE}>, is_start boolean, is_middle boolean, is_end boolean, reached string"
)
#: Kinds of rows: the last event of a group, a partial match that waits for its end, a match, and one that ran out of time.
LAST, WAITING, MATCH, TIMEOUT = "last", "waiting", "match", "timeout"
_FIELDS = ["source_partition", "seq", "arrival_ts"]


def tagged(events: DataFrame, pattern: Pattern | None = None) -> DataFrame:
    """Events reduced to their place, device and the steps they satisfy; starts keep their result line."""
    p = pattern or default_pattern()
    start, middle, end = (F.coalesce(c, F.lit(False)) for c in (p.start, p.middle, p.end))
    line = F.when(start, start_line(F.col("event_id"), F.col("name"), F.col("type")))
    return events.select("device", *_FIELDS, start.alias("is_start"), middle.alias("is_middle"), end.alias("is_end"), line.alias("line"))


def _place(of: str) -> Column:
    return F.when(F.col(of).isNotNull(), F.struct(*(F.col(f"{of}.{k}") for k in _FIELDS)))


def advance(state: DataFrame, events: DataFrame, now: Column, partition_by: Sequence[str] = (), limit: str | None = None) -> DataFrame:
    """Match one batch: rows of every kind, from the LAST and WAITING rows of ``state`` and later ``events``.

    ``now`` is how far arrival time has passed. With a ``limit``, a match must be complete in less
    than that time after its start; one that is not becomes a TIMEOUT, which has ``reached`` its
    start or its middle.
    """
    steps = ["is_start", "is_middle", "is_end"]
    columns = ["device", *_FIELDS, "line", *steps]
    every = state.where(F.col("kind") == LAST).select(*columns, F.lit(False).alias("new")).unionByName(events.select(*columns, F.lit(True).alias("new")))
    every, groups = null_safe_groups(every, partition_by)
    scanned = ordered.next_match(every, F.col("is_end"), _FIELDS, "end", partition_by=groups)
    scanned = ordered.next_row(scanned, [*_FIELDS, "is_middle", "end"], "next", partition_by=groups)
    follows = F.col("next").isNotNull()
    fresh = scanned.where(F.col("is_start") | ~follows).select(
        "device", *_FIELDS, "line", _place("next").alias("middle"), F.when(F.col("next.is_middle"), F.col("next.end")).alias("end"),
        "is_start", F.when(follows, F.col("next.is_middle")).otherwise(F.col("is_middle")).alias("is_middle"), "is_end",
    )

    # What has waited ends at the first end of this batch.
    held, _ = null_safe_groups(state.where(F.col("kind") == WAITING), partition_by)
    ends, first = every.where("new AND is_end"), F.min(F.struct(*ORDER)).alias("first")
    held = held.join(ends.groupBy(*groups).agg(first), groups, "left") if groups else held.withColumn("first", ends.select(first).scalar())
    rows = fresh.unionByName(held.select("device", *_FIELDS, "line", "middle", _place("first").alias("end"), *steps))

    deadline = F.col("arrival_ts") + F.expr(f"INTERVAL {limit}") if limit else F.lit(None).cast("timestamp")
    over = lambda at: F.coalesce(at >= deadline, F.lit(False))
    alone = F.col("middle").isNull()
    timeout = F.when(F.col("is_start") & alone & over(now) | over(F.col("middle.arrival_ts")), "start").when(
        ~alone & F.col("is_middle") & over(F.coalesce("end.arrival_ts", now)), "middle"
    )
    rows = rows.withColumn("reached", timeout)
    kind = (
        F.when(F.col("reached").isNotNull(), TIMEOUT).when(alone, LAST).when(F.col("is_middle") & F.col("end").isNull(), WAITING).when(F.col("is_middle"), MATCH)
    )
    # The last event of a group stays when its time as a start is over.
    kinds = F.when(alone & F.col("reached").isNotNull(), F.array(F.lit(TIMEOUT), F.lit(LAST))).otherwise(F.array(kind))
    rows = rows.withColumn("kind", F.explode(kinds)).where(F.col("kind").isNotNull())
    spent = (F.col("kind") == LAST) & F.col("reached").isNotNull()
    return rows.withColumn("is_start", F.col("is_start") & ~spent)


def _run(stream: DataFrame, sink: str, checkpoint: str, partition_by: Sequence[str], limit: str | None, available_now: bool) -> StreamingQuery:
    # Typed before copies are dropped: so each body is parsed once, and neither the shuffle nor a batch's scans carry it.
    staged = staging.stage(stream.withWatermark("arrival_ts", TOLERATED_LAG), "pattern_msgs")
    once = staged.dropDuplicatesWithinWatermark(["source_partition", "seq"])

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = newest_version(spark, sink, [""], upto=batch_id)
        state = spark.createDataFrame([], _ROW) if version is None else spark.read.schema(_ROW).parquet(f"{sink}/v={version}")
        batch = batch.persist()
        try:
            events = tagged(staging.valid(batch))
            now = F.lit(batch.agg(F.max("arrival_ts")).first()[0]).cast("timestamp")
            advance(state, events, now, partition_by, limit).write.mode("overwrite").partitionBy("kind").parquet(f"{sink}/v={batch_id + 1}")
        finally:
            batch.unpersist()

    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def pattern_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Match the pattern continuously, over the whole stream or within each device; see :func:`matches`."""
    return _run(stream, sink, checkpoint, partition_by, None, available_now)


def pattern_timeouts_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, limit: str = "10 minutes") -> StreamingQuery:
    """Watch each device for sequences that begin and are not complete within ``limit``; see :func:`timeouts`."""
    return _run(stream, sink, checkpoint, ["device"], limit, available_now)


def matches(spark: SparkSession, sink: str) -> DataFrame:
    """The matches that a pattern stream has found, each with the device of its start."""
    found = spark.read.schema(f"{_ROW}, v int").parquet(sink).where(F.col("kind") == MATCH)
    places = [F.col(f"{of}.{k}").alias(f"{of}_{name}") for of in ("middle", "end") for k, name in (("source_partition", "partition"), ("seq", "seq"))]
    return found.select("device", F.col("source_partition").alias("start_partition"), F.col("seq").alias("start_seq"), *places, "line")


def timeouts(spark: SparkSession, sink: str, limit: str = "10 minutes") -> DataFrame:
    """Sequences that ran out of time, how far they got, and when their time was over."""
    late = spark.read.schema(f"{_ROW}, v int").parquet(sink).where(F.col("kind") == TIMEOUT)
    middle = lambda k: F.when(F.col("reached") == "middle", F.col(f"middle.{k}"))
    return late.select(
        "device",
        F.col("source_partition").alias("start_partition"),
        F.col("seq").alias("start_seq"),
        "reached",
        middle("source_partition").alias("middle_partition"),
        middle("seq").alias("middle_seq"),
        (F.col("arrival_ts") + F.expr(f"INTERVAL {limit}")).alias("deadline_ts"),
    )
