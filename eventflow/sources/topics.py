"""Reading message topics: tables, Kafka and file streams, all with one envelope.

Every topic row carries the log envelope ``source_partition INT``,
``seq BIGINT`` (offset within its partition) and ``arrival_ts TIMESTAMP``
(broker append time), plus the message body: ``raw STRING`` for the text
topics or ``payload BINARY`` for byte topics. Offsets order one partition
only; across partitions the order is ``(arrival_ts, source_partition, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = ["source_partition", "seq", "arrival_ts"]
ORDER = ["arrival_ts", "source_partition", "seq"]

# The four topics of the project and the name of their body column.
TEXT_TOPICS = ("count_msgs", "metric_msgs", "pattern_msgs")
BYTE_TOPICS = ("word_msgs",)
ALL_TOPICS = TEXT_TOPICS + BYTE_TOPICS


def envelope_schema(body: str = "raw") -> T.StructType:
    """Declared schema of a topic table; ``body`` is ``raw`` (text) or ``payload`` (bytes)."""
    body_type = T.BinaryType() if body == "payload" else T.StringType()
    return T.StructType(
        [
            T.StructField("source_partition", T.IntegerType(), False),
            T.StructField("seq", T.LongType(), False),
            T.StructField("arrival_ts", T.TimestampType(), False),
            T.StructField(body, body_type, True),
        ]
    )


def body_column(topic: str) -> str:
    return "payload" if topic in BYTE_TOPICS else "raw"


def topic_path(base_dir: str, topic: str) -> str:
    return f"{base_dir.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Read one topic table (parquet) with its declared envelope schema."""
    return spark.read.schema(envelope_schema(body_column(topic))).parquet(topic_path(base_dir, topic))


def read_topic_stream(
    spark: SparkSession,
    base_dir: str,
    topic: str,
    max_files_per_trigger: int | None = None,
    folder: bool = False,
) -> DataFrame:
    """Read topic files as a stream with the same envelope schema.

    This is the offline stand-in for a broker: files arriving in order play
    the role of fetched log batches. ``base_dir`` holds ``<topic>.parquet``,
    or with ``folder`` it is itself the watched folder of the topic's files.
    """
    body = body_column(topic)
    reader = spark.readStream.schema(envelope_schema(body))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir if folder else topic_path(base_dir, topic))


def read_kafka_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group: str | None = None,
    starting_offsets: str = "earliest",
    body: str = "raw",
    most_per_batch: int = 10_000_000,
) -> DataFrame:
    """Subscribe to a Kafka topic and shape its rows into the envelope.

    Offsets are tracked by the query checkpoint, not by consumer-group
    commits, so a restart resumes exactly where the last batch ended. If the
    broker has deleted offsets that were not read yet, the query fails
    instead of carrying on without them. A batch takes at most
    ``most_per_batch`` messages, also when a backlog waits. Text is repaired
    where it is not UTF-8.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .option("maxOffsetsPerTrigger", most_per_batch)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    df = reader.load()
    value = F.col("value") if body == "payload" else decoded_text(F.col("value"))
    return df.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        value.alias(body),
    )


def decoded_text(payload: Column) -> Column:
    """UTF-8 text of a byte payload; each invalid sequence becomes U+FFFD, never an error."""
    return F.make_valid_utf8(payload.cast("string"))


def body_bytes(topic: str) -> Column:
    """UTF-8 byte length of a message body; a null body counts 0."""
    if topic in BYTE_TOPICS:
        return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    return F.coalesce(F.octet_length("raw"), F.lit(0)).cast("long")


def as_text(df: DataFrame, topic: str) -> DataFrame:
    """Envelope plus ``text``: raw unchanged, or the payload decoded safely."""
    if topic in BYTE_TOPICS:
        text = decoded_text(F.col("payload"))
    else:
        text = F.col("raw")
    return df.select(*ENVELOPE, text.alias("text"))


def once_per_message(df: DataFrame) -> DataFrame:
    """Exactly-once view: rows equal in (source_partition, seq) are one message.

    Copies of a message are identical rows, so removing equal rows is the
    same as keeping one row per offset, and it plans as a hash aggregate on
    the row itself (partial per input partition, so replayed runs collapse
    before the shuffle) rather than a sort-based ``first()`` per offset.
    Project to the columns a job needs before calling it.
    """
    return df.distinct()
