"""Command line: run one live job against a Kafka topic.

    python -m eventflow.cli average --broker host:9092 --topic metrics --group averages \\
        --out /data/out/averages --checkpoint /data/chk/averages

Jobs: ``average`` (metric topic), ``count`` (timed-count topic, with the
watermark policy named by ``--policy``), ``totals`` (word topic, changelog), ``word-totals`` (word topic,
upserted totals table), ``pattern`` and ``pattern-timeouts`` (pattern topic). Each also writes its
rejected messages to ``<out>-quarantine``. The job runs until stopped, ends
with an error if either query does, and resumes from ``--checkpoint``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventflow.session import use_utc
from eventflow.sources.topics import read_kafka_topic
from eventflow.streaming import counts, sequences, tables
from eventflow.streaming import jobs as streaming

TOPIC_OF_JOB = {
    "average": ("metric_msgs", "raw"),
    "count": ("count_msgs", "raw"),
    "totals": ("word_msgs", "payload"),
    "word-totals": ("word_msgs", "payload"),
    "pattern": ("pattern_msgs", "raw"),
    "pattern-timeouts": ("pattern_msgs", "raw"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a live eventflow job on a Kafka topic.")
    parser.add_argument("job", choices=sorted(TOPIC_OF_JOB))
    parser.add_argument("--broker", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--group", default=None, help="consumer group id")
    parser.add_argument("--out", required=True, help="output folder or results table")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--ticks-per-second", type=int, default=1, help="clock ticks that close windows on a quiet topic")
    parser.add_argument("--policy", choices=sorted(counts.POLICIES), default="idle", help="watermark policy of the count job")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"eventflow-{args.job}").getOrCreate()
    use_utc(spark)
    kind, body = TOPIC_OF_JOB[args.job]
    stream = read_kafka_topic(spark, args.broker, args.topic, group=args.group, body=body)
    streaming.quarantine_stream(stream, kind, f"{args.out}-quarantine", f"{args.checkpoint}-quarantine", available_now=False)
    if args.job in ("average", "count", "pattern-timeouts"):
        stream = stream.unionByName(streaming.clock_ticks(spark, args.ticks_per_second, body))
    if args.job == "average":
        streaming.average_stream(stream, args.out, args.checkpoint, available_now=False)
    elif args.job == "count":
        counts.count_stream(stream, args.out, args.checkpoint, args.policy, available_now=False)
    elif args.job == "totals":
        tables.totals_stream(stream, args.out, args.checkpoint, available_now=False)
    elif args.job == "word-totals":
        tables.word_totals_stream(stream, args.out, args.checkpoint, available_now=False)
    elif args.job == "pattern":
        sequences.pattern_stream(stream, args.out, args.checkpoint, available_now=False)
    else:
        sequences.pattern_timeouts_stream(stream, args.out, args.checkpoint, available_now=False)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
