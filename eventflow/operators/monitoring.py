"""Input-quality and stream-health reports over topic tables.

These jobs watch what the processing jobs depend on: replays and retries
in the log, offset gaps, silences that trigger idle flushes, stalled event
clocks, key skew, lateness and schema drift. All are group-bys and
bucketed scans; the few approximate reports use bounded-memory sketches.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions import json as J
from eventflow.operators import ordered
from eventflow.operators.watermarks import arrival_ms

MICROS = 1_000_000


def hour_start(col: str = "arrival_ts") -> Column:
    us = F.unix_micros(F.col(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(3600 * MICROS)))


# ---------------------------------------------------------------- the log


def replayed_rows(rows: DataFrame) -> DataFrame:
    """Messages (topic, source_partition, seq) delivered as more than one identical row."""
    return (
        rows.groupBy("topic", "source_partition", "seq")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.min("arrival_ts").alias("arrival_ts"))
        .where(F.col("copies") > 1)
    )


def partition_summary(rows: DataFrame) -> DataFrame:
    """Per topic and partition: rows, distinct messages, replays, offset range and gaps, arrival span, bytes.

    ``rows`` has topic, envelope and ``bytes`` (body length). Copies are
    collapsed first, so each message's bytes count once.
    """
    per_msg = rows.groupBy("topic", "source_partition", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("arrival_ts"), F.max("bytes").alias("bytes")
    )
    out = per_msg.groupBy("topic", "source_partition").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.sum("bytes").cast("long").alias("bytes"),
    )
    return out.select(
        "topic",
        "source_partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("replayed"),
        "first_seq",
        "last_seq",
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("messages")).alias("missing"),
        "first_arrival",
        "last_arrival",
        "bytes",
    )


def producer_retry_pairs(messages: DataFrame, within_seconds: int = 3) -> DataFrame:
    """Messages whose text repeats an earlier message of the same topic and partition within a few seconds.

    Repeated bodies can be very common (a small metric body may recur all
    day), so the body is never a group on its own: each message is compared
    inside (body, time bucket of the window length) against its own bucket
    and the one before, which bounds every group by the retry window.
    """
    span_us = within_seconds * MICROS
    m = messages.where(F.col("text").isNotNull() & (F.col("text") != "")).withColumn(
        "arr_us", F.unix_micros("arrival_ts")
    ).withColumn("b", F.floor(F.col("arr_us") / F.lit(span_us)).cast("long"))
    probes = m.select("topic", "source_partition", "seq", "text", "arr_us", "b", F.lit(True).alias("probe"))
    earlier = m.select(
        "topic",
        "source_partition",
        "seq",
        "text",
        "arr_us",
        F.explode(F.array("b", F.col("b") + 1)).alias("b"),
        F.lit(False).alias("probe"),
    )
    w = (
        Window.partitionBy("topic", "source_partition", "text", "b")
        .orderBy("arr_us")
        .rangeBetween(-span_us, Window.currentRow)
    )
    both = probes.unionByName(earlier).withColumn(
        "first_seq", F.min(F.when(~F.col("probe"), F.col("seq"))).over(w)
    )
    return both.where(F.col("probe") & (F.col("first_seq") < F.col("seq"))).select(
        "topic", "source_partition", "seq", "first_seq"
    )


def quiet_periods(arrivals: DataFrame, min_gap_seconds: int = 10) -> DataFrame:
    """Gaps of at least ``min_gap_seconds`` between consecutive arrivals, per topic and for all topics.

    A gap that long cannot fit inside a bucket of the same length, so only
    the last arrival of a bucket and the first of the next non-empty bucket
    can bound one: per-bucket minima and maxima suffice, and the scan runs
    over buckets, never over messages.
    """
    gap_us = min_gap_seconds * MICROS
    a = arrivals.select("topic", F.unix_micros("arrival_ts").alias("us"))
    a = a.unionByName(a.select(F.lit("all").alias("topic"), "us"))
    buckets = a.withColumn("b", F.floor(F.col("us") / F.lit(gap_us))).groupBy("topic", "b").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us")
    )
    w = Window.partitionBy("topic").orderBy("b")
    gaps = buckets.select("topic", F.col("last_us").alias("gap_start_us"), F.lead("first_us").over(w).alias("gap_end_us"))
    return gaps.where(F.col("gap_end_us") - F.col("gap_start_us") >= gap_us).select(
        "topic",
        F.timestamp_micros("gap_start_us").alias("gap_start"),
        F.timestamp_micros("gap_end_us").alias("gap_end"),
        (F.col("gap_end_us") - F.col("gap_start_us")).alias("gap_us"),
    )


# ---------------------------------------------------------------- keys


def messages_per_key(msgs: DataFrame) -> DataFrame:
    """Per topic and exact key: valid messages, first and last arrival."""
    return msgs.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def top_keys(msgs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most messages; ties by key in code point order."""
    counts = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = msgs.select(F.count(F.lit(1))).scalar()
    ranked = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("key").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary: at most ``capacity`` counters, each under by at most n/(capacity+1)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        for pdf in batches:
            for key, c in pdf["key"].value_counts(sort=False).items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        yield pd.DataFrame({"key": pd.Series(list(counters), dtype=object), "c": pd.Series(list(counters.values()), dtype="int64")})

    return run


def heavy_hitters(msgs: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of messages, with shares within ``error``, in bounded memory.

    Each partition keeps a Misra-Gries summary of ``1/error`` counters
    (batch-wise, so memory is bounded by the counters plus one Arrow batch).
    Summaries merge by adding counters per key and subtracting the
    ``(capacity+1)``-th largest sum; the merged estimate undercounts any key
    by less than ``error * N``. Keys whose estimate reaches
    ``min_share - error`` are reported: every true heavy hitter is, and no
    key below ``min_share - error`` is.
    """
    capacity = int(round(1 / error))
    n_total = msgs.select(F.count(F.lit(1))).scalar()
    summaries = msgs.select("key").mapInPandas(_misra_gries(capacity), "key string, c long")
    merged = summaries.groupBy("key").agg(F.sum("c").alias("c"))
    # The (capacity+1)-th largest merged counter, as a scalar over a bounded top-k.
    cut_rows = merged.orderBy(F.col("c").desc()).limit(capacity + 1)
    cut = (
        cut_rows.select(F.when(F.count(F.lit(1)) > capacity, F.min("c")).otherwise(F.lit(0)).alias("cut")).scalar()
    )
    est = merged.select("key", (F.col("c") - cut).alias("c")).where(F.col("c") > 0)
    share = (F.col("c") / n_total).cast("double")
    return est.select("key", share.alias("share")).where(F.col("share") >= F.lit(min_share - error))


def distinct_keys_by_hour(msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact messages and HyperLogLog distinct-key estimate per arrival hour."""
    return msgs.groupBy(hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"),
    )


def lag_ms() -> Column:
    """Arrival time in ms (truncated) minus event time in ms; negative when the event is ahead."""
    return arrival_ms() - F.col("event_ms")


def lateness_quantiles(msgs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of event-time lag per arrival hour (rank error about 1/accuracy)."""
    q = F.percentile_approx(lag_ms(), [0.5, 0.9, 0.99], accuracy)
    return msgs.groupBy(hour_start().alias("hour_start")).agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "hour_start",
        "messages",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def lateness_by_key(msgs: DataFrame) -> DataFrame:
    """Per key: messages, messages over 1 s late, largest lag, exact lower median lag, future messages.

    The median comes from counts per (key, lag) and a cumulative count per
    key, so no key's lags are ever gathered into one buffer.
    """
    d = msgs.select("key", lag_ms().alias("lag"))
    per_lag = d.groupBy("key", "lag").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("key").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wk = Window.partitionBy("key")
    ranked = per_lag.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(wk))
    median = ranked.where(
        (F.col("cum") >= F.ceil(F.col("n") / 2)) & (F.col("cum") - F.col("c") < F.ceil(F.col("n") / 2))
    ).select("key", F.col("lag").alias("median_lag_ms"))
    stats = d.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > 1000, 1)).alias("over_1s"),
        F.max("lag").alias("max_lag_ms"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("future"),
    )
    return stats.join(median, ["key"], "inner").select(
        "key", "messages", "over_1s", "max_lag_ms", "median_lag_ms", "future"
    )


def out_of_order_by_partition(msgs: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Per partition in offset order: messages whose event time is below the highest seen before, and the worst gap."""
    d = ordered.running_max(
        msgs.where(F.col("source_partition").isNotNull()),  # always true; lets both sides of the scan share one read
        "event_ms",
        "prior_max",
        partition_by=["source_partition"],
        order_by=["seq"],
        bucket=ordered.seq_block("seq", block),
        inclusive=False,
    )
    regress = F.col("prior_max") - F.col("event_ms")
    return d.groupBy("source_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(regress > 0, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(regress > 0, regress)), F.lit(0)).cast("long").alias("max_regress_ms"),
    )


def stalled_clock_periods(msgs: DataFrame, min_span_seconds: int = 30, min_messages: int = 2) -> DataFrame:
    """Runs of consecutive messages that do not raise the highest event time, long enough to matter.

    A message *holds* when its event time is at most the highest one before
    it (0 before the first). Consecutive holding messages share the number
    of non-holding messages before them, which names the run; runs are then
    plain groups.
    """
    d = ordered.running_max(msgs, "event_ms", "m_before", inclusive=False).withColumn(
        "m_before", F.greatest(F.coalesce("m_before", F.lit(0)), F.lit(0))
    )
    d = d.withColumn("holds", F.col("event_ms") <= F.col("m_before")).withColumn(
        "raises", F.when(F.col("holds"), 0).otherwise(1)
    )
    d = ordered.running_sum(d, ["raises"], ["run"])
    spells = d.where(F.col("holds")).groupBy("run").agg(
        F.min("arrival_ts").alias("start_ts"),
        F.max("arrival_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.max("m_before").alias("frozen_ms"),
    )
    span_us = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    return spells.where((F.col("messages") >= min_messages) & (span_us >= min_span_seconds * MICROS)).select(
        "start_ts", "end_ts", "messages", "frozen_ms"
    )


# ---------------------------------------------------------------- schema


def json_field_inventory(texts: DataFrame) -> DataFrame:
    """Per topic, top-level member name and JSON type: number of strict-object messages carrying it."""
    docs = J.with_strict_object(texts, "text", "doc")
    members = docs.select("topic", F.explode(F.col("doc").cast("map<string,variant>")).alias("field", "value"))
    return members.groupBy("topic", "field", J.json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages")
    )


@F.pandas_udf(T.StringType())
def normalized_key(keys: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).strip().lower())


def key_spelling_variants(msgs: DataFrame) -> DataFrame:
    """Exact keys that collide once case, surrounding white space and composition are normalised.

    Normalisation runs over distinct keys only, after the aggregation.
    """
    per_key = msgs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    normed = per_key.withColumn("norm_key", normalized_key(F.col("key")))
    w = Window.partitionBy("topic", "norm_key")
    return (
        normed.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") > 1)
        .select("topic", "norm_key", "key", "messages")
    )


def reject_counts(statuses: DataFrame) -> DataFrame:
    """Per topic, partition and reason ("" for skipped): messages and share of the partition's messages.

    ``statuses`` holds every distinct message with its reason, null when
    valid; valid messages count in the denominator only.
    """
    counts = statuses.groupBy("topic", "source_partition", "reason").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("topic", "source_partition")
    return (
        counts.withColumn("share", (F.col("messages") / F.sum("messages").over(w)).cast("double"))
        .where(F.col("reason").isNotNull())
    )



# ---------------------------------------------------------------- reference SQL
#
# The log reports depend only on the envelope and body lengths, so plain SQL
# over the four topic tables (registered under their names) states them
# exactly. Tests run these statements in DuckDB and compare.

_ALL_ROWS_SQL = """
    SELECT 'count_msgs' AS topic, source_partition, seq, arrival_ts, coalesce(octet_length(encode(raw)), 0) AS bytes FROM count_msgs
    UNION ALL SELECT 'metric_msgs', source_partition, seq, arrival_ts, coalesce(octet_length(encode(raw)), 0) FROM metric_msgs
    UNION ALL SELECT 'pattern_msgs', source_partition, seq, arrival_ts, coalesce(octet_length(encode(raw)), 0) FROM pattern_msgs
    UNION ALL SELECT 'word_msgs', source_partition, seq, arrival_ts, coalesce(octet_length(payload), 0) FROM word_msgs
"""

REPLAYED_ROWS_SQL = f"""
WITH all_rows AS ({_ALL_ROWS_SQL})
SELECT topic, source_partition, seq, CAST(count(*) AS INTEGER) AS copies, min(arrival_ts) AS arrival_ts
FROM all_rows GROUP BY topic, source_partition, seq HAVING count(*) > 1
"""

PARTITION_SUMMARY_SQL = f"""
WITH all_rows AS ({_ALL_ROWS_SQL}),
msgs AS (
    SELECT topic, source_partition, seq, count(*) AS copies, min(arrival_ts) AS arrival_ts, max(bytes) AS bytes
    FROM all_rows GROUP BY topic, source_partition, seq
)
SELECT topic, source_partition,
       CAST(sum(copies) AS BIGINT) AS rows, count(*) AS messages, CAST(sum(copies) - count(*) AS BIGINT) AS replayed,
       min(seq) AS first_seq, max(seq) AS last_seq, max(seq) - min(seq) + 1 - count(*) AS missing,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, CAST(sum(bytes) AS BIGINT) AS bytes
FROM msgs GROUP BY topic, source_partition
"""

ARRIVAL_RATE_WINDOWS_SQL = f"""
WITH all_rows AS ({_ALL_ROWS_SQL}),
msgs AS (SELECT DISTINCT topic, source_partition, seq, arrival_ts, bytes FROM all_rows)
SELECT topic, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 2000000) AS window_start,
       count(*) AS messages, CAST(sum(bytes) AS BIGINT) AS bytes
FROM msgs GROUP BY 1, 2
"""

QUIET_PERIODS_SQL = f"""
WITH all_rows AS ({_ALL_ROWS_SQL}),
msgs AS (SELECT DISTINCT topic, source_partition, seq, epoch_us(arrival_ts) AS us FROM all_rows),
tagged AS (SELECT topic, us FROM msgs UNION ALL SELECT 'all' AS topic, us FROM msgs),
gaps AS (SELECT topic, us AS start_us, lead(us) OVER (PARTITION BY topic ORDER BY us) AS end_us FROM tagged)
SELECT topic, make_timestamp(start_us) AS gap_start, make_timestamp(end_us) AS gap_end, end_us - start_us AS gap_us
FROM gaps WHERE end_us - start_us >= 10000000
"""
