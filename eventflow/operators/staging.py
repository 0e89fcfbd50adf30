"""Staging: turn raw topic messages into typed rows, and route the rest.

Each topic has a fixed record. A message is *skipped* when its body is null
or empty, *rejected* with a reason when it cannot be bound to the record,
and *valid* otherwise; the three partition the topic. Reasons are checked in
a fixed order and the first failing one is reported:

``bad_json``       the body is not exactly one strict JSON object
``bad_key``        the key, word or name member has an unusable type
``bad_int``        an integer member is not a lenient integer
``bad_timestamp``  the event time is missing or not a lenient integer

All of it is one projection per row with built-in expressions; staging
never shuffles except for the optional exactly-once step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.sources.topics import ENVELOPE, as_text

SKIPPED = ""
BAD_JSON = "bad_json"
BAD_KEY = "bad_key"
BAD_INT = "bad_int"
BAD_TIMESTAMP = "bad_timestamp"


@dataclass(frozen=True)
class Record:
    """How one topic's JSON body binds to typed columns."""

    key_member: str  # member read as the key, word or name
    key_column: str  # output column name for it
    key_required: bool  # absent or null key makes the message invalid
    int_members: tuple[tuple[str, str, str], ...]  # (member, column, type)
    timestamp_member: str | None = None  # required event time in epoch ms
    string_members: tuple[tuple[str, str], ...] = ()  # optional plain strings


RECORDS = {
    "count_msgs": Record("key", "key", True, (("count", "count", "bigint"),), timestamp_member="timestamp"),
    "metric_msgs": Record("key", "key", True, (("value", "value", "bigint"),)),
    "pattern_msgs": Record(
        "name",
        "name",
        False,
        (("eventId", "event_id", "int"), ("type", "type", "int")),
        string_members=(("device", "device"),),
    ),
    "word_msgs": Record("word", "word", False, (("count", "count", "bigint"),)),
}


def _bounded(value: Column, type_name: str) -> Column:
    return value if type_name == "bigint" else value.try_cast(type_name)


def stage(df: DataFrame, topic: str, keep_text: bool = False, keep_doc: bool = False) -> DataFrame:
    """Bind every message of ``topic`` to its record.

    Input: topic rows with the envelope and body. Output: envelope, the
    typed record columns and ``reason`` (null when valid, "" when skipped).
    ``keep_text`` keeps the decoded body as ``text``; ``keep_doc`` keeps the
    parsed object as the VARIANT ``doc``.

    The work runs in layers (parse, members, typed fields, reason) so that each
    body is parsed once and each member read and typed once: Catalyst keeps an
    expensive expression that is used several times in its own projection.
    The typed record leaves the layers through a generator (``inline`` of a
    one-element array). Catalyst never pushes a filter on generated columns
    below the generator, so filters on the record, whether written or
    inferred from later joins, cannot be copied into the layers and repeat
    the parse.
    """
    rec = RECORDS[topic]
    staged = J.with_strict_object(as_text(df, topic), "text", "doc")
    members = [rec.key_member] + [m for m, _, _ in rec.int_members]
    if rec.timestamp_member:
        members.append(rec.timestamp_member)
    members += [m for m, _ in rec.string_members]
    staged = staged.select(
        "*", *[J.member(F.col("doc"), m).alias(f"_m_{m}") for m in members]
    ).select("*", *[F.schema_of_variant(F.col(f"_m_{m}")).alias(f"_t_{m}") for m in members])

    def mem(m: str) -> tuple[Column, Column]:
        return F.col(f"_m_{m}"), F.col(f"_t_{m}")

    key_val, key_t = mem(rec.key_member)
    cols: dict[str, Column] = {rec.key_column: J.key_text(key_val, key_t)}
    key_ok = J.key_text_ok(key_val, null_allowed=not rec.key_required, t=key_t)

    int_columns = []
    for member, column, type_name in rec.int_members:
        m, t = mem(member)
        cols[column] = _bounded(J.lenient_int(m, t=t), type_name)
        int_columns.append(column)

    if rec.timestamp_member:
        m, t = mem(rec.timestamp_member)
        cols["event_ms"] = J.lenient_int(m, missing_is_zero=False, t=t)

    for member, column in rec.string_members:
        m, t = mem(member)
        cols[column] = J.string_or_null(m, t)

    # Both the record and the reason need these, so they have a layer of their own.
    staged = staged.select(*ENVELOPE, "text", "doc", key_ok.alias("_key_ok"), *[c.alias(f"_v_{n}") for n, c in cols.items()])
    ints_ok = reduce(and_, [F.col(f"_v_{n}").isNotNull() for n in int_columns])
    ts_ok = F.col("_v_event_ms").isNotNull() if rec.timestamp_member else F.lit(True)
    reason = (
        F.when(F.col("text").isNull() | (F.col("text") == ""), F.lit(SKIPPED))
        .when(F.col("doc").isNull(), F.lit(BAD_JSON))
        .when(~F.col("_key_ok"), F.lit(BAD_KEY))
        .when(~ints_ok, F.lit(BAD_INT))
        .when(~ts_ok, F.lit(BAD_TIMESTAMP))
    )
    fields = [*[F.col(f"_v_{n}").alias(n) for n in cols], reason.alias("reason")]
    if keep_text:
        fields.append(F.col("text").alias("text"))
    if keep_doc:
        fields.append(F.col("doc").alias("doc"))
    return staged.select(*ENVELOPE, F.inline(F.array(F.struct(*fields))))


def record_columns(topic: str) -> list[str]:
    rec = RECORDS[topic]
    cols = [rec.key_column] + [c for _, c, _ in rec.int_members]
    if rec.timestamp_member:
        cols.append("event_ms")
    cols += [c for _, c in rec.string_members]
    return cols


# Reasons as small codes, so that the exactly-once aggregate can carry them
# in a fixed-width buffer: valid, skipped, then the reject reasons in order.
REASONS = [None, SKIPPED, BAD_JSON, BAD_KEY, BAD_INT, BAD_TIMESTAMP]


def _reason_code(reason: Column) -> Column:
    code = F.when(reason.isNull(), F.lit(0))
    for i, r in enumerate(REASONS[1:], start=1):
        code = code.when(reason == F.lit(r), F.lit(i))
    return code


def _reason_of(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(r).cast("string") for r in REASONS]), code + 1)


def once_with_status(staged: DataFrame) -> DataFrame:
    """One row per message with ``_code``, the reason as a code (0 valid, 1 skipped, 2+ rejected).

    Copies of a message are identical rows, so grouping on every column but
    the reason is the exactly-once step. The code is an aggregate output, so
    filters on it stay above the aggregate and never reach the parse.
    """
    cols = [c for c in staged.columns if c != "reason"]
    return staged.groupBy(*cols).agg(F.max(_reason_code(F.col("reason"))).alias("_code"))


def valid(staged: DataFrame) -> DataFrame:
    """Rows of :func:`stage` that bound to the record (copies not removed)."""
    return staged.where(F.col("reason").isNull()).drop("reason")


def valid_messages(df: DataFrame, topic: str, keep_text: bool = False, keep_doc: bool = False) -> DataFrame:
    """Valid messages of a topic, once per (source_partition, seq)."""
    staged = stage(df, topic, keep_text=keep_text or keep_doc, keep_doc=False)
    out = once_with_status(staged).where(F.col("_code") == 0).drop("_code")
    if keep_doc:
        # Parse after the exactly-once step so that the shuffle carries text only.
        out = J.with_strict_object(out, "text", "doc")
        if not keep_text:
            out = out.drop("text")
    return out


def typed_table(df: DataFrame, topic: str) -> DataFrame:
    """The typed table of a topic: envelope plus record columns, once per message."""
    return valid_messages(df, topic).select(*ENVELOPE, *record_columns(topic))


def quarantine(df: DataFrame, topic: str) -> DataFrame:
    """Rejected messages of a topic with topic name, text and reason, once per message."""
    staged = stage(df, topic, keep_text=True).select(*ENVELOPE, "text", "reason")
    return (
        once_with_status(staged)
        .where(F.col("_code") >= 2)
        .select(F.lit(topic).alias("topic"), *ENVELOPE, "text", _reason_of(F.col("_code")).alias("reason"))
    )


def statuses(df: DataFrame, topic: str) -> DataFrame:
    """Every distinct message of a topic with its reason (null valid, "" skipped)."""
    staged = stage(df, topic).select(*ENVELOPE, "reason")
    return once_with_status(staged).select(
        F.lit(topic).alias("topic"), *ENVELOPE, _reason_of(F.col("_code")).alias("reason")
    )


def write_staged(df: DataFrame, topic: str, path: str, fmt: str = "parquet") -> None:
    """Stage a topic in one pass and write typed rows and rejects side by side.

    The output is partitioned by ``status`` (``valid``, ``skipped`` or the
    reject reason), so the body is parsed once for both tables.
    """
    staged = once_with_status(stage(df, topic, keep_text=True))
    reason = _reason_of(F.col("_code"))
    status = F.when(F.col("_code") == 0, "valid").when(F.col("_code") == 1, "skipped").otherwise(reason)
    (
        staged.withColumn("status", status)
        .drop("_code")
        .write.mode("overwrite")
        .partitionBy("status")
        .format(fmt)
        .save(path)
    )
