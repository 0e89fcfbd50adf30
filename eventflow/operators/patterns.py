"""Sequence patterns: "a start, immediately a middle, later an end".

A pattern is three steps, each a boolean ``Column`` over an event:

* ``start``: the event that opens a match;
* ``middle``: must hold for the *very next* event (strict contiguity);
* ``end``: the *first* event after the middle that holds (relaxed contiguity).

Every event is tried as a start, so matches overlap and one event can play
several roles; each start yields at most one match, and there is no time
limit. Matching runs along the global arrival order, or separately within
each group of ``partition_by`` (for example per device), using the bucketed
scans of :mod:`eventflow.operators.ordered`, so no step funnels the stream
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators import ordered


@dataclass(frozen=True)
class Pattern:
    start: Column
    middle: Column
    end: Column


def default_pattern() -> Pattern:
    """eventId 1, then immediately type 1, then later a name exactly "a"."""
    return Pattern(
        start=F.col("event_id") == 1,
        middle=F.col("type") == 1,
        end=F.col("name") == F.lit("a"),
    )


def null_safe_groups(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for grouping columns, so that null forms its own group in joins."""
    out = []
    for c in columns:
        df = df.withColumn(f"_{c}_v", F.coalesce(F.col(c), F.lit(""))).withColumn(f"_{c}_n", F.col(c).isNull())
        out += [f"_{c}_v", f"_{c}_n"]
    return df, out


def step_tags(events: DataFrame, pattern: Pattern | None = None) -> DataFrame:
    """Each event with the steps it satisfies; a null comparison counts as false."""
    p = pattern or default_pattern()
    return events.select(
        "source_partition",
        "seq",
        F.coalesce(p.start, F.lit(False)).alias("is_start"),
        F.coalesce(p.middle, F.lit(False)).alias("is_middle"),
        F.coalesce(p.end, F.lit(False)).alias("is_end"),
    )


def next_event_pairs(events: DataFrame, pattern: Pattern | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Each event paired with the very next event and whether start-then-middle holds."""
    p = pattern or default_pattern()
    d, groups = null_safe_groups(events, partition_by)
    d = d.withColumn("_mid", F.coalesce(p.middle, F.lit(False))).withColumn("_start", F.coalesce(p.start, F.lit(False)))
    d = ordered.next_row(d, ["source_partition", "seq", "_mid"], "_next", partition_by=groups)
    return d.select(
        *partition_by,
        "source_partition",
        "seq",
        F.col("_next.source_partition").alias("next_partition"),
        F.col("_next.seq").alias("next_seq"),
        F.coalesce(F.col("_start") & F.col("_next._mid"), F.lit(False)).alias("start_next"),
    )


def first_later_end(events: DataFrame, pattern: Pattern | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Each event with the first strictly later event that satisfies the end step."""
    p = pattern or default_pattern()
    d, groups = null_safe_groups(events, partition_by)
    d = ordered.next_match(d, p.end, ["source_partition", "seq"], "_end", partition_by=groups)
    return d.select(
        *partition_by,
        "source_partition",
        "seq",
        F.col("_end.source_partition").alias("end_partition"),
        F.col("_end.seq").alias("end_seq"),
    )


def _candidates(events: DataFrame, p: Pattern, partition_by: Sequence[str]) -> DataFrame:
    """Every event with its next event and that next event's first later end."""
    d, groups = null_safe_groups(events, partition_by)
    d = ordered.next_match(d, p.end, ["source_partition", "seq"], "_end", partition_by=groups)
    d = (
        d.withColumn("_start", F.coalesce(p.start, F.lit(False)))
        .withColumn("_mid", F.coalesce(p.middle, F.lit(False)))
    )
    d = ordered.next_row(d, ["source_partition", "seq", "_mid", "_end"], "_next", partition_by=groups)
    return d.drop(*groups)


def start_line(event_id: Column, name: Column, type_: Column) -> Column:
    """The start event as a one-element JSON array; a null name is omitted."""
    return F.to_json(F.array(F.struct(event_id.alias("eventId"), name.alias("name"), type_.alias("type"))))


def match(events: DataFrame, pattern: Pattern | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Every match: start, middle and end positions and the start event as a JSON line."""
    p = pattern or default_pattern()
    d = _candidates(events, p, partition_by)
    matched = d.where(F.col("_start") & F.col("_next._mid") & F.col("_next._end").isNotNull())
    return matched.select(
        *partition_by,
        F.col("source_partition").alias("start_partition"),
        F.col("seq").alias("start_seq"),
        F.col("_next.source_partition").alias("middle_partition"),
        F.col("_next.seq").alias("middle_seq"),
        F.col("_next._end.source_partition").alias("end_partition"),
        F.col("_next._end.seq").alias("end_seq"),
        start_line(F.col("event_id"), F.col("name"), F.col("type")).alias("line"),
        "arrival_ts",
    )


def open_starts(events: DataFrame, pattern: Pattern | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Starts that never match: ``no_middle`` at once, or ``waiting`` for an end that never came."""
    p = pattern or default_pattern()
    d = _candidates(events, p, partition_by)
    has_middle = F.coalesce(F.col("_next._mid"), F.lit(False))
    opened = d.where(F.col("_start") & ~(has_middle & F.col("_next._end").isNotNull()))
    return opened.select(
        *partition_by,
        "source_partition",
        "seq",
        F.when(has_middle, "waiting").otherwise("no_middle").alias("state"),
        F.when(has_middle, F.col("_next.seq")).alias("middle_seq"),
    )

