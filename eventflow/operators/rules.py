"""Event sequences searched for by rules that are data.

A rule is JSON: a name, a time limit, and steps. The first step is a
condition; each further one is a condition for the very ``next`` event or
for the first ``later`` event that meets it::

    {"name": "repeat", "limit": "5 minutes", "steps": [{"eventId": 2}, {"next": {"eventId": 2}}]}

A condition names one value of one field, and a missing field never meets
it. Every event that meets the first step starts a try of its own, and a
step that fails ends the try.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import ordered
from eventflow.operators.patterns import null_safe_groups

#: Fields that a condition may name, with their column and the type of their values.
FIELDS = {"eventId": ("event_id", int), "type": ("type", int), "name": ("name", str)}
NEXT, LATER = "next", "later"


@dataclass(frozen=True)
class Step:
    """A value that a field must have; ``how`` is ``next``, ``later``, or empty for the first step."""

    how: str
    field: str
    value: int | str

    def met(self) -> Column:
        return F.coalesce(F.col(FIELDS[self.field][0]) == F.lit(self.value), F.lit(False))


@dataclass(frozen=True)
class Rule:
    name: str
    limit: str
    steps: tuple[Step, ...]


def _step(place: int, content: object) -> Step:
    how = ""
    if place and isinstance(content, dict) and len(content) == 1:
        how, content = next(iter(content.items()))
        if how not in (NEXT, LATER):
            raise ValueError(f"step {place + 1} must say next or later, not {how!r}")
    if not isinstance(content, dict) or len(content) != 1:
        raise ValueError(f"step {place + 1} must name exactly one field")
    field, value = next(iter(content.items()))
    if field not in FIELDS:
        raise ValueError(f"step {place + 1} names an unknown field {field!r}")
    if type(value) is not FIELDS[field][1]:
        raise ValueError(f"step {place + 1} needs a value of type {FIELDS[field][1].__name__} for {field}")
    return Step(how, field, value)


def parse_rules(text: str) -> list[Rule]:
    """Rules from a JSON array; the first mistake is an error that names its rule."""
    rules, content = [], json.loads(text)
    if not isinstance(content, list):
        raise ValueError("rules must be a JSON array")
    for item in content:
        name = item.get("name") if isinstance(item, dict) else None
        if not name or not isinstance(name, str) or any(r.name == name for r in rules):
            raise ValueError(f"every rule needs a name of its own, not {name!r}")
        if set(item) != {"name", "limit", "steps"} or not isinstance(item["limit"], str) or not isinstance(item["steps"], list) or not item["steps"]:
            raise ValueError(f"rule {name}: it must have a name, a limit and steps")
        try:
            rules.append(Rule(name, item["limit"], tuple(_step(i, s) for i, s in enumerate(item["steps"]))))
        except ValueError as mistake:
            raise ValueError(f"rule {name}: {mistake}") from None
    return rules


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Rules from a JSON file on any storage that Spark reads."""
    return parse_rules("\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect()))


def matches(events: DataFrame, rules: Sequence[Rule], partition_by: Sequence[str] = ("device",)) -> DataFrame:
    """One row for each complete sequence: rule, partition_by, and the places of its first and last event.

    Steps are resolved from the last to the first: once each event knows where the rest of the
    sequence would end if it began there, one scan tells the same for the step before.
    """
    place = ["source_partition", "seq", "arrival_ts"]
    found = []
    for rule in rules:
        rows, groups = null_safe_groups(events, partition_by)
        rows = rows.withColumn("last", F.struct(*place))
        for step in reversed(rule.steps[1:]):
            if step.how == LATER:
                rows = ordered.next_match(rows, step.met(), ["last"], "after", partition_by=groups)
                last = F.col("after.last")
            else:
                rows = ordered.next_row(rows.withColumn("met", step.met()), ["met", "last"], "after", partition_by=groups).drop("met")
                last = F.when(F.col("after.met"), F.col("after.last"))
            rows = rows.withColumn("last", last).drop("after")
        in_time = F.col("last.arrival_ts") < F.col("arrival_ts") + F.expr(f"INTERVAL {rule.limit}")
        found.append(
            rows.where(rule.steps[0].met() & in_time).select(
                F.lit(rule.name).alias("rule"),
                *partition_by,
                F.col("source_partition").alias("start_partition"),
                F.col("seq").alias("start_seq"),
                F.col("last.source_partition").alias("end_partition"),
                F.col("last.seq").alias("end_seq"),
            )
        )
    return reduce(DataFrame.unionByName, found)
