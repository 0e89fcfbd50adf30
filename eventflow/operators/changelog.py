"""Running totals as an add/retract changelog.

A grouped sum over an append-only input is an updating table. Its
changelog has one add row for a group's first record and, for every later
record that changes the total, a retract of the old total followed by an
add of the new one. Replaying the changelog (adds minus retracts) gives
the current totals. The append-only input itself is the trivial changelog:
adds only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators import ordered
from eventflow.operators.patterns import null_safe_groups
from eventflow.sources.topics import ORDER


def running_totals(records: DataFrame, key: str, value: str, order_by: Sequence[str] = ORDER) -> DataFrame:
    """Each record with the running ``total`` of ``value`` per ``key`` and its position ``nth`` (1-based)."""
    d, groups = null_safe_groups(records.withColumn("_one", F.lit(1)), [key])
    d = ordered.running_sum(d, [value, "_one"], ["total", "nth"], partition_by=groups, order_by=order_by)
    return d.drop("_one", *groups)


def retract_changelog(records: DataFrame, key: str = "word", value: str = "count", before: DataFrame | None = None) -> DataFrame:
    """The changelog of ``sum(value) GROUP BY key``, one row per emitted change, in record order.

    ``before`` has the totals (``key``, ``total``) that earlier records have led to, if any.
    """
    d = running_totals(records, key, value)
    known = F.lit(False)
    if before is not None:
        earlier = before.select(F.col(key).alias("_key"), F.col("total").alias("_before"))
        d = d.join(earlier, d[key].eqNullSafe(earlier["_key"]), "left").withColumn("total", F.col("total") + F.coalesce("_before", F.lit(0)))
        known = F.col("_before").isNotNull()
    old = F.col("total") - F.col(value)
    changes = (
        F.when((F.col("nth") == 1) & ~known, F.array(F.struct(F.lit(True).alias("is_add"), F.col("total").alias("t"))))
        .when(
            F.col(value) != 0,
            F.array(
                F.struct(F.lit(False).alias("is_add"), old.alias("t")),
                F.struct(F.lit(True).alias("is_add"), F.col("total").alias("t")),
            ),
        )
        .otherwise(F.array().cast("array<struct<is_add:boolean,t:bigint>>"))
    )
    return d.select("source_partition", "seq", key, F.explode(changes).alias("c")).select(
        "source_partition", "seq", F.col("c.is_add").alias("is_add"), key, F.col("c.t").cast("long").alias("total")
    )


def append_only_changelog(records: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """An append-only table as a changelog: every record is an add."""
    return records.select("source_partition", "seq", F.lit(True).alias("is_add"), key, value)


def grouped_totals(records: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """Total of ``value`` and number of records per ``key`` (null is its own group)."""
    return records.groupBy(key).agg(
        F.sum(value).cast("long").alias("total"), F.count(F.lit(1)).alias("records")
    )
