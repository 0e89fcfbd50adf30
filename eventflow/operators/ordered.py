"""Scans along a total order without funnelling rows into one task.

Many jobs need "the running maximum so far", "the very next row" or "the
first later row that matches" along an order that spans the whole topic
(or one large group of it). A window function without a partition would
put every row into a single task. Instead each scan:

1. cuts the order into buckets (by default one arrival second),
2. scans inside each bucket with a window partitioned by the bucket,
3. reduces each bucket to one summary row and scans the summaries, which
   are bounded by the time span, not by the number of rows,
4. joins the carry back on the bucket key, which reuses the window's
   hash partitioning, so the event rows are shuffled once.

All functions take ``partition_by`` (independent orders per group, such as
per device or per word) and ``order_by`` (the columns that define the order;
they must be unique within a group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.sources.topics import ORDER

BUCKET = "_bucket"


def arrival_second(col: str = "arrival_ts") -> Column:
    """Bucket key: the arrival second."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(1_000_000)).cast("long")


def seq_block(col: str = "seq", size: int = 1 << 16) -> Column:
    """Bucket key for per-partition offset order: blocks of ``size`` offsets."""
    return F.floor(F.col(col) / F.lit(size)).cast("long")


def _with_bucket(df: DataFrame, bucket: Column | None) -> DataFrame:
    return df.withColumn(BUCKET, bucket if bucket is not None else arrival_second())


def _orders(order_by: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]


def running_max(
    df: DataFrame,
    value: str,
    out: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ORDER,
    bucket: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows (and this one when ``inclusive``)."""
    part = list(partition_by)
    d = _with_bucket(df, bucket)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part, BUCKET).orderBy(*_orders(order_by)).rowsBetween(Window.unboundedPreceding, frame_end)
    d = d.withColumn("_within", F.max(value).over(w))
    buckets = d.groupBy(*part, BUCKET).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*part, BUCKET, F.max("_bmax").over(wb).alias("_carry"))
    return (
        d.join(carry, [*part, BUCKET], "left")
        .withColumn(out, F.greatest("_carry", "_within"))
        .drop("_carry", "_within", BUCKET)
    )


def running_sum(
    df: DataFrame,
    values: Sequence[str],
    outs: Sequence[str],
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ORDER,
    bucket: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``outs[i]`` = sum of ``values[i]`` over earlier rows (and this one when ``inclusive``); 0 when none."""
    part = list(partition_by)
    d = _with_bucket(df, bucket)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part, BUCKET).orderBy(*_orders(order_by)).rowsBetween(Window.unboundedPreceding, frame_end)
    wb = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    for i, v in enumerate(values):
        d = d.withColumn(f"_within{i}", F.coalesce(F.sum(v).over(w), F.lit(0)))
    buckets = d.groupBy(*part, BUCKET).agg(*[F.sum(v).alias(f"_bsum{i}") for i, v in enumerate(values)])
    carry = buckets.select(
        *part, BUCKET, *[F.coalesce(F.sum(f"_bsum{i}").over(wb), F.lit(0)).alias(f"_carry{i}") for i in range(len(values))]
    )
    d = d.join(carry, [*part, BUCKET], "left")
    for i, o in enumerate(outs):
        d = d.withColumn(o, (F.col(f"_carry{i}") + F.col(f"_within{i}")).cast("long"))
    return d.drop(*[f"_carry{i}" for i in range(len(values))], *[f"_within{i}" for i in range(len(values))], BUCKET)


def next_row(
    df: DataFrame,
    fields: Sequence[str],
    out: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ORDER,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out`` = struct of ``fields`` of the very next row in order (null for the last)."""
    part = list(partition_by)
    d = _with_bucket(df, bucket)
    payload = F.struct(*[F.col(c) for c in fields])
    w = Window.partitionBy(*part, BUCKET).orderBy(*_orders(order_by))
    d = d.withColumn("_within", F.lead(payload).over(w))
    # First row of each bucket, then the first row of the next non-empty bucket.
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], payload.alias("_p"))
    buckets = d.groupBy(*part, BUCKET).agg(F.min(keyed).alias("_first"))
    wb = Window.partitionBy(*part).orderBy(BUCKET)
    carry = buckets.select(*part, BUCKET, F.lead(F.col("_first._p")).over(wb).alias("_carry"))
    return (
        d.join(carry, [*part, BUCKET], "left")
        .withColumn(out, F.coalesce("_within", "_carry"))
        .drop("_carry", "_within", BUCKET)
    )


def next_match(
    df: DataFrame,
    condition: Column,
    fields: Sequence[str],
    out: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ORDER,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out`` = struct of ``fields`` of the first row strictly later in order that meets ``condition``.

    Linear time: the frame runs over the reversed order and only grows, so
    each row costs O(1) instead of rescanning all later rows.
    """
    part = list(partition_by)
    d = _with_bucket(df, bucket).withColumn("_hit", F.coalesce(condition, F.lit(False)))
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.struct(*[F.col(c) for c in fields]).alias("_p"))
    w = (
        Window.partitionBy(*part, BUCKET)
        .orderBy(*_orders(order_by, descending=True))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_within", F.last(F.when(F.col("_hit"), keyed), ignorenulls=True).over(w))
    buckets = d.groupBy(*part, BUCKET).agg(F.min(F.when(F.col("_hit"), keyed)).alias("_first"))
    wb = Window.partitionBy(*part).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*part, BUCKET, F.last("_first", ignorenulls=True).over(wb).alias("_carry"))
    return (
        d.join(carry, [*part, BUCKET], "left")
        .withColumn(out, F.coalesce(F.col("_within._p"), F.col("_carry._p")))
        .drop("_carry", "_within", "_hit", BUCKET)
    )

