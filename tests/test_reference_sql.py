"""Log reports against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pandas as pd
import pytest

from eventflow.operators import monitoring
from eventflow.plans import jobs

TOPICS = ("count_msgs", "metric_msgs", "pattern_msgs", "word_msgs")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def norm(v):
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")).value // 1000
    return int(v) if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))) else v


def rows_of(pdf: pd.DataFrame, cols) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in pdf[cols].itertuples(index=False))


CASES = [
    (jobs.replayed_rows, monitoring.REPLAYED_ROWS_SQL, ["topic", "source_partition", "seq", "copies", "arrival_ts"]),
    (jobs.partition_summary, monitoring.PARTITION_SUMMARY_SQL,
     ["topic", "source_partition", "rows", "messages", "replayed", "first_seq", "last_seq", "missing", "first_arrival", "last_arrival", "bytes"]),
    (jobs.arrival_rate_windows, monitoring.ARRIVAL_RATE_WINDOWS_SQL, ["topic", "window_start", "messages", "bytes"]),
    (jobs.quiet_periods, monitoring.QUIET_PERIODS_SQL, ["topic", "gap_start", "gap_end", "gap_us"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, base, job, sql, cols):
    got = rows_of(job(spark, base).toPandas(), cols)
    want = rows_of(duck(base, sql), cols)
    assert got == want
