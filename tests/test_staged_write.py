"""Staging writes typed rows and rejects in one pass; reading them back gives the staging jobs' results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventflow.operators import staging
from eventflow.plans import jobs
from eventflow.sources.topics import read_topic


def test_write_staged(spark, base):
    out = os.path.join(tempfile.mkdtemp(prefix="staged-"), "count_msgs")
    staging.write_staged(read_topic(spark, base, "count_msgs"), "count_msgs", out)
    written = spark.read.parquet(out)
    valid = {
        (r.source_partition, r.seq): (r.key, r["count"], r.event_ms)
        for r in written.where(F.col("status") == "valid").collect()
    }
    want = {(r.source_partition, r.seq): (r.key, r["count"], r.event_ms) for r in jobs.extract_count_fields(spark, base).collect()}
    assert valid == want
    rejected = {
        (r.source_partition, r.seq): r.status
        for r in written.where(~F.col("status").isin("valid", "skipped")).collect()
    }
    want = {
        (r.source_partition, r.seq): r.reason
        for r in jobs.reject_quarantine(spark, base).where(F.col("topic") == "count_msgs").collect()
    }
    assert rejected == want
