"""Messages delivered as a stream of files."""

from __future__ import annotations

import os
import time

from eventflow.sources.topics import envelope_schema


def deliver(spark, folder, batches, body):
    """One file for each batch, in order."""
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        part = f"{folder}-{i}"
        spark.createDataFrame(rows, envelope_schema(body)).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(f"{part}/{name}", f"{folder}/{i:03d}.parquet")
        os.utime(f"{folder}/{i:03d}.parquet", (time.time() - 1000 + i,) * 2)
