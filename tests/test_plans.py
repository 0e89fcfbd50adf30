"""Plans of the jobs under watermarks: one read of the topic, no join without a key, and keys in groups."""

from __future__ import annotations

import pytest
from tables import data_dir

from eventflow.operators import staging
from eventflow.plans import jobs
from eventflow.sources.topics import read_topic

JOBS = [
    jobs.count_job,
    jobs.count_job_key_clock,
    jobs.count_job_stalled,
    jobs.count_job_bounded_lag,
    jobs.count_job_punctuated,
    jobs.late_rows_idle_flush,
    jobs.late_rows_key_clock,
    jobs.late_rows_stalled_flush,
    jobs.late_rows_bounded_lag,
    jobs.late_rows_per_record,
    jobs.late_share_by_hour,
    jobs.window_fire_times,
    jobs.bounded_lag_watermarks,
    jobs.out_of_order_by_partition,
]


@pytest.fixture
def large_tables(spark):
    """Plan as for tables too large to broadcast, with shared shuffles visible before the run."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_topic_is_read_once(large_tables, job, capsys):
    job(large_tables, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("topic, integers", [("count_msgs", 2), ("metric_msgs", 1), ("pattern_msgs", 2), ("word_msgs", 1)])
def test_staging_types_each_integer_once(spark, topic, integers, capsys):
    staging.stage(read_topic(spark, data_dir("sf0.001"), topic), topic).explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical")[0]
    # Commas are removed once to test for digits and once to cast them.
    assert optimized.count("regexp_replace(") == 2 * integers
