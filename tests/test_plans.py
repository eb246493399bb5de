"""Physical plans: filters reach the scan, batch jobs stay in the JVM, no job
funnels its input through one task."""

from __future__ import annotations

import pytest

from heatwindow.plans import tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH = [
    "decode_messages", "queue_rejects", "decode_records", "topic_rejects", "rekey_constant", "window_max",
    "window_max_sliding", "window_max_offset", "encode_messages", "keyed_window_max", "keyed_window_max_5s",
    "sensor_window_max", "encode_records", "running_max", "running_max_5s", "sensor_running_max",
    "topic_max_backfill", "classify_lateness", "lateness_summary", "read_results", "decode_windowed_records",
    "dedupe_queue_results", "compact_topic_results", "reconcile_queue_results", "reconcile_topic_results",
    "changelog_regressions", "reject_counts", "stuck_readings", "queue_late_messages",
]


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_batch_jobs_run_no_python(spark, data_dir, name):
    plan = _plan(getattr(tables, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


@pytest.mark.parametrize("name", [n for n in BATCH if n != "queue_late_messages"] + ["sensor_key_variants"])
def test_no_job_moves_everything_to_one_task(spark, data_dir, name):
    plan = _plan(getattr(tables, name)(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan, plan


@pytest.mark.parametrize("name", ["queue_late_messages", "queue_outages"])
def test_the_queue_scans_funnel_only_the_top_chunk_level(spark, data_dir, name):
    plan = _plan(getattr(tables, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("SinglePartition") == 1


@pytest.mark.parametrize("name", ["sensor_key_variants", "implausible_maxima"])
def test_key_normalising_runs_python_on_aggregated_keys_only(spark, data_dir, name):
    plan = _plan(getattr(tables, name)(spark, f"{data_dir}/sf0.001"))
    # The plan prints top-down: below the last Python step, rows are first aggregated by key.
    below_python = plan[plan.rindex("ArrowEvalPython"):]
    assert "HashAggregate" in below_python


def test_address_and_topic_filters_reach_the_scan(spark, data_dir):
    queue = _plan(tables.read_queue(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(address), EqualTo(address,temperature)]" in queue
    topic = _plan(tables.read_topic(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,kafka.temperature)]" in topic


def test_windowed_maxima_read_only_the_columns_they_use(spark, data_dir):
    plan = _plan(tables.window_max(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<address:string,arrival_ts:timestamp,body_type:string,body_value:string,body_data:binary>" in plan
    assert "seq" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["queue_outages", "sensor_key_variants", "running_max", "sensor_running_max", "implausible_maxima"])
def test_queries_read_their_table_once(spark, data_dir, name):
    frame = getattr(tables, name)(spark, f"{data_dir}/sf0.001")
    frame.collect()
    final = _plan(frame).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1, final
