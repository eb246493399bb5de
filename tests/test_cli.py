"""The command line runs a named query and the queue job."""

from __future__ import annotations

from heatwindow.__main__ import main


def test_query_and_queue_job(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    main(["query", "window_max", folder, f"{scratch}/windows"])
    main([
        "queue-job", "--source", f"{folder}/{{queue_messages.parquet}}", "--checkpoint", f"{scratch}/ck",
        "--rejects", f"{scratch}/rejects", "--destination", f"{scratch}/max", "--until-drained",
    ])
    windows = spark.read.parquet(f"{scratch}/windows").count()
    published = spark.read.parquet(f"{scratch}/max").count()
    # The stream leaves the last window open; the batch query closes it.
    assert windows == published + 1


def test_topic_job_in_update_mode(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    main([
        "topic-job", "--source", f"{folder}/{{topic_records.parquet}}", "--checkpoint", f"{scratch}/ck",
        "--rejects", f"{scratch}/rejects", "--destination", f"{scratch}/max", "--updates", "--until-drained",
    ])
    main(["query", "keyed_window_max", folder, f"{scratch}/windows"])
    # Every window of the batch maximum got at least one update.
    updated = spark.read.parquet(f"{scratch}/max").select("key").distinct().count()
    assert updated == spark.read.parquet(f"{scratch}/windows").count()
    assert spark.read.parquet(f"{scratch}/rejects").count() > 0
