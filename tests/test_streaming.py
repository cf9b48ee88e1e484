"""Streaming jobs: stop half-way, restart from the checkpoint, end at the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from confsmith.plans import answers, rendering
from confsmith.plans.deployments import drift_alerts, rendered_latest
from confsmith.plans.workers import worker_membership
from confsmith.sources.tables import SCHEMAS, read_table
from confsmith.streaming import jobs
from tests.compare import norm_rows


def chunks(spark, root, table, order_col, n=4):
    df = read_table(spark, root, table)
    lo, hi = df.agg(F.min(F.unix_micros(F.col(order_col).cast("timestamp"))),
                    F.max(F.unix_micros(F.col(order_col).cast("timestamp")))).first()
    width = (hi - lo) // n + 1
    c = F.floor((F.unix_micros(F.col(order_col).cast("timestamp")) - lo) / width)
    return [df.filter(c == i) for i in range(n)]


def same(a, b):
    assert norm_rows([tuple(r) for r in a.collect()]) == norm_rows([tuple(r) for r in b.collect()])


def run_in_two_parts(spark, root, table, order_col, start):
    src_dir = tempfile.mkdtemp(prefix="confsmith-src-")
    out, ck = tempfile.mkdtemp(prefix="confsmith-out-"), tempfile.mkdtemp(prefix="confsmith-ck-")
    parts = chunks(spark, root, table, order_col)
    stream = (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src_dir))
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(src_dir, f"chunk={i}"))
    for q in start(stream, out, ck):
        q.awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(os.path.join(src_dir, f"chunk={i}"))
    for q in start(stream, out, ck):
        q.awaitTermination()
    return out


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_configure_clusters_stream_restarts(spark, root):
    catalog = rendering.catalog_from(spark, root)
    out = run_in_two_parts(spark, root, "setup_answers", "received_at",
                           lambda s, o, c: jobs.start_configure_clusters_stream(s, catalog, o, c))
    same(jobs.final_configure_clusters(spark, out).select("account", "file_path", "run_id", "text", "n_applied"),
         rendering.configure_clusters(spark, root))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    same(quarantine, answers.reject_setup_answers(spark, root))


def test_worker_membership_stream_restarts(spark, root):
    out = run_in_two_parts(spark, root, "worker_changes", "received_at",
                           lambda s, o, c: [jobs.start_worker_membership_stream(s, o, c)])
    same(jobs.final_worker_membership(spark, out), worker_membership(read_table(spark, root, "worker_changes")))


def test_service_state_stream_restarts(spark, root):
    out = run_in_two_parts(spark, root, "service_runs", "began_at", lambda s, o, c: [jobs.start_service_state_stream(s, o, c)])
    same(jobs.final_service_state(spark, out), jobs.account_state(read_table(spark, root, "service_runs")))


def test_drift_alerts_stream_restarts(spark, root):
    expected = rendered_latest(spark, root).select("account", "file_path", F.col("text").alias("expected"))
    expected = spark.createDataFrame(expected.collect(), expected.schema)
    out = run_in_two_parts(spark, root, "node_files", "loaded_at",
                           lambda s, o, c: [jobs.start_drift_alerts_stream(s, expected, o, c)])
    same(jobs.final_drift_alerts(spark, out), drift_alerts(spark, root))


def test_windows_stream_restarts(spark, root):
    out = run_in_two_parts(spark, root, "setup_answers", "received_at",
                           lambda s, o, c: [jobs.start_setup_activity_windows_stream(s, o, c)])
    c = answers.classify_answers(read_table(spark, root, "setup_answers"))
    batch = (c.groupBy(F.date_trunc("hour", "answered_at").cast(c.schema["answered_at"].dataType)
                       .alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n_runs"), F.sum(F.col("valid").cast("long")).alias("n_valid")))
    same(jobs.final_setup_activity_windows(spark, out), batch)


def test_replayed_batch_overwrites_its_folder(spark):
    from confsmith.streaming.sink import read_batches, write_batch
    folder = tempfile.mkdtemp(prefix="confsmith-sink-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    write_batch(df, folder, 3)
    write_batch(df, folder, 3)  # the same batch replayed after a restart
    assert read_batches(spark, folder, df.schema).count() == 1


def test_compacted_batches_read_like_the_folders(spark):
    from confsmith.streaming.sink import compact_batches, latest_batch_rows, read_batches, write_batch
    folder = tempfile.mkdtemp(prefix="confsmith-compact-")
    schema = "k string, v int"
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), folder, 0)
    write_batch(spark.createDataFrame([("a", 2)], schema), folder, 1)
    st = spark.createDataFrame([], schema).schema
    out = os.path.join(tempfile.mkdtemp(prefix="confsmith-compacted-"), "t")
    compacted = compact_batches(spark, folder, st, ["k"], out)
    want = sorted(map(tuple, latest_batch_rows(read_batches(spark, folder, st), ["k"]).collect()))
    assert sorted(map(tuple, compacted.drop("batch_id").collect())) == want
    assert {r[0] for r in compacted.select("batch_id").distinct().collect()} == {1}
