"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function takes a streaming DataFrame with the table's
schema, an output folder and a checkpoint folder (both on shared storage),
and starts the query.  State lives in Spark's checkpointed state store
(streaming aggregations); outputs go through idempotent per-batch folders
(see :mod:`confsmith.streaming.sink`) or the exactly-once file sink, so a
stopped query restarts from its checkpoint without lost or doubled output.
Each ``final_*`` function reads the current result back as a DataFrame.

Nothing is dropped for lateness: there is no watermark, and per-key state
(one row per account, file or hour) stays bounded by the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from confsmith.functions.text import strip_home
from confsmith.operators.render import render_runs
from confsmith.plans.answers import PARSED_COLUMNS, classify_answers
from confsmith.plans.incremental import with_run_marks
from confsmith.plans.services import uptime_intervals
from confsmith.plans.workers import normalized_changes
from confsmith.session import checkpoint_root
from confsmith.sinks.tables import read_keyed, replace_keys
from confsmith.sources.tables import SERVICE_RUNS, TS
from confsmith.streaming.sink import latest_batch_rows, read_batches, write_batch


def _start(df: DataFrame, name: str, checkpoint: str, fn, mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(mode)
         .option("checkpointLocation", checkpoint).foreachBatch(fn))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


# --------------------------------------------------------------------------
# Setup job on the answer stream
# --------------------------------------------------------------------------

RENDERED_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_applied", T.IntegerType()),
])


def start_configure_clusters_stream(answers: DataFrame, catalog: DataFrame, out_dir: str,
                                    checkpoint_dir: str, available_now: bool = True
                                    ) -> list[StreamingQuery]:
    """Re-render an account's files whenever a newer valid run arrives.

    The latest valid run per account is a streaming ``max`` over
    (answered_at, run_id, parameters), so an older run arriving late never
    replaces a newer one.  Invalid runs go to a quarantine folder through
    the file sink.
    """
    c = classify_answers(answers)
    order = ["answered_at", "run_id"] + [x for x in PARSED_COLUMNS if x not in ("answered_at", "run_id")]
    latest = (c.filter(F.col("valid")).groupBy("account")
               .agg(F.max(F.struct(*order)).alias("r")))

    def render_batch(batch: DataFrame, batch_id: int) -> None:
        runs = batch.select("r.*")
        write_batch(with_run_marks(render_runs(runs, catalog), runs), f"{out_dir}/rendered", batch_id)

    q1 = _start(latest, "configure_clusters_stream", f"{checkpoint_dir}/rendered", render_batch,
                available_now=available_now)
    quarantine = (c.filter(~F.col("valid"))
                   .select("run_id", "account", "reason", "master_raw", "second_raw", "workers_raw", "ports_raw"))
    w = (quarantine.writeStream.queryName("setup_quarantine_stream").outputMode("append")
         .option("checkpointLocation", f"{checkpoint_dir}/quarantine").format("parquet"))
    w = w.trigger(availableNow=True) if available_now else w
    q2 = w.start(f"{out_dir}/quarantine")
    return [q1, q2]


def final_configure_clusters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current rendered files: every account's files from its latest batch."""
    rows = read_batches(spark, f"{out_dir}/rendered", RENDERED_SCHEMA)
    return latest_batch_rows(rows, ["account"]).filter("file_path is not null")


# --------------------------------------------------------------------------
# Worker membership from the stream of edits
# --------------------------------------------------------------------------

MEMBERSHIP_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("last_remove", T.StructType([T.StructField("changed_at", TS),
                                                T.StructField("change_id", T.LongType())])),
    T.StructField("adds", T.ArrayType(T.StructType([T.StructField("changed_at", TS),
                                                      T.StructField("change_id", T.LongType())]))),
])


def start_worker_membership_stream(changes: DataFrame, out_dir: str, checkpoint_dir: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep per (account, host) the last removal and the set of additions.

    Both are idempotent under redelivery (``max`` and a set), and a late
    edit lands in its place because membership is decided from the order
    keys, not from arrival order.
    """
    n = normalized_changes(changes).filter(F.col("action").isin("add", "remove"))
    key = F.struct("changed_at", "change_id")
    agg = n.groupBy("account", "host").agg(
        F.max(F.when(F.col("action") == "remove", key)).alias("last_remove"),
        F.collect_set(F.when(F.col("action") == "add", key)).alias("adds"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/membership", batch_id)

    return _start(agg, "worker_membership_stream", checkpoint_dir, write, available_now=available_now)


def final_worker_membership(spark: SparkSession, out_dir: str) -> DataFrame:
    st = latest_batch_rows(read_batches(spark, f"{out_dir}/membership", MEMBERSHIP_SCHEMA),
                           ["account", "host"])
    after = F.filter("adds", lambda a: F.col("last_remove").isNull() | (a > F.col("last_remove")))
    return (st.withColumn("_first", F.array_min(after)).filter(F.col("_first").isNotNull())
              .select("account", "host", F.col("_first.changed_at").alias("added_at")))


# --------------------------------------------------------------------------
# Hourly setup activity
# --------------------------------------------------------------------------

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", TS),
    T.StructField("n_runs", T.LongType()),
    T.StructField("n_valid", T.LongType()),
])


def start_setup_activity_windows_stream(answers: DataFrame, out_dir: str, checkpoint_dir: str,
                                        available_now: bool = True) -> StreamingQuery:
    """Hourly tumbling windows on answered_at; late answers update their own hour."""
    c = classify_answers(answers)
    agg = (c.groupBy(F.window("answered_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.sum(F.col("valid").cast("long")).alias("n_valid"))
            .select(F.col("w.start").alias("window_start"), "n_runs", "n_valid"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/windows", batch_id)

    return _start(agg, "setup_activity_windows_stream", checkpoint_dir, write, available_now=available_now)


def final_setup_activity_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_batch_rows(read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA), ["window_start"])


# --------------------------------------------------------------------------
# Drift alerts
# --------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("first", T.StructType([T.StructField("collected_at", TS),
                                          T.StructField("snapshot_id", T.LongType())])),
])


def start_drift_alerts_stream(files: DataFrame, expected: DataFrame, out_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """One alert per file: its earliest snapshot that is unreadable or differs.

    ``expected`` (account, file_path, expected) is a fixed batch table joined
    to the stream; the alert is a streaming ``min`` per file, so duplicate
    and late snapshots can only move it earlier.
    """
    checkpoint_root(files.sparkSession)
    f = files.withColumn("file_path", strip_home("path", "account"))
    j = f.join(expected, ["account", "file_path"])
    bad = j.filter(F.col("text").isNull() | (F.col("text") != F.col("expected")))
    agg = bad.groupBy("account", "node", "path").agg(F.min(F.struct("collected_at", "snapshot_id")).alias("first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only accounts with a new or earlier alert are rewritten, so a replayed batch changes nothing.
        stored = read_keyed(batch.sparkSession, f"{out_dir}/alerts", ALERT_SCHEMA)
        batch = batch.select("account", "node", "path", "first").checkpoint()
        changed = batch.join(stored, ["account", "node", "path", "first"], "left_anti").select("account").distinct()
        merged = (stored.unionByName(batch).join(changed, "account", "left_semi")
                  .groupBy("account", "node", "path").agg(F.min("first").alias("first")).checkpoint())
        if not merged.isEmpty():
            replace_keys(batch.sparkSession, f"{out_dir}/alerts", merged, "account", ALERT_SCHEMA)

    return _start(agg, "drift_alerts_stream", checkpoint_dir, write, available_now=available_now)


def final_drift_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    st = read_keyed(spark, f"{out_dir}/alerts", ALERT_SCHEMA)
    return st.select("account", "node", "path", F.col("first.snapshot_id").alias("alert_snapshot_id"),
                     F.col("first.collected_at").alias("collected_at"))


# --------------------------------------------------------------------------
# Cluster up/down state
# --------------------------------------------------------------------------

STEP_STORE_SCHEMA = T.StructType(list(SERVICE_RUNS.fields) + [
    T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])

STATE_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("is_up", T.BooleanType()),
    T.StructField("since", TS),
])


def account_state(steps: DataFrame) -> DataFrame:
    """Per account: is the cluster up now, and since when (or since last down)."""
    iv = uptime_intervals(steps)
    per = iv.groupBy("account").agg(
        F.max(F.when(F.col("down_at").isNull(), F.col("up_at"))).alias("_open"),
        F.max("down_at").alias("_last_down"))
    accounts = steps.select("account").distinct()
    j = accounts.join(per, "account", "left")
    return j.select("account", F.col("_open").isNotNull().alias("is_up"),
                    F.coalesce("_open", "_last_down").alias("since"))


STEP_BUCKETS = 16


def start_service_state_stream(steps: DataFrame, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True, buckets: int = STEP_BUCKETS) -> StreamingQuery:
    """Recompute the state of the accounts touched by each micro-batch.

    Steps are stored per batch (idempotently) and partitioned by a hash
    bucket of the account; each batch re-reads only the buckets of the
    accounts it touches (partition pruning), takes their full step history
    with a semi-join and rewrites their state, so steps arriving out of
    order are always placed correctly.  ``buckets`` trades pruning against
    file count: with small batches over a large history use more.
    """
    spark = steps.sparkSession
    bucket = F.pmod(F.xxhash64("account"), F.lit(buckets)).cast("int")

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket")
              .parquet(f"{out_dir}/steps/batch_id={batch_id}"))
        touched = batch.select("account").distinct()
        hit = [r[0] for r in touched.select(bucket.alias("b")).distinct().collect()]
        if not hit:
            return
        stored = spark.read.schema(STEP_STORE_SCHEMA).parquet(f"{out_dir}/steps")
        history = (stored.filter(F.col("bucket").isin(hit)).drop("batch_id", "bucket")
                         .join(touched, "account", "left_semi").dropDuplicates(["entry_id"]))
        write_batch(account_state(history), f"{out_dir}/state", batch_id)

    return _start(steps, "service_state_stream", checkpoint_dir, process, mode="append",
                  available_now=available_now)


def final_service_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_batch_rows(read_batches(spark, f"{out_dir}/state", STATE_SCHEMA), ["account"])
