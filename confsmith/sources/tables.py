"""Declared schemas of the lab tables and a reader that enforces them.

Every job reads through :func:`read_table` so the schema is never inferred
and column pruning / filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()  # wall-clock times without zone, microsecond precision

LAB_HOSTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("cores", T.IntegerType()),
    T.StructField("mem_gb", T.IntegerType()),
    T.StructField("os_image", T.StringType()),
    T.StructField("in_service", T.BooleanType()),
    T.StructField("retired_on", T.DateType()),
])

CONF_ARCHIVES = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("template_set", T.StringType()),
    T.StructField("fetched_at", TS),
    T.StructField("content", T.BinaryType()),
])

TEMPLATE_SLOTS = T.StructType([
    T.StructField("template_set", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("binding", T.StringType()),
    T.StructField("port_offset", T.IntegerType()),
])

SETUP_ANSWERS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("home_dir", T.StringType()),
    T.StructField("login_host", T.StringType()),
    T.StructField("template_set", T.StringType()),
    T.StructField("answered_at", TS),
    T.StructField("received_at", TS),
    T.StructField("master_raw", T.StringType()),
    T.StructField("second_raw", T.StringType()),
    T.StructField("workers_raw", T.StringType()),
    T.StructField("ports_raw", T.StringType()),
])

NODE_FILES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("collected_at", TS),
    T.StructField("loaded_at", TS),
    T.StructField("text", T.StringType()),
])

WORKER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("changed_at", TS),
    T.StructField("received_at", TS),
    T.StructField("action", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("note", T.StringType()),
])

SERVICE_RUNS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("script", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("service", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("began_at", TS),
    T.StructField("ended_at", TS),
    T.StructField("exit_code", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

CONFIG_CHECKS = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("checked_at", TS),
    T.StructField("files", T.ArrayType(T.StructType([
        T.StructField("file_path", T.StringType()), T.StructField("sha256", T.StringType())]))),
])

SCHEMAS: dict[str, T.StructType] = {
    "lab_hosts": LAB_HOSTS,
    "conf_archives": CONF_ARCHIVES,
    "template_slots": TEMPLATE_SLOTS,
    "setup_answers": SETUP_ANSWERS,
    "node_files": NODE_FILES,
    "worker_changes": WORKER_CHANGES,
    "service_runs": SERVICE_RUNS,
    "config_checks": CONFIG_CHECKS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lab table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
