"""Helpers to compare a job's DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib

import duckdb

TABLES = ["lab_hosts", "conf_archives", "template_slots", "setup_answers", "node_files",
          "worker_changes", "service_runs", "documents", "conversations", "customer"]
PLAN_MODULES = ["answers", "deployments", "hosts", "rendering", "services", "workers",
                "templates", "approx", "models", "anomalies", "reassign"]


def job(name: str):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(f"confsmith.plans.{mod}")
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def has_job(name: str) -> bool:
    try:
        job(name)
        return True
    except KeyError:
        return False


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(spark, root: str, name: str):
    df = job(name)(spark, root)
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark, root: str, name: str, sql: str) -> str | None:
    scols, srows = spark_rows(spark, root, name)
    dcols, drows = duckdb_rows(root, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = norm_rows(srows), norm_rows(drows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return (f"rows differ: spark={len(a)} duckdb={len(b)}\n only spark: {only_s}\n only duckdb: {only_d}")
