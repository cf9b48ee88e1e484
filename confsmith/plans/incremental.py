"""Incremental setup: keep a stored table of rendered files up to date.

The stored table is partitioned by account (one folder each).  A merge
renders only accounts whose latest valid run differs from the stored one
(or that are new) and overwrites just their folders; accounts without a
valid run keep their stored rows.  A second merge finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsmith.operators.latest import latest_wide_rows
from confsmith.operators.render import render_runs
from confsmith.plans.answers import latest_valid_runs, param_history, rejected_runs, valid_runs
from confsmith.plans.rendering import catalog_from
from confsmith.sources.archives import broken_archives
from confsmith.sinks.tables import (changed_keys, merge_by_key, read_keyed, read_table_or_empty, replace_keys,
                                    write_account_folders, write_table)
from confsmith.session import checkpoint_root
from confsmith.sources.tables import read_table

RENDERED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_applied", T.IntegerType()),
    T.StructField("account", T.StringType()),
])
RENDERED_COLUMNS = ["account", "file_path", "run_id", "text", "n_applied"]


def read_rendered(spark: SparkSession, path: str) -> DataFrame:
    """The stored files, without the rows that only mark which run an account is at."""
    return read_table_or_empty(spark, path, RENDERED_SCHEMA).select(*RENDERED_COLUMNS).filter("file_path is not null")


def with_run_marks(rendered: DataFrame, runs: DataFrame) -> DataFrame:
    """Rendered files and, for each run, a row without a file.

    The mark replaces an account's old files also when its new run renders none.
    """
    marks = runs.select("account", "run_id")
    return rendered.select(*RENDERED_COLUMNS).unionByName(marks, allowMissingColumns=True)


def merge_rendered(spark: SparkSession, root: str, stored_path: str,
                   answers: DataFrame | None = None) -> DataFrame:
    """Bring the stored rendered-files table up to date; return it afterwards."""
    answers = answers if answers is not None else read_table(spark, root, "setup_answers")
    latest = latest_valid_runs(answers)
    checkpoint_root(spark)
    stored = read_table_or_empty(spark, stored_path, RENDERED_SCHEMA)
    # Checkpointing the changed keys cuts the stored table out of the lineage
    # of what is written back to the same folder.
    todo = changed_keys(latest, stored, "account", "run_id").checkpoint()
    if todo.limit(1).count():
        runs = latest.join(todo, "account", "left_semi")
        fresh = render_runs(runs, catalog_from(spark, root)).select(*RENDERED_COLUMNS)
        merge_by_key(spark, stored_path, with_run_marks(fresh, runs), "account")
    return read_rendered(spark, stored_path)


def run_setup_job(spark: SparkSession, root: str, out_dir: str) -> None:
    """The full setup job: quarantine invalid runs, report unreadable template
    archives, and write each account's rendered files to its own folder."""
    answers = read_table(spark, root, "setup_answers")
    write_table(rejected_runs(answers), f"{out_dir}/quarantine")
    write_table(broken_archives(read_table(spark, root, "conf_archives")), f"{out_dir}/broken_archives")
    rendered = render_runs(latest_valid_runs(answers), catalog_from(spark, root))
    write_account_folders(rendered.select(*RENDERED_COLUMNS), f"{out_dir}/accounts")


def configure_clusters_merge(spark: SparkSession, root: str, stored_path: str) -> DataFrame:
    """Merge the current answers into the stored table at ``stored_path``."""
    return merge_rendered(spark, root, stored_path).select(*RENDERED_COLUMNS)


# --------------------------------------------------------------------------
# Stored tables kept current by merge (folders by hash of the account)
# --------------------------------------------------------------------------

SNAPSHOT_ID_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()), T.StructField("node", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("snapshot_id", T.LongType())])
SNAPSHOT_SCHEMA = T.StructType([
    *SNAPSHOT_ID_SCHEMA.fields, T.StructField("collected_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()), T.StructField("n_snapshots", T.LongType())])


def merge_latest_snapshots(spark: SparkSession, new_files: DataFrame, stored_dir: str) -> DataFrame:
    """Merge newly loaded node_files rows into the stored latest-snapshot table.

    Two stores: ``latest`` (the current row of every (account, node, path) with
    its snapshot count) and ``snapshot_ids`` (the distinct snapshot ids seen,
    so a redelivered copy is never counted twice).  Only the accounts in
    ``new_files`` are recomputed; rerunning the same merge gives the same tables.
    """
    checkpoint_root(spark)
    key, ids_path, latest_path = ["account", "node", "path"], f"{stored_dir}/snapshot_ids", f"{stored_dir}/latest"
    new = new_files.select(*SNAPSHOT_SCHEMA.names[:-1])
    touched = new.select("account").distinct()
    old_ids = read_keyed(spark, ids_path, SNAPSHOT_ID_SCHEMA).join(touched, "account", "left_semi")
    ids = old_ids.unionByName(new.select(*SNAPSHOT_ID_SCHEMA.names)).distinct().checkpoint()
    old_latest = read_keyed(spark, latest_path, SNAPSHOT_SCHEMA).join(touched, "account", "left_semi")
    latest = latest_wide_rows(old_latest.drop("n_snapshots").unionByName(new), key, ["collected_at", "snapshot_id"])
    counts = ids.groupBy(*key).agg(F.count(F.lit(1)).alias("n_snapshots"))
    replace_keys(spark, latest_path, latest.join(counts, key), "account", SNAPSHOT_SCHEMA)
    replace_keys(spark, ids_path, ids, "account", SNAPSHOT_ID_SCHEMA)
    return read_keyed(spark, latest_path, SNAPSHOT_SCHEMA)


def merge_param_history(spark: SparkSession, new_answers: DataFrame, stored_dir: str) -> DataFrame:
    """Merge new setup answers into the stored versioned parameter history.

    Stores: ``runs`` holds the valid runs seen so far, ``history`` the versions
    derived from them.  The accounts with new answers are recomputed from their
    stored runs plus the new ones (late answers land in their place).
    """
    checkpoint_root(spark)
    runs_path, hist_path = f"{stored_dir}/runs", f"{stored_dir}/history"
    new_valid = valid_runs(new_answers)
    touched = new_answers.select("account").distinct()
    stored_runs = read_keyed(spark, runs_path, new_valid.schema).join(touched, "account", "left_semi")
    runs = stored_runs.unionByName(new_valid).dropDuplicates(["run_id"]).checkpoint()
    history = param_history(runs)
    replace_keys(spark, hist_path, history, "account", history.schema)
    replace_keys(spark, runs_path, runs, "account", new_valid.schema)
    return read_keyed(spark, hist_path, history.schema)
