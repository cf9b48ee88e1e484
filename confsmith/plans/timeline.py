"""Which setup version each node held over time, from checksum reports.

A report fits a run if every file it lists has the checksum that the run's
rendering gives.  Reports often lack some files, so each list of paths that
occurs is applied to the account's renderings, and reports meet them by one
digest over that selection: an equi-join, whatever is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.operators.ordered import fill_forward, running_sums, with_bucket
from confsmith.operators.render import render_runs
from confsmith.plans.answers import valid_runs
from confsmith.plans.rendering import catalog_from
from confsmith.session import checkpoint_root
from confsmith.sources.tables import read_table


def _digest(files: Column) -> Column:
    """One digest for a sorted list of (file_path, sha256)."""
    return F.unhex(F.sha2(F.to_json(files), 256))


def rendered_versions(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(account, version, last, files): runs with equal answers are one version, named by the first of them.

    ``version`` and ``last`` are (answered_at, run_id) of the first and the last
    such run; ``files`` holds path and checksum of every file it renders.
    """
    answers = ["account", "home_dir", "template_set", "master", "second", "workers", "port_first"]
    key = F.struct("answered_at", "run_id")
    versions = runs.groupBy(*answers).agg(F.min(key).alias("version"), F.max(key).alias("last"))
    rendered = render_runs(versions.withColumn("run_id", F.col("version.run_id")), catalog)
    files = (rendered.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("file_path", F.sha2("text", 256).alias("sha256")))).alias("files")))
    return versions.join(files, F.col("version.run_id") == F.col("run_id"), "left").select("account", "version", "last", "files")


def shown_versions(checks: DataFrame, versions: DataFrame) -> DataFrame:
    """Checks with ``version``, the earliest that gives all their files; those that fit none are left out."""
    known = F.forall("files", lambda f: f.isNotNull() & f["file_path"].isNotNull() & f["sha256"].isNotNull())
    listed = (checks.filter(F.size("files") > 0).filter(known)
              .select("check_id", "account", "node", "checked_at", F.array_sort(F.array_distinct("files")).alias("files")))
    listed = listed.withColumn("paths", F.transform("files", lambda f: f["file_path"])).withColumn("digest", _digest(F.col("files")))
    chosen = F.filter("files", lambda f: F.array_contains("paths", f["file_path"]))
    offers = (listed.select("account", "paths").distinct().join(versions.select("account", "version", "files"), "account")
              .withColumn("chosen", chosen).filter(F.size("chosen") == F.size("paths"))
              .groupBy("account", _digest(F.col("chosen")).alias("digest")).agg(F.min("version").alias("version")))
    return listed.drop("files", "paths").join(offers, ["account", "digest"]).drop("digest")


def setup_timeline(checks: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per stretch of checks in which a node shows one version, and the node's state today."""
    checkpoint_root(checks.sparkSession)
    versions = rendered_versions(runs, catalog).checkpoint()
    node, order = ["account", "node"], ["checked_at", "check_id"]
    shown = shown_versions(checks, versions).withColumn("run_id", F.col("version.run_id")).drop("version")
    shown = fill_forward(with_bucket(shown, "checked_at"), node, order, {"_before": F.col("run_id")})
    changed = F.col("_before").isNull() | (F.col("_before") != F.col("run_id"))
    stretches = (running_sums(shown, node, order, {"position": changed.cast("int")}).groupBy(*node, "position")
                 .agg(F.first("run_id").alias("run_id"), F.min("checked_at").alias("first_seen"), F.max("checked_at").alias("last_seen"),
                      F.count("*").alias("n_checks")))
    digests = versions.select("account", "version", "last", _digest(F.col("files")).alias("digest"))
    today = digests.groupBy("account").agg(F.max_by("digest", "last").alias("_today"))
    newest = (stretches.groupBy(*node).agg(F.max("position").alias("_n"), F.max_by("run_id", "position").alias("_newest"))
              .join(digests.select(F.col("version.run_id").alias("_newest"), "digest"), "_newest").join(today, "account", "left"))
    state = F.when(F.col("digest") == F.col("_today"), "current").when(F.col("_n") == 1, "never_updated").otherwise("outdated")
    return stretches.join(newest.select(*node, state.alias("node_state")), node).select(
        *node, F.col("position").cast("int").alias("position"), "run_id", "first_seen", "last_seen", "n_checks", "node_state")


def node_setup_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The setup versions that each node held over time, and whether it is current, outdated or was never updated."""
    return setup_timeline(read_table(spark, root, "config_checks"), valid_runs(read_table(spark, root, "setup_answers")), catalog_from(spark, root))
