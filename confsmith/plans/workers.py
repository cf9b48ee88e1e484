"""Jobs over the edits to account worker lists (``worker_changes``).

Redelivered changes are exact copies (same change_id); they are removed
inside each account's aggregation with ``array_distinct`` rather than with
a separate shuffle by change_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.text import lines_to_text, terminate
from confsmith.plans.deployments import current_files
from confsmith.sources.tables import read_table


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Changes with action and host trimmed and lower-cased."""
    return changes.select("change_id", "account", "changed_at", "received_at",
                          F.lower(F.trim(F.regexp_replace("action", r"^\s+|\s+\z", ""))).alias("action"),
                          F.lower(F.regexp_replace("host", r"^\s+|\s+\z", "")).alias("host"))


def change_log(changes: DataFrame) -> DataFrame:
    """Per account, its distinct changes ordered by (changed_at, change_id)."""
    n = normalized_changes(changes)
    return (n.groupBy("account")
             .agg(F.sort_array(F.collect_set(F.struct("changed_at", "change_id", "action", "host"))).alias("log")))


def assemble_worker_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each account's worker-change log as one text: 'action host' per line."""
    log = change_log(read_table(spark, root, "worker_changes"))
    return log.select("account", lines_to_text(F.transform(
        "log", lambda c: F.concat(c["action"], F.lit(" "), c["host"]))).alias("text"))


def append_worker_changes(spark: SparkSession, root: str) -> DataFrame:
    """Hadoop workers files extended with hosts added after their collection."""
    cur = current_files(spark, root).filter(
        F.col("path").endswith("/hadoopConf/workers") & F.col("text").isNotNull())
    adds = (normalized_changes(read_table(spark, root, "worker_changes"))
            .filter(F.col("action") == "add")
            .groupBy("account")
            .agg(F.sort_array(F.collect_set(F.struct("changed_at", "change_id", "host"))).alias("adds")))
    j = cur.join(adds, "account", "left")
    later = F.filter(F.coalesce("adds", F.array()), lambda a: a["changed_at"] > F.col("collected_at"))
    hosts = F.transform(later, lambda a: a["host"])
    j = j.withColumn("_h", hosts)
    text = F.when(F.size("_h") == 0, F.col("text")).otherwise(
        F.concat(terminate("text"), lines_to_text("_h")))
    return j.select("snapshot_id", "account", "node", text.alias("text"),
                    F.size("_h").cast("int").alias("n_added"))


def worker_membership(changes: DataFrame) -> DataFrame:
    """Final worker set per account from replaying adds and removes in order.

    For one (account, host) only its own edits matter: it is in the final set
    when some add comes after its last remove, and it entered the set at the
    first such add.  That is a partial-aggregatable ``max``/``min`` per key.
    """
    n = normalized_changes(changes).filter(F.col("action").isin("add", "remove"))
    key = F.struct("changed_at", "change_id")
    per = n.groupBy("account", "host").agg(
        F.max(F.when(F.col("action") == "remove", key)).alias("_last_rm"),
        F.collect_set(F.when(F.col("action") == "add", key)).alias("_adds"))
    after = F.filter("_adds", lambda a: F.col("_last_rm").isNull() | (a > F.col("_last_rm")))
    return (per.withColumn("_after", F.array_min(after))
               .filter(F.col("_after").isNotNull())
               .select("account", "host", F.col("_after.changed_at").alias("added_at")))
