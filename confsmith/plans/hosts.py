"""Jobs over the hosts and ports of the accounts' current clusters.

An account's current cluster is its latest valid run: master, second and
workers on ports ``port_first .. port_first + 15``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.operators.components import connected_components
from confsmith.operators.joins import join_small
from confsmith.plans.answers import latest_valid_runs, valid_runs
from confsmith.sources.tables import read_table

PORT_SPAN = 16  # ports per cluster: port_first .. port_first + 15
# The lab port range is cut into 25-port blocks [30000 + 25k, 30024 + 25k], k = 0..1199.
LAB_PORT_BASE = 30000
BLOCK_SIZE = 25
N_BLOCKS = 1200


def role_rows(runs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., host, role) for every host a run names; workers may repeat."""
    roles = F.concat(
        F.array(F.struct(F.col("master").alias("host"), F.lit("master").alias("role")),
                F.struct(F.col("second").alias("host"), F.lit("second").alias("role"))),
        F.transform("workers", lambda w: F.struct(w.alias("host"), F.lit("worker").alias("role"))))
    return runs.select(*keys, F.explode(roles).alias("r")).select(
        *keys, F.col("r.host").alias("host"), F.col("r.role").alias("role"))


def current_clusters(spark: SparkSession, root: str) -> DataFrame:
    return latest_valid_runs(read_table(spark, root, "setup_answers")).select(
        "account", "master", "second", "workers", "port_first")


def account_hosts(spark: SparkSession, root: str) -> DataFrame:
    """(account, host, port_first) for each distinct host of a current cluster."""
    c = current_clusters(spark, root)
    return role_rows(c, ["account", "port_first"]).select("account", "host", "port_first").distinct()


def port_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts sharing a host with overlapping port blocks.

    A range join: blocks overlap only when the first ports differ by at
    most 15, so both sides carry a port bucket of width 16 and the right
    side is copied to the neighbouring buckets.  The join is on (host,
    bucket), which emits only near pairs instead of every pair on a host.
    """
    ah = account_hosts(spark, root).withColumn("bucket", F.floor(F.col("port_first") / PORT_SPAN))
    left = ah.select(F.col("account").alias("account_a"), "host", "bucket",
                     F.col("port_first").alias("pa"))
    right = ah.select(F.col("account").alias("account_b"), "host",
                      F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
                      F.col("port_first").alias("pb"))
    pairs = (left.join(right, ["host", "bucket"])
                 .filter((F.col("account_a") < F.col("account_b"))
                         & (F.abs(F.col("pa") - F.col("pb")) < PORT_SPAN)))
    return (pairs.groupBy("account_a", "account_b")
                 .agg(F.sort_array(F.collect_set("host")).alias("shared_hosts"),
                      F.first(PORT_SPAN - F.abs(F.col("pa") - F.col("pb"))).cast("int").alias("n_ports")))


def shared_host_load(spark: SparkSession, root: str) -> DataFrame:
    """Per host: how many current clusters use it as master, second, worker."""
    r = role_rows(current_clusters(spark, root), ["account"]).distinct()
    load = (r.groupBy("host")
             .agg(F.sum((F.col("role") == "master").cast("long")).alias("n_master"),
                  F.sum((F.col("role") == "second").cast("long")).alias("n_second"),
                  F.sum((F.col("role") == "worker").cast("long")).alias("n_worker"),
                  F.countDistinct("account").alias("n_accounts")))
    inv = read_table(spark, root, "lab_hosts").select("host", F.lit(True).alias("in_inventory"))
    return (join_small(load, inv, ["host"], how="left")
            .select("host", "n_master", "n_second", "n_worker", "n_accounts",
                    F.coalesce("in_inventory", F.lit(False)).alias("in_inventory")))


def unknown_or_retired_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs naming hosts missing from the inventory or out of service."""
    runs = valid_runs(read_table(spark, root, "setup_answers"))
    r = (role_rows(runs, ["run_id"]).groupBy("run_id", "host")
         .agg(F.sort_array(F.collect_set("role")).alias("roles")))
    inv = read_table(spark, root, "lab_hosts").select("host", "in_service")
    j = join_small(r, inv, ["host"], how="left")
    status = (F.when(F.col("in_service").isNull(), F.lit("unknown"))
               .when(~F.col("in_service"), F.lit("retired")))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
             .select("run_id", "host", "status", "roles"))


def occupied_blocks(spark: SparkSession, root: str) -> DataFrame:
    """(host, k): lab blocks touched by some current cluster on that host."""
    ah = account_hosts(spark, root)
    lo = F.floor((F.col("port_first") - LAB_PORT_BASE) / BLOCK_SIZE)
    hi = F.floor((F.col("port_first") + PORT_SPAN - 1 - LAB_PORT_BASE) / BLOCK_SIZE)
    lo_c, hi_c = F.greatest(lo, F.lit(0)), F.least(hi, F.lit(N_BLOCKS - 1))
    return (ah.filter(hi >= 0).filter(lo <= N_BLOCKS - 1)
              .select("host", F.explode(F.sequence(lo_c, hi_c)).alias("k")).distinct())


def free_port_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Per in-service lab host, the 25-port blocks no current cluster uses."""
    hosts = read_table(spark, root, "lab_hosts").filter(F.col("in_service")).select("host")
    grid = hosts.select("host", F.explode(F.sequence(F.lit(0), F.lit(N_BLOCKS - 1))).alias("k"))
    free = grid.join(occupied_blocks(spark, root), ["host", "k"], "left_anti")
    first = (F.lit(LAB_PORT_BASE) + F.col("k") * BLOCK_SIZE).cast("int")
    return free.select("host", first.alias("block_first"), (first + BLOCK_SIZE - 1).cast("int").alias("block_last"))


def host_cluster_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of hosts linked by sharing a current cluster."""
    edges = account_hosts(spark, root).select(F.col("account").alias("group"), F.col("host").alias("node"))
    comp = connected_components(spark, edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "component").select(F.col("node").alias("host"), "component", "size")
