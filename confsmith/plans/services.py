"""Jobs over the steps of the cluster start and stop scripts (``service_runs``).

A script run is a maximal stretch of one account's steps with the same
script value, in (began_at, entry_id) order.  Uptime intervals are derived
without a per-account state loop: only successful start runs and stop runs
matter, an interval opens at a successful start whose previous such event
is a stop (or nothing), and it closes at the first stop after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsmith.operators.ordered import fill_backward, fill_forward, running_sums, scan, with_bucket
from confsmith.plans.answers import classify_answers, latest_valid_runs
from confsmith.sources.tables import read_table

START_ORDER = ["dfs", "yarn", "spark"]
STOP_ORDER = ["spark", "yarn", "dfs"]


ORDER = ["began_at", "entry_id"]


def script_runs(steps: DataFrame) -> DataFrame:
    """One row per script run with its ordered services and outcome.

    The run boundaries come from bucketed ordered scans (previous step's
    script, then a running count of boundaries), so an account with very
    many steps is spread over many tasks.
    """
    d = fill_forward(with_bucket(steps, "began_at"), ["account"], ORDER, {"_prev": F.col("script")})
    new = F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("script")), 1).otherwise(0)
    runs = running_sums(d, ["account"], ORDER, {"_rid": new})
    return (runs.groupBy("account", "_rid")
                .agg(F.first("script").alias("script"),
                     F.sort_array(F.collect_list(F.struct("began_at", "entry_id", "service"))).alias("_s"),
                     F.min("began_at").alias("first_began"),
                     F.max("began_at").alias("last_began"),
                     F.bool_and(F.coalesce(F.col("exit_code") == 0, F.lit(False))).alias("all_ok"))
                .select("account", F.col("_rid").alias("run_no"), "script",
                        F.col("_s")[0]["entry_id"].alias("first_entry_id"),
                        F.transform("_s", lambda s: s["service"]).alias("services"),
                        "first_began", "last_began", "all_ok"))


def uptime_intervals(steps: DataFrame) -> DataFrame:
    """(account, up_at, down_at) from successful starts to the next stop."""
    runs = script_runs(steps)
    ev = runs.filter(((F.col("script") == "start") & F.col("all_ok")) | (F.col("script") == "stop"))
    order = ["first_began", "run_no"]
    ev = scan(with_bucket(ev, "first_began"), ["account"], order,
              forward={"_prev": F.col("script")},
              backward={"down_at": F.when(F.col("script") == "stop", F.col("first_began"))})
    opened = ev.filter((F.col("script") == "start") & (F.col("_prev").isNull() | (F.col("_prev") == "stop")))
    return opened.select("account", F.col("last_began").alias("up_at"), "down_at")


def start_stop_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Script runs whose services are missing or out of the required order."""
    runs = script_runs(read_table(spark, root, "service_runs"))
    required = F.when(F.col("script") == "start", F.array(*map(F.lit, START_ORDER))).otherwise(
        F.array(*map(F.lit, STOP_ORDER)))
    missing = F.size(F.array_except(required, F.col("services"))) > 0
    return (runs.filter(F.col("services") != required)
                .select("account", "script", "first_entry_id", "services",
                        F.when(missing, F.lit("missing")).otherwise(F.lit("order")).alias("problem")))


def cluster_uptime_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals during which each account's cluster was up."""
    return uptime_intervals(read_table(spark, root, "service_runs"))


def stale_running_config(spark: SparkSession, root: str) -> DataFrame:
    """Clusters still up on configuration older than the latest valid answers."""
    open_iv = uptime_intervals(read_table(spark, root, "service_runs")).filter(F.col("down_at").isNull())
    latest = latest_valid_runs(read_table(spark, root, "setup_answers")).select(
        "account", F.col("run_id").alias("latest_run_id"), "answered_at")
    return (open_iv.join(latest, "account").filter(F.col("answered_at") > F.col("up_at"))
                   .select("account", "up_at", "latest_run_id", "answered_at"))


def format_while_running(spark: SparkSession, root: str) -> DataFrame:
    """Setup runs answered while the account's cluster was up.

    An as-of lookup: intervals and runs are merged in time order per account
    and each run takes the latest interval start at or before it (intervals
    of one account never overlap), so no run is paired with every interval.
    """
    iv = uptime_intervals(read_table(spark, root, "service_runs"))
    runs = read_table(spark, root, "setup_answers").select("run_id", "account", "answered_at")
    ts = iv.schema["up_at"].dataType
    events = (iv.select("account", F.col("up_at").alias("t"), F.lit(0).alias("kind"),
                        F.lit(None).cast("long").alias("run_id"), "up_at", "down_at")
                .unionByName(runs.select("account", F.col("answered_at").alias("t"), F.lit(1).alias("kind"),
                                         "run_id", F.lit(None).cast(ts).alias("up_at"),
                                         F.lit(None).cast(ts).alias("down_at"))))
    asof = fill_forward(with_bucket(events, "t"), ["account"], ["t", "kind", "run_id"],
                        {"_iv": F.when(F.col("kind") == 0, F.struct("up_at", "down_at"))}, inclusive=True)
    asof = asof.filter(F.col("kind") == 1)
    inside = F.col("_iv").isNotNull() & (F.col("_iv.down_at").isNull() | (F.col("t") < F.col("_iv.down_at")))
    return asof.filter(inside).select("run_id", "account", F.col("t").alias("answered_at"),
                                      F.col("_iv.up_at").alias("up_at"))


def service_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily failure rate of start steps per service."""
    s = read_table(spark, root, "service_runs").filter(F.col("script") == "start")
    out = (s.groupBy(F.to_date("began_at").alias("day"), "service")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 F.sum(F.coalesce((F.col("exit_code") != 0).cast("long"), F.lit(0))).alias("n_failed"),
                 F.sum(F.col("exit_code").isNull().cast("long")).alias("n_hung")))
    return out.withColumn("failure_rate", F.col("n_failed") / F.col("n_steps"))


def failing_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Master nodes ranked by failed start steps, with their top first error line."""
    s = (read_table(spark, root, "service_runs")
         .filter((F.col("script") == "start") & F.col("exit_code").isNotNull() & (F.col("exit_code") != 0))
         .select("node", "account", F.substring_index("message", "\n", 1).alias("first_line")))
    per = s.groupBy("node").agg(F.count(F.lit(1)).alias("n_failed"),
                                F.countDistinct("account").alias("n_accounts"))
    errs = (s.filter(F.col("first_line").isNotNull()).groupBy("node", "first_line")
             .agg(F.count(F.lit(1)).alias("c")))
    top = (errs.withColumn("_rn", F.row_number().over(
               Window.partitionBy("node").orderBy(F.col("c").desc(), F.col("first_line").asc())))
               .filter(F.col("_rn") == 1).select("node", F.col("first_line").alias("top_error")))
    j = per.join(top, "node", "left")
    # One row per node: the ranking window sees only the per-node summary.
    rank = F.row_number().over(Window.orderBy(F.col("n_failed").desc(), F.col("node").asc()))
    return j.select("node", "n_failed", "n_accounts", "top_error", rank.cast("int").alias("rank"))


def unfinished_service_runs(spark: SparkSession, root: str) -> DataFrame:
    """Steps that never returned, with the account's next step."""
    s = read_table(spark, root, "service_runs").select(
        "entry_id", "account", "script", "service", "began_at", "ended_at")
    nxt = fill_backward(with_bucket(s, "began_at"), ["account"], ORDER,
                        {"followed_by_entry_id": F.col("entry_id")})
    return (nxt.filter(F.col("ended_at").isNull())
               .select("entry_id", "account", "script", "service", "began_at", "followed_by_entry_id"))


def failures_after_drift(spark: SparkSession, root: str) -> DataFrame:
    """Start failure rates of accounts with and without drifted files."""
    from confsmith.plans.deployments import drift_status
    drift = (drift_status(spark, root).groupBy("account")
             .agg(F.max(F.col("status").isin("differs", "unreadable")).alias("has_drift")))
    steps = (read_table(spark, root, "service_runs").filter(F.col("script") == "start")
             .groupBy("account")
             .agg(F.count(F.lit(1)).alias("n_start_steps"),
                  F.sum((F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).cast("long")).alias("n_failed")))
    return (drift.join(steps, "account").groupBy("has_drift")
                 .agg(F.count(F.lit(1)).alias("n_accounts"),
                      F.sum("n_start_steps").alias("n_start_steps"),
                      F.sum("n_failed").alias("n_failed"))
                 .withColumn("failure_rate", F.col("n_failed") / F.col("n_start_steps")))


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per account across setup, deployment and service tables.

    Each table is reduced per account first (partial aggregation), then the
    four summaries are unioned and folded with one more aggregation; no
    full outer join chain.
    """
    zero = F.lit(0).cast("long")
    ans = (classify_answers(read_table(spark, root, "setup_answers"))
           .groupBy("account").agg(F.count(F.lit(1)).alias("n_runs"),
                                   F.sum(F.col("valid").cast("long")).alias("n_valid"),
                                   F.max("answered_at").alias("t"))
           .select("account", "n_runs", "n_valid", zero.alias("n_files"), zero.alias("n_changes"),
                   zero.alias("n_start_failures"), "t"))
    files = (read_table(spark, root, "node_files").select("account", "node", "path", "collected_at")
             .groupBy("account").agg(F.count_distinct("node", "path").alias("n_files"),
                                     F.max("collected_at").alias("t"))
             .select("account", zero.alias("n_runs"), zero.alias("n_valid"), "n_files",
                     zero.alias("n_changes"), zero.alias("n_start_failures"), "t"))
    changes = (read_table(spark, root, "worker_changes").select("account", "change_id", "changed_at")
               .groupBy("account").agg(F.countDistinct("change_id").alias("n_changes"),
                                       F.max("changed_at").alias("t"))
               .select("account", zero.alias("n_runs"), zero.alias("n_valid"), zero.alias("n_files"),
                       "n_changes", zero.alias("n_start_failures"), "t"))
    fails = ((F.col("script") == "start") & F.col("exit_code").isNotNull() & (F.col("exit_code") != 0))
    svc = (read_table(spark, root, "service_runs")
           .groupBy("account").agg(F.sum(fails.cast("long")).alias("n_start_failures"),
                                   F.max("began_at").alias("t"))
           .select("account", zero.alias("n_runs"), zero.alias("n_valid"), zero.alias("n_files"),
                   zero.alias("n_changes"), "n_start_failures", "t"))
    allp = ans.unionByName(files).unionByName(changes).unionByName(svc)
    return (allp.groupBy("account")
                .agg(*[F.sum(c).alias(c) for c in ["n_runs", "n_valid", "n_files", "n_changes",
                                                   "n_start_failures"]],
                     F.max("t").alias("last_seen")))
