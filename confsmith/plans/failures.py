"""Why cluster starts failed: already running, ports taken on a shared host, or never set up.

Clusters clash if they use a common host and overlapping ports at the same
time.  The search is an equi-join on host, port block and week: two port ranges
that overlap share a block, and two times in one week share the week, so no
account is compared with all others and repeated starts only meet those near them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.time import epoch_us
from confsmith.operators.ordered import fill_forward, with_bucket
from confsmith.plans.answers import PORTS_PER_CLUSTER, valid_runs, with_params_at
from confsmith.plans.services import ORDER, uptime_intervals
from confsmith.session import checkpoint_root
from confsmith.sources.tables import read_table

WEEK_US = 7 * 24 * 3600 * 1_000_000


def _week(time: str | Column) -> Column:
    return F.floor(epoch_us(time) / WEEK_US)


def footprint(df: DataFrame, first_week: Column, last_week: Column) -> DataFrame:
    """``df`` once for each host, port block and week of its ``params``."""
    hosts = F.array_distinct(F.concat(F.array("params.master", "params.second"), "params.workers"))
    first, last = (F.floor((F.col("params.port_first") + more) / PORTS_PER_CLUSTER) for more in (0, PORTS_PER_CLUSTER - 1))
    return (df.withColumn("_host", F.explode(hosts)).withColumn("_block", F.explode(F.sequence(first, last)))
            .withColumn("_week", F.explode(F.sequence(first_week, last_week))))


def blocking_accounts(failed: DataFrame, up: DataFrame) -> DataFrame:
    """(entry_id, blockers): for each failed start, the other accounts whose running clusters hold its ports on one of its hosts.

    ``failed`` has entry_id, account, began_at and params, ``up`` account, up_at,
    down_at (null: still up) and params.
    """
    until = failed.agg(F.max(_week("began_at"))).first()[0]
    if until is None:
        return failed.select("entry_id", F.array("account").alias("blockers")).limit(0)
    starts = footprint(failed.filter("params is not null"), _week("began_at"), _week("began_at")).select(
        "entry_id", "began_at", "_host", "_block", "_week", F.col("account").alias("_failing"), F.col("params.port_first").alias("_port"))
    # Intervals that are open or close later are followed up to the last failure.
    last = F.least(F.coalesce(_week("down_at"), F.lit(until)), F.lit(until))
    held = footprint(up.filter("params is not null").filter(_week("up_at") <= until), _week("up_at"), last)
    clash = ((F.col("account") != F.col("_failing")) & (F.abs(F.col("params.port_first") - F.col("_port")) < PORTS_PER_CLUSTER)
             & (F.col("up_at") <= F.col("began_at")) & (F.col("down_at").isNull() | (F.col("down_at") > F.col("began_at"))))
    return (starts.join(held, ["_host", "_block", "_week"]).filter(clash).groupBy("entry_id")
            .agg(F.array_sort(F.collect_set("account")).alias("blockers")))


def explained_failures(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Each failed start step with its ``cause`` and the accounts that block it, from script steps and valid setup runs."""
    checkpoint_root(steps.sparkSession)
    steps = steps.select("entry_id", "account", "script", "service", "began_at", "exit_code")
    before = fill_forward(with_bucket(steps, "began_at"), ["account", "service"], ORDER, {"_before": F.struct("script", "exit_code")})
    failed = with_params_at(before.filter((F.col("script") == "start") & (F.col("exit_code") != 0))
                            .select("entry_id", "account", "service", "began_at", "_before"), runs, "began_at").checkpoint()
    blockers = blocking_accounts(failed, with_params_at(uptime_intervals(steps), runs, "up_at"))
    running = (F.col("_before.script") == "start") & (F.col("_before.exit_code") == 0)
    cause = (F.when(running, "already_running").when(F.col("blockers").isNotNull(), "ports_taken")
             .when(F.col("params").isNull(), "never_configured").otherwise("unknown"))
    return failed.join(blockers, "entry_id", "left").select(
        "entry_id", "account", "service", "began_at", cause.alias("cause"), F.coalesce("blockers", F.array().cast("array<string>")).alias("blockers"))


def explain_start_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed start step, why it failed, and the accounts whose clusters were in its way."""
    return explained_failures(read_table(spark, root, "service_runs"), valid_runs(read_table(spark, root, "setup_answers")))
