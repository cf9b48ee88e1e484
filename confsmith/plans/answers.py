"""Jobs over the setup questionnaire answers (``setup_answers``).

Parsing is a single projection (no shuffle): hosts are trimmed and
lower-cased, workers split on blanks, ports parsed as two digit runs.  The
validity rules and the first failing reason are computed together so that
every run lands in exactly one of the valid and the quarantined outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsmith.functions.text import norm_host, split_fields, trim_ws
from confsmith.functions.time import epoch_us
from confsmith.operators.latest import latest_per_key
from confsmith.operators.ordered import fill_backward, fill_forward, running_sums, with_bucket
from confsmith.sources.tables import read_table

# ports_raw after trimming: two runs of ASCII digits separated by white space.
PORTS_PATTERN = r"^([0-9]+)\s+([0-9]+)$"
# Ports a cluster needs: the first port of the range plus offsets 0..15.
PORTS_PER_CLUSTER = 16
MAX_PORT = 65535

PARSED_COLUMNS = ["run_id", "account", "home_dir", "template_set", "answered_at",
                  "master", "second", "workers", "port_first", "port_last"]


def classify_answers(answers: DataFrame) -> DataFrame:
    """All runs with parsed values, ``reason`` (NULL when valid) and ``valid``."""
    ports = trim_ws("ports_raw")
    df = (answers
          .withColumn("master", norm_host("master_raw"))
          .withColumn("second", norm_host("second_raw"))
          .withColumn("workers", split_fields(F.lower(F.col("workers_raw"))))
          .withColumn("_ports", ports)
          .withColumn("_ports_ok", F.coalesce(F.col("_ports").rlike(PORTS_PATTERN), F.lit(False)))
          .withColumn("port_first", F.when(F.col("_ports_ok"),
                                           F.regexp_extract("_ports", PORTS_PATTERN, 1).try_cast("int")))
          .withColumn("port_last", F.when(F.col("_ports_ok"),
                                          F.regexp_extract("_ports", PORTS_PATTERN, 2).try_cast("int"))))
    ports_valid = (F.col("port_first").isNotNull() & F.col("port_last").isNotNull()
                   & (F.col("port_first") <= F.col("port_last"))
                   & (F.col("port_last") <= MAX_PORT)
                   & (F.col("port_last") - F.col("port_first") >= PORTS_PER_CLUSTER - 1))
    reason = (F.when(F.coalesce(F.col("master"), F.lit("")) == "", F.lit("missing_master"))
               .when(F.coalesce(F.col("second"), F.lit("")) == "", F.lit("missing_second"))
               .when(F.size("workers") == 0, F.lit("missing_workers"))
               .when(F.col("template_set").isNull(), F.lit("missing_template_set"))
               .when(~ports_valid, F.lit("bad_ports")))
    return (df.withColumn("reason", reason)
              .withColumn("valid", F.col("reason").isNull())
              .drop("_ports", "_ports_ok"))


def valid_runs(answers: DataFrame) -> DataFrame:
    """Typed parameters of the runs that pass validation."""
    return classify_answers(answers).filter(F.col("valid")).select(*PARSED_COLUMNS)


def rejected_runs(answers: DataFrame) -> DataFrame:
    """Runs that fail validation, with the first failing check and raw answers."""
    return (classify_answers(answers).filter(~F.col("valid"))
            .select("run_id", "account", "reason", "master_raw", "second_raw",
                    "workers_raw", "ports_raw"))


def latest_valid_runs(answers: DataFrame) -> DataFrame:
    """The latest valid run per account (greatest answered_at, then run_id)."""
    return latest_per_key(valid_runs(answers), ["account"], ["answered_at", "run_id"])


def with_params_at(rows: DataFrame, runs: DataFrame, time_col: str) -> DataFrame:
    """``rows`` with ``params``, the account's latest of the valid ``runs`` answered at or before ``time_col``.

    Both are merged in time order per account and each row takes the last run
    before it, so no row is paired with every run.  ``params`` is null before
    the first run.
    """
    fields = ["run_id", "template_set", "master", "second", "workers", "port_first"]
    marks = runs.select("account", F.col("answered_at").alias("_at"), F.col("run_id").alias("_run"), F.struct(*fields).alias("_params"))
    asked = rows.select("*", F.col(time_col).alias("_at"), F.lit(1).alias("_asked"))
    # Runs have no _asked and so come first among rows of one time.
    both = fill_forward(with_bucket(asked.unionByName(marks, allowMissingColumns=True), "_at"), ["account"], ["_at", "_asked", "_run"],
                        {"params": F.col("_params")}, inclusive=True)
    return both.filter("_asked = 1").select(*rows.columns, "params")


def latest_params(answers: DataFrame) -> DataFrame:
    """Latest valid run per account (by answered_at, then run_id) with run counts."""
    classified = classify_answers(answers)
    counts = (classified.groupBy("account")
              .agg(F.count(F.lit(1)).alias("n_runs"),
                   F.sum(F.col("valid").cast("long")).alias("n_valid")))
    latest = latest_per_key(classified.filter(F.col("valid")).select(*PARSED_COLUMNS),
                            ["account"], ["answered_at", "run_id"])
    return (latest.join(counts, "account")
            .select("account", "run_id", "answered_at", "template_set", "master", "second",
                    "workers", "port_first", "port_last", "n_runs", "n_valid"))


# --------------------------------------------------------------------------
# Named jobs: (spark, table folder) -> DataFrame
# --------------------------------------------------------------------------

def parse_setup_answers(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs as typed cluster parameters (one row per valid run)."""
    return valid_runs(read_table(spark, root, "setup_answers"))


def reject_setup_answers(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of invalid runs with the first failing reason."""
    return rejected_runs(read_table(spark, root, "setup_answers"))


def latest_params_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Current parameters of each account: its latest valid run."""
    return latest_params(read_table(spark, root, "setup_answers"))


def late_answer_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Runs received more than a day after they were answered.

    ``superseded``: the account has a later-answered run that was received
    before this one, i.e. the minimum received_at over the strictly
    later-answered runs is earlier.  That suffix minimum is computed per
    (account, day of answer) with a range frame, plus a carry of the minimum
    over the account's later days, so a hot account is not one task.
    """
    a = read_table(spark, root, "setup_answers").select(
        "run_id", "account", "answered_at", "received_at")
    a = with_bucket(a.withColumn("_ans_us", epoch_us(F.col("answered_at"))), "answered_at")
    within = (Window.partitionBy("account", "_bkt").orderBy("_ans_us")
              .rangeBetween(1, Window.unboundedFollowing))
    per_day = a.groupBy("account", "_bkt").agg(F.min("received_at").alias("_day_min"))
    later_days = per_day.select("account", "_bkt", F.min("_day_min").over(
        Window.partitionBy("account").orderBy("_bkt").rowsBetween(1, Window.unboundedFollowing)).alias("_carry"))
    delay_us = epoch_us(F.col("received_at")) - F.col("_ans_us")
    j = (a.withColumn("_min_in", F.min("received_at").over(within))
          .filter(delay_us > 24 * 3600 * 1_000_000)
          .join(later_days, ["account", "_bkt"]))
    later_min = F.least(F.col("_min_in"), F.col("_carry"))
    return j.select("run_id", "account",
                    F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
                    F.coalesce(later_min < F.col("received_at"), F.lit(False)).alias("superseded"))


def template_set_usage(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-start) runs, accounts and valid runs per template set."""
    c = classify_answers(read_table(spark, root, "setup_answers"))
    return (c.groupBy(F.date_trunc("week", "answered_at").cast("date").alias("week_start"),
                      "template_set")
             .agg(F.count(F.lit(1)).alias("n_runs"),
                  F.countDistinct("account").alias("n_accounts"),
                  F.sum(F.col("valid").cast("long")).alias("n_valid")))


def daily_setup_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day of answered_at: runs, valid runs, accounts, late runs."""
    c = classify_answers(read_table(spark, root, "setup_answers"))
    late = (epoch_us(F.col("received_at"))
            - epoch_us(F.col("answered_at"))) > 24 * 3600 * 1_000_000
    return (c.groupBy(F.to_date("answered_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_runs"),
                  F.sum(F.col("valid").cast("long")).alias("n_valid"),
                  F.countDistinct("account").alias("n_accounts"),
                  F.sum(late.cast("long")).alias("n_late")))


def split_worker_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every raw worker answer split into positioned fields (valid or not)."""
    a = read_table(spark, root, "setup_answers").select("run_id", "workers_raw")
    return a.select("run_id", F.posexplode(split_fields("workers_raw")).alias("pos", "field"))


def hadoop_worker_files(spark: SparkSession, root: str) -> DataFrame:
    """The Hadoop workers file of every valid run: one worker per line."""
    v = valid_runs(read_table(spark, root, "setup_answers"))
    return v.select("run_id", "account",
                    F.concat(F.array_join("workers", "\n"), F.lit("\n")).alias("text"))


def port_range_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose sixteen ports do not fit in the entered range (or above 65535).

    ``needed_last`` is null if it is beyond the integers.
    """
    c = classify_answers(read_table(spark, root, "setup_answers"))
    needed = F.col("port_first").cast("long") + (PORTS_PER_CLUSTER - 1)
    cond = (F.col("port_first").isNotNull() & F.col("port_last").isNotNull()
            & (((F.col("port_first") <= F.col("port_last")) & (needed > F.col("port_last")))
               | (needed > MAX_PORT)))
    return c.filter(cond).select("run_id", "account", "port_first", "port_last",
                                 needed.try_cast("int").alias("needed_last"))


def host_role_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs where a host has several roles or a worker repeats."""
    v = valid_runs(read_table(spark, root, "setup_answers"))
    out = v.select(
        "run_id", "account",
        (F.col("master") == F.col("second")).alias("master_is_second"),
        F.array_contains("workers", F.col("master")).alias("master_in_workers"),
        F.array_contains("workers", F.col("second")).alias("second_in_workers"),
        (F.size("workers") - F.size(F.array_distinct("workers"))).cast("int").alias("n_repeated_workers"))
    return out.filter(F.col("master_is_second") | F.col("master_in_workers")
                      | F.col("second_in_workers") | (F.col("n_repeated_workers") > 0))


def setup_retry_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per account, runs grouped into sessions split by gaps over 30 minutes."""
    c = classify_answers(read_table(spark, root, "setup_answers")).select(
        "run_id", "account", "answered_at", "valid")
    order = ["answered_at", "run_id"]
    d = fill_forward(with_bucket(c, "answered_at"), ["account"], order, {"_prev": F.col("answered_at")})
    gap = (epoch_us(F.col("answered_at"))
           - epoch_us(F.col("_prev")))
    new = F.when(F.col("_prev").isNull() | (gap > 30 * 60 * 1_000_000), 1).otherwise(0)
    sess = running_sums(d, ["account"], order, {"_sid": new})
    return (sess.groupBy("account", "_sid")
                .agg(F.min_by("run_id", F.struct("answered_at", "run_id")).alias("first_run_id"),
                     F.min("answered_at").alias("started_at"),
                     F.max("answered_at").alias("ended_at"),
                     F.count(F.lit(1)).alias("n_runs"),
                     F.sum(F.col("valid").cast("long")).alias("n_valid"))
                .drop("_sid"))


def attempts_to_valid_setup(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts and time before each account's first valid run."""
    c = classify_answers(read_table(spark, root, "setup_answers")).select(
        "run_id", "account", "answered_at", "valid")
    key = F.struct("answered_at", "run_id")
    per = (c.groupBy("account")
            .agg(F.min("answered_at").alias("_first_at"),
                 F.min(F.when(F.col("valid"), key)).alias("_fv"),
                 F.count(F.lit(1)).alias("_n")))
    # invalid runs before the first valid one: count with a join-free second pass
    j = c.join(per.select("account", "_fv"), "account")
    before = (j.groupBy("account")
               .agg(F.sum(F.when(~F.col("valid") & (F.col("_fv").isNull() | (key < F.col("_fv"))), 1)
                          .otherwise(0)).cast("long").alias("n_failed_before")))
    return (per.join(before, "account")
               .select("account",
                       F.col("_fv.run_id").alias("first_valid_run_id"),
                       "n_failed_before",
                       F.floor((epoch_us(F.col("_fv.answered_at"))
                                - epoch_us(F.col("_first_at"))) / 1_000_000)
                        .cast("long").alias("seconds_to_valid")))


def param_history(v: DataFrame) -> DataFrame:
    """Versions of each account's parameters from its valid runs ``v``.

    Consecutive valid runs with equal parameters form one version; a
    version starts where the parameters differ from the previous valid run.
    """
    params = F.struct("template_set", "master", "second", "workers", "port_first", "port_last")
    order = ["answered_at", "run_id"]
    d = fill_forward(with_bucket(v.withColumn("_p", params), "answered_at"), ["account"], order,
                     {"_prev_p": F.col("_p")})
    new = F.when(F.col("_prev_p").isNull() | (F.col("_prev_p") != F.col("_p")), 1).otherwise(0)
    ver = running_sums(d, ["account"], order, {"_vid": new})
    versions = (ver.groupBy("account", "_vid")
                .agg(F.min_by(F.struct("run_id", "answered_at", "_p"), F.struct("answered_at", "run_id")).alias("_f"),
                     F.count(F.lit(1)).alias("n_runs"))
                .withColumn("valid_from", F.col("_f.answered_at")))
    nxt = fill_backward(with_bucket(versions, "valid_from"), ["account"], ["valid_from", "_vid"],
                        {"valid_to": F.col("valid_from")})
    return nxt.select("account",
                      F.col("_f.run_id").alias("first_run_id"),
                      "valid_from",
                      "valid_to",
                      F.col("_f._p.template_set").alias("template_set"),
                      F.col("_f._p.master").alias("master"),
                      F.col("_f._p.second").alias("second"),
                      F.col("_f._p.workers").alias("workers"),
                      F.col("_f._p.port_first").alias("port_first"),
                      F.col("_f._p.port_last").alias("port_last"),
                      "n_runs", F.col("valid_to").isNull().alias("is_current"))


def account_param_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each account's cluster parameters with validity intervals."""
    return param_history(valid_runs(read_table(spark, root, "setup_answers")))
