"""Predict whether a cluster start step fails from setup and deployment history.

Features are point-in-time: for every start step only setup answers and
file snapshots dated strictly before its ``began_at`` count, and service
steps that ended by then.  They are computed without pairing steps with
history rows: all of an account are merged into one time-ordered event stream and
bucketed running sums / last values give each step the state of the
account just before it.

Training uses steps of accounts whose name ends in 0-7; steps of the
other accounts are scored.  The classifier is Spark ML's gradient-boosted
trees over the assembled feature vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.time import epoch_us
from confsmith.operators.ordered import scan, with_bucket
from confsmith.plans.answers import classify_answers
from confsmith.session import checkpoint_root
from confsmith.sources.tables import read_table

TRAIN_DIGITS = "01234567"


def has_placeholder(text: Column) -> Column:
    """Whether a file still holds a placeholder of its template, found in one pass even in long runs of capitals."""
    host = text.contains("_HOST") & text.rlike("[A-Z_]{4}_HOST")
    return host | text.contains("<SPARK_MASTER") | text.contains(":PORT") | text.contains("NAMENODE")


def has_long_line(text: Column) -> Column:
    """Whether a file has a line of more than 1000 characters; it is not split for that."""
    return text.rlike(r"(?:\A|\n)[^\n]{1001}")


def _events(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "service_runs").filter(F.col("exit_code").isNotNull())
    # A step ends after it began, so it is never part of its own history.
    ended = runs.filter(F.col("ended_at").isNotNull()).select(
        "account", F.greatest("ended_at", F.col("began_at") + F.expr("INTERVAL 0.000001 SECOND")).alias("t"), F.lit(3).alias("kind"),
        (F.col("script") == "start").cast("double").alias("e_start"), (F.col("exit_code") != 0).cast("double").alias("e_failed"),
        F.col("service").alias("e_service"))
    steps = (runs.filter(F.col("script") == "start")
             .select("account", F.col("began_at").alias("t"), F.lit(2).alias("kind"),
                     "entry_id", "node", "service", "step",
                     (F.col("exit_code") != 0).cast("double").alias("label")))
    a = classify_answers(read_table(spark, root, "setup_answers")).select(
        "account", F.col("answered_at").alias("t"), F.lit(0).alias("kind"),
        F.col("valid").cast("double").alias("a_valid"),
        (F.col("port_last") - F.col("port_first")).cast("double").alias("a_span"),
        F.size("workers").cast("double").alias("a_workers"),
        F.when(F.col("valid"), F.col("master")).alias("a_master"),
        (F.col("master_raw") != F.col("master")).cast("double").alias("a_messy"))
    nf = read_table(spark, root, "node_files")
    f = nf.select(
        "snapshot_id", "account", F.col("collected_at").alias("t"), F.lit(1).alias("kind"),
        F.col("text").isNull().cast("double").alias("f_null"),
        (F.col("text") == "").cast("double").alias("f_empty"),
        F.coalesce(F.col("text").contains("\r"), F.lit(False)).cast("double").alias("f_crlf"),
        F.coalesce(~F.col("text").endswith("\n") & (F.col("text") != ""), F.lit(False)).cast("double")
         .alias("f_nofinal"),
        F.coalesce(F.col("text").rlike("[^\\x00-\\x7F]"), F.lit(False)).cast("double").alias("f_nonascii"),
        F.coalesce(has_long_line(F.col("text")), F.lit(False)).cast("double").alias("f_long"),
        F.coalesce(has_placeholder(F.col("text")), F.lit(False)).cast("double").alias("f_placeholder"),
        F.coalesce(F.length("text"), F.lit(0)).cast("double").alias("f_len")).dropDuplicates(["snapshot_id"]).drop("snapshot_id")
    history = a.unionByName(f, allowMissingColumns=True).unionByName(ended, allowMissingColumns=True)
    return steps.unionByName(history, allowMissingColumns=True)


FEATURES = ["n_runs", "n_invalid", "share_invalid", "last_span", "last_workers", "n_messy",
            "hours_since_answer", "hours_since_first_answer", "n_files", "share_null", "share_empty",
            "share_crlf", "share_nofinal", "share_nonascii", "n_long", "n_placeholder",
            "mean_len", "hours_since_file", "master_is_node", "service_ix", "step_ix",
            "n_starts", "failure_rate", "already_up"]
SERVICES = ["dfs", "yarn", "spark"]


def step_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per start step (exit code known) with point-in-time features.

    Running sums and last values come from bucketed ordered scans over the
    merged event stream (steps sort before answers and files of the same
    instant, so only strictly earlier ones count, and after steps that end then).
    """
    ev = _events(spark, root).withColumn("_us", epoch_us(F.col("t"))) \
                             .withColumn("_kd", -F.col("kind"))
    ev = with_bucket(ev, "t")
    order = ["_us", "_kd"]
    is_a = (F.col("kind") == 0).cast("double")
    is_f = (F.col("kind") == 1).cast("double")
    flags = ["f_null", "f_empty", "f_crlf", "f_nofinal", "f_nonascii", "f_long", "f_placeholder", "f_len"]
    sums = {"n_runs": is_a, "n_invalid": is_a * (1 - F.coalesce("a_valid", F.lit(1.0))),
            "n_messy": F.coalesce("a_messy", F.lit(0.0)), "n_files": is_f,
            "n_starts": F.coalesce("e_start", F.lit(0.0)),
            "_n_failed": F.coalesce(F.col("e_start") * F.col("e_failed"), F.lit(0.0)),
            **{"_" + c: F.coalesce(c, F.lit(0.0)) for c in flags}}
    # The last step that went well tells whether a service is up.
    up = {f"_up_{s}": F.when((F.col("e_service") == s) & (F.col("e_failed") == 0), F.col("e_start")) for s in SERVICES}
    x = scan(ev, ["account"], order, sums=sums, forward={
        "last_span": F.col("a_span"), "last_workers": F.col("a_workers"), "_master": F.col("a_master"),
        "_last_a": F.when(F.col("kind") == 0, F.col("_us")), "_last_f": F.when(F.col("kind") == 1, F.col("_us")), **up})
    first_a = ev.filter(F.col("kind") == 0).groupBy("account").agg(F.min("_us").alias("_first_us"))
    steps = x.filter(F.col("kind") == 2).join(first_a, "account", "left").withColumn(
        "_first_a", F.when(F.col("_first_us") < F.col("_us"), F.col("_first_us")))

    def hours(c: str):
        return (F.col("_us") - F.col(c)) / 3.6e9

    def share(c: str):
        return F.when(F.col("n_files") > 0, F.col(c) / F.col("n_files"))

    return steps.select(
        "entry_id", "account", "label", "n_runs", "n_invalid",
        F.when(F.col("n_runs") > 0, F.col("n_invalid") / F.col("n_runs")).alias("share_invalid"),
        "last_span", "last_workers", "n_messy",
        hours("_last_a").alias("hours_since_answer"), hours("_first_a").alias("hours_since_first_answer"),
        "n_files", share("_f_null").alias("share_null"), share("_f_empty").alias("share_empty"),
        share("_f_crlf").alias("share_crlf"), share("_f_nofinal").alias("share_nofinal"),
        share("_f_nonascii").alias("share_nonascii"), F.col("_f_long").alias("n_long"),
        F.col("_f_placeholder").alias("n_placeholder"), share("_f_len").alias("mean_len"),
        hours("_last_f").alias("hours_since_file"),
        (F.col("_master") == F.col("node")).cast("double").alias("master_is_node"),
        F.when(F.col("service") == "dfs", 0.0).when(F.col("service") == "yarn", 1.0)
         .otherwise(2.0).alias("service_ix"),
        F.col("step").cast("double").alias("step_ix"),
        "n_starts", ((F.col("_n_failed") + 1) / (F.col("n_starts") + 10)).alias("failure_rate"),
        F.coalesce(*[F.when(F.col("service") == s, F.col(f"_up_{s}")) for s in SERVICES]).alias("already_up"))


def start_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every start step of the held-out accounts.

    The feature table is checkpointed once (training and scoring both read
    it); boosting uses 20 shallow trees, which scored as well as 40 on
    held-out accounts.
    """
    checkpoint_root(spark)
    feats = step_features(spark, root).na.fill(-1.0, subset=FEATURES).checkpoint()
    train_acc = F.substring(F.col("account"), -1, 1).isin(*list(TRAIN_DIGITS))
    train, score = feats.filter(train_acc), feats.filter(~train_acc)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=20,
                        stepSize=0.1, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(score)
    return scored.select("entry_id", vector_to_array("probability")[1].alias("p_fail"))
