"""The setup job: render configuration files from answers and templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.text import drop_last_lines, lines_to_text
from confsmith.operators.joins import join_small
from confsmith.operators.render import SPARK_WORKERS, SPARK_WORKERS_TAIL, render_runs, template_catalog
from confsmith.plans.answers import latest_valid_runs, valid_runs
from confsmith.sources.archives import broken_archives, template_files, unpack_archives
from confsmith.sources.tables import read_table


def catalog_from(spark: SparkSession, root: str) -> DataFrame:
    """Template files of every readable set with their ordered slots."""
    return template_catalog(template_files(read_table(spark, root, "conf_archives")),
                            read_table(spark, root, "template_slots"))


def rendered_latest(spark: SparkSession, root: str, answers: DataFrame | None = None) -> DataFrame:
    """Rendered files of each account's latest valid run (the setup job's output)."""
    answers = answers if answers is not None else read_table(spark, root, "setup_answers")
    out = render_runs(latest_valid_runs(answers), catalog_from(spark, root))
    return out.select("account", "file_path", "run_id", "text", "n_applied")


def configure_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every account's latest valid answers fill all template files."""
    return rendered_latest(spark, root)


def render_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """The full set of rendered files for every valid run, not only the latest."""
    runs = valid_runs(read_table(spark, root, "setup_answers"))
    return render_runs(runs, catalog_from(spark, root)).select(
        "run_id", "account", "file_path", "text", "n_applied")


def spark_worker_files(spark: SparkSession, root: str) -> DataFrame:
    """The Spark workers template with its tail replaced by each run's workers."""
    runs = valid_runs(read_table(spark, root, "setup_answers")).select(
        "run_id", "account", "template_set", "workers")
    tpl = (template_files(read_table(spark, root, "conf_archives"))
           .filter(F.col("file_path") == SPARK_WORKERS).select("template_set", "text"))
    j = join_small(runs, tpl, ["template_set"])
    return j.select("run_id", "account",
                    F.concat(drop_last_lines("text", SPARK_WORKERS_TAIL),
                             lines_to_text("workers")).alias("text"))


def port_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each valid run's sixteen ports and how many slots of its set use each."""
    runs = valid_runs(read_table(spark, root, "setup_answers")).select(
        "run_id", "template_set", "port_first", "port_last")
    slots = (read_table(spark, root, "template_slots")
             .dropDuplicates(["template_set", "seq"])
             .filter((F.col("binding") == "port") & F.col("port_offset").isNotNull())
             .groupBy("template_set", "port_offset").agg(F.count(F.lit(1)).cast("int").alias("n_slots")))
    per_port = runs.select("run_id", "template_set", "port_first", "port_last",
                           F.explode(F.sequence(F.lit(0), F.lit(15))).alias("port_offset"))
    j = join_small(per_port, slots, ["template_set", "port_offset"], how="left")
    port = (F.col("port_first") + F.col("port_offset")).cast("int")
    return j.select("run_id", F.col("port_offset").cast("int").alias("port_offset"), port.alias("port"),
                    F.coalesce("n_slots", F.lit(0)).cast("int").alias("n_slots"),
                    (port <= F.col("port_last")).alias("in_range"))


def unpack_conf_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row per regular-file member of every readable template archive."""
    return unpack_archives(read_table(spark, root, "conf_archives"))


def broken_archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Template archives that cannot be read completely."""
    return broken_archives(read_table(spark, root, "conf_archives")).select("archive", "template_set")


def archive_member_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per member name: archives holding it, distinct contents and their SHA-256."""
    m = unpack_archives(read_table(spark, root, "conf_archives")).withColumn(
        "sha", F.sha2(F.col("content"), 256))
    return (m.groupBy("member")
             .agg(F.countDistinct("archive").alias("n_archives"),
                  F.countDistinct("sha").alias("n_versions"),
                  F.sort_array(F.collect_set("sha")).alias("sha256s")))
