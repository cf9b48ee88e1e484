"""Unsupervised scoring of deployed files against files of the same path.

The model is the document frequency of every normalised line among the
current files of one path.  Lines are normalised by replacing the
account's own cluster host names with ``HOST`` and digit runs with ``0``,
so values that legitimately differ between accounts (hosts, ports) do not
count as unusual.  A file's score is the mean surprise ``-ln(df)`` of its
distinct normalised lines, plus the share of lines no other file of that
path has; ``score_rank`` orders files within their path (1 = most unusual).

Both steps are aggregations: (file_path, line) counts with map-side
combine, then a join back and a per-file average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsmith.functions.text import lines_of
from confsmith.operators.joins import join_small
from confsmith.plans.answers import latest_valid_runs
from confsmith.plans.deployments import current_files, with_file_path
from confsmith.session import checkpoint_root
from confsmith.sources.tables import read_table


def normalised_lines(files: DataFrame) -> DataFrame:
    """(snapshot_id, file_path, line) with hosts and digits masked, distinct per file."""
    masked = F.transform(lines_of("text"), lambda l: F.regexp_replace(
        F.aggregate(F.coalesce(F.col("_hosts"), F.array().cast("array<string>")), l,
                    lambda acc, h: F.replace(acc, h, F.lit("HOST"))),
        "[0-9]+", "0"))
    return files.select("snapshot_id", "file_path",
                        F.explode(F.array_distinct(masked)).alias("line"))


def with_rank(df: DataFrame, key: str, order: list, name: str) -> DataFrame:
    """``df`` with each row's rank (from 1) within ``key``.

    Rows are range-partitioned by key and order, so a key with most of the rows
    is ranked by many tasks; a small table tells how many rows lie before each.
    """
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(F.col(key), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(key, "_part").agg(F.count("*").alias("_n")).select(
        key, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order))
    return (join_small(parts.withColumn("_inside", inside), starts, [key, "_part"])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside"))


def score_files(files: DataFrame) -> DataFrame:
    """Score files (snapshot_id, account, node, file_path, text, _hosts)."""
    lines = normalised_lines(files)
    n_files = files.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_files"))
    freq = (lines.groupBy("file_path", "line").agg(F.count(F.lit(1)).alias("n_with"))
                 .join(n_files, "file_path"))
    per_line = lines.join(freq, ["file_path", "line"]).withColumn(
        "surprise", -F.log(F.col("n_with") / F.col("n_files")))
    per_file = per_line.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("surprise").alias("mean_surprise"),
        F.avg((F.col("n_with") == 1).cast("double")).alias("unique_share"))
    scored = (files.select("snapshot_id", "account", "node", "file_path")
                   .join(per_file, "snapshot_id", "left")
                   .withColumn("score", F.coalesce(F.col("mean_surprise") + F.col("unique_share"),
                                                   F.lit(None).cast("double"))))
    return with_rank(scored, "file_path", [F.col("score").desc_nulls_first(), F.col("snapshot_id")], "score_rank")


def config_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Every current file scored by how unusual it is among files of its path.

    Unreadable (null) files have no lines and get a null score, ranked first.
    """
    cur = with_file_path(current_files(spark, root)).filter(F.col("file_path").isNotNull())
    hosts = latest_valid_runs(read_table(spark, root, "setup_answers")).select(
        "account", F.array_distinct(F.concat(F.array("master", "second"), F.col("workers"))).alias("_hosts"))
    files = cur.join(hosts, "account", "left")
    return score_files(files).select("snapshot_id", "account", "node", "file_path", "n_lines",
                                     "score", "score_rank")
