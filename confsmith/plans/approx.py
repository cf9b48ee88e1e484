"""Approximate summaries with stated error bounds.

* distinct accounts per node: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, one partial-aggregated shuffle;
* frequent lines: a Misra-Gries style frequent-items pass (``freqItems``)
  proposes at most 1/support candidate lines from per-partition summaries,
  then one more scan counts only those candidates exactly, so the distinct
  lines of the corpus are never shuffled;
* top worker hosts: the host domain is the lab inventory plus typos, so an
  exact partial-aggregated count is as cheap as a sketch and has no error;
* port quartiles: ``percentile_approx`` with accuracy 10000 (rank error
  at most 0.01% of the group size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsmith.operators.joins import join_small
from confsmith.plans.answers import valid_runs
from confsmith.plans.deployments import current_files, line_rows
from confsmith.sources.tables import read_table

DISTINCT_RSD = 0.01
TOP_HOSTS = 20
FREQUENT_SHARE = 0.01
# Candidate support a little under the reported share, so lines between 0.9%
# and 1% may be proposed; their exact count then decides.
CANDIDATE_SUPPORT = 0.009
QUANTILES = [0.25, 0.5, 0.75]
QUANTILE_ACCURACY = 10_000


def approx_accounts_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts with collected files per node."""
    nf = read_table(spark, root, "node_files").select("node", "account")
    return nf.groupBy("node").agg(F.approx_count_distinct("account", DISTINCT_RSD).alias("approx_accounts"))


def approx_top_worker_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hosts most often named as workers over valid runs."""
    runs = valid_runs(read_table(spark, root, "setup_answers")).select(F.explode("workers").alias("host"))
    counts = runs.groupBy("host").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("host").asc()).limit(TOP_HOSTS)


def frequent_values(df: DataFrame, col: str, share: float, support: float) -> DataFrame:
    """Values of ``col`` making up at least ``share`` of all rows, with exact counts.

    Pass 1 (``freqItems``) proposes candidates from per-partition summaries;
    pass 2 counts the candidates and, in the same aggregation, all other
    rows under one NULL key, which gives the total without another scan.
    """
    cands = df.freqItems([col], support=support).first()[0] or []
    spark = df.sparkSession
    cand_df = spark.createDataFrame([(c, True) for c in cands if c is not None], f"{col} string, _cand boolean")
    marked = join_small(df.select(col), cand_df, [col], how="left")
    key = F.when(F.col("_cand"), F.col(col))
    counts = marked.groupBy(key.alias(col)).agg(F.count(F.lit(1)).alias("approx_count"))
    # One row per candidate plus one: the window sees at most 1/support + 1 rows.
    total = F.sum("approx_count").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
                  .filter(F.col(col).isNotNull() & (F.col("approx_count") >= F.lit(share) * F.col("_total")))
                  .drop("_total"))


def approx_frequent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines (trailing \\r removed) making up at least 1% of all current lines."""
    lines = line_rows(current_files(spark, root).select("text")).select(
        F.regexp_replace("line", r"\r\z", "").alias("line"))
    return frequent_values(lines, "line", FREQUENT_SHARE, CANDIDATE_SUPPORT)


def approx_port_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of first ports per template set."""
    runs = valid_runs(read_table(spark, root, "setup_answers"))
    q = runs.groupBy("template_set").agg(F.percentile_approx(
        "port_first", F.array(*[F.lit(x) for x in QUANTILES]), QUANTILE_ACCURACY).alias("p"))
    return q.select("template_set", F.posexplode("p").alias("_i", "port")).select(
        "template_set", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("port").cast("int").alias("port"))
