"""Setup answers recovered from the files that setup once wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.text import lines_of, rstrip_blanks_cr, trim_ws
from confsmith.operators.invert import filled_values, line_matchers
from confsmith.operators.joins import join_small
from confsmith.operators.render import HADOOP_WORKERS
from confsmith.plans.deployments import current_files, with_file_path
from confsmith.plans.rendering import catalog_from


def fitting_lines(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """(account, template_set, values) for each line of ``files`` that a template line turns into.

    ``files`` has account, file_path and text; ``values`` are the slots with
    what stands in their place.
    """
    matchers = (line_matchers(catalog).groupBy("file_path")
                .agg(F.collect_list(F.struct("template_set", "line_no", "expression", "slots")).alias("matchers")))
    lined = join_small(files.select("account", "file_path", "text"), matchers, ["file_path"]).withColumn("_lines", lines_of("text"))
    tried = lined.select("account", F.inline(F.transform("matchers", lambda m: F.struct(
        m["template_set"].alias("template_set"), rstrip_blanks_cr(F.try_element_at("_lines", m["line_no"])).alias("line"),
        m["expression"].alias("expression"), m["slots"].alias("slots")))))
    return (tried.filter(F.regexp_like("line", F.col("expression")))
            .select("account", "template_set", filled_values(F.col("line"), F.col("expression"), F.col("slots")).alias("values")))


def most_frequent(votes: Column, value: Column) -> Column:
    """An aggregate: the value with the largest number of votes, the smallest of several; nulls do not count."""
    return F.min(F.when(value.isNotNull(), F.struct((-votes).alias("votes"), value.alias("value"))))["value"]


def recovered_answers(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per account with the answers that most lines of its files agree on.

    Each template set is tried on every line; the set that explains most lines
    wins and only its lines vote.  Votes are counted before accounts meet, so an
    account with very many files is no single task.
    """
    files = files.filter(F.col("text").isNotNull())
    fits = fitting_lines(files, catalog)
    host = F.when(F.col("vote.binding").isin("master", "second"), F.col("vote.value"))
    port = F.when(F.col("vote.binding") == "port", F.col("vote.value").cast("int") - F.col("vote.port_offset"))
    # The null vote stands for the line itself.
    votes = (fits.select("account", "template_set", F.explode(F.concat(F.array(F.lit(None).cast(fits.schema["values"].dataType.elementType)), "values")).alias("vote"))
             .select("account", "template_set", F.col("vote.binding").alias("binding"), host.alias("host"), port.alias("port"))
             .groupBy("account", "template_set", "binding", "host", "port").agg(F.count("*").alias("n")))
    n, binding = F.col("n"), F.col("binding")
    per_set = votes.groupBy("account", "template_set").agg(
        F.sum(F.when(binding.isNull(), n)).alias("lines"), most_frequent(n, F.when(binding == "master", F.col("host"))).alias("master"),
        most_frequent(n, F.when(binding == "second", F.col("host"))).alias("second"), most_frequent(n, F.col("port")).alias("port_first"))
    best = per_set.groupBy("account").agg(F.min(F.struct((-F.col("lines")).alias("rank"), "template_set", "master", "second", "port_first")).alias("best"))
    lists = files.filter(F.col("file_path") == HADOOP_WORKERS).select(
        "account", F.filter(F.transform(lines_of("text"), trim_ws), lambda line: line != "").alias("list")).filter(F.size("list") > 0)
    workers = (lists.groupBy("account", "list").agg(F.count("*").alias("n")).groupBy("account")
               .agg(most_frequent(F.col("n"), F.col("list")).alias("workers")))
    return best.join(workers, "account", "left").select("account", "best.template_set", "best.master", "best.second", "workers", "best.port_first")


def recover_setup_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each account's setup answers as its current deployed files show them, without the questionnaire."""
    return recovered_answers(with_file_path(current_files(spark, root)), catalog_from(spark, root))
