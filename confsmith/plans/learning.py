"""Substitution tables learned from finished files, for template sets that come without one.

Every deployed line is rewritten with marks where it holds a value of its
account's answers.  For each template line, the form that most files share
wins; laid over the template line, its marks show what has to be replaced.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.text import lines_of, rstrip_blanks_cr
from confsmith.operators.joins import join_small
from confsmith.operators.render import HADOOP_WORKERS, LOG_DIR_SUFFIX, SPARK_WORKERS
from confsmith.plans.answers import PORTS_PER_CLUSTER, latest_valid_runs
from confsmith.plans.deployments import current_files, with_file_path
from confsmith.sources.archives import template_files
from confsmith.sources.tables import read_table

SLOT_SCHEMA = ("template_set string, file_path string, seq int, line_no int, pattern string, prefix string, binding string, port_offset int")
#: A mark is a binding, and for ports the offset, between two characters that no file holds.
MARK = re.compile("\x01([a-z_]+)([0-9]*)\x02")


def _mark(binding: str, offset: Column | None = None) -> Column:
    return F.concat(F.lit(f"\x01{binding}"), F.lit("") if offset is None else offset.cast("string"), F.lit("\x02"))


def marked_forms(line: Column) -> Column:
    """The forms of a line with marks for the answers in the columns of its row; two if the hosts may be told apart either way."""
    line = F.replace(line, F.concat("home_dir", F.lit(LOG_DIR_SUFFIX)), _mark("log_dir"))

    def port(done: Column, k: Column) -> Column:
        number = F.concat(F.lit("(?<![0-9])"), (F.col("port_first") + k).cast("string"), F.lit("(?![0-9\x02])"))
        return F.regexp_replace(done, number, _mark("port", k))

    def hosts(done: Column, *order: str) -> Column:
        for binding in order:
            done = F.replace(done, F.col(binding), _mark(binding))
        return done

    # Hosts come first, since their names may hold numbers.
    forms = F.array(hosts(line, "master", "second"), hosts(line, "second", "master"))
    return F.array_distinct(F.transform(forms, lambda form: F.aggregate(F.sequence(F.lit(0), F.lit(PORTS_PER_CLUSTER - 1)), form, port)))


def substitutions(template: str, form: str) -> list[tuple[str, str, str, int | None]]:
    """(pattern, prefix, binding, port_offset) that turn a template line into the form, the rightmost first.

    Empty if the text between the marks is not that of the template.
    """
    marks = list(MARK.finditer(form))
    literals = re.split("\x01[a-z_]+[0-9]*\x02", form)
    found = re.fullmatch("(.*?)".join(map(re.escape, literals)), template)
    rows = []
    for k in reversed(range(len(marks) if found else 0)):
        begin, end = found.span(k + 1)
        held = template[begin:end]
        # What cannot be found by itself is replaced together with all that stands before it.
        alone = held and template.find(held) == begin
        binding, offset = marks[k].groups()
        rows.append((held if alone else template[:end], "" if alone else template[:begin], binding, int(offset) if offset else None))
    return rows if all(pattern for pattern, *_ in rows) else []


def _rows_of_set(lines: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for line in lines.sort_values(["file_path", "line_no"]).itertuples():
        for pattern, prefix, binding, offset in substitutions(line.template, line.form):
            rows.append((line.template_set, line.file_path, len(rows) + 1, line.line_no, pattern, prefix, binding, offset))
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in SLOT_SCHEMA.split(", ")])
    return table.astype({"port_offset": "Int32"})


def learned_slots(files: DataFrame, runs: DataFrame, templates: DataFrame) -> DataFrame:
    """A substitution table from finished ``files`` (account, file_path, text), each account's run, and the templates.

    Blanks and carriage returns at the end of a line do not count.  A line that
    most files leave as it is gets no row.
    """
    examples = files.filter(F.col("text").isNotNull() & ~F.col("file_path").isin(HADOOP_WORKERS, SPARK_WORKERS)).join(
        runs.select("account", "template_set", "home_dir", "master", "second", "port_first").hint("shuffle_hash"), "account")
    known = templates.select("template_set", "file_path", F.transform(lines_of("text"), rstrip_blanks_cr).alias("_template"))
    paired = join_small(examples, known, ["template_set", "file_path"]).withColumn("_deployed", F.transform(lines_of("text"), rstrip_blanks_cr))
    lines = paired.select("template_set", "file_path", "home_dir", "master", "second", "port_first",
                          F.posexplode(F.arrays_zip("_template", "_deployed")).alias("_at", "_line"))
    both = lines.filter(F.col("_line._template").isNotNull() & F.col("_line._deployed").isNotNull())
    template, deployed = F.col("_line._template"), F.col("_line._deployed")
    # A line that equals its template needs no marks, and a marked one must not win by chance.
    forms = F.when(template == deployed, F.array(deployed)).otherwise(marked_forms(deployed))
    votes = (both.select("template_set", "file_path", (F.col("_at") + 1).alias("line_no"), template.alias("template"), F.explode(forms).alias("form"))
             .groupBy("template_set", "file_path", "line_no", "template", "form").agg(F.count("*").alias("n")))
    usable = F.udf(lambda t, f: t == f or bool(substitutions(t, f)), "boolean")
    best = (votes.filter(usable("template", "form")).groupBy("template_set", "file_path", "line_no", "template")
            .agg(F.min(F.struct((-F.col("n")).alias("rank"), (F.col("form") != F.col("template")).alias("changed"), "form"))["form"].alias("form")))
    return best.filter("form != template").groupBy("template_set").applyInPandas(_rows_of_set, SLOT_SCHEMA)


def learn_template_slots(spark: SparkSession, root: str) -> DataFrame:
    """Which template lines setup fills in, and with what, as current deployed files show it."""
    return learned_slots(with_file_path(current_files(spark, root)), latest_valid_runs(read_table(spark, root, "setup_answers")),
                         template_files(read_table(spark, root, "conf_archives")))
