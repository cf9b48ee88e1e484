"""Jobs comparing template sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.functions.lcs import lcs_len
from confsmith.functions.text import lines_of
from confsmith.sources.archives import template_files
from confsmith.sources.tables import read_table


def version_diff(files: DataFrame, old: str, new: str) -> DataFrame:
    """Per file path of either set: presence and LCS-based added/removed line counts."""
    a = files.filter(F.col("template_set") == old).select("file_path", lines_of("text").alias("a"))
    b = files.filter(F.col("template_set") == new).select("file_path", lines_of("text").alias("b"))
    j = a.join(b, "file_path", "full_outer")
    common = lcs_len(F.coalesce("a", F.array()), F.coalesce("b", F.array()))
    j = j.withColumn("_lcs", common)
    return j.select(
        "file_path",
        F.col("a").isNotNull().alias(f"in_{old}"),
        F.col("b").isNotNull().alias(f"in_{new}"),
        (F.coalesce(F.size("b"), F.lit(0)) - F.col("_lcs")).cast("int").alias("n_added"),
        (F.coalesce(F.size("a"), F.lit(0)) - F.col("_lcs")).cast("int").alias("n_removed"))


def template_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Line-level differences between template sets v1 and v2."""
    return version_diff(template_files(read_table(spark, root, "conf_archives")), "v1", "v2")


def template_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Slots that cannot apply to their template: the template file is missing
    from the set's readable archives, the line does not exist, or the line
    does not contain the pattern.  Found before any rendering runs.

    ``problem`` is 'no_file', 'no_line' or 'no_pattern'.
    """
    files = template_files(read_table(spark, root, "conf_archives")).select(
        "template_set", "file_path", lines_of("text").alias("lines"))
    slots = (read_table(spark, root, "template_slots").dropDuplicates(["template_set", "seq"])
             .select("template_set", "file_path", "seq", "line_no", "pattern"))
    j = slots.join(files, ["template_set", "file_path"], "left")
    line = F.try_element_at(F.col("lines"), F.col("line_no"))
    problem = (F.when(F.col("lines").isNull(), F.lit("no_file"))
                .when((F.col("line_no") < 1) | line.isNull(), F.lit("no_line"))
                .when(F.instr(line, F.col("pattern")) == 0, F.lit("no_pattern")))
    return (j.withColumn("problem", problem).filter(F.col("problem").isNotNull())
             .select("template_set", "file_path", "seq", "line_no", "pattern", "problem"))
