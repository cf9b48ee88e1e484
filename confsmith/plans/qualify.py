"""Full host names in deployed files, by a table of pattern corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from confsmith.operators.substitute import substitute_lines
from confsmith.plans.deployments import current_files

COMMAND_SCHEMA = "seq int, endings array<string>, command string"
#: Domains are taken off first, so that names that have one do not get it twice.
FULL_NAMES = [
    (1, None, r"s/\.lab\.example//"),
    (2, [".xml", ".conf"], r"s|\([>/]\)\([a-z][a-z0-9-]*\):\([0-9]\)|\1\2.lab.example:\3|"),
    (3, ["/spark-env.sh"], r"s/^SPARK_MASTER_IP=[a-z][a-z0-9-]*/&.lab.example/"),
    (4, ["/masters", "/workers"], r"s/^[a-z][a-z0-9-]*/&.lab.example/"),
]


def qualify_host_names(spark: SparkSession, root: str, commands: DataFrame | None = None) -> DataFrame:
    """Current deployed files with full host names, or with any other table of ``commands`` applied."""
    commands = spark.createDataFrame(FULL_NAMES, COMMAND_SCHEMA) if commands is None else commands
    return substitute_lines(current_files(spark, root), commands).select("snapshot_id", "text", "n_applied")
