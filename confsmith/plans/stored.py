"""Jobs that keep their result as a stored table and return what they stored.

Each writes to a new folder below ``spark.checkpoint.dir``.  To keep one table
current over many loads, call the function that it uses with your own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.operators.ordered import fill_backward, fill_forward, running_sums, with_bucket
from confsmith.plans.answers import reject_setup_answers
from confsmith.plans.deployments import FILE_KEY
from confsmith.plans.incremental import merge_latest_snapshots, merge_param_history, read_rendered, run_setup_job
from confsmith.plans.rendering import configure_clusters
from confsmith.session import checkpoint_root, scratch_dir
from confsmith.sinks.archives import read_tar_files, write_tar_archives
from confsmith.sinks.tables import write_table
from confsmith.sources.tables import read_table


def write_configurations(spark: SparkSession, root: str) -> DataFrame:
    """The setup job with all its tables: rendered files by account, quarantined runs, unreadable archives."""
    target = scratch_dir(spark, "setup-job")
    run_setup_job(spark, root, target)
    return read_rendered(spark, f"{target}/accounts")


def write_rejected_answers(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of setup runs that fail validation."""
    target = scratch_dir(spark, "rejected-answers")
    write_table(reject_setup_answers(spark, root), target)
    return spark.read.parquet(target)


def write_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The table of current files, after merging in all of ``node_files``."""
    return merge_latest_snapshots(spark, read_table(spark, root, "node_files"), scratch_dir(spark, "latest-snapshots"))


def write_param_history(spark: SparkSession, root: str) -> DataFrame:
    """The versioned table of cluster parameters, after merging in all of ``setup_answers``."""
    return merge_param_history(spark, read_table(spark, root, "setup_answers"), scratch_dir(spark, "param-history"))


def text_periods(node_files: DataFrame) -> DataFrame:
    """For each file, the periods in which it held one text, named by the text's SHA-256.

    Snapshots count in the order of their collection, repeated rows once.  Time
    buckets keep a file with a very long history from being one task.
    """
    order = ["collected_at", "snapshot_id"]
    shots = node_files.select(*FILE_KEY, *order, F.sha2("text", 256).alias("sha256")).distinct()
    shots = fill_forward(with_bucket(shots, "collected_at"), FILE_KEY, order, {"_last": F.struct("sha256")})
    first = F.col("_last").isNull() | ~F.col("sha256").eqNullSafe(F.col("_last.sha256"))
    numbered = running_sums(shots, FILE_KEY, order, {"_period": first.cast("long")})
    start = F.min(F.struct(*order))
    periods = numbered.groupBy(*FILE_KEY, "_period").agg(
        start["snapshot_id"].alias("first_snapshot_id"), start["collected_at"].alias("valid_from"),
        F.first("sha256").alias("sha256"), F.count("*").alias("n_snapshots"))
    closed = fill_backward(with_bucket(periods, "valid_from"), FILE_KEY, ["valid_from", "_period"], {"valid_to": F.col("valid_from")})
    return closed.select(*FILE_KEY, "first_snapshot_id", "valid_from", "valid_to", "sha256", "n_snapshots")


def store_file_history(spark: SparkSession, root: str) -> DataFrame:
    """Collected files stored compactly: ``texts`` holds every distinct text once, ``periods`` who held it when.

    Joined on ``sha256`` they give back the text of every snapshot.
    """
    target, files = scratch_dir(spark, "file-history"), read_table(spark, root, "node_files")
    texts = files.filter("text is not null").select(F.sha2("text", 256).alias("sha256"), "text").dropDuplicates(["sha256"])
    write_table(texts, f"{target}/texts")
    write_table(text_periods(files), f"{target}/periods")
    return spark.read.parquet(f"{target}/periods")


def publish_config_archives(spark: SparkSession, root: str) -> DataFrame:
    """One gzipped tar archive per account with its finished configuration, read back from where it was published.

    An account's older archive in the same folder is replaced; unpacked in its
    home directory it puts every file in place.
    """
    checkpoint_root(spark)
    target, files = scratch_dir(spark, "config-archives"), configure_clusters(spark, root).select("account", "run_id", "file_path", "text").checkpoint()
    write_tar_archives(files, target, "account", "file_path", "text")
    sums = files.groupBy("account").agg(F.max("run_id").alias("run_id"), F.count("*").alias("n_files"),
                                        F.sum(F.octet_length("text")).cast("long").alias("n_bytes"))
    return sums.join(read_tar_files(spark, target, "account"), "account")
