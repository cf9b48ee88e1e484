"""Writers for job outputs.

* ``write_account_folders``: one folder per account (``account=<name>``);
  with dynamic partition overwrite only the accounts present in the
  written DataFrame are replaced, every other folder is left alone.  The
  commit is a staged rename, so a rerun after a failure rewrites the same
  folders and leaves no partial output.
* ``write_table``: a plain Parquet table replaced in full.
* ``merge_by_key``: upsert rows into a stored Parquet table partitioned by
  a key column, rewriting only the partitions of keys that change.
* ``replace_keys``: the same for a table in a fixed number of folders by hash
  of the key, for keys too many to have a folder each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsmith.session import checkpoint_root

BUCKET = "key_bucket"
#: Tasks for each core that write or list one folder per key.
FOLDER_TASKS = 4


def folder_tasks(spark: SparkSession) -> int:
    return FOLDER_TASKS * spark.sparkContext.defaultParallelism


def write_account_folders(df: DataFrame, path: str, account_col: str = "account") -> None:
    """Write ``df`` as one folder per account, replacing those accounts' folders.

    Opening files takes the time here, so all cores share the folders, however
    few bytes they hold.  Tasks move their own files to the staging folder, so
    that the driver moves each folder only once.
    """
    spark = df.sparkSession
    tasks = max(folder_tasks(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (df.repartition(tasks, account_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
       .partitionBy(account_col).parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema`` if none exists yet.

    Each task lists many folders: to list one takes less time than to start a task.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(folder_tasks(spark)))
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a missing folder is an empty table
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    finally:
        spark.conf.set(key, before)


def merge_by_key(spark: SparkSession, path: str, changed: DataFrame, key: str) -> None:
    """Replace the stored rows of every ``key`` value present in ``changed``.

    The stored table is partitioned by ``key``; dynamic partition overwrite
    rewrites just those partitions.  Rows of other keys are untouched, and
    writing the same ``changed`` twice gives the same table.
    """
    write_account_folders(changed, path, key)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table stored by :func:`replace_keys`, or an empty one if there is none yet."""
    return read_table_or_empty(spark, path, T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).drop(BUCKET)


def replace_keys(spark: SparkSession, path: str, changed: DataFrame, key: str, schema: T.StructType, buckets: int = 64) -> None:
    """Replace the stored rows of every ``key`` value in ``changed``, in a table kept in ``buckets`` folders by hash of the key.

    Only folders of changed keys are rewritten, other keys' rows in them are
    carried over, and writing the same rows twice gives the same table.  A table
    keeps the number of ``buckets`` it began with; a folder should hold a few GB at most.
    """
    checkpoint_root(spark)
    changed = changed.select(*schema.names).withColumn(BUCKET, _bucket(key, buckets)).checkpoint()
    touched = [r[0] for r in changed.select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
    stored = read_table_or_empty(spark, path, changed.schema).filter(F.col(BUCKET).isin(touched))
    others = stored.join(changed.select(F.col(key).alias("_key")).distinct(), F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    # The checkpoint cuts the stored table out of the lineage of what replaces it.
    rows = changed.unionByName(others.select(*changed.columns).checkpoint())
    rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def changed_keys(current: DataFrame, stored: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keys whose ``version_col`` in ``current`` differs from the stored one (or is new)."""
    s = stored.select(key, F.col(version_col).alias("_stored")).distinct()
    c = current.select(key, version_col).distinct()
    return (c.join(s, key, "left")
             .filter(F.col("_stored").isNull() | (F.col("_stored") != F.col(version_col)))
             .select(key).distinct())
