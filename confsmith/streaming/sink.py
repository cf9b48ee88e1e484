"""Idempotent micro-batch output folders for ``foreachBatch`` sinks.

Every micro-batch writes its rows to ``<path>/batch_id=<n>`` with overwrite.
If a query stops after writing but before committing, the restart replays
the same batch id and rewrites the same folder, so nothing is lost or
doubled.  Readers take, per key, the rows of the greatest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch folders (with ``batch_id``), or an empty frame if none yet."""
    from pyspark.sql import types as T
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_batch_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each key's greatest batch id (all rows of that batch are kept)."""
    w = Window.partitionBy(*key)
    return (df.withColumn("_last", F.max("batch_id").over(w))
              .filter(F.col("batch_id") == F.col("_last")).drop("_last", "batch_id"))


def compact_batches(spark: SparkSession, path: str, schema, key: list[str], out_path: str,
                    whole_batch: bool = False) -> DataFrame:
    """Fold the batch folders under ``path`` into one table at ``out_path``.

    Keeps, per key, the rows of the greatest batch id (``whole_batch``: all
    rows of a key's last batch, as :func:`latest_batch_rows` does; otherwise
    one row per key).  The result is written to a new location with the last
    folded batch id in a ``batch_id`` column, so readers can union it with
    the batch folders written after it; nothing is deleted.
    """
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    w = Window.partitionBy(*key)
    kept = (rows.withColumn("_last", F.max("batch_id").over(w))
                .filter(F.col("batch_id") == F.col("_last")).drop("_last"))
    if not whole_batch:
        kept = kept.dropDuplicates(key)
    kept.withColumn("batch_id", F.lit(last).cast("long")).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
