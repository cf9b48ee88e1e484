"""Latest-row selection per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from confsmith.operators.joins import tasks_for


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """Keep the greatest row per ``keys`` by ``order_desc`` (all descending).

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key sends at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_wide_rows(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """Like :func:`latest_per_key`, for rows with large columns such as whole files.

    The rows to keep are chosen by keys and order alone and then looked up, so
    large values are not sorted while a scan of any size is read.  Of rows equal
    in keys and order, one is kept; for that they are sorted in tasks whose number
    grows with the bytes of ``df``.
    """
    row = F.struct(*keys, *order_desc).alias("_row")
    wide = [c for c in df.columns if c not in (*keys, *order_desc)]
    chosen = latest_per_key(df.select(*keys, *order_desc), keys, order_desc).select(row)
    found = df.select(row, *wide).repartition(tasks_for(df), "_row").join(chosen.hint("shuffle_hash"), "_row")
    # Structs match where fields are null, as the groups of a window do.
    one = latest_per_key(found, ["_row"], ["_row"])
    return one.select(*[F.col(c) if c in wide else F.col("_row")[c].alias(c) for c in df.columns])
