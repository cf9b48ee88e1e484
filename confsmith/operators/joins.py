"""Joins against a small side whose size is measured before broadcasting.

The small side is broadcast only when a cheap aggregate over it proves it
under the row and byte bounds.  Beyond the bounds the join falls back to a
shuffle join whose keys are salted, so a low-cardinality key (three
template sets, say) cannot pile every big-side row into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsmith.session import checkpoint_root

DEFAULT_MAX_ROWS = 1_000_000
DEFAULT_MAX_BYTES = 64 << 20
DEFAULT_SALT_BUCKETS = 64
TASK_BYTES = 64 << 20


def _byte_estimate(df: DataFrame):
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df``; one small aggregation job."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(_byte_estimate(df)), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def tasks_for(df: DataFrame) -> int:
    """How many tasks get about ``TASK_BYTES`` of ``df`` each, for rows with whole files that have to be sorted.

    Shuffled files are compressed, so their size there says little about the memory they need.
    """
    return measure(df)[1] // TASK_BYTES + 1


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = DEFAULT_MAX_BYTES,
               salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join ``big`` with ``small`` on ``on``; broadcast only when proven small.

    The small side is computed once, into ``spark.checkpoint.dir``, measured
    there and then broadcast or joined through a shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_small supports inner and left joins")
    checkpoint_root(small.sparkSession)
    small = small.checkpoint()
    rows, nbytes = measure(small)
    if rows <= max_rows and nbytes <= max_bytes:
        return big.join(F.broadcast(small), on=on, how=how)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(salt_buckets))
    salted_big = big.withColumn("_salt", salt.cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on=[*on, "_salt"], how=how).drop("_salt")
