"""Tar archives written through Spark, one file per key.

An archive is one line of Spark's text writer, compressed by it with gzip, so
it goes to any store Spark can write, with the same staged commit as a table.
A tar archive ends in zero bytes; the last of them is the writer's line end.
"""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tar_of(members: list[dict]) -> bytes:
    """An uncompressed tar archive of regular files, from their ``name`` and ``content``."""
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w", format=tarfile.PAX_FORMAT) as tar:
        for member in members:
            info = tarfile.TarInfo(member["name"])
            info.size = len(member["content"])
            tar.addfile(info, io.BytesIO(member["content"]))
    return out.getvalue()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, members in zip(batch.column(0), batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array([key.as_py()], pa.string()), pa.array([tar_of(members.as_py())[:-1]], pa.binary())], ["key", "tar"])


def write_tar_archives(files: DataFrame, path: str, key: str, name: str, content: str) -> None:
    """One ``.gz`` file with a tar archive in the folder ``<key>=<value>`` for each value of ``key``.

    ``content`` is text (stored as UTF-8) or binary.  Archives of keys in
    ``files`` replace those written earlier; others stay.  Files without a name
    are left out, a null content is empty.  The files of one key are packed
    in one task, so they must fit its memory.
    """
    member = F.struct(F.col(name).alias("name"), F.coalesce(F.col(content).cast("binary"), F.lit(b"")).alias("content"))
    packed = (files.filter(F.col(name).isNotNull()).groupBy(F.col(key).cast("string").alias("key"))
              .agg(F.array_sort(F.collect_list(member)).alias("members")).mapInArrow(_pack, "key string, tar binary"))
    # The cast to string keeps the bytes as they are.
    (packed.select(F.col("key").alias(key), F.col("tar").cast("string").alias("value")).write.mode("overwrite").partitionBy(key)
     .option("partitionOverwriteMode", "dynamic").option("lineSep", "\0").option("compression", "gzip").text(path))


def read_tar_files(spark: SparkSession, path: str, key: str) -> DataFrame:
    """(key, content): the archives of ``write_tar_archives`` as they lie in the store."""
    schema = f"path string, modificationTime timestamp, length long, content binary, `{key}` string"
    return spark.read.format("binaryFile").schema(schema).load(path).select(key, "content")
