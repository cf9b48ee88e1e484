"""Columns computed from a text column in Arrow batches, and blocks of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsmith.llm.words import slices

BLOCK_BYTES = 16 << 20


def with_text_columns(df: DataFrame, added: str, start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
                      text: str = "text", drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string) computed from ``text``.

    ``start`` runs once in each task and returns the function that turns a
    slice of the texts into the added columns.  A column of ``df`` that has
    the name of an added one is replaced; those in ``drop`` are left out.
    """
    new = T.StructType.fromDDL(added)
    gone = {n.lower() for n in new.names} | {n.lower() for n in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in slices(batches, "_text"):
            columns = [*part.columns[:-1], *compute(part.column("_text"))]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], *new.names])

    source = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias("_text"))
    return source.mapInArrow(run, T.StructType([*kept, *new.fields]))


def text_bytes(df: DataFrame, text: str = "text") -> int:
    return df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def block_of(key: Column, total_bytes: int, block_bytes: int = BLOCK_BYTES) -> Column:
    """A block number by hash of ``key``, for blocks of about ``block_bytes`` of text."""
    return F.pmod(F.xxhash64(key), F.lit(total_bytes // block_bytes + 1)).cast("int")
