"""DataFrame operators over line-oriented documents.

* :func:`split_fields`   - blank-separated records into positioned rows;
* :func:`drop_last_lines` - strip a fixed-length footer from every document;
* :func:`assemble_lines` - build one ordered document per key from rows;
* :func:`append_lines`   - extend stored documents with new ordered rows.

All are projections or one aggregation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsmith.functions import text as T


def split_fields(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by ``pos`` (from 0) and ``field``, one row per field.

    Fields are maximal runs of characters other than space, tab and newline;
    NULL or blank input gives no rows.  Other columns pass through.
    """
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.posexplode(T.split_fields(col)).alias("pos", "field")) \
             .withColumn("pos", F.col("pos").cast("int"))


def drop_last_lines(docs: DataFrame, n: int = 5, col: str = "text") -> DataFrame:
    """Drop exactly the last ``n`` lines of every document (see ``functions.text``)."""
    return docs.withColumn(col, T.drop_last_lines(col, n))


def _ordered_values(rows: DataFrame, keys: list[str], order_by: list[str], value: str) -> DataFrame:
    """Per key, the non-NULL values ordered by ``order_by`` then value."""
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.col(value).alias("_v"))
    kept = F.when(F.col(value).isNotNull(), item)
    return (rows.groupBy(*keys).agg(F.sort_array(F.collect_list(kept)).alias("_items"))
                .withColumn("_vals", F.transform("_items", lambda x: x["_v"])).drop("_items"))


def assemble_lines(rows: DataFrame, keys: list[str], order_by: list[str], value: str) -> DataFrame:
    """One document per key: each value on its own terminated line, in order.

    Ties in ``order_by`` sort by the value; duplicates are kept; NULL values
    are skipped, and a key whose values are all NULL gets ``""``.  Each
    result is one string, so a key must fit in one task's memory; add a
    chunk column to ``keys`` for unbounded groups.
    """
    return (_ordered_values(rows, keys, order_by, value)
            .select(*keys, F.coalesce(T.lines_to_text(F.col("_vals")), F.lit("")).alias("text")))


def append_lines(docs: DataFrame, rows: DataFrame, on: list[str], order_by: list[str], value: str,
                 col: str = "text") -> DataFrame:
    """Extend each document with the ordered values of its key.

    Rows are aggregated per key before the join, so documents are never
    duplicated.  A non-empty document without a final newline gets one
    first; documents with nothing to add are unchanged; rows without a
    document are dropped.
    """
    vals = _ordered_values(rows, on, order_by, value)
    j = docs.join(vals, on, "left")
    has = F.col("_vals").isNotNull() & (F.size("_vals") > 0)
    return (j.withColumn(col, F.when(has & F.col(col).isNotNull(),
                                     F.concat(T.terminate(col), T.lines_to_text(F.col("_vals"))))
                          .otherwise(F.col(col)))
             .drop("_vals"))
