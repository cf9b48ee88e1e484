"""From links between keys to one group number per row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsmith.operators.components import components_of_links


def local_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group labels of the rows and columns of a link matrix: those connected through it share one."""
    rows, columns = linked.shape
    left, right = np.arange(rows), np.full(columns, rows)
    while True:
        right = np.minimum(right, np.where(linked, left[:, None], rows).min(0, initial=rows))
        new = np.minimum(left, np.where(linked, right[None, :], rows).min(1, initial=rows))
        if (new == left).all():
            return left, right
        left = new


def with_components(rows: DataFrame, row_id: str, key: str, links: DataFrame) -> DataFrame:
    """``rows`` with ``component_id``, the smallest ``row_id`` among the rows whose keys are connected, and ``kept``.

    Rows with the same key belong together; rows with a null key stand alone.
    ``kept`` marks the row that gives its component the name, and rows without an id.
    """
    roots = components_of_links(rows.sparkSession, links).select(F.col("node").alias(key), F.col("component").alias("_root"))
    rooted = rows.join(roots, key, "left").withColumn("_root", F.coalesce("_root", key))
    least = rooted.filter(F.col("_root").isNotNull()).groupBy("_root").agg(F.min(row_id).alias("_least"))
    named: Column = F.when(F.col(row_id).isNotNull(), F.coalesce("_least", row_id))
    return (rooted.join(least, "_root", "left").withColumn("component_id", named)
            .withColumn("kept", F.coalesce(F.col(row_id) == F.col("component_id"), F.lit(True))).drop("_root", "_least"))
