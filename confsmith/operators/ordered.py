"""Ordered per-key scans that stay parallel when one key is hot.

A window partitioned by the key alone sorts all of a key's rows in one task;
if one account holds a third of the table, so does that task.  These helpers
cut each key's timeline into time buckets instead: the window runs per
(key, bucket), and a small per-bucket summary (one row per key and bucket)
carries values across bucket edges with a window over the buckets only.
The result equals the plain per-key window:

* :func:`running_sums`  - sums over the rows before (or up to) each row;
* :func:`fill_forward`  - last non-NULL value before (or at) each row;
* :func:`fill_backward` - first non-NULL value after (or at) each row;
* :func:`scan`          - any mix of the three in a single pass.

``order`` must start with the timestamp column the buckets are cut from,
so bucket order agrees with row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confsmith.functions.time import epoch_us

DAY_US = 24 * 3600 * 1_000_000
B = "_bkt"


def with_bucket(df: DataFrame, time_col: str, width_us: int = DAY_US) -> DataFrame:
    """Add the time bucket column used by the scans below."""
    return df.withColumn(B, F.floor(epoch_us(F.col(time_col)) / F.lit(width_us)))


def _in_bucket(key: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*key, B).orderBy(*order)


def _over_buckets(key: list[str]) -> Window:
    return Window.partitionBy(*key).orderBy(B)


def scan(df: DataFrame, key: list[str], order: list[str], sums: dict[str, Column] | None = None,
         forward: dict[str, Column] | None = None, backward: dict[str, Column] | None = None,
         inclusive: bool = False) -> DataFrame:
    """Running sums and forward/backward fills in one bucketed pass.

    * ``sums``: sum over the key's rows before (and, if ``inclusive``, at) each row;
    * ``forward``: last non-NULL value before (or at) each row;
    * ``backward``: first non-NULL value after (or at) each row.

    All share one window over (key, bucket), one per-bucket summary, one
    window over the key's buckets and one join back.
    """
    sums, forward, backward = sums or {}, forward or {}, backward or {}
    names = [*sums, *forward, *backward]
    d = df
    for out, expr in {**sums, **forward, **backward}.items():
        d = d.withColumn(f"_v_{out}", expr)
    w = _in_bucket(key, order)
    upto = 0 if inclusive else -1
    after = 0 if inclusive else 1
    for out in sums:
        d = d.withColumn(f"_in_{out}", F.coalesce(F.sum(f"_v_{out}").over(
            w.rowsBetween(Window.unboundedPreceding, upto)), F.lit(0)))
    for out in forward:
        d = d.withColumn(f"_in_{out}", F.last(f"_v_{out}", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, upto)))
    for out in backward:
        d = d.withColumn(f"_in_{out}", F.first(f"_v_{out}", ignorenulls=True).over(
            w.rowsBetween(after, Window.unboundedFollowing)))

    def edge(out: str, agg):
        keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col(f"_v_{out}").alias("v"))
        return agg(F.when(F.col(f"_v_{out}").isNotNull(), keyed))["v"].alias(f"_e_{out}")

    summary = d.groupBy(*key, B).agg(
        *[F.sum(f"_v_{o}").alias(f"_e_{o}") for o in sums],
        *[edge(o, F.max) for o in forward], *[edge(o, F.min) for o in backward])
    wb = _over_buckets(key)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    later = wb.rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        *key, B,
        *[F.coalesce(F.sum(f"_e_{o}").over(before), F.lit(0)).alias(f"_c_{o}") for o in sums],
        *[F.last(f"_e_{o}", ignorenulls=True).over(before).alias(f"_c_{o}") for o in forward],
        *[F.first(f"_e_{o}", ignorenulls=True).over(later).alias(f"_c_{o}") for o in backward])
    j = d.join(carry, [*key, B])
    for out in sums:
        j = j.withColumn(out, F.col(f"_c_{out}") + F.col(f"_in_{out}"))
    for out in [*forward, *backward]:
        j = j.withColumn(out, F.coalesce(F.col(f"_in_{out}"), F.col(f"_c_{out}")))
    return j.drop(*[f"_{p}_{o}" for o in names for p in ("v", "in", "c")])


def running_sums(df: DataFrame, key: list[str], order: list[str], values: dict[str, Column],
                 inclusive: bool = True) -> DataFrame:
    """Add, per ``values`` entry, the sum over the key's rows before (and at) each row."""
    return scan(df, key, order, sums=values, inclusive=inclusive)


def fill_forward(df: DataFrame, key: list[str], order: list[str], values: dict[str, Column],
                 inclusive: bool = False) -> DataFrame:
    """Add, per ``values`` entry, the last non-NULL value before (or at) each row."""
    return scan(df, key, order, forward=values, inclusive=inclusive)


def fill_backward(df: DataFrame, key: list[str], order: list[str], values: dict[str, Column],
                  inclusive: bool = False) -> DataFrame:
    """Add, per ``values`` entry, the first non-NULL value after (or at) each row."""
    return scan(df, key, order, backward=values, inclusive=inclusive)
