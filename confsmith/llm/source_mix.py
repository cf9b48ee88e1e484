"""Interleaving sources to target weights by release times and deadlines.

The texts of each source are dealt into blocks of about equal size.  With a
share w of the mix, block k of a source (from 1) is released at time
(k - 1) / w and due at k / w, one block being served per unit of time.  Serving
the released block with the earliest deadline keeps every source less than one
block from its share at all times.

Shares are whole numbers that sum to ``period``, so the served order repeats
after that many blocks.  Sources too small for a slot in every period are served
in the slots of one common source, by a schedule of their own.  It is worked out once for one period, and every block
finds its place by an equi-join; no task sees more than a slice of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from confsmith.operators.joins import join_small
from confsmith.session import checkpoint_root

PERIOD = 1000
SLOTS_PER_SOURCE = 8
#: Stands for all small sources together; no JSON object is spelled like this.
POOL = "small sources"
BLOCK_BYTES = 1 << 20
SLICE_TEXTS = 500


def _slots(period: int) -> Column:
    """Slots of a whole number of periods, enough for all rows."""
    return period * F.ceil(SLOTS_PER_SOURCE * F.count("*").over(Window.partitionBy(F.lit(0))) / period)


def _exact_share(period: int) -> Column:
    return F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0))) * _slots(period)


def whole_shares(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """(source, share) from (source, weight): whole shares of at least 1 that sum to the period.

    The period is repeated until it has ``SLOTS_PER_SOURCE`` slots for each source.
    """
    every = Window.partitionBy(F.lit(0))
    exact = weights.select("source", _slots(period).alias("period"), _exact_share(period).alias("exact"))
    least = exact.withColumn("share", F.greatest(F.lit(1), F.floor("exact")))
    # What rounding leaves goes to those that lack most; what is too much comes off the largest.
    left = F.col("period") - F.sum("share").over(every)
    lacking = F.row_number().over(every.orderBy(F.desc(F.col("exact") - F.col("share")), "source"))
    largest = F.row_number().over(every.orderBy(F.desc("share"), "source"))
    ranked = least.select("source", "share", left.alias("left"), lacking.alias("lacking"), largest.alias("largest"))
    return ranked.select("source", (F.col("share") + F.when(F.col("left") >= 0, (F.col("lacking") <= F.col("left")).cast("long"))
                                    .otherwise(F.when(F.col("largest") == 1, F.col("left")).otherwise(0))).alias("share"))


def serving_order(shares: DataFrame) -> DataFrame:
    """(source, share, turn, slot): when, within a period, each source is served for the ``turn``-th time.

    Sources with equal shares have equal deadlines and take turns, so each
    distinct share needs one number of state.  One row holds them all and is
    folded over the slots of a period: there are at most about sqrt(2 * period)
    distinct shares.
    """
    members = shares.groupBy("share").agg(F.array_sort(F.collect_list("source")).alias("sources"))
    row = members.agg(F.array_sort(F.collect_list(F.struct("share", F.size("sources").alias("n")))).alias("classes"),
                      F.sum(F.col("share") * F.size("sources")).cast("long").alias("period"))

    def serve(state: Column, slot: Column) -> Column:
        # Each served k times, the next blocks of a class are released at k * period / share and due at (k + 1) * period / share.
        waiting = F.transform("classes", lambda c, i: F.struct(
            F.ceil((F.floor(state["served"][i] / c["n"]) + 1) * F.col("period") / c["share"]).alias("due"), i.alias("at"),
            (F.floor(F.floor(state["served"][i] / c["n"]) * F.col("period") / c["share"]) <= slot).alias("released")))
        chosen = F.array_min(F.filter(waiting, lambda w: w["released"]))["at"]
        return F.struct(F.transform(state["served"], lambda n, i: n + (i == chosen).cast("long")).alias("served"),
                        F.concat(state["order"], F.array(F.struct(chosen.alias("at"), (state["served"][chosen]).alias("nth"))))
                        .alias("order"))

    start = F.struct(F.transform("classes", lambda c: F.lit(0).cast("long")).alias("served"),
                     F.array().cast("array<struct<at:int,nth:bigint>>").alias("order"))
    served = row.select("classes", F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("period") - 1), start, serve,
                                               lambda s: s["order"]).alias("order"))
    slots = (served.select("classes", F.posexplode("order").alias("slot", "served"))
             .select(F.col("classes")[F.col("served.at")]["share"].alias("share"), F.col("served.nth").alias("nth"), F.col("slot").cast("long").alias("slot")))
    size = F.size("sources")
    return slots.join(members, "share").select(F.col("sources")[(F.col("nth") % size).cast("int")].alias("source"), "share",
                                               F.floor(F.col("nth") / size).alias("turn"), "slot")


def tempered_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """(source, weight): sizes raised to a power below 1, which lifts small sources."""
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    return docs.groupBy("source").agg(F.pow(size.cast("double"), F.lit(power)).alias("weight"))


def _blocks(docs: DataFrame, block_bytes: int, slice_texts: int) -> DataFrame:
    """``docs`` with ``_block``, the number of its block in its source, and ``_place`` inside the source.

    Texts of a source are shuffled by hash into slices.  Running sizes are taken
    inside slices, and slice totals, a small table, give where each slice starts.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    slices = docs.groupBy("_source").agg((F.count("*") / slice_texts + 1).cast("long").alias("_slices"))
    sized = join_small(docs.withColumn("_size", size), slices, ["_source"]).withColumn(
        "_slice", F.pmod(F.col("_hash"), F.col("_slices")))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy("_source", "_slice").agg(F.sum("_size").alias("_total")).select(
        "_source", "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_slice").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_within", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    place = F.col("_start") + F.col("_within")
    return join_small(placed, starts, ["_source", "_slice"]).withColumn("_place", place).withColumn(
        "_block", F.floor(place / block_bytes))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, period: int = PERIOD, block_bytes: int = BLOCK_BYTES,
                slice_texts: int = SLICE_TEXTS) -> DataFrame:
    """``docs`` with ``slot`` and ``place``; ordered by both, the sources are mixed to their weights.

    ``weights`` has a row (source, weight) for each source, by default tempered
    sizes.  Every row is kept: when a source runs out, its slots stay empty and
    the others go on in proportion.  A null source is a source of its own; a source
    without a positive weight counts as the smallest.  Shares count bytes, so a
    text longer than a block leaves the slots it fills to no other text.  Null and
    empty texts count one byte.  Repeated rows all appear.  Columns of ``docs`` named ``slot``
    or ``place`` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("slot", "place")])
    name = F.to_json(F.struct("source"))
    weights = (tempered_weights(docs) if weights is None else weights).groupBy(name.alias("source")).agg(
        F.greatest(F.coalesce(F.max("weight"), F.lit(0.0)), F.lit(1e-9)).alias("weight"))
    found = docs.groupBy(name.alias("source")).agg(F.lit(1e-9).alias("least"))
    weights = found.join(weights, "source", "left").select("source", F.coalesce("weight", "least").alias("weight"))
    # Sources with less than one slot a period share the slots of one, so that they take nothing from the others.
    weights = weights.select("source", "weight", (_exact_share(period) < 1).alias("small")).checkpoint()
    small, large = weights.filter("small").select("source", "weight"), weights.filter("not small").select("source", "weight")
    keyed = docs.withColumn("_source", name).withColumn("_hash", F.xxhash64("doc_id", "text"))
    blocks = _blocks(keyed, block_bytes, slice_texts)
    if small.count() > 1:
        pool = small.agg(F.lit(POOL).alias("source"), F.sum("weight").alias("weight"))
        blocks = _serve(blocks, small, period, F.lit(POOL))
    else:
        pool = small
    served = _serve(blocks, large.unionByName(pool), period, F.col("_source"))
    return (served.withColumnsRenamed({"_block": "slot", "_place": "place"})
            .select(*[F.col(f"`{c}`") for c in docs.columns], "slot", "place"))


def _serve(blocks: DataFrame, weights: DataFrame, period: int, source: Column) -> DataFrame:
    """``blocks`` with the slot of each block as ``_block`` and its source renamed, where ``weights`` has the source; others stay."""
    order = serving_order(whole_shares(weights, period)).select(
        F.col("source").alias("_source"), F.col("share").alias("_share"), F.col("turn").alias("_turn"), F.col("slot").alias("_slot")).checkpoint()
    total = F.lit(order.count())
    turns = join_small(blocks, order.groupBy("_source").agg(F.first("_share").alias("_share")), ["_source"], "left")
    served = join_small(turns.withColumn("_turn", F.pmod("_block", "_share")), order.drop("_share"), ["_source", "_turn"], "left")
    known = F.col("_share").isNotNull()
    return (served.withColumn("_block", F.when(known, F.floor(F.col("_block") / F.col("_share")) * total + F.col("_slot")).otherwise(F.col("_block")))
            .withColumn("_source", F.when(known, source).otherwise(F.col("_source"))).drop("_share", "_turn", "_slot"))
