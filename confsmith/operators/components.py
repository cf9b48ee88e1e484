"""Connected components by alternating star contractions.

Each round points the larger neighbours of every node at its smallest
neighbour, then does the same among the smaller ones.  Links shorten by about
half each time, so long chains need few rounds.  All steps are partially
aggregated ``min`` shuffles and joins with one row per node, so a node or group
with a third of all links is no single task.  Lineage is cut every round with a
reliable checkpoint in ``spark.checkpoint.dir``; the loop ends when a round
changes no link, which it always reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.session import checkpoint_root


def _contract(links: DataFrame) -> DataFrame:
    """One round over links (high, low) with high > low."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (both.join(least, "node").filter(F.col("other") > F.col("node"))
             .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    joined = large.join(least, "high")
    return (joined.select("high", F.col("least").alias("low"))
            .unionAll(joined.filter(F.col("low") != F.col("least")).select("low", "least")).distinct())


def components_of_links(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) from links, the pairs of nodes in the first two columns.

    ``component`` is the smallest node reachable.  Nodes without a link to
    another node do not appear; links with a null end are ignored.
    """
    checkpoint_root(spark)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        # Equal sums over row hashes stand for equal sets of links.
        row = F.xxhash64("high", "low").cast("decimal(38,0)")
        seen = links.agg(F.count("*"), F.sum(row)).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _contract(links).checkpoint()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionAll(links.select("low", "low")).distinct())


def connected_components(spark: SparkSession, membership: DataFrame) -> DataFrame:
    """(node, component) from memberships (group, node): the nodes of a group are linked.

    ``component`` is the smallest node reachable; a node alone is its own.
    """
    members = membership.select("group", "node")
    least = members.groupBy("group").agg(F.min("node").alias("least"))
    found = components_of_links(spark, members.join(least, "group").select("node", "least"))
    return (members.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
