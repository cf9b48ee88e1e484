"""Propose new port blocks for accounts whose current clusters conflict.

Two iterative Spark phases, each round a few joins and aggregations with
the round's result checkpointed (lineage stays short):

1. Choose whom to move: every round, accounts with fewer conflicts than all
   their conflicting neighbours (ties by name) stay and these neighbours move.
   No two that stay conflict, and every round settles at least one account,
   so a group in which all conflict with all is settled in one round.
2. Give each mover a lab block of 25 ports (the first 16 are used): among
   the blocks free on all of its hosts (counting the clusters that stay and
   movers already placed) it proposes the r-th lowest, r being its rank
   among the unplaced movers on its busiest host; when several movers
   sharing a host still propose the same block, the smallest name wins and
   the others propose again next round.  A mover whose hosts have no free
   block in common gets none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsmith.plans.hosts import (BLOCK_SIZE, LAB_PORT_BASE, N_BLOCKS, PORT_SPAN, account_hosts,
                                   port_conflicts)
from confsmith.session import checkpoint_root


def choose_movers(edges: DataFrame) -> DataFrame:
    """(account, round) of the accounts to move; ``edges`` is (a, b) undirected."""
    spark = edges.sparkSession
    e = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    e = e.distinct().checkpoint()
    movers = spark.createDataFrame([], "account string, round int")
    rnd = 0
    while not e.isEmpty():
        deg = e.groupBy("a").agg(F.count(F.lit(1)).alias("d"))
        score = deg.select("a", F.struct("d", F.col("a").alias("n")).alias("s"))
        nb = (e.join(score.withColumnRenamed("a", "b").withColumnRenamed("s", "sb"), "b")
               .groupBy("a").agg(F.min("sb").alias("best_nb")))
        stay = score.join(nb, "a").filter(F.col("s") < F.col("best_nb")).select("a")
        move = (e.join(stay, "a", "left_semi").select(F.col("b").alias("account")).distinct()
                 .withColumn("round", F.lit(rnd)).checkpoint())
        movers = movers.unionByName(move)
        gone = move.select(F.col("account").alias("x"))
        e = (e.join(gone, e.a == gone.x, "left_anti").join(gone, e.b == gone.x, "left_anti")).checkpoint()
        rnd += 1
    return movers.checkpoint()


def assign_blocks(host_rows: DataFrame, movers: DataFrame) -> DataFrame:
    """(account, k) lab block per mover, null if its hosts have none left; ``host_rows`` is (account, host, port_first)."""
    spark = host_rows.sparkSession

    def blocks_of(df):
        lo = F.floor((F.col("port_first") - LAB_PORT_BASE) / BLOCK_SIZE)
        hi = F.floor((F.col("port_first") + PORT_SPAN - 1 - LAB_PORT_BASE) / BLOCK_SIZE)
        return (df.filter((hi >= 0) & (lo <= N_BLOCKS - 1))
                  .select("host", F.explode(F.sequence(F.greatest(lo, F.lit(0)),
                                                        F.least(hi, F.lit(N_BLOCKS - 1)))).alias("k")))

    stay = host_rows.join(movers, "account", "left_anti")
    taken = blocks_of(stay).distinct().checkpoint()
    todo = host_rows.join(movers.select("account"), "account", "left_semi").select("account", "host").checkpoint()
    placed = spark.createDataFrame([], "account string, k int")
    while not todo.isEmpty():
        # The free blocks of a mover are one array: all blocks but those taken on a host of its own.
        on_host = taken.groupBy("host").agg(F.collect_set("k").alias("ks"))
        free = (todo.join(on_host, "host", "left").groupBy("account").agg(F.flatten(F.collect_list("ks")).alias("ks"))
                    .select("account", F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(N_BLOCKS - 1).cast("long")), "ks").alias("free")))
        # Movers sharing a host spread their proposals: each takes its r-th
        # free block, r being its rank among the unplaced movers on its
        # busiest host, so most of them are placed in the same round.
        rank = (todo.withColumn("_r", F.row_number().over(Window.partitionBy("host").orderBy("account")))
                    .groupBy("account").agg(F.max("_r").alias("_r")))
        choice = free.join(rank, "account").select("account", F.when(
            F.size("free") > 0, F.col("free")[F.least("_r", F.size("free")) - 1]).cast("int").alias("k")).checkpoint()
        full, prop = choice.filter("k IS NULL"), choice.filter("k IS NOT NULL")
        placed = placed.unionByName(full)
        claims = todo.join(prop, "account")
        # On every (host, block) the smallest account name wins; a mover is
        # placed only if it wins on all of its hosts.
        winner = claims.groupBy("host", "k").agg(F.min("account").alias("w"))
        lost = (claims.join(winner, ["host", "k"]).filter(F.col("account") != F.col("w"))
                      .select("account").distinct())
        won = prop.join(lost, "account", "left_anti").checkpoint()
        placed = placed.unionByName(won)
        taken = taken.unionByName(todo.join(won, "account").select("host", "k")).distinct().checkpoint()
        todo = todo.join(won.unionByName(full).select("account"), "account", "left_anti").checkpoint()
    return placed


def port_block_reassignment(spark: SparkSession, root: str) -> DataFrame:
    """New port blocks for the fewest accounts needed to remove all conflicts."""
    checkpoint_root(spark)
    conflicts = port_conflicts(spark, root).select(F.col("account_a").alias("a"), F.col("account_b").alias("b"))
    movers = choose_movers(conflicts)
    hosts = account_hosts(spark, root)
    placed = assign_blocks(hosts, movers.select("account"))
    old = hosts.groupBy("account").agg(F.first("port_first").alias("old_port_first"),
                                       F.sort_array(F.collect_set("host")).alias("hosts"))
    first = (F.lit(LAB_PORT_BASE) + F.col("k") * BLOCK_SIZE).cast("int")
    return (placed.join(movers, "account").join(old, "account")
                  .select("account", "old_port_first", first.alias("new_port_first"),
                          (first + PORT_SPAN - 1).cast("int").alias("new_port_last"),
                          "hosts", F.col("round").alias("cover_round"),
                          F.when(F.col("k").isNull(), "no free block on all hosts").alias("reason")))
