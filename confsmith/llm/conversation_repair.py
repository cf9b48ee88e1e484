"""Conversations brought back to the order system, user, assistant, user, assistant, ...

A conversation is sound if its roles are nothing, or perhaps one system turn and
then pairs of user and assistant.  Each turn is kept (cost 0), given the other
speaker's role (1) or deleted (2), and empty turns are inserted (5); blank and
repeated turns must go, and a truncated turn that stays costs 5 more.  The
cheapest edits win; among equally cheap ones those whose initials (Delete,
Insert, Keep, Rerole), the audit, come first in the alphabet.

Conversations are cut into blocks of ``BLOCK_TURNS`` turn numbers, so one that
holds a third of all turns is spread over many tasks:

1. for every way through a block (state before, state after) a dynamic program
   finds the cheapest edits, and prefix doubling ranks their audits: by the
   first letter, then the first two, four, eight and so on;
2. one small row per block is enough to choose the states between the blocks;
3. the doubled pointers then give the edits of each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1024
BLANKS = " \t\n\x0b\f\r"
EDITS = np.array(["D", "I", "K", "R"])
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
ROLES = np.array([None, "system", "user", "assistant"])
#: States: nothing yet, after a system turn, after a user, after an assistant.  Who speaks next in each.
NEXT = np.array([2, 2, 3, 2])
#: Where keeping a turn of (no known role, system, user, assistant) leads from each state; -1: not allowed.
KEEP = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])
#: Turns to insert at the end of a conversation, by state.
MISSING = np.array([0, 2, 1, 0])
FAR = 1 << 40
BLANK, DUPLICATE, CUT = 1, 2, 3


def run_starts(batch: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Where a new value of the key columns begins; nulls are equal to each other."""
    new = np.zeros(max(len(batch) - 1, 0), bool)
    for key in keys:
        a, b = (batch.column(key).slice(at, len(new)) for at in (0, 1))
        new |= np.asarray(pc.fill_null(pc.not_equal(a, b), False)) | np.asarray(pc.xor(a.is_null(), b.is_null()))
    return np.flatnonzero(np.concatenate([[True], new])) if len(batch) else np.zeros(0, np.int64)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The sorted rows of a task in tables that end where a key ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*held, batch])
        last = int(run_starts(table, keys)[-1])
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class BlockEdits:
    """Cheapest edits through blocks of turns, for each state before (axis 1) and after (axis 2).

    ``first`` holds the first turn of each block.  A node is a place between two
    turns with a state and the state aimed at; an edit's initial fixes the node it leads to.
    """

    def __init__(self, first: np.ndarray, role: np.ndarray, fault: np.ndarray):
        length = np.diff(np.append(first, len(role)))
        self.begin = first + np.arange(len(first))
        end = self.begin + length
        places = len(role) + len(first)
        turn_at = np.arange(len(role)) + np.repeat(np.arange(len(first)), length)
        self.cost = np.full((places, 4, 4), FAR)
        self.edit = np.full((places, 4, 4), -1)
        to = np.arange(places * 16).reshape(places, 4, 4)
        own = to.copy()
        self.cost[end] = np.where(np.eye(4, dtype=bool), 0, FAR)
        roles, faults = np.zeros(places, np.int64), np.zeros(places, np.int64)
        roles[turn_at], faults[turn_at] = role, fault
        long_first = end[np.argsort(-length, kind="stable")]
        reaching = np.searchsorted(np.sort(-length), -np.arange(1, length.max(initial=0) + 1), side="right")
        for back, blocks in enumerate(reaching, 1):
            at = long_first[:blocks] - back
            after, kept = self.cost[at + 1], KEEP[:, roles[at]].T
            stays = np.where(np.isin(faults[at], (BLANK, DUPLICATE)), FAR, TRUNCATED * (faults[at] == CUT))[:, None, None]
            keep = np.where(kept[:, :, None] >= 0, stays + np.take_along_axis(after, np.maximum(kept, 0)[:, :, None], 1), FAR)
            rerole, delete = REROLE + stays + after[:, NEXT], DELETE + after
            best = np.minimum(np.minimum(keep, rerole), delete)
            for _ in range(2):
                best = np.minimum(best, INSERT + best[:, NEXT])
            ways = np.stack([delete, INSERT + best[:, NEXT], keep, rerole])
            chosen = ways.argmin(0)
            self.cost[at] = best = np.minimum(best, FAR)
            self.edit[at] = np.where(best < FAR, chosen, -1)
            there = np.stack([own[at + 1], own[at][:, NEXT], np.take_along_axis(own[at + 1], np.maximum(kept, 0)[:, :, None], 1),
                              own[at + 1][:, NEXT]])
            to[at] = np.where(best < FAR, np.take_along_axis(there, chosen[None], 0)[0], own[at])
        #: The node after 1, 2, 4, ... edits.
        self.jumps = [to.ravel()]
        while (self.edit.ravel()[self.jumps[-1]] >= 0).any():
            self.jumps.append(self.jumps[-1][self.jumps[-1]])

    def ranks(self) -> np.ndarray:
        """The order of the audits from the begin of each block."""
        rank = self.edit.ravel() + 1
        for jump in self.jumps[:-1]:
            rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        return rank.reshape(-1, 4, 4)[self.begin]

    def path(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(block, place, state) before each edit, in order, for one way through each block."""
        nodes = (self.begin * 16 + before * 4 + after)[:, None]
        for jump in self.jumps:
            nodes = np.concatenate([nodes, jump[nodes]], 1)
        block, step = np.nonzero(self.edit.ravel()[nodes] >= 0)
        node = nodes[block, step]
        return block, node, self.edit.ravel()[node]


SUMMARY = ("rows long, turns long, least long, most long, blank long, duplicate long, truncated long, illegal long, "
           "first int, last int, costs array<long>, ranks array<long>")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its faults, its ends, and cost and rank of every way through it."""
    for table in whole_runs(batches, ["conv_id", "_block"]):
        first = run_starts(table, ["conv_id", "_block"])
        role, fault = (table.column(c).to_numpy() for c in ("_role", "_fault"))
        edits = BlockEdits(first, role, fault)
        turn = table.column("turn").combine_chunks()
        known = np.asarray(turn.is_valid())
        new_turn = np.zeros(len(table), bool)
        new_turn[run_starts(table, ["conv_id", "_block", "turn"])] = True
        numbers = np.asarray(turn.fill_null(0))
        wrong = np.zeros(len(table), bool)
        wrong[1:] = ~np.isin(role[:-1] * 4 + role[1:], (1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2))
        wrong[first] = False
        last = np.append(first[1:], len(table)) - 1
        count = [np.add.reduceat(x.astype(np.int64), first) for x in
                 (np.ones(len(table)), new_turn & known, fault == BLANK, fault == DUPLICATE, fault == CUT, wrong)]
        ends = [pa.array(numbers[at], mask=~known[at]) for at in (first, last)]
        lists = [pa.array(list(x.reshape(len(first), 16)), pa.list_(pa.int64())) for x in (edits.cost[edits.begin], edits.ranks())]
        keys = table.select(["conv_id", "_block"]).take(pa.array(first)).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [*[c.combine_chunks() for c in keys.columns], pa.array(count[0]), pa.array(count[1]), *ends, *map(pa.array, count[2:]),
             pa.array(role[first], pa.int32()), pa.array(role[last], pa.int32()), *lists],
            ["conv_id", "_block", *[c.split()[0] for c in SUMMARY.split(", ")]])


ROUTE = ("before int, after int, missing int, is_first boolean, gaps long, blank long, duplicate long, truncated long, "
         "illegal long, cost long")


def choose_states(costs: np.ndarray, ranks: np.ndarray) -> tuple[list[int], int]:
    """The states before, between and after the blocks of one conversation, and the total cost."""
    rest = [INSERT * MISSING]
    for cost in costs[::-1]:
        rest.append((cost + rest[-1]).min(1))
    states = [0]
    for cost, rank, ahead in zip(costs, ranks, rest[-2::-1]):
        total = cost[states[-1]] + ahead
        states.append(int(np.where(total == total.min(), rank[states[-1]], FAR).argmin()))
    return states, int(rest[-1][0])


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block the states before and after it; a conversation's first block also carries its sums."""
    for table in whole_runs(batches, ["conv_id"]):
        starts = run_starts(table, ["conv_id"])
        costs, ranks = (np.asarray(table.column(c).combine_chunks().flatten()).reshape(-1, 4, 4) for c in ("costs", "ranks"))
        col = {c: table.column(c).to_pylist() for c in ("turns", "least", "most", "blank", "duplicate", "truncated", "illegal", "first", "last")}
        rows: list[tuple] = []
        for a, b in zip(starts, [*starts[1:], len(table)]):
            states, cost = choose_states(costs[a:b], ranks[a:b])
            turns = [x for c in ("least", "most") for x in col[c][a:b] if x is not None]
            gaps = max(turns) - min(turns) + 1 - sum(col["turns"][a:b]) if turns else 0
            joints = sum((x, y) not in ((1, 2), (2, 3), (3, 2)) for x, y in zip(col["last"][a:b - 1], col["first"][a + 1:b]))
            sums = [gaps, *(sum(col[c][a:b]) for c in ("blank", "duplicate", "truncated")), sum(col["illegal"][a:b]) + joints, cost]
            for k in range(b - a):
                rows.append((states[k], states[k + 1], int(MISSING[states[-1]]) if k == b - a - 1 else 0, k == 0, *(sums if k == 0 else [None] * 6)))
        types = [pa.int32()] * 3 + [pa.bool_()] + [pa.int64()] * 6
        yield pa.RecordBatch.from_arrays(
            [*[table.column(c).combine_chunks() for c in ("conv_id", "_block")], *[pa.array(x, t) for x, t in zip(zip(*rows), types)]],
            ["conv_id", "_block", *[c.split()[0] for c in ROUTE.split(", ")]])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block, in order; the first row of a block holds the way through it, the others its turns."""
    for table in whole_runs(batches, ["conv_id", "_block"]):
        heads = run_starts(table, ["conv_id", "_block"])
        before, after, missing = (table.column(c).combine_chunks().take(pa.array(heads)).to_numpy() for c in ("before", "after", "missing"))
        is_turn = np.ones(len(table), bool)
        is_turn[heads] = False
        table, first = table.filter(pa.array(is_turn)).combine_chunks(), heads - np.arange(len(heads))
        role, fault = (table.column(c).to_numpy() for c in ("_role", "_fault"))
        edits = BlockEdits(first, role, fault)
        block, node, edit = edits.path(before, after)
        state, turn = node // 4 % 4, node // 16 - block
        # A conversation may end with turns to insert.
        block, edit, turn = (np.concatenate([x, np.repeat(y, missing)]) for x, y in
                             ((block, np.arange(len(first))), (edit, np.full(len(first), 1)), (turn, np.zeros(len(first), np.int64))))
        last = np.repeat(after, missing)
        last[np.flatnonzero(np.diff(np.repeat(np.arange(len(first)), missing), prepend=-1) == 0)] = 2
        state = np.concatenate([state, last])
        order = np.argsort(block, kind="stable")
        block, edit, turn, state = (x[order] for x in (block, edit, turn, state))
        place = np.arange(len(block)) - np.searchsorted(block, block)
        source = pa.array(turn, mask=edit == 1)
        new_role = pa.array(np.where(np.isin(edit, (1, 3)), ROLES[NEXT[state]], None), pa.string())
        keys = [table.column(c).combine_chunks().take(pa.array(first[block])) for c in ("conv_id", "_block")]
        turn_number, old_role, text = (table.column(c).combine_chunks().take(source) for c in ("turn", "role", "text"))
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(place), pa.array(EDITS[edit]), turn_number, pc.coalesce(new_role, old_role), pc.fill_null(text, "")],
            ["conv_id", "block", "place", "edit", "turn", "role", "text"])


def _turns_and_routes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their faults and blocks, and the way through each block."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ending = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(ending == "", BLANK).when(F.col("_copy") > 1, DUPLICATE)
             .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), CUT).otherwise(0))
    initial = F.substring("role", 1, 1)
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .withColumn("_copy", F.row_number().over(seen))
            .select("conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 63)).alias("_block"), "turn", "role", "text",
                    F.xxhash64("role", "text").alias("_tie"),
                    F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0).cast("long").alias("_role"),
                    fault.cast("long").alias("_fault")))
    summary = _in_blocks(rows.drop("role", "text"), "turn", "_tie").mapInArrow(_summarize, f"{_keys(turns)}, {SUMMARY}")
    routes = summary.repartition("conv_id").sortWithinPartitions("conv_id", "_block").mapInArrow(_route, f"{_keys(turns)}, {ROUTE}")
    return rows, routes


def _keys(turns: DataFrame, block: str = "_block") -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {block} long"


def _in_blocks(rows: DataFrame, *order: str | Column) -> DataFrame:
    return rows.repartition("conv_id", "_block").sortWithinPartitions("conv_id", "_block", *order)


def _edits(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Each way goes to the turns of its block as a row before them."""
    both = rows.unionByName(routes.select("conv_id", "_block", "before", "after", "missing"), allowMissingColumns=True)
    return _in_blocks(both, F.col("before").isNull(), "turn", "_tie").mapInArrow(
        _apply, f"{_keys(rows, 'block')}, place long, edit string, turn long, role string, text string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, from turns (conv_id, turn, role, text).

    One row per edit (conv_id, block, place, edit, turn, role, text), in order
    of ``block`` and ``place``; without those whose ``edit`` is D they are the
    repaired conversation.  Turns count in order of ``turn``, nulls first; turns
    with one number in an order that follows from role and text.  A null role or
    text is empty, an empty or unknown role has no place in a sound conversation, and turns
    without a conv_id are one conversation.  Other columns are ignored.
    """
    return _edits(*_turns_and_routes(turns))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, audit, repaired_sha256) from sorted edits, holding one batch at a time."""
    now, held = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([held, pa.array(["".join(now[0])]), pa.array([now[1].hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        starts = run_starts(batch, ["conv_id"])
        edits, roles, texts = (batch.column(c).to_pylist() for c in ("edit", "role", "text"))
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            key = batch.column("conv_id").slice(a, 1)
            if now is None or not held.equals(key):
                if now is not None:
                    yield done()
                now, held = [[], hashlib.sha256(), False], key
            now[0].append("".join(edits[a:b]))
            lines = [f"{r}:{t}" for e, r, t in zip(edits[a:b], roles[a:b], texts[a:b]) if e != "D"]
            if lines:
                now[1].update(("\n" * now[2] + "\n".join(lines)).encode())
                now[2] = True
    if now is not None:
        yield done()


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repaired text for each ``conv_id`` of ``conversations``.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other.  ``repaired_sha256`` is over ``role:text`` of the
    repaired turns, joined by newlines.  A conversation without turns has zeros,
    an empty audit and the digest of the empty text.  The digest of a
    conversation is taken in one task, one batch at a time.
    """
    rows, routes = _turns_and_routes(turns)
    digests = (_edits(rows, routes).repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
               .mapInArrow(_digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string"))
    sums = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = routes.filter("is_first").select(F.col("conv_id").alias("_a"), *sums)
    ids, digests = conversations.select("conv_id").distinct(), digests.withColumnRenamed("conv_id", "_b")
    report = ids.join(found, F.col("conv_id").eqNullSafe(F.col("_a")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("_b")), "left")
    empty = hashlib.sha256().hexdigest()
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums], F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
