"""Repaired conversations against a search for the cheapest edits; all turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from confsmith.llm import conversation_repair
from confsmith.llm.conversation_repair import conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """(cost, audit, repaired lines): the least of all ways, shortest first."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        turn = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", i, turn, (*lines, f"{NAMES[turn]}:")))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, lines))
        if found[i] not in ("blank", "duplicate"):
            more = cost + 5 * (found[i] == "truncated")
            heapq.heappush(heap, (more + 1, audit + "R", i + 1, turn, (*lines, f"{NAMES[turn]}:{text}")))
            if role[:1] == turn or (last == "" and role[:1] == "s"):
                heapq.heappush(heap, (more, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    found, first = faults(rows), [r[1][:1] or " " for r in rows]
    cost, audit, text = cheapest(rows, found)
    numbers = [r[0] for r in rows if r[0] is not None]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_equals_a_search_for_the_cheapest_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rng, conversations = random.Random(block), {}
    for conv in range(150):
        numbers = rng.sample(range(-3, 25), rng.randint(1, 14))
        rows = [(n, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                 rng.choice(["Yes.", "No!", "cut off", " \t", "Why?  ", f"Point {n}.", f"point {n}", "naïve 日本."])) for n in numbers]
        rows += [rows[0]] * rng.randint(0, 2)
        conversations[conv] = [(None, *rows[0][1:]), *rows[1:]] if conv % 9 == 0 and len(rows) == len(numbers) else rows
    table = spark.createDataFrame([(c, *r) for c, rows in conversations.items() for r in rows], SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_report(table, table).collect()}
    assert got == {c: expected(rows) for c, rows in conversations.items()}


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", ""), (1, 3, "user", "Hi there."), (1, 4, "user", "Bye.")]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("block", "place").collect()
    assert "".join(r["edit"] for r in got) == "KDDKR"
    assert [(r["turn"], r["role"], r["text"]) for r in got if r["edit"] != "D"] == [
        (0, "system", "Be kind."), (3, "user", "Hi there."), (4, "assistant", "Bye.")]


def test_nulls_empty_tables_and_other_columns(spark):
    none = spark.createDataFrame([], SCHEMA)
    empty = hashlib.sha256().hexdigest()
    assert repair_conversations(none).collect() == []
    ids = spark.createDataFrame([(7,), (None,)], "conv_id long")
    assert {tuple(r) for r in conversation_report(none, ids).collect()} == {(i, 0, 0, 0, 0, 0, 0, "", empty) for i in (7, None)}
    nulls = spark.createDataFrame([(None, None, None, None, "x"), (None, 1, "user", None, "y")], f"{SCHEMA}, edit string")
    assert [tuple(r) for r in conversation_report(nulls, nulls).collect()] == [(None, 0, 2, 0, 0, 1, 4, "DD", empty)]
