"""Line-addressed literal patching of documents.

A rule is ``(line_no, pattern, replacement)``.  Rules run in order, each
replacing the first literal, case-sensitive occurrence of ``pattern`` on
line ``line_no``; later rules see the output of earlier ones; a missing line
or missing match changes nothing.  ``n_applied`` counts the rules that
matched.

The fold is one expression per document: ``transform`` over the lines and,
for each line, ``aggregate`` over only the rules addressed to it.  No
per-rule ``withColumn`` chain, no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsmith.functions.text import lines_of, replace_first
from confsmith.operators.joins import join_small


def _patch_step(repl: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
    """One rule applied to a line ``l`` of which ``n`` rules have matched."""
    def step(acc: Column, r: Column) -> Column:
        value = repl(r)
        hit = value.isNotNull() & (F.length(r["pattern"]) > 0) & (F.instr(acc["l"], r["pattern"]) > 0)
        patched = F.when(hit, replace_first(acc["l"], r["pattern"], value)).otherwise(acc["l"])
        return F.struct(patched.alias("l"), (acc["n"] + F.when(hit, 1).otherwise(0)).alias("n"))

    return step


def with_patched(df: DataFrame, text: str, rules: Column, targets: Column | None = None,
                 repl: Callable[[Column], Column] | None = None,
                 out_text: str = "text", out_n: str = "n_applied") -> DataFrame:
    """Apply ``rules`` (array of struct with line_no and pattern; in order) to column ``text``.

    ``targets`` (optional) is the array of line numbers the rules address and
    ``repl`` maps a rule struct to its replacement (default: its ``repl``
    field).  Pass both as plain columns / field accesses: expressions built
    outside the per-line lambda are evaluated once per line, so callers
    precompute them on the (small) rule side.

    Adds ``out_text`` and ``out_n``.  NULL text stays NULL with 0 applied; an
    empty or NULL rule array leaves the text unchanged; a rule whose
    replacement is NULL never applies.  The patched lines are materialised in
    their own projection (one ``transform``), and joined and counted in the
    next, so the work is linear in the document and done once.
    """
    step = _patch_step(repl or (lambda r: r["repl"]))

    def line(ln: Column, i: Column) -> Column:
        untouched = F.struct(ln.alias("l"), F.lit(0).alias("n"))
        mine = F.filter(F.coalesce(rules, F.array()), lambda r: r["line_no"] == i + 1)
        folded = F.aggregate(mine, untouched, step)
        if targets is None:
            return folded
        return F.when(F.coalesce(F.array_contains(targets, i + 1), F.lit(False)), folded).otherwise(untouched)

    t = F.col(text)
    staged = df.withColumn("_patched", F.transform(lines_of(t), line))
    new_text = F.when(t.isNull(), F.lit(None).cast("string")).otherwise(F.concat(
        F.array_join(F.transform("_patched", lambda p: p["l"]), "\n"),
        F.when(t.endswith("\n"), F.lit("\n")).otherwise(F.lit(""))))
    count = F.coalesce(F.aggregate("_patched", F.lit(0), lambda a, p: a + p["n"]), F.lit(0))
    return staged.withColumn(out_text, new_text).withColumn(out_n, count).drop("_patched")


def _check_rules(rules: DataFrame) -> None:
    bad = rules.filter(F.col("seq").isNull() | F.col("line_no").isNull() | F.col("pattern").isNull()
                       | F.col("replacement").isNull() | (F.length("pattern") == 0) | (F.col("line_no") < 1))
    if bad.limit(1).count():
        raise ValueError("rules need non-null seq/line_no/pattern/replacement, a non-empty pattern and line_no >= 1")


def patch_lines(docs: DataFrame, rules: DataFrame, on: list[str], col: str = "text",
                validate: bool = True) -> DataFrame:
    """Apply a table of corrections to every document.

    ``rules`` has the ``on`` columns plus ``seq, line_no, pattern, replacement``.
    Rules are grouped per key first (ordered by ``seq``, ties by the other
    fields) and joined once, so each document is rewritten in a single pass.
    Documents are not gathered by key: all may have the same one.
    Documents without rules come out unchanged with ``n_applied = 0``.
    """
    if validate:
        _check_rules(rules)
    by_line = rules.groupBy(*on, "line_no").agg(F.sort_array(F.collect_list(F.struct(
        "seq", "pattern", F.col("replacement").alias("repl")))).alias("rules"))
    grouped = by_line.groupBy(*on).agg(F.sort_array(F.collect_list(F.struct("line_no", "rules"))).alias("_groups"))
    joined = join_small(docs, grouped, on, how="left")
    return _with_patched_groups(joined, col).drop("_groups")


def _with_patched_groups(df: DataFrame, text: str) -> DataFrame:
    """Patch ``text`` by ``_groups``, the rules of each line in order of lines.

    Only lines with rules are looked at, and the lines between them are copied
    as they are, so the work grows with rules plus lines, not with their product.
    """
    t, lines = F.col(text), F.col("_lines")
    staged = df.withColumn("_lines", F.coalesce(lines_of(t), F.array().cast("array<string>"))).withColumn(
        "_met", F.filter(F.coalesce("_groups", F.array()), lambda g: g["line_no"] <= F.size("_lines")))

    def segment(group: Column, i: Column) -> Column:
        before = F.when(i > 0, F.col("_met")[i - 1]["line_no"]).otherwise(0)
        done = F.aggregate(group["rules"], F.struct(lines[group["line_no"] - 1].alias("l"), F.lit(0).alias("n")), _patch_step(lambda r: r["repl"]))
        return F.struct(F.slice(lines, before + 1, group["line_no"] - before - 1).alias("before"), done.alias("done"))

    last = F.when(F.size("_met") > 0, F.col("_met")[F.size("_met") - 1]["line_no"]).otherwise(0)
    staged = staged.withColumn("_segments", F.transform("_met", segment)).withColumn("_rest", F.slice(lines, last + 1, F.size(lines) - last))
    patched = F.flatten(F.transform("_segments", lambda s: F.concat(s["before"], F.array(s["done"]["l"]))))
    ended = F.when(t.endswith("\n"), F.lit("\n")).otherwise(F.lit(""))
    return (staged.withColumn(text, F.when(t.isNotNull(), F.concat(F.array_join(F.concat(patched, "_rest"), "\n"), ended)))
            .withColumn("n_applied", F.aggregate("_segments", F.lit(0), lambda n, s: n + s["done"]["n"]))
            .drop("_lines", "_met", "_segments", "_rest"))
