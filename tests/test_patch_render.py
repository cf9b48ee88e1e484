"""Line patching and template rendering on made-up documents."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from confsmith.operators.patch import patch_lines
from confsmith.operators.render import compile_template, render_templates


def patched(spark, text, rules):
    docs = spark.createDataFrame([(1, text)], "id int, text string")
    r = spark.createDataFrame([(1, i + 1, ln, p, v) for i, (ln, p, v) in enumerate(rules)],
                              "id int, seq int, line_no int, pattern string, replacement string")
    row = patch_lines(docs, r, ["id"]).first()
    return row["text"], row["n_applied"]


def test_patch_cases(spark):
    assert patched(spark, "X X\nX", [(1, "X", "y")]) == ("y X\nX", 1)
    assert patched(spark, "HOST:PORT", [(1, "HOST", "PORTLAND"), (1, "PORT", "9")]) == ("9LAND:PORT", 2)
    assert patched(spark, "K=", [(1, "K=", "K=v"), (1, "K=", "K=v")]) == ("K=vv", 2)
    assert patched(spark, "X\n", [(9, "X", "y")]) == ("X\n", 0)
    assert patched(spark, "éX\r\n", [(1, "X", "y")]) == ("éy\r\n", 1)
    assert patched(spark, "ab a.", [(1, "a.", "&$1")]) == ("ab &$1", 1)
    assert patched(spark, None, [(1, "X", "y")]) == (None, 0)


def test_patch_without_rules_keeps_text(spark):
    docs = spark.createDataFrame([(1, "a\nb\n"), (2, "c")], "id int, text string")
    rules = spark.createDataFrame([(3, 1, 1, "a", "b")],
                                  "id int, seq int, line_no int, pattern string, replacement string")
    got = sorted(tuple(r) for r in patch_lines(docs, rules, ["id"]).collect())
    assert got == [(1, "a\nb\n", 0), (2, "c", 0)]


def test_patch_rejects_bad_rules(spark):
    docs = spark.createDataFrame([(1, "a")], "id int, text string")
    rules = spark.createDataFrame([(1, 1, 0, "a", "b")],
                                  "id int, seq int, line_no int, pattern string, replacement string")
    with pytest.raises(ValueError):
        patch_lines(docs, rules, ["id"])


def render(spark, text, slots, p):
    params = spark.createDataFrame([(1, "s", p)], "id int, set string, p int")
    cat = spark.createDataFrame([("s", "f", text, [(ln, pat, pre, b) for ln, pat, pre, b in slots])],
                                "set string, file_path string, text string, "
                                "slots array<struct<line_no:int,pattern:string,prefix:string,binding:string>>")
    out = render_templates(params, cat, {"p4": (F.col("p") + 4).cast("string"),
                                         "p5": (F.col("p") + 5).cast("string")}, ["set"])
    row = out.first()
    return row["text"], row["n_applied"]


def test_render_same_placeholder_different_values(spark):
    assert render(spark, "PORT\nPORT\n", [(1, "PORT", "", "p4"), (2, "PORT", "", "p5")], 100) == ("104\n105\n", 2)


def test_render_unknown_binding_fails(spark):
    with pytest.raises(Exception, match="unknown slot binding"):
        render(spark, "PORT\n", [(1, "PORT", "", "nope")], 100)


def test_template_without_slots_is_unchanged(spark):
    assert render(spark, "a\nb", [], 1) == ("a\nb", 0)


texts = st.lists(st.sampled_from(["a", "", "PORT", "x\r", "é"]), max_size=6).flatmap(
    lambda ls: st.sampled_from(["\n".join(ls), "\n".join(ls) + "\n"] if ls else [""]))


@settings(max_examples=25, deadline=None)
@given(text=texts, line_nos=st.lists(st.integers(min_value=0, max_value=8), max_size=4))
def test_compiled_template_round_trips(spark, text, line_nos):
    slots = [(ln, "zz", "", "b") for ln in line_nos]
    df = spark.createDataFrame([(text, slots)], "text string, slots array<struct<line_no:int,pattern:string,"
                                                "prefix:string,binding:string>>")
    c = df.select(compile_template(F.col("text"), F.col("slots")).alias("c")).first()["c"]
    rebuilt = "".join(s["before"] + s["line"] + s["nl"] for s in c["segments"]) + c["tail"]
    assert rebuilt == text


def test_thousands_of_rules_on_long_texts(spark):
    """Made-up texts of 6000 lines with as many rules; comparing every rule with every line would take minutes."""
    rng = random.Random(8)
    rules = [("k", seq, rng.randint(1, 7000), rng.choice(["a", "b", "ab", "zz"]), rng.choice(["b", "", "aa"])) for seq in range(6000)]
    texts = ["\n".join("".join(rng.choices("ab", k=4)) for _ in range(6000)) + end for end in ("\n", "") for _ in range(20)] + ["", None, "a"]
    want = []
    for i, text in enumerate(texts):
        lines, n = (text or "").split("\n"), 0
        ended = bool(text) and lines[-1] == ""
        lines = lines[:-1] if ended or not text else lines
        for _, _, line, old, new in rules:
            if line <= len(lines) and old in lines[line - 1]:
                lines[line - 1], n = lines[line - 1].replace(old, new, 1), n + 1
        want.append((i, None if text is None else "\n".join(lines) + "\n" * ended, n))
    docs = spark.createDataFrame([(i, "k", t) for i, t in enumerate(texts)], "i long, key string, text string")
    table = spark.createDataFrame(rules, "key string, seq int, line_no int, pattern string, replacement string")
    start = time.time()
    assert sorted((r["i"], r["text"], r["n_applied"]) for r in patch_lines(docs, table, ["key"]).collect()) == want
    assert time.time() - start < 30


def test_documents_are_not_gathered_by_the_key_of_their_corrections(spark):
    docs = spark.range(40).select("id", F.lit("en").alias("lang"), F.lit("a b").alias("text"))
    rules = spark.createDataFrame([("en", 1, 1, "b", "c")], "lang string, seq int, line_no int, pattern string, replacement string")
    out = patch_lines(docs, rules, ["lang"])
    assert {(r["text"], r["n_applied"]) for r in out.collect()} == {("a c", 1)}
    assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
