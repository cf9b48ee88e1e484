"""Pattern corrections against results written down for each case, and against sed itself where there is one."""

import os
import random
import re
import shutil
import subprocess

import pytest

from confsmith.operators.substitute import parse_command, substitute_lines
from confsmith.plans.qualify import COMMAND_SCHEMA, qualify_host_names
from tests import brute
from tests.compare import norm_rows
from tests.test_deployments_brute import current

CASES = [
    (r"s/a.c/X/", "abc a.c", "X a.c"), (r"s/a\.c/X/", "abc a.c", "abc X"), (r"s/b*/X/", "abb", "Xabb"), (r"s/x*$/!/", "ab", "ab!"),
    (r"s/^*a/X/", "*a", "X"), (r"s/a^b$c/X/", "a^b$c", "X"), (r"s/(a+|b?){2}/X/", "(a+|b?){2}", "X"), (r"s/a\{2,3\}/X/", "aaaa", "Xa"),
    (r"s/\(a\)\(b\)/\2\1&\&\\/", "ab", r"baab&" + "\\"), (r"s|/usr\|x|\|y/|", "/usr|x", "|y/"), (r"s/[]x-]/X/", "-]", "X]"), (r"s/[^]a]/X/", "a]b", "a]X"),
    (r"s/[[:digit:]]\{1,\}/<&>/", "ab12", "ab<12>"), (r"s/[\n]/X/", "a\\b", "aXb"), (r"s/a*\(ab\)*/X/", "abab!", "X!"), (r"s/\(a*\)b\1/X/", "aabaa", "X"),
    (r"s/\(a\|ab\)\(c\|bcd\)/X/", "abcd", "X"), (r"s/$/$1/", "cost", "cost$1"), (r"s/\(x\)/\10/", "x", "x0"), (r"s/é[à-ü]/X/", "éé", "X"), (r"s/a$/X/", "a\r", "a\r"),
    (r"s/A/X/", "a", "a"), (r"s/a/b/", "", ""),
]


def applied(spark, pairs):
    """Each command on its own line, as one table of commands and files."""
    commands = spark.createDataFrame([(i, [f"/{i}"], c) for i, (c, _) in enumerate(pairs)], COMMAND_SCHEMA)
    docs = spark.createDataFrame([(f"/{i}", line + "\n") for i, (_, line) in enumerate(pairs)], "path string, text string")
    return {int(r["path"][1:]): r["text"][:-1] for r in substitute_lines(docs, commands).collect()}


def test_cases(spark):
    got = applied(spark, [(c, line) for c, line, _ in CASES])
    assert [(c, got[i]) for i, (c, *_) in enumerate(CASES)] == [(c, want) for c, _, want in CASES]


@pytest.mark.skipif(not shutil.which("sed"), reason="no sed to compare with")
def test_equals_sed(spark):
    rng, pairs = random.Random(3), []
    atoms = ["a", "b", ".", "[ab]", "[^a]", r"\(ab*\)", r"a\{1,2\}", "b*", "[bc]*", r"a\{0,1\}", "c", r"\(a*b\)*"]
    for _ in range(60):
        pattern = "^" * (rng.random() < 0.2) + "".join(rng.choices(atoms, k=rng.randint(1, 4))) + "$" * (rng.random() < 0.2)
        pairs.append((f"s/{pattern}/<&>/", "".join(rng.choices("abc", k=rng.randint(0, 9)))))
    want = [subprocess.run(["sed", c], input=line + "\n", capture_output=True, text=True, check=True).stdout[:-1] for c, line in pairs]
    got = applied(spark, pairs)
    assert [(*p, got[i]) for i, p in enumerate(pairs)] == [(*p, w) for p, w in zip(pairs, want)]


@pytest.mark.parametrize("command", ["s/a/b", "s/a/b/g", "y/a/b/", "s//b/", r"s/a/\1/", "s/[a/b/", ""])
def test_other_commands_are_refused(command):
    with pytest.raises(ValueError):
        parse_command(command)


def test_order_ends_and_nulls(spark):
    commands = spark.createDataFrame([(2, None, "s/b/c/"), (1, None, "s/a/b/"), (3, ["x", "y"], "s/c/c/")], COMMAND_SCHEMA)
    rows = [("x", "a a\nb\n\nz"), ("z", "a"), ("y", None), ("y", ""), (None, "b\n")]
    got = substitute_lines(spark.createDataFrame(rows, "path string, text string"), commands).collect()
    assert [tuple(r) for r in got] == [("x", "c a\nc\n\nz", 5), ("z", "c", 2), ("y", None, 0), ("y", "", 0), (None, "c\n", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_full_host_names(spark, data_root, scale):
    root, want = os.path.join(data_root, scale), []
    rules = [("", r"\.lab\.example", ""), (".xml .conf", r"([>/])([a-z][a-z0-9-]*):([0-9])", r"\1\2.lab.example:\3"),
             ("/spark-env.sh", r"\ASPARK_MASTER_IP=[a-z][a-z0-9-]*", r"\g<0>.lab.example"), ("/masters /workers", r"\A[a-z][a-z0-9-]*", r"\g<0>.lab.example")]
    for r in current(root):
        lines, n = (r["text"] or "").split("\n"), 0
        for ends, pattern, new in rules:
            if r["path"].endswith(tuple(ends.split()) or ""):
                done = [re.subn(pattern, new, line, count=1) for line in lines]
                lines, n = [line for line, _ in done], n + sum(k for _, k in done)
        want.append((r["snapshot_id"], None if r["text"] is None else "\n".join(lines), n))
    got = qualify_host_names(spark, root)
    assert got.dtypes == [("snapshot_id", "bigint"), ("text", "string"), ("n_applied", "int")]
    assert norm_rows(map(tuple, got.collect())) == norm_rows(want)
