"""Learned substitutions reproduce as many deployed lines as the table they stand in for, and none is idle."""

import os
from collections import Counter, defaultdict

import pytest

from confsmith.plans.learning import learn_template_slots, substitutions
from tests import brute
from tests.test_deployments_brute import current, file_path


def reproduced(examples, templates, slots):
    """How many deployed lines each template line gives, by set, path and line number."""
    counts, by_set = Counter(), defaultdict(list)
    for s in slots:
        by_set[s["template_set"]].append(s)
    for run, files in examples:
        own = templates.get(run["template_set"], {})
        filled = brute.render(run, {p: t for p, t in own.items() if p in files}, by_set[run["template_set"]])
        for path, (text, _) in filled.items():
            for n, (a, b) in enumerate(zip(brute.lines(text), brute.lines(files[path])), 1):
                counts[run["template_set"], path, n] += a.rstrip(" \t\r") == b.rstrip(" \t\r")
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_as_good_as_the_given_table(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    templates, runs, examples = brute.templates(root), brute.latest_valid(root), []
    for r in current(root):
        run, path = runs.get(r["account"]), file_path(r)
        if run and r["text"] is not None and path in templates.get(run["template_set"], {}) and not path.endswith("/workers"):
            examples.append((run, {path: r["text"]}))
    rows = learn_template_slots(spark, root)
    assert rows.dtypes == [(c, spark.read.parquet(f"{root}/template_slots.parquet").schema[c].dataType.simpleString())
                           for c in ("template_set", "file_path", "seq", "line_no", "pattern", "prefix", "binding", "port_offset")]
    learned = [r.asDict() for r in rows.collect()]
    given = {(s["template_set"], s["seq"]): s for s in brute.rows(root, "template_slots")}.values()
    got, want = (reproduced(examples, templates, s) for s in (learned, given))
    for tset in templates:
        assert sum(n for k, n in got.items() if k[0] == tset) >= sum(n for k, n in want.items() if k[0] == tset)
        seqs = sorted(s["seq"] for s in learned if s["template_set"] == tset)
        assert seqs == list(range(1, len(seqs) + 1))
    for s in learned:
        key = s["template_set"], s["file_path"], s["line_no"]
        fewer = reproduced([(r, f) for r, f in examples if s["file_path"] in f], templates, [o for o in learned if o is not s])
        assert fewer[key] < got[key]


@pytest.mark.parametrize("template, form, rows", [
    ("a HOST:PORT b", "a \x01master\x02:\x01port3\x02 b", [("PORT", "", "port", 3), ("HOST", "", "master", None)]),
    ("IP=", "IP=\x01second\x02", [("IP=", "IP=", "second", None)]), ("x x", "x \x01port0\x02", [("x x", "x ", "port", 0)]),
    ("other", "a \x01master\x02", []), ("", "\x01master\x02", [])])
def test_rows_of_a_line(template, form, rows):
    assert substitutions(template, form) == rows
