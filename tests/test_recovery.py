"""Answers recovered from deployed files against trying every way to fill a template line."""

import os
import re
from collections import Counter, defaultdict

import pytest

from confsmith.operators.invert import line_matchers
from confsmith.plans.recovery import recover_setup_answers
from tests import brute
from tests.compare import norm_rows
from tests.test_deployments_brute import current, file_path

GROUPS = {"master": "([A-Za-z0-9.-]+)", "second": "([A-Za-z0-9.-]+)", "port": "([0-9]{1,5})"}


def pattern_of(line, slots):
    """The parts of a template line between its slots, as one pattern with the slots in order."""
    parts = [line]
    for s in slots:
        for i, part in enumerate(parts):
            if isinstance(part, str) and s["pattern"] in part:
                before, after = part.split(s["pattern"], 1)
                parts[i:i + 1] = [before + s["prefix"], s, after]
                break
    parts[-1] = parts[-1].rstrip(" \t\r")
    return re.compile("".join(re.escape(p) if isinstance(p, str) else GROUPS[p["binding"]] for p in parts)), [p for p in parts if not isinstance(p, str)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_answers(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    slots = defaultdict(dict)
    for s in brute.rows(root, "template_slots"):
        if s["binding"] != "log_dir":
            slots[s["template_set"], s["file_path"], s["line_no"]][s["seq"]] = s
    patterns = defaultdict(list)
    for tset, files in brute.templates(root).items():
        for path, text in files.items():
            for n, line in enumerate(brute.lines(text), 1):
                own = [s for _, s in sorted(slots.get((tset, path, n), {}).items())]
                if any(s["pattern"] in line for s in own):
                    patterns[path].append((tset, n, *pattern_of(line, own)))
    fits, workers = defaultdict(lambda: defaultdict(list)), defaultdict(Counter)
    for r in current(root):
        if r["text"] is None:
            continue
        lines, path = brute.lines(r["text"]), file_path(r)
        if path == "hadoopConf/workers" and (hosts := tuple(x for x in (line.strip(brute.WS) for line in lines) if x)):
            workers[r["account"]][hosts] += 1
        for tset, n, pattern, own in patterns[path]:
            if n <= len(lines) and (m := pattern.fullmatch(lines[n - 1].rstrip(" \t\r"))):
                fits[r["account"]][tset].append(list(zip(own, m.groups())))

    def top(counts):
        return min(counts, key=lambda v: (-counts[v], v), default=None)

    want = []
    for account, sets in fits.items():
        best = min(sets, key=lambda s: (-len(sets[s]), s))
        pairs = [p for line in sets[best] for p in line]
        hosts = [top(Counter(v for s, v in pairs if s["binding"] == b)) for b in ("master", "second")]
        ports = Counter(int(v) - s["port_offset"] for s, v in pairs if s["binding"] == "port" and s["port_offset"] is not None)
        want.append((account, best, *hosts, top(workers[account]), top(ports)))
    got = recover_setup_answers(spark, root)
    assert got.dtypes == [("account", "string"), ("template_set", "string"), ("master", "string"), ("second", "string"),
                          ("workers", "array<string>"), ("port_first", "int")]
    assert norm_rows(map(tuple, got.collect())) == norm_rows(want) and len(want) > 10


def test_recovered_answers_are_those_given(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    given = defaultdict(set)
    for a in brute.rows(root, "setup_answers"):
        if run := brute.parse(a):
            given[run["account"]].add((run["master"], run["second"], run["port_first"]))
    got = recover_setup_answers(spark, root).collect()
    assert sum((r["master"], r["second"], r["port_first"]) in given[r["account"]] for r in got) > 0.9 * len(got)


def test_slots_see_earlier_ones_and_signs_are_literal(spark):
    slot = "struct<seq:int,line_no:int,pattern:string,prefix:string,binding:string,port_offset:int>"
    rows = [("v", "f", "x\nA.(HOST)+ PORT | SECOND_HOST $ \t", [(1, 2, "SECOND_HOST", "second=", "second", None), (2, 2, "HOST", "", "master", None),
                                                               (3, 2, "PORT", "", "port", 4), (4, 2, "=", ":=", "log_dir", None), (5, 1, "y", "", "port", 1)])]
    (got,) = line_matchers(spark.createDataFrame(rows, f"template_set string, file_path string, text string, slots array<{slot}>")).collect()
    assert got["expression"] == r"^A\.\(([A-Za-z0-9.-]+)\)\+ ([0-9]{1,5}) \| second:=(.*)([A-Za-z0-9.-]+) \$\z"
    assert [s["seq"] for s in got["slots"]] == [2, 3, 4, 1] and got["line_no"] == 2
