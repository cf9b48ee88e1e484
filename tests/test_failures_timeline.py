"""Start failures and node timelines against plain-Python restatements."""

import datetime as dt
import hashlib
import os
from collections import defaultdict
from itertools import groupby

import pytest

from confsmith.plans.failures import explain_start_failures, explained_failures
from confsmith.plans.services import cluster_uptime_intervals
from confsmith.plans.timeline import node_setup_timeline, shown_versions
from tests import brute
from tests.compare import norm_rows

SCALES = ["sf0.01", "odd"]


def runs_of(root):
    runs = defaultdict(list)
    for a in brute.rows(root, "setup_answers"):
        if run := brute.parse(a):
            runs[run["account"]].append(run)
    return {account: sorted(found, key=lambda r: (r["answered_at"], r["run_id"])) for account, found in runs.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_start_failures(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    runs, steps = runs_of(root), defaultdict(list)
    up = [tuple(r) for r in cluster_uptime_intervals(spark, root).collect()]
    for s in sorted(brute.rows(root, "service_runs"), key=lambda s: (s["began_at"], s["entry_id"])):
        steps[s["account"], s["service"]].append(s)

    def params(account, time):
        known = [r for r in runs.get(account, []) if r["answered_at"] <= time]
        return known[-1] if known else None

    def clash(a, b):
        hosts = [{r["master"], r["second"], *r["workers"]} for r in (a, b)]
        return bool(hosts[0] & hosts[1]) and abs(a["port_first"] - b["port_first"]) <= 15

    want = []
    for (account, service), own in steps.items():
        for before, s in zip([None, *own], own):
            if s["script"] != "start" or not s["exit_code"]:
                continue
            t, p = s["began_at"], params(account, s["began_at"])
            blockers = sorted({other for other, start, end in up if p and other != account and start <= t and (end is None or end > t)
                               and (q := params(other, start)) and clash(p, q)})
            cause = ("already_running" if before and before["script"] == "start" and before["exit_code"] == 0 else
                     "ports_taken" if blockers else "unknown" if p else "never_configured")
            want.append((s["entry_id"], account, service, t, cause, blockers))
    got = explain_start_failures(spark, root)
    assert norm_rows(map(tuple, got.collect())) == norm_rows(want) and len(want) > 5


def test_blocked_start(spark):
    """Made-up accounts: b holds a's ports on a worker since months; c uses other ports, d other hosts, e is down again, f never gave answers."""
    def at(day):
        return dt.datetime(2026, 1, 1) + dt.timedelta(days=day)

    runs = [(1, "a", "m1", ["w1"], 100), (2, "b", "m2", ["w1", "w2"], 85), (3, "c", "m1", ["w1"], 116), (4, "d", "m4", ["w4"], 100), (5, "e", "m1", ["w1"], 100)]
    runs = spark.createDataFrame([(i, x, at(0), "v", m, m, w, p) for i, x, m, w, p in runs],
                                 "run_id long, account string, answered_at timestamp_ntz, template_set string, master string, second string, workers array<string>, port_first int")
    steps = [(i, x, "start", "dfs", at(1), 0) for i, x in enumerate("bcdef")] + [(9, "e", "stop", "dfs", at(100), 0)]
    steps += [(10, "a", "start", "dfs", at(100), 1), (11, "z", "start", "dfs", at(100), 1), (12, "f", "start", "dfs", at(100), 1)]
    schema = "entry_id long, account string, script string, service string, began_at timestamp_ntz, exit_code int"
    got = explained_failures(spark.createDataFrame(steps, schema), runs).collect()
    assert {r["entry_id"]: (r["cause"], r["blockers"]) for r in got} == {
        10: ("ports_taken", ["b"]), 11: ("never_configured", []), 12: ("already_running", [])}
    assert explained_failures(spark.createDataFrame([], schema), runs).collect() == []


@pytest.mark.parametrize("scale", SCALES)
def test_node_setup_timeline(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    templates, slots = brute.templates(root), {(s["template_set"], s["seq"]): s for s in brute.rows(root, "template_slots")}.values()
    runs = runs_of(root)
    for own in runs.values():
        for r in own:
            files = brute.render(r, templates.get(r["template_set"], {}), [s for s in slots if s["template_set"] == r["template_set"]])
            r["sums"] = {path: hashlib.sha256(text.encode()).hexdigest() for path, (text, _) in files.items()}
    nodes, want = defaultdict(list), []
    for c in sorted(brute.rows(root, "config_checks"), key=lambda c: (c["checked_at"], c["check_id"])):
        fits = [r for r in runs.get(c["account"], []) if c["files"] and all(
            f and f["file_path"] and f["sha256"] and r["sums"].get(f["file_path"]) == f["sha256"] for f in c["files"])]
        if fits:
            nodes[c["account"], c["node"]].append((fits[0], c["checked_at"]))
    for (account, node), seen in nodes.items():
        stretches = [list(g) for _, g in groupby(seen, key=lambda x: x[0]["run_id"])]
        state = ("current" if stretches[-1][0][0]["sums"] == runs[account][-1]["sums"] else "never_updated" if len(stretches) == 1 else "outdated")
        want += [(account, node, k, s[0][0]["run_id"], s[0][1], s[-1][1], len(s), state) for k, s in enumerate(stretches, 1)]
    got = node_setup_timeline(spark, root)
    assert norm_rows(map(tuple, got.collect())) == norm_rows(want) and len({w[-1] for w in want}) == 3


def test_checks_with_missing_and_repeated_entries(spark):
    """Made-up checksums: x and y are two files, run 2 differs from run 1 in y only."""
    file = "array<struct<file_path:string,sha256:string>>"
    moment = dt.datetime(2026, 1, 1)
    versions = spark.createDataFrame([("a", (moment, 1), [("x", "1"), ("y", "1")]), ("a", (moment, 2), [("x", "1"), ("y", "2")])],
                                     f"account string, version struct<answered_at:timestamp_ntz,run_id:long>, files {file}")
    files = [[("y", "2")], [("x", "1")], [("x", "1"), ("x", "1")], [("y", "1"), ("y", "2")], [("x", "1"), None], [("x", None)], [], None, [("z", "1")]]
    checks = spark.createDataFrame([(i, "a", "n", moment, f) for i, f in enumerate(files)],
                                   f"check_id long, account string, node string, checked_at timestamp_ntz, files {file}")
    assert {r["check_id"]: r["version"]["run_id"] for r in shown_versions(checks, versions).collect()} == {0: 2, 1: 1, 2: 1}
