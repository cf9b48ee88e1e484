"""Deployed-file, archive and host jobs against plain-Python restatements."""

import collections
import gzip
import hashlib
import io
import os
import re
import tarfile

import pytest

from confsmith.operators import joins
from confsmith.operators.latest import latest_wide_rows
from confsmith.plans import deployments, hosts, learning, rendering
from tests import brute
from tests.compare import norm_rows

SCALES = ["sf0.01", "odd"]


def current(root):
    best = {}
    for r in brute.rows(root, "node_files"):
        k = (r["account"], r["node"], r["path"])
        if k not in best or (r["collected_at"], r["snapshot_id"]) > (best[k]["collected_at"], best[k]["snapshot_id"]):
            best[k] = r
    return list(best.values())


def file_path(r):
    prefix = f"/home/{r['account']}/"
    return r["path"][len(prefix):] if r["path"].startswith(prefix) else None


def expected_texts(root):
    return {(acc, path): text for acc, path, _, text, _ in brute.configure_clusters(root)}


@pytest.mark.parametrize("scale", SCALES)
def test_config_drift_and_line_diff(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    exp = expected_texts(root)
    drift, diff = [], []
    for r in current(root):
        key = (r["account"], file_path(r))
        if key not in exp:
            continue
        status = "unreadable" if r["text"] is None else ("same" if r["text"] == exp[key] else "differs")
        drift.append((r["snapshot_id"], r["account"], r["node"], key[1], status))
        if status == "differs":
            a, b = brute.lines(r["text"]), brute.lines(exp[key])
            for i in range(max(len(a), len(b))):
                x = a[i] if i < len(a) else None
                y = b[i] if i < len(b) else None
                if x != y:
                    diff.append((r["snapshot_id"], i + 1, x, y))
    assert norm_rows(map(tuple, deployments.config_drift(spark, root).collect())) == norm_rows(drift)
    assert norm_rows(map(tuple, deployments.config_line_diff(spark, root).collect())) == norm_rows(diff)


@pytest.mark.parametrize("scale", SCALES)
def test_deployed_endpoints(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    want = []
    for r in current(root):
        if r["text"] is None:
            continue
        for n, line in enumerate(brute.lines(r["text"]), start=1):
            for pos, m in enumerate(re.finditer(r"(?<![A-Za-z0-9.-])([A-Za-z0-9.-]+):([0-9]{1,5})(?![0-9])", line)):
                want.append((r["snapshot_id"], n, pos, m.group(1), int(m.group(2))))
    got = [tuple(x) for x in deployments.deployed_endpoints(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


def test_endpoint_mismatch(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    latest = brute.latest_valid(root)
    want = []
    for r in current(root):
        p = latest.get(r["account"])
        if r["text"] is None or p is None:
            continue
        for n, line in enumerate(brute.lines(r["text"]), start=1):
            for pos, m in enumerate(re.finditer(r"(?<![A-Za-z0-9.-])([A-Za-z0-9.-]+):([0-9]{1,5})(?![0-9])", line)):
                host, port = m.group(1), int(m.group(2))
                if not p["port_first"] <= port <= p["port_first"] + 15:
                    want.append((r["snapshot_id"], n, pos, host, port, "port_outside"))
                elif host.lower() not in ("0.0.0.0", p["master"], p["second"]):
                    want.append((r["snapshot_id"], n, pos, host, port, "host_unknown"))
    got = [tuple(x) for x in deployments.endpoint_mismatch(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


def test_host_components_on_tables(spark, data_root):
    from tests.test_graph_similarity import union_find
    root = os.path.join(data_root, "sf0.1")
    members = []
    for acc, p in brute.latest_valid(root).items():
        for h in {p["master"], p["second"], *p["workers"]}:
            members.append((acc, h))
    comp = union_find(members)
    sizes = collections.Counter(comp.values())
    want = [(h, c, sizes[c]) for h, c in comp.items()]
    got = [tuple(r) for r in hosts.host_cluster_components(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


def test_archive_inventory_and_unpack(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    inv = collections.defaultdict(lambda: (set(), set()))
    members, broken = [], []
    for r in brute.rows(root, "conf_archives"):
        try:
            raw = gzip.decompress(r["content"])
            with tarfile.open(fileobj=io.BytesIO(raw)) as tf:
                found = [(m.name, tf.extractfile(m).read()) for m in tf if m.isreg()]
        except Exception:
            broken.append((r["archive"], r["template_set"]))
            continue
        for i, (name, data) in enumerate(found):
            members.append((r["archive"], r["template_set"], i, name, len(data), data))
            inv[name][0].add(r["archive"])
            inv[name][1].add(hashlib.sha256(data).hexdigest())
    want_inv = [(m, len(a), len(s), sorted(s)) for m, (a, s) in inv.items()]
    assert norm_rows(map(tuple, rendering.archive_member_inventory(spark, root).collect())) == norm_rows(want_inv)
    assert norm_rows(map(tuple, rendering.unpack_conf_archives(spark, root).collect())) == norm_rows(members)
    assert norm_rows(map(tuple, rendering.broken_archive_report(spark, root).collect())) == norm_rows(broken)


@pytest.mark.parametrize("scale", SCALES)
def test_spark_worker_files(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    tpls = brute.templates(root)
    want = []
    for a in brute.rows(root, "setup_answers"):
        p = brute.parse(a)
        if p is None or "sparkConf/workers" not in tpls.get(p["template_set"], {}):
            continue
        ls = brute.lines(tpls[p["template_set"]]["sparkConf/workers"])
        kept = ls[:-5] if len(ls) > 5 else []
        want.append((p["run_id"], p["account"], "".join(x + "\n" for x in kept + p["workers"])))
    got = [tuple(r) for r in rendering.spark_worker_files(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_hand_edited_ports(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    pat = re.compile(r"(?<![A-Za-z0-9.-])([A-Za-z0-9.-]+):([0-9]{1,5})(?![0-9])")

    def endpoints(text):
        return {(n, pos): (m.group(1), int(m.group(2)))
                for n, line in enumerate(brute.lines(text), start=1)
                for pos, m in enumerate(pat.finditer(line))}

    exp = expected_texts(root)
    latest = brute.latest_valid(root)
    want = []
    for r in current(root):
        fp = file_path(r)
        if r["text"] is None or (r["account"], fp) not in exp:
            continue
        e = endpoints(exp[(r["account"], fp)])
        pf = latest[r["account"]]["port_first"]
        for (n, pos), (host, port) in endpoints(r["text"]).items():
            if (n, pos) in e and port != e[(n, pos)][1]:
                want.append((r["snapshot_id"], r["account"], r["node"], fp, n, pos, host, port, e[(n, pos)][1],
                             pf <= port <= pf + 15))
    got = [tuple(x) for x in deployments.hand_edited_ports(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_template_slot_coverage(spark, data_root, scale):
    from confsmith.plans.templates import template_slot_coverage
    root = os.path.join(data_root, scale)
    tpls = brute.templates(root)
    want = []
    for s in {(s["template_set"], s["seq"]): s for s in brute.rows(root, "template_slots")}.values():
        text = tpls.get(s["template_set"], {}).get(s["file_path"])
        if text is None:
            problem = "no_file"
        else:
            ls = brute.lines(text)
            if not 1 <= s["line_no"] <= len(ls):
                problem = "no_line"
            elif s["pattern"] not in ls[s["line_no"] - 1]:
                problem = "no_pattern"
            else:
                continue
        want.append((s["template_set"], s["file_path"], s["seq"], s["line_no"], s["pattern"], problem))
    got = [tuple(r) for r in template_slot_coverage(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_failures_after_drift(spark, data_root, scale):
    from confsmith.plans.services import failures_after_drift
    root = os.path.join(data_root, scale)
    exp = expected_texts(root)
    drift = {}
    for r in current(root):
        key = (r["account"], file_path(r))
        if key in exp:
            bad = r["text"] is None or r["text"] != exp[key]
            drift[r["account"]] = drift.get(r["account"], False) or bad
    steps = collections.defaultdict(lambda: [0, 0])
    for s in brute.rows(root, "service_runs"):
        if s["script"] == "start":
            steps[s["account"]][0] += 1
            steps[s["account"]][1] += int(s["exit_code"] is not None and s["exit_code"] != 0)
    groups = collections.defaultdict(lambda: [0, 0, 0])
    for acc, has in drift.items():
        if acc in steps:
            g = groups[has]
            g[0] += 1
            g[1] += steps[acc][0]
            g[2] += steps[acc][1]
    want = [(h, a, n, f, f / n) for h, (a, n, f) in groups.items()]
    got = [tuple(r) for r in failures_after_drift(spark, root).collect()]
    assert norm_rows(got) == norm_rows(want)


@pytest.mark.parametrize("job", [
    deployments.file_line_index,
    deployments.unfilled_placeholders,
    deployments.config_line_diff,
    deployments.cross_node_inconsistency,
    deployments.double_inserted_values,
    deployments.endpoint_mismatch,
    deployments.stale_node_files,
    deployments.deployed_endpoints,
    deployments.line_ending_issues,
    deployments.non_ascii_lines,
    deployments.oversized_lines,
    learning.learn_template_slots,
])
def test_texts_are_not_sorted_while_they_are_read(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    sorted_since_exchange = False
    for node in plan.splitlines():
        sorted_since_exchange = "Sort [" in node or ("Exchange" not in node and sorted_since_exchange)
        assert not (sorted_since_exchange and "FileScan" in node and "text:string" in node)


def text_sorts(plan):
    """For each sort of rows with whole texts: the number of tasks."""
    if plan.nodeName().startswith("AdaptiveSparkPlan"):
        yield from text_sorts(plan.initialPlan())
    columns = [plan.output().apply(k) for k in range(plan.output().size())] if plan.nodeName() == "Sort" else []
    if any(c.name() in ("text", "expected") and c.dataType().simpleString() == "string" for c in columns):
        yield plan.outputPartitioning().numPartitions()
    for k in range(plan.children().size()):
        yield from text_sorts(plan.children().apply(k))


@pytest.mark.parametrize("job", [
    deployments.unfilled_placeholders,
    deployments.config_line_diff,
    deployments.cross_node_inconsistency,
    deployments.double_inserted_values,
    deployments.endpoint_mismatch,
    deployments.stale_node_files,
    deployments.deployed_endpoints,
    deployments.line_ending_issues,
    deployments.non_ascii_lines,
    deployments.oversized_lines,
    learning.learn_template_slots,
])
def test_texts_are_sorted_in_tasks_that_grow_in_number(spark, data_root, monkeypatch, job):
    monkeypatch.setattr(joins, "TASK_BYTES", 1 << 14)
    tasks = list(text_sorts(job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan()))
    assert all(n > 20 for n in tasks), tasks


def test_latest_wide_rows_treats_nulls_as_equal_and_keeps_one_copy(spark):
    rows = [("a", None, 1, "old"), ("a", None, 2, "new"), ("a", None, 2, "new"), (None, "n", None, "x"), ("b", "n", None, "y"), ("b", "n", 3, None)]
    df = spark.createDataFrame(rows, "account string, node string, at int, text string")
    got = {tuple(r) for r in latest_wide_rows(df, ["account", "node"], ["at"]).collect()}
    assert got == {("a", None, 2, "new"), (None, "n", None, "x"), ("b", "n", 3, None)}
    assert latest_wide_rows(df, ["account", "node"], ["at"]).count() == 3
