"""The setup job against a plain-Python brute-force rendering."""

import os

import pytest

from confsmith.plans import rendering
from tests import brute
from tests.compare import norm_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_configure_clusters_matches_brute_force(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = [tuple(r) for r in rendering.configure_clusters(spark, root).collect()]
    assert norm_rows(got) == norm_rows(brute.configure_clusters(root))


def test_render_all_runs_covers_every_valid_run(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    df = rendering.render_all_runs(spark, root)
    valid = {a["run_id"] for a in brute.rows(root, "setup_answers") if brute.parse(a)}
    rendered = {r["run_id"] for r in df.select("run_id").distinct().collect()}
    tpl_sets = set(brute.templates(root))
    expected = {a["run_id"] for a in brute.rows(root, "setup_answers")
                if brute.parse(a) and a["template_set"] in tpl_sets}
    assert rendered == expected and rendered <= valid


def _current(root):
    best = {}
    for r in brute.rows(root, "node_files"):
        k = (r["account"], r["node"], r["path"])
        if k not in best or (r["collected_at"], r["snapshot_id"]) > (best[k]["collected_at"], best[k]["snapshot_id"]):
            best[k] = r
    return best


def _file_path(r):
    prefix = f"/home/{r['account']}/"
    return r["path"][len(prefix):] if r["path"].startswith(prefix) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_node_files_brute_force(spark, data_root, scale):
    from confsmith.plans.deployments import missing_node_files
    root = os.path.join(data_root, scale)
    rows = brute.rows(root, "node_files")
    have = {(r["account"], r["node"], _file_path(r)) for r in rows if _file_path(r)}
    collected = {fp for _, _, fp in have}
    expected = {}
    for acc, path, run_id, _, _ in brute.configure_clusters(root):
        if path in collected:
            expected.setdefault(acc, []).append((path, run_id))
    want = {(r["account"], r["node"], p, rid) for r in rows for p, rid in expected.get(r["account"], [])
            if (r["account"], r["node"], p) not in have}
    got = {tuple(r) for r in missing_node_files(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_node_files_brute_force(spark, data_root, scale):
    from confsmith.plans.deployments import stale_node_files
    root = os.path.join(data_root, scale)
    tpls = brute.templates(root)
    slots = list({(s["template_set"], s["seq"]): s for s in brute.rows(root, "template_slots")}.values())
    latest = brute.latest_valid(root)
    renders = {}
    for a in brute.rows(root, "setup_answers"):
        p = brute.parse(a)
        if p is None or p["template_set"] not in tpls:
            continue
        out = brute.render(p, tpls[p["template_set"]], [s for s in slots if s["template_set"] == p["template_set"]])
        for path, (text, _) in out.items():
            renders.setdefault((p["account"], path), []).append((p["answered_at"], p["run_id"], text))
    want = set()
    for (acc, node, _), r in _current(root).items():
        fp = _file_path(r)
        if r["text"] is None or fp is None or acc not in latest:
            continue
        lat = latest[acc]
        lat_text = next((t for _, rid, t in renders.get((acc, fp), []) if rid == lat["run_id"]), None)
        if lat_text is None or r["text"] == lat_text:
            continue
        older = [(at, rid) for at, rid, t in renders[(acc, fp)] if t == r["text"] and rid != lat["run_id"]]
        if older:
            want.add((r["snapshot_id"], acc, node, fp, max(older)[1], lat["run_id"]))
    got = {tuple(r) for r in stale_node_files(spark, root).collect()}
    assert got == want
