"""Properties of jobs that have no SQL statement: approximation bounds,
conflict-free reassignment, uptime semantics, merge idempotence, models."""

import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from confsmith.plans import anomalies, approx, hosts, incremental, models, reassign, rendering, services
from confsmith.plans.deployments import file_line_index
from confsmith.sources.tables import SERVICE_RUNS
from tests import brute


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_accounts_per_host_within_bounds(spark, root):
    exact = collections.defaultdict(set)
    for r in brute.rows(root, "node_files"):
        exact[r["node"]].add(r["account"])
    got = {r["node"]: r["approx_accounts"] for r in approx.approx_accounts_per_host(spark, root).collect()}
    assert set(got) == set(exact)
    for node, accs in exact.items():
        n = len(accs)
        assert abs(got[node] - n) <= (2 if n < 40 else 0.05 * n), node


def test_top_worker_hosts_bounds(spark, root):
    counts = collections.Counter(w for a in brute.rows(root, "setup_answers")
                                 if (p := brute.parse(a)) for w in p["workers"])
    total = sum(counts.values())
    got = {r["host"]: r["approx_count"] for r in approx.approx_top_worker_hosts(spark, root).collect()}
    assert len(got) == min(20, len(counts))
    for h, c in got.items():
        assert counts[h] <= c <= counts[h] + 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for h, c in counts.items():
        if c > twentieth + 0.001 * total:
            assert h in got


def test_frequent_lines_bounds(spark, root):
    lines = [r["line"].removesuffix("\r") for r in file_line_index(spark, root).select("line").collect()]
    counts, total = collections.Counter(lines), len(lines)
    got = {r["line"]: r["approx_count"] for r in approx.approx_frequent_lines(spark, root).collect()}
    for line, c in counts.items():
        if c >= 0.01 * total:
            assert line in got
    for line, c in got.items():
        assert counts[line] >= 0.009 * total and abs(c - counts[line]) <= 0.001 * total


def test_port_quantiles_rank_bounds(spark, root):
    by_set = collections.defaultdict(list)
    for a in brute.rows(root, "setup_answers"):
        if p := brute.parse(a):
            by_set[p["template_set"]].append(p["port_first"])
    for r in approx.approx_port_quantiles(spark, root).collect():
        vals = sorted(by_set[r["template_set"]])
        n = len(vals)
        lo = sum(v < r["port"] for v in vals)
        hi = sum(v <= r["port"] for v in vals)
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_reassignment_removes_all_conflicts(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    moves = {r["account"]: r["new_port_first"] for r in reassign.port_block_reassignment(spark, root).collect()}
    ah = hosts.account_hosts(spark, root).collect()
    port = {r["account"]: moves.get(r["account"], r["port_first"]) for r in ah}
    by_host = collections.defaultdict(list)
    for r in ah:
        by_host[r["host"]].append(r["account"])
    for accs in by_host.values():
        for i, a in enumerate(accs):
            for b in accs[i + 1:]:
                assert abs(port[a] - port[b]) > 15, (a, b)
    n_conflicts = hosts.port_conflicts(spark, root).count()
    assert len(moves) <= n_conflicts


def steps_df(spark, steps):
    base = dt.datetime(2026, 1, 1)
    rows = [(i, acc, script, 1, svc, "m", base + dt.timedelta(hours=h), base + dt.timedelta(hours=h, minutes=1), code, None)
            for i, (acc, script, svc, h, code) in enumerate(steps)]
    return spark.createDataFrame(rows, SERVICE_RUNS)


def test_uptime_intervals_semantics(spark):
    # made-up step history: failed start, good start, repeated start, stop, stop without start, open start
    steps = [("a", "start", "dfs", 1, 1), ("a", "stop", "spark", 2, 0),
             ("a", "start", "dfs", 3, 0), ("a", "start", "yarn", 4, 0), ("a", "stop", "spark", 6, 0),
             ("a", "start", "dfs", 7, 0), ("a", "stop", "spark", 8, 0), ("a", "stop", "dfs", 9, 0),
             ("a", "start", "dfs", 10, 0)]
    got = sorted((r.up_at.hour if r.up_at.day == 1 else None, r.down_at.hour if r.down_at else None)
                 for r in services.uptime_intervals(steps_df(spark, steps)).collect())
    assert got == [(4, 6), (7, 8), (10, None)]


def test_merge_is_idempotent_and_touches_only_changed_accounts(spark, root):
    store = os.path.join(tempfile.mkdtemp(prefix="confsmith-merge-"), "rendered")
    first = incremental.configure_clusters_merge(spark, root, store).collect()
    stamp = {d: os.path.getmtime(os.path.join(store, d)) for d in os.listdir(store) if d.startswith("account=")}
    second = incremental.configure_clusters_merge(spark, root, store).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert stamp == {d: os.path.getmtime(os.path.join(store, d)) for d in os.listdir(store) if d.startswith("account=")}
    expected = sorted(map(tuple, rendering.configure_clusters(spark, root).collect()))
    assert sorted(map(tuple, second)) == expected


def test_failure_model_scores_held_out_steps(spark, root):
    p = models.start_failure_model(spark, root)
    rows = p.collect()
    assert rows and all(0.0 <= r["p_fail"] <= 1.0 for r in rows)
    ids = {r["entry_id"] for r in rows}
    held = {r["entry_id"] for r in brute.rows(root, "service_runs")
            if r["script"] == "start" and r["exit_code"] is not None and r["account"][-1] in "89"}
    assert ids == held


def test_anomaly_scores_rank_every_current_file(spark, root):
    df = anomalies.config_anomaly_model(spark, root)
    assert df.filter(F.col("score_rank") == 1).count() == df.select("file_path").distinct().count()


def _halves(spark, df, col):
    lo, hi = df.agg(F.min(F.unix_micros(F.col(col).cast("timestamp"))),
                    F.max(F.unix_micros(F.col(col).cast("timestamp")))).first()
    mid = (lo + hi) // 2
    t = F.unix_micros(F.col(col).cast("timestamp"))
    return df.filter(t <= mid), df.filter(t > mid)


def test_latest_snapshots_merge_matches_batch(spark, root):
    from confsmith.plans.deployments import latest_file_snapshots
    from confsmith.sources.tables import read_table
    store = tempfile.mkdtemp(prefix="confsmith-latest-")
    first, second = _halves(spark, read_table(spark, root, "node_files"), "loaded_at")
    incremental.merge_latest_snapshots(spark, first, store)
    merged = sorted(map(tuple, incremental.merge_latest_snapshots(spark, second, store).collect()))
    again = sorted(map(tuple, incremental.merge_latest_snapshots(spark, second, store).collect()))
    want = sorted(map(tuple, latest_file_snapshots(spark, root).collect()))
    assert merged == want
    assert again == want


def test_param_history_merge_matches_batch(spark, root):
    from confsmith.plans.answers import account_param_history
    from confsmith.sources.tables import read_table
    store = tempfile.mkdtemp(prefix="confsmith-history-")
    first, second = _halves(spark, read_table(spark, root, "setup_answers"), "received_at")
    incremental.merge_param_history(spark, first, store)
    merged = incremental.merge_param_history(spark, second, store)
    want = account_param_history(spark, root)
    assert sorted(map(tuple, merged.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_join_small_falls_back_to_salted_join(spark):
    from confsmith.operators.joins import join_small
    big = spark.range(2000).select((F.col("id") % 3).cast("string").alias("k"), F.col("id"))
    small = spark.createDataFrame([("0", "a"), ("1", "b"), ("1", "c")], "k string, v string")
    broadcast = sorted(map(tuple, join_small(big, small, ["k"]).collect()))
    salted = sorted(map(tuple, join_small(big, small, ["k"], max_rows=0, salt_buckets=7).collect()))
    left = sorted(map(tuple, join_small(big, small, ["k"], how="left", max_rows=0).collect()), key=repr)
    matches = {0: 1, 1: 2, 2: 0}
    assert broadcast == salted and len(salted) == sum(matches[i % 3] for i in range(2000))
    assert len(left) == len(salted) + sum(1 for i in range(2000) if i % 3 == 2)


def test_setup_job_rerun_gives_same_output(spark, root):
    out = tempfile.mkdtemp(prefix="confsmith-setup-")
    incremental.run_setup_job(spark, root, out)
    first = sorted(map(tuple, incremental.read_rendered(spark, f"{out}/accounts").collect()))
    incremental.run_setup_job(spark, root, out)
    second = sorted(map(tuple, incremental.read_rendered(spark, f"{out}/accounts").collect()))
    assert first == second == sorted(map(tuple, rendering.configure_clusters(spark, root).collect()))
    from confsmith.plans.answers import reject_setup_answers
    assert spark.read.parquet(f"{out}/quarantine").count() == reject_setup_answers(spark, root).count()
    assert [r.archive for r in spark.read.parquet(f"{out}/broken_archives").collect()] == \
        [r.archive for r in rendering.broken_archive_report(spark, root).collect()]


def test_results_do_not_depend_on_session_time_zone(spark, root):
    from confsmith.plans import answers
    jobs = [answers.late_answer_arrivals, answers.daily_setup_activity, answers.setup_retry_sessions,
            answers.attempts_to_valid_setup, answers.template_set_usage, services.cluster_uptime_intervals]
    before = [sorted(map(tuple, j(spark, root).collect()), key=repr) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        after = [sorted(map(tuple, j(spark, root).collect()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
