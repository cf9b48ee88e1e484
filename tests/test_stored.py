"""Jobs that store their result return the rows of the plain jobs; histories, pairs and predictions hold what they promise."""

import hashlib
import io
import os
import tarfile
import time
from collections import defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from confsmith.functions.text import lines_of
from confsmith.plans import answers, deployments, models, rendering, stored
from confsmith.sinks.tables import read_table_or_empty, write_account_folders
from tests import brute
from tests.compare import norm_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("write, plain", [
    (stored.write_configurations, rendering.configure_clusters), (stored.write_rejected_answers, answers.reject_setup_answers),
    (stored.write_latest_snapshots, deployments.latest_file_snapshots), (stored.write_param_history, answers.account_param_history)])
def test_stored_tables_equal_the_plain_jobs(spark, data_root, scale, write, plain):
    root = os.path.join(data_root, scale)
    got, expected = write(spark, root), plain(spark, root)
    assert got.columns == expected.columns and got.dtypes == expected.dtypes
    assert norm_rows(got.collect()) == norm_rows(expected.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_archives_unpack_to_the_rendered_files(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    expected = defaultdict(dict)
    for account, path, run, text, _ in brute.configure_clusters(root):
        expected[account, run][path] = text.encode()
    got = stored.publish_config_archives(spark, root)
    assert got.dtypes == [("account", "string"), ("run_id", "bigint"), ("n_files", "bigint"), ("n_bytes", "bigint"), ("content", "binary")]
    rows, unpacked = got.collect(), {}
    for r in rows:
        with tarfile.open(fileobj=io.BytesIO(r["content"]), mode="r:gz") as tar:
            members = {m.name: tar.extractfile(m).read() for m in tar if m.isreg()}
            assert len(tar.getmembers()) == len(members) == r["n_files"] and sum(map(len, members.values())) == r["n_bytes"]
        unpacked[r["account"], r["run_id"]] = members
    assert unpacked == expected and len(rows) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_history(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    files, expected = defaultdict(set), []
    for r in brute.rows(root, "node_files"):
        files[r["account"], r["node"], r["path"]].add((r["collected_at"], r["snapshot_id"], r["text"]))
    for key, shots in files.items():
        ordered = sorted(shots, key=lambda s: s[:2])
        periods = [list(p) for _, p in groupby(ordered, key=lambda s: s[2])]
        for p, after in zip(periods, [*periods[1:], None]):
            sha = None if p[0][2] is None else hashlib.sha256(p[0][2].encode()).hexdigest()
            expected.append((*key, p[0][1], p[0][0], after and after[0][0], sha, len(p)))
    assert norm_rows(stored.store_file_history(spark, root).collect()) == norm_rows(expected)


def test_near_duplicate_files(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    shots = deployments.current_files(spark, root).filter("text != ''").select("snapshot_id", "account", "text", lines_of("text").alias("lines"))
    first = {}
    for r in sorted(shots.collect(), key=lambda r: r["snapshot_id"]):
        first.setdefault((r["account"], r["text"]), (r["snapshot_id"], set(r["lines"])))
    expected = {(i, j): len(x & y) / len(x | y) for ((a, _), (i, x)), ((b, _), (j, y)) in combinations(first.items(), 2)
                if a != b and 20 * len(x & y) >= 19 * len(x | y)}
    got = deployments.near_duplicate_files(spark, root).collect()
    assert {(r["snapshot_a"], r["snapshot_b"]): r["similarity"] for r in got} == pytest.approx(expected) and len(got) == len(expected)


def test_texts_are_searched_in_one_pass(spark):
    """Made-up files; the last one is a single line of capitals, which patterns that start anew at each of them never get through."""
    texts = ["", "ABC_HOST\n", "xABCD_HOST", "a<SPARK_MASTER>", "x:PORT", "my NAMENODE", "é" * 1000 + "\n" + "b" * 1000, "a\n" + "é" * 1001 + "\n", None, "A" * 400_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    begin = time.monotonic()
    got = df.select("i", models.has_placeholder(df.text), models.has_long_line(df.text)).orderBy("i").collect()
    assert time.monotonic() - begin < 20
    assert [r[1] for r in got] == [False, False, True, True, True, True, False, False, None, False]
    assert [r[2] for r in got] == [False] * 7 + [True, None, True]


def ranked_area(scores, failed):
    """Area under the ROC curve; equal scores count half."""
    pairs = sorted(zip(scores, failed))
    rank, total = 0, 0.0
    for _, tied in groupby(pairs, key=lambda p: p[0]):
        tied = [f for _, f in tied]
        total += sum(tied) * (rank + (len(tied) + 1) / 2)
        rank += len(tied)
    bad = sum(failed)
    return (total - bad * (bad + 1) / 2) / (bad * (len(pairs) - bad))


def test_failures_are_predicted_as_well_as_by_past_rates(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    steps = [r for r in brute.rows(root, "service_runs") if r["script"] == "start" and r["exit_code"] is not None and r["account"][-1] in "89"]
    past = defaultdict(list)
    for r in steps:
        if r["ended_at"]:
            past[r["account"]].append((r["ended_at"], r["exit_code"] != 0))
    predicted = {r["entry_id"]: r["p_fail"] for r in models.start_failure_model(spark, root).collect()}
    failed, rate = [r["exit_code"] != 0 for r in steps], []
    for r in steps:
        known = [f for t, f in past[r["account"]] if t <= r["began_at"]]
        rate.append((sum(known) + 1) / (len(known) + 10))
    model, baseline = ranked_area([predicted[r["entry_id"]] for r in steps], failed), ranked_area(rate, failed)
    assert model >= baseline - 0.02


def test_account_folders_are_written_by_many_tasks(spark, tmp_path):
    path, key = str(tmp_path / "accounts"), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    rows = spark.range(60).selectExpr("concat('a', id) as account", "id as run_id")
    write_account_folders(rows, path)
    write_account_folders(rows.filter("run_id < 30").withColumn("run_id", F.col("run_id") + 100), path)
    tasks = {file.name.split("-")[1] for file in (tmp_path / "accounts").glob("account=*/part-*")}
    assert len(tasks) > 1
    before = spark.conf.get(key)
    stored = read_table_or_empty(spark, path, rows.schema)
    assert {tuple(r) for r in stored.select("account", "run_id").collect()} == {(f"a{k}", k + 100 * (k < 30)) for k in range(60)}
    assert spark.conf.get(key) == before
