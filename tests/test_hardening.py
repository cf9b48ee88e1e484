"""Rare inputs that must not lose rows, stop a job or leave old files behind."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from confsmith.operators.components import components_of_links
from confsmith.operators.lines import assemble_lines
from confsmith.operators.render import render_templates
from confsmith.plans import incremental, reassign
from confsmith.plans.answers import port_range_overflow
from confsmith.plans.deployments import double_inserted_values
from confsmith.sources.tables import SCHEMAS


def test_lines_of_a_null_key_are_kept(spark):
    rows = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("k", 1, None)], "key string, n int, v string")
    assert {r.key: r.text for r in assemble_lines(rows, ["key"], ["n"], "v").collect()} == {None: "a\nb\n", "k": ""}


def test_a_null_binding_stops_the_rendering(spark):
    params = spark.createDataFrame([("s", None)], "set string, host string")
    catalog = spark.createDataFrame(
        [("s", "f", "x HOST\n", [(1, 1, "HOST", "", "host")])],
        "set string, file_path string, text string, "
        "slots array<struct<seq:int,line_no:int,pattern:string,prefix:string,binding:string>>")
    with pytest.raises(PySparkException, match="no value for slot binding"):
        render_templates(params, catalog, {"host": F.col("host")}, ["set"]).collect()


def test_mutual_conflicts_and_full_hosts_are_settled(spark):
    names = [f"u{i:02}" for i in range(12)]
    edges = spark.createDataFrame([(a, b) for a in names for b in names if a < b], "a string, b string")
    movers = reassign.choose_movers(edges).collect()
    assert len(movers) == 11 and {m["round"] for m in movers} == {0}
    accounts = [(f"a{i:04}", "h", 20000) for i in range(1300)]
    hosts = spark.createDataFrame(accounts, "account string, host string, port_first int")
    placed = reassign.assign_blocks(hosts, hosts.select("account")).collect()
    blocks = [p["k"] for p in placed if p["k"] is not None]
    assert len(placed) == 1300 and len(blocks) == len(set(blocks)) == reassign.N_BLOCKS


def test_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components_of_links(spark, links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def _answer(run_id, template_set, ports, day):
    at = dt.datetime(2026, 2, day)
    values = {"run_id": run_id, "account": "ann", "home_dir": "/home/ann", "login_host": "l", "template_set": template_set,
              "answered_at": at, "received_at": at, "master_raw": "h1", "second_raw": "h2", "workers_raw": "h3", "ports_raw": ports}
    return tuple(values[f.name] for f in SCHEMAS["setup_answers"].fields)


def test_ports_beyond_the_integers_do_not_stop_the_job(spark, tmp_path):
    rows = [_answer(1, "v1", "2147483640 2147483646", 1)]
    spark.createDataFrame(rows, SCHEMAS["setup_answers"]).write.parquet(f"{tmp_path}/setup_answers.parquet")
    assert [(r.run_id, r.needed_last) for r in port_range_overflow(spark, str(tmp_path)).collect()] == [(1, None)]


def test_merge_drops_files_of_a_run_that_renders_none(spark, data_root, tmp_path):
    def answers(*rows):
        return spark.createDataFrame(list(rows), SCHEMAS["setup_answers"])

    root, stored = f"{data_root}/sf0.001", f"{tmp_path}/stored"
    first, second = _answer(1, "v1", "20000 20100", 1), _answer(2, "no such set", "20000 20100", 2)
    assert incremental.merge_rendered(spark, root, stored, answers(first)).count() > 0
    assert incremental.merge_rendered(spark, root, stored, answers(first, second)).count() == 0
    assert incremental.merge_rendered(spark, root, stored, answers(first, second)).count() == 0


def test_a_port_of_equal_digits_was_inserted_once(spark, tmp_path):
    """Made-up file whose ports repeat one digit; ten digits are a port inserted twice."""
    for name, rows in {
        "template_slots": [("v", "f", 1, 1, "P=", "P=", "port", 0), ("v", "f", 2, 2, "P=", "P=", "port", 0), ("v", "f", 3, 3, "M=", "M=", "master", None)],
        "node_files": [(1, "a", "n", "/home/a/f", None, None, "P=44444\nP=4444444444\nM=44444\n")],
    }.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [(r["line_no"], r["rest"]) for r in double_inserted_values(spark, str(tmp_path)).orderBy("line_no").collect()] == [
        (2, "4444444444"), (3, "44444")]
