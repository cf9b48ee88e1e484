"""Line model, field splitting, trimming, assembling and appending lines.

All inputs here are small made-up rows built by the tests.
"""

from pyspark.sql import functions as F

from confsmith.functions import text as T
from confsmith.operators import lines as L


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_lines_of_cases(spark):
    cases = {
        "a\nb": ["a", "b"], "a\nb\n": ["a", "b"], "a\n\n": ["a", ""], "\n": [""],
        "": [], "x\r\ny\r\n": ["x\r", "y\r"], "é\n": ["é"],
    }
    for text, expected in cases.items():
        assert one(spark, T.lines_of("t"), text) == expected, text
    assert one(spark, T.lines_of("t"), None) is None


def test_split_fields(spark):
    df = spark.createDataFrame([(1, " a \tb a "), (2, "a\nb"), (3, ""), (4, " "), (5, None),
                                (6, "x,y\\z")], "id int, raw string")
    rows = sorted(tuple(r) for r in L.split_fields(df, "raw").collect())
    assert rows == [(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (2, 0, "a"), (2, 1, "b"), (6, 0, "x,y\\z")]


def test_trim_ws_and_host(spark):
    assert one(spark, T.norm_host("t"), " \tTearryn.Lab.Example \n") == "tearryn.lab.example"
    assert one(spark, T.trim_ws("t"), "\r\n") == ""


def test_drop_last_lines_cases(spark):
    cases = [("1\n2\n3\n4\n5\n6\n", 5, "1\n"), ("1\n2\n3\n4\n5\n6", 5, "1\n"), ("1\n2\n", 5, ""),
             ("a\n\n", 1, "a\n"), ("a", 0, "a"), ("", 5, ""), (None, 5, None)]
    for text, n, expected in cases:
        assert one(spark, T.drop_last_lines("t", n), text) == expected, (text, n)


def test_replace_first_is_literal_and_first_only(spark):
    df = spark.createDataFrame([("ab a.", "a.", "&$1"), ("X X", "X", "y"), ("abc", "", "z"), ("abc", "q", "z")],
                               "l string, p string, r string")
    got = [r[0] for r in df.select(T.replace_first(F.col("l"), F.col("p"), F.col("r"))).collect()]
    assert got == ["ab &$1", "y X", "abc", "abc"]


def test_assemble_lines(spark):
    rows = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 3, "a"), ("n", 1, None),
                                  ("t", 1, "z"), ("t", 1, "y")], "key string, o int, v string")
    got = dict((r[0], r[1]) for r in L.assemble_lines(rows, ["key"], ["o"], "v").collect())
    assert got == {"k": "a\nb\na\n", "n": "", "t": "y\nz\n"}


def test_append_lines(spark):
    docs = spark.createDataFrame([(1, "a\n"), (2, "a"), (3, ""), (4, "a"), (5, None)], "id int, text string")
    rows = spark.createDataFrame([(1, 1, "b"), (2, 1, "b"), (3, 1, "b"), (9, 1, "x")],
                                 "id int, o int, v string")
    got = dict((r[0], r[1]) for r in L.append_lines(docs, rows, ["id"], ["o"], "v").collect())
    assert got == {1: "a\nb\n", 2: "a\nb\n", 3: "b\n", 4: "a", 5: None}


def test_append_then_drop_restores(spark):
    docs = spark.createDataFrame([(1, "x\ny\n"), (2, "only\n")], "id int, text string")
    rows = spark.createDataFrame([(1, 1, "p"), (1, 2, "q"), (2, 1, "r")], "id int, o int, v string")
    app = L.append_lines(docs, rows, ["id"], ["o"], "v")
    n_added = rows.groupBy("id").count()
    back = app.join(n_added, "id").withColumn(
        "text", F.when(F.col("count") == 2, T.drop_last_lines("text", 2)).otherwise(T.drop_last_lines("text", 1)))
    assert sorted(tuple(r) for r in back.select("id", "text").collect()) == [(1, "x\ny\n"), (2, "only\n")]


def test_strip_home(spark):
    df = spark.createDataFrame([("/home/ab1/hadoopConf/x", "ab1"), ("/home/ab12/x", "ab1"), ("/tmp/x", "ab1")],
                               "p string, a string")
    assert [r[0] for r in df.select(T.strip_home("p", "a")).collect()] == ["hadoopConf/x", None, None]
