"""Template rendering: fill line-addressed slots for every parameter row.

A template catalog row holds one template file of a set with its slots,
already ordered by ``seq``.  Parameter rows (one per setup run) are joined
to the catalog on the set; the catalog is small and size-checked before it
is broadcast, so parameter rows never shuffle.  Each joined row binds slot
values from its own columns and runs the one-pass patch fold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsmith.functions.text import drop_last_lines, lines_of, lines_to_text, replace_first
from confsmith.operators.joins import join_small

# Template files rewritten from the worker list instead of by slots.
HADOOP_WORKERS = "hadoopConf/workers"
SPARK_WORKERS = "sparkConf/workers"
# The Spark workers template ends with this many example lines, which the
# worker list replaces.
SPARK_WORKERS_TAIL = 5
LOG_DIR_SUFFIX = "/sparkConf/logs"


def slot_catalog(slots: DataFrame) -> DataFrame:
    """Slots grouped per (template_set, file_path), ordered by seq, with their lines."""
    s = slots.dropDuplicates(["template_set", "seq"])
    return (s.groupBy("template_set", "file_path")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "seq", "line_no", "pattern", "prefix", "binding", "port_offset"))).alias("slots"),
                  F.collect_set("line_no").alias("slot_lines")))


def template_catalog(templates: DataFrame, slots: DataFrame) -> DataFrame:
    """(template_set, file_path, text, slots, segments, tail) for every template file.

    ``segments``/``tail`` are the template compiled around its slot lines
    (see :func:`compile_template`), computed once on this small table.
    """
    cat = templates.join(slot_catalog(slots), ["template_set", "file_path"], "left")
    return cat.withColumn("_c", compile_template(F.col("text"), F.col("slots"))).select(
        "template_set", "file_path", "text", "slots", "slot_lines",
        F.col("_c.segments").alias("segments"), F.col("_c.tail").alias("tail"))


def compile_template(text: Column, slots: Column) -> Column:
    """Split a template around the lines that slots address.

    Returns ``struct(segments, tail)``: each segment holds the text before a
    slot line (``before``), that line's number and original content, and
    the newline that follows it (``nl``, empty for an unterminated last
    line); ``tail`` is the text after the last slot line.  Concatenating
    before + line + nl over the segments, then the tail, gives the template
    back, so rendering only has to patch the slot lines.
    """
    lines = lines_of(text)
    n = F.size(lines)
    term = text.endswith("\n")
    lns = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(slots, F.array()), lambda s: s["line_no"]),
        lambda ln: (ln >= 1) & (ln <= n))))

    def block(start: Column, count: Column) -> Column:
        return F.when(count > 0, F.concat(F.array_join(F.slice(lines, start, count), "\n"), F.lit("\n"))) \
                .otherwise(F.lit(""))

    def segment(ln: Column, i: Column) -> Column:
        prev = F.when(i == 0, F.lit(0)).otherwise(F.element_at(lns, i))
        return F.struct(block(prev + 1, ln - prev - 1).alias("before"), ln.alias("line_no"),
                        F.element_at(lines, ln).alias("line"),
                        F.filter(F.coalesce(slots, F.array()), lambda s: s["line_no"] == ln).alias("slots"),
                        F.when((ln < n) | term, F.lit("\n")).otherwise(F.lit("")).alias("nl"))

    last = F.coalesce(F.array_max(lns), F.lit(0))
    rest = n - last
    tail = F.when(rest > 0, F.concat(F.array_join(F.slice(lines, last + 1, rest), "\n"),
                                     F.when(term, F.lit("\n")).otherwise(F.lit("")))).otherwise(F.lit(""))
    return F.struct(F.transform(lns, segment).alias("segments"), tail.alias("tail"))


def render_compiled(segments: Column, tail: Column, value: Callable[[Column], Column]) -> Column:
    """Render a compiled template: ``struct(text, n_applied)``.

    ``value`` maps a slot struct to its bound value (built from the row's
    own columns); each segment folds only its own slots, in seq order.  One
    pass over the segments builds the text and the count together (the
    inner fold's finish step appends to the outer accumulator), so nothing
    is evaluated twice.
    """
    def step(acc: Column, s: Column) -> Column:
        v = value(s)
        hit = v.isNotNull() & (F.length(s["pattern"]) > 0) & (F.instr(acc["l"], s["pattern"]) > 0)
        repl = F.concat(F.coalesce(s["prefix"], F.lit("")), v)
        return F.struct(F.when(hit, replace_first(acc["l"], s["pattern"], repl)).otherwise(acc["l"]).alias("l"),
                        (acc["n"] + F.when(hit, 1).otherwise(0)).alias("n"))

    def segment(acc: Column, seg: Column) -> Column:
        return F.aggregate(
            seg["slots"], F.struct(seg["line"].alias("l"), F.lit(0).alias("n")), step,
            lambda done: F.struct(F.concat(acc["text"], seg["before"], done["l"], seg["nl"]).alias("text"),
                                  (acc["n_applied"] + done["n"]).alias("n_applied")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n_applied"))
    return F.aggregate(F.coalesce(segments, F.array()), start, segment,
                       lambda r: F.struct(F.concat(r["text"], tail).alias("text"), r["n_applied"].alias("n_applied")))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a narrow input over the cluster's cores before a CPU-heavy fan-out.

    Hash partitioning on a unique ``key`` keeps the placement deterministic,
    so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key)


def binding_value(s: Column, bindings: dict[str, Column]) -> Column:
    """Value of slot ``s`` from named bindings (string Columns of the row).

    A slot with an unknown binding or without a value fails the job rather than render wrongly.
    """
    expr = None
    for name, col in bindings.items():
        expr = F.when(s["binding"] == name, col) if expr is None else expr.when(s["binding"] == name, col)
    unknown = F.raise_error(F.concat(F.lit("unknown slot binding: "),
                                     F.coalesce(s["binding"], F.lit("NULL")))).cast("string")
    missing = F.raise_error(F.concat(F.lit("no value for slot binding: "), s["binding"])).cast("string")
    return unknown if expr is None else F.coalesce(expr.otherwise(unknown), missing)


def slot_value(s: Column) -> Column:
    """Bound value of a lab slot for the run in the current row.

    ``master``/``second`` are the host answers, ``port`` is port_first plus
    the slot's offset and ``log_dir`` is the home folder's log folder.  A
    port slot without an offset has no value (NULL) and does not apply; an
    unknown binding fails the job.
    """
    return (F.when(s["binding"] == "master", F.col("master"))
             .when(s["binding"] == "second", F.col("second"))
             .when(s["binding"] == "port", (F.col("port_first") + s["port_offset"]).cast("string"))
             .when(s["binding"] == "log_dir", F.concat(F.col("home_dir"), F.lit(LOG_DIR_SUFFIX)))
             .otherwise(F.raise_error(F.concat(F.lit("unknown slot binding: "),
                                               F.coalesce(s["binding"], F.lit("NULL")))).cast("string")))


def slot_repl(s: Column) -> Column:
    """Replacement text of a lab slot: its prefix followed by the bound value."""
    return F.concat(F.coalesce(s["prefix"], F.lit("")), slot_value(s))


def render_runs(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Render every template file of each run's set.

    ``runs`` carries run_id, account, home_dir, template_set, master, second,
    workers and port_first.  Output: run_id, account, file_path, text,
    n_applied.  The Hadoop workers file becomes the worker list; the Spark
    workers file loses its last five lines and gets the worker list.
    """
    r = spread(runs.select("run_id", "account", "home_dir", "template_set", "master", "second",
                           "workers", "port_first"), "run_id")
    joined = join_small(r, catalog.drop("text", "slots", "slot_lines"), ["template_set"])
    patched = joined.withColumn("_p", render_compiled(F.col("segments"), F.col("tail"), slot_value))
    workers_text = lines_to_text("workers")
    text = (F.when(F.col("file_path") == HADOOP_WORKERS, workers_text)
             .when(F.col("file_path") == SPARK_WORKERS,
                   F.concat(drop_last_lines(F.col("_p.text"), SPARK_WORKERS_TAIL), workers_text))
             .otherwise(F.col("_p.text")))
    return patched.select("run_id", "account", "file_path", text.alias("text"),
                          F.col("_p.n_applied").cast("int").alias("n_applied"))


def render_templates(params: DataFrame, catalog: DataFrame, bindings: dict[str, Column],
                     on: list[str]) -> DataFrame:
    """Generic form: every parameter row fills every template of its key.

    ``catalog`` has the ``on`` columns, ``file_path``, ``text`` and ``slots``
    (array of struct line_no, pattern, prefix, binding); ``bindings`` maps
    binding names to string Columns over ``params``.  Adds ``file_path``,
    ``text`` and ``n_applied`` to the parameter columns.
    """
    compiled = catalog.withColumn("_c", compile_template(F.col("text"), F.col("slots"))).select(
        *on, "file_path", F.col("_c.segments").alias("_segments"), F.col("_c.tail").alias("_tail"))
    joined = join_small(params, compiled, on)
    out = joined.withColumn("_p", render_compiled(F.col("_segments"), F.col("_tail"),
                                                  lambda s: binding_value(s, bindings)))
    return (out.withColumn("text", F.col("_p.text"))
               .withColumn("n_applied", F.col("_p.n_applied").cast("int"))
               .drop("_p", "_segments", "_tail"))
