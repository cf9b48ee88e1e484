"""Jobs over the configuration files collected from lab nodes (``node_files``).

Most jobs start from the latest snapshot of each (account, node, path).
That selection looks at keys and times only; the texts are looked up
afterwards, so a task never sorts all texts of its part of the table.
Comparisons of whole texts across rows use SHA-256 digests
computed before the shuffle, so exchanges carry 32 bytes instead of files.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsmith.functions.text import drop_last_lines, lines_of, rstrip_blanks_cr, strip_home
from confsmith.functions.xmlcheck import xml_properties
from confsmith.operators.joins import join_small, tasks_for
from confsmith.operators.latest import latest_per_key, latest_wide_rows
from confsmith.operators.ordered import fill_forward, with_bucket
from confsmith.operators.patch import with_patched
from confsmith.operators.render import slot_catalog, slot_repl
from confsmith.plans.answers import latest_valid_runs
from confsmith.plans.rendering import rendered_latest
from confsmith.sources.tables import read_table

FILE_KEY = ["account", "node", "path"]
# An endpoint: a maximal run of ASCII letters, digits, '.' and '-' (not
# preceded by another such character), a colon and one to five digits not
# followed by another digit.  The lookbehind and possessive quantifiers keep
# the scan linear in the line length.
ENDPOINT_PATTERN = r"(?<![A-Za-z0-9.-])[A-Za-z0-9.-]++:[0-9]{1,5}+(?![0-9])"
LONG_LINE_CHARS = 1000
MAX_PORT_DIGITS = 5
HEAD_CHARS = 80


def digest(col: str = "text"):
    """SHA-256 of a text as 32 bytes; NULL stays NULL."""
    return F.unhex(F.sha2(F.col(col), 256))


def latest_snapshots(node_files: DataFrame) -> DataFrame:
    """Latest snapshot per (account, node, path); duplicate loads count once."""
    cols = ["snapshot_id", "account", "node", "path", "collected_at", "text"]
    return latest_wide_rows(node_files.select(*cols), FILE_KEY, ["collected_at", "snapshot_id"])


def latest_digests(node_files: DataFrame) -> DataFrame:
    """Like :func:`latest_snapshots`, with each text as its digest; such rows are small enough to be sorted as they are."""
    files = node_files.select("snapshot_id", *FILE_KEY, "collected_at", digest().alias("text"))
    return latest_per_key(files, FILE_KEY, ["collected_at", "snapshot_id"])


def with_file_path(df: DataFrame) -> DataFrame:
    """Add ``file_path``: the path relative to ``/home/<account>/``."""
    return df.withColumn("file_path", strip_home("path", "account"))


def current_files(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshots(read_table(spark, root, "node_files"))


def line_rows(df: DataFrame) -> DataFrame:
    """Explode ``text`` into (line_no, line); NULL or empty text gives no rows."""
    return (df.select("*", F.posexplode(lines_of("text")).alias("_pos", "line"))
              .withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos"))


# --------------------------------------------------------------------------
# Snapshot selection and hygiene
# --------------------------------------------------------------------------

def latest_file_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Current content of every file on every node, with its snapshot count."""
    nf = read_table(spark, root, "node_files")
    counts = (nf.select(*FILE_KEY, "snapshot_id").groupBy(*FILE_KEY)
                .agg(F.countDistinct("snapshot_id").alias("n_snapshots")))
    return (latest_snapshots(nf).join(counts, FILE_KEY)
            .select("account", "node", "path", "snapshot_id", "collected_at", "text", "n_snapshots"))


def duplicate_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots loaded more than once (copies are identical rows)."""
    nf = read_table(spark, root, "node_files").select("snapshot_id", "account", "node", "path")
    return (nf.groupBy("snapshot_id", "account", "node", "path")
              .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1))


def file_line_index(spark: SparkSession, root: str) -> DataFrame:
    """Every current file exploded into numbered lines."""
    return line_rows(current_files(spark, root)).select(
        "snapshot_id", "account", "node", "path", "line_no", "line")


def line_ending_issues(spark: SparkSession, root: str) -> DataFrame:
    """Files with CRLF lines, no final newline or trailing blanks."""
    cur = current_files(spark, root).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    lines = lines_of("text")
    n_crlf = F.size(F.filter(lines, lambda l: l.endswith("\r")))
    n_blank = F.size(F.filter(lines, lambda l: l.rlike(r"[ \t]\r?\z")))
    out = cur.select("snapshot_id", "path", n_crlf.cast("int").alias("n_crlf"),
                     (~F.col("text").endswith("\n")).alias("no_final_newline"),
                     n_blank.cast("int").alias("n_trailing_blank"))
    return out.filter((F.col("n_crlf") > 0) | F.col("no_final_newline") | (F.col("n_trailing_blank") > 0))


def oversized_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines longer than 1000 characters (code points)."""
    rows = line_rows(current_files(spark, root).select("snapshot_id", "text"))
    return (rows.filter(F.length("line") > LONG_LINE_CHARS)
                .select("snapshot_id", "line_no", F.length("line").cast("int").alias("n_chars"),
                        F.substring("line", 1, HEAD_CHARS).alias("head")))


def non_ascii_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding code points above 127, with how many."""
    rows = line_rows(current_files(spark, root).select("snapshot_id", "text"))
    n = F.length(F.regexp_replace("line", r"[\x00-\x7F]+", ""))
    return (rows.withColumn("n_non_ascii", n.cast("int")).filter(F.col("n_non_ascii") > 0)
                .select("snapshot_id", "line_no", "n_non_ascii", "line"))


def config_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each file's content changed over its collected history.

    Texts are compared by digest, computed before the shuffle.  Duplicate
    loads sit next to each other in the ordering and compare equal.  The
    previous snapshot comes from a bucketed ordered scan, so one file with a
    very long history does not land in a single task.
    """
    nf = read_table(spark, root, "node_files").select(
        *FILE_KEY, "snapshot_id", "collected_at", digest().alias("h"))
    order = ["collected_at", "snapshot_id"]
    d = fill_forward(with_bucket(nf, "collected_at"), FILE_KEY, order,
                     {"_prev": F.struct("snapshot_id", "h")})
    changed = (F.col("_prev").isNotNull() & (F.col("_prev.snapshot_id") != F.col("snapshot_id"))
               & ~F.col("h").eqNullSafe(F.col("_prev.h")))
    return (d.withColumn("_chg", changed.cast("long"))
              .groupBy(*FILE_KEY)
              .agg(F.countDistinct("snapshot_id").alias("n_snapshots"),
                   F.sum("_chg").alias("n_changes"),
                   F.min("collected_at").alias("first_collected"),
                   F.max("collected_at").alias("last_collected")))


def malformed_xml_files(spark: SparkSession, root: str) -> DataFrame:
    """Current XML files that are null, empty or not well-formed."""
    cur = current_files(spark, root).filter(F.col("path").endswith(".xml"))
    return (cur.select("snapshot_id", "path", xml_properties("text").alias("x"))
               .filter(F.col("x.reason").isNotNull())
               .select("snapshot_id", "path", F.col("x.reason").alias("reason")))


def property_rows(cur: DataFrame) -> DataFrame:
    """Properties of current XML files, one row each, in order.

    Files that only lack the end of their last property count as well.
    """
    x = (cur.filter(F.col("path").endswith(".xml"))
            .withColumn("x", xml_properties("text")).filter(F.col("x.props").isNotNull()))
    return (x.select("*", F.posexplode("x.props").alias("ordinal", "p"))
             .select(*[c for c in cur.columns if c != "text"],
                     F.col("ordinal").cast("int").alias("ordinal"),
                     F.col("p.name").alias("name"), F.col("p.value").alias("value")))


def property_values(spark: SparkSession, root: str) -> DataFrame:
    """Every property name and value of readable current XML files."""
    return property_rows(current_files(spark, root)).select("snapshot_id", "ordinal", "name", "value")


def property_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Properties whose values differ across the nodes of one account."""
    props = with_file_path(property_rows(current_files(spark, root))).filter(F.col("name").isNotNull())
    return (props.groupBy("account", "file_path", "name")
                 .agg(F.sort_array(F.collect_set("value")).alias("values"),
                      F.countDistinct("node").alias("n_nodes"))
                 .filter(F.size("values") > 1)
                 .select("account", "file_path", "name", "values", "n_nodes"))


def cross_node_inconsistency(spark: SparkSession, root: str) -> DataFrame:
    """Files whose current copies differ between nodes of one account.

    The baseline variant is the most frequent text (ties: smallest text).
    Variants are told apart by digest; texts are looked up for the most
    frequent ones of files that differ, to break ties.
    """
    files = read_table(spark, root, "node_files")
    cur = with_file_path(latest_digests(files).filter(F.col("text").isNotNull())).filter(F.col("file_path").isNotNull())
    cur = cur.select("account", "file_path", "node", "snapshot_id", F.col("text").alias("h"))
    gkey = ["account", "file_path"]
    group = Window.partitionBy(*gkey)
    variants = cur.groupBy(*gkey, "h").agg(F.count(F.lit(1)).alias("c"), F.min("snapshot_id").alias("snapshot_id"))
    top = (variants.withColumn("n_variants", F.count(F.lit(1)).over(group)).withColumn("_most", F.max("c").over(group))
                   .filter((F.col("n_variants") > 1) & (F.col("c") == F.col("_most")))
                   .select(*gkey, "n_variants", F.struct("snapshot_id", "h").alias("_copy")))
    texts = files.select(F.struct("snapshot_id", digest().alias("h")).alias("_copy"), "text")
    ref = (texts.join(top.hint("shuffle_hash"), "_copy").repartition(tasks_for(files), *gkey)
                .groupBy(*gkey, "n_variants").agg(F.min(F.struct("text", "_copy.h"))["h"].alias("ref_h")))
    return (cur.select(*gkey, "node", "h").join(ref, gkey)
               .groupBy(*gkey)
               .agg(F.countDistinct("node").alias("n_nodes"),
                    F.first("n_variants").alias("n_variants"),
                    F.sort_array(F.collect_list(F.when(F.col("h") != F.col("ref_h"), F.col("node"))))
                     .alias("odd_nodes")))


def endpoint_rows(cur: DataFrame) -> DataFrame:
    """(line_no, pos, host, port) of every endpoint, one regex pass per line."""
    rows = line_rows(cur).filter(F.instr("line", ":") > 0)
    keep = [c for c in cur.columns if c != "text"]
    found = rows.select(*keep, "line_no", F.posexplode(
        F.regexp_extract_all("line", F.lit(ENDPOINT_PATTERN), 0)).alias("pos", "_m"))
    return found.select(*keep, "line_no", F.col("pos").cast("int").alias("pos"),
                        F.substring_index("_m", ":", 1).alias("host"),
                        F.substring_index("_m", ":", -1).cast("int").alias("port"))


def deployed_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Every host:port endpoint written in current files."""
    cur = current_files(spark, root).select("snapshot_id", "text")
    return endpoint_rows(cur).select("snapshot_id", "line_no", "pos", "host", "port")


def endpoint_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints outside the account's port block or naming a non-cluster host."""
    cur = current_files(spark, root).select("snapshot_id", "account", "text")
    params = latest_valid_runs(read_table(spark, root, "setup_answers")).select(
        "account", "master", "second", "port_first")
    e = endpoint_rows(cur).join(params, "account")
    host = F.lower("host")
    problem = (F.when((F.col("port") < F.col("port_first")) | (F.col("port") > F.col("port_first") + 15),
                      F.lit("port_outside"))
                .when(~((host == "0.0.0.0") | (host == F.col("master")) | (host == F.col("second"))),
                      F.lit("host_unknown")))
    return (e.withColumn("problem", problem).filter(F.col("problem").isNotNull())
             .select("snapshot_id", "line_no", "pos", "host", "port", "problem"))


# --------------------------------------------------------------------------
# Deployed files against the expected rendering
# --------------------------------------------------------------------------

def drift_status(spark: SparkSession, root: str, content=digest) -> DataFrame:
    """Latest snapshots with the expected text of their file and a status.

    Texts travel as digests; ``content=F.col`` keeps them whole.
    """
    files = read_table(spark, root, "node_files")
    if content is digest:
        cur = with_file_path(latest_digests(files))
    else:
        # Both sides of the join are sorted, so its tasks grow in number with the texts.
        cur = with_file_path(latest_snapshots(files)).repartition(tasks_for(files), "account", "file_path")
    expected = rendered_latest(spark, root).select(
        "account", "file_path", content("text").alias("expected"))
    j = cur.join(expected, ["account", "file_path"])
    status = (F.when(F.col("text").isNull(), F.lit("unreadable"))
               .when(F.col("text") == F.col("expected"), F.lit("same"))
               .otherwise(F.lit("differs")))
    return j.withColumn("status", status)


def config_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each current file compared byte for byte with its expected rendering."""
    return drift_status(spark, root).select("snapshot_id", "account", "node", "file_path", "status")


def config_line_diff(spark: SparkSession, root: str) -> DataFrame:
    """Line-by-line differences of drifted files from their expected text."""
    d = drift_status(spark, root, F.col).filter(F.col("status") == "differs")
    z = d.select("snapshot_id", F.posexplode(F.arrays_zip(
        lines_of("text").alias("deployed"), lines_of("expected").alias("expected"))).alias("_pos", "_z"))
    return (z.filter(~F.col("_z.deployed").eqNullSafe(F.col("_z.expected")))
             .select("snapshot_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
                     F.col("_z.deployed").alias("deployed"), F.col("_z.expected").alias("expected")))


def _current_with_account_slots(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """Current non-null files of accounts with a valid run, with their set's slots.

    Parameters are looked up in a hash table, so texts need not be sorted by account.
    """
    cur = with_file_path(current_files(spark, root).filter(F.col("text").isNotNull()))
    params = latest_valid_runs(read_table(spark, root, "setup_answers"))
    j = cur.join(params.select("account", "template_set", "master", "second", "port_first", "home_dir").hint("shuffle_hash"),
                 "account")
    slots = slot_catalog(read_table(spark, root, "template_slots"))
    return join_small(j, slots, ["template_set", "file_path"], how=how)


def unfilled_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose line in the deployed file still holds the placeholder."""
    j = _current_with_account_slots(spark, root).withColumn("_lines", lines_of("text"))

    def unfilled(s):
        line = F.try_element_at(F.col("_lines"), s["line_no"])
        plain = (s["prefix"] == "") & F.contains(line, s["pattern"])
        prefixed = (s["prefix"] != "") & F.endswith(rstrip_blanks_cr(line), s["pattern"])
        return line.isNotNull() & (plain | prefixed)

    hits = j.select("snapshot_id", "account", "node", "file_path",
                    F.explode(F.filter("slots", unfilled)).alias("s"))
    return hits.select("snapshot_id", "account", "node", "file_path",
                       F.col("s.seq").alias("seq"), F.col("s.line_no").alias("line_no"),
                       F.col("s.pattern").alias("pattern"))


def double_inserted_values(spark: SparkSession, root: str) -> DataFrame:
    """Lines where a value follows its prefix twice or more (setup run twice).

    A port has at most five digits, so one like 44444 was inserted once.
    """
    cur = with_file_path(current_files(spark, root).filter(F.col("text").isNotNull()))
    slots = (read_table(spark, root, "template_slots").filter(F.col("prefix") != "")
             .select("file_path", "line_no", "prefix", F.when(F.col("binding") == "port", MAX_PORT_DIGITS + 1).otherwise(2).alias("least")).distinct()
             .groupBy("file_path").agg(F.collect_list(F.struct("line_no", "prefix", "least")).alias("slots")))
    j = join_small(cur.select("snapshot_id", "account", "node", "file_path", "text"), slots, ["file_path"])
    j = j.withColumn("_lines", lines_of("text"))

    def probe(s):
        line = F.try_element_at(F.col("_lines"), s["line_no"])
        pos = F.instr(line, s["prefix"])
        rest = rstrip_blanks_cr(F.substring(line, pos + F.length(s["prefix"]), 1 << 30))
        return F.struct(s["line_no"].alias("line_no"), s["prefix"].alias("prefix"), s["least"].alias("least"),
                        F.when(line.isNotNull() & (pos > 0), rest).alias("rest"))

    x = j.select("snapshot_id", "account", "node", F.explode(F.transform("slots", probe)).alias("p"))
    # r is some string repeated twice or more exactly when r occurs inside
    # (r + r) with its first and last characters removed.
    r = F.col("p.rest")
    repeated = F.instr(F.substring(F.concat(r, r), 2, 2 * F.length(r) - 2), r) > 0
    return (x.filter(r.isNotNull() & (F.length(r) >= F.col("p.least")) & repeated)
             .select("snapshot_id", "account", "node", F.col("p.line_no").alias("line_no"),
                     F.col("p.prefix").alias("prefix"), F.col("p.rest").alias("rest"))
             .dropDuplicates(["snapshot_id", "line_no"]))


def fill_leftover_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Re-apply the account's slots to its current files as a bulk correction.

    A correctly rendered file has no placeholder left, so nothing matches and
    it comes out unchanged with ``n_applied = 0``.
    """
    j = _current_with_account_slots(spark, root, how="left")
    p = with_patched(j, "text", F.col("slots"), F.col("slot_lines"), repl=slot_repl)
    return p.select("snapshot_id", "account", "node", "path", "text",
                    F.col("n_applied").cast("int").alias("n_applied"))


def trim_worker_file_tails(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct Spark workers file row with its last five lines dropped."""
    nf = read_table(spark, root, "node_files").filter(F.col("path").endswith("/sparkConf/workers"))
    return (nf.select("snapshot_id", "text").dropDuplicates(["snapshot_id"])
              .select("snapshot_id", drop_last_lines("text", 5).alias("text")))


def worker_list_drift(spark: SparkSession, root: str) -> DataFrame:
    """Deployed Hadoop workers files against the latest valid worker list."""
    cur = current_files(spark, root).filter(
        F.col("path").endswith("/hadoopConf/workers") & F.col("text").isNotNull())
    params = latest_valid_runs(read_table(spark, root, "setup_answers")).select("account", "workers")
    j = cur.join(params, "account")
    deployed = F.filter(F.transform(lines_of("text"), lambda l: F.lower(F.regexp_replace(
        l, r"^[ \t\r]+|[ \t\r]+\z", ""))), lambda h: h != "")
    j = j.withColumn("_dep", F.array_distinct(deployed)).withColumn("_exp", F.array_distinct("workers"))
    out = j.select("snapshot_id", "account", "node",
                   F.sort_array(F.array_except("_exp", "_dep")).alias("missing"),
                   F.sort_array(F.array_except("_dep", "_exp")).alias("extra"))
    return out.filter((F.size("missing") > 0) | (F.size("extra") > 0))


# Pairs at or above this line-set Jaccard index are reported.
NEAR_DUPLICATE_JACCARD = Fraction(19, 20)


def near_duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current files of different accounts with nearly equal line sets.

    Files with the same lines are one set; only different sets are compared,
    and pairs of sets become pairs of files at the end.  Lines travel as hashes.
    """
    from confsmith.operators.similarity import similar_pairs
    cur = current_files(spark, root).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    lines = F.array_sort(F.array_distinct(F.transform(lines_of("text"), lambda l: F.xxhash64(l))))
    one = (cur.select("account", "snapshot_id", digest().alias("h"), lines.alias("lines")).groupBy("account", "h")
              .agg(F.min("snapshot_id").alias("snapshot_id"), F.first("lines").alias("lines")))
    items = one.select("snapshot_id", "account", "lines", F.unhex(F.md5(F.to_json("lines"))).alias("set"))
    sets = items.groupBy("set").agg(F.first("lines").alias("lines"), F.count("*").alias("n"))
    pairs = (similar_pairs(sets.select("set", "lines", F.col("set").alias("own")), "set", "lines", "own", NEAR_DUPLICATE_JACCARD)
             .unionAll(sets.filter("n > 1").select("set", "set", F.lit(1.0))))
    a, b = (items.select(F.col("set").alias(s), F.struct("snapshot_id", "account").alias(f"_{s}")) for s in "ab")
    files = pairs.join(a, "a").join(b, "b").filter(F.col("_a.account") != F.col("_b.account"))
    ids = F.least("_a.snapshot_id", "_b.snapshot_id"), F.greatest("_a.snapshot_id", "_b.snapshot_id")
    # A set joined with itself gives each pair of files in both orders.
    return (files.filter((F.col("a") != F.col("b")) | (F.col("_a.snapshot_id") < F.col("_b.snapshot_id")))
                 .select(ids[0].alias("snapshot_a"), ids[1].alias("snapshot_b"), "similarity"))


def missing_node_files(spark: SparkSession, root: str) -> DataFrame:
    """Expected configuration files that a node of the account has never delivered.

    For every (account, node) seen in the collected files of an account with
    a valid run: the files of the account's expected rendering with no
    snapshot on that node.  Only files the collector reads count (paths
    collected for some account), so template extras such as a README that is
    never collected are not reported.  The expected side has about ten rows
    per account, so the node-by-file grid is a join on account, not a cross
    product.
    """
    nf = with_file_path(read_table(spark, root, "node_files").select("account", "node", "path"))
    have = nf.filter(F.col("file_path").isNotNull()).select("account", "node", "file_path").distinct()
    nodes = nf.select("account", "node").distinct()
    collected = have.select("file_path").distinct()
    expected = (rendered_latest(spark, root).select("account", "file_path", "run_id")
                .join(collected, "file_path", "left_semi"))
    grid = nodes.join(expected, "account")
    return grid.join(have, ["account", "node", "file_path"], "left_anti").select(
        "account", "node", "file_path", F.col("run_id").alias("latest_run_id"))


def stale_node_files(spark: SparkSession, root: str) -> DataFrame:
    """Current files that equal an older valid run's rendering instead of the latest one.

    Texts are matched by SHA-256 digest, so the join is an equi-join on
    (account, file_path, digest); ``matched_run_id`` is the newest older run
    whose rendering the file equals.
    """
    from confsmith.plans.answers import valid_runs
    from confsmith.plans.rendering import render_all_runs
    cur = with_file_path(latest_digests(read_table(spark, root, "node_files")).filter(F.col("text").isNotNull()))
    cur = cur.select("snapshot_id", "account", "node", "file_path", F.col("text").alias("h"))
    latest = rendered_latest(spark, root).select(
        "account", "file_path", F.col("run_id").alias("latest_run_id"), digest().alias("latest_h"))
    runs = valid_runs(read_table(spark, root, "setup_answers")).select("run_id", "answered_at")
    older = (render_all_runs(spark, root).select("run_id", "account", "file_path", digest().alias("h"))
             .join(runs, "run_id"))
    j = (cur.join(latest, ["account", "file_path"])
            .filter(F.col("h") != F.col("latest_h"))
            .join(older, ["account", "file_path", "h"])
            .filter(F.col("run_id") != F.col("latest_run_id")))
    best = latest_per_key(j, ["snapshot_id"], ["answered_at", "run_id"])
    return best.select("snapshot_id", "account", "node", "file_path",
                       F.col("run_id").alias("matched_run_id"), "latest_run_id")


def drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the drift alert stream: per file, its earliest snapshot
    (by collected_at, then snapshot_id) that is unreadable or differs from the
    expected rendering."""
    nf = with_file_path(read_table(spark, root, "node_files").select(
        "snapshot_id", "account", "node", "path", "collected_at", "text"))
    expected = rendered_latest(spark, root).select("account", "file_path", F.col("text").alias("expected"))
    bad = nf.join(expected, ["account", "file_path"]).filter(
        F.col("text").isNull() | (F.col("text") != F.col("expected")))
    first = bad.groupBy("account", "node", "path").agg(F.min(F.struct("collected_at", "snapshot_id")).alias("f"))
    return first.select("account", "node", "path", F.col("f.snapshot_id").alias("alert_snapshot_id"),
                        F.col("f.collected_at").alias("collected_at"))


def hand_edited_ports(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints edited by hand: the port differs from the one the expected
    rendering writes at the same line and position; ``inside_block`` tells
    whether the edited port still lies in the account's sixteen ports.

    Deployed and expected endpoints are both extracted with the same rule and
    matched on (account, file_path, line_no, pos): an equi-join, no pairing
    of every endpoint with every other.
    """
    cur = with_file_path(current_files(spark, root).filter(F.col("text").isNotNull()))
    deployed = endpoint_rows(cur.select("snapshot_id", "account", "node", "file_path", "text"))
    expected = endpoint_rows(rendered_latest(spark, root).select("account", "file_path", "text")).select(
        "account", "file_path", "line_no", "pos", F.col("port").alias("expected_port"))
    block = latest_valid_runs(read_table(spark, root, "setup_answers")).select("account", "port_first")
    j = deployed.join(expected, ["account", "file_path", "line_no", "pos"]).join(block, "account")
    inside = (F.col("port") >= F.col("port_first")) & (F.col("port") <= F.col("port_first") + 15)
    return (j.filter(F.col("port") != F.col("expected_port"))
             .select("snapshot_id", "account", "node", "file_path", "line_no", "pos", "host", "port",
                     "expected_port", inside.alias("inside_block")))
