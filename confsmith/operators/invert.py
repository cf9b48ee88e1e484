"""Rendering turned round: which values were filled into a line, given its template.

Each template line with slots becomes one regular expression whose groups hold
the values, in the order in which they stand on the line.  The expressions are
built once per template line and applied to any number of finished files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsmith.functions.text import lines_of, replace_first, rstrip_blanks_cr

HOST_VALUE = "([A-Za-z0-9.-]+)"
PORT_VALUE = "([0-9]{1,5})"
OTHER_VALUE = "(.*)"
_SPECIAL = r"([\\.\[\](){}*+?^$|])"


def _mark(slot: Column) -> Column:
    """What stands for a slot's unknown value while the line is built; no template holds these characters."""
    return F.concat(F.lit("\x01"), slot["seq"].cast("string"), F.lit("\x02"))


def _value(slot: Column) -> Column:
    return F.when(slot["binding"].isin("master", "second"), HOST_VALUE).when(slot["binding"] == "port", PORT_VALUE).otherwise(OTHER_VALUE)


def line_matchers(catalog: DataFrame) -> DataFrame:
    """(template_set, file_path, line_no, expression, slots) for the template lines that hold a host or port.

    ``catalog`` has template_set, file_path, text and slots in order of seq.
    ``slots`` are those that find their pattern, in the order of the groups.
    Blanks and carriage returns at the end of a line do not count.
    """
    per_line = catalog.select("template_set", "file_path", "slots", F.posexplode(lines_of("text")).alias("_at", "_line"))
    filled = per_line.select(
        "template_set", "file_path", (F.col("_at") + 1).alias("line_no"), "_line",
        F.filter("slots", lambda s: (s["line_no"] == F.col("_at") + 1) & (F.length(s["pattern"]) > 0)).alias("_own")).filter(F.size("_own") > 0)
    filled = filled.withColumn("_filled", F.aggregate(
        "_own", F.col("_line"), lambda line, s: replace_first(line, s["pattern"], F.concat(F.coalesce(s["prefix"], F.lit("")), _mark(s)))))
    found = F.array_sort(F.filter(F.transform("_own", lambda s: F.struct(F.instr(F.col("_filled"), _mark(s)).alias("at"), s.alias("slot"))),
                                  lambda p: p["at"] > 0))
    filled = filled.withColumn("slots", F.transform(found, lambda p: p["slot"]))
    quoted = F.regexp_replace(rstrip_blanks_cr("_filled"), _SPECIAL, r"\\$1")
    expression = F.aggregate("slots", quoted, lambda line, s: F.replace(line, _mark(s), _value(s)))
    return (filled.filter(F.exists("slots", lambda s: s["binding"].isin("master", "second", "port")))
            .select("template_set", "file_path", "line_no", F.concat(F.lit("^"), expression, F.lit(r"\z")).alias("expression"), "slots"))


def filled_values(line: Column, expression: Column, slots: Column) -> Column:
    """The slots with the ``value`` that each has on a line that fits the expression."""
    return F.transform(slots, lambda s, k: F.struct(s["binding"].alias("binding"), s["port_offset"].alias("port_offset"),
                                                    F.call_function("regexp_extract", line, expression, k + 1).alias("value")))
