"""Column expressions for line-oriented text.

All helpers build plain Catalyst expressions (higher-order functions over
arrays, ``instr``/``overlay``, regular expressions), so they run inside the
JVM with no Python worker.

Line model used throughout the library: lines are separated by ``\\n`` and
numbered from 1; one final ``\\n`` ends the last line and does not start
another; ``\\r`` is ordinary content; ``""`` has no lines; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the JVM regex class \s sees it: space, \t, \n, \x0B, \f, \r.
_EDGE_WS = r"^\s+|\s+\z"
# Field separators of a questionnaire answer: space, tab and newline only.
FIELD_PATTERN = r"[^ \t\n]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def norm_host(c: Column | str) -> Column:
    """A host answer as compared everywhere: white space trimmed, lower case."""
    return F.lower(trim_ws(c))


def split_fields(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab and newline, in order.

    NULL, empty and all-blank input give an empty array.
    """
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit(FIELD_PATTERN), 0),
                      F.array().cast("array<string>"))


def lines_of(c: Column | str) -> Column:
    """Split a text into its lines (see the module docstring for the model)."""
    t = col_of(c)
    body = F.when(t.endswith("\n"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
             .when(t == "", F.array().cast("array<string>"))
             .otherwise(F.split(body, "\n", -1)))


def text_of_lines(lines: Column, terminated: Column | bool = True) -> Column:
    """Join lines with ``\\n``; when ``terminated``, every line gets a ``\\n``.

    An empty array gives ``""``.
    """
    joined = F.array_join(lines, "\n")
    term = terminated if isinstance(terminated, Column) else F.lit(bool(terminated))
    return (F.when(lines.isNull(), F.lit(None).cast("string"))
             .when(F.size(lines) == 0, F.lit(""))
             .when(term, F.concat(joined, F.lit("\n")))
             .otherwise(joined))


def lines_to_text(c: Column | str) -> Column:
    """Each element followed by ``\\n`` (the form of a workers file)."""
    return text_of_lines(col_of(c), True)


def replace_first(line: Column, pattern: Column, replacement: Column) -> Column:
    """Replace the first literal, case-sensitive occurrence of ``pattern``.

    Lines without a match (or an empty pattern) are returned unchanged.
    """
    pos = F.instr(line, pattern)
    return F.when((F.length(pattern) > 0) & (pos > 0),
                  F.overlay(line, replacement, pos, F.length(pattern))).otherwise(line)


def rstrip_blanks_cr(c: Column | str) -> Column:
    """Remove trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(col_of(c), r"[ \t\r]+\z", "")


def drop_last_lines(text: Column | str, n: int) -> Column:
    """Drop exactly the last ``n`` lines; kept lines keep their terminators.

    A text of at most ``n`` lines becomes ``""``; ``n == 0`` keeps the text.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    t = col_of(text)
    if n == 0:
        return t
    lines = lines_of(t)
    keep = F.greatest(F.size(lines) - F.lit(n), F.lit(0))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
             .when(keep == 0, F.lit(""))
             .otherwise(F.concat(F.array_join(F.slice(lines, F.lit(1), keep), "\n"), F.lit("\n"))))


def terminate(text: Column | str) -> Column:
    """Add ``\\n`` to a non-empty text that lacks a final one."""
    t = col_of(text)
    return F.when((F.length(t) > 0) & ~t.endswith("\n"), F.concat(t, F.lit("\n"))).otherwise(t)


def strip_home(path: Column | str, account: Column | str) -> Column:
    """Path relative to ``/home/<account>/``; NULL when it lies elsewhere."""
    p, a = col_of(path), col_of(account)
    prefix = F.concat(F.lit("/home/"), a, F.lit("/"))
    return F.when(p.startswith(prefix), F.substring(p, F.length(prefix) + 1, F.lit(1 << 30)))
