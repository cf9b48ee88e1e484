"""Pattern corrections: a table of ``s/pattern/replacement/`` commands applied to every line.

Commands are written as for sed: POSIX basic regular expressions, ``&`` and
``\\1`` to ``\\9`` in the replacement, any delimiter.  Each replaces the first match
on a line, as long as possible, and sees the output of those before it.

Commands become Java expressions that run in the JVM.  Java takes the first way
that matches, which is also the longest unless a pattern has alternatives, a
repeated group or a reference to a group; those few run in Python with
leftmost-longest matching.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsmith.functions.text import lines_of

MAX_COMMANDS = 1000
CLASSES = {"alpha": "A-Za-z", "digit": "0-9", "alnum": "A-Za-z0-9", "upper": "A-Z", "lower": "a-z", "xdigit": "0-9A-Fa-f",
           "blank": r" \t", "space": r" \t\n\x0B\f\r", "punct": r"!-/:-@\[-`{-~", "print": r"\x20-\x7E", "graph": r"\x21-\x7E", "cntrl": r"\x00-\x1F\x7F"}
REPEATS = ("*", r"\{", r"\+", r"\?")


@dataclass(frozen=True)
class Substitution:
    """A command: ``pattern`` has one group around the match and then the command's own; ``parts`` are texts and group numbers (0: the match)."""

    pattern: str
    parts: tuple[str | int, ...]
    simple: bool

    @property
    def java(self) -> str:
        """The replacement for the pattern with everything before the match as a first group."""
        quoted = ("".join("\\" + c if c in "\\$" or c.isdigit() else c for c in p) if isinstance(p, str) else f"${p + 2}" for p in self.parts)
        return "$1" + "".join(quoted)


def _tokens(text: str) -> list[str]:
    """Characters, escaped pairs and whole bracket expressions."""
    found, i = [], 0
    while i < len(text):
        end = i + 1 + (text[i] == "\\")
        if text[i] == "[":
            end = i + 1 + text.startswith("^", i + 1)
            end += text.startswith("]", end)
            while end < len(text) and text[end] != "]":
                end = text.index(":]", end) + 2 if text.startswith("[:", end) else end + 1
            end += 1
        if end > len(text):
            raise ValueError(f"unfinished expression: {text!r}")
        found.append(text[i:end])
        i = end
    return found


def _bracket(token: str) -> str:
    body, negated = (token[2:-1], "^") if token.startswith("[^") else (token[1:-1], "")
    out, i = "", 0
    while i < len(body):
        if body.startswith("[:", i):
            end = body.index(":]", i)
            out, i = out + CLASSES[body[i + 2:end]], end + 2
            continue
        # A hyphen is literal at the ends, all else but letters and digits is quoted.
        literal = body[i] != "-" or i in (0, len(body) - 1)
        out += "\\" + body[i] if literal and not body[i].isalnum() and body[i].isascii() else body[i]
        i += 1
    return f"[{negated}{out}]"


def _split(command: str) -> tuple[str, str]:
    """Pattern and replacement of a command; the delimiter loses its backslash."""
    if len(command) < 4 or command[0] != "s" or command[1] in "\\\n":
        raise ValueError(f"not a substitution: {command!r}")
    mark, fields, i = command[1], [""], 2
    while i < len(command):
        if command[i] == "\\" and i + 1 < len(command):
            fields[-1] += mark if command[i + 1] == mark else command[i:i + 2]
            i += 2
            continue
        if command[i] == mark:
            fields.append("")
        else:
            fields[-1] += command[i]
        i += 1
    if len(fields) != 3 or fields[2]:
        raise ValueError(f"a substitution has three delimiters and no flags: {command!r}")
    return fields[0], fields[1]


def parse_command(command: str) -> Substitution:
    """Translate one command; raises ``ValueError`` if it is not understood."""
    source, replacement = _split(command)
    tokens, out, simple, groups, start, counting = _tokens(source), "", True, 0, True, False
    if not tokens:
        raise ValueError(f"empty pattern: {command!r}")
    for i, t in enumerate(tokens):
        follows = tokens[i + 1] if i + 1 < len(tokens) else None
        begins = start
        start = t in (r"\(", r"\|") or (begins and t == "^")
        if counting and t != r"\}":
            out += t
        elif t == "^" and begins:
            out += r"\A"
        elif t == "$" and follows in (None, r"\)", r"\|"):
            out += r"(?!.|\n)"
        elif t in REPEATS and not begins:
            out, counting = out + t[-1], t == r"\{"
        elif t == r"\}":
            out, counting = out + "}", False
        elif t == r"\(":
            groups, out = groups + 1, out + "("
        elif t == r"\)":
            simple, out = simple and follows not in REPEATS, out + ")"
        elif t == r"\|":
            simple, out = False, out + "|"
        elif len(t) == 2 and t[0] == "\\" and t[1] in "123456789":
            simple, out = False, out + f"(?:\\{int(t[1]) + 1})"
        elif t[0] == "[":
            out += _bracket(t)
        elif t == ".":
            out += "."
        elif t == r"\n":
            out += r"\n"
        else:
            out += t[-1] if t[-1].isalnum() or not t[-1].isascii() else "\\" + t[-1]
    parts: list[str | int] = []
    for t in (_tokens(replacement.replace("[", r"\[")) if replacement else []):
        known = int(t[1]) if t[0] == "\\" and t[1] in "0123456789" else 0 if t == "&" else "\n" if t == r"\n" else t[-1]
        if isinstance(known, int) and known > groups:
            raise ValueError(f"no group {known}: {command!r}")
        parts.append(known)
    found = Substitution(f"({out})", tuple(parts), simple)
    regex.compile(found.pattern)
    return found


LINES = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())]))


def _longest(rules: list[Substitution]):
    """A function of lines (text, n), and of which rules apply, that replaces the first, longest match of each rule."""
    @F.pandas_udf(LINES)
    def replaced(lines: pd.Series, applies: pd.Series) -> pd.Series:
        finders = [regex.compile(rule.pattern, regex.POSIX | regex.DOTALL).search for rule in rules]

        def one(line: dict, applying: list[bool]) -> dict:
            text, n = line["text"], line["n"]
            for find, rule, fits in zip(finders, rules, applying):
                if fits and (m := find(text)):
                    text = text[:m.start()] + "".join(p if isinstance(p, str) else m[p + 1] or "" for p in rule.parts) + text[m.end():]
                    n += 1
            return {"text": text, "n": n}

        return pd.Series([None if own is None else [one(line, fits) for line in own] for own, fits in zip(lines, applies)], dtype=object)

    return replaced


def _step(line: Column, rule: Substitution, applies: Column) -> Column:
    """A line (text, n) after one simple command."""
    def replaced(s: Column) -> Column:
        # The text before the match is a group of its own.
        new = F.regexp_replace(s["text"], rf"(?s)\A(.*?){rule.pattern}", rule.java)
        return F.when(applies & s["text"].rlike(f"(?s){rule.pattern}"), F.struct(new.alias("text"), (s["n"] + 1).alias("n"))).otherwise(s)

    # An array of one gives the line a name, so that a command does not repeat those before it.
    return F.transform(F.array(line), replaced)[0]


def _in_turn(steps: list[tuple[Substitution, Column]]) -> Callable[[Column], Column]:
    return lambda line: reduce(lambda s, step: _step(s, *step), steps, line)


def substitute_lines(docs: DataFrame, commands: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``docs`` with every command applied to the lines of ``text``, and ``n_applied``, the number of matches replaced.

    ``commands`` has seq, command and endings: a list of path endings to
    which it applies, null for all files.  They run in order of seq; at most
    ``MAX_COMMANDS`` are taken.  A null text stays null with 0 applied.
    """
    rules = commands.select("seq", "endings", "command").orderBy("seq", "command").limit(MAX_COMMANDS + 1).collect()
    if len(rules) > MAX_COMMANDS:
        raise ValueError(f"more than {MAX_COMMANDS} commands")
    def applies(rule: Row) -> Column:
        ends = [F.coalesce(F.col(path).endswith(ending), F.lit(False)) for ending in rule["endings"] or ()]
        return F.lit(True) if rule["endings"] is None else reduce(Column.__or__, ends, F.lit(False))

    done = docs.withColumn("_lines", F.transform(lines_of(text), lambda line: F.struct(line.alias("text"), F.lit(0).alias("n"))))
    parsed = [(parse_command(rule["command"]), applies(rule)) for rule in rules]
    for simple, group in groupby(parsed, key=lambda p: p[0].simple):
        steps = list(group)
        new = F.transform("_lines", _in_turn(steps)) if simple else _longest([rule for rule, _ in steps])("_lines", F.array(*[fits for _, fits in steps]))
        done = done.withColumn("_lines", new)
    ended = F.when(F.col(text).endswith("\n"), F.lit("\n")).otherwise(F.lit(""))
    joined = F.concat(F.array_join(F.transform("_lines", lambda line: line["text"]), "\n"), ended)
    count = F.coalesce(F.aggregate("_lines", F.lit(0), lambda n, line: n + line["n"]), F.lit(0))
    return done.withColumn(text, F.when(F.col(text).isNotNull(), joined)).withColumn("n_applied", count).select(
        *[c for c in docs.columns if c != "n_applied"], "n_applied")
