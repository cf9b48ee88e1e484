"""Document quality by robust outliers of text statistics.

Two plain limits reject very short texts and texts that repeat themselves.
The other texts are judged by how far their statistics lie from what is usual
for their language and source.  "Usual" is a minimum-covariance-determinant
estimate: the centre and covariance of the three quarters of the texts that
lie closest together, so junk cannot move the yardstick it is measured by.

The estimate is found by concentration steps.  Each step is one aggregation
over the statistics: distances to the current centre go into fine logarithmic
bins, each bin keeps its sums and cross products, and the innermost bins that
hold enough texts give the next centre and covariance.  A source with a third of
all texts is therefore a few hundred rows of partial sums, not one large task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsmith.llm.batches import with_text_columns
from confsmith.llm.words import Words, split_words
from confsmith.operators.joins import join_small
from confsmith.session import checkpoint_root

MIN_WORDS = 50
SHARE = 0.75
STEPS = 3
MIN_TEXTS = 100
#: Robust distance (in standard deviations) beyond which a text is rejected.
MAX_DISTANCE = 6.5
#: Spread below which differences of the transformed statistics mean nothing.
LEAST_SPREAD = (0.1, 0.3, 0.3, 0.3, 0.3)
SIZE = len(LEAST_SPREAD)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_capitals long, n_line_words long")


def _per_text(words: Words, marks: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.r_[0, np.cumsum(marks)]
    return total[words.offset[1:]] - total[words.offset[:-1]]


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside 3-word windows that occur twice or more in it."""
    at, window = words.windows(words.hashes(), 3)
    text = words.text_of()
    order = np.lexsort((window, text[at]))
    same = (np.diff(window[order]) == 0) & (np.diff(text[at][order]) == 0)
    found = at[order][np.r_[same, False] | np.r_[False, same]] if len(at) else at
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[found + k] = True
    return np.bincount(text[covered], minlength=len(words.first) - 1)


def repeated_lines(text: bytes) -> tuple[int, int]:
    """(lines with a word that equal an earlier line, words of these lines)."""
    seen: set[bytes] = set()
    repeated = [line for line in text.split(b"\n") if line.strip() and (line in seen or seen.add(line))]
    return len(repeated), sum(len(line.split()) for line in repeated)


def text_statistics(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts)
    data = words.data
    space = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    raw = data.tobytes()
    lines = np.array([repeated_lines(raw[a:z]) for a, z in zip(words.offset[:-1].tolist(), words.offset[1:].tolist())],
                     np.int64).reshape(-1, 2)
    columns = [words.counts, _per_text(words, ~space & ((data & 0xC0) != 0x80)), _per_text(words, _SYMBOLS[data]),
               lines[:, 0], repeated_words(words), _per_text(words, _CAPITALS[data]), lines[:, 1]]
    return [pa.array(c, pa.int64()) for c in columns]


def _features() -> list[Column]:
    """Transformed statistics; the constants keep rare marks in clean texts from standing out."""
    chars, n = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(chars / n), F.log(F.col("n_symbols") / chars + 0.02), F.log(F.col("n_capitals") / chars + 0.05),
            F.log(F.col("n_repeat_words") / n + 0.1), F.log(F.col("n_line_words") / n + 0.1)]


def _squared_distance(x: list[Column], usual: str = "") -> Column:
    """Mahalanobis distance from ``centre``, squared; ``usual`` names the struct that holds the estimate."""
    def total(away: Column) -> Column:
        terms = F.transform(f"{usual}precision", lambda p, i: p * away[F.floor(i / SIZE).cast("int")] * away[i % SIZE])
        return F.aggregate(terms, F.lit(0.0), lambda done, term: done + term)

    # The differences sit in an array of one element, so that they are computed once.
    return F.transform(F.array(F.zip_with(F.array(*x), f"{usual}centre", lambda a, b: a - b)), total)[0]


def _bins(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Sums of the vectors by group and distance; at most a few hundred rows a group."""
    x = [F.col(f"x{i}") for i in range(SIZE)]
    placed = join_small(vectors, estimates, ["group"]).withColumn(
        "bin", F.floor(8 * F.log2(_squared_distance(x) + 1e-6)))
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(SIZE) for j in range(i, SIZE)]
    return placed.groupBy("group", "bin").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(x)],
                                              *products)


def _concentrate(bins: pd.DataFrame) -> pd.DataFrame:
    """The next estimate of one group, from its innermost bins."""
    bins = bins.sort_values("bin")
    reached = bins["n"].cumsum()
    total = int(reached.iloc[-1])
    inner = bins[(reached - bins["n"]) < SHARE * total]
    n = inner["n"].sum()
    centre = inner[[f"s{i}" for i in range(SIZE)]].sum().to_numpy() / n
    spread = np.array([[inner[f"p{min(i, j)}_{max(i, j)}"].sum() for j in range(SIZE)] for i in range(SIZE)]) / n
    spread = spread - np.outer(centre, centre)
    # The inner share of a normal sample looks narrower than the whole: scale by its median distance.
    median = 2.0 ** (bins["bin"][reached >= total / 2].iloc[0] / 8 + 1 / 16)
    expected = SIZE * (1 - 2 / (9 * SIZE)) ** 3
    precision = np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD)))
    return pd.DataFrame({"group": bins["group"].iloc[:1], "centre": [centre.tolist()], "precision": [precision.ravel().tolist()],
                         "texts": total, "scale": max(1.0, median / expected)})


def usual_statistics(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """(group, centre, precision, texts, scale) from rows (group, x0, x1, ...)."""
    quartiles = vectors.groupBy("group").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
                                               for i in range(SIZE)])
    width = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i])) for i in range(SIZE)]
    estimates = quartiles.select("group", F.array(*[F.col(f"q{i}")[1] for i in range(SIZE)]).alias("centre"), F.array(
        *[1 / (width[i] * width[i]) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]).alias("precision"))
    for _ in range(steps):
        estimates = _bins(vectors, estimates).groupBy("group").applyInPandas(
            _concentrate, "group string, centre array<double>, precision array<double>, texts long, scale double")
    return estimates


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_texts: int = MIN_TEXTS,
                  with_text: bool = True) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``distance`` and ``kept``.

    A text is compared with its language and source if they have at least
    ``min_texts`` different texts, else with its language, and if that has
    too few as well only the plain limits hold and ``distance`` is null.  A null
    language or source is a group of its own; a null or empty text fails the
    limits.  Copies count once in the estimates and are judged alike.  Columns of
    ``docs`` with the added names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    added = {"base_failed", "distance", "kept", "_own", "_language", "_copy"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    measured = with_text_columns(docs.withColumn("_copy", F.xxhash64("text")), STATISTICS, lambda: text_statistics, drop=() if with_text else ("text",))
    options = {"ignoreNullFields": "false"}
    measured = (measured
                .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
                .withColumn("_own", F.to_json(F.struct("lang", "source"), options))
                .withColumn("_language", F.to_json(F.struct("lang"), options)))
    x = _features()
    # Copies have equal hashes; different texts all count, also those with equal counts.
    groups = F.explode(F.array("_own", "_language")).alias("group")
    vectors = (measured.filter(~F.col("base_failed")).select(groups, "_copy", *[c.alias(f"x{i}") for i, c in enumerate(x)])
               .dropDuplicates(["group", "_copy"]).drop("_copy").checkpoint())
    usual = usual_statistics(vectors).filter(F.col("texts") >= min_texts).checkpoint()
    for key in ("_own", "_language"):
        estimate = usual.select(F.col("group").alias(key), F.struct("centre", "precision", "scale").alias(f"_usual{key}"))
        measured = join_small(measured, estimate, [key], "left")
    judged = (measured.withColumn("_usual", F.coalesce("_usual_own", "_usual_language"))
              .withColumn("distance", F.sqrt(_squared_distance(x, "_usual.") / F.col("_usual.scale")))
              .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))))
    return judged.drop("_own", "_language", "_copy", "_usual_own", "_usual_language", "_usual")
