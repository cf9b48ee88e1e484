"""Spelling variants of words, grouped under their most frequent neighbour.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Their letters, taken as a binary vector over (letter, how many-th
of its kind), then differ in at most two places.  PartEnum finds such vectors by
equality: letters are dealt to ``PARTS`` parts, two differences touch at most
two parts, so two near words agree in all parts but some two.  Each word has one
signature for every two parts left out; words that share a signature are
compared letter by letter.  No near pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsmith.llm.words import mix
from confsmith.session import checkpoint_root

#: A word is a run of these letters: ASCII and the Latin-1 range from U+00C0 on.
WORD = "[A-Za-zÀ-ÿ]+"
PARTS = 8


def words_of(text: str = "text") -> Column:
    """The words of a text in order, A to Z in lower case; a null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def count_words(docs: DataFrame, text: str = "text", letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n) for the words of at least ``letters`` letters that occur ``least`` times or more in all texts."""
    words = docs.select(F.explode(F.filter(words_of(text), lambda w: F.length(w) >= letters)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def signatures(words: pa.Array) -> np.ndarray:
    """A row per word with a hash for every two parts left out, over the letters of the others."""
    letters, first = np.unique(np.frombuffer("".join(texts := words.to_pylist()).encode("utf-32-le"), np.uint32), return_inverse=True)
    word = np.repeat(np.arange(len(texts)), [len(w) for w in texts])
    parts = np.zeros((len(texts), PARTS), np.uint64)
    # Sums of hashes do not depend on the order of the letters.
    np.add.at(parts, (word, letters[first] % PARTS), mix(letters.astype(np.uint64) + np.uint64(1))[first])
    total = parts.sum(1, dtype=np.uint64)
    return np.stack([mix(total - parts[:, i] - parts[:, j] + np.uint64(k << 32))
                     for k, (i, j) in enumerate(combinations(range(PARTS), 2))], 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once per signature, with its length and its first and last letter in one number (21 bits a letter)."""
    for batch in batches:
        signed = signatures(batch.column("word")).view(np.int64)
        shapes = [len(w) << 42 | ord(w[:1] or "\0") << 21 | ord(w[-1:] or "\0") for w in batch.column("word").to_pylist()]
        rows = batch.append_column("shape", pa.array(shapes, pa.int64())).take(pa.array(np.repeat(np.arange(len(signed)), signed.shape[1])))
        yield rows.append_column("signature", pa.array(signed.ravel()))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two near words, both ways round, from distinct words with counts."""
    signed = words.select("word", "n").mapInArrow(_sign, "word string, n long, shape long, signature long").repartition("signature")
    other = signed.select(F.col("signature").alias("_same"), F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("shape").alias("_shape"))
    # One edit leaves the first or the last letter; comparing numbers spares most words the count of edits.
    differs = F.col("shape").bitwiseXOR(F.col("_shape"))
    near = ((F.abs(F.shiftright("shape", 42) - F.shiftright("_shape", 42)) <= 1)
            & ((differs.bitwiseAND(F.lit((1 << 21) - 1)) == 0) | (F.shiftright(differs, 21).bitwiseAND(F.lit((1 << 21) - 1)) == 0))
            & (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    pairs = signed.join(other, (F.col("signature") == F.col("_same")) & near).select("word", "n", "other", "other_n").distinct()
    there, back = (F.struct(*[F.col(c).alias(name) for c, name in zip(columns, pairs.columns)])
                   for columns in (pairs.columns, ["other", "other_n", "word", "n"]))
    return pairs.select(F.inline(F.array(there, back)))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms are followed to the last, twice as far in each round.

    A form is more frequent than its word, so there are no circles and few rounds.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next").checkpoint()
        if moved.filter("_next is not null").isEmpty():
            return moved.drop("_next")
        roots = moved.drop("_next")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """What each word is a variant of, from distinct words with counts (word, n).

    ``form`` is the near word with the largest count (ties: the smallest word)
    if that is at least ``ratio`` times the word's own, else null; ``root`` is
    where following forms ends, the word itself if it has none.  ``n_near``
    counts near words and ``form_n`` is the form's count.  Words that are null
    are left out; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    checkpoint_root(words.sparkSession)
    words = words.filter("word is not null").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("_best"))
    formed = words.join(best, "word", "left").withColumn("_formed", -F.col("_best.less") >= ratio * F.col("n")).select(
        "word", F.when(F.col("_formed"), F.col("_best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("_formed"), -F.col("_best.less")).alias("form_n")).checkpoint()
    roots = _last_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
