"""Spelling variants against comparing every word with every other; all words are made up for the test."""

import random
from collections import Counter

import pytest

from confsmith.llm.spelling import count_words, group_spellings

SCHEMA = "word string, n long"


def edits(a, b):
    """Inserted, deleted and replaced letters between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(counts, ratio):
    near = {w: [v for v in counts if edits(v, w) == 1] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_equals_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(4, 6))) for _ in range(250)}
    words |= {"é" * 7, "é" * 8, "zzzzzzz", "zzzzzzzz", "zzzzzzzy"}
    counts = {w: rng.choice([2, 3, 30, 300, 3000, 40000]) for w in words}
    got = group_spellings(spark.createDataFrame(list(counts.items()), SCHEMA), ratio=10)
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected(counts, 10) and len(rows) == len(counts)
    assert any(root not in (word, form) for word, form, root, *_ in rows)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straßen straßen STRAßEN", "straßen-überall überall2überall", None, "", "xx " * 50000 + "letzteswort letzteswort", "Überall Überall"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long")
    got = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert got == Counter({"straßen": 4, "überall": 3, "letzteswort": 2, "Überall": 2})


def test_no_words_and_nulls(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in group_spellings(spark.createDataFrame([(None, 5), ("alone", 2)], SCHEMA)).collect()] == [
        ("alone", None, "alone", 2, 0, None)]
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], SCHEMA), ratio=1)
