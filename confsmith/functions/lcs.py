"""Longest common subsequence length of two line arrays.

A small Arrow-batched pandas UDF: each row holds two line arrays built by
Spark; the dynamic programme runs over one pair at a time with a single
row of state, so memory stays linear in the shorter side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lcs_length(a, b) -> int:
    """Length of the longest common subsequence of sequences ``a`` and ``b``."""
    a, b = list(a), list(b)
    if len(a) < len(b):
        a, b = b, a
    # Drop the common head and tail first; they are always part of an LCS.
    head = 0
    while head < len(b) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < len(b) - head and a[len(a) - 1 - tail] == b[len(b) - 1 - tail]:
        tail += 1
    a_mid, b_mid = a[head:len(a) - tail], b[head:len(b) - tail]
    prev = [0] * (len(b_mid) + 1)
    for x in a_mid:
        cur = [0] * (len(b_mid) + 1)
        for j, y in enumerate(b_mid, start=1):
            cur[j] = prev[j - 1] + 1 if x == y else (prev[j] if prev[j] >= cur[j - 1] else cur[j - 1])
        prev = cur
    return head + tail + prev[-1]


@F.pandas_udf(T.IntegerType())
def lcs_len(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([lcs_length(x if x is not None else [], y if y is not None else [])
                      for x, y in zip(left, right)], dtype="int32")
