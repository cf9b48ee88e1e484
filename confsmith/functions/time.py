"""Time arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

Differences are taken between the wall-clock values themselves, never via a
session time zone, so a daylight-saving change in the session's zone can
never stretch or shrink a delay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from confsmith.functions.text import col_of

_EPOCH = dt.datetime(1970, 1, 1)


def epoch_us(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 (wall clock) to ``c``."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_of(c))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
