"""Join rows to a figure of their group when a few groups hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_GROUPS = 10_000
"""A group with more than one row in so many is large, so there are always fewer large groups than this."""


def join_groups(rows: DataFrame, groups: DataFrame, key: Sequence[str], size: str) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each ``key`` with the number of its rows in ``size``.

    Large groups are broadcast (fewer than ``LARGE_GROUPS`` rows, whatever the input), so
    their rows stay where they are.  The others are joined by a shuffle, in which no key
    has more than one row in ``LARGE_GROUPS``.  Both inputs should be stored tables.
    """
    key = list(key)
    large = F.col(size) > F.lit(rows.count() / LARGE_GROUPS)
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key))
