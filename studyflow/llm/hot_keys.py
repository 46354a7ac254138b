"""Joins of rows to their groups that hold up when a few groups have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than this share of all rows are broadcast; there can be only as many as its inverse.
HOT_SHARE = 0.001


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups`` on ``key``; ``how`` is ``inner`` or ``left``.

    ``groups`` has one row for each key, and ``size`` counts its rows.  A join by key would put all rows of a
    group into one task.  The few groups large enough for that to matter, at most a thousand, are broadcast
    instead, and their rows stay where they are.  Both frames are read twice, so pass stored ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total * HOT_SHARE
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key, how)
    return rows.join(hot, key).unionByName(rest)
