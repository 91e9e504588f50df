"""Joins to keyed lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a fact table to a keyed dimension table.

    Spark broadcasts the dimension when its size in bytes is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise.
    """
    return facts.join(dimension, on, how)


#: Rows of one group that a single task joins.
LARGE_GROUP = 100_000


def join_groups(facts: DataFrame, groups: DataFrame, on: str, size: str, large: int = LARGE_GROUP) -> DataFrame:
    """Inner join of ``facts`` with one row for each group of them, whose number of facts is in ``size``.

    Groups of more than ``large`` facts are few, one for every ``large`` facts at
    most, so they are broadcast, and no task has to take all facts of one.  Read
    ``facts`` from a stored table: they are used twice.
    """
    hot = F.broadcast(groups.where(F.col(size) > large))
    rest = facts.join(hot.select(on), on, "left_anti").join(groups.where(F.col(size) <= large), on)
    return facts.join(hot, on).unionByName(rest)
