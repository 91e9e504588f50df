"""Groups of strings that are linked with each other, however long the chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_linked(links: DataFrame) -> DataFrame:
    """``term, smallest``: for each string in a link, the smallest one of its group by code point.

    ``links`` has two string columns.  Each round links every string with the
    smallest of its neighbours, which about halves the length of all chains,
    until each is linked with the smallest of its group only.  A string with very
    many links is just many rows.  Each round is checkpointed, so that a lost
    executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before, now = None, _fingerprint(links)
    while now != before:
        links = _link_lower(_link_higher(links)).checkpoint()
        before, now = now, _fingerprint(links)
    grouped = links.select(F.col("high").alias("term"), F.col("low").alias("smallest"))
    return grouped.unionByName(links.select(F.col("low").alias("term"), F.col("low").alias("smallest")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _link_higher(links: DataFrame) -> DataFrame:
    """Link the higher neighbours of each string with the smallest of its neighbours or itself."""
    both = links.select(F.col("high").alias("at"), F.col("low").alias("other")).unionByName(links.select(F.col("low").alias("at"), F.col("high").alias("other")))
    smallest = both.groupBy("at").agg(F.least("at", F.min("other")).alias("low"))
    higher = both.where(F.col("other") > F.col("at"))
    return higher.join(smallest, "at").select(F.col("other").alias("high"), "low").distinct()


def _link_lower(links: DataFrame) -> DataFrame:
    """Link each string and its lower neighbours with the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    ends = F.explode(F.array("high", "low")).alias("high")
    return links.join(smallest, "high").select(ends, F.col("smallest").alias("low")).where(F.col("high") != F.col("low")).distinct()
