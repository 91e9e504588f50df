"""Positions of rows in a long sequence, without one task seeing it whole."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: str, order: list[str], size: str, count: int) -> DataFrame:
    """Add ``_rank`` and ``_start``: rows, and sum of ``size``, before each row of its group.

    Rows are dealt into about sqrt(``count``) cells by a hash of the ``order``
    columns; totals run inside a cell, and over the cells of a group.  A group
    that holds most rows is therefore as many small windows as any other.
    The order is fixed by the rows' values, so a repeated task places them
    alike.  Rows that are equal in all ``order`` columns are interchangeable.
    """
    cells = max(1, math.isqrt(max(count, 1)))
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_sum"))
    totals = totals.select(
        F.col(group).alias("_group"),
        F.col("_cell").alias("_of"),
        _or_zero(F.sum("_n").over(before)).alias("_rows_before"),
        _or_zero(F.sum("_sum").over(before)).alias("_sum_before"),
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    placed = rows.withColumn("_row", F.row_number().over(inside)).withColumn(
        "_sum_to", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        placed.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
        .withColumn("_rank", F.col("_rows_before") + F.col("_row") - 1)
        .withColumn("_start", F.col("_sum_before") + F.col("_sum_to") - F.col(size))
        .drop("_cell", "_row", "_sum_to", "_group", "_of", "_rows_before", "_sum_before")
    )


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")
