"""Previous-row lookups per key that stay balanced when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task, so a key holding a third of the data becomes one giant task.  Here
the rows of a key are cut into blocks of consecutive positions (all columns
of the order but the last, plus the last one divided by ``block_size``):

1. ``lag`` runs inside each block, so no window group exceeds
   ``block_size`` rows per ordering prefix;
2. each block is reduced to its last value with ``max_by`` (a partial
   aggregation);
3. ``lag`` over the per-block summaries gives each block the last value of
   the block before it, per key (one row per block, not per line);
4. the first row of each block takes that value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 10_000


def previous_value(df: DataFrame, key: str, order: list[str], value: str, out_col: str,
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous row of the same ``key`` in ``order``.

    The last column of ``order`` must be an integer position (such as a line
    number); the first row of each key gets null.
    """
    *prefix, position = order
    blocks = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_size)))
    block_cols = [key, *prefix, "_block"]
    inside = Window.partitionBy(*block_cols).orderBy(position)
    blocks = blocks.withColumn("_prev_inside", F.lag(value).over(inside)).withColumn(
        "_block_first", F.row_number().over(inside) == 1
    )
    summary = blocks.groupBy(*block_cols).agg(F.max_by(F.col(value), F.col(position)).alias("_block_last"))
    across = Window.partitionBy(key).orderBy(*prefix, "_block")
    summary = summary.select(*block_cols, F.lag("_block_last").over(across).alias("_prev_block_last"))
    joined = blocks.join(summary, block_cols, "left")
    previous = F.when(F.col("_block_first"), F.col("_prev_block_last")).otherwise(F.col("_prev_inside"))
    return joined.withColumn(out_col, previous).drop("_block", "_prev_inside", "_block_first", "_prev_block_last")
