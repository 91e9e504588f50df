"""Line-oriented inputs.

Catalog exports, corpora, brand columns and dictionaries all arrive as text
files.  They are handled as one row per physical line with the file name and
line number it came from, so every later report can point at its source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_name", "line_no", "value"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(lines: DataFrame) -> DataFrame:
    """Project a stored line table to ``file_name, line_no, value``, unchanged.

    No trimming, no header skipping, no quoting: blank lines stay.
    """
    return lines.select(*LINE_COLUMNS)


def lines_under(lines: DataFrame, *prefixes: str) -> DataFrame:
    """Keep the lines whose file name starts with one of ``prefixes``."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("file_name").startswith(p)
    return lines.where(cond)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read UTF-8 text files as ``file_name, line_no, value``.

    Lines are numbered from 1 within each file without moving whole files
    through one task: each input split is counted on its own, the split
    counts (one row per split) give each split's starting offset, and every
    line adds its position inside the split.  This is the distributed form
    of numbering rows by file.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.format("text")
        .load(list(paths))
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            "value",
        )
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("lines_in_split"), F.min("row_id").alias("first_row_id")
    )
    by_file = Window.partitionBy("file_name").orderBy("block_start")
    offsets = splits.select(
        "file_name",
        "block_start",
        "first_row_id",
        (F.sum("lines_in_split").over(by_file) - F.col("lines_in_split")).alias("offset"),
    )
    # One row per input split: bounded by the number of splits, not by rows.
    numbered = raw.join(F.broadcast(offsets), ["file_name", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "value",
    )
