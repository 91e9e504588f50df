"""Parse catalog export lines into the eight catalog fields.

A catalog line is tab-separated with no quoting and no header promise:
``id, title, brand, cat1, cat2, cat3, cat4, description``.  Tabs at the end
of a line are ignored, so a line whose description is empty has only seven
fields and is refused.  Extra fields after the eighth are ignored.  Refused
lines are reported unchanged, so accepted and refused lines always
partition the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import piece, split_fields

CATALOG_FIELDS = ["id", "title", "brand", "cat1", "cat2", "cat3", "cat4", "description"]
MIN_FIELDS = len(CATALOG_FIELDS)


def _with_fields(lines: DataFrame) -> DataFrame:
    # Filters on a column that explode makes stay above it, so each line is split once and not again in every filter.
    return lines.select("*", F.explode(F.array(split_fields("value", "\t"))).alias("_fields"))


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Accepted lines with their eight fields, kept exactly as written.

    Columns other than ``value`` (file name, line number, export time) are
    carried through in front of the fields.
    """
    keep = [c for c in lines.columns if c != "value"]
    parsed = _with_fields(lines).where(F.size("_fields") >= MIN_FIELDS)
    return parsed.select(
        *keep, *[piece(F.col("_fields"), i).alias(name) for i, name in enumerate(CATALOG_FIELDS)]
    )


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Lines that :func:`parse_catalog` refuses, unchanged."""
    return _with_fields(lines).where(F.size("_fields") < MIN_FIELDS).drop("_fields")


def catalog_line_outcomes(lines: DataFrame) -> DataFrame:
    """Every line with an ``accepted`` flag and its fields (null when refused)."""
    withf = _with_fields(lines)
    accepted = F.size("_fields") >= MIN_FIELDS
    return withf.select(
        "*",
        accepted.alias("accepted"),
        *[F.when(accepted, piece(F.col("_fields"), i)).alias(n) for i, n in enumerate(CATALOG_FIELDS)],
    ).drop("_fields")
