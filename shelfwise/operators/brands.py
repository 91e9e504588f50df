"""Brand column: aliases, dictionary and alias statistics.

A brand value lists aliases separated by ``、`` or ``/``.  Only one
separator applies per value: ``、`` when the value contains one, otherwise
``/``, so ``甲、乙/丙`` gives ``甲`` and ``乙/丙``.  Aliases keep their case
and spaces; empty pieces at the end are dropped, others kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of, normalize_term, split_keep_inner
from shelfwise.operators.groups import smallest_linked

IDEOGRAPHIC_COMMA = "、"
SLASH = "/"


def brand_aliases(value: str | Column) -> Column:
    v = col_of(value)
    return F.when(v.contains(IDEOGRAPHIC_COMMA), split_keep_inner(v, IDEOGRAPHIC_COMMA)).otherwise(
        split_keep_inner(v, SLASH)
    )


def split_brand_aliases(df: DataFrame, col: str = "value", out_col: str = "aliases") -> DataFrame:
    return df.withColumn(out_col, brand_aliases(col))


def brand_dictionary(df: DataFrame, col: str = "value") -> DataFrame:
    """Distinct aliases over all rows as ``term`` (exact text comparison)."""
    return df.select(F.explode(brand_aliases(col)).alias("term")).distinct()


def brand_terms(df: DataFrame, col: str = "value") -> DataFrame:
    """``term, lines``: how many values contain each alias at least once.

    Counting is a partial aggregation, so a value repeated on a tenth of all
    lines is combined map-side before any shuffle.
    """
    return (
        df.select(F.explode(F.array_distinct(brand_aliases(col))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def known_aliases(value: str | Column) -> Column:
    """Distinct aliases of a brand value, normalised like dictionary terms; ``null`` and blanks are none."""
    terms = F.transform(brand_aliases(value), normalize_term)
    return F.array_distinct(F.filter(terms, lambda t: ~t.isin("", "null")))


def brand_groups(values: DataFrame, col: str = "value") -> DataFrame:
    """``term, brand``: every known alias with the smallest one of its brand.

    Aliases belong to one brand if a value holds both, or if a chain of values
    links them.
    """
    # Brand values repeat heavily; one row for each is left.
    aliases = values.select(known_aliases(col).alias("terms")).where(F.size("terms") > 0).distinct().checkpoint()
    links = aliases.select(F.explode(F.expr("slice(terms, 2, size(terms))")).alias("term"), F.get("terms", 0).alias("first"))
    linked = smallest_linked(links)
    terms = aliases.select(F.explode("terms").alias("term")).distinct()
    return terms.join(linked, "term", "left").select("term", F.coalesce("smallest", "term").alias("brand"))
