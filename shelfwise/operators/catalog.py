"""Catalog labelling: product text, category keys and taxonomy codes.

The label of a catalog line comes from its leaf category (``cat4``) looked
up in the taxonomy; anything not listed is 0, the real class "other".  The
categorised test, by contrast, looks at the raw ``cat3`` field: a line whose
``cat3`` is exactly the text ``null`` is uncategorised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of, strip_control
from shelfwise.operators.joins import lookup_join

LEAF = "leaf"
COARSE = "coarse"
OTHER_LABEL = 0
UNCATEGORIZED = "null"


def category_key(c: str | Column) -> Column:
    """Leaf lookup key: Unicode lower-case, then control characters stripped."""
    return strip_control(F.lower(col_of(c)))


def normalize_category(catalog: DataFrame) -> DataFrame:
    """Add ``category``, the lookup key formed from ``cat4``."""
    return catalog.withColumn("category", category_key("cat4"))


def product_text(title: str | Column = "title", description: str | Column = "description") -> Column:
    """Title unchanged, then the lower-cased description with ``null`` removed.

    The substring ``null`` is removed in one left-to-right pass after
    lower-casing, so ``NULL`` vanishes and ``Annulled`` becomes ``aned``.
    Nothing is trimmed and no separator is inserted.
    """
    desc = F.replace(F.lower(F.coalesce(col_of(description), F.lit(""))), F.lit("null"), F.lit(""))
    return F.concat(F.coalesce(col_of(title), F.lit("")), desc)


def flatten_line_breaks(c: str | Column) -> Column:
    """Replace every tab, carriage return and line feed by a space."""
    # Few texts hold any, and replace leaves the others as they are; translate would build each anew.
    return reduce(lambda text, ch: F.replace(text, F.lit(ch), F.lit(" ")), "\t\r\n", col_of(c))


def compose_text(catalog: DataFrame) -> DataFrame:
    """Add ``text``, the product text of each catalog line."""
    return catalog.withColumn("text", product_text())


def is_categorized(cat3: str | Column = "cat3") -> Column:
    """True unless ``cat3`` is exactly the four characters ``null``."""
    return F.coalesce(col_of(cat3) != F.lit(UNCATEGORIZED), F.lit(False))


def filter_categorized(catalog: DataFrame) -> DataFrame:
    """Keep lines that carry a category (``cat3`` is not the text ``null``)."""
    return catalog.where(is_categorized())


def taxonomy_level(taxonomy: DataFrame, level: str) -> DataFrame:
    """``category, label`` of one taxonomy level, one row per category."""
    return (
        taxonomy.where(F.col("level") == level)
        .groupBy("category")
        .agg(F.min("label").alias("label"))
    )


def label_leaf(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``category`` (lookup key) and ``label`` (leaf code, 0 if unlisted)."""
    keyed = normalize_category(catalog)
    leaf = taxonomy_level(taxonomy, LEAF).withColumnRenamed("label", "_leaf_label")
    joined = lookup_join(keyed, leaf, "category")
    return joined.withColumn("label", F.coalesce(F.col("_leaf_label"), F.lit(OTHER_LABEL))).drop("_leaf_label")


def label_coarse(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``label``: the coarse group of ``cat2`` by exact match, else 0."""
    coarse = (
        taxonomy_level(taxonomy, COARSE)
        .withColumnRenamed("category", "_coarse_key")
        .withColumnRenamed("label", "_coarse_label")
    )
    joined = lookup_join(catalog.withColumn("_coarse_key", F.col("cat2")), coarse, "_coarse_key")
    return (
        joined.withColumn("label", F.coalesce(F.col("_coarse_label"), F.lit(OTHER_LABEL)))
        .drop("_coarse_label", "_coarse_key")
    )


def leaf_corpus(accepted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Categorised lines with their product text (line breaks flattened) and leaf label."""
    labelled = label_leaf(filter_categorized(accepted), taxonomy)
    return labelled.withColumn("text", flatten_line_breaks(product_text()))


def coarse_corpus(accepted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """All accepted lines with their product text and coarse label."""
    labelled = label_coarse(accepted, taxonomy)
    return labelled.withColumn("text", flatten_line_breaks(product_text()))
