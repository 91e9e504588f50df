"""Product jobs: brands that titles name, and products listed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.brands import brand_groups
from shelfwise.operators.catalog import is_categorized, label_leaf
from shelfwise.operators.products import duplicate_products, suggest_brands
from shelfwise.operators.segment import Segmenter
from shelfwise.plans import inputs
from shelfwise.plans.brand_jobs import ALIASES_OF_SQL
from shelfwise.plans.catalog_jobs import CATALOG_FIELDS_SQL, latest_catalog_snapshot


def group_brand_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """All names of each brand, from the brand column and the catalog: ``term, brand``."""
    values = inputs.brand_lines(spark, folder).select("value")
    return brand_groups(values.unionByName(inputs.accepted_catalog(spark, folder).select(F.col("brand").alias("value"))))


def suggest_product_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brands for products without one, or with another than their title names."""
    return brands_of_products(spark, folder, latest_catalog_snapshot(spark, folder))


def brands_of_products(spark: SparkSession, folder: str, products: DataFrame) -> DataFrame:
    # Read twice: once for the dictionary and once for the titles.
    brands = group_brand_aliases(spark, folder).checkpoint()
    plain = inputs.segmenter(spark, folder)
    terms = [r.term for r in brands.select("term").toLocalIterator()]
    return suggest_brands(products, brands, Segmenter([*plain.words, *terms], plain.stops))


def find_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the current snapshot that are listed under several ids."""
    products = label_leaf(latest_catalog_snapshot(spark, folder), inputs.taxonomy(spark, folder))
    products = products.withColumn("label", F.when(is_categorized("cat3"), F.col("label")))
    return duplicate_products(products, group_brand_aliases(spark, folder), inputs.segmenter(spark, folder))


# The same groups in SQL: all terms that each term reaches over shared values, and the smallest of them.
GROUP_BRAND_ALIASES_SQL = (
    CATALOG_FIELDS_SQL.replace("WITH split_lines", "WITH RECURSIVE split_lines", 1)
    + ", brand_values AS (SELECT value FROM brand_lines UNION SELECT brand FROM accepted)"
    + ALIASES_OF_SQL
    + """
, terms AS (
  SELECT value, term FROM aliases_of WHERE term NOT IN ('', 'null')
), links AS (
  SELECT DISTINCT a.term AS term, b.term AS other FROM terms a JOIN terms b USING (value)
), reached(term, other) AS (
  SELECT term, other FROM links
  UNION
  SELECT reached.term, links.other FROM reached JOIN links ON reached.other = links.term
)
SELECT term, min(other) AS brand FROM reached GROUP BY term
"""
)
