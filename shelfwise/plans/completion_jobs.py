"""Completion jobs: fill the gaps of the catalog and of the segmentation dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_term
from shelfwise.operators.new_words import discover_words
from shelfwise.operators.paths import PATH, suggest_paths
from shelfwise.plans import inputs
from shelfwise.plans.catalog_jobs import latest_catalog_snapshot
from shelfwise.plans.product_jobs import brands_of_products
from shelfwise.plans.workspace import fresh_path, output_path
from shelfwise.sources.catalog import CATALOG_FIELDS
from shelfwise.sources.lexicon import WORD, terms_of
from shelfwise.sources.sinks import write_catalog, write_term_list
from shelfwise.sources.versions import store_version


def paths_of_products(spark: SparkSession, folder: str, products: DataFrame) -> DataFrame:
    return suggest_paths(products, inputs.accepted_catalog(spark, folder), inputs.segmenter(spark, folder))


def fill_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """A full category path for every uncategorised product of the current snapshot."""
    return paths_of_products(spark, folder, latest_catalog_snapshot(spark, folder))


def fill_gaps(products: DataFrame, paths: DataFrame, brands: DataFrame) -> DataFrame:
    """Products with the paths and brands found for their ids, and ``filled``: ``category``, ``brand``, both or none.

    A path replaces all four category fields, so that they stay consistent.  Of
    ``brands``, only those with status ``fill`` are used.
    """
    found = paths.select("id", F.struct(*PATH).alias("path"))
    named = brands.where("status = 'fill'").select("id", "suggested_brand")
    joined = products.select(*CATALOG_FIELDS).join(found, "id", "left").join(named, "id", "left")
    new = {c: F.when(F.col("path").isNotNull(), F.col(f"path.{c}")).otherwise(F.col(c)) for c in PATH}
    new["brand"] = F.coalesce("suggested_brand", "brand")
    filled = F.array_compact(F.array(
        F.when(F.col("path").isNotNull(), F.lit("category")), F.when(F.col("suggested_brand").isNotNull(), F.lit("brand"))
    ))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in CATALOG_FIELDS], filled.alias("filled"))


def complete_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog with missing categories and brands filled in, also written as an export file.

    Suspected wrong values stay as they are, for people to judge.
    """
    products = latest_catalog_snapshot(spark, folder)
    completed = fill_gaps(products, paths_of_products(spark, folder, products), brands_of_products(spark, folder, products))
    completed = store_version(completed, output_path(spark, folder, "completed_catalog"))
    write_catalog(completed, fresh_path(spark, folder, "exports", "completed_catalog"))
    return completed


def discover_dictionary_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of titles and descriptions that the dictionaries lack, also written as a word list."""
    products = latest_catalog_snapshot(spark, folder)
    texts = products.select(F.explode(F.array("title", "description")).alias("text")).select(normalize_term("text").alias("text"))
    words = discover_words(texts, terms_of(inputs.lexicon(spark, folder), WORD))
    words = store_version(words, output_path(spark, folder, "discovered_words"))
    write_term_list(words, fresh_path(spark, folder, "exports", "discovered_words"))
    return words
