"""Products as a whole: the brand their title names, and other ids of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_term
from shelfwise.operators.brands import known_aliases
from shelfwise.operators.joins import join_groups, lookup_join
from shelfwise.operators.segment import Segmenter


def suggest_brands(products: DataFrame, brands: DataFrame, segmenter: Segmenter) -> DataFrame:
    """``id, status, brand, suggested_brand`` for products whose title names exactly one brand.

    ``brands`` are the terms of each brand (``term, brand``), which ``segmenter``
    has to know as words.  Products without a known brand are to ``fill``; those
    whose brand field holds no term of the named brand are to ``fix``.  Others
    get no row.
    """
    titles = segmenter.segment_nonempty(products.select("id", "brand", "title"), "title", "tokens")
    mentions = titles.select("id", F.col("brand").alias("field"), F.explode(F.array_distinct("tokens")).alias("term"))
    named = lookup_join(mentions, brands, "term", "inner").groupBy("id", "field").agg(F.min("brand").alias("brand"), F.max("brand").alias("last"))
    named = named.where(F.col("brand") == F.col("last")).drop("last").checkpoint()
    filled = F.size(known_aliases("field")) > 0
    # Few different fields are paired with a brand, however many products have them.
    pairs = named.where(filled).select("field", "brand").distinct()
    right = lookup_join(pairs, brands, "brand", "inner").where(normalize_term("field").contains(F.col("term"))).select("field", "brand").distinct()
    wrong = named.where(filled).join(right, ["field", "brand"], "left_anti").withColumn("status", F.lit("fix"))
    missing = named.where(~filled).withColumn("status", F.lit("fill"))
    return missing.unionByName(wrong).select("id", "status", F.col("field").alias("brand"), F.col("brand").alias("suggested_brand"))


def duplicate_products(products: DataFrame, brands: DataFrame, segmenter: Segmenter) -> DataFrame:
    """``id, group_id, label, labels`` for products that share brand and title words with another id.

    ``products`` has one row for each id, with ``label`` null where it isn't
    categorised.  Order and repeats of title words don't matter; products
    without a known brand or title words have no duplicates.  ``group_id`` is the
    smallest id of the group, ``labels`` its distinct labels in order: two or more
    are a conflict.
    """
    known = products.select("id", "label", "title", F.get(known_aliases("brand"), 0).alias("term")).where(F.col("term").isNotNull())
    titled = segmenter.segment_nonempty(lookup_join(known, brands, "term", "inner"), "title", "tokens")
    # A checksum of 128 bits stands for brand and words, so that long titles aren't shuffled.
    words = F.concat_ws("\n", "brand", F.array_sort(F.array_distinct("tokens")))
    titled = titled.select("id", "label", F.md5(words).alias("same")).checkpoint()
    groups = titled.groupBy("same").agg(
        F.min("id").alias("group_id"), F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("products")
    )
    return join_groups(titled, groups.where("products > 1"), "same", "products").select("id", "group_id", "label", "labels")
