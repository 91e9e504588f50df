"""Category paths: the four category fields of a product, from the widest to the leaf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_term
from shelfwise.operators.bayes import add_words
from shelfwise.operators.catalog import UNCATEGORIZED, is_categorized, product_text
from shelfwise.operators.many_classes import best_classes
from shelfwise.operators.segment import Segmenter
from shelfwise.operators.term_counts import ALL_TEXTS, add_counts, count_text_terms

PATH = ["cat1", "cat2", "cat3", "cat4"]


def leaf_name() -> Column:
    """The leaf category, normalised like dictionary terms."""
    return F.coalesce(normalize_term("cat4"), F.lit(""))


def has_path() -> Column:
    """Whether a product has a category and a leaf name."""
    return is_categorized("cat3") & ~leaf_name().isin("", UNCATEGORIZED)


def usual_paths(path_counts: DataFrame) -> DataFrame:
    """``label, cat1, cat2, cat3, cat4``: the path that most texts of each leaf name have.

    Ties go to the smallest path.
    """
    order = F.struct((-F.col("df")).alias("texts"), *PATH)
    found = path_counts.where(F.col("bucket") == ALL_TEXTS).groupBy("label").agg(F.min(order).alias("path"))
    return found.select("label", *[f"path.{c}" for c in PATH])


def suggest_paths(products: DataFrame, lines: DataFrame, segmenter: Segmenter) -> DataFrame:
    """``id, cat1, cat2, cat3, cat4, probability`` for each of ``products`` without a path.

    The leaf name is the likeliest among all that ``lines`` have, by naive Bayes on
    the words of title and description; the path is the usual one of that leaf.
    Products without words get no row, nor does any if no line has a path.
    """

    def words_of(rows: DataFrame) -> DataFrame:
        return add_words(segmenter.segment_nonempty(rows.withColumn("text", product_text()), "text", "tokens"))

    # Counted by path, the terms tell both the usual paths and, added up, the model.
    known = lines.where(has_path()).select(*PATH, leaf_name().alias("label"), product_text().alias("text"))
    counts = count_text_terms(known, segmenter, PATH).checkpoint()
    open_products = words_of(products.where(~has_path())).select("id", "words").checkpoint()
    best = best_classes(open_products, add_counts(counts).checkpoint())
    return best.join(usual_paths(counts), "label").select("id", *PATH, "probability")
