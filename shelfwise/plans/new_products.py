"""From text files to categorised new products: dictionaries, corpus, tuned and saved model, scored text.

All inputs are UTF-8 text files in which only a line feed ends a line, and all
outputs go to paths that the caller names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_term
from shelfwise.operators.bayes import TextCategoryModel, add_words
from shelfwise.operators.brands import brand_dictionary
from shelfwise.operators.catalog import LEAF, leaf_corpus
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.segment import Segmenter
from shelfwise.plans.model_jobs import DEFAULT_GRID, TUNE_TRAIN_PERCENT, tune_smoothing_on, validation_f1
from shelfwise.sources.catalog import parse_catalog
from shelfwise.sources.corpus import parse_unlabeled
from shelfwise.sources.lexicon import WORD, load_dictionary_files
from shelfwise.sources.sinks import read_results, write_labeled, write_results, write_term_list

CATEGORIZED_SCHEMA = "product_id string, predicted_label int, category string, probability double, segmented string"


@dataclass(frozen=True)
class TrainingFiles:
    """Paths of catalog exports, the brand column, word lists and stop lists."""

    catalog: str | Sequence[str]
    brands: str | Sequence[str]
    words: Sequence[str]
    stops: Sequence[str]


def read_values(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row for each line, with everything but its line feed."""
    return spark.read.text([paths] if isinstance(paths, str) else list(paths), lineSep="\n")


def train_on_files(
    spark: SparkSession,
    files: TrainingFiles,
    taxonomy: DataFrame,
    model_path: str,
    brand_path: str,
    corpus_path: str,
    grid: Sequence[float] = DEFAULT_GRID,
    train_percent: int = TUNE_TRAIN_PERCENT,
    metric=validation_f1,
    parallelism: int = 8,
) -> TextCategoryModel:
    """Train the leaf classifier on catalog files and save it at ``model_path``, dictionary included.

    Brand aliases join the dictionary.  The brand dictionary and the labelled
    corpus are written as text at ``brand_path`` and ``corpus_path``.  Smoothing
    comes from ``grid``, by ``metric`` on the part of the rows that
    ``train_percent`` leaves; the model is then fitted on all rows.
    """
    brands = brand_dictionary(read_values(spark, files.brands))
    write_term_list(brands, brand_path)
    aliases = brands.select(normalize_term("term").alias("term"), F.lit(WORD).alias("kind")).where("term != ''")
    segmenter = Segmenter.from_lexicon(load_dictionary_files(spark, files.words, files.stops).unionByName(aliases))
    corpus = leaf_corpus(parse_catalog(read_values(spark, files.catalog)), taxonomy).select("text", "label")
    write_labeled(corpus, corpus_path)
    rows = add_words(segmenter.segment_nonempty(corpus, "text", "tokens"))
    tuned = tune_smoothing_on(rows, segmenter, grid, train_percent=train_percent, metric=metric, parallelism=parallelism)
    tuned.model.save(model_path)
    return tuned.model


def categorize_files(spark: SparkSession, incoming: str | Sequence[str], taxonomy: DataFrame, model_path: str, results_path: str) -> DataFrame:
    """Categorise the lines of text files with the model saved at ``model_path``; nothing is fitted.

    A line is text, optionally followed by a tab and a product id.  Results are
    written as headerless CSV to ``results_path``, which must not exist, and
    returned: ``product_id, predicted_label, category, probability, segmented``,
    with no category for label 0.
    """
    model = TextCategoryModel.load(spark, model_path)
    scored = model.transform(parse_unlabeled(read_values(spark, incoming)), "text")
    names = taxonomy.where(F.col("level") == LEAF).groupBy(F.col("label").alias("predicted_label")).agg(F.min("category").alias("category"))
    named = lookup_join(scored, names, "predicted_label")
    write_results(named.select("product_id", "predicted_label", "category", "probability", "segmented"), results_path)
    return read_results(spark, results_path, CATEGORIZED_SCHEMA)
