"""Named inputs of the jobs, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import compose_text, label_leaf
from shelfwise.operators.segment import Segmenter
from shelfwise.sources.catalog import parse_catalog
from shelfwise.sources.corpus import TEXT_FIRST_FOLDERS, parse_labeled
from shelfwise.sources.lexicon import load_lexicon
from shelfwise.sources.lines import lines_under, read_table

RAW_SCORE_FOLDER = "incoming/raw/"
SEGMENTED_SCORE_FOLDER = "incoming/segmented/"


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines").select("file_name", "line_no", "exported_at", "value")


def accepted_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return parse_catalog(catalog_lines(spark, folder))


def taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxonomy").select("category", "label", "level")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines").select("file_name", "line_no", "value")


def text_first_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines_under(corpus_lines(spark, folder), *TEXT_FIRST_FOLDERS)


def labeled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the text-then-label corpus files: ``file_name, line_no, text, label``."""
    return parse_labeled(text_first_corpus_lines(spark, folder))


def score_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_lines").select("file_name", "line_no", "value")


def brand_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "brand_lines").select("file_name", "line_no", "value")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return load_lexicon(read_table(spark, folder, "lexicon_lines").select("file_name", "line_no", "value"))


def segmenter(spark: SparkSession, folder: str, with_stops: bool = True) -> Segmenter:
    return Segmenter.from_lexicon(lexicon(spark, folder), with_stops=with_stops)


def labelled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted catalog lines with product text and leaf label (all lines)."""
    return label_leaf(compose_text(accepted_catalog(spark, folder)), taxonomy(spark, folder))


def non_empty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")
