"""Segmentation dictionaries.

Word lists live under ``dict/words/`` and stop lists under ``dict/stop/``.
Every line is normalised the way text is normalised before matching
(full-width forms folded, lower-cased, control characters stripped), blanks
are dropped and duplicates merged.  Terms are plain strings, never patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_term

WORD = "word"
STOP = "stop"
WORD_FOLDER = "dict/words/"
STOP_FOLDER = "dict/stop/"


def _clean(terms: DataFrame) -> DataFrame:
    return (
        terms.select(normalize_term("value").alias("term"), "kind")
        .where(F.col("kind").isNotNull() & (F.col("term") != ""))
        .distinct()
    )


def load_lexicon(lines: DataFrame) -> DataFrame:
    """Clean lexicon ``term, kind`` with one row per distinct pair.

    ``lines`` is a line table whose file names start with ``dict/words/``
    (word lists) or ``dict/stop/`` (stop lists); other files are ignored.
    """
    kind = (
        F.when(F.col("file_name").startswith(WORD_FOLDER), F.lit(WORD))
        .when(F.col("file_name").startswith(STOP_FOLDER), F.lit(STOP))
    )
    return _clean(lines.select("value", kind.alias("kind")))


def load_dictionary_files(spark: SparkSession, word_paths: Sequence[str],
                          stop_paths: Sequence[str] = ()) -> DataFrame:
    """Clean lexicon from dictionary text files, one term per line.

    The files are read as plain UTF-8 text (never as CSV, so quotes and
    separators inside terms stay literal); the kind comes from the list a
    path is given in.
    """
    parts = []
    for paths, kind in ((list(word_paths), WORD), (list(stop_paths), STOP)):
        if paths:
            parts.append(spark.read.text(paths, lineSep="\n").select("value", F.lit(kind).alias("kind")))
    if not parts:
        return spark.createDataFrame([], "term string, kind string")
    terms = parts[0]
    for extra in parts[1:]:
        terms = terms.unionByName(extra)
    return _clean(terms)


def terms_of(lexicon: DataFrame, kind: str) -> DataFrame:
    return lexicon.where(F.col("kind") == kind).select("term")
