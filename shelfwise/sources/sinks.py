"""Writers for corpora, term lists and result tables.

Corpus and term-list folders are replaced on every run; result CSV folders
refuse to overwrite earlier output, so an audit export is never silently
lost.  All writes are plain Spark writers, so they go to whatever shared
file system the paths name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import flatten_line_breaks
from shelfwise.sources.catalog import CATALOG_FIELDS


def write_labeled(corpus: DataFrame, path: str) -> None:
    """Write ``text<TAB>label`` lines, replacing earlier output.

    Tabs and line breaks inside the text become spaces first, so every
    written line holds exactly one tab and no record spans lines.
    """
    line = F.concat(flatten_line_breaks(F.col("text")), F.lit("\t"), F.col("label").cast("string"))
    corpus.select(line.alias("value")).write.mode("overwrite").text(path)


def write_term_list(terms: DataFrame, path: str, column: str = "term") -> None:
    """Write one term per line, unordered, with no quoting; replaces earlier output."""
    terms.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_catalog(products: DataFrame, path: str) -> None:
    """Write products as catalog export lines of eight tab-separated fields; fails if ``path`` already exists.

    Tabs and line breaks inside fields become spaces, and an empty description
    becomes the text ``null``: without it, the line would be too short to be accepted.
    """
    fields = {c: F.coalesce(flatten_line_breaks(c), F.lit("")) for c in CATALOG_FIELDS}
    fields["description"] = F.when(fields["description"] == "", F.lit("null")).otherwise(fields["description"])
    line = F.concat_ws("\t", *fields.values())
    products.select(line.alias("value")).write.mode("errorifexists").text(path)


#: How a null field is written, apart from an empty one.
NULL = "\\N"


def write_results(df: DataFrame, path: str) -> None:
    """Write a headerless CSV folder; fails if ``path`` already exists.

    A null is written as ``\\N`` and an empty string as `""`.  Fields holding commas, quotes or line breaks are quoted, so the rows read
    back unchanged with :func:`read_results`.
    """
    (
        df.write.mode("errorifexists")
        .option("header", False)
        .option("escape", '"')
        .option("nullValue", NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_results` with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", '"')
        .option("nullValue", NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a written text folder back as one ``value`` row per line."""
    return spark.read.text(path)
