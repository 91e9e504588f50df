"""Brand jobs: aliases, the brand dictionary and dictionary gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import FULL_WIDTH, HALF_WIDTH, normalize_term
from shelfwise.operators.brands import brand_dictionary, brand_terms, split_brand_aliases
from shelfwise.plans import inputs
from shelfwise.plans.workspace import output_path
from shelfwise.sources.lexicon import WORD
from shelfwise.sources.sinks import read_text, write_term_list


def brand_alias_lists(spark: SparkSession, folder: str) -> DataFrame:
    return split_brand_aliases(inputs.brand_lines(spark, folder)).select("file_name", "line_no", "aliases")


def build_brand_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct brand aliases, also written one term per line (replacing old output)."""
    terms = brand_dictionary(inputs.brand_lines(spark, folder))
    write_term_list(terms, output_path(spark, folder, "brand_dictionary"))
    return terms


def write_brand_term_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write the brand dictionary as a term list and read the folder back."""
    path = output_path(spark, folder, "brand_term_list")
    write_term_list(brand_dictionary(inputs.brand_lines(spark, folder)), path)
    return read_text(spark, path)


def brand_alias_counts(spark: SparkSession, folder: str) -> DataFrame:
    return brand_terms(inputs.brand_lines(spark, folder))


def extend_lexicon_with_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised brand aliases missing from the word lists, written as a new word list."""
    aliases = (
        brand_dictionary(inputs.brand_lines(spark, folder))
        .select(normalize_term("term").alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )
    words = inputs.lexicon(spark, folder).where(F.col("kind") == WORD).select("term")
    missing = aliases.join(words, "term", "left_anti")
    write_term_list(missing, output_path(spark, folder, "brand_word_list"))
    return missing


FULL_WIDTH_SQL = FULL_WIDTH
HALF_WIDTH_SQL = HALF_WIDTH.replace("'", "''")

# The same results stated in SQL (DuckDB dialect): aliases split on 、 when present, else on /;
# separators at the end dropped first; an empty value is one empty alias.
BRAND_ALIASES_SQL = r"""
WITH aliased AS (
  SELECT file_name, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN contains(value, '、') THEN
                CASE WHEN regexp_replace(value, '、+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, '、+$', ''), '、') END
              ELSE
                CASE WHEN regexp_replace(value, '/+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, '/+$', ''), '/') END
         END AS aliases
  FROM brand_lines
)
"""

SPLIT_BRAND_ALIASES_SQL = BRAND_ALIASES_SQL + "SELECT file_name, line_no, aliases FROM aliased"

BUILD_BRAND_DICTIONARY_SQL = BRAND_ALIASES_SQL + "SELECT DISTINCT unnest(aliases) AS term FROM aliased"

WRITE_TERM_LIST_SQL = BRAND_ALIASES_SQL + "SELECT DISTINCT unnest(aliases) AS value FROM aliased"

BRAND_TERMS_SQL = BRAND_ALIASES_SQL + """
SELECT term, count(*) AS lines
FROM (SELECT unnest(list_distinct(aliases)) AS term FROM aliased)
GROUP BY term
"""

# Aliases normalised like dictionary terms, minus the word terms of the lexicon.
EXTEND_LEXICON_WITH_BRANDS_SQL = BRAND_ALIASES_SQL + """, normalised AS (
  SELECT DISTINCT regexp_replace(lower(translate(alias, '""" + FULL_WIDTH_SQL + "', '" + HALF_WIDTH_SQL + r"""')),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
  FROM (SELECT unnest(aliases) AS alias FROM aliased)
), words AS (
  SELECT DISTINCT regexp_replace(lower(translate(value, '""" + FULL_WIDTH_SQL + "', '" + HALF_WIDTH_SQL + r"""')),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
  FROM lexicon_lines WHERE file_name LIKE 'dict/words/%'
)
SELECT term FROM normalised WHERE term <> '' AND term NOT IN (SELECT term FROM words)
"""

# The aliases of each value in ``brand_values``, normalised like dictionary terms (to follow other common table expressions).
ALIASES_OF_SQL = """
, cut AS (
  SELECT value, CASE WHEN contains(value, '、') THEN '、' ELSE '/' END AS separator FROM brand_values
), aliases_of AS (
  SELECT value, regexp_replace(lower(translate(alias, '""" + FULL_WIDTH_SQL + "', '" + HALF_WIDTH_SQL + r"""')),
                               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
  FROM (SELECT value, unnest(string_split(value, separator)) AS alias FROM cut)
)
"""
