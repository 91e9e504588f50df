"""Corpus jobs: parsing, segmentation, features and corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import FULL_WIDTH, HALF_WIDTH
from shelfwise.operators.features import (
    explode_vector,
    fit_idf as fit_idf_model,
    hashing_tf,
    idf_table,
    keyed_side,
    word_buckets,
)
from shelfwise.operators.segment import Segmenter, remove_stop_tokens, render_tokens
from shelfwise.plans import inputs
from shelfwise.plans.workspace import output_path
from shelfwise.sources.corpus import (
    AL_FOLDER,
    LABEL_FIRST_FOLDER,
    TEXT_FIRST_FOLDERS,
    layout_outcomes,
    parse_label_first,
    parse_unlabeled,
)
from shelfwise.sources.lexicon import WORD
from shelfwise.sources.lines import lines_under, read_lines
from shelfwise.operators.bayes import add_words

KEY = ["file_name", "line_no"]


def union_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text-then-label corpus files, duplicates kept."""
    return read_lines(inputs.text_first_corpus_lines(spark, folder))


def parse_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.labeled_corpus(spark, folder).select(*KEY, "text", "label")


def parse_label_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = lines_under(inputs.corpus_lines(spark, folder), LABEL_FIRST_FOLDER, AL_FOLDER)
    return parse_label_first(lines).select(*KEY, "text", "label")


def parse_unlabeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_unlabeled(inputs.score_lines(spark, folder)).select(*KEY, "text", "product_id")


def corpus_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file: accepted lines and the reason each other line was dropped.

    Dropped lines are quarantined with their reason.
    """
    lines = lines_under(inputs.corpus_lines(spark, folder), *TEXT_FIRST_FOLDERS, LABEL_FIRST_FOLDER, AL_FOLDER)
    outcomes = layout_outcomes(lines)
    (
        outcomes.where(F.col("reason").isNotNull())
        .select(*KEY, "value", "reason")
        .write.mode("overwrite")
        .parquet(output_path(spark, folder, "corpus_quarantine"))
    )
    reason = F.col("reason")
    return outcomes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("accepted"),
        F.count(F.when(reason == "too_few_fields", 1)).alias("too_few_fields"),
        F.count(F.when(reason == "bad_label", 1)).alias("bad_label"),
        F.count(F.when(reason == "empty_text", 1)).alias("empty_text"),
    )


def load_lexicon_terms(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.lexicon(spark, folder)


def segmented_corpus(spark: SparkSession, folder: str, seg: Segmenter | None = None) -> DataFrame:
    """Labelled corpus rows with ``tokens`` (stop words removed)."""
    seg = seg or inputs.segmenter(spark, folder)
    return seg.segment(inputs.labeled_corpus(spark, folder), "text", "tokens")


def nonempty_corpus(spark: SparkSession, folder: str, seg: Segmenter | None = None) -> DataFrame:
    """Labelled corpus rows with at least one token."""
    seg = seg or inputs.segmenter(spark, folder)
    return seg.segment_nonempty(inputs.labeled_corpus(spark, folder), "text", "tokens")


def corpus_rows(spark: SparkSession, folder: str, seg: Segmenter | None = None) -> DataFrame:
    """Corpus rows used for modelling: labelled rows with at least one token.

    Adds ``segmented``, ``words`` and the keyed ``side`` (key: the text).
    """
    rows = nonempty_corpus(spark, folder, seg)
    return add_words(rows).withColumn("side", keyed_side("text"))


def segment_text(spark: SparkSession, folder: str) -> DataFrame:
    return segmented_corpus(spark, folder).select(*KEY, "tokens")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Segment without a stop list, then remove stop terms as whole tokens."""
    lexicon = inputs.lexicon(spark, folder)
    plain = Segmenter.from_lexicon(lexicon, with_stops=False)
    stops = Segmenter.from_lexicon(lexicon).stops
    rows = inputs.labeled_corpus(spark, folder)
    return rows.select(*KEY, remove_stop_tokens(plain.raw_tokens("text"), stops).alias("tokens"))


def render_token_strings(spark: SparkSession, folder: str, separator: str = " ") -> DataFrame:
    return segmented_corpus(spark, folder).select(*KEY, render_tokens("tokens", separator).alias("segmented"))


def whitespace_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    rows = nonempty_corpus(spark, folder)
    return add_words(rows).select(*KEY, "words")


def drop_empty_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incoming rows that yield tokens, with their rendered tokens."""
    seg = inputs.segmenter(spark, folder)
    rows = parse_unlabeled(lines_under(inputs.score_lines(spark, folder), inputs.RAW_SCORE_FOLDER))
    tokens = seg.segment_nonempty(rows, "text", "tokens")
    return tokens.select(*KEY, "product_id", render_tokens("tokens").alias("segmented"))


def term_frequency_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per corpus row and hash bucket holding at least one of its words."""
    tf = hashing_tf(corpus_rows(spark, folder), "words", "tf")
    return explode_vector(tf, "tf", KEY, "bucket", "tf").select(*KEY, F.col("bucket").cast("int"), "tf")


def training_tf(spark: SparkSession, folder: str) -> DataFrame:
    return hashing_tf(corpus_rows(spark, folder).where(F.col("side") == "train"), "words", "tf")


def fit_idf(spark: SparkSession, folder: str, min_doc_freq: int = 0) -> DataFrame:
    """``bucket, df, idf`` fitted on the training side of the corpus."""
    return idf_table(training_tf(spark, folder), "tf", min_doc_freq)


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """TF x IDF per corpus row (both sides) and bucket; IDF fitted on the training side."""
    rows = hashing_tf(corpus_rows(spark, folder), "words", "tf")
    idf = fit_idf_model(rows.where(F.col("side") == "train"), "tf", "features")
    weighted = idf.transform(rows)
    return explode_vector(weighted, "features", KEY, "bucket", "weight").select(
        *KEY, F.col("bucket").cast("int"), "weight"
    )


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_rows(spark, folder).select(*KEY, "side")


def hash_bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets shared by two or more distinct words of the corpus."""
    words = corpus_rows(spark, folder).select(F.explode("words").alias("word")).distinct()
    buckets = word_buckets(words, "word", "bucket")
    return (
        buckets.groupBy("bucket")
        .agg(F.array_sort(F.collect_list("word")).alias("words"), F.count(F.lit(1)).alias("word_count"))
        .where(F.col("word_count") >= 2)
        .select(F.col("bucket").cast("int"), "words", "word_count")
    )


def _token_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with ``first``: true for its first occurrence in the row.

    Counting ``first`` gives rows containing a token without grouping by row.
    """
    rows = nonempty_corpus(spark, folder)
    exploded = rows.select("label", "tokens", F.posexplode("tokens").alias("pos", "token"))
    first = F.array_position("tokens", F.col("token")) == F.col("pos") + 1
    return exploded.select("label", "token", first.alias("first"))


def _token_stats(spark: SparkSession, folder: str) -> DataFrame:
    occ = _token_occurrences(spark, folder)
    return occ.groupBy("token").agg(
        F.count(F.when(F.col("first"), 1)).alias("doc_count"), F.count(F.lit(1)).alias("occurrences")
    )


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: rows containing it and total occurrences."""
    return _token_stats(spark, folder).select("token", "doc_count", "occurrences")


def out_of_lexicon_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that segmentation produced without a dictionary entry."""
    words = inputs.lexicon(spark, folder).where(F.col("kind") == WORD).select(F.col("term").alias("token"))
    return _token_stats(spark, folder).join(words, "token", "left_anti").select("token", "occurrences", "doc_count")


def top_terms_per_label(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per label, the ``k`` tokens in the most rows (ties by token code points).

    The filter on ``row_number`` lets Spark keep only the top ``k`` per label
    in each task before the shuffle, so a dominant label stays cheap.
    """
    occ = _token_occurrences(spark, folder).where(F.col("first"))
    per_label = occ.groupBy("label", "token").agg(F.count(F.lit(1)).alias("doc_count"))
    order = Window.partitionBy("label").orderBy(F.col("doc_count").desc(), F.col("token").asc())
    ranked = per_label.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("label", F.col("rank").cast("int"), "token", "doc_count")


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens per label (HyperLogLog++, 1 % rsd)."""
    rows = nonempty_corpus(spark, folder)
    return rows.select("label", F.explode("tokens").alias("token")).groupBy("label").agg(
        F.approx_count_distinct("token", 0.01).cast("double").alias("distinct_tokens")
    )


def approx_frequent_terms(spark: SparkSession, folder: str, support: float = 0.005) -> DataFrame:
    """Tokens holding at least ``support`` of all token occurrences, with their share.

    Counts are exact partial aggregations (per-task combine, then one
    shuffle of distinct tokens); tokens are kept down to 90 % of the
    threshold so no token at the threshold is lost.
    """
    tokens = nonempty_corpus(spark, folder).select(F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).collect()[0][0] or 0
    if total == 0:
        return counts.select("token", F.lit(0.0).alias("share")).where(F.lit(False))
    return counts.where(F.col("n") >= F.lit(support * 0.9 * total)).select(
        "token", (F.col("n") / F.lit(float(total))).alias("share")
    )



# The same results stated in SQL (DuckDB dialect) over views named after the input tables.
# Corpus lines split at every separator after separators at the end are
# removed; labels are an optional sign and ASCII digits within 32 bits.
CORPUS_SPLIT_SQL = r"""
WITH pieces AS (
  SELECT file_name, line_no, value,
         CASE WHEN file_name LIKE 'corpus/al/%' THEN 'al'
              WHEN file_name LIKE 'corpus/label_first/%' THEN 'label_first'
              ELSE 'text_first' END AS layout,
         CASE WHEN value = '' THEN ['']
              WHEN file_name LIKE 'corpus/al/%' THEN
                CASE WHEN regexp_replace(value, '(AL:)+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, '(AL:)+$', ''), 'AL:') END
              ELSE
                CASE WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END
         END AS p
  FROM corpus_lines
  WHERE file_name LIKE 'corpus/leaf/%' OR file_name LIKE 'corpus/other/%'
     OR file_name LIKE 'corpus/label_first/%' OR file_name LIKE 'corpus/al/%'
), fields AS (
  SELECT file_name, line_no, value, layout, len(p) AS n,
         regexp_replace(CASE WHEN layout = 'text_first' THEN p[1] ELSE p[2] END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
         CASE WHEN layout = 'text_first' THEN p[2] ELSE p[1] END AS raw_label
  FROM pieces
), outcomes AS (
  SELECT *,
         CASE WHEN regexp_full_match(raw_label, '[+-]?[0-9]+') THEN TRY_CAST(raw_label AS INTEGER) END AS label,
         CASE WHEN n < 2 THEN 'too_few_fields'
              WHEN NOT coalesce(regexp_full_match(raw_label, '[+-]?[0-9]+'), false)
                   OR TRY_CAST(raw_label AS INTEGER) IS NULL THEN 'bad_label'
              WHEN text = '' THEN 'empty_text' END AS reason
  FROM fields
)
"""

UNION_CORPORA_SQL = """
SELECT file_name, line_no, value FROM corpus_lines
WHERE file_name LIKE 'corpus/leaf/%' OR file_name LIKE 'corpus/other/%'
"""

PARSE_LABELED_LINES_SQL = CORPUS_SPLIT_SQL + """
SELECT file_name, line_no, text, label FROM outcomes WHERE layout = 'text_first' AND reason IS NULL
"""

PARSE_LABEL_FIRST_LINES_SQL = CORPUS_SPLIT_SQL + """
SELECT file_name, line_no, text, label FROM outcomes WHERE layout <> 'text_first' AND reason IS NULL
"""

CORPUS_VALIDATION_REPORT_SQL = CORPUS_SPLIT_SQL + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_label') AS bad_label,
       count(*) FILTER (WHERE reason = 'empty_text') AS empty_text
FROM outcomes GROUP BY file_name
"""

PARSE_UNLABELED_LINES_SQL = r"""
WITH pieces AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS p
  FROM score_lines
)
SELECT file_name, line_no, regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
       p[2] AS product_id
FROM pieces
WHERE coalesce(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') <> ''
"""

# Full-width forms and their ASCII counterparts as SQL string bodies.
FULL_WIDTH_SQL = FULL_WIDTH
HALF_WIDTH_SQL = HALF_WIDTH.replace("'", "''")

LOAD_LEXICON_SQL = r"""
SELECT DISTINCT
       regexp_replace(lower(translate(value, '""" + FULL_WIDTH_SQL + "', '" + HALF_WIDTH_SQL + r"""')),
                      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term,
       CASE WHEN file_name LIKE 'dict/words/%' THEN 'word' ELSE 'stop' END AS kind
FROM lexicon_lines
WHERE (file_name LIKE 'dict/words/%' OR file_name LIKE 'dict/stop/%')
  AND regexp_replace(lower(translate(value, '""" + FULL_WIDTH_SQL + "', '" + HALF_WIDTH_SQL + r"""')),
                     '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
"""
