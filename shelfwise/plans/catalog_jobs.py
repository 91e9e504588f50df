"""Catalog jobs: parsing, labelling, corpus preparation and catalog reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_control
from shelfwise.operators.catalog import (
    LEAF,
    coarse_corpus,
    compose_text,
    filter_categorized,
    is_categorized,
    label_coarse,
    label_leaf,
    leaf_corpus,
    normalize_category,
    taxonomy_level,
)
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.sequence import previous_value
from shelfwise.plans import inputs
from shelfwise.plans.workspace import output_path
from shelfwise.sources.catalog import CATALOG_FIELDS, catalog_line_outcomes, catalog_rejects, parse_catalog
from shelfwise.sources.lines import read_lines
from shelfwise.sources.sinks import read_text, write_labeled
from shelfwise.sources.versions import current_version, store_version

CORPUS_COLUMNS = ["file_name", "line_no", "id", "text", "label"]
SNAPSHOT_COLUMNS = ["id", "exported_at", "file_name", "line_no", *CATALOG_FIELDS[1:]]


def read_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog export lines, one row per physical line, unchanged."""
    return read_lines(inputs.catalog_lines(spark, folder))


def parse_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted catalog lines split into the eight fields."""
    return parse_catalog(inputs.catalog_lines(spark, folder))


def rejected_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines the parse refuses, unchanged."""
    return catalog_rejects(inputs.catalog_lines(spark, folder)).select("file_name", "line_no", "value")


def leaf_category_keys(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_category(inputs.accepted_catalog(spark, folder)).select("file_name", "line_no", "category")


def product_texts(spark: SparkSession, folder: str) -> DataFrame:
    return compose_text(inputs.accepted_catalog(spark, folder)).select("file_name", "line_no", "id", "text")


def categorized_lines(spark: SparkSession, folder: str) -> DataFrame:
    return filter_categorized(inputs.accepted_catalog(spark, folder)).select(
        "file_name", "line_no", "id", "cat3", "cat4"
    )


def leaf_labels(spark: SparkSession, folder: str) -> DataFrame:
    accepted = inputs.accepted_catalog(spark, folder)
    return label_leaf(accepted, inputs.taxonomy(spark, folder)).select("file_name", "line_no", "category", "label")


def coarse_labels(spark: SparkSession, folder: str) -> DataFrame:
    accepted = inputs.accepted_catalog(spark, folder)
    return label_coarse(accepted, inputs.taxonomy(spark, folder)).select("file_name", "line_no", "cat2", "label")


def leaf_training_corpus(spark: SparkSession, folder: str, with_brand: bool = False) -> DataFrame:
    """Categorised accepted lines as ``file_name, line_no, id, text, label``."""
    corpus = leaf_corpus(inputs.accepted_catalog(spark, folder), inputs.taxonomy(spark, folder))
    extra = ["brand"] if with_brand else []
    return corpus.select(*CORPUS_COLUMNS, *extra)


def coarse_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    corpus = coarse_corpus(inputs.accepted_catalog(spark, folder), inputs.taxonomy(spark, folder))
    return corpus.select(*CORPUS_COLUMNS)


def _prepare(spark: SparkSession, folder: str, corpus: DataFrame, name: str) -> DataFrame:
    rejects = catalog_rejects(inputs.catalog_lines(spark, folder)).select("file_name", "line_no", "value")
    rejects.write.mode("overwrite").parquet(output_path(spark, folder, name, "rejects"))
    write_labeled(corpus, output_path(spark, folder, name, "corpus"))
    return corpus


def prepare_leaf_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf-labelled training corpus; rejects and ``text<TAB>label`` lines are written."""
    return _prepare(spark, folder, leaf_training_corpus(spark, folder), "leaf_corpus")


def prepare_coarse_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse-labelled corpus over all accepted lines; rejects and corpus are written."""
    return _prepare(spark, folder, coarse_training_corpus(spark, folder), "coarse_corpus")


def write_labeled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the leaf corpus as ``text<TAB>label`` lines and read the folder back."""
    path = output_path(spark, folder, "labeled_corpus")
    write_labeled(leaf_training_corpus(spark, folder), path)
    return read_text(spark, path)


def catalog_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, accepted, rejected, uncategorised, other, distinct ids.

    Refused lines are also kept in a quarantine table with file and line.
    """
    outcomes = catalog_line_outcomes(inputs.catalog_lines(spark, folder))
    (
        outcomes.where(~F.col("accepted"))
        .select("file_name", "line_no", "value")
        .write.mode("overwrite")
        .parquet(output_path(spark, folder, "catalog_quarantine"))
    )
    leaf = taxonomy_level(inputs.taxonomy(spark, folder), LEAF).withColumnRenamed("label", "_leaf")
    keyed = outcomes.withColumn("category", F.when(F.col("accepted"), strip_control(F.lower("cat4"))))
    labelled = lookup_join(keyed, leaf, "category")
    accepted = F.col("accepted")
    categorized = accepted & is_categorized("cat3")
    other = categorized & F.col("_leaf").isNull()
    return labelled.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & ~is_categorized("cat3"), 1)).alias("uncategorized"),
        F.count(F.when(other, 1)).alias("other_label"),
        F.countDistinct(F.when(accepted & (F.col("id") != ""), F.col("id"))).alias("distinct_ids"),
    )


def duplicate_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank line values occurring more than once: copies and files holding them."""
    lines = inputs.catalog_lines(spark, folder).where(strip_control("value") != "")
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
        .where(F.col("copies") > 1)
    )


def uncategorized_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw ``(cat1, cat2)``: accepted lines, uncategorised lines and their share."""
    accepted = inputs.accepted_catalog(spark, folder)
    return (
        accepted.groupBy("cat1", "cat2")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~is_categorized("cat3"), 1)).alias("uncategorized"),
        )
        .withColumn("share", F.col("uncategorized") / F.col("lines"))
    )


def leaf_names(spark: SparkSession, folder: str) -> DataFrame:
    """``label, category`` for leaf codes (one name per code)."""
    return (
        inputs.taxonomy(spark, folder)
        .where(F.col("level") == LEAF)
        .groupBy("label")
        .agg(F.min("category").alias("category"))
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the leaf corpus per label, with the leaf name and share."""
    per_label = leaf_training_corpus(spark, folder).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    per_label = per_label.persist(StorageLevel.MEMORY_AND_DISK)
    # A single number over the per-label table (one row per label).
    total = per_label.agg(F.sum("rows")).collect()[0][0] or 0
    named = lookup_join(per_label, leaf_names(spark, folder), "label")
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(0.0)
    return named.select("label", "category", "rows", share.alias("share"))


def _id_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, categorised lines with a non-empty id and their leaf code."""
    accepted = inputs.accepted_catalog(spark, folder).where(F.col("id") != "")
    return label_leaf(filter_categorized(accepted), inputs.taxonomy(spark, folder))


def category_conflicts_across_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose categorised lines disagree on the leaf code.

    ``collect_set`` holds at most one entry per distinct code, so even a
    product on a third of all lines keeps a small, partially aggregated state.
    """
    return (
        _id_lines(spark, folder)
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("lines"))
        .where(F.size("labels") >= 2)
    )


def category_changes_between_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose leaf code differs from the previous line of the same product.

    The previous line is found block-wise (see :mod:`shelfwise.operators.sequence`),
    so a product repeated on a large share of all lines is still spread over
    many tasks.
    """
    lines = _id_lines(spark, folder).select("id", "file_name", "line_no", "exported_at", "label")
    with_prev = previous_value(lines, "id", ["exported_at", "file_name", "line_no"], "label", "previous_label")
    return with_prev.where(
        F.col("previous_label").isNotNull() & (F.col("previous_label") != F.col("label"))
    ).select("id", "file_name", "line_no", "exported_at", "previous_label", "label")


def latest_lines(accepted: DataFrame) -> DataFrame:
    """Each id's most recent line: latest ``exported_at``, then file name, then line.

    ``max_by`` is a partial aggregation, so a product repeated on many lines
    is reduced map-side; the ordering key makes the choice deterministic.
    """
    rows = accepted.where(F.col("id") != "").select(*SNAPSHOT_COLUMNS)
    order = F.struct("exported_at", "file_name", "line_no")
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), order).alias("r"))
    return latest.select("r.*")


def merge_snapshot(current: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Merge accepted lines into a snapshot keyed by id.

    Merging the same export again, or a re-sent file with its older export
    time, changes nothing: the snapshot row of an id only moves forward.
    """
    rows = accepted.where(F.col("id") != "").select(*SNAPSHOT_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*SNAPSHOT_COLUMNS))
    return latest_lines(rows)


def latest_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the exports into the stored snapshot: one row per product id from its most recent accepted line."""
    path = output_path(spark, folder, "catalog_snapshot")
    merged = merge_snapshot(current_version(spark, path), inputs.accepted_catalog(spark, folder))
    return store_version(merged, path)


def approx_distinct_products_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct product ids per raw brand value (HyperLogLog++, 1 % rsd)."""
    accepted = inputs.accepted_catalog(spark, folder).where(F.col("id") != "")
    return accepted.groupBy("brand").agg(F.approx_count_distinct("id", 0.01).cast("double").alias("distinct_ids"))


# The same results stated in SQL (DuckDB dialect) over views named after the input tables.
# Lines split like the Spark jobs: tabs at the end removed, then every tab.
CATALOG_FIELDS_SQL = r"""
WITH split_lines AS (
  SELECT file_name, line_no, exported_at, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM catalog_lines
), accepted AS (
  SELECT file_name, line_no, exported_at, f[1] AS id, f[2] AS title, f[3] AS brand, f[4] AS cat1,
         f[5] AS cat2, f[6] AS cat3, f[7] AS cat4, f[8] AS description,
         regexp_replace(lower(f[7]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category,
         f[2] || replace(lower(f[8]), 'null', '') AS text
  FROM split_lines WHERE len(f) >= 8
), leaf AS (
  SELECT category, min(label) AS label FROM taxonomy WHERE level = 'leaf' GROUP BY category
), coarse AS (
  SELECT category, min(label) AS label FROM taxonomy WHERE level = 'coarse' GROUP BY category
), labelled AS (
  SELECT a.*, coalesce(leaf.label, 0) AS label FROM accepted a LEFT JOIN leaf USING (category)
)
"""

READ_LINES_SQL = "SELECT file_name, line_no, value FROM catalog_lines"

PARSE_CATALOG_SQL = CATALOG_FIELDS_SQL + """
SELECT file_name, line_no, exported_at, id, title, brand, cat1, cat2, cat3, cat4, description FROM accepted
"""

CATALOG_REJECTS_SQL = CATALOG_FIELDS_SQL + """
SELECT file_name, line_no, value FROM split_lines WHERE len(f) < 8
"""

NORMALIZE_LEAF_CATEGORY_SQL = CATALOG_FIELDS_SQL + "SELECT file_name, line_no, category FROM accepted"

COMPOSE_PRODUCT_TEXT_SQL = CATALOG_FIELDS_SQL + "SELECT file_name, line_no, id, text FROM accepted"

FILTER_CATEGORIZED_SQL = CATALOG_FIELDS_SQL + """
SELECT file_name, line_no, id, cat3, cat4 FROM accepted WHERE cat3 <> 'null'
"""

LABEL_LEAF_SQL = CATALOG_FIELDS_SQL + "SELECT file_name, line_no, category, label FROM labelled"

LABEL_COARSE_SQL = CATALOG_FIELDS_SQL + """
SELECT a.file_name, a.line_no, a.cat2, coalesce(c.label, 0) AS label
FROM accepted a LEFT JOIN coarse c ON c.category = a.cat2
"""

PREPARE_LEAF_CORPUS_SQL = CATALOG_FIELDS_SQL + """
SELECT file_name, line_no, id, translate(text, chr(9) || chr(13) || chr(10), '   ') AS text, label
FROM labelled WHERE cat3 <> 'null'
"""

PREPARE_COARSE_CORPUS_SQL = CATALOG_FIELDS_SQL + """
SELECT a.file_name, a.line_no, a.id, translate(a.text, chr(9) || chr(13) || chr(10), '   ') AS text,
       coalesce(c.label, 0) AS label
FROM accepted a LEFT JOIN coarse c ON c.category = a.cat2
"""

WRITE_LABELED_CORPUS_SQL = CATALOG_FIELDS_SQL + """
SELECT translate(text, chr(9) || chr(13) || chr(10), '   ') || chr(9) || CAST(label AS VARCHAR) AS value
FROM labelled WHERE cat3 <> 'null'
"""

CATALOG_VALIDATION_REPORT_SQL = CATALOG_FIELDS_SQL + """
SELECT s.file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE len(s.f) >= 8) AS accepted,
       count(*) FILTER (WHERE len(s.f) < 8) AS rejected,
       count(*) FILTER (WHERE len(s.f) >= 8 AND s.f[6] = 'null') AS uncategorized,
       count(*) FILTER (WHERE len(s.f) >= 8 AND s.f[6] <> 'null' AND leaf.label IS NULL) AS other_label,
       count(DISTINCT CASE WHEN len(s.f) >= 8 AND s.f[1] <> '' THEN s.f[1] END) AS distinct_ids
FROM split_lines s
LEFT JOIN leaf ON len(s.f) >= 8
  AND leaf.category = regexp_replace(lower(s.f[7]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
GROUP BY s.file_name
"""

DUPLICATE_LINE_COUNTS_SQL = r"""
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM catalog_lines
WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
GROUP BY value HAVING count(*) > 1
"""

UNCATEGORIZED_SHARE_SQL = CATALOG_FIELDS_SQL + """
SELECT cat1, cat2, count(*) AS lines, count(*) FILTER (WHERE cat3 = 'null') AS uncategorized,
       (count(*) FILTER (WHERE cat3 = 'null'))::DOUBLE / count(*) AS share
FROM accepted GROUP BY cat1, cat2
"""

LABEL_DISTRIBUTION_SQL = CATALOG_FIELDS_SQL + """, names AS (
  SELECT label, min(category) AS category FROM taxonomy WHERE level = 'leaf' GROUP BY label
), per_label AS (
  SELECT label, count(*) AS rows FROM labelled WHERE cat3 <> 'null' GROUP BY label
)
SELECT p.label, n.category, p.rows, p.rows::DOUBLE / sum(p.rows) OVER () AS share
FROM per_label p LEFT JOIN names n USING (label)
"""

CATEGORY_CONFLICTS_SQL = CATALOG_FIELDS_SQL + """
SELECT id, list_sort(list(DISTINCT label)) AS labels, count(*) AS lines
FROM labelled WHERE cat3 <> 'null' AND id <> ''
GROUP BY id HAVING count(DISTINCT label) >= 2
"""

CATEGORY_CHANGES_SQL = CATALOG_FIELDS_SQL + """, ordered AS (
  SELECT id, file_name, line_no, exported_at, label,
         lag(label) OVER (PARTITION BY id ORDER BY exported_at, file_name, line_no) AS previous_label
  FROM labelled WHERE cat3 <> 'null' AND id <> ''
)
SELECT id, file_name, line_no, exported_at, previous_label, label
FROM ordered WHERE previous_label IS NOT NULL AND previous_label <> label
"""

LATEST_CATALOG_SNAPSHOT_SQL = CATALOG_FIELDS_SQL + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, file_name DESC, line_no DESC) AS rn
  FROM accepted WHERE id <> ''
)
SELECT id, exported_at, file_name, line_no, title, brand, cat1, cat2, cat3, cat4, description
FROM ranked WHERE rn = 1
"""
