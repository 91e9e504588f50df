"""Jobs whose result SQL can state: Spark and DuckDB must return the same rows."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import brand_jobs as b
from shelfwise.plans import catalog_jobs as c
from shelfwise.plans import corpus_jobs as k
from tests.compare import assert_same_rows

CASES = [
    (c.read_catalog_lines, c.READ_LINES_SQL),
    (c.parse_catalog_lines, c.PARSE_CATALOG_SQL),
    (c.rejected_catalog_lines, c.CATALOG_REJECTS_SQL),
    (c.leaf_category_keys, c.NORMALIZE_LEAF_CATEGORY_SQL),
    (c.product_texts, c.COMPOSE_PRODUCT_TEXT_SQL),
    (c.categorized_lines, c.FILTER_CATEGORIZED_SQL),
    (c.leaf_labels, c.LABEL_LEAF_SQL),
    (c.coarse_labels, c.LABEL_COARSE_SQL),
    (c.prepare_leaf_corpus, c.PREPARE_LEAF_CORPUS_SQL),
    (c.prepare_coarse_corpus, c.PREPARE_COARSE_CORPUS_SQL),
    (c.write_labeled_corpus, c.WRITE_LABELED_CORPUS_SQL),
    (c.catalog_validation_report, c.CATALOG_VALIDATION_REPORT_SQL),
    (c.duplicate_line_counts, c.DUPLICATE_LINE_COUNTS_SQL),
    (c.uncategorized_share, c.UNCATEGORIZED_SHARE_SQL),
    (c.label_distribution, c.LABEL_DISTRIBUTION_SQL),
    (c.category_conflicts_across_exports, c.CATEGORY_CONFLICTS_SQL),
    (c.category_changes_between_exports, c.CATEGORY_CHANGES_SQL),
    (c.latest_catalog_snapshot, c.LATEST_CATALOG_SNAPSHOT_SQL),
    (b.brand_alias_lists, b.SPLIT_BRAND_ALIASES_SQL),
    (b.build_brand_dictionary, b.BUILD_BRAND_DICTIONARY_SQL),
    (b.write_brand_term_list, b.WRITE_TERM_LIST_SQL),
    (b.brand_alias_counts, b.BRAND_TERMS_SQL),
    (b.extend_lexicon_with_brands, b.EXTEND_LEXICON_WITH_BRANDS_SQL),
    (k.union_corpus_lines, k.UNION_CORPORA_SQL),
    (k.parse_labeled_lines, k.PARSE_LABELED_LINES_SQL),
    (k.parse_label_first_lines, k.PARSE_LABEL_FIRST_LINES_SQL),
    (k.parse_unlabeled_lines, k.PARSE_UNLABELED_LINES_SQL),
    (k.corpus_validation_report, k.CORPUS_VALIDATION_REPORT_SQL),
    (k.load_lexicon_terms, k.LOAD_LEXICON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """Same check on the small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder in TEST_DATA_DIR")
    assert_same_rows(job(spark, folder), folder, sql)
