"""Corpus statistics against brute-force counts over collected tokens."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import HashingTF

from shelfwise.plans import corpus_jobs


@pytest.fixture(scope="module")
def tokens(spark, sf0001):
    rows = corpus_jobs.nonempty_corpus(spark, sf0001).select("label", "tokens").collect()
    return [(r.label, list(r.tokens)) for r in rows]


def test_term_document_frequency(spark, sf0001, tokens):
    occ, docs = Counter(), Counter()
    for _, t in tokens:
        occ.update(t)
        docs.update(set(t))
    got = {r.token: (r.doc_count, r.occurrences) for r in corpus_jobs.term_document_frequency(spark, sf0001).collect()}
    assert got == {t: (docs[t], occ[t]) for t in occ}


def test_top_terms_per_label(spark, sf0001, tokens):
    per_label = defaultdict(Counter)
    for label, t in tokens:
        per_label[label].update(set(t))
    want = {}
    for label, counts in per_label.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        for rank, (tok, n) in enumerate(ranked, 1):
            want[(label, rank)] = (tok, n)
    got = {(r.label, r.rank): (r.token, r.doc_count) for r in corpus_jobs.top_terms_per_label(spark, sf0001).collect()}
    assert got == want


def test_approximations_within_stated_error(spark, sf0001, tokens):
    distinct = defaultdict(set)
    occ = Counter()
    for label, t in tokens:
        distinct[label].update(t)
        occ.update(t)
    got = {r.label: r.distinct_tokens for r in corpus_jobs.approx_distinct_terms(spark, sf0001).collect()}
    assert set(got) == set(distinct)
    for label, est in got.items():
        assert abs(est - len(distinct[label])) <= 0.05 * len(distinct[label])
    n = sum(occ.values())
    frequent = {r.token: r.share for r in corpus_jobs.approx_frequent_terms(spark, sf0001).collect()}
    assert {t for t, c in occ.items() if c >= 0.005 * n} <= set(frequent)
    assert all(occ[t] >= 0.004 * n for t in frequent)
    assert all(math.isclose(share, occ[t] / n, rel_tol=0.1) for t, share in frequent.items())


def test_hash_bucket_collisions(spark, sf0001):
    rows = corpus_jobs.corpus_rows(spark, sf0001).select("words").collect()
    words = {w for r in rows for w in r.words}
    hasher = HashingTF(numFeatures=1 << 18)
    buckets = defaultdict(set)
    for w in words:
        buckets[hasher.indexOf(w)].add(w)
    want = {b: sorted(ws) for b, ws in buckets.items() if len(ws) > 1}
    got = {r.bucket: list(r.words) for r in corpus_jobs.hash_bucket_collisions(spark, sf0001).collect()}
    assert got == want


def test_tfidf_weights_use_training_idf(spark, sf0001):
    idf = {r.bucket: r.idf for r in corpus_jobs.fit_idf(spark, sf0001).collect()}
    m = corpus_jobs.corpus_rows(spark, sf0001).where("side = 'train'").count()
    tf = {(r.file_name, r.line_no, r.bucket): r.tf for r in corpus_jobs.term_frequency_vectors(spark, sf0001).collect()}
    weights = corpus_jobs.tfidf_vectors(spark, sf0001).collect()
    assert len(weights) == len(tf)
    for r in weights:
        want = tf[(r.file_name, r.line_no, r.bucket)] * idf.get(r.bucket, math.log(m + 1))
        assert math.isclose(r.weight, want, rel_tol=1e-9, abs_tol=1e-12)
