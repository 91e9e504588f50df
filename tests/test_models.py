"""TF-IDF, naive Bayes, label decoding, metrics and model persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from shelfwise.operators.bayes import (
    BARE_KIND,
    BareClassifier,
    TextCategoryModel,
    fit_text_model,
    naive_bayes_table,
)
from shelfwise.operators.features import hashing_tf, idf_table, keyed_side
from shelfwise.operators.metrics import accuracy, confusion_matrix, per_class_metrics, summary, weighted_f1
from shelfwise.operators.segment import Segmenter
from shelfwise.operators.term_counts import count_terms

ROWS = [(0, "book book"), (2, "cow milk"), (2, "cow cow milk"), (19, "goat milk")]


@pytest.fixture(scope="module")
def toy(spark):
    df = spark.createDataFrame(ROWS, "label int, text string").withColumn("words", F.split("text", " "))
    model = fit_text_model(df, Segmenter([], []), smoothing=1.0)
    return df, model


def test_buckets_and_idf(spark, toy):
    df, _ = toy
    assert HashingTF(numFeatures=1 << 18).indexOf("cow") == 63827
    table = {r.bucket: (r.df, round(r.idf, 6)) for r in idf_table(hashing_tf(df, "words", "tf")).collect()}
    assert table == {189113: (1, 0.916291), 63827: (2, 0.510826), 56605: (1, 0.916291), 140381: (3, 0.223144)}


def test_labels_with_gaps_decode_to_values(spark, toy):
    df, model = toy
    assert model.labels == [0, 2, 19]
    got = [(r.label, r.predicted_label, round(r.probability, 6)) for r in model.predict_words(df).collect()]
    assert got == [(0, 0, 0.729438), (2, 2, 0.561337), (2, 2, 0.672881), (19, 19, 0.41931)]


def test_parameter_table_matches_the_fitted_model(spark, toy):
    df, model = toy
    table = naive_bayes_table(count_terms(df), 1.0).collect()
    nb = model.classifier.model
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    assert len(table) == 3 * 4
    for r in table:
        c = model.labels.index(r.label)
        assert math.isclose(r.log_prior, pi[c], rel_tol=1e-9)
        assert math.isclose(r.log_likelihood, theta[c, r.bucket], rel_tol=1e-9)
    priors = {round(r.log_prior, 9) for r in table}
    assert priors == {round(math.log(2 / 7), 9), round(math.log(3 / 7), 9)}


def test_brute_force_predictions_on_the_corpus(spark, sf0001):
    from shelfwise.plans.model_jobs import fit_corpus_model

    cm = fit_corpus_model(spark, sf0001)
    train = cm.model.tfidf(cm.train.select("label", "words")).select(
        "label", F.unwrap_udt("features").alias("x")
    ).collect()
    test = cm.model.tfidf(cm.test.select("file_name", "line_no", "label", "words")).select(
        "file_name", "line_no", F.unwrap_udt("features").alias("x")
    ).collect()
    labels = sorted({r.label for r in train})
    v = 1 << 18
    k, m = len(labels), len(train)
    w = np.zeros((k, v))
    n = np.zeros(k)
    for r in train:
        c = labels.index(r.label)
        n[c] += 1
        w[c, r.x.indices] += r.x["values"]
    log_prior = np.log((n + 1) / (m + k))
    log_lik = np.log((w + 1) / (w.sum(axis=1, keepdims=True) + v))
    want = {}
    for r in test:
        score = log_prior + log_lik[:, r.x.indices] @ np.array(r.x["values"])
        want[(r.file_name, r.line_no)] = labels[int(np.argmax(score))]
    got = {(r.file_name, r.line_no): r.predicted_label
           for r in cm.test_predictions().select("file_name", "line_no", "predicted_label").collect()}
    assert got == want


def test_metrics_fixture(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)], "label int, predicted_label int")
    acc = accuracy(pairs).collect()[0]
    assert (acc.rows, acc.correct, acc.accuracy) == (5, 3, 0.6)
    assert round(weighted_f1(confusion_matrix(pairs)).collect()[0][0], 6) == 0.58
    s = summary(pairs).collect()[0]
    assert round(s.majority_rate, 6) == 0.6


def test_metrics_read_predictions_once(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (None, 1), (2, None)], "label int, predicted_label int")
    read = summary(pairs)
    assert read._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert tuple(read.first())[:3] == (4, 1, 0.25)
    per_class = per_class_metrics(confusion_matrix(pairs)).select("label", "support", "predicted", "true_positives")
    # A missing label and a missing prediction are not the same class.
    want = [(0, 2, 1, 1), (1, 0, 2, 0), (2, 1, 0, 0), (None, 0, 1, 0), (None, 1, 0, 0)]
    assert sorted(map(tuple, per_class.collect()), key=str) == sorted(want, key=str)


def test_keyed_split_is_stable_and_matches_md5(spark):
    import hashlib

    keys = [f"k{i}" for i in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    a = {r.key: r.side for r in df.select("key", keyed_side("key").alias("side")).collect()}
    b = {r.key: r.side for r in df.repartition(7).select("key", keyed_side("key").alias("side")).collect()}
    assert a == b
    for key in keys:
        h = int(hashlib.md5(f"1234:{key}".encode()).hexdigest()[:8], 16)
        assert a[key] == ("train" if h % 100 < 70 else "test")


def test_save_load_round_trip_and_kind_check(spark, toy, tmp_path):
    df, model = toy
    path = str(tmp_path / "text_model")
    model.save(path)
    loaded = TextCategoryModel.load(spark, path)
    assert loaded.labels == [0, 2, 19]
    before = [r.predicted_label for r in model.predict_words(df).collect()]
    after = [r.predicted_label for r in loaded.predict_words(df).collect()]
    assert before == after
    with pytest.raises(ValueError, match="text_model"):
        BareClassifier.load(spark, path)
    bare_path = str(tmp_path / "bare")
    model.classifier.save(bare_path)
    with pytest.raises(ValueError, match=BARE_KIND):
        TextCategoryModel.load(spark, bare_path)
