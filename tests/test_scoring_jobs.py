"""Scoring jobs and token helpers, with values worked out apart from them."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from shelfwise.operators.features import tokenize_words
from shelfwise.operators.segment import drop_empty, render_tokens
from shelfwise.plans import corpus_jobs, inputs, model_jobs
from shelfwise.sources.corpus import parse_unlabeled


def test_tokens_are_rendered_and_cut_again(spark):
    rows = spark.createDataFrame([(1, ["奶粉", "1段"]), (2, []), (3, ["A b", ""]), (4, ["x"])], "i int, tokens array<string>")
    assert {r.i: r.s for r in rows.select("i", render_tokens("tokens", "|").alias("s")).collect()} == {1: "奶粉|1段", 2: "", 3: "A b|", 4: "x"}
    assert sorted(r.i for r in drop_empty(rows).collect()) == [1, 3, 4]
    texts = spark.createDataFrame([("Cow  MILK\tx ",), ("one",), ("",)], "s string")
    # Two spaces hold an empty word between them; empty words at the end don't count.
    assert [r.w for r in texts.select(tokenize_words("s").alias("w")).collect()] == [["cow", "", "milk", "x"], ["one"], [""]]


def test_incoming_rows_without_tokens_are_dropped(spark, sf0001):
    lines = inputs.score_lines(spark, sf0001).where(F.col("file_name").startswith(inputs.RAW_SCORE_FOLDER))
    tokens = inputs.segmenter(spark, sf0001).tokens("text")
    want = Counter((r.file_name, r.line_no, r.product_id, " ".join(r.t)) for r in parse_unlabeled(lines).withColumn("t", tokens).collect() if r.t)
    assert Counter(map(tuple, corpus_jobs.drop_empty_text(spark, sf0001).collect())) == want


def test_predictions_are_filtered_by_class_and_confidence(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    model_jobs.fit_corpus_model(spark, sf0001).model.save(path)
    report = model_jobs.prediction_report(spark, sf0001, path).collect()
    label = Counter(r.predicted_label for r in report).most_common(1)[0][0]
    kept = model_jobs.filter_predicted_class(spark, sf0001, label).collect()
    assert sorted((r.file_name, r.line_no) for r in kept) == sorted((r.file_name, r.line_no) for r in report if r.predicted_label == label)
    doubtful = model_jobs.low_confidence_predictions(spark, sf0001, 0.9).collect()
    assert sorted((r.file_name, r.line_no) for r in doubtful) == sorted((r.file_name, r.line_no) for r in report if r.probability < 0.9)


def test_batch_idf_scores_equal_a_separate_calculation(spark, sf0001, tmp_path):
    classifier, path = model_jobs.fit_corpus_model(spark, sf0001).model.classifier, str(tmp_path / "classifier")
    classifier.save(path)
    bucket_of = HashingTF(numFeatures=1 << 18).indexOf
    lines = inputs.score_lines(spark, sf0001).where(F.col("file_name").startswith(inputs.SEGMENTED_SCORE_FOLDER))
    texts = [((r.file_name, r.line_no), r.text.lower().split(" ")) for r in parse_unlabeled(lines).collect()]
    buckets = {w: bucket_of(w) for w in {w for _, words in texts for w in words}}
    counts = [(key, Counter(buckets[w] for w in words)) for key, words in texts]
    in_texts = Counter(b for _, c in counts for b in c)
    theta, pi = classifier.model.theta.toArray(), classifier.model.pi.toArray()
    want = {}
    for key, c in counts:
        at = list(c)
        x = np.array([c[b] * np.log((len(texts) + 1) / (in_texts[b] + 1)) for b in at])
        want[key] = classifier.labels[int(np.argmax(pi + theta[:, at] @ x))]
    got = {(r.file_name, r.line_no): r.predicted_label for r in model_jobs.score_with_batch_idf(spark, sf0001, path).collect()}
    assert got == want and len(set(want.values())) > 1
