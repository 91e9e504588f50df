"""Laws between the corpus-model jobs on the smallest tables."""

from __future__ import annotations

from shelfwise.plans import model_jobs


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_reloaded_and_one_unit_models_predict_like_the_corpus_model(spark, sf0001):
    pred = model_jobs.predict_categories(spark, sf0001)
    want = _rows(pred, "file_name", "line_no", "predicted_label")
    assert _rows(model_jobs.save_load_classifier(spark, sf0001), "file_name", "line_no", "predicted_label") == want
    assert _rows(model_jobs.fit_text_classifier(spark, sf0001), "file_name", "line_no", "predicted_label") == want


def test_saved_text_model_scores_like_the_report(spark, sf0001):
    cols = ("file_name", "line_no", "product_id", "predicted_label")
    assert _rows(model_jobs.save_load_text_model(spark, sf0001), *cols) == _rows(
        model_jobs.prediction_report(spark, sf0001), *cols
    )


def test_default_grid_audit_equals_the_mislabel_audit(spark, sf0001):
    cols = ("file_name", "line_no", "label", "predicted_label", "segmented")
    assert _rows(model_jobs.tune_train_and_audit(spark, sf0001), *cols) == _rows(
        model_jobs.mislabel_audit(spark, sf0001), *cols
    )
    scores = model_jobs.tune_smoothing(spark, sf0001).collect()
    assert [(r.smoothing, r.chosen) for r in scores] == [(1.0, True)]


def test_grid_models_equal_single_fits_and_the_best_is_chosen(spark, sf0001):
    seg = model_jobs.inputs.segmenter(spark, sf0001)
    rows = model_jobs.corpus_rows(spark, sf0001, seg).where("side = 'train'")
    grid = [0.1, 1.0, 50.0]
    tuned = model_jobs.tune_smoothing_on(rows, seg, grid, num_features=4096)
    scores = tuned.scores.collect()
    assert [r.smoothing for r in scores] == grid
    best = max(r.validation_weighted_f1 for r in scores)
    assert [r.smoothing for r in scores if r.chosen] == [next(r.smoothing for r in scores if r.validation_weighted_f1 == best)]
    assert tuned.model.params["smoothing"] == tuned.chosen
    inner = rows.withColumn("inner", model_jobs.keyed_side("text", model_jobs.TUNE_SEED, model_jobs.TUNE_TRAIN_PERCENT))
    for r in scores:
        alone = model_jobs.fit_text_model(inner.where("inner = 'train'"), seg, smoothing=r.smoothing, num_features=4096)
        assert abs(model_jobs.validation_f1(alone.predict_words(inner.where("inner = 'test'"))) - r.validation_weighted_f1) < 1e-12


def test_scoring_with_a_saved_model_trains_nothing(spark, sf0001, monkeypatch):
    _, path, figures = model_jobs.tune_train_and_audit_run(spark, sf0001)
    figures = figures.first()
    assert figures.smoothing == 1.0 and 0 < figures.majority_rate <= 1
    assert abs(figures.accuracy - model_jobs.classification_accuracy(spark, sf0001).first().accuracy) < 1e-12
    report = model_jobs.prediction_report(spark, sf0001).drop("probability").collect()
    classifier = path + "_classifier"
    model_jobs.TextCategoryModel.load(spark, path).classifier.save(classifier)

    def fail(*args, **kwargs):
        raise AssertionError("a model was trained")

    for name in ("fit_text_model", "fit_text_models", "fit_bare_classifier", "fit_corpus_model"):
        monkeypatch.setattr(model_jobs, name, fail)
    assert sorted(model_jobs.prediction_report(spark, sf0001, path).drop("probability").collect()) == sorted(report)
    kept = model_jobs.score_with_saved_model(spark, sf0001, label=2, model_path=path)
    assert _rows(kept, *kept.columns) == sorted(tuple(r) for r in report if r.predicted_label == 2)
    assert model_jobs.score_catalog_exports(spark, sf0001, path).count() > 0
    assert model_jobs.score_with_batch_idf(spark, sf0001, classifier).count() > 0
