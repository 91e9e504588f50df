"""Corpus model jobs: fit, predict, evaluate, tune, save, load and score.

The corpus model is a multinomial naive Bayes classifier over hashed TF-IDF
features of segmented corpus text.  Corpus rows are the text-then-label
corpus files with at least one token; they split about 70/30 by a seeded
hash of the text, and IDF and the classifier are fitted on the training side.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import whitespace_words
from shelfwise.operators.bayes import (
    BareClassifier,
    TextCategoryModel,
    fit_bare_classifier,
    fit_text_model,
    fit_text_models,
    fit_text_model_on_text,
    naive_bayes_table,
)
from shelfwise.operators.features import fit_idf as fit_idf_model
from shelfwise.operators.features import hashing_tf, keyed_side
from shelfwise.operators.metrics import accuracy, confusion_matrix, per_class_metrics, summary
from shelfwise.operators.metrics import weighted_f1 as weighted_f1_of
from shelfwise.operators.segment import Segmenter
from shelfwise.operators.term_counts import count_terms
from shelfwise.plans import inputs
from shelfwise.plans.corpus_jobs import KEY, corpus_rows
from shelfwise.plans.workspace import fresh_path, output_path
from shelfwise.sources.corpus import AL_FOLDER, LABEL_FIRST_FOLDER, parse_label_first, parse_unlabeled
from shelfwise.sources.lines import lines_under
from shelfwise.sources.sinks import read_results, write_results
from shelfwise.streaming.exports import categorize_lines

# Seed of the inner 80/20 split used when tuning smoothing.
TUNE_SEED = 4321
TUNE_TRAIN_PERCENT = 80
DEFAULT_GRID = (1.0,)


@dataclass
class CorpusModel:
    """A fitted corpus model with the rows it was built from."""

    segmenter: Segmenter
    rows: DataFrame
    model: TextCategoryModel

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")

    def test_predictions(self) -> DataFrame:
        return self.model.predict_words(self.test)


def fit_corpus_model(spark: SparkSession, folder: str, smoothing: float = 1.0) -> CorpusModel:
    seg = inputs.segmenter(spark, folder)
    rows = corpus_rows(spark, folder, seg)
    model = fit_text_model(rows.where(F.col("side") == "train"), seg, smoothing=smoothing)
    return CorpusModel(seg, rows, model)


def fit_naive_bayes(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    """The corpus model's parameters: ``label, bucket, log_prior, log_likelihood``."""
    train = corpus_rows(spark, folder, inputs.segmenter(spark, folder)).where(F.col("side") == "train")
    # Texts are segmented once; everything else follows from the counts.
    return naive_bayes_table(count_terms(train).checkpoint(), smoothing)


def predict_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out corpus rows with predicted label and its posterior probability."""
    pred = fit_corpus_model(spark, folder).test_predictions()
    return pred.select(*KEY, "label", "predicted_label", "probability")


def classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return accuracy(predict_categories(spark, folder))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_f1_of(confusion_matrix(predict_categories(spark, folder)))


def held_out_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(predict_categories(spark, folder))


def held_out_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return per_class_metrics(confusion_matrix(predict_categories(spark, folder))).select(
        "label", "support", "predicted", "true_positives", "precision", "recall", "f1"
    )


def mislabel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows whose predicted label differs from the recorded one."""
    pred = fit_corpus_model(spark, folder).test_predictions()
    return pred.where(~F.coalesce(F.col("label") == F.col("predicted_label"), F.lit(False))).select(
        *KEY, "label", "predicted_label", "segmented"
    )


def save_load_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Save the bare classifier, load it back and predict the held-out rows."""
    cm = fit_corpus_model(spark, folder)
    path = output_path(spark, folder, "models", "corpus_classifier")
    cm.model.classifier.save(path)
    loaded = BareClassifier.load(spark, path)
    features = cm.model.tfidf(cm.test)
    return loaded.predict(features, "features").select(*KEY, "predicted_label")


def raw_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse_unlabeled(lines_under(inputs.score_lines(spark, folder), inputs.RAW_SCORE_FOLDER))


def save_load_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the whole text model with its dictionary, reload it and score raw text."""
    cm = fit_corpus_model(spark, folder)
    path = output_path(spark, folder, "models", "corpus_text_model")
    cm.model.save(path)
    loaded = TextCategoryModel.load(spark, path)
    return loaded.transform(raw_score_rows(spark, folder), "text").select(*KEY, "product_id", "predicted_label")


def fit_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit segmentation, features and classifier as one unit on raw training text."""
    seg = inputs.segmenter(spark, folder)
    rows = corpus_rows(spark, folder, seg).select(*KEY, "text", "label", "side")
    unit = fit_text_model_on_text(rows.where(F.col("side") == "train"), seg, "text", "label")
    scored = unit.transform(rows.where(F.col("side") == "test"), "text")
    return scored.select(*KEY, "predicted_label", "probability")


def text_model(spark: SparkSession, folder: str, model_path: str | None) -> TextCategoryModel:
    """The model saved at ``model_path``; without a path, one trained on the corpus."""
    return TextCategoryModel.load(spark, model_path) if model_path else fit_corpus_model(spark, folder).model


def prediction_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every raw incoming row with tokens, predicted by a saved model or else the corpus model."""
    scored = text_model(spark, folder, model_path).transform(raw_score_rows(spark, folder), "text")
    return scored.select(*KEY, "product_id", "predicted_label", "segmented", "probability")


def prediction_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_report(spark, folder).drop("probability")


def filter_predicted_class(spark: SparkSession, folder: str, label: int = 2) -> DataFrame:
    """Scored rows predicted as one label value (2 by default)."""
    return prediction_report_rows(spark, folder).where(F.col("predicted_label") == F.lit(label))


def low_confidence_predictions(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Scored rows whose predicted label has posterior probability below ``threshold``."""
    return prediction_report(spark, folder).where(F.col("probability") < F.lit(threshold)).select(
        *KEY, "product_id", "predicted_label", "probability"
    )


@dataclass
class TuningResult:
    scores: DataFrame
    chosen: float
    model: TextCategoryModel


def validation_f1(pred: DataFrame) -> float:
    return weighted_f1_of(confusion_matrix(pred)).first()[0]


def predict_with_all(models: list[TextCategoryModel], rows: DataFrame) -> DataFrame:
    """``label, model, predicted_label`` for each row and each model's place in the list.

    The models differ in their classifier only, so all share the rows' features.
    """
    out = models[0].tfidf(rows).select("label", "features")
    for i, m in enumerate(models):
        out = m.classifier.predict(out).withColumnRenamed("predicted_label", f"_{i}").drop("probability")
    each = F.array(*[F.struct(F.lit(i).alias("model"), F.col(f"_{i}").alias("predicted_label")) for i in range(len(models))])
    return out.select("label", F.inline(each))


def tune_smoothing_on(train_rows: DataFrame, seg: Segmenter, grid=DEFAULT_GRID, key: str = "text",
                      train_percent: int = TUNE_TRAIN_PERCENT, seed: int = TUNE_SEED, metric=validation_f1,
                      parallelism: int = 8, **params) -> TuningResult:
    """Pick smoothing by ``metric`` (weighted F1) on a keyed split of ``train_rows``.

    Terms of the inner ``train_percent`` are counted once for the whole grid.
    ``parallelism`` values at a time are scored in one pass over the other rows,
    with that many models in memory; the first best
    value is refitted on all of ``train_rows``.  Labels are indexed from the
    rows each fit sees, so a class missing from the inner part counts as a
    miss instead of failing.  ``params``, such as ``num_features``, go to each fit.
    """
    spark = train_rows.sparkSession
    # Only the words, labels and inner side are kept across the fits.
    rows = train_rows.select("words", "label", keyed_side(key, seed, train_percent).alias("_inner"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates = fit_text_models(rows.where(F.col("_inner") == "train"), seg, grid, **params)
        validation = rows.where(F.col("_inner") == "test")
        scores = []
        while models := list(islice(candidates, parallelism)):
            predicted = predict_with_all(models, validation).persist(StorageLevel.MEMORY_AND_DISK)
            scores += [(m.params["smoothing"], float(metric(predicted.where(F.col("model") == i)))) for i, m in enumerate(models)]
            predicted.unpersist()
        chosen = max(scores, key=lambda s: s[1])[0]
        final = fit_text_model(rows, seg, smoothing=chosen, **params)
    finally:
        rows.unpersist()
    table = spark.createDataFrame(
        [(a, f, a == chosen) for a, f in scores], "smoothing double, validation_weighted_f1 double, chosen boolean"
    )
    return TuningResult(table, chosen, final)


def tune_smoothing(spark: SparkSession, folder: str, grid=DEFAULT_GRID) -> DataFrame:
    """Validation weighted F1 per smoothing value, with the chosen one marked.

    The model refitted with it is saved as ``models/smoothed_text_model``.
    """
    seg = inputs.segmenter(spark, folder)
    rows = corpus_rows(spark, folder, seg)
    tuned = tune_smoothing_on(rows.where(F.col("side") == "train"), seg, grid)
    tuned.model.save(output_path(spark, folder, "models", "smoothed_text_model"))
    return tuned.scores


AUDIT_SCHEMA = "file_name string, line_no bigint, label int, predicted_label int, segmented string"


def tune_train_and_audit_run(spark: SparkSession, folder: str, grid=DEFAULT_GRID):
    """Tune, refit, save the text model and export the held-out disagreements.

    Returns ``(audit rows, saved model path, held-out figures)``.
    """
    seg = inputs.segmenter(spark, folder)
    rows = corpus_rows(spark, folder, seg)
    tuned = tune_smoothing_on(rows.where(F.col("side") == "train"), seg, grid)
    model_path = output_path(spark, folder, "models", "tuned_text_model")
    tuned.model.save(model_path)
    base = fresh_path(spark, folder, "exports", "tuned_audit")
    pred = tuned.model.predict_words(rows.where(F.col("side") == "test"))
    # Written once: the export and the figures both read it.
    pred.select(*KEY, "label", "predicted_label", "segmented").write.parquet(f"{base}/predictions")
    pred = spark.read.parquet(f"{base}/predictions")
    write_results(pred.where(~F.coalesce(F.col("label") == F.col("predicted_label"), F.lit(False))), f"{base}/flagged")
    summary(pred).withColumn("smoothing", F.lit(tuned.chosen)).write.parquet(f"{base}/figures")
    return read_results(spark, f"{base}/flagged", AUDIT_SCHEMA), model_path, spark.read.parquet(f"{base}/figures")


def tune_train_and_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tune_train_and_audit_run(spark, folder)[0]


def train_and_evaluate_stepwise(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy with IDF fitted on training rows and with IDF fitted on all rows."""
    seg = inputs.segmenter(spark, folder)
    rows = hashing_tf(corpus_rows(spark, folder, seg), "words", "tf").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where(F.col("side") == "train")
        test = rows.where(F.col("side") == "test")
        results = []
        for scope, idf_rows in (("train", train), ("all", rows)):
            idf = fit_idf_model(idf_rows, "tf", "features")
            clf = fit_bare_classifier(idf.transform(train), "features", "label")
            clf.save(output_path(spark, folder, "models", f"stepwise_{scope}"))
            acc = accuracy(clf.predict(idf.transform(test), "features")).collect()[0]
            results.append((scope, int(acc["rows"]), float(acc["accuracy"])))
    finally:
        rows.unpersist()
    return spark.createDataFrame(results, "idf_scope string, test_rows bigint, accuracy double")


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved corpus model and measure it on the label-first corpus files."""
    cm = fit_corpus_model(spark, folder)
    path = output_path(spark, folder, "models", "evaluated_text_model")
    cm.model.save(path)
    loaded = TextCategoryModel.load(spark, path)
    lines = lines_under(inputs.corpus_lines(spark, folder), LABEL_FIRST_FOLDER, AL_FOLDER)
    pred = loaded.transform(parse_label_first(lines), "text")
    return summary(pred).select("rows", "accuracy", "weighted_f1", "majority_rate")


SCORE_SCHEMA = "file_name string, line_no bigint, product_id string, predicted_label int, segmented string"


def score_with_saved_model(spark: SparkSession, folder: str, label: int = 2, model_path: str | None = None) -> DataFrame:
    """Load the tuned text model and keep raw incoming rows predicted as ``label``.

    The model is the one at ``model_path``, or else the one that the
    tune-train-audit job saves; features use the IDF saved with it.  Results are exported as a CSV folder that is never
    overwritten.
    """
    if model_path is None:
        _, model_path, _ = tune_train_and_audit_run(spark, folder)
    model = TextCategoryModel.load(spark, model_path)
    scored = model.transform(raw_score_rows(spark, folder), "text")
    kept = scored.where(F.col("predicted_label") == F.lit(label)).select(
        *KEY, "product_id", "predicted_label", "segmented"
    )
    export = fresh_path(spark, folder, "exports", "scored_class")
    write_results(kept, export)
    return read_results(spark, export, SCORE_SCHEMA)


BATCH_SCHEMA = "file_name string, line_no bigint, product_id string, predicted_label int, text string"


def score_with_batch_idf(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score pre-segmented text with the saved bare classifier and an IDF fitted on the batch.

    A prediction depends on the rest of the batch: that is the behaviour of
    scoring with a bare classifier, kept on purpose.  Without a ``model_path``,
    a classifier is first trained on the corpus and saved.
    """
    if model_path is None:
        model_path = output_path(spark, folder, "models", "batch_classifier")
        fit_corpus_model(spark, folder).model.classifier.save(model_path)
    clf = BareClassifier.load(spark, model_path)
    rows = parse_unlabeled(lines_under(inputs.score_lines(spark, folder), inputs.SEGMENTED_SCORE_FOLDER))
    tf = hashing_tf(rows.withColumn("words", whitespace_words("text")), "words", "tf",
                    clf.model.numFeatures)
    batch_idf = fit_idf_model(tf, "tf", "features")
    pred = clf.predict(batch_idf.transform(tf), "features").select(
        *KEY, "product_id", "predicted_label", "text"
    )
    export = fresh_path(spark, folder, "exports", "batch_idf_scores")
    write_results(pred, export)
    return read_results(spark, export, BATCH_SCHEMA)


def score_catalog_exports(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Categorise every accepted catalog line with the saved corpus text model.

    The batch twin of the streaming categoriser: each line with tokens gets a
    predicted leaf label and its probability, beside its recorded leaf code
    and whether it is categorised.  Without a ``model_path``, the model is
    first trained on the corpus and saved.
    """
    if model_path is None:
        model_path = output_path(spark, folder, "models", "catalog_scoring_model")
        fit_corpus_model(spark, folder).model.save(model_path)
    model = TextCategoryModel.load(spark, model_path)
    return categorize_lines(inputs.catalog_lines(spark, folder), inputs.taxonomy(spark, folder), model)
