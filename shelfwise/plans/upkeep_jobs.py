"""Keeping models current: learn from new exports, and replace a serving model only by a better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.bayes import TextCategoryModel, models_of_counts, naive_bayes_table
from shelfwise.operators.catalog import leaf_corpus
from shelfwise.operators.features import keyed_side
from shelfwise.operators.metrics import summary
from shelfwise.operators.segment import Segmenter
from shelfwise.operators.term_counts import COUNT_COLUMNS, add_counts, count_terms, count_text_terms
from shelfwise.plans import inputs
from shelfwise.plans.catalog_jobs import leaf_training_corpus
from shelfwise.plans.corpus_jobs import corpus_rows
from shelfwise.plans.workspace import fresh_path
from shelfwise.sources.catalog import parse_catalog
from shelfwise.sources.corpus import parse_labeled
from shelfwise.sources.serving import serve_model, serving_model
from shelfwise.sources.sinks import read_text, write_labeled
from shelfwise.sources.versions import current_version, store_version

#: A weighted F1 must be higher by more than this for a model to be better.
GAIN = 1e-9


def save_with_counts(counts: DataFrame, segmenter: Segmenter, path: str) -> TextCategoryModel:
    """Make a model from term counts and save it with them, so that more can be added later."""
    counts.select(*COUNT_COLUMNS).write.parquet(f"{path}/counts")
    [model] = models_of_counts(counts.sparkSession.read.parquet(f"{path}/counts"), segmenter)
    model.save(path)
    return model


def promote_if_better(spark: SparkSession, serving_log: str, new_rows: DataFrame, test_rows: DataFrame, candidate_path: str) -> DataFrame:
    """Add ``new_rows`` (text, label) to what the serving model learned, and serve the result if it is better.

    Both models predict ``test_rows`` (words, label).  The candidate is saved at
    ``candidate_path`` in any case, with the serving model's dictionary.  Returns
    one row per model: ``model, train_rows, test_rows, accuracy, weighted_f1, serving``.
    """
    path = serving_model(spark, serving_log)
    current = TextCategoryModel.load(spark, path)
    learned = spark.read.parquet(f"{path}/counts").unionByName(count_text_terms(new_rows, current.segmenter))
    candidate = save_with_counts(add_counts(learned), current.segmenter, candidate_path)
    test_rows = test_rows.select("words", "label").checkpoint()
    figures = [summary(m.predict_words(test_rows)).first() for m in (current, candidate)]
    better = (figures[1].weighted_f1 or 0) > (figures[0].weighted_f1 or 0) + GAIN
    if better:
        serve_model(spark, serving_log, candidate_path)
    rows = [
        (name, m.params["texts"], f["rows"] or 0, f.accuracy, f.weighted_f1, serves)
        for name, m, f, serves in zip(("current", "candidate"), (current, candidate), figures, (not better, better))
    ]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, serving boolean")


def promote_retrained_model(spark: SparkSession, folder: str, serving_log: str | None = None) -> DataFrame:
    """Retrain the serving corpus model with the catalog added, and keep the better of both.

    Without a ``serving_log``, a corpus model is trained, saved and served first.
    Catalog texts on the test side of the corpus split are left out, so that no
    tested text is trained on.
    """
    base = fresh_path(spark, folder, "models", "promotion")
    rows = corpus_rows(spark, folder, inputs.segmenter(spark, folder))
    if serving_log is None:
        serving_log = f"{base}/serving"
        save_with_counts(count_terms(rows.where(F.col("side") == "train")), inputs.segmenter(spark, folder), f"{base}/current")
        serve_model(spark, serving_log, f"{base}/current")
    write_labeled(leaf_training_corpus(spark, folder), f"{base}/catalog_corpus")
    catalog = parse_labeled(read_text(spark, f"{base}/catalog_corpus")).where(keyed_side("text") == "train")
    return promote_if_better(spark, serving_log, catalog, rows.where(F.col("side") == "test"), f"{base}/candidate")


def learn_catalog_files(lines: DataFrame, taxonomy: DataFrame, segmenter: Segmenter, path: str) -> DataFrame:
    """Add export files to the catalog model kept at ``path``, and return the term counts of all files so far.

    ``path`` keeps the summed counts with the names of the files in them, and a
    saved model ready for scoring, once there is a labelled line.  Files that are
    in the counts already are skipped, so adding one again changes nothing, and
    lines of earlier files are not needed again.
    """
    spark = lines.sparkSession
    known = current_version(spark, f"{path}/learned")
    if known is None:
        known = spark.createDataFrame([], "file_name string, label int, bucket int, tf double, df bigint")
    lines = lines.join(known.select("file_name").where("file_name is not null"), "file_name", "left_anti")
    new = count_text_terms(leaf_corpus(parse_catalog(lines), taxonomy), segmenter)
    counts = add_counts(known.where("file_name is null").select(*COUNT_COLUMNS).unionByName(new))
    # Rows that name a file hold no counts: also files without a labelled line are read once only.
    files = known.where("file_name is not null").select("file_name").unionByName(lines.select("file_name").distinct())
    learned = store_version(counts.unionByName(files, allowMissingColumns=True), f"{path}/learned")
    counts = learned.where("file_name is null").select(*COUNT_COLUMNS)
    if not counts.isEmpty():
        [model] = models_of_counts(counts, segmenter)
        model.save(f"{path}/model")
    return counts


def update_catalog_model(spark: SparkSession, folder: str, path: str | None = None, groups: int = 3) -> DataFrame:
    """The catalog model after all export files, added in ``groups`` batches as if they arrived over time.

    ``path`` keeps what was learned; by default, a new folder for each run.
    """
    path = path or fresh_path(spark, folder, "models", "catalog")
    lines, taxonomy, seg = inputs.catalog_lines(spark, folder), inputs.taxonomy(spark, folder), inputs.segmenter(spark, folder)
    for i in range(groups):
        counts = learn_catalog_files(lines.where(F.pmod(F.xxhash64("file_name"), F.lit(groups)) == i), taxonomy, seg, path)
    return naive_bayes_table(counts)
