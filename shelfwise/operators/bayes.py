"""Multinomial naive Bayes category models on hashed TF-IDF features.

Spark ML's ``NaiveBayes`` predicts a class *position*, not a label value:
labels 0, 2 and 19 come back as 0, 1 and 2.  The models here therefore carry
their label list (the sorted distinct labels of the rows they were fitted
on), index labels through it before fitting, and decode predictions through
it afterwards.  Ties go to the lowest label, because positions follow label
order and the arg-max keeps the first maximum.  A label never seen in
training can never be predicted, so it always counts as a miss.

Two model kinds are saved and loaded:

* :class:`BareClassifier` - the classifier alone, applied to feature
  vectors built by the caller.
* :class:`TextCategoryModel` - segmentation dictionary, stop list, word
  hashing, IDF and classifier as one unit that takes raw text.  The
  dictionary is saved beside the Spark ML stages, so editing the source
  dictionary later never changes a saved model.

Each saved directory records its kind; loading with the wrong class fails
with a clear error.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of
from shelfwise.operators.features import NUM_FEATURES, explode_vector, tokenize_words
from shelfwise.operators.segment import Segmenter, render_tokens
from shelfwise.operators.term_counts import bucket_idf, count_terms, texts_per_label, weighted_terms
from shelfwise.sources.lexicon import STOP, WORD

BARE_KIND = "bare_classifier"
TEXT_KIND = "text_model"


def class_labels(df: DataFrame, label_col: str = "label") -> list[int]:
    """Sorted distinct labels of ``df``.

    A model holds labels x ``num_features`` doubles on the driver; with very
    many labels, a smaller ``num_features`` keeps that in memory.
    """
    return sorted(int(r[0]) for r in df.select(label_col).distinct().collect())


@dataclass
class LabelCodec:
    """Maps label values to class positions and back."""

    labels: list[int]

    def _array(self) -> Column:
        return F.array(*[F.lit(int(v)) for v in self.labels]).cast("array<int>")

    def index(self, label: str | Column) -> Column:
        """Position of the label in the label list, as a double; null if unseen."""
        pos = F.array_position(self._array(), col_of(label))
        return F.when(pos > 0, (pos - 1).cast("double"))

    def decode(self, position: str | Column) -> Column:
        return F.element_at(self._array(), col_of(position).cast("int") + 1)


def _write_metadata(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )


def read_metadata(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(f"{path}/metadata").collect()
    if not rows:
        raise ValueError(f"{path} holds no model metadata")
    return json.loads(rows[0].value)


def _check_kind(meta: dict, expected: str, path: str) -> None:
    if meta.get("kind") != expected:
        raise ValueError(
            f"{path} holds a model of kind {meta.get('kind')!r}; this loader reads {expected!r} models"
        )


def _predicted(df: DataFrame, codec: LabelCodec, index_col: str, prob_col: str) -> DataFrame:
    position = F.col(index_col).cast("int")
    return (
        df.withColumn("predicted_label", codec.decode(position))
        .withColumn("probability", F.element_at(vector_to_array(F.col(prob_col)), position + 1))
    )


@dataclass
class BareClassifier:
    """A fitted naive Bayes classifier with its label list."""

    model: NaiveBayesModel
    labels: list[int]

    @property
    def codec(self) -> LabelCodec:
        return LabelCodec(self.labels)

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``predicted_label`` and ``probability`` (of the predicted label)."""
        m = self.model.copy()
        m.setFeaturesCol(features_col)
        m.setPredictionCol("_position").setProbabilityCol("_posterior").setRawPredictionCol("_raw")
        out = _predicted(m.transform(df), self.codec, "_position", "_posterior")
        return out.drop("_position", "_posterior", "_raw")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/classifier")
        spark.createDataFrame([(v,) for v in self.labels], "label int").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/labels")
        _write_metadata(spark, path, {"kind": BARE_KIND, "labels": self.labels})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BareClassifier":
        meta = read_metadata(spark, path)
        _check_kind(meta, BARE_KIND, path)
        return cls(NaiveBayesModel.load(f"{path}/classifier"), [int(v) for v in meta["labels"]])


def fit_bare_classifier(train: DataFrame, features_col: str = "features", label_col: str = "label",
                        smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> BareClassifier:
    """Fit naive Bayes on rows carrying a feature vector and a label value."""
    rows = train.select(F.col(features_col).alias("_features"), F.col(label_col).alias("label"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    per_class = None
    try:
        labels = class_labels(rows, "label")
        indexed = rows.withColumn("_label_index", LabelCodec(labels).index("label"))
        per_class = class_sums(indexed, labels, num_features).persist(StorageLevel.MEMORY_AND_DISK)
        nb = NaiveBayes(featuresCol="_features", labelCol="_label_index", weightCol="_weight",
                        smoothing=smoothing, modelType="multinomial")
        model = nb.fit(per_class)
    finally:
        rows.unpersist()
        if per_class is not None:
            per_class.unpersist()
    return BareClassifier(model, labels)


def add_words(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``segmented`` (tokens joined by single spaces) and ``words``, from a segmenter's tokens."""
    # Tokens are in lower case already, so they are the words unless one holds white space.
    whole = (F.size(tokens_col) > 0) & ~F.array_join(tokens_col, "").rlike(r"\s")
    words = F.when(whole, F.col(tokens_col)).otherwise(tokenize_words("segmented"))
    return df.withColumn("segmented", render_tokens(tokens_col)).withColumn("words", words)


@dataclass
class TextCategoryModel:
    """Segmentation, hashing, IDF and naive Bayes fitted as one unit.

    ``features`` is a Spark ML ``PipelineModel`` reading the ``words`` column:
    ``HashingTF``, the product with each bucket's IDF, and ``NaiveBayesModel``.
    """

    segmenter: Segmenter
    features: PipelineModel
    labels: list[int]
    params: dict = field(default_factory=dict)

    @property
    def codec(self) -> LabelCodec:
        return LabelCodec(self.labels)

    @property
    def classifier(self) -> BareClassifier:
        return BareClassifier(self.features.stages[2], self.labels)

    def predict_words(self, df: DataFrame) -> DataFrame:
        """Predict rows that already carry ``words``."""
        out = self.features.transform(df)
        out = _predicted(out, self.codec, "_position", "_posterior")
        return out.drop("_tf", "_features", "_position", "_posterior", "_raw")

    def tfidf(self, df: DataFrame) -> DataFrame:
        """Rows with ``words`` plus ``tf`` and ``features`` vectors."""
        tf, idf = self.features.stages[0], self.features.stages[1]
        return idf.transform(tf.transform(df)).withColumnRenamed("_tf", "tf").withColumnRenamed(
            "_features", "features"
        )

    def segment(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Rows with at least one token, with ``tokens``, ``segmented`` and ``words``."""
        return add_words(self.segmenter.segment_nonempty(df, text_col, "tokens"))

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Segment raw text and predict; rows without tokens are dropped."""
        return self.predict_words(self.segment(df, text_col))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.features.write().overwrite().save(f"{path}/features")
        lexicon = [(t, WORD) for t in self.segmenter.words] + [(t, STOP) for t in self.segmenter.stops]
        spark.createDataFrame(lexicon, "term string, kind string").write.mode("overwrite").parquet(
            f"{path}/lexicon"
        )
        spark.createDataFrame([(v,) for v in self.labels], "label int").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/labels")
        _write_metadata(spark, path, {"kind": TEXT_KIND, "labels": self.labels, "params": self.params})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextCategoryModel":
        meta = read_metadata(spark, path)
        _check_kind(meta, TEXT_KIND, path)
        lexicon = spark.read.parquet(f"{path}/lexicon")
        segmenter = Segmenter.from_lexicon(lexicon)
        return cls(segmenter, PipelineModel.load(f"{path}/features"), [int(v) for v in meta["labels"]],
                   meta.get("params", {}))


def class_sums(features: DataFrame, labels: list[int], num_features: int, features_col: str = "_features",
               label_col: str = "_label_index") -> DataFrame:
    """One weighted row per class: weight ``n[c]`` and features ``w[c, :] / n[c]``.

    Per-class feature sums are a sparse, partially aggregated sum over
    (class, bucket), so each task ships only the buckets it saw instead of
    a dense classes x buckets buffer.  Naive Bayes fitted on these rows with
    the weights gives the same priors and likelihoods as on the raw rows:
    its sufficient statistics are exactly the weights and weighted sums.
    """
    entries = explode_vector(features, features_col, [label_col], "bucket", "x")
    sums = entries.groupBy(label_col, "bucket").agg(F.sum("x").alias("w"))
    counts = features.groupBy(label_col).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    return _class_rows(sums, counts, num_features, features_col, label_col)


def _class_rows(sums: DataFrame, counts: DataFrame, num_features: int, features_col: str, label_col: str) -> DataFrame:
    # At most num_features entries per class: bounded by the model, not the rows.
    per_class = sums.groupBy(label_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("bucket").cast("int").alias("i"), F.col("w").alias("v"))))
        .alias("_entries")
    )
    mean_vector = _mean_vector_udf(num_features)
    return counts.join(per_class, label_col, "left").select(
        label_col, "_weight", mean_vector(F.col("_entries"), F.col("_weight")).alias(features_col)
    )


def _mean_vector_udf(num_features: int):
    """Build one sparse vector per class (one call per class, not per row)."""

    def build(entries, weight):
        entries = entries or []
        return SparseVector(num_features, [e["i"] for e in entries], [e["v"] / weight for e in entries])

    return F.udf(build, VectorUDT())


def models_of_counts(counts: DataFrame, segmenter: Segmenter, smoothings: Sequence[float] = (1.0,),
                     num_features: int = NUM_FEATURES, min_doc_freq: int = 0) -> Iterator[TextCategoryModel]:
    """Naive Bayes models from term counts (see :mod:`shelfwise.operators.term_counts`), one per smoothing value.

    No text is read: IDF weights, priors and likelihoods all follow from the
    counts.  Models come one by one, as each holds a number for every class and
    bucket on the driver.
    """
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    per_class = None
    try:
        texts = texts_per_label(counts)
        labels, total = list(texts), sum(texts.values())
        found = bucket_idf(counts, total, min_doc_freq).persist(StorageLevel.MEMORY_AND_DISK)
        idf = np.full(num_features, 0.0 if min_doc_freq > 0 else np.log(total + 1.0))
        # One number for each bucket: bounded by the model.
        known = found.toArrow()
        idf[known["bucket"].to_numpy()] = known["idf"].to_numpy()
        index = LabelCodec(labels).index("label")
        sums = weighted_terms(counts, found).withColumn("_label_index", index)
        sizes = counts.sparkSession.createDataFrame([(float(i), float(n)) for i, n in enumerate(texts.values())], "_label_index double, _weight double")
        per_class = _class_rows(sums, sizes, num_features, "_features", "_label_index").persist(StorageLevel.MEMORY_AND_DISK)
        hashing = HashingTF(inputCol="words", outputCol="_tf", numFeatures=num_features)
        weights = ElementwiseProduct(inputCol="_tf", outputCol="_features", scalingVec=Vectors.dense(idf))
        nb = NaiveBayes(featuresCol="_features", labelCol="_label_index", weightCol="_weight", modelType="multinomial",
                        predictionCol="_position", probabilityCol="_posterior", rawPredictionCol="_raw")
        for a in smoothings:
            model = nb.copy().setSmoothing(float(a)).fit(per_class)
            params = {"smoothing": float(a), "num_features": num_features, "min_doc_freq": min_doc_freq, "texts": total}
            yield TextCategoryModel(segmenter, PipelineModel(stages=[hashing, weights, model]), labels, params)
        found.unpersist()
    finally:
        counts.unpersist()
        if per_class is not None:
            per_class.unpersist()


def fit_text_models(train_words: DataFrame, segmenter: Segmenter, smoothings: Sequence[float],
                    num_features: int = NUM_FEATURES, min_doc_freq: int = 0,
                    label_col: str = "label") -> Iterator[TextCategoryModel]:
    """Fit hashing, IDF and naive Bayes on rows that carry ``words``, once per smoothing value.

    The rows are read once, to count their terms.
    """
    rows = train_words.select("words", F.col(label_col).alias("label"))
    return models_of_counts(count_terms(rows, num_features=num_features), segmenter, smoothings, num_features, min_doc_freq)


def fit_text_model(train_words: DataFrame, segmenter: Segmenter, smoothing: float = 1.0, **params) -> TextCategoryModel:
    """The model of :func:`fit_text_models` for one smoothing value."""
    [model] = fit_text_models(train_words, segmenter, [smoothing], **params)
    return model


def fit_text_model_on_text(train: DataFrame, segmenter: Segmenter, text_col: str = "text",
                           label_col: str = "label", **params) -> TextCategoryModel:
    """Fit the whole unit on raw text: segment, render, split words, then fit."""
    seg = add_words(segmenter.segment_nonempty(train, text_col, "tokens"))
    return fit_text_model(seg, segmenter, label_col=label_col, **params)


def naive_bayes_table(counts: DataFrame, smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> DataFrame:
    """Model parameters as a table: ``label, bucket, log_prior, log_likelihood``.

    One row per class and bucket that occurs in any class, from term counts.
    """
    a = float(smoothing)
    texts = texts_per_label(counts)
    total = sum(texts.values())
    idf = bucket_idf(counts, total)
    w = weighted_terms(counts, idf)
    # One row per class.
    sizes = counts.sparkSession.createDataFrame(list(texts.items()), "label int, n long")
    classes = sizes.join(w.groupBy("label").agg(F.sum("w").alias("w_c")), "label", "left")
    labels = F.array(*map(F.lit, texts)).cast("array<int>")
    grid = idf.select("bucket", F.explode(labels).alias("label"))
    out = grid.join(w, ["label", "bucket"], "left").join(F.broadcast(classes), "label")
    return out.select(
        F.col("label").cast("int"),
        F.col("bucket").cast("int"),
        F.log((F.col("n") + a) / F.lit(total + len(texts) * a)).alias("log_prior"),
        F.log((F.coalesce(F.col("w"), F.lit(0.0)) + a) / (F.coalesce(F.col("w_c"), F.lit(0.0)) + num_features * a))
        .alias("log_likelihood"),
    )
