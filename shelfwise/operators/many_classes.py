"""Naive Bayes among thousands of classes, such as all leaf categories of a catalog.

A dense model holds a number for every class and bucket.  Most classes never had
most buckets, though, and all of those weigh the same.  So a score is made of the
class's prior and total and of a gain for each bucket that the class did have.
Scores and probabilities equal those of the dense model.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.features import NUM_FEATURES, hashing_tf
from shelfwise.operators.term_counts import ALL_TEXTS, bucket_idf, weighted_terms

#: Gains that a worker holds at a time, of 12 bytes each.  More classes are scored in several passes.
GAINS_AT_ONCE = 8_000_000


def best_classes(texts: DataFrame, counts: DataFrame, smoothing: float = 1.0, num_features: int = NUM_FEATURES,
                 gains_at_once: int = GAINS_AT_ONCE) -> DataFrame:
    """``id, label, probability``: the likeliest class of each text; ties go to the smallest label.

    ``texts`` has ``words`` and a unique ``id``.  ``counts`` are the term counts of the
    training texts (see :mod:`shelfwise.operators.term_counts`), with labels of any
    type.  Without training texts there are no classes, and the result is empty.
    Both are read several times, so store them first.
    """
    spark = texts.sparkSession
    sizes = counts.where(F.col("bucket") == ALL_TEXTS).groupBy("label").agg(F.sum("df").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    idf = bucket_idf(counts, total)
    weights = weighted_terms(counts, idf).checkpoint()
    sums = weights.groupBy("label").agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("gains"))
    # One row for each class.
    classes = sorted(sizes.join(sums, "label", "left").na.fill(0).collect(), key=lambda c: c.label)
    ends = np.cumsum([c.gains for c in classes])
    known = idf.toArrow()
    idf_of_bucket = np.full(num_features, np.log(total + 1.0))
    idf_of_bucket[known["bucket"].to_numpy()] = known["idf"].to_numpy()
    vectors = hashing_tf(texts.select("id", "words"), "words", "_tf", num_features).select("id", F.unwrap_udt("_tf").alias("tf"))
    label_type = counts.schema["label"].dataType
    scored = spark.createDataFrame([], "id string, score double, others double").withColumn("label", F.lit(None).cast(label_type))
    for _, some in groupby(range(len(classes)), lambda i: (ends[i] - 1) // gains_at_once):
        some = [classes[i] for i in some]
        names = spark.createDataFrame([(c.label, i) for i, c in enumerate(some)], f"label {label_type.simpleString()}, class int")
        gains = weights.join(F.broadcast(names), "label").select("bucket", "class", F.log(F.col("w") / smoothing + 1).alias("gain"))
        gains = gains.toArrow().sort_by([("bucket", "ascending"), ("class", "ascending")])
        shared = spark.sparkContext.broadcast((
            idf_of_bucket,
            np.searchsorted(gains["bucket"].to_numpy(), np.arange(num_features + 1)),
            gains["class"].to_numpy(),
            gains["gain"].to_numpy().astype(np.float64),
            np.log([(c.n + smoothing) / (total + len(classes) * smoothing) for c in some]),
            np.log([c.w / smoothing + num_features for c in some]),
        ))
        best = vectors.select("id", _scorer(shared)("tf.indices", "tf.values").alias("best")).select("id", "best.*")
        found = best.join(F.broadcast(names), "class").select("id", "score", "others", "label").checkpoint()
        shared.destroy()
        scored = scored.unionByName(found)
    # One row for each text and pass.
    top = F.min(F.struct((-F.col("score")).alias("cost"), "label")).alias("top")
    passes = F.collect_list(F.struct("score", "others")).alias("passes")
    share = F.aggregate("passes", F.lit(0.0), lambda a, p: a + p["others"] * F.exp(p["score"] + F.col("top.cost")))
    return scored.groupBy("id").agg(top, passes).select("id", "top.label", (1 / share).alias("probability"))


def _scorer(shared):
    """Best class of a text, its score, and the sum of all classes' likelihoods as multiples of the best one's."""

    @F.pandas_udf("class int, score double, others double")
    def score(buckets: pd.Series, counts: pd.Series) -> pd.DataFrame:
        idf, starts, classes, gains, priors, totals = shared.value
        rows = []
        for b, n in zip(buckets, counts):
            b = np.asarray(b, np.int64)
            x = np.asarray(n, np.float64) * idf[b]
            sizes = starts[b + 1] - starts[b]
            at = np.arange(sizes.sum()) + np.repeat(starts[b] - np.cumsum(sizes) + sizes, sizes)
            scores = priors - x.sum() * totals + np.bincount(classes[at], np.repeat(x, sizes) * gains[at], len(priors))
            best = int(scores.argmax())
            rows.append((best, scores[best], np.exp(scores - scores[best]).sum()))
        return pd.DataFrame(rows, columns=["class", "score", "others"])

    return score
