"""Evaluation of predictions: accuracy, confusion matrix, per-class and weighted F1.

Everything derives from one aggregation, rows per (label, predicted_label),
which Spark computes with map-side partial counts.  The confusion table has
at most classes-squared rows, so the per-class arithmetic is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_div(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_matrix(pred: DataFrame, label_col: str = "label", predicted_col: str = "predicted_label") -> DataFrame:
    """``label, predicted_label, rows`` for every pair that occurs."""
    return pred.groupBy(F.col(label_col).alias("label"), F.col(predicted_col).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def accuracy(pred: DataFrame, label_col: str = "label", predicted_col: str = "predicted_label") -> DataFrame:
    """One row: ``rows, correct, accuracy``."""
    correct = F.coalesce(F.col(label_col) == F.col(predicted_col), F.lit(False))
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(correct, 1).otherwise(0)).cast("bigint").alias("correct"),
    ).select("rows", F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
             _safe_div(F.col("correct"), F.col("rows")).alias("accuracy"))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Support, predicted count, true positives, precision, recall and F1 per label.

    The table is read once, so predictions behind it are made once.
    """
    none, rows = F.lit(0).cast("bigint"), F.col("rows")
    hits = F.when(F.col("label") == F.col("predicted_label"), rows).otherwise(none)

    def side(label: str, support: Column, predicted: Column, hits: Column) -> Column:
        # Null equals no label, so rows without a label and without a prediction stay apart.
        missing = F.when(F.col(label).isNull(), F.lit(label)).alias("missing")
        return F.struct(F.col(label).alias("label"), missing, support.alias("support"), predicted.alias("predicted"), hits.alias("hits"))

    sides = confusion.select(F.inline(F.array(side("label", rows, none, hits), side("predicted_label", none, rows, none))))
    out = sides.groupBy("label", "missing").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("hits").alias("true_positives")
    ).drop("missing")
    precision = _safe_div(F.col("true_positives"), F.col("predicted"))
    recall = _safe_div(F.col("true_positives"), F.col("support"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    return out.withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def weighted_f1(confusion: DataFrame) -> DataFrame:
    """One row: support-weighted F1; predicted-only labels add nothing."""
    return summary_from_confusion(confusion).select("weighted_f1")


def summary_from_confusion(confusion: DataFrame) -> DataFrame:
    """One row: ``rows, correct, accuracy, weighted_f1, majority_rate``.

    A single aggregation over the per-class table (one row per label).
    """
    pcm = per_class_metrics(confusion)
    total = F.sum("support")
    return pcm.agg(
        total.cast("bigint").alias("rows"),
        F.sum("true_positives").cast("bigint").alias("correct"),
        _safe_div(F.sum("true_positives"), total).alias("accuracy"),
        _safe_div(F.sum(F.col("support") * F.col("f1")), total).alias("weighted_f1"),
        _safe_div(F.max("support"), total).alias("majority_rate"),
    )


def summary(pred: DataFrame, label_col: str = "label", predicted_col: str = "predicted_label") -> DataFrame:
    """One row of evaluation figures for a table of predictions."""
    return summary_from_confusion(confusion_matrix(pred, label_col, predicted_col))


def majority_rate(pred: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: the largest share of rows held by one label."""
    per_label = pred.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    return per_label.agg(_safe_div(F.max("n"), F.sum("n")).alias("majority_rate"))
