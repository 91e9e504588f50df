"""Choosing training text by importance resampling.

Two models give the chance of every hashed word and pair of words: one of the
text one would like to have, one of all text.  The ratio of the two is a
document's weight.  Adding Gumbel noise to the log weights and taking the
largest draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.words import mixed, slices, word_codes

BUCKETS = 1 << 16


def hashed_grams(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbours, and the text that each is of."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    pairs = mixed(codes[:-1] + np.uint64(1)) + codes[1:]
    same = text[:-1] == text[1:]
    grams = np.concatenate([codes, mixed(pairs[same])]) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate([text, text[:-1][same]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            grams, text = hashed_grams(*word_codes(part.column("text"), plain=False))
            wanted = part.column("wanted").to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(grams, minlength=BUCKETS)
            counts[1] += np.bincount(grams[wanted[text]], minlength=BUCKETS)
    some = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])], names=["bucket", "n", "target"])


def log_ratios(docs: DataFrame, wanted: Column, text: str = "text") -> np.ndarray:
    """Per bucket, the log of its share in the wanted texts over that in all texts.

    All documents are counted; the driver gets one row per bucket.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(wanted, F.lit(False)).alias("wanted"))
    counts = rows.mapInArrow(_count, "bucket long, n long, target long").groupBy("bucket").agg(F.sum("n"), F.sum("target"))
    n, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, every, some in counts.collect():
        n[bucket] += every
        target[bucket] += some
    return np.log(target / target.sum()) - np.log(n / n.sum())


def weigh(ratios: np.ndarray):
    """A column function: the sum of the log ratios of a text's words and pairs."""

    @F.pandas_udf("double")
    def weight(texts):
        import pandas as pd

        parts = []
        for part in slices(pa.record_batch([pa.array(texts, pa.string())], names=["text"]), "text"):
            grams, text = hashed_grams(*word_codes(part.column("text"), plain=False))
            parts.append(np.bincount(text, ratios[grams], minlength=part.num_rows))
        return pd.Series(np.concatenate(parts or [np.zeros(0)]))

    return weight


def resample(
    docs: DataFrame, wanted: Column, share: float, key: str = "doc_id", text: str = "text", seed: int = 5
) -> DataFrame:
    """``key, log_weight, drawn_at``: the ``share`` of documents that importance resampling draws.

    ``wanted`` marks the rows whose text is as wanted; null counts as no.
    ``drawn_at`` is the log weight with its noise, by which the largest are
    drawn.  The noise depends on key and text only, so reruns agree and repeated rows share
    their fate; rows equal at the limit are all drawn.  Null and empty texts
    weigh 0 in the log, like text that is as common in both models.
    """
    weight = weigh(log_ratios(docs, wanted, text))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(key), weight(F.coalesce(F.col(text), F.lit(""))).alias("log_weight"), (-F.log(-F.log(uniform))).alias("_noise"))
    rows = stored(rows.select(key, "log_weight", (F.col("log_weight") + F.col("_noise")).alias("drawn_at")), "weights")
    limit = nth_largest(rows, "drawn_at", round(share * rows.count()))
    return rows.where(F.col("drawn_at") >= limit)


def nth_largest(rows: DataFrame, value: str, n: int, bins: int = 1000) -> float:
    """The ``n``-th largest value, found by counting in ever narrower bins."""
    if n < 1:
        return float("inf")
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low is not None and low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        inside = rows.where(F.col(value).between(low, high)).groupBy(at.alias("bin"))
        found = sorted(inside.agg(F.count(F.lit(1)), F.min(value), F.max(value)).collect(), reverse=True)
        for _, count, least, most in found:
            if n <= count:
                break
            n -= count
        if (least, most) == (low, high):
            return low
        low, high = least, most
    return float("-inf") if low is None else low
