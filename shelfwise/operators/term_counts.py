"""Term counts that a naive Bayes model needs, in a table that can be added up.

Each row counts one hash bucket within one label: ``tf`` is how often its words
occur, ``df`` in how many texts.  The row of bucket ``ALL_TEXTS`` holds the label's
number of texts.  All of these are whole numbers, so counts of parts of a corpus
add up exactly to those of the whole, in any order, and a model made from them
equals one made from the texts.  IDF weights are applied last, as they depend on
all parts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.features import NUM_FEATURES, hashing_tf, vector_entries
from shelfwise.operators.segment import Segmenter

ALL_TEXTS = -1
COUNT_COLUMNS = ["label", "bucket", "tf", "df"]


def count_terms(texts: DataFrame, by: Sequence[str] = (), num_features: int = NUM_FEATURES) -> DataFrame:
    """``*by, label, bucket, tf, df`` of rows with ``words`` and ``label``, in one pass and one shuffle."""
    tf = hashing_tf(texts.select(*by, "label", "words"), "words", "_tf", num_features)
    text = F.array(F.struct(F.lit(ALL_TEXTS).alias("bucket"), F.lit(0.0).alias("value")))
    entries = tf.select(*by, "label", F.inline(F.concat(vector_entries("_tf"), text)))
    return entries.groupBy(*by, "label", "bucket").agg(F.sum("value").alias("tf"), F.count(F.lit(1)).alias("df"))


def count_text_terms(texts: DataFrame, segmenter: Segmenter, by: Sequence[str] = (), num_features: int = NUM_FEATURES) -> DataFrame:
    """The counts of :func:`count_terms` for rows with ``text`` and ``label``; texts without tokens don't count.

    Tokens are counted where they are made, so that only numbers leave the Python workers.
    """
    entries = texts.select(*by, "label", F.inline(_bucket_counts(num_features)(segmenter.tokens("text"))))
    return entries.groupBy(*by, "label", "bucket").agg(F.sum("value").alias("tf"), F.count(F.lit(1)).alias("df"))


def _bucket_counts(num_features: int):
    """Each text's words by bucket, as ``HashingTF`` has them, and one entry of ``ALL_TEXTS`` if it has tokens."""

    def mixed(k: np.ndarray) -> np.ndarray:
        k = k * np.uint32(0xCC9E2D51)
        return (k << 15 | k >> 17) * np.uint32(0x1B873593)

    def buckets(words: pa.StringArray) -> np.ndarray:
        # 32-bit MurmurHash3 with seed 42, four bytes of all words at a time.
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer("".join(words.to_pylist()).encode() + bytes(4), np.uint8).astype(np.uint32)
        fours = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        start = np.cumsum(sizes) - sizes
        h = np.full(len(sizes), 42, np.uint32)
        done, some = 0, np.flatnonzero(sizes >= 4)
        while len(some):
            k = h[some] ^ mixed(fours[start[some] + done])
            h[some] = (k << 13 | k >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
            done += 4
            some = some[sizes[some] >= done + 4]
        rest = sizes & 3
        h ^= mixed(fours[start + sizes - rest] & ((1 << 8 * rest) - 1).astype(np.uint32))
        h ^= sizes.astype(np.uint32)
        h = (h ^ h >> 16) * np.uint32(0x85EBCA6B)
        h = (h ^ h >> 13) * np.uint32(0xC2B2AE35)
        return (h ^ h >> 16).view(np.int32).astype(np.int64) % num_features

    @F.arrow_udf("array<struct<bucket: int, value: double>>")
    def count(tokens: pa.Array) -> pa.Array:
        ends, texts = tokens.offsets.to_numpy(), len(tokens)
        known = tokens.values.dictionary_encode()
        token, text = known.indices.to_numpy(), np.repeat(np.arange(texts), np.diff(ends))
        # A token that holds white space is several words.
        words = pc.split_pattern_regex(known.dictionary, "[ \t\n\x0b\f\r]")
        first, found = words.offsets.to_numpy(), buckets(words.values)
        sizes = np.diff(first)[token]
        at = np.arange(sizes.sum()) + np.repeat(first[token] - np.cumsum(sizes) + sizes, sizes)
        # Entries are numbered by text and bucket; the text's own one comes first.
        room = num_features + 1
        entries = np.concatenate([np.unique(text) * room, np.repeat(text, sizes) * room + found[at] + 1])
        entries, times = np.unique(entries, return_counts=True)
        # The text's own entry has no words.
        bucket = entries % room - 1
        values = np.where(bucket < 0, 0.0, times)
        pairs = pa.StructArray.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(values)], ["bucket", "value"])
        return pa.ListArray.from_arrays(np.searchsorted(entries, np.arange(texts + 1) * room).astype(np.int32), pairs)

    return count


def add_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sums over all rows that agree in ``by``, label and bucket."""
    return counts.groupBy(*by, "label", "bucket").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))


def texts_per_label(counts: DataFrame) -> dict[int, int]:
    """Number of texts of each label, in label order."""
    rows = counts.where(F.col("bucket") == ALL_TEXTS).groupBy("label").agg(F.sum("df").alias("n")).collect()
    return {int(r.label): r.n for r in sorted(rows)}


def bucket_idf(counts: DataFrame, texts: int, min_doc_freq: int = 0) -> DataFrame:
    """``bucket, idf`` of all buckets that occur in ``texts`` texts."""
    df = counts.where(F.col("bucket") != ALL_TEXTS).groupBy("bucket").agg(F.sum("df").alias("df"))
    return df.select("bucket", F.when(F.col("df") >= min_doc_freq, idf_of(F.col("df"), texts)).otherwise(0.0).alias("idf"))


def idf_of(df: Column, texts: int) -> Column:
    return F.log(F.lit(float(texts + 1)) / (df + 1))


def weighted_terms(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``label, bucket, w``: the summed TF-IDF weight of each bucket within each label."""
    return add_counts(counts).join(idf, "bucket").select("label", "bucket", (F.col("tf") * F.col("idf")).alias("w"))
