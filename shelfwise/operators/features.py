"""Hashed term frequencies, IDF and TF-IDF weights, and the keyed split.

Words hash to one of ``num_features`` buckets with Spark ML's
``HashingTF`` (32-bit MurmurHash3 of the UTF-8 bytes, seed 42, non-negative
remainder), so no vocabulary pass is needed.  IDF is
``ln((m + 1) / (df + 1))`` over the fitted rows; a bucket never seen gets
``ln(m + 1)``.  Sparse vectors are opened with ``unwrap_udt`` when a report
needs one row per bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of, whitespace_words

NUM_FEATURES = 1 << 18
SPLIT_SEED = 1234
TRAIN_PERCENT = 70


def tokenize_words(segmented: str | Column) -> Column:
    """Words of a rendered token string: lower-cased, split at whitespace."""
    return whitespace_words(segmented)


def hashing_tf(df: DataFrame, words_col: str = "words", out_col: str = "tf",
               num_features: int = NUM_FEATURES, binary: bool = False) -> DataFrame:
    """Add a sparse vector of word counts per hash bucket."""
    return HashingTF(inputCol=words_col, outputCol=out_col, numFeatures=num_features, binary=binary).transform(df)


def word_buckets(df: DataFrame, word_col: str = "word", out_col: str = "bucket",
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the bucket of each single word, computed exactly as ``hashing_tf`` does."""
    one = df.withColumn("_one_word", F.array(F.col(word_col)))
    hashed = HashingTF(inputCol="_one_word", outputCol="_one_vec", numFeatures=num_features).transform(one)
    return hashed.withColumn(out_col, F.unwrap_udt(F.col("_one_vec"))["indices"][0]).drop("_one_word", "_one_vec")


def vector_entries(vector: str | Column, index_name: str = "bucket", value_name: str = "value") -> Column:
    """Array of ``struct(bucket, value)`` for the non-zero entries of a vector."""
    u = F.unwrap_udt(col_of(vector))
    return F.arrays_zip(u["indices"].alias(index_name), u["values"].alias(value_name))


def explode_vector(df: DataFrame, vector_col: str, keep: list[str],
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per kept columns and non-zero vector entry."""
    return (
        df.select(*keep, F.explode(vector_entries(vector_col, index_name, value_name)).alias("_e"))
        .select(*keep, F.col(f"_e.{index_name}").alias(index_name), F.col(f"_e.{value_name}").alias(value_name))
    )


def fit_idf(df: DataFrame, tf_col: str = "tf", out_col: str = "features", min_doc_freq: int = 0) -> IDFModel:
    """Fit document frequencies on ``df`` (a tree aggregate, no shuffle of rows)."""
    return IDF(inputCol=tf_col, outputCol=out_col, minDocFreq=min_doc_freq).fit(df)


def idf_table(tf_rows: DataFrame, tf_col: str = "tf", min_doc_freq: int = 0) -> DataFrame:
    """``bucket, df, idf`` for every bucket present in ``tf_rows``.

    A distributed aggregation: each row contributes its distinct buckets
    once and partial counts combine per bucket.  ``m`` is a single count.
    """
    rows = tf_rows.select(F.unwrap_udt(F.col(tf_col))["indices"].alias("idx"))
    m = rows.count()
    dfs = rows.select(F.explode("idx").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(m + 1)) / (F.col("df") + 1))
    if min_doc_freq > 0:
        idf = F.when(F.col("df") >= min_doc_freq, idf).otherwise(F.lit(0.0))
    return dfs.select(F.col("bucket").cast("int"), F.col("df").cast("bigint"), idf.alias("idf"))


def keyed_hash(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of ``md5('<seed>:' || key)`` as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_side(key: str | Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """``'train'`` or ``'test'`` from a seeded hash of the key.

    Rows with equal keys share a side, and the split depends neither on
    partitioning nor on row order.
    """
    return F.when(keyed_hash(key, seed) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str | Column, seed: int = SPLIT_SEED,
                train_percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    side = keyed_side(key, seed, train_percent)
    return df.where(side == "train"), df.where(side == "test")
