"""Filtering web addresses by rules and by a classifier on how they are written.

The classifier is a gradient-boosted ensemble of trees on lexical features:
length, path depth, shares of digits and hyphens, character entropy, number of
parameters, and how often labelled addresses under the same host suffixes were
unwanted.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["length", "depth", "digits", "hyphens", "entropy", "host_entropy", "parameters", "labels", "longest", "rate_2", "rate_3", "rate_host"]


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits, or null.

    A rule fits its host and every subdomain, for paths that start with its own.
    """
    fits = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        under = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(under & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.split(text, "")
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.filter(chars, lambda c: c != "")), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))


def lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``_host`` and the features that need the address alone; null counts as empty."""
    text, host = F.coalesce(F.col(url), F.lit("")), F.col("_host")
    n = F.greatest(F.length(text), F.lit(1))
    only = lambda drop: F.length(F.regexp_replace(text, drop, ""))
    return pages.withColumn("_host", host_of(F.col(url))).select(
        "*",
        F.length(text).cast("double").alias("length"),
        only("[^/]").cast("double").alias("depth"),
        (only("[^0-9]") / n).alias("digits"),
        F.length(F.regexp_replace(host, "[^-]", "")).cast("double").alias("hyphens"),
        _entropy(text).alias("entropy"),
        _entropy(host).alias("host_entropy"),
        only("[^=]").cast("double").alias("parameters"),
        F.size(F.split(host, r"\.")).cast("double").alias("labels"),
        F.array_max(F.transform(F.split(host, r"\."), lambda x: F.length(x))).cast("double").alias("longest"),
    )


class UrlClassifier:
    """Suffix rates and boosted trees, both from labelled addresses."""

    def __init__(self, rates: DataFrame, base: float, trees: PipelineModel | None):
        self.rates, self.base, self.trees = rates, base, trees

    @classmethod
    def fit(cls, labelled: DataFrame, url: str = "url", label: str = "label", most: int = 20_000, seed: int = 7) -> "UrlClassifier":
        """Train on at most ``most`` different addresses of each label, chosen by a hash of the address.

        Half of them give the rates of unwanted addresses by host suffix, the
        other half trains the trees, so no address is rated by its own label.
        ``label`` is 1 for unwanted.  Without rows to train the trees on, every
        address gets the share of unwanted ones, or 0.5.
        """
        rows = labelled.where(F.col(url).isNotNull() & F.col(label).isNotNull()).select(F.col(url).alias("url"), F.col(label).cast("double").alias("label"))
        order = F.xxhash64(F.lit(seed), "url")
        picked = [rows.where(F.col("label") == v).distinct().orderBy(order, "url").limit(most) for v in (0.0, 1.0)]
        sample = picked[0].unionByName(picked[1]).withColumn("half", F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(2))).persist()
        rated = lexical_features(sample.where("half = 0"))
        base = rated.agg(F.avg("label")).first()[0]
        base = 0.5 if base is None else float(base)
        rates = (
            rated.select("label", F.explode(F.array_distinct(F.array(*_suffixes(F.col("_host"))))).alias("suffix"))
            .groupBy("suffix")
            .agg(((F.sum("label") + 2 * base) / (F.count(F.lit(1)) + 2)).alias("rate"))
            .persist()
        )
        model = cls(rates, base, None)
        train = model.features(sample.where("half = 1"))
        if train.isEmpty():
            return model
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=12, maxDepth=4, seed=seed)
        model.trees = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(train)
        sample.unpersist()
        return model

    def features(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Lexical features and suffix rates.  The rates come from the bounded sample, so they may be broadcast."""
        rows = lexical_features(pages, url)
        for name, suffix in zip(("rate_2", "rate_3", "rate_host"), _suffixes(F.col("_host"))):
            rate = self.rates.select(F.col("suffix").alias("_suffix"), F.col("rate").alias(name))
            rows = rows.withColumn("_of", suffix).join(F.broadcast(rate), F.col("_of") == F.col("_suffix"), "left").drop("_of", "_suffix")
        return rows.fillna(self.base, ["rate_2", "rate_3", "rate_host"])

    def unwanted(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add ``_unwanted``, the probability of an unwanted address."""
        if self.trees is None:
            return pages.withColumn("_unwanted", F.lit(self.base))
        # Rows travel as one value, so their columns may be named like features.
        rows = pages.select(F.struct(*pages.columns).alias("_page"), F.col(url).alias("_url"))
        return self.trees.transform(self.features(rows, "_url")).select("_page.*", F.element_at(vector_to_array("probability"), 2).alias("_unwanted"))


def _suffixes(host: Column) -> list[Column]:
    """The last two and three labels of a host, and the whole host."""
    return [F.substring_index(host, ".", -2), F.substring_index(host, ".", -3), host]
