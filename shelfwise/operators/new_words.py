"""Words that texts use and a dictionary lacks.

A string of Han characters is taken for a word if its parts stand together far
more often than chance would have it (cohesion), and if many different
characters stand before and after it (freedom).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 6


def count_strings(texts: DataFrame, longest: int, col: str = "text") -> DataFrame:
    """``term, n``: how often each string of up to ``longest`` Han characters occurs, overlapping places included.

    Each place sends only the longest string that starts there.  Shorter ones are
    the beginnings of these, and are counted from the distinct ones.
    """
    from_each_place = F.regexp_extract_all(col, F.lit(rf"(?=(\p{{IsHan}}{{1,{longest}}}))"), F.lit(1))
    strings = texts.select(F.explode(from_each_place).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    beginnings = F.transform(F.sequence(F.lit(1), F.char_length("term")), lambda size: F.substring("term", F.lit(1), size))
    return strings.select("n", F.explode(beginnings).alias("term")).groupBy("term").agg(F.sum("n").alias("n"))


def _entropy_parts(strings: DataFrame, term: Column, name: str) -> DataFrame:
    """Sum of k ln k over the neighbours of each string, which occur k times beside it.

    Neighbours that occur once, as text edges and other characters do, add nothing.
    """
    return strings.where("n > 1").groupBy(term.alias("term")).agg(F.sum(F.col("n") * F.log("n")).alias(name))


def discover_words(texts: DataFrame, known: DataFrame, min_occurrences: int = 5, min_cohesion: float = 10.0,
                   min_freedom: float = 1.0, longest: int = LONGEST) -> DataFrame:
    """``term, occurrences, cohesion, freedom`` of strings that are words but no ``term`` of ``known``.

    Cohesion is the smallest N n(s) / (n(a) n(b)) over all cuts of a string s into a
    and b, where n counts occurrences and N is the number of Han characters.  Freedom
    is the smaller entropy of the characters before and after s, where each text edge
    and each other character counts as a new one.  Texts are used as they are, so
    normalise them like the dictionary; null and empty ones have no strings.
    """
    size = F.char_length("term")
    # Strings that occur once are most of all; they matter only to the number of characters.
    strings = count_strings(texts, longest + 1).where((F.col("n") >= min(2, min_occurrences)) | (size == 1)).checkpoint()
    total = strings.where(size == 1).agg(F.sum("n")).first()[0] or 0
    longer = strings.where(size > 2)
    after = _entropy_parts(longer, F.expr("left(term, char_length(term) - 1)"), "after")
    before = _entropy_parts(longer, F.expr("substring(term, 2)"), "before")
    found = strings.where((size >= 2) & (size <= longest) & (F.col("n") >= min_occurrences)).join(known.select("term"), "term", "left_anti")
    shared = F.greatest(F.coalesce("after", F.lit(0.0)), F.coalesce("before", F.lit(0.0)))
    found = found.join(after, "term", "left").join(before, "term", "left").withColumn("freedom", F.log("n") - shared / F.col("n"))
    # Few strings have many neighbours, so the cuts are left for these.
    free = found.where(F.col("freedom") >= min_freedom).select("term", "n", "freedom")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", F.expr("left(term, cut)").alias("first"), F.expr("substring(term, cut + 1)").alias("second"))
    for part in ("first", "second"):
        cuts = cuts.join(strings.select(F.col("term").alias(part), F.col("n").alias(f"{part}_n")), part)
    cohesion = F.min(F.lit(float(total)) * F.col("n") / (F.col("first_n").cast("double") * F.col("second_n")))
    words = cuts.groupBy("term", F.col("n").alias("occurrences"), "freedom").agg(cohesion.alias("cohesion"))
    return words.where(F.col("cohesion") >= min_cohesion).select("term", "occurrences", "cohesion", "freedom")
