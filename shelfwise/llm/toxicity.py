"""Scoring toxicity by a weighted lexicon.

Texts are folded, so that look-alike letters and digits used as letters don't
hide a word.  An Aho-Corasick automaton finds the lexicon's word beginnings;
the longest entry at a place counts, so an exception phrase overrides the entry
that it contains.  The sum of weights is set against the length of the text.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shelfwise.llm.store import stored

#: Characters that pass for a Latin letter, and the letter: Cyrillic, Greek, digits and signs.
#: i, l and 1 look alike, so they all become i.
LOOK_ALIKE = (
    "аеорсухіјѕһԁԛԝмткв" "αεορυικτν" "0134578@$|!l",
    "aeopcyxijshdqwmtkb" "aeopuiktv" "oieastbasiii",
)


def folded(text: Column) -> Column:
    """Lower-case words with one space around each; null counts as empty."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), *LOOK_ALIKE)
    return F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}]+", " "), F.lit(" "))


def folded_phrase(text: str) -> str:
    letters = text.lower().translate(str.maketrans(*LOOK_ALIKE))
    return " " + " ".join("".join(c if c.isalpha() else " " for c in letters).split())


@dataclass
class Lexicon:
    """``weights``: folded word beginnings, each after a space; exceptions weigh 0.
    ``middle``: the weight per square root of words that scores 0.5."""

    weights: dict[str, float]
    middle: float

    def score(self, text: Column) -> Column:
        """0 to 1; 0.5 or more is toxic.  Null, empty and wordless texts score 0."""
        x = densities(self.weights)(folded(text))
        return x / (x + self.middle)


@F.pandas_udf(ArrayType(StringType()))
def beginnings(texts: pd.Series) -> pd.Series:
    """The distinct beginnings of 3 to 12 letters of each folded text's words."""
    return texts.map(lambda t: list({w[:n] for w in set(t.split()) for n in range(3, min(len(w), 12) + 1)}))


def densities(weights: dict[str, float]):
    """A column function giving each folded text's :func:`density`."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = automaton(weights)
        for texts in parts:
            yield pd.Series([density(find, t) for t in texts], dtype="float64")

    return score


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    find = ahocorasick.Automaton()
    for entry, weight in weights.items():
        find.add_word(entry, weight)
    find.make_automaton()
    return find


def density(find: ahocorasick.Automaton, text: str) -> float:
    """Weights found in a folded text, per square root of its words."""
    total = sum(weight for _, weight in find.iter_long(text)) if len(find) else 0.0
    return total / max(1, text.count(" ") - 1) ** 0.5


def pick_labelled(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 4_000, seed: int = 11
) -> DataFrame:
    """``text, label`` of at most ``most`` different texts of each label, chosen by a hash of the text.

    Labels are joined to hashes, and only the texts that are picked are fetched.
    Rows without a key, text or label aren't picked.
    """
    hashes = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(F.lit(seed), text).alias("hash"))
    known = hashes.join(labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")), "key")
    different = known.groupBy("label", "hash").agg(F.min("key").alias("key"))
    # At most twice ``most`` rows.
    picked = stored(different.where("label = 0").orderBy("hash").limit(most).unionByName(different.where("label = 1").orderBy("hash").limit(most)), "labelled-keys")
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.lit(seed), text).alias("hash"), F.col(text).alias("text"))
    return stored(rows.join(F.broadcast(picked), ["key", "hash"]).select("text", F.col("label").alias(label)), "labelled-texts")


def fit_lexicon(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    exceptions: Sequence[str] = (),
    most: int = 4_000,
    seed: int = 11,
) -> Lexicon:
    """Learn the lexicon from at most ``most`` different texts of each label, chosen by a hash of the text.

    Candidates are word beginnings of 3 to 12 letters that toxic texts have
    and others hardly do.  Those that explain most toxic texts are taken until
    each text is explained three times or only rare ones are left, so chance
    words of a single text don't enter.  ``exceptions`` are phrases that never
    count.  Without toxic texts the lexicon is empty and all texts score 0.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    by = F.xxhash64(F.lit(seed), "text")
    hashes = rows.select("toxic", by.alias("doc")).distinct().persist()
    picked = hashes.where("toxic = 0").orderBy("doc").limit(most).unionByName(hashes.where("toxic = 1").orderBy("doc").limit(most))
    sample = rows.withColumn("doc", by).join(F.broadcast(picked), ["toxic", "doc"], "left_semi").dropDuplicates(["doc"])
    sample = sample.select("toxic", "doc", folded(F.col("text")).alias("words"))
    # Few bytes but much work: without a number, Spark would leave it all to one task.
    sample = sample.repartition(4 * labelled.sparkSession.sparkContext.defaultParallelism).persist()
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    hashes.unpersist()
    terms = sample.select("toxic", "doc", F.explode(beginnings("words")).alias("term"))
    least = max(3, n.get(1, 0) // 100)
    weight = F.log((F.col("bad") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (n.get(0, 0) + 1))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = counts.where(F.col("bad") >= least).select("term", weight.alias("weight")).where("weight >= 3").persist()
    found = terms.where("toxic = 1").join(F.broadcast(counts), "term").groupBy("term", "weight").agg(F.collect_list("doc").alias("docs")).collect()
    counts.unpersist()
    weights = cover({r.term: (r.weight, set(r.docs)) for r in found}, least)
    weights = {" " + t: w for t, w in weights.items()} | {folded_phrase(e): 0.0 for e in exceptions}
    known = [(r.x, r.toxic) for r in sample.select(densities(weights)("words").alias("x"), "toxic").collect()]
    sample.unpersist()
    return Lexicon(weights, middle_of(known))


def cover(terms: dict[str, tuple[float, set]], least: int, times: int = 3) -> dict[str, float]:
    """Terms that together explain the most texts, none the beginning of another.

    A text counts until ``times`` terms explain it; a term must explain
    ``least`` such texts.  A term grows while nearly all of its texts have it
    with one more letter, so a whole word isn't cut down to a chance beginning.
    """
    chosen: dict[str, float] = {}
    seen: dict = defaultdict(int)
    longer = defaultdict(list)
    for term in terms:
        longer[term[:-1]].append(term)
    # What a term adds only shrinks, so an entry that still leads when counted anew is the best.
    queue = [(-len(docs) * weight, term) for term, (weight, docs) in terms.items()]
    heapq.heapify(queue)
    while queue:
        _, term = heapq.heappop(queue)
        weight, docs = terms[term]
        gain = sum(seen[d] < times for d in docs)
        if gain < least or any(term.startswith(c) or c.startswith(term) for c in chosen):
            continue
        if queue and -gain * weight > queue[0][0]:
            heapq.heappush(queue, (-gain * weight, term))
            continue
        while more := [t for t in longer[term] if len(terms[t][1]) >= 0.95 * len(docs)]:
            term = more[0]
        chosen[term] = terms[term][0]
        for d in docs:
            seen[d] += 1
    return chosen


def middle_of(known: list[tuple[float, int]]) -> float:
    """The density that divides the labels with the fewest errors; the middle of the widest such gap."""
    known = sorted(known)
    errors = sum(toxic == 0 for _, toxic in known)
    best, middle = None, 1.0
    for i, (x, toxic) in enumerate(known):
        before = known[i - 1][0] if i else 0.0
        if x > before and (best is None or (errors, before - x) < best):
            best, middle = (errors, before - x), (x + before) / 2
        errors += 1 if toxic else -1
    return max(middle, 1e-6)
