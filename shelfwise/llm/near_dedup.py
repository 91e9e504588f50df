"""Near-duplicate documents by order min-hash.

A text is taken as its runs of five words, each labelled with how often it
occurred before.  A sketch is the pair of runs with the smallest hashes, in the
order in which the text has them, so texts share sketches when they agree in
content and in order.  Texts that share one are aligned, and are linked when
runs that match in order hold enough of their words.  Linked texts form groups.

Where a passage is widespread, texts may share sketches with too many others to
meet each other.  All texts that share a sketch therefore also meet by their rarest runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.words import mixed, runs_of, slices, word_codes

RUN = 5
#: Texts that mostly consist of a widespread passage meet only by sketches of the rest, so there are many.
SKETCHES = 32
LEADERS = 4
#: An edited word breaks up to five runs: texts whose words match to 0.8 share this much of their runs at least,
#: unless their edits are spread worst.
SHARED_RUNS = 0.5
#: How common runs are is counted by hash, in a table of this size (a byte each) that workers receive.
COMMON = 1 << 20


def labelled_runs(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words of each text, told apart by occurrence, and where each text's begin.

    A text with fewer than ``RUN`` words is a single run.
    """
    sizes = np.diff(starts)
    runs = np.where(sizes > 0, np.maximum(sizes - RUN + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    # Texts are laid apart by zeros, so that short ones have a whole run too.
    gap = np.concatenate([[0], np.cumsum(np.maximum(sizes, RUN))])
    spread = np.zeros(gap[-1], np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    spread[np.arange(len(codes)) - starts[text] + gap[text]] = codes[starts[0] : starts[-1]]
    of = np.repeat(np.arange(len(sizes)), runs)
    values = runs_of(spread, RUN)[np.arange(len(of)) - begins[of] + gap[of]] if len(of) else np.zeros(0, np.uint64)
    own = values + mixed(of.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    same = np.concatenate([[False], own[order][1:] == own[order][:-1]]) if len(own) else np.zeros(0, bool)
    if same.any():
        place = np.arange(len(own))
        first = np.maximum.accumulate(np.where(same, 0, place))
        values[order] += mixed((place - first).astype(np.uint64))
    return values, begins


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            codes, starts = word_codes(part.column("text"))
            runs, begins = labelled_runs(codes, starts)
            full = np.flatnonzero(np.diff(begins))
            if not len(full):
                continue
            first, count = begins[:-1][full], np.diff(begins)[full]
            of, place = np.repeat(np.arange(len(full)), count), np.arange(len(runs))
            keys, minima = np.zeros((len(full), SKETCHES), np.int64), np.zeros((len(full), SKETCHES), np.uint16)
            for i in range(SKETCHES):
                hashed = mixed(runs ^ mixed(np.array([i + 1], np.uint64)))
                pair = []
                for _ in range(2):
                    least = np.minimum.reduceat(hashed, first)
                    at = np.full(len(full), len(runs))
                    hits = np.flatnonzero(hashed == least[of])
                    np.minimum.at(at, of[hits], place[hits])
                    pair.append((least, at))
                    hashed[at] = np.iinfo(np.uint64).max
                (a, at_a), (b, at_b) = pair
                early, late = np.where(at_a <= at_b, a, b), np.where(at_a <= at_b, b, a)
                keys[:, i] = mixed(mixed(early + np.uint64(i)) + late).view(np.int64)
                minima[:, i] = (a & np.uint64(0xFFFF)).astype(np.uint16)
            flat = pa.array(keys.ravel())
            yield pa.record_batch(
                [
                    part.column("id").take(pa.array(full)),
                    pa.array(count.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * SKETCHES), flat),
                    pa.array([m.tobytes() for m in minima], pa.binary()),
                ],
                names=["id", "runs", "keys", "minima"],
            )


def in_order(a: np.ndarray, b: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most values that two sequences of distinct values can match in order.

    Only matches within ``band`` places of the diagonal count.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    if (np.diff(at_b) > 0).all():
        return at_a, at_b
    # The last match of the best chain of each length, and the match before each one.
    ends, last, before = [], [], []
    for n, x in enumerate(at_b.tolist()):
        i = bisect_left(ends, x)
        ends[i : i + 1], last[i : i + 1] = [x], [n]
        before.append(last[i - 1] if i else -1)
    chain, n = [], last[-1]
    while n >= 0:
        chain.append(n)
        n = before[n]
    return at_a[chain[::-1]], at_b[chain[::-1]]


def words_in(places: np.ndarray) -> int:
    """How many words the runs at these ascending places hold together."""
    return int(np.minimum(np.diff(places), RUN).sum()) + RUN if len(places) else 0


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words in runs that match in order, as a share of all words of both texts, given by their runs.

    A single edited word costs little more than itself.  The band is as wide as
    two texts of similarity ``least`` can drift apart.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    same = min(map(words_in, in_order(a, b, int((1 - least) * (len(a) + len(b))) + 1)))
    return same / (len(a) + len(b) + 2 * (RUN - 1) - same)


def _linked(least: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                (runs_a, at_a), (runs_b, at_b) = (labelled_runs(*word_codes(part.column(c))) for c in ("text_a", "text_b"))
                linked = [
                    similarity(runs_a[at_a[i] : at_a[i + 1]], runs_b[at_b[i] : at_b[i + 1]], least) >= least
                    for i in range(part.num_rows)
                ]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def least_agreeing(least: float) -> int:
    """In how many sketches the first minima must agree; 1 in 5,000 pairs that share ``least`` of their runs is lost by it at most."""
    lost = 0.0
    for n in range(SKETCHES):
        lost += comb(SKETCHES, n) * least**n * (1 - least) ** (SKETCHES - n)
        if lost > 1 / 5000:
            return n
    return SKETCHES


def text_id(text: str = "text"):
    """128 bits that name a text; null for null."""
    return F.unhex(F.md5(F.col(text)))


def linked_texts(docs: DataFrame, text: str = "text", least: float = 0.8) -> DataFrame:
    """``a, b``: ids of different texts that are near-duplicates.

    Texts meet by their sketches, and those that do also by their rarest runs,
    of which any two that share ``least`` of their runs have one in common.  At each meeting,
    texts are compared with one of up to ``LEADERS`` leaders, so a group of
    thousands of copies gives some links for each, not one for each pair.
    """
    texts = docs.where(F.col(text).isNotNull()).select(text_id(text).alias("id"), F.col(text).alias("text"))
    sketches = texts.mapInArrow(_sketch, "id binary, runs int, keys array<bigint>, minima binary")
    sketches = stored(sketches.dropDuplicates(["id"]), "sketches")
    met = stored(_meetings(sketches.select("id", F.posexplode("keys").alias("i", "key"))), "meetings")
    wanted = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sides = stored(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    rare = sides.mapInArrow(_rare_runs(_how_common(sides), least), "id binary, key long")
    pairs = met.union(_meetings(rare.withColumn("i", F.pmod("key", F.lit(LEADERS))))).distinct()
    for side in ("a", "b"):
        own = sketches.select(F.col("id").alias(side), F.col("runs").alias(f"runs_{side}"), F.hex("minima").alias(f"minima_{side}"))
        pairs = pairs.join(own, side)
    agreeing = sum(
        (F.substring("minima_a", 4 * i + 1, 4) == F.substring("minima_b", 4 * i + 1, 4)).cast("int") for i in range(SKETCHES)
    )
    near = (F.least("runs_a", "runs_b") >= least * F.greatest("runs_a", "runs_b")) & (agreeing >= least_agreeing(least * SHARED_RUNS / 0.8))
    pairs = stored(pairs.where(near).select("a", "b"), "candidates")
    for side in ("a", "b"):
        pairs = pairs.join(sides.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_linked(least), "a binary, b binary")


def _meetings(keys: DataFrame) -> DataFrame:
    """``a, b``: every id in ``keys`` (``id, i, key``) with the leader of each key that it shares."""
    order = F.struct(F.xxhash64(F.col("i") % LEADERS, "id").alias("by"), F.col("id").alias("id"))
    buckets = keys.groupBy("key").agg(F.min(order).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = keys.join(buckets.select("key", F.col("leader.id").alias("leader")), "key").where("id != leader")
    return pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _how_common(texts: DataFrame) -> np.ndarray:
    """How common runs are in the texts, by hash, as logarithms; those that are no more common than most have 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COMMON, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                runs, _ = labelled_runs(*word_codes(part.column("text")))
                np.add.at(seen, (runs % np.uint64(COMMON)).astype(np.int64), 1)
        many = np.flatnonzero(seen > 3 + 2 * seen.mean())
        yield pa.record_batch([pa.array(many), pa.array(seen[many])], names=["run", "n"])

    counts = texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COMMON, np.uint8)
    common[counts["run"].to_numpy()] = np.log2(counts["n"].to_numpy()).astype(np.uint8)
    return common


def _rare_runs(common: np.ndarray, least: float):
    """The rarest runs of each text: so many that two texts which share ``least`` of their runs share one of these."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, begins = labelled_runs(*word_codes(part.column("text")))
                count = np.diff(begins)
                of = np.repeat(np.arange(len(count)), count)
                order = np.lexsort((runs, common[(runs % np.uint64(COMMON)).astype(np.int64)], of))
                kept = np.arange(len(runs)) - begins[of] <= (count - np.ceil(least * count - 1e-9))[of]
                yield pa.record_batch(
                    [part.column("id").take(pa.array(of[kept])), pa.array(runs[order[kept]].view(np.int64))], names=["id", "key"]
                )

    return rarest


def components(links: DataFrame) -> DataFrame:
    """``id, root``: for every id in ``links`` (``a, b``), the smallest id it is linked to, over any number of links.

    Each round ties the neighbours of a node to the smallest of them, first the
    larger ones and then the smaller, until nothing changes.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(edges.select("b", "a")) if larger else both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        near = both.join(least, "u")
        moved = near.where("v > u").select("m", "v") if larger else near.select("m", "v").union(least.select("m", "u"))
        return moved.toDF("a", "b").where("a != b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.select("a", "b").distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = stored(tied(tied(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("id"), F.col("a").alias("root")).union(edges.select("a", "a").distinct())


def group_texts(docs: DataFrame, text: str = "text", least: float = 0.8) -> DataFrame:
    """``id, root`` for the texts that have near-duplicates; ids are those of :func:`text_id`."""
    return stored(components(linked_texts(docs, text, least)), "groups")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key, group, members``: each document row with the smallest key of its group, and the group's rows.

    Equal texts share a group, and so do texts of a similarity of ``least`` or
    more, directly or through others: the share of their words in runs of five
    that match in order.  Texts of fewer words are one run.  Case and
    punctuation don't count, unless a text has no words: it then groups with equal texts only.
    A row with a null text is a group of its own.  Repeated rows stay and share
    a group.  An empty table gives an empty result.  Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("_key"), text_id(text).alias("_id"))
    roots = group_texts(docs, text, least).select(F.col("id").alias("_id"), F.col("root").alias("_root"))
    rows = stored(rows.join(roots, "_id", "left").select("_key", F.coalesce("_root", "_id").alias("_root")), "members")
    groups = rows.where("_root is not null").groupBy("_root").agg(F.min("_key").alias("group"), F.count(F.lit(1)).alias("members"))
    grouped = rows.where("_root is not null").join(groups, "_root").select(F.col("_key").alias(key), "group", "members")
    alone = rows.where("_root is null").select(F.col("_key").alias(key), F.col("_key").alias("group"), F.lit(1).cast("long").alias("members"))
    return grouped.union(alone)


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicates`, all columns as they are.

    The row with the smallest key stays.
    Rows with a null text all stay.
    """
    roots = group_texts(docs, text, least).select(F.col("id").alias("_id"), F.col("root").alias("_root"))
    rows = docs.select(F.col(key).alias("_key"), text_id(text).alias("_id")).where("_id is not null")
    rows = rows.join(roots, "_id", "left").withColumn("_root", F.coalesce("_root", "_id"))
    rows = rows.groupBy("_root", "_key", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    best = F.min(F.struct(F.col("_key").isNull(), "_key", "_id", "_rows")).alias("best")
    kept = rows.groupBy("_root").agg(best).select("best._key", "best._id", "best._rows")
    kept = stored(kept.toDF("_kept_key", "_kept_id", "_rows"), "kept")
    # Rows travel as one value, so their columns may have any name.
    own = docs.select(F.struct(*docs.columns).alias("row"), text_id(text).alias("id"), F.col(key).alias("key"))
    found = own.join(kept, (F.col("id") == F.col("_kept_id")) & F.col("key").eqNullSafe(F.col("_kept_key")))
    repeated = found.where("_rows > 1").dropDuplicates(["id"])
    found = found.where("_rows = 1").unionByName(repeated).select("row.*")
    return found.unionByName(docs.where(F.col(text).isNull()))
