"""Finding benchmark items in training documents.

The pairs of neighbouring words that are rarest in the documents seed the search.
However the edits are spread, a copy that scores enough keeps a known number of
its item's seeds close together.  Passages with as many are aligned with the item
(Smith-Waterman, over words).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.words import mixed, runs_of, slices, word_codes

RUN = 2
#: Shorter items would be found in every other document, so they are compared with whole texts.
LEAST_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1


class Seeds:
    """The runs of words of some benchmark items, sorted by code.

    A point of the score is lost for each inserted word, which breaks one run;
    a changed or missing word breaks two at most and costs more.  So a copy that
    scores ``least`` lacks ``lost`` runs at most, and is ``longest`` words long at most.
    """

    def __init__(self, items: pa.Table, least: float):
        self.ids = pa.concat_arrays(items["item_id"].chunks) if items.num_rows else pa.nulls(0)
        codes, starts = word_codes(pa.array(items["text"].to_pylist(), pa.string()))
        self.words = [codes[a:b] for a, b in zip(starts, starts[1:])]
        self.lengths = np.diff(starts)
        self.short, keys = whole_texts(codes, starts)
        order = np.argsort(keys, kind="stable")
        self.short, self.short_keys = self.short[order], keys[order]
        runs = [np.unique(runs_of(w, RUN) if len(w) >= LEAST_WORDS else w[:0], return_counts=True) for w in self.words]
        item = np.repeat(np.arange(len(runs)), [len(r) for r, _ in runs])
        none = np.zeros(0, np.uint64)
        self._sort(np.concatenate([none, *(r for r, _ in runs)]), item, np.concatenate([none, *(n for _, n in runs)]).astype(int))
        self.lost = np.floor(MATCH * self.lengths * (1 - least) + 1e-9).astype(int)
        self.longest = self.lengths + self.lost
        #: Half of the runs that every copy keeps: fewer would leave more common runs out, but more passages to align.
        self.needed = np.maximum((self.lengths - RUN + 2 - self.lost) // 2, 1)

    def _sort(self, run: np.ndarray, item: np.ndarray, times: np.ndarray) -> None:
        order = np.argsort(run, kind="stable")
        self.run, self.item, self.times = run[order], item[order], times[order]
        self.distinct, self.first, self.count = np.unique(self.run, return_index=True, return_counts=True)

    def keep_rare(self, seen: np.ndarray) -> None:
        """Keep each item's rarest runs, ``lost`` and ``needed`` together, of which every copy has ``needed``.

        ``seen`` says how often the documents have each of the ``distinct`` runs.
        """
        order = np.lexsort((self.run, np.repeat(seen, self.count), self.item))
        run, item, times = self.run[order], self.item[order], self.times[order]
        rarer = np.cumsum(times) - times
        rarer -= rarer[np.searchsorted(item, item)]
        kept = rarer < (self.lost + self.needed)[item]
        self._sort(run[kept], item[kept], times[kept])

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``runs`` that hold a seed, and the seed's index in ``distinct``."""
        if not len(self.distinct) or not len(runs):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(self.distinct, runs), len(self.distinct) - 1)
        places = np.flatnonzero(self.distinct[at] == runs)
        return places, at[places]


def whole_texts(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have words, but fewer than ``LEAST_WORDS``, and a code for all words of each."""
    sizes = np.diff(starts)
    short = np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS))
    keys = np.zeros(len(short), np.uint64)
    for i in range(LEAST_WORDS - 1):
        at = np.minimum(starts[short] + i, max(len(codes) - 1, 0))
        keys = np.where(sizes[short] > i, mixed(keys + codes[at]), keys) if len(short) else keys
    return short, keys


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of ``item`` with each row of ``passages``, and the column where it ends."""
    width = passages.shape[1]
    steps = GAP * np.arange(width + 1)
    row = np.zeros((len(passages), width + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), int)
    for word in item:
        cell = np.zeros_like(row)
        cell[:, 1:] = row[:, :-1] + np.where(passages == word, MATCH, MISMATCH)
        cell = np.maximum(np.maximum(cell, row + GAP), 0)
        row = np.maximum.accumulate(cell - steps, axis=1) + steps
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


def _passages(codes: np.ndarray, starts: np.ndarray, seeds: Seeds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, item, first word) of every stretch, as long as the item, in which a copy's first seed may lie."""
    places, which = seeds.hits(runs_of(codes, RUN))
    inside = places + RUN <= starts[np.searchsorted(starts, places, side="right")]
    places, which = places[inside], which[inside]
    times = seeds.count[which]
    at = np.repeat(seeds.first[which], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    # Items are laid apart, so that a seed of the next one is never near.
    apart = len(codes) + int(seeds.longest.max(initial=0))
    seed = np.sort(seeds.item[at] * apart + np.repeat(places, times))
    item = seed // apart
    last = np.arange(len(seed)) + seeds.needed[item] - 1
    near = np.flatnonzero(last < len(seed))
    near = near[seed[last[near]] - seed[near] <= seeds.longest[item[near]] - RUN]
    item, place, end = item[near], seed[near] % apart, seed[last[near]] % apart
    doc = np.searchsorted(starts, place, side="right") - 1
    whole = end < starts[doc + 1]
    doc, item, place = doc[whole], item[whole], place[whole]
    begin = place - place % seeds.lengths[item]
    doc, item, begin = np.unique(np.stack([doc, item, begin]), axis=1)
    return doc, item, begin


def _found(codes: np.ndarray, starts: np.ndarray, seeds: Seeds, least: float):
    for text, key in zip(*whole_texts(codes, starts)):
        for i in seeds.short[slice(*(np.searchsorted(seeds.short_keys, key, side) for side in ("left", "right")))]:
            yield text, i, 1.0, int(seeds.lengths[i]) - 1
    doc, item, begin = _passages(codes, starts, seeds)
    for i in np.unique(item):
        word = seeds.words[i]
        mine = np.flatnonzero(item == i)
        width = len(word) + 2 * seeds.longest[i]
        step = max(1, 4_000_000 // width)
        for part in (mine[k : k + step] for k in range(0, len(mine), step)):
            first = begin[part] - seeds.longest[i]
            at = first[:, None] + np.arange(width)
            real = (at >= starts[doc[part]][:, None]) & (at < starts[doc[part] + 1][:, None])
            text = np.where(real, codes[np.clip(at, 0, len(codes) - 1)], np.uint64(0))
            best, end = align(word, text)
            score = best / (MATCH * len(word))
            for k in np.flatnonzero(score >= least):
                last = first[k] + end[k] - 1 - starts[doc[part[k]]]
                yield doc[part[k]], i, float(score[k]), int(last)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least: float = 0.6,
    part_bytes: int = 8_000_000,
) -> DataFrame:
    """``doc_id, item_id, score, last_word``: documents that hold a benchmark item.

    ``score`` is the best alignment's score as a share of that of an exact copy,
    ``last_word`` where it ends, counted in the document's words from 0.  Edited
    copies count down to ``least``; an item of up to five words must keep two
    neighbouring words, and so must all items where ``least`` is 0.5 or less.

    The benchmark is searched for in parts of about ``part_bytes`` of text; only
    a part is held by the driver and the tasks at a time.  Items of fewer than
    three words are found where they are a document's whole text.  Null and empty texts are never
    found; items without an id are.  Repeated document rows give one row per
    item, and so do repeated passages in a document.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    kinds = (dict(texts.dtypes)["doc_id"], dict(items.dtypes)["item_id"])
    results = []
    for i in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i)
        seeds = Seeds(own.toArrow(), least)
        if not len(seeds.run) and not len(seeds.short):
            continue
        seeds.keep_rare(_times_seen(texts, seeds))
        results.append(stored(texts.mapInArrow(_searching(seeds, least), "doc_id {}, item_id {}, score double, last_word long".format(*kinds)), "leaks"))
    if not results:
        return spark.createDataFrame([], "doc_id {}, item_id {}, score double, last_word long".format(*kinds))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = F.max_by(F.struct("score", "last_word"), F.struct("score", -F.col("last_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", "best.last_word")


def _times_seen(texts: DataFrame, seeds: Seeds) -> np.ndarray:
    """How often all documents together have each distinct run of the items."""
    distinct = seeds.distinct

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(distinct), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                _, which = seeds.hits(runs_of(word_codes(part.column("text"))[0], RUN))
                seen += np.bincount(which, minlength=len(distinct))
        some = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(some), pa.array(seen[some])], names=["run", "n"])

    seen = np.zeros(len(distinct), np.int64)
    if len(distinct):
        counts = texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
        seen[counts["run"].to_numpy()] = counts["n"].to_numpy()
    return seen


def _searching(seeds: Seeds, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(_found(*word_codes(part.column("text")), seeds, least))
                if found:
                    doc, item, score, last = zip(*found)
                    yield pa.record_batch(
                        [part.column("doc_id").take(pa.array(doc)), seeds.ids.take(pa.array(item)), pa.array(score), pa.array(last, pa.int64())],
                        names=["doc_id", "item_id", "score", "last_word"],
                    )

    return search
