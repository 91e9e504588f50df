"""Finds stretches of text that repeat themselves word by word, and collapses them.

A run is a stretch of at least ``2 * period`` words in which words ``period`` apart
are the same, and which no neighbouring word extends.  Runs are exactly the
maximal pairs, two equal word sequences that neither a word to the left nor one
to the right extends, that start no further apart than they are long.

All maximal pairs come from the tree of LCP intervals (sets of places that begin
with the same words), walked from the longest sequences to the shortest.  Each
interval keeps its places in one list for each word to their left; places pair
up when two intervals merge, across lists of different words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import runs_of, slices, word_codes

#: Words that a run has at least.
SHORTEST = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``key, words, runs, collapsed`` for every row of ``docs``.

    ``words`` is the number of words (between ASCII white space), ``runs`` all runs
    of ``shortest`` words or more, by start and period, with their smallest
    period.  ``collapsed`` holds the words, joined by single spaces, that no run
    contains after its first period.  Null and empty texts have no words and an
    empty ``collapsed``.  Keys may repeat or be missing.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = docs.mapInArrow(_finding(shortest), f"key {docs.schema['key'].dataType.simpleString()}, words long, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("key", key)


def _finding(shortest: int):
    run_type = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, at = word_codes(part.column("text"), plain=False)
                runs = runs_of_texts(codes, at, shortest)
                found = [runs.get(i, []) for i in range(part.num_rows)]
                texts = [collapse((t.as_buffer() or b"") if t.is_valid else b"", r) for t, r in zip(part.column("text"), found)]
                runs_column = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], pa.list_(run_type))
                collapsed = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.record_batch([part.column("key"), pa.array(np.diff(at)), runs_column, collapsed], names=["key", "words", "runs", "collapsed"])

    return find


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words without those that repeat an earlier period of a run."""
    words = bytes(text).split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def runs_of_texts(codes: np.ndarray, at: np.ndarray, shortest: int = SHORTEST) -> dict[int, list[tuple[int, int, int]]]:
    """``{text: [(start, length, period), ...]}`` for texts whose words begin at ``at``."""
    # The equal sequences of a run of L words with period q have L - q words: at least q, and so at least half of ``shortest``.
    least = (shortest + 1) // 2
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    some = _recurring(codes, at, text, least)
    if not len(some):
        return {}
    # Only texts in which some sequence recurs are sorted; a word of its own stands before each and at the end.
    sizes = np.diff(at)[some]
    first = np.cumsum(np.append(0, sizes[:-1] + 1)) + 1
    words = np.full(int(sizes.sum()) + len(some) + 1, -1, np.int64)
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(some)) + 1, sizes)
    words[inside] = np.unique(codes[np.isin(text, some)], return_inverse=True)[1]
    apart = words < 0
    words[apart] = words.max() + 1 + np.arange(apart.sum())

    found: dict[int, dict[tuple[int, int], int]] = {}
    places, common = _tree_order(words, least)
    for start, distance, length in maximal_pairs(places.tolist(), common.tolist(), words, least):
        if length + distance >= shortest:
            of = int(np.searchsorted(first, start, "right")) - 1
            # Multiples of a run's period give the same stretch; the smallest one counts.
            same = found.setdefault(of, {})
            stretch = start - int(first[of]), length + distance
            same[stretch] = min(distance, same.get(stretch, distance))
    return {int(some[of]): sorted((s, n, q) for (s, n), q in same.items()) for of, same in found.items()}


def _recurring(codes: np.ndarray, at: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Texts in which some sequence of ``length`` words recurs, and perhaps a few more."""
    sequences = runs_of(codes, length)
    text = text[: len(sequences)]
    whole = np.arange(len(sequences)) + length <= at[1:][text]
    ordered = np.sort((text[whole] << 40) | (sequences[whole] >> np.uint64(24)).astype(np.int64))
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]] >> 40)


def _tree_order(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and how many words each shares with the one before it.

    Places are left out if no maximal pair of theirs can be a run: the nearest
    place with the same ``least`` words is further away than the longest
    sequence that they share with any place.
    """
    ranks, step = [words], 1
    while True:
        rank = ranks[-1]
        after = np.concatenate([rank[step:], np.full(min(step, len(rank)), -1)]) + 1
        order = np.argsort(both := rank * (len(words) + 2) + after, kind="stable")
        new = np.concatenate([[False], both[order][1:] != both[order][:-1]]).cumsum()
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(words) - 1:
            break
        ranks.append(rank)
        step *= 2
    common = np.zeros(len(words), np.int64)
    one, other = order[1:].copy(), order[:-1].copy()
    for k in reversed(range(len(ranks))):
        same = ranks[k][one] == ranks[k][other]
        one, other = one + (same << k), other + (same << k)
    common[1:] = one - order[1:]

    group = np.cumsum(common < least)
    by_place = np.lexsort((order, group))
    gap = np.where(np.diff(group[by_place]) == 0, np.diff(order[by_place]), len(words))
    near = np.empty(len(words), np.int64)
    near[by_place] = np.minimum(np.append(gap, len(words)), np.append(len(words), gap))
    kept = np.flatnonzero(near <= np.maximum(common, np.append(common[1:], 0)))
    if not len(kept):
        return kept, kept
    # What two places share is the least that their neighbours in between share.
    lowest = np.minimum.reduceat(common[: kept[-1] + 1], np.append(0, kept[:-1] + 1))
    lowest[0] = 0
    return order[kept], lowest


def maximal_pairs(places: list[int], common: list[int], words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(start, distance, length)`` of maximal pairs that start no further apart than they are long.

    ``common`` tells how many words each place shares with the one before it;
    only sequences of ``least`` words or more count.
    """
    before = words[np.asarray(places, np.int64) - 1].tolist()
    waiting: list[tuple[int, int, dict]] = []
    size, lists = 0, {}
    for place, left, depth in zip([*places, 0], [*before, 0], [*common, 0]):
        while waiting and waiting[-1][0] >= depth:
            length, other_size, other = waiting.pop()
            small, large = (lists, other) if size < other_size else (other, lists)
            for word, some in small.items():
                for other_word, others in large.items():
                    if other_word != word:
                        for p in some:
                            for q in others[bisect_left(others, p - length) : bisect_left(others, p + length + 1)]:
                                yield min(p, q), abs(p - q), length
            for word, some in small.items():
                if word in large:
                    for p in some:
                        insort(large[word], p)
                else:
                    large[word] = some
            size, lists = size + other_size, large
        if depth >= least:
            waiting.append((depth, size, lists))
        size, lists = 1, {left: [place]}
