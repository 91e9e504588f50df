"""Scores texts with a word-pair model whose counts lie in log-frequency Bloom filters.

A count c is kept as its level ``1 + floor(log2(c))``: a pair is entered once for
each level up to its own, and read by asking level after level until one is
missing.  The model smooths with the words' own frequencies,

    P(w | h) = (count(h w) + MU * P(w)) / (count(h) + MU)

where h is the word before w and an end stands between texts.  As every word is
the one before another exactly once, a text's probability is a product over its
words w of ``(count(h w) + MU * P(w)) / (count(w) + MU)``.  Each factor needs counts
of w and of one pair only, so pairs are dealt into filters by w.  Workers
receive some filters at a time, of bounded size together, and add up what those
filters know; more text gives more filters, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.words import mixed, slices, word_codes

#: The token between texts: last of each text, and the one before its first word.
END = np.uint64(0x5DEECE66D)
#: Weight of a word's own frequency against its counts after one word.
MU = 100.0
#: Tokens that a filter is made for, so that one task can build it.
FILTER_TOKENS = 1 << 22
#: A word's pairs share a filter, unless the word is found more often than this.
FREQUENT = FILTER_TOKENS >> 2
PAIR_BITS = np.uint64(40)
#: Tokens that a task counts together.
CHUNK = 1 << 22
#: Filters' cells (64 bits) for each entry: one entry in 5 cells, with 4 bits set.
ENTRIES_A_CELL = 5
#: Bytes of filters and word counts that workers receive at a time.
ROUND_BYTES = 192 << 20


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts' tokens, each text's end included, and where each text begins (one more entry)."""
    words, at = word_codes(pc.ascii_lower(pc.fill_null(texts, "")), plain=False)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def pairs_of(tokens: np.ndarray, frequent: np.ndarray, filters: int) -> np.ndarray:
    """A code for each token with the one before it; its highest 24 bits are the number of its filter."""
    pairs = mixed(mixed(np.concatenate([[END], tokens[:-1]])) + tokens)
    by = np.where(np.isin(tokens, frequent), pairs, tokens) if len(frequent) else tokens
    return (mixed(by) % np.uint64(filters) << PAIR_BITS) | (pairs >> (np.uint64(64) - PAIR_BITS))


def counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, and how often each occurs (or the sum of its ``counts``)."""
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(codes))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return codes[first], sizes


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK) -> Iterator[np.ndarray]:
    """Tokens of many texts together."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            held.append(tokens_of(part.column("text"))[0])
            size += len(held[-1])
            if size >= most:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _cells(codes: np.ndarray, level: int, cells: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """For entries of one level, the cell of each and the 4 bits that it sets there."""
    h = mixed(codes + np.uint64(level * 0xD1342543DE82EF95 % (1 << 64)))
    bits = np.zeros(len(h), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return ((h >> np.uint64(24)) % np.asarray(cells, np.uint64)).astype(np.int64), bits


def build_filter(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cells that hold each code once for every level of its count."""
    levels = np.frexp(counts.astype(np.float64))[1]
    cells = np.zeros(1 + int(levels.sum()) // ENTRIES_A_CELL, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _cells(codes[levels >= level], level, len(cells))
        np.bitwise_or.at(cells, at, bits)
    return cells


def read_counts(cells: np.ndarray, start: np.ndarray, size: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The middle of each code's level, 0 for unseen ones; code i lies in the filter at ``start[i]``."""
    found = np.zeros(len(codes))
    left, level = np.arange(len(codes)), 1
    while len(left):
        at, bits = _cells(codes[left], level, size[left])
        left = left[(cells[start[left] + at] & bits) == bits]
        found[left] = 1.5 * 2.0 ** (level - 1) - 0.5
        level += 1
    return found


@dataclass
class LanguageModel:
    """Counts of words (``code, n, filter``) and the filters of pairs (``filter, cells``), both stored tables."""

    words: DataFrame
    pairs: DataFrame
    filters: int
    tokens: int
    different: int
    frequent: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "LanguageModel":
        """Count all words and word pairs of ``docs``; null texts count as empty, and no rows are a valid input."""
        docs = docs.select(F.col(text).alias("text"))
        words = docs.mapInArrow(_word_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        words = stored(words, "lm-words")
        total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
        filters = 1 + total.n // FILTER_TOKENS
        # At most one word for every FREQUENT tokens.
        frequent = _by_code(words.where(F.col("n") > FREQUENT).toArrow())
        blocks = docs.mapInArrow(_pair_counts(frequent[0], filters), "filter int, codes binary, counts binary")
        pairs = blocks.groupBy("filter").applyInArrow(_build, "filter int, cells binary")
        words = words.where(F.col("n") <= FREQUENT).mapInArrow(_deal(filters), "code long, n int, filter int")
        # Sorted by filter, so that a round reads only its own words.
        words = words.repartitionByRange("filter", "code").sortWithinPartitions("filter")
        return cls(stored(words, "lm-word-counts"), stored(pairs, "lm-filters"), filters, total.n, total.v, frequent)

    def rounds(self) -> list[list[int]]:
        """Filters that workers receive together."""
        cells = self.pairs.select("filter", F.octet_length("cells").alias("bytes"))
        counts = self.words.groupBy("filter").agg((F.count(F.lit(1)) * 12).alias("bytes"))
        sizes = cells.unionByName(counts).groupBy("filter").agg(F.sum("bytes").alias("bytes")).collect()
        bytes_of = dict.fromkeys(range(self.filters), 0) | {r["filter"]: r.bytes for r in sizes}
        rounds, room = [], -1
        for i, size in bytes_of.items():
            if size > room:
                rounds.append([])
                room = ROUND_BYTES
            rounds[-1].append(i)
            room -= size
        return rounds

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key, n_tokens, n_known, base_score, score`` for every row of ``docs``.

        ``base_score`` takes words by their own frequency alone, ``score`` is the
        model's log10 probability.  Null texts count as empty, and an empty text
        still has its end.  Rows may share a key or have none.
        """
        spark = docs.sparkSession
        # Equal rows have equal scores, so key and text tell rows apart well enough.
        docs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("same"), F.col(text).alias("text"))
        of_key = f"key {docs.schema['key'].dataType.simpleString()}, same long"
        rounds, parts = self.rounds(), None
        for held in rounds:
            shared = spark.sparkContext.broadcast(self._load(held))
            found = docs.mapInArrow(_scoring(shared), f"{of_key}, tokens long, known long, base double, score double")
            found = stored(found, "lm-scores")
            shared.destroy()
            parts = found if parts is None else parts.unionByName(found)
        sums = parts.groupBy("key", "same").agg(
            (F.count(F.lit(1)) / len(rounds)).cast("long").alias("copies"), *[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")]
        )
        each = sums.select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        return each.select(
            F.col("key").alias(key),
            F.expr("tokens div copies").alias("n_tokens"),
            F.expr("known div copies").alias("n_known"),
            (F.col("base") / F.col("copies")).alias("base_score"),
            (F.col("score") / F.col("copies")).alias("score"),
        )

    def _load(self, held: list[int]) -> dict:
        words = _by_code(self.words.where(F.col("filter").isin(held)).select("code", "n").toArrow())
        start, size, cells = np.zeros(self.filters, np.int64), np.zeros(self.filters, np.int64), [np.zeros(1, np.uint64)]
        for r in self.pairs.where(F.col("filter").isin(held)).toLocalIterator():
            start[r["filter"]], size[r["filter"]] = sum(map(len, cells)), len(r.cells) // 8
            cells.append(np.frombuffer(r.cells, np.uint64))
        here = np.isin(np.arange(self.filters), held)
        # A filter without pairs is one empty cell.
        filters = {"cells": np.concatenate(cells), "start": start, "size": np.maximum(size, 1), "here": here}
        return filters | {"words": words, "frequent": self.frequent, "tokens": self.tokens, "different": self.different}


def _by_code(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Codes in order and their counts.  Spark's longs have a sign, codes have none, so only codes can be sorted."""
    codes = words["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], words["n"].to_numpy()[order]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in chunks(batches):
        codes, n = counted(tokens)
        yield pa.record_batch([codes.view(np.int64), n.astype(np.int64)], names=["code", "n"])


def _deal(filters: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            at = (mixed(codes) % np.uint64(filters)).astype(np.int32)
            yield pa.record_batch([batch.column("code"), batch.column("n").cast(pa.int32()), pa.array(at)], names=["code", "n", "filter"])

    return deal


def _pair_counts(frequent: np.ndarray, filters: int):
    """Counts of pairs in blocks, one for each filter and some millions of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in chunks(batches):
            codes, n = counted(pairs_of(tokens, frequent, filters))
            of = (codes >> PAIR_BITS).astype(np.int32)
            first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            yield pa.record_batch([pa.array(of[first]), _cut(codes, first), _cut(n.astype(np.uint32), first)], names=["filter", "codes", "counts"])

    return count


def _cut(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Pieces of an array, as binary values."""
    offsets = (np.append(first, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _build(blocks: pa.Table) -> pa.Table:
    codes = np.frombuffer(b"".join(blocks["codes"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.uint32)
    cells = build_filter(*counted(codes, counts.astype(np.int64)))
    return pa.table({"filter": blocks["filter"][:1], "cells": pa.array([cells.tobytes()])})


def _lookup(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
    known, n = table
    if not len(known):
        return np.zeros(len(codes), np.int64)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, n[at], 0)


def _scoring(shared):
    """Sums over each text's tokens whose pairs lie in the filters at hand."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, at = tokens_of(part.column("text"))
                pairs, text = pairs_of(tokens, m["frequent"][0], len(m["here"])), np.repeat(np.arange(part.num_rows), np.diff(at))
                of = (pairs >> PAIR_BITS).astype(np.int64)
                some = np.flatnonzero(m["here"][of])
                tokens, pairs, text, of = tokens[some], pairs[some], text[some], of[some]
                n = np.maximum(_lookup(m["words"], tokens), _lookup(m["frequent"], tokens))
                p = (n + 0.1) / (m["tokens"] + 0.1 * (m["different"] + 1))
                together = read_counts(m["cells"], m["start"][of], m["size"][of], pairs)
                together = np.minimum(together, n)
                given = (together + MU * p) / (n + MU)
                sums = [np.bincount(text, w, part.num_rows) for w in (np.ones(len(n)), n > 0, np.log10(p), np.log10(given))]
                yield pa.record_batch(
                    [part.column("key"), part.column("same"), *[s.astype(np.int64) for s in sums[:2]], *[s.astype(np.float64) for s in sums[2:]]],
                    names=["key", "same", "tokens", "known", "base", "score"],
                )

    return score
