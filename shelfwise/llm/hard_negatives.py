"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of integer vectors, several at a time.  The
components of some candidates, raised so that none is negative, stand side by
side in the fields of one wide integer.  Multiplied by an anchor's component and
summed over all components, each field holds its candidate's product, as fields
are wide enough for no sum to reach the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

#: Bits of the wide integer: whole numbers up to here are exact in the arithmetic that multiplies matrices fastest.
WIDE = 53
#: Bytes of a block of vectors, and scores that are looked at together.
BLOCK_BYTES, SCORES = 16 << 20, 2_000_000
#: Anchors that meet a block together.
ANCHORS = 4096
PAIRS = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def packed_products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all others, both integer matrices of one vector a row.

    Vectors too large for fields of ``WIDE`` bits are multiplied one by one, in
    64-bit integers that wrap around.
    """
    raise_a, raise_b = (max(0, -int(x.min(initial=0))) for x in (anchors, others))
    most = (int(anchors.max(initial=0)) + raise_a) * (int(others.max(initial=0)) + raise_b) * anchors.shape[1]
    bits = max(1, most.bit_length())
    if bits > WIDE:
        return anchors @ others.T
    a, b = anchors + raise_a, others + raise_b
    fields = WIDE // bits
    full = np.vstack([b, np.zeros((-len(b) % fields, b.shape[1]), np.int64)])
    wide = sum(full[i::fields] << (i * bits) for i in range(fields))
    sums = (a.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    raised = np.empty((len(a), len(full)), np.int64)
    for i in range(fields):
        raised[:, i::fields] = (sums >> (i * bits)) & ((1 << bits) - 1)
    # (a + A)(b + B) = ab + A(b + B) + B(a + A) - AB, summed over the components.
    surplus = raise_a * b.sum(1) + (raise_b * a.sum(1))[:, None] - raise_a * raise_b * a.shape[1]
    return raised[:, : len(b)] - surplus


def highest(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores; smaller ids first among equals."""
    if scores.shape[1] > k and np.count_nonzero(allowed) > 8 * k * len(scores):
        open_scores = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(open_scores, -k, axis=1)[:, [-k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best]


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its best-scoring other rows of the same label.  For
    each, the negatives are the best rows of other labels that score no higher
    than the positive, and at least ``least_percent`` of it; a positive with a
    negative score has none.  Ties go to the smaller ``key``.

    Components x count as floor(``scale`` * x).  Rows without a key, label or
    vector, or with a null or non-finite component, take no part.  Vectors of
    different lengths are not compared.  Rows that repeat a key count each time;
    of anchors and positives that do, one is kept.  An empty table gives no rows.
    """
    whole = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale).cast("long"))
    real = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(real)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    blocks = stored(rows.mapInArrow(_in_blocks, "size int, ids binary, labels binary, vectors binary"), "negatives-rows")
    anchors = stored(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"), "negatives-anchors")
    parts = 1 + anchors.count() // ANCHORS

    def compared(some: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows for each anchor and positive of ``some``."""
        queries = some.groupBy(F.size("x").alias("anchor_size"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
        queries = stored(queries.agg(F.collect_list(F.struct("id", "label", "x", "found")).alias("anchors")).drop("part"), "negatives-queries")
        # Every anchor has to see every row; they meet in blocks of thousands.
        scored = blocks.crossJoin(queries).mapInArrow(_comparing(same_label, k, least_percent), PAIRS)
        order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "other_id")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = compared(anchors.withColumn("found", F.expr("cast(array() as array<struct<id: long, score: long>>)")), True, positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct(F.col("other_id").alias("id"), "score")).alias("found"))
    mined = compared(anchors.join(found, "id"), False, negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks of vectors of one length."""

    def blocks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(rows.column("x").offsets.to_numpy())
        for size in np.unique(sizes):
            same, most = np.flatnonzero(sizes == size), max(1, BLOCK_BYTES // (8 * int(size) + 16))
            for at in np.split(same, range(most, len(same), most)):
                some = rows.take(pa.array(at))
                columns = [some.column("id"), some.column("label"), some.column("x").flatten()]
                values = [pa.array([c.to_numpy().astype("<i8").tobytes()]) for c in columns]
                yield pa.record_batch([pa.array([size], pa.int32()), *values], names=["size", "ids", "labels", "vectors"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield from blocks(pa.concat_batches(held))
            held = []
    if held:
        yield from blocks(pa.concat_batches(held))


def _comparing(same_label: bool, k: int, least_percent: int):
    """The best rows of each block for its anchors: of their own label, or else near each positive they have."""

    def best(anchors: pa.StructArray, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels = (anchors.field(c).to_numpy() for c in ("id", "label"))
        a = anchors.field("x").flatten().to_numpy().reshape(len(anchors), x.shape[1])
        scores = packed_products(a, x)
        same = anchor_labels[:, None] == labels
        if same_label:
            row, column = highest(scores, same & (anchor_ids[:, None] != ids), ids, k)
            none = np.zeros(len(row), np.int64)
            yield pa.record_batch([anchor_ids[row], none, none, ids[column], scores[row, column]], names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])
            return
        found = anchors.field("found")
        starts, sizes = found.offsets.to_numpy(), np.diff(found.offsets.to_numpy())
        starts = starts[:-1] - starts[0]
        positive_ids, limits = (found.flatten().field(c).to_numpy() for c in ("id", "score"))
        for n in range(int(sizes.max(initial=0))):
            has = np.flatnonzero(sizes > n)
            at = starts[has] + n
            limit, of = limits[at][:, None], scores[has]
            row, column = highest(of, ~same[has] & (of <= limit) & (100 * of >= least_percent * limit), ids, k)
            yield pa.record_batch(
                [anchor_ids[has][row], positive_ids[at][row], limits[at][row], ids[column], of[row, column]],
                names=["anchor_id", "positive_id", "positive_score", "other_id", "score"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                if size == batch.column("anchor_size")[i].as_py():
                    ids, labels, x = (np.frombuffer(batch.column(c)[i].as_buffer(), "<i8") for c in ("ids", "labels", "vectors"))
                    anchors, step = batch.column("anchors")[i].values, max(1, SCORES // len(ids))
                    for start in range(0, len(anchors), step):
                        yield from best(anchors.slice(start, step), ids, labels, x.reshape(len(ids), size))

    return compare
