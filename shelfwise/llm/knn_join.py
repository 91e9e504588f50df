"""Exact nearest neighbours of many query vectors by a Voronoi join.

Pivots divide the space into cells.  Summaries of the cells bound how far the
neighbours of a cell's queries can lie, so a vector only goes to the cells
whose queries may need it.  There it is compared with the queries.

The score is the inner product.  Giving every vector one more component, which
makes all of them equally long, turns the largest products into the smallest
distances, for which the bounds hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

#: Vectors that meet in one comparison: rows of a block of candidates, and of queries.
BLOCK = 4096
EXACT = float(1 << 53)


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i8").reshape(-1, dim)


def lifted(x: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors with one more component: 0 for queries, what is missing to ``longest`` for candidates."""
    x = x.astype(np.float64)
    rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))
    return np.column_stack([x, rest])


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def top_products(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """(query's place, id, score) of the ``k`` best for each query, smaller ids first among equals."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < EXACT:
        scores = (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = np.iinfo(np.int64).min
    order = np.argsort(ids, kind="stable")
    scores, ids = scores[:, order], ids[order]
    for q, row in enumerate(scores):
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
            best = np.concatenate([above, equal[: k - len(above)]])
        else:
            best = np.arange(len(row))
        best = best[ids[best] != query_ids[q]]
        yield from ((q, ids[i], row[i]) for i in best)


def nearest(
    vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256, pivots: int = 32, seed: int = 3
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for every query row.

    Components x count as floor(``scale`` * x), and scores are exact integer
    inner products; ties go to the smaller ``key``.  ``pivots`` cells are laid around vectors
    that a hash picks; their number bounds what the driver holds, and has no influence on the result.

    Null vectors, and those with a null or non-finite component or of another
    length than most of the picked ones, take no part, nor do rows without a key.  Equal vectors
    tie.  Fewer than ``k`` others give fewer rows; an empty table gives none.
    Keys are unique: rows that repeat a key are never each other's neighbours.
    """
    spark = vectors.sparkSession
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale))
    real = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(real)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), x.alias("x"))
    picked = rows.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(pivots).collect()
    if not picked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sizes = [len(r.x) for r in picked]
    dim = max(set(sizes), key=lambda n: (sizes.count(n), n))
    rows = rows.where(F.size("x") == dim)
    square = F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    longest = float(rows.agg(F.max(square)).first()[0]) ** 0.5
    centres = lifted(np.unique(np.array([r.x for r in picked if len(r.x) == dim], np.int64), axis=0), longest, False)

    own = "id long, cell int, distance double, x binary"
    candidates = stored(rows.select("id", "x").mapInArrow(_placing(centres, dim, longest, False), own), "knn-vectors")
    queries = stored(rows.where("query").select("id", "x").mapInArrow(_placing(centres, dim, longest, True), own), "knn-queries")

    radius = {r.cell: (r.r, r.n) for r in queries.groupBy("cell").agg(F.max("distance").alias("r"), F.count(F.lit(1)).alias("n")).collect()}
    reach = _reach(radius, _summary(candidates, k + 1), distances(centres, centres), k + 1)
    sent = candidates.select("id", "x").mapInArrow(_sending(centres, dim, longest, reach), "cell int, ids binary, vectors binary")
    blocks = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(1) + F.floor(_count_of(radius, F.col("cell")) / BLOCK)))
    blocks = blocks.groupBy("cell", "part").agg(F.collect_list(F.struct("id", "x")).alias("queries"))
    pairs = sent.join(blocks.select("cell", "queries.id", "queries.x"), "cell")
    found = pairs.select("id", "x", "ids", "vectors").mapInArrow(_comparing(dim, k), "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _count_of(radius: dict, cell: Column) -> Column:
    sizes = [F.when(cell == c, F.lit(n)) for c, (_, n) in radius.items()]
    return F.coalesce(*sizes, F.lit(0))


def _summary(candidates: DataFrame, k: int) -> dict[int, list[float]]:
    """For each cell, the distances of the ``k`` vectors nearest to its pivot."""
    near = candidates.select("cell", "distance", F.expr("row_number() over (partition by cell order by distance)").alias("n"))
    found: dict[int, list[float]] = {}
    for r in near.where(F.col("n") <= k).collect():
        found.setdefault(r.cell, []).append(r.distance)
    return found


def _reach(radius: dict, nearest_to: dict[int, list[float]], between: np.ndarray, k: int) -> dict[int, float]:
    """For each cell with queries, how far from its pivot a neighbour of one of them can lie.

    A vector at distance d from pivot j is at most radius + |ij| + d from any
    query of cell i.  The k-th smallest of these bounds every query's k-th neighbour.
    """
    reach = {}
    for i, (r, _) in radius.items():
        bounds = sorted(r + between[i, j] + d for j, ds in nearest_to.items() for d in ds)
        reach[i] = r + bounds[k - 1] * (1 + 1e-9) + 1e-3 if len(bounds) >= k else float("inf")
    return reach


def _placing(centres: np.ndarray, dim: int, longest: float, query: bool):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype("<i8").reshape(-1, dim)
                apart = distances(lifted(x, longest, query), centres)
                cell = apart.argmin(1)
                yield pa.record_batch(
                    [batch.column("id"), pa.array(cell.astype(np.int32)), pa.array(apart[np.arange(len(x)), cell]), pa.array([v.tobytes() for v in x], pa.binary())],
                    names=["id", "cell", "distance", "x"],
                )

    return place


def _sending(centres: np.ndarray, dim: int, longest: float, reach: dict[int, float]):
    """Blocks of vectors for each cell that may need them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                x, ids = _matrix(part.column("x"), dim), part.column("id").to_numpy()
                apart = distances(lifted(x, longest, False), centres)
                for cell, far in reach.items():
                    some = apart[:, cell] <= far
                    if some.any():
                        yield pa.record_batch(
                            [pa.array([cell], pa.int32()), pa.array([ids[some].astype("<i8").tobytes()]), pa.array([x[some].tobytes()])],
                            names=["cell", "ids", "vectors"],
                        )

    return send


def _comparing(dim: int, k: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = (np.frombuffer(batch.column(c)[i].as_py(), "<i8") for c in ("ids", "vectors"))
                query_ids = batch.column("id")[i].values.to_numpy()
                found = list(top_products(_matrix(batch.column("x")[i].values, dim), vectors.reshape(-1, dim), query_ids, ids, k))
                if found:
                    at, other, score = (np.array(c, np.int64) for c in zip(*found))
                    yield pa.record_batch([pa.array(query_ids[at]), pa.array(other), pa.array(score)], names=["query_id", "vec_id", "score"])

    return compare
