"""Dealing documents to shards by consistent hashing with bounded loads.

Shards own many points on a ring of hash values.  A document belongs to the
first point clockwise of its own hash.  A shard that is full passes further
documents on clockwise, so shards stay balanced, and a change in the number of
shards moves few documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.placing import running_totals
from shelfwise.llm.store import literal_table, stored

RING = 1 << 32


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise."""
    def at(shard: int, i: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:4], "big")

    return sorted((at(s, i), s) for s in range(shards) for i in range(points))


def room(total: int, shards: int, headroom: float) -> list[int]:
    """How many documents each shard may hold.  Without headroom, counts differ by one at most."""
    even = [total // shards + (s < total % shards) for s in range(shards)]
    return [int(n * (1 + headroom)) for n in even]


def fill(arcs: list[int], owner: list[int], limits: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which shard takes which documents of each arc of the ring.

    ``arcs`` counts the documents on each arc and ``owner`` names its shard.
    Every shard first takes documents of its own arcs; what finds no room goes
    on clockwise to the next shard that has some.  Returns (arc, first, end,
    shard, slot): documents ``first`` to ``end`` of the arc, in ring order, get
    slots from ``slot`` on.
    """
    used, taken, spans = [0] * len(limits), [0] * len(arcs), []

    def take(arc: int, shard: int) -> None:
        n = min(arcs[arc] - taken[arc], limits[shard] - used[shard])
        if n > 0:
            spans.append((arc, taken[arc], taken[arc] + n, shard, used[shard]))
            taken[arc] += n
            used[shard] += n

    for arc, shard in enumerate(owner):
        take(arc, shard)
    for arc in range(len(arcs)):
        step = arc
        while taken[arc] < arcs[arc]:
            step = (step + 1) % len(arcs)
            take(arc, owner[step])
    return spans


def shard_documents(
    docs: DataFrame, shards: int, key: str = "doc_id", points: int = 64, headroom: float = 0.0, carry: list[str] | None = None
) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all, if not given), ``_shard`` and ``_slot``.

    ``points`` is the number of ring points per shard.  A shard holds up to
    1 + ``headroom`` times its even share; more headroom moves fewer documents
    when shards are added.  Slots number a shard's documents from 0 without
    gaps.  Only one count per ring arc reaches the driver.

    Rows are placed by ``key`` alone; rows of the same key, and of a null key,
    share a place on the ring and may still be dealt to several shards when one
    is full.  Null and empty texts are dealt like others.  An empty table
    gives an empty result.
    """
    ring = ring_points(shards, points)
    ends = [p for p, _ in ring]
    carry = carry or docs.columns
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(RING))
    # Carried columns travel as one value, so they may have any name.
    rows = stored(docs.select(F.struct(*carry).alias("_row_of"), place.alias("_place"), F.lit(1).cast("long").alias("_one")), "ring-places")
    arc = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e < F.col("_place"))) % len(ring)
    rows = rows.withColumn("_arc", arc)
    counts = {r._arc: r["count"] for r in rows.groupBy("_arc").count().collect()}
    arcs = [counts.get(i, 0) for i in range(len(ring))]
    total = sum(arcs)
    spans = fill(arcs, [s for _, s in ring], room(total, shards, headroom))
    table = literal_table(
        docs.sparkSession, spans, "_on int, _first long, _end long, _shard int, _from long"
    )
    placed = running_totals(rows, "_arc", ["_place", "_row_of"], "_one", total)
    inside = (F.col("_arc") == F.col("_on")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return placed.join(F.broadcast(table), inside).select(
        "_row_of.*", "_shard", (F.col("_from") + F.col("_rank") - F.col("_first")).alias("_slot")
    )


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write documents dealt by :func:`shard_documents` as one folder per shard, in slot order."""
    dealt.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot").write.partitionBy("_shard").parquet(path)
