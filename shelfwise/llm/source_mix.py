"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of equal
length.  Every output shard draws how many of its slots each source gets; the
slots of a source then run through its blocks in a pseudorandom order, pass
after pass, and blocks are joined to slots by their index.  A source repeats
no block before all of its blocks were used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.placing import running_totals
from shelfwise.llm.store import literal_table, stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 24


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], share: float, repeats: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives more than ``repeats`` times its own words; what it can't
    give goes to the others by weight.
    """
    left, targets = share * sum(sizes), [0.0] * len(sizes)
    open_sources = [i for i, n in enumerate(sizes) if n > 0]
    while open_sources:
        rate = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if rate * weights[i] >= repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = repeats * sizes[i] if full else rate * weights[i]
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in full] if full else []
    return targets


@dataclass
class Mix:
    """``placed``: the documents with their source's figures and position.
    ``draws``: one row per output slot, naming the block it takes."""

    placed: DataFrame
    draws: DataFrame
    block: int
    carry: list[str]

    def _own(self) -> dict[str, str]:
        """The carried columns' names, and those they have in ``placed``."""
        return {name: f"_carried_{i}" for i, name in enumerate(self.carry)}

    def words_taken(self) -> DataFrame:
        """One row per document: its carried columns, ``_size`` in words, its source's
        ``_source_size`` and ``_target``, and ``_taken``, the words that the mix takes."""
        own = self._own()
        parts = self.placed.withColumn("_block", F.explode_outer(self._blocks()))
        times = self.draws.groupBy("_source", "_block").agg(F.count(F.lit(1)).alias("_times"))
        words = F.least(F.col("_start") + F.col("_size"), (F.col("_block") + 1) * self.block) - F.greatest(
            F.col("_start"), F.col("_block") * self.block
        )
        return (
            parts.join(times, ["_source", "_block"], "left")
            .groupBy("_source", "_rank", *own.values(), "_size", "_source_size", "_target")
            .agg(F.sum(F.coalesce(words * F.col("_times"), F.lit(0))).cast("long").alias("_taken"))
            .select(*[F.col(c).alias(name) for name, c in own.items()], "_size", "_source_size", "_target", "_taken")
        )

    def passages(self, text: str = "text") -> DataFrame:
        """The mixed corpus: for each slot, the passages of its block, one row per document in it.

        Columns are the carried ones, with ``text`` cut to the passage, in no
        set order; ``draws`` has the slots of each block.  A document inside one block stays as it
        is.  Where a text is cut, white space goes with the word after it.
        """
        own = self._own()
        full = F.col(own.pop(text))
        words = F.regexp_extract_all(full, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
        first = F.col("_start")

        def passage(block: Column, words: Column) -> Column:
            start = F.greatest(block * self.block - first, F.lit(0).cast("long"))
            end = F.least((block + 1) * self.block - first, F.col("_size"))
            cut = F.array_join(F.slice(words, (start + 1).cast("int"), (end - start).cast("int")), "")
            return F.struct(block.alias("_block"), F.when(F.size(self._blocks()) == 1, full).otherwise(cut).alias("_text"))

        whole = F.size(self._blocks()) == 1
        parts = (
            self.placed.where(F.col("_size") > 0)
            # A list of one list: bound to a name there, the words are split once for all blocks.
            .withColumn("_parts", F.flatten(F.transform(F.array(F.when(~whole, words)), lambda w: F.transform(self._blocks(), lambda b: passage(b, w)))))
            .select("_source", *own.values(), F.inline("_parts"))
        )
        named = [F.col(own.get(c, "_text")).alias(c) for c in self.carry]
        return parts.join(self.draws, ["_source", "_block"]).select(*named)

    def _blocks(self) -> Column:
        """Indexes of the blocks that a document's words lie in; none for no words."""
        last = F.col("_start") + F.col("_size") - 1
        return F.when(
            F.col("_size") > 0,
            F.sequence(F.floor(F.col("_start") / self.block), F.floor(last / self.block)),
        )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    repeats: int = 2,
    block: int = 256,
    shard_slots: int = 1024,
    seed: int = 17,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> Mix:
    """Draw a corpus of ``share`` times all words of ``docs``, mixed by source.

    ``weights`` go to the sources in code point order of their names, null
    last, and repeat when there are more sources.  ``carry`` names the columns
    to keep.  The list of sources with its word counts is the recipe of the mix
    and is held on the driver; everything that grows with the documents is not.

    Null, empty and blank texts have no words and are never taken.  Repeated
    rows each count and are taken on their own.  An empty table gives an empty
    mix.  The same rows and seed always give the same mix.
    """
    spark = docs.sparkSession
    own = [f"_carried_{i}" for i in range(len(carry))]
    sized = docs.select(*[F.col(c).alias(name) for c, name in zip(carry, own)], F.col("source").alias("_origin"), word_count(F.col(text)).alias("_size"), F.xxhash64(text).alias("_hash"))
    if text not in carry:
        sized = stored(sized, "mix-sizes")
    totals = sized.groupBy("_origin").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("rows"))
    found = totals.orderBy(F.asc_nulls_last("_origin")).collect()
    sizes = [r.words for r in found]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(found))], share, repeats)
    blocks = [-(-n // block) for n in sizes]
    slots = [min(repeats * b, round(t * b / n)) if n else 0 for t, b, n in zip(targets, blocks, sizes)]
    recipe = literal_table(
        spark,
        [(r._origin, i, sizes[i], targets[i]) for i, r in enumerate(found)],
        "_name string, _source int, _source_size long, _target double",
    )
    known = sized.join(F.broadcast(recipe), F.col("_origin").eqNullSafe(F.col("_name"))).drop("_name", "_origin")
    placed = running_totals(known, "_source", ["_hash", *own], "_size", sum(r.rows for r in found)).drop("_hash")
    return Mix(placed, _draws(spark, slots, blocks, shard_slots, seed), block, list(carry))


def _draws(spark, slots: list[int], blocks: list[int], shard_slots: int, seed: int) -> DataFrame:
    """``_shard, _slot, _source, _block``: the block that each output slot takes.

    Each slot draws its source by the sources' shares, so a shard's counts are
    multinomial.  Draws of a source beyond its number of slots go to the
    sources that were drawn too rarely; so the totals are met exactly.
    """
    total = sum(slots)
    if not total:
        return spark.range(0).select(
            F.col("id").alias("_shard"), F.col("id").alias("_slot"), F.col("id").cast("int").alias("_source"), F.col("id").alias("_block")
        )
    edges, upto = [], 0
    for n in slots:
        upto += n
        edges.append(upto)
    point = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total))
    drawn = spark.range(total).select(
        F.floor(F.col("id") / shard_slots).alias("_shard"),
        F.col("id").alias("_slot"),
        _first_above(edges, point).alias("_source"),
    )
    counts = drawn.groupBy("_shard", "_source").agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.select(
        F.col("_shard"),
        F.col("_source"),
        F.expr(
            "coalesce(sum(_n) over (partition by _source order by _shard rows between unbounded preceding and 1 preceding), 0)"
        ).alias("_earlier"),
    )
    numbered = (
        drawn.withColumn("_carried", F.expr("row_number() over (partition by _shard, _source order by _slot)"))
        .join(earlier, ["_shard", "_source"])
        .select("_shard", "_slot", "_source", (F.col("_earlier") + F.col("_carried") - 1).alias("_turn"))
    )
    drawn_by_source = {r._source: r.n for r in counts.groupBy("_source").agg(F.sum("_n").alias("n")).collect()}
    lacking, upto = [], 0
    for i, n in enumerate(slots):
        upto += max(0, n - drawn_by_source.get(i, 0))
        lacking.append(upto)
    limit = F.element_at(F.array(*[F.lit(n).cast("long") for n in slots]), F.col("_source") + 1)
    within = numbered.where(F.col("_turn") < limit)
    beyond = numbered.where(F.col("_turn") >= limit).select(
        "_shard", "_slot", (F.expr("row_number() over (order by _slot)") - 1).cast("long").alias("_spare")
    )
    # The spare slots follow those that each lacking source has already.
    base = [drawn_by_source.get(i, 0) - (lacking[i - 1] if i else 0) for i in range(len(slots))]
    moved = beyond.withColumn("_source", _first_above(lacking, F.col("_spare"))).select(
        "_shard",
        "_slot",
        "_source",
        (F.col("_spare") + F.element_at(F.array(*[F.lit(n).cast("long") for n in base]), F.col("_source") + 1)).alias("_turn"),
    )
    size = F.element_at(F.array(*[F.lit(max(b, 1)).cast("long") for b in blocks]), F.col("_source") + 1)
    turns = within.unionByName(moved).withColumn("_blocks", size)
    return turns.select(
        "_shard",
        "_slot",
        "_source",
        shuffled_index(
            F.pmod(F.col("_turn"), F.col("_blocks")),
            F.col("_blocks"),
            F.xxhash64(F.lit(seed + 1), F.col("_source"), F.floor(F.col("_turn") / F.col("_blocks"))),
        ).alias("_block"),
    )


def shuffled_index(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0..size-1, chosen by ``key``, puts ``index``.

    A swap-or-not shuffle: each round pairs the positions by a random sum and
    swaps a pair or not by one hashed bit, so it works for any size.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        flip = F.xxhash64(key, turn, F.greatest(at, other), F.lit(1)).bitwiseAND(F.lit(1)) == 1
        return F.when(flip, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def _first_above(edges: list[int], value: Column) -> Column:
    """Index of the first edge above ``value``."""
    steps = F.array(*[F.lit(e).cast("long") for e in edges])
    return F.size(F.filter(steps, lambda e: e <= value))
