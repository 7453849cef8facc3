"""Mixing text sources to target weights with a low-discrepancy schedule.

Each source's documents, in a seeded shuffle, form one stream of words cut into
equal blocks. The schedule's slots are van der Corput points mapped through the
sources' cumulative slot counts: any stretch of the mix holds each source close
to its share. The k-th slot of a source takes the k-th block of its stream, which
starts over when it ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.llm.common import hash_chunk, running_totals, stored

BLOCK_WORDS = 4096
SLOT_CHUNK = 1 << 16


@dataclass(frozen=True)
class SourceShare:
    """What the mix takes of one source."""

    source: str | None
    size: int
    target: float

    @property
    def words(self) -> int:
        return round(self.target)

    def slots(self, block: int) -> int:
        """Blocks to schedule: whole passes over the source, then what is left."""
        if not self.size:
            return 0
        passes, rest = divmod(self.words, self.size)
        return passes * -(-self.size // block) + -(-rest // block)


def share_targets(sizes: list[int], weights: list[float], budget: float, repeats: float) -> list[float]:
    """Split ``budget`` by weight, none above ``repeats`` times its size.

    What a full source cannot take is shared again among the others by weight. A
    budget above all limits fills every source to its limit.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(budget), [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def _source_index(source: Column, shares: list[SourceShare]) -> Column:
    named = [s.source for s in shares if s.source is not None]
    index = F.array_position(F.array(*map(F.lit, named)), source) - 1 if named else F.lit(0)
    return F.when(source.isNull(), F.lit(len(named))).otherwise(index).cast("int")


def slot_schedule(spark: SparkSession, counts: list[int]) -> DataFrame:
    """(position, source_index, rank): ``counts[i]`` slots of each source i, evenly interleaved.

    Reversing the bits of 0 .. 2^m - 1 permutes them, so every source gets exactly
    its count; positions past the last count stay empty.
    """
    total = sum(counts)
    bits = max(1, (total - 1).bit_length())
    ends, end = [], 0
    for count in counts:
        end += count
        ends.append(end)
    digits = F.reverse(F.lpad(F.bin("id"), bits, "0"))
    slots = spark.range(1 << bits).withColumn("_point", F.conv(digits, 2, 10).cast("bigint"))
    slots = slots.where(F.col("_point") < total)
    passed = F.filter(F.array(*[F.lit(e).cast("bigint") for e in ends]), lambda e: e <= F.col("_point"))
    slots = slots.select(
        F.col("id").alias("position"),
        F.size(passed).alias("source_index"),
        F.floor(F.col("id") / SLOT_CHUNK).cast("int").alias("_chunk"),
        F.lit(1).alias("_one"),
    )
    return running_totals(slots, "source_index", "_chunk", ["position"], "_one", "rank").drop("_chunk", "_one")


def mix_sources(records: DataFrame, shares: list[SourceShare], block: int = BLOCK_WORDS) -> DataFrame:
    """Which words of which record stand where in the mix.

    ``records`` is a stored table of (row, source, size, draw): a unique number, and
    a 64-bit hash by which each source is shuffled. Returns its columns and ``position`` (the slot), ``first_word`` and ``words``:
    one row per record, block and slot, and for blocks that the mix leaves out a
    row with null ``position`` and 0 ``words``. Sources are those of ``shares``.
    """
    spark = records.sparkSession
    keyed = records.withColumns(
        {"source_index": _source_index(F.col("source"), shares), "_chunk": hash_chunk("draw")}
    )
    placed = running_totals(keyed, "source_index", "_chunk", ["draw", "row"], "size", "_start").drop("_chunk")
    last = F.greatest(F.col("_start"), F.col("_start") + F.col("size") - 1)
    whole = lambda c: F.floor(c / block).cast("bigint")
    pieces = placed.withColumn("_block", F.explode(F.sequence(whole(F.col("_start")), whole(last))))

    sizes = F.array(*[F.lit(s.size).cast("bigint") for s in shares])
    words = F.array(*[F.lit(s.words).cast("bigint") for s in shares])
    slots = slot_schedule(spark, [s.slots(block) for s in shares])
    slots = slots.withColumns({"_size": sizes[F.col("source_index")], "_words": words[F.col("source_index")]})
    slots = slots.withColumn("_blocks", F.ceil(F.col("_size") / block))
    slots = slots.withColumns({
        "_pass": F.floor(F.col("rank") / F.col("_blocks")).cast("bigint"),
        "_block": F.pmod("rank", "_blocks").cast("bigint"),
    })
    # The last slot of a source takes only the words its target still lacks.
    lacking = F.col("_words") - F.col("_pass") * F.col("_size") - F.col("_block") * block
    slots = slots.select("source_index", "_block", "position", F.least(lacking, F.lit(block)).alias("_take"))

    joined = pieces.join(slots, ["source_index", "_block"], "left")
    begin = F.greatest(F.col("_start"), F.col("_block") * block)
    end = F.least(F.col("_start") + F.col("size"), F.col("_block") * block + F.coalesce("_take", F.lit(0)))
    return joined.select(
        *records.columns, "position", (begin - F.col("_start")).alias("first_word"),
        F.greatest(end - begin, F.lit(0)).cast("bigint").alias("words"),
    )


def source_shares(
    records: DataFrame, weights: tuple[float, ...], budget: float, repeats: float
) -> list[SourceShare]:
    """Targets of the sources in code-point order, null last; ``weights`` repeat over them.

    ``budget`` is a multiple of all sizes. One row per source reaches the driver,
    as a mix names a weight for each.
    """
    totals = records.groupBy("source").agg(F.sum("size").alias("size")).collect()
    known = sorted((r["source"] is None, r["source"] or "", int(r["size"])) for r in totals)
    sizes = [size for _, _, size in known]
    each = [weights[i % len(weights)] for i in range(len(known))]
    targets = share_targets(sizes, each, budget * sum(sizes), repeats)
    return [SourceShare(None if null else name, size, t) for (null, name, size), t in zip(known, targets)]


def taken_words(
    documents: DataFrame, size: Column, weights: tuple[float, ...], budget: float, repeats: float, seed: int = 42
) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target`` (their source's) and ``taken``.

    ``taken`` counts the words that the mix takes of the document, repeats included.
    A document without words takes none; a null source is a source of its own.
    The shuffle follows ``doc_id``, so reruns agree; equal rows may swap places.
    """
    rows = documents.withColumn("size", size.cast("bigint")).withColumns({
        "row": F.monotonically_increasing_id(),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "source", "size"),
    })
    rows = stored(rows, "mixing")
    shares = source_shares(rows, weights, budget, repeats) or [SourceShare(None, 0, 0.0)]
    mix = mix_sources(rows.select("row", "source", "size", "draw"), shares)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    index = _source_index(F.col("source"), shares)
    described = rows.withColumns({
        "source_size": F.array(*[F.lit(s.size).cast("bigint") for s in shares])[index],
        "target": F.array(*[F.lit(s.target) for s in shares])[index],
    })
    return described.join(taken, "row").drop("row", "draw")


def repeat_documents(
    documents: DataFrame, size: Column, weights: tuple[float, ...], budget: float, repeats: float
) -> DataFrame:
    """The mix as whole documents: each stands in it as often as its words are taken, rounded.

    Documents without words are left out.
    """
    packed = documents.select("doc_id", "source", size.alias("size"), F.struct(*documents.columns).alias("own"))
    taken = taken_words(packed, F.col("size"), weights, budget, repeats)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return taken.withColumn("copies", F.explode(F.array_repeat(F.lit(1), copies))).select("own.*")
