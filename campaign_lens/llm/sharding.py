"""Cut a corpus into shards of near-equal size without parting equal texts.

Equal texts form one atomic group. Groups are ordered by a hash of their text,
and the shards are contiguous runs of that order. The smallest capacity that
lets a greedy fill use no more than the wanted number of shards is found by
binary search, and the cuts are then placed as evenly as that capacity allows.

The search never needs the groups themselves. It works on byte totals of
ranges of the hash, summed by Spark, and asks for a finer split only of the few
ranges in which a cut can fall. So the driver holds a few thousand totals
whatever the corpus size, and no row leaves the JVM.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.operators.ordering import global_sequence
from campaign_lens.session import checkpointed

#: Each refinement splits a hash range into 2**BITS parts.
BITS = 12
KEY_BITS = 64


@dataclass(frozen=True)
class HashRange:
    """Groups whose hash starts at ``low`` and spans ``2**free_bits`` values."""

    low: int
    free_bits: int
    size: int
    groups: int
    largest: int

    @property
    def divisible(self) -> bool:
        return self.groups > 1


def _totals(groups: DataFrame, parents: list[HashRange]) -> list[HashRange]:
    """Byte totals one level below ``parents`` (all of one width)."""
    width = parents[0].free_bits
    free = max(0, width - BITS)
    part = F.shiftright("key", free) if free else F.col("key")
    if width < KEY_BITS:
        groups = groups.where(F.shiftright("key", width).isin([p.low >> width for p in parents]))
    rows = groups.groupBy(part.alias("part")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"), F.max("size").alias("largest")
    ).collect()
    return [HashRange(r["part"] << free, free, r["size"], r["groups"], r["largest"]) for r in rows]


def _greedy(ends: list[int], capacity: int, shards: int, fluid: bool = False) -> list[int] | None:
    """Ends of greedily filled shards, or None if ``shards`` do not suffice.

    ``fluid`` lets a cut fall inside a range, which no exact split can beat.
    """
    total, at, cuts = ends[-1], 0, []
    for _ in range(shards):
        reach = at + capacity
        if reach >= total:
            return [*cuts, total]
        to = reach if fluid else ends[i - 1] if (i := bisect_right(ends, reach)) else 0
        if to <= at:
            return None
        cuts.append(to)
        at = to
    return None


def _smallest(feasible, low: int, high: int) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def _search(ranges: list[HashRange], shards: int) -> tuple[set[int], list[int]]:
    """Ranges to refine (by position), or else the cuts (as positions)."""
    ends, at = [], 0
    for r in ranges:
        at += r.size
        ends.append(at)
    total, floor = at, max(max(r.largest for r in ranges), -(-at // shards))
    lower = _smallest(lambda c: _greedy(ends, c, shards, fluid=True) is not None, floor, total)
    upper = _smallest(lambda c: _greedy(ends, c, shards) is not None, lower, total)

    def touched(first: int, last: int) -> set[int]:
        """Divisible ranges with an inner point from ``first`` to ``last``."""
        i, found = bisect_right(ends, first), set()
        while i < len(ranges) and ends[i] - ranges[i].size < last:
            if ranges[i].divisible and ends[i] > first:
                found.add(i)
            i += 1
        return found

    if lower < upper:
        # The k-th cut of the best split lies between these two bounds.
        least, at = [], 0
        for _ in range(shards - 1):
            at = ends[i - 1] if (i := bisect_right(ends, at + lower)) else 0
            least.append(at)
        most = [min(total, upper * (k + 1)) for k in range(shards - 1)]
        if unknown := set().union(*(touched(a, b) for a, b in zip(least, most, strict=True))):
            return unknown, []

    # From the right: the first point from which the remaining shards suffice.
    starts = [e - r.size for e, r in zip(ends, ranges, strict=True)]
    earliest, at = [total], total
    for _ in range(shards):
        i = bisect_right(starts, at - upper - 1)
        at = starts[i] if i < len(starts) else at
        earliest.append(at)
    earliest.reverse()
    cuts, at, unknown = [], 0, set()
    for k in range(1, shards):
        ideal = at + (total - at) / (shards - k + 1)
        i = bisect_right(ends, ideal)
        before, after = (ends[i - 1] if i else 0), (ends[i] if i < len(ends) else total)
        if i < len(ranges) and ranges[i].divisible and before < ideal:
            unknown.add(i)
        to = before if ideal - before <= after - ideal else after
        reach = ends[j - 1] if (j := bisect_right(ends, at + upper)) else 0
        at = min(max(to, earliest[k], at), reach)
        cuts.append(at)
    return unknown, [bisect_right(ends, c) for c in cuts]


def shard_cuts(groups: DataFrame, shards: int) -> list[int | None]:
    """First hash of every shard but the first (None: the shard stays empty).

    ``groups`` has one row per atomic group: ``key`` (its 64-bit hash, which is
    its place in the order) and ``size``.
    """
    whole = HashRange(-(1 << (KEY_BITS - 1)), KEY_BITS, 0, 2, 0)
    ranges = sorted(_totals(groups, [whole]), key=lambda r: r.low)
    if not ranges:
        return [None] * (shards - 1)
    while True:
        unknown, cuts = _search(ranges, shards)
        if not unknown:
            return [ranges[i].low if i < len(ranges) else None for i in cuts]
        by_width: dict[int, list[HashRange]] = {}
        for i in unknown:
            by_width.setdefault(ranges[i].free_bits, []).append(ranges[i])
        kept = [r for i, r in enumerate(ranges) if i not in unknown]
        finer = [x for parents in by_width.values() for x in _totals(groups, parents)]
        ranges = sorted(kept + finer, key=lambda r: r.low)


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one; a null text has no bytes and
    goes with the empty ones. ``slot`` counts a shard's rows from 0 without
    gaps. Repeated rows get a slot each, an empty table gives an empty result,
    and other columns of ``docs`` are ignored. A group larger than an even
    share fills a shard by itself and the rest stays even.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ))
    groups = checkpointed(rows.groupBy("key").agg(F.sum("size").alias("size")))
    shard = F.lit(0)
    for cut in shard_cuts(groups, shards):
        if cut is not None:
            shard = shard + (F.col("key") >= F.lit(cut)).cast("int")
    placed = rows.withColumn("shard", shard)
    first, at = F.lit(0).cast("long"), 0
    for r in sorted(placed.groupBy("shard").count().collect()):
        first = F.when(F.col("shard") == r["shard"], F.lit(at)).otherwise(first)
        at += r["count"]
    numbered = global_sequence(placed, ["shard", "key", id_col], out="slot", start=0)
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("slot") - first).cast("long").alias("slot"))


def shard_documents_job(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it, with shards of near-equal bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
