"""Mix sources to target weights by repeating or leaving out whole documents.

A source that must supply r times its words gives every document r copies. The
whole part of r is sure; the fraction is a probability that pivotal rounding
turns into 0 or 1. Two documents at a time, one hands probability to the other
until one of them is settled, in amounts that keep the expected number of words.
Buckets of documents are settled side by side, each leaves at most one open
document, and the open ones meet in ever fewer buckets until one per source is
left. That one is rounded, so a source's words miss its target by half a document
at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.tables import written
from campaign_lens.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: No source is asked for more than this many times its words.
MOST_COPIES = 3
BUCKET_ROWS = 4096
FAN_IN = 64


def target_words(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, null last, take the weights in turn and share
    the words of all of them. What a source cannot give within ``MOST_COPIES``
    times its size goes to the others by weight, until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    full: dict[str | None, float] = {}
    while True:
        rest = [s for s in ordered if s not in full]
        share = (sum(sizes.values()) - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: float(MOST_COPIES * sizes[s]) for s in rest if share * weight[s] > MOST_COPIES * sizes[s]}
        if not over:
            return full | {s: share * weight[s] for s in rest}
        full |= over


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding of one bucket; at most one row keeps a fraction."""
    rows = rows.sort_values(["size", "turn", "row"], ascending=[False, True, True])
    chance, size = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy(float)
    draws = np.random.default_rng(int(rows["turn"].iloc[0]) & 0x7FFFFFFF).random(len(rows))
    held = -1
    for i in range(len(rows)):
        if not 0 < chance[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        # In words, how far can each of the two rise or fall?
        up = min((1 - chance[held]) * size[held], chance[i] * size[i])
        down = min(chance[held] * size[held], (1 - chance[i]) * size[i])
        move = up if draws[i] * (up + down) < down else -down
        for j, by in ((held, move), (i, -move)):
            chance[j] += by / size[j]
            if min(chance[j], 1 - chance[j]) < 1e-9:
                chance[j] = round(chance[j])
        held = held if 0 < chance[held] < 1 else i if 0 < chance[i] < 1 else -1
    return rows.assign(chance=chance)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts words. A document without words has no copies and null
    sources are one source. Repeated rows are documents of their own. Choices
    depend on ids and sizes alone, so reruns agree on any cluster.
    """
    return _mixed(docs, F.monotonically_increasing_id(), weights).drop("row")


def _mixed(docs: DataFrame, row: Column, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """What ``mix_sources`` returns, and ``row``, the number that tells rows apart."""
    spark = docs.sparkSession
    sized = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), row.alias("row")
    ))
    sources = {r["source"]: (r["size"], r["n"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    targets = target_words({s: size for s, (size, _) in sources.items()}, weights)
    table = spark.createDataFrame(
        [(s, size, float(targets[s]), targets[s] / size if size else 0.0, -(-n // BUCKET_ROWS)) for s, (size, n) in sources.items()],
        "mixed_source string, source_size long, target double, ratio double, buckets int",
    )
    turn = F.xxhash64(F.col("doc_id"), F.col("size"))
    planned = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("mixed_source"))).select(
        "row", "doc_id", "source", "size", "source_size", "target",
        F.floor("ratio").cast("int").alias("sure"), (F.col("ratio") - F.floor("ratio")).alias("chance"),
        turn.alias("turn"), F.pmod(F.xxhash64(turn), F.col("buckets")).cast("int").alias("bucket"),
    )
    open_rows = planned.where("size > 0").select("source", "bucket", "turn", "row", "size", "chance")
    level, settled = max([-(-n // BUCKET_ROWS) for _, n in sources.values()], default=1), []
    while True:
        done = checkpointed(open_rows.groupBy("source", "bucket").applyInPandas(_settle, open_rows.schema))
        settled.append(done.where("chance in (0, 1)"))
        open_rows = done.where("chance not in (0, 1)").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN).cast("int"))
        if level == 1:
            break
        level = -(-level // FAN_IN)
    extra = open_rows.withColumn("chance", F.round("chance"))
    for part in settled:
        extra = extra.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("sure") + F.col("extra")).otherwise(0).cast("int")
    return (
        planned.join(extra.select("row", F.col("chance").cast("int").alias("extra")), "row", "left")
        .withColumn("copies", copies)
        .select("row", "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, also where rows share a ``doc_id``."""
    # Written once, so that the numbers stay with their rows.
    numbered = written(docs.withColumn("mixed_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = _mixed(numbered, F.col("mixed_row")).where("copies > 0").select(F.col("row").alias("taken_row"), F.col("copies").alias("mixed_copies"))
    return (
        numbered.join(copies, F.col("mixed_row") == F.col("taken_row"))
        .withColumn("mixed_copies", F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))))
        .select(*[numbered[c] for c in docs.columns])
    )
