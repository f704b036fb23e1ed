"""Score documents by how much more they read like a target than like the corpus.

Two n-gram models of the same order, smoothing and vocabulary (all bytes) are
counted, one over the target's documents and one over the whole corpus. A
document's score is its cross-entropy under the target model minus that under
the corpus model, per byte: below zero, it is closer to the target.

Every n-gram of the corpus has its costs under both models in one table. The most
common ones are broadcast; what else a text holds is joined to the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lens.llm.context_models import ORDER, count_grams, gram_windows
from campaign_lens.llm.tables import broadcast_if_small, written

#: Up to so many n-grams (16 bytes each) are broadcast.
BROADCAST_GRAMS = 1 << 21


def _chance(n: str, shorter: str) -> Column:
    """A byte's chance after its context: by counts, or by escape to the shorter context."""
    same = Window.partitionBy("context")
    total, seen = F.sum(n).over(same), F.col(n) > 0
    distinct = F.sum(seen.cast("int")).over(same)
    rest = 1 - F.sum(F.when(seen, F.col(shorter)).otherwise(0.0)).over(same)
    escape = F.when(distinct < 256, distinct / (total + distinct)).otherwise(0.0)
    return (
        F.when(total == 0, F.col(shorter))
        .when(seen, F.col(n) / total * (1 - escape))
        .otherwise(escape * F.col(shorter) / F.greatest(rest, F.col(shorter)))
    )


def gram_costs(counts: DataFrame) -> DataFrame:
    """``gram``, its count ``n``, and the bits its last byte costs under both models.

    ``counts`` has every ``gram`` of the corpus, and how often the ``corpus`` and
    the ``target`` hold it.
    """
    shorter = None
    for order in range(ORDER + 1):
        code = F.col("gram").bitwiseAND((1 << 8 * (order + 1)) - 1)
        each = counts.groupBy(code.alias("code")).agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
        if shorter is None:
            each = each.withColumns({"corpus_shorter": F.lit(1 / 256), "target_shorter": F.lit(1 / 256)})
        else:
            each = each.withColumn("up", F.col("code").bitwiseAND((1 << 8 * order) - 1)).join(shorter, "up")
        chances = each.withColumn("context", F.shiftright("code", 8)).select(
            "code", "corpus", _chance("corpus", "corpus_shorter").alias("in_corpus"), _chance("target", "target_shorter").alias("in_target"))
        shorter = chances.select(F.col("code").alias("up"), F.col("in_corpus").alias("corpus_shorter"), F.col("in_target").alias("target_shorter"))
    return chances.select(F.col("code").alias("gram"), F.col("corpus").alias("n"), (-F.log2("in_target")).alias("target_bits"), (-F.log2("in_corpus")).alias("corpus_bits"))


def _least_common(costs: DataFrame) -> int:
    """The smallest power of two so that few enough n-grams occur as often; 1 if all do."""
    sizes = {r["power"]: r["count"] for r in costs.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()}
    held = 0
    for power in sorted(sizes, reverse=True):
        held += sizes[power]
        if held > BROADCAST_GRAMS:
            return 1 << (power + 1)
    return 1


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, both losses in bits per token, and ``score``.

    ``target_ids`` holds the ``doc_id`` of the target's documents; repeated and
    null ids in it do not matter. All documents are counted and scored, by
    their whole texts. Losses and score are null for a null or empty text, and
    for every text if the target has none.
    """
    spark = docs.sparkSession
    target = broadcast_if_small(
        target_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("in_target", F.lit(True))
    )
    parts = count_grams(docs.select("doc_id", "text").join(target, "doc_id", "left").select(
        F.when(F.col("in_target"), "target").otherwise("rest").alias("label"), "text"
    ))
    # The corpus is the target and the rest, so its counts are sums of theirs.
    counts = written(parts.groupBy("gram").agg(
        F.sum("n").alias("corpus"), F.sum(F.when(F.col("label") == "target", F.col("n")).otherwise(0)).alias("target")), "gram-counts")
    if counts.where("target > 0").isEmpty():
        empty = F.lit(None).cast("double")
        return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_tokens"),
                           empty.alias("target_loss"), empty.alias("corpus_loss"), empty.alias("score"))
    costs = written(gram_costs(counts), "gram-costs")
    least = _least_common(costs)
    common = costs.where(F.col("n") >= least).select("gram", F.col("target_bits").cast("float"), F.col("corpus_bits").cast("float")).toArrow()
    grams = common["gram"].to_numpy().astype(np.uint32)
    order = np.argsort(grams)
    shared = spark.sparkContext.broadcast((grams[order], *(common[c].to_numpy()[order] for c in ("target_bits", "corpus_bits"))))

    @F.pandas_udf("n_tokens long, target double, corpus double, rare array<long>")
    def add_up(texts: pd.Series) -> pd.DataFrame:
        known, *bits = shared.value
        size, sums = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)))
        rare: list[list[int]] = [[] for _ in range(len(texts))]
        for gram, starts, stops, owners in gram_windows(texts):
            np.add.at(size, owners, stops - starts)
            at = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
            found = known[at] == gram if len(known) else np.zeros(len(gram), bool)
            pairs = np.stack([starts, stops], 1).ravel()
            for k in range(2):
                cost = np.append(np.where(found, bits[k][at], np.float32(0)) if len(known) else np.zeros(len(gram)), 0)
                np.add.at(sums[k], owners, np.add.reduceat(cost, pairs, dtype=np.float64)[::2])
            if least > 1:
                for owner, start, stop in zip(owners, starts, stops, strict=True):
                    rare[owner] += gram[start:stop][~found[start:stop]].tolist()
        return pd.DataFrame({"n_tokens": size, "target": sums[0], "corpus": sums[1], "rare": rare})

    sums = docs.select("doc_id", add_up("text").alias("x")).select("doc_id", "x.*")
    if least > 1:
        sums = written(sums.withColumn("row", F.monotonically_increasing_id()), "common-sums")
        more = sums.select("row", F.explode("rare").alias("gram")).join(costs.where(F.col("n") < least), "gram").groupBy("row").agg(
            F.sum("target_bits").alias("more_target"), F.sum("corpus_bits").alias("more_corpus"))
        sums = sums.join(more, "row", "left").withColumns({
            k: F.col(k) + F.coalesce(f"more_{k}", F.lit(0.0)) for k in ("target", "corpus")})
    loss = {k: F.when(F.col("n_tokens") > 0, F.col(k) / F.col("n_tokens")) for k in ("target", "corpus")}
    return sums.select("doc_id", "n_tokens", loss["target"].alias("target_loss"), loss["corpus"].alias("corpus_loss"), (loss["target"] - loss["corpus"]).alias("score"))


def score_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document against the documents that people marked as good ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    good = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1")
    return score_documents(docs, good)
