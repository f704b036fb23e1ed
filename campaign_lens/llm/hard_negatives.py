"""Hard negatives: rows of another label that score nearly as high as an anchor's best of its own.

Every vector is stored with summaries at growing detail: cut into a few segments, then
into more, each segment by its mean and its deviation. Of two vectors, a segment adds to
the inner product what its means' product gives, more or less by at most the product of
the deviations. So a pair's score is bounded from the summaries alone, coarse ones first,
and only pairs that might still matter are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lens.llm.tables import written
from campaign_lens.llm.vectors import by_length, query_blocks, usable_vectors
from campaign_lens.session import new_run_dir

#: Segments per vector at each level of detail.
SEGMENTS = (4, 16)
#: A negative scores at least SHARED / WHOLE of the positive.
SHARED, WHOLE = 80, 100
ROWS_AT_ONCE = 1024
#: Below this share of pairs left, they are scored one by one instead of all at once.
SPARSE = 1 / 32
#: Bounds of a search that finds nothing.
NEVER = np.iinfo(np.int64).max, np.iinfo(np.int64).min
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def summarize(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Each vector's segment means, then its segment deviations, scaled by the segments' lengths.

    The product of two summaries is the most that the vectors' inner product can be;
    with one's deviations negated, it is the least.
    """
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    length = np.diff(cuts)
    mean = np.add.reduceat(vectors, cuts[:-1], 1) / length
    spread = np.add.reduceat((vectors - np.repeat(mean, length, 1)) ** 2, cuts[:-1], 1)
    return np.hstack([mean * np.sqrt(length), np.sqrt(spread)])


def with_summaries(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with its ``summaries``, one array per level."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.Series([None] * len(batch), dtype=object)
            for at, rows in by_length(batch["vector"]):
                for i, levels in zip(at, zip(*(summarize(rows, n) for n in SEGMENTS), strict=True), strict=True):
                    found.iat[i] = list(levels)
            yield batch.assign(summaries=found)

    rows = vectors.select("vec_id", F.col("label").cast("string"), "vector")
    return rows.mapInPandas(add, "vec_id long, label string, vector array<double>, summaries array<array<double>>")


class Search:
    """The first ``k`` rows for anchors of one vector length, each by one or more ranges of scores.

    ``least`` and ``most`` have a column per range. The least score that still
    counts rises as rows are found.
    """

    def __init__(self, anchors: pd.DataFrame, vectors: np.ndarray, least: np.ndarray, most: np.ndarray, same_label: bool, k: int) -> None:
        self.query, self.ids, self.labels = anchors.index.to_numpy(), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors, self.summaries = vectors, [summarize(vectors, n) for n in SEGMENTS]
        self.least, self.most, self.same_label, self.k = least.copy(), most, same_label, k
        self.best = np.empty((4, 0), np.int64)  # anchor, range, score, id

    def candidates(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list[np.ndarray]) -> tuple:
        """Anchor, row and exact score of every pair that the summaries cannot rule out."""
        code = pd.factorize(np.r_[self.labels, labels])[0]
        open_pairs = ((code[: len(self.ids), None] == code[len(self.ids) :]) == self.same_label) & (self.ids[:, None] != ids)
        low, high = self.least.min(1)[:, None], self.most.max(1)[:, None]
        # More than rounding can take from a bound.
        slack = 1e-9 * np.linalg.norm(self.vectors, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
        for own, theirs in zip(self.summaries, summaries, strict=True):
            half = own.shape[1] // 2
            means, spreads = own[:, :half] @ theirs[:, :half].T, own[:, half:] @ theirs[:, half:].T + slack
            open_pairs &= (means + spreads >= low) & (means - spreads <= high)
        anchor, row = np.nonzero(open_pairs)
        if len(anchor) < SPARSE * open_pairs.size:
            return anchor, row, np.einsum("ij,ij->i", self.vectors[anchor], vectors[row]).astype(np.int64)
        return anchor, row, (self.vectors @ vectors.T)[anchor, row].astype(np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list[np.ndarray]) -> None:
        anchor, row, score = self.candidates(ids, labels, vectors, summaries)
        found = [self.best]
        for i in range(self.least.shape[1]):
            hit = np.flatnonzero((score >= self.least[anchor, i]) & (score <= self.most[anchor, i]))
            found.append(np.stack([anchor[hit], np.full(len(hit), i), score[hit], ids[row[hit]]]))
        best = np.hstack(found)
        best = best[:, np.lexsort((best[3], -best[2], best[1], best[0]))]
        begins = np.flatnonzero(np.r_[True, (np.diff(best[:2]) != 0).any(0)][: best.shape[1]])
        rank = np.arange(best.shape[1]) - np.repeat(begins, np.diff(np.r_[begins, best.shape[1]]))
        last = best[:, rank == self.k - 1]
        self.least[last[0], last[1]] = last[2]
        self.best = best[:, rank < self.k]


def _first_rows(rows: DataFrame, anchors: pd.DataFrame, least: np.ndarray, most: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``query``, ``place``, ``rank``, ``score`` and ``vec_id`` of each range's first ``k`` rows."""
    state = rows.sparkSession.sparkContext.broadcast((anchors, least, most))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, low, high = state.value
        searches = {own.shape[1]: Search(asked.iloc[at], own, low[at], high[at], same_label, k) for at, own in by_length(asked["vector"])}
        for batch in batches:
            for at, vectors in by_length(batch["vector"]):
                if vectors.shape[1] not in searches:
                    continue
                for i in range(0, len(at), ROWS_AT_ONCE):
                    part = batch.iloc[at[i : i + ROWS_AT_ONCE]]
                    levels = [np.stack(level) for level in zip(*part["summaries"], strict=True)]
                    searches[vectors.shape[1]].add(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors[i : i + ROWS_AT_ONCE], levels)
        for search in searches.values():
            anchor, place, score, vec_id = search.best
            yield pd.DataFrame({"query": search.query[anchor], "place": place, "score": score, "vec_id": vec_id})

    order = Window.partitionBy("query", "place").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInPandas(scan, "query int, place int, score long, vec_id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``vec_id``, ``label`` and ``vector``, whose components must be
    whole numbers; other columns are ignored, and so are rows of ``vectors`` without
    a label. An anchor's positives are its ``positives`` best other rows of the same
    label; each gets the ``negatives`` best rows of other labels that score no more
    than it and at least 80% of it. Ties go to the smaller id. A repeated row counts
    each time, but no row with the anchor's own id does. Vectors of another length
    than the anchor's take no part. Without anchors or rows the result is empty.
    """
    spark = vectors.sparkSession
    rows = written(with_summaries(vectors.where("label is not null")), "vector-summaries")
    size = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0
    if size >= 2**53:
        raise OverflowError("inner products of these vectors may not be exact")
    path, blocks = new_run_dir(spark, "hard-negatives"), 0
    for block in query_blocks(anchors.where("label is not null").select("vec_id", F.col("label").cast("string"), "vector")):
        if not len(block):
            continue
        everything = np.full((len(block), 1), NEVER[1]), np.full((len(block), 1), NEVER[0])
        best = _first_rows(rows, block, *everything, True, positives).toPandas()
        least, most = np.full((len(block), positives), NEVER[0]), np.full((len(block), positives), NEVER[1])
        query, place, score = best["query"], best["rank"] - 1, best["score"]
        least[query, place], most[query, place] = -(-SHARED * score // WHOLE), score
        named = pd.DataFrame({"query": query, "place": place, "anchor_id": block["vec_id"].to_numpy()[query], "positive_id": best["vec_id"], "positive_score": score})
        pairs = spark.createDataFrame(named, "query int, place int, anchor_id long, positive_id long, positive_score long")
        found = _first_rows(rows, block, least, most, False, negatives).join(F.broadcast(pairs), ["query", "place"])
        found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode(
            "append").parquet(path)
        blocks += 1
    return spark.read.schema(NEGATIVES).parquet(path) if blocks else spark.createDataFrame([], NEGATIVES)


def hard_negatives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in 1/256 steps.

    Every seventh row first moves on to the next label, so that some labels are wrong.
    """
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = usable_vectors(table.withColumn("label", moved), keep=("label",)).where("label is not null")
    steps = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return hard_negatives(steps, steps.where("vec_id % 100 = 0"))
