"""Exact best inner products of every query over all vectors.

Scores are never stored. Each pass scores everything again and counts, for every
query, how many scores fall into each bin of a shrinking range, until the bin
that holds the query's k-th best score is a single value. A last pass returns the
scores above that value, and as many equal to it as are needed, by smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lens.llm.vectors import by_length, query_blocks, usable_vectors

#: A pass narrows each query's range to one of 2**BIN_BITS bins.
BIN_BITS = 12
ROWS_AT_ONCE = 2048
NOTHING = np.iinfo(np.int64).min


def _scores(queries: pd.DataFrame, batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores (query by row) of a batch, some rows at a time.

    Whole numbers up to 2**53 are exact as doubles, which multiply fastest.
    A query's own row, and vectors of another length, score ``NOTHING``.
    """
    wanted, ids = queries["vec_id"].to_numpy(), batch["vec_id"].to_numpy()
    for at, rows in by_length(batch["vector"]):
        for own, asked in by_length(queries["vector"]):
            if rows.shape[1] != asked.shape[1]:
                continue
            exact = np.abs(rows).max() * np.abs(asked).max() * rows.shape[1] < 2**53
            left = asked if exact else asked.astype(np.int64)
            for i in range(0, len(rows), ROWS_AT_ONCE):
                block, names = rows[i : i + ROWS_AT_ONCE], ids[at[i : i + ROWS_AT_ONCE]]
                part = left @ (block if exact else block.astype(np.int64)).T
                out = np.full((len(queries), len(block)), NOTHING)
                out[own] = part.astype(np.int64)
                out[wanted[:, None] == names[None, :]] = NOTHING
                yield names, out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=1)[:, -k:] if scores.shape[1] > k else scores


def _locate(rows: DataFrame, queries: pd.DataFrame, k: int, bound: int) -> np.ndarray:
    """Each query's k-th best score, or ``NOTHING`` if it has fewer scores.

    A task counts only its own k best scores of a query: no other score of the
    task can be among the k best of all.
    """
    spark = rows.sparkSession
    low, above = np.full(len(queries), -bound), np.zeros(len(queries), np.int64)
    bits = int(2 * bound + 1).bit_length()
    found = np.ones(len(queries), bool)
    while bits > 0:
        bits = max(0, bits - BIN_BITS)
        state = spark.sparkContext.broadcast((queries, low, bits))

        def count(batches: Iterator[pd.DataFrame], state=state) -> Iterator[pd.DataFrame]:
            asked, start, shift = state.value
            best = np.empty((len(asked), 0), np.int64)
            for batch in batches:
                for _, scores in _scores(asked, batch):
                    best = _best(np.concatenate([best, _best(scores, k)], 1), k)
            real = (best != NOTHING) & (best >= start[:, None])
            query, _ = np.nonzero(real)
            bins = np.minimum((best - start[:, None])[real] >> shift, 1 << BIN_BITS)
            yield pd.DataFrame({"query": query, "bin": bins}).value_counts().rename("n").reset_index()

        counts = rows.mapInPandas(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        # The topmost bin gathers what earlier passes found to lie above the range.
        reached = counts.withColumn("sum", F.sum("n").over(down)).where(F.col("sum") >= k).groupBy("query").agg(F.max("bin").alias("bin"))
        places = reached.toPandas()
        query = places["query"].to_numpy(np.int64)
        found = np.zeros(len(queries), bool)
        found[query] = True
        low = low.copy()
        low[query] += places["bin"].to_numpy(np.int64) << bits
    return np.where(found, low, NOTHING + 1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best rows.

    Both tables have ``vec_id`` and ``vector``, whose components must be whole
    numbers. All rows but those with the query's own id are candidates; ties go
    to the smaller id. Vectors of another length than the query's take no part.
    Scores must fit 64 bits.
    """
    largest = F.max(F.array_max(F.transform("vector", F.abs))).alias("x")
    size = vectors.agg(largest, F.max(F.size("vector")).alias("n")).first()
    schema, parts = "query_id long, vec_id long, score long", []
    for block in query_blocks(queries):
        most = max(np.abs(np.array(v)).max() for v in block["vector"])
        bound = int(most) * int(size["x"] or 0) * int(size["n"] or 0)
        if bound >= 2**61:
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        state = vectors.sparkSession.sparkContext.broadcast((block, _locate(vectors, block, k, bound)))

        def select(batches: Iterator[pd.DataFrame], state=state) -> Iterator[pd.DataFrame]:
            asked, least = state.value
            names = asked["vec_id"].to_numpy()
            for batch in batches:
                for ids, scores in _scores(asked, batch.sort_values("vec_id")):
                    equal = scores == least[:, None]
                    keep = (scores > least[:, None]) | equal & (equal.cumsum(1) <= k)
                    query, row = np.nonzero(keep)
                    yield pd.DataFrame({"query_id": names[query], "vec_id": ids[row], "score": scores[query, row]})

        parts.append(vectors.mapInPandas(select, schema))
    spark = vectors.sparkSession
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding, in 1/256 steps."""
    rows = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    steps = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_inner_products(steps, steps.where("vec_id % 50 = 0"))
