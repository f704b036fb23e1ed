"""Approximate nearest neighbours from navigable small-world graphs, one per shard.

Vectors are spread over shards of bounded size. In each shard they form layers:
all of them in the lowest, a sixteenth in each next one. A layer links every
vector to near but varied others. A search walks down from the top layer and
widens at the lowest, and the shards' answers are merged. The index is a table
with one row per distinct vector of a shard, whose links of all layers lie in one
flat array, so it can be written once and searched often.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lens.llm.vectors import by_length, query_blocks, usable_vectors
from campaign_lens.session import checkpointed

SHARD_ROWS = 4096
#: Links of a vector in an upper layer; the lowest layer has twice as many.
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
#: Vectors inserted, and queries walked, at a time.
BATCH = 256
#: Open vectors that a walk follows in one step.
STEP = 4
INDEX_SCHEMA = "shard int, dims int, node int, vec_ids array<long>, vector array<double>, links array<int>"


def _distances(points: np.ndarray, squares: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance, less the query's own square, from each query to its ids."""
    return squares[ids] - 2 * np.einsum("qnd,qd->qn", points[ids], queries)


def _walk(points, squares, links, queries, entries, width):
    """The ``width`` nearest nodes found from each query's entries, nearest first."""
    n, rows = len(links), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # the place of missing links
    seen[rows, entries] = True
    near, far = entries, _distances(points, squares, entries, queries)
    done = np.zeros(near.shape, bool)
    while True:
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        near, far, done = near[rows, order], far[rows, order], done[rows, order]
        rank = np.where(done | np.isinf(far), near.shape[1], np.arange(near.shape[1]))
        follow = np.argsort(rank, axis=1, kind="stable")[:, :STEP]
        valid = rank[rows, follow] < near.shape[1]
        if not valid.any():
            return near, far
        done[rows, follow] = True
        found = np.where(valid[:, :, None], links[near[rows, follow]], n).reshape(len(queries), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        fresh = ~seen[rows, found]
        seen[rows, found] = True
        found = np.where(fresh, found, 0)
        gap = np.where(fresh, _distances(points, squares, found, queries), np.inf)
        near, far = np.concatenate([near, found], 1), np.concatenate([far, gap], 1)
        done = np.concatenate([done, ~fresh], 1)


def _varied(points, squares, own, near, far, most):
    """Up to ``most`` of each row's candidates, none much nearer to a chosen one.

    A candidate that lies closer to an already chosen one than to the node
    itself is skipped at first and only fills places that stay free.
    """
    order = np.argsort(far, axis=1, kind="stable")
    rows = np.arange(len(near))[:, None]
    near, far = near[rows, order], far[rows, order]
    spots = points[near]
    between = squares[near][:, :, None] + squares[near][:, None, :] - 2 * spots @ spots.transpose(0, 2, 1)
    gap = far + squares[own][:, None]
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        nearest = np.where(chosen, between[:, i], np.inf).min(1)
        chosen[:, i] = np.isfinite(far[:, i]) & (gap[:, i] < nearest) & (chosen.sum(1) < most)
    rank = np.where(chosen, 0, np.where(np.isfinite(far), 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :most]
    out = np.full((len(near), most), len(points))
    out[:, : order.shape[1]] = np.where(rank[rows, order] < 2, near[rows, order], len(points))
    return out


def _layer(points: np.ndarray, squares: np.ndarray, most: int) -> np.ndarray:
    """Links of one layer over ``points``; ``len(points)`` marks a free place."""
    n = len(points)
    links = np.full((n, most), n)
    at = 0
    while at < n:
        new = np.arange(at, min(n, max(1, 2 * at), at + BATCH))
        inside = squares[new][None, :] - 2 * points[new] @ points[new].T
        np.fill_diagonal(inside, np.inf)
        near, far = np.broadcast_to(new, inside.shape), inside
        if at:
            entries = np.broadcast_to(np.linspace(0, at - 1, min(at, 8)).astype(int), (len(new), min(at, 8)))
            old = np.where(links[:at] < at, links[:at], at)
            found, gaps = _walk(points[:at], squares[:at], old, points[new], entries, BUILD_WIDTH)
            near, far = np.concatenate([found, near], 1), np.concatenate([gaps, far], 1)
        if near.shape[1] > BUILD_WIDTH:
            order = np.argpartition(far, BUILD_WIDTH, axis=1)[:, :BUILD_WIDTH]
            near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        links[new] = _varied(points, squares, new, near, far, most)
        # Link back, and let nodes with too many links choose again.
        source, target = np.repeat(new, most), links[new].ravel()
        source, target = source[target < n], target[target < n]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, extra = np.unique(target, return_index=True, return_counts=True)
        if len(nodes):
            wide = np.full((len(nodes), most + extra.max()), n)
            wide[:, :most] = links[nodes]
            wide[np.repeat(np.arange(len(nodes)), extra), most + np.arange(len(target)) - np.repeat(first, extra)] = source
            wide.sort(axis=1)
            wide[:, 1:][wide[:, 1:] == wide[:, :-1]] = n
            real = wide < n
            ids = np.where(real, wide, 0)
            for i in range(0, len(nodes), BATCH):
                part = slice(i, i + BATCH)
                gaps = np.where(real[part], _distances(points, squares, ids[part], points[nodes[part]]), np.inf)
                links[nodes[part]] = _varied(points, squares, nodes[part], ids[part], gaps, most)
        at = new[-1] + 1
    return links


def _layer_sizes(n: int) -> list[int]:
    """Nodes in each layer, lowest first; a layer holds the first nodes."""
    sizes = [n]
    while sizes[-1] > LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    return sizes


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    points, same = np.unique(np.stack(rows["vector"].to_list()), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(points))  # the first nodes also make up the upper layers
    place = np.empty(len(points), int)
    place[order] = np.arange(len(points))
    points, near = points[order], points[order] - points.mean(0)
    squares = (near**2).sum(1)
    links = [[] for _ in points]
    for layer, n in enumerate(_layer_sizes(len(points))):
        for node, own in enumerate(_layer(near[:n], squares[:n], LINKS if layer else 2 * LINKS)):
            links[node].append(np.where(own < n, own, -1))
    ids = rows["vec_id"].groupby(place[same.ravel()]).apply(list)
    return pd.DataFrame({
        "shard": key[0], "dims": key[1], "node": np.arange(len(points)), "vec_ids": ids.reindex(range(len(points))).to_list(),
        "vector": list(points), "links": [np.concatenate(x).astype(np.int32) for x in links],
    })


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of all rows of ``vectors`` (``vec_id``, ``vector``).

    Equal vectors of a shard are one node with all their ids, so thousands of
    copies cannot fill each other's links. Vectors of different length go to
    different graphs; a zero vector is indexed like any other.
    """
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    spread = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return spread.withColumn("dims", F.size("vector")).groupBy("shard", "dims").applyInPandas(_build, INDEX_SCHEMA)


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = rows.sort_values("node")
    points, flat = np.stack(rows["vector"].to_list()), rows["links"].to_list()
    sizes, center = _layer_sizes(len(points)), points.mean(0)
    near = points - center
    squares = (near**2).sum(1)
    ids = rows["vec_ids"].to_list()
    found = []
    asked = [(at, own) for at, own in by_length(queries["vector"]) if own.shape[1] == points.shape[1]]
    for at, own in asked:
        for i in range(0, len(own), BATCH):
            part = own[i : i + BATCH] - center
            entries = np.zeros((len(part), 1), int)
            for layer in range(len(sizes) - 1, -1, -1):
                n, low = sizes[layer], 2 * LINKS + (layer - 1) * LINKS if layer else 0
                links = np.stack([x[low : low + (LINKS if layer else 2 * LINKS)] for x in flat[:n]])
                entries, _ = _walk(near[:n], squares[:n], np.where(links < 0, n, links), part, entries,
                                   LINKS if layer else SEARCH_WIDTH)
            for q, nodes in enumerate(entries):
                name, vector = queries["vec_id"].iloc[at[i + q]], own[i + q]
                gaps = np.sqrt(((points[nodes] - vector) ** 2).sum(1))
                pairs = {(g, v) for g, node in zip(gaps, nodes, strict=True) for v in ids[node][: k + 1] if v != name}
                found += [(name, v, g) for g, v in sorted(pairs)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _searcher(asked: Broadcast, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: _search(rows, asked.value, k)


def search_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k nearest found.

    The score is the Euclidean distance between the original vectors. A row with
    the query's own id is no candidate, and ties go to the smaller id. Every
    shard is searched; queries go out in blocks of bounded size.
    """
    schema, parts, spark = "query_id long, vec_id long, score double", [], index.sparkSession
    for block in query_blocks(queries):
        parts.append(index.groupBy("shard", "dims").applyInPandas(_searcher(spark.sparkContext.broadcast(block), k), schema))
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    rows = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet")).where(F.exists("vector", lambda x: x != 0))
    return search_index(checkpointed(build_index(rows)), rows.where("vec_id % 100 = 0"))
