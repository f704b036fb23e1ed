"""Byte n-gram models of several classes of text over one set of contexts.

Spark counts, for each class, how often each byte follows the bytes before it.
Contexts that make up a fair share of their class are kept in a tree, deeper
nodes standing for longer contexts. A byte's cost under a class is its code
length at the deepest node that matches: seen bytes by their counts, unseen ones
by an escape to the next shorter context, so the costs of all 256 bytes always
belong to one probability distribution. Once built, the tables do not change,
and whole texts are scored by array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.llm.tables import tidy

#: Longest context in bytes. A context and the byte after it fit 32 bits.
ORDER = 3
#: A context is kept if at least this share of its class's bytes follow it, so
#: a class has at most 8192 contexts of each length.
MIN_SHARE = 1 / 8192
#: Bytes that are handled at a time; longer texts are taken window by window.
WINDOW = 1 << 20


def _segments(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of whole texts in windows, each after the ``ORDER`` bytes before it.

    Yields the joined bytes, each segment's start, and the text it belongs to.
    """
    parts, owners, held = [], [], 0
    for i, text in enumerate(texts):
        data = b"\0" * ORDER + (text.encode("utf-8", "replace") if isinstance(text, str) else b"")
        for at in range(ORDER, len(data), WINDOW):
            parts.append(data[at - ORDER : at + WINDOW])
            owners.append(i)
            held += len(parts[-1])
            if held >= WINDOW:
                yield _joined(parts, owners)
                parts, owners, held = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, np.array(owners)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as a number."""
    wide = data.astype(np.uint32)
    gram = wide[ORDER:].copy()
    for back in range(1, ORDER + 1):
        gram |= wide[ORDER - back : len(wide) - back] << np.uint32(8 * back)
    return gram


def gram_windows(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Grams of whole texts in windows; each segment's start, stop and text."""
    for data, starts, owners in _segments(texts):
        yield _grams(data), starts, np.r_[starts[1:], len(data)] - ORDER, owners


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    all_codes, all_counts = np.concatenate(codes), np.concatenate(counts)
    found, where = np.unique(all_codes, return_inverse=True)
    return found, np.bincount(where, all_counts, len(found)).astype(np.int64)


def count_grams(texts: DataFrame) -> DataFrame:
    """``label``, ``gram`` (``ORDER + 1`` bytes as a number) and its count ``n``.

    ``texts`` has ``label`` and ``text``; null labels are left out. Each task
    sums its own counts first, so the shuffle carries distinct grams only.
    """

    @tidy
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for label, own in batch.groupby("label"):
                codes, counts = ([x] for x in seen.get(label, (np.empty(0, np.uint32), np.empty(0, np.int64))))
                for data, starts, _ in _segments(own["text"]):
                    gram = _grams(data)
                    real = np.ones(len(gram), bool)
                    for j in range(1, ORDER + 1):  # the bytes that only lead in to the next segment
                        real[starts[1:] - j] = False
                    gram = np.sort(gram[real])
                    first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]]) if len(gram) else np.empty(0, np.int64)
                    codes.append(gram[first])
                    counts.append(np.diff(np.r_[first, len(gram)]))
                seen[label] = _merged(codes, counts)
        for label, (codes, counts) in seen.items():
            yield pd.DataFrame({"label": label, "gram": codes.astype(np.int64), "n": counts})

    rows = texts.select("label", "text").where("label is not null").mapInPandas(count, "label string, gram long, n long")
    return rows.groupBy("label", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ContextModels:
    """Lookup tables of all classes; the size is bounded by ``MIN_SHARE``."""

    labels: list[str]
    child: np.ndarray
    cost: np.ndarray

    @property
    def tables(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """What ``ContextModels`` takes: plain values that can be broadcast."""
        return self.labels, self.child, self.cost

    def bits(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Code length of each text under each class, and its bytes."""
        total, size = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts), np.int64)
        nodes = len(self.child) // 512
        for data, starts, owners in _segments(texts):
            wide = data.astype(np.int32)
            node = np.zeros(len(wide) - ORDER, np.int32)
            for back in range(1, ORDER + 1):
                node = self.child[node * 256 + wide[ORDER - back : len(wide) - back]]
            at = node % nodes * 256 + wide[ORDER:]
            stops = np.r_[starts[1:], len(data)] - ORDER
            pairs = np.stack([starts, stops], 1).ravel()
            np.add.at(size, owners, stops - starts)
            for k in range(len(self.labels)):
                cost = np.append(self.cost[k][at], np.float32(0))
                np.add.at(total[:, k], owners, np.add.reduceat(cost, pairs, dtype=np.float64)[::2])
        return total, size


def fit_models(grams: DataFrame) -> ContextModels | None:
    """Tables from ``count_grams``; None if there is nothing to learn from."""
    each = grams.select("label", "n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("order"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("code"))
        for k in range(ORDER + 1)
    ])).alias("x")).select("label", "n", "x.*").groupBy("label", "order", "code").agg(F.sum("n").alias("n"))
    each = each.withColumn("context", F.shiftright("code", 8))
    totals = grams.groupBy("label").agg(F.sum("n").alias("total"))
    kept = (
        each.withColumn("follows", F.sum("n").over(Window.partitionBy("label", "order", "context")))
        .join(F.broadcast(totals), "label")  # one row per class
        .where(F.col("follows") >= F.col("total") * MIN_SHARE)
        .select("label", "order", "context", F.col("code").bitwiseAND(255).alias("byte"), "n")
        .toPandas()
    )
    if kept.empty:
        return None
    labels = sorted(kept["label"].unique())
    contexts = kept[["order", "context"]].drop_duplicates().sort_values(["order", "context"])
    ids = {key: i for i, key in enumerate(zip(contexts["order"], contexts["context"], strict=True))}
    n = len(ids)
    parent, child = np.zeros(n, np.int64), np.empty((2 * n, 256), np.int32)
    # Where no longer context is kept, the walk rests on a twin of its node.
    child[:] = np.r_[np.arange(n, 2 * n), np.arange(n, 2 * n)][:, None]
    for (order, context), i in ids.items():
        if order:
            shorter = order - 1
            while (up := ids.get((shorter, context & ((1 << 8 * shorter) - 1)))) is None:
                shorter -= 1
            parent[i] = up
            if shorter == order - 1:
                child[up, context >> 8 * shorter] = i
    orders = contexts["order"].to_numpy()
    costs = []
    where = pd.MultiIndex.from_frame(contexts)
    for label in labels:
        own = kept[kept["label"] == label]
        counts = np.zeros((n, 256), np.float32)
        counts[where.get_indexer(pd.MultiIndex.from_frame(own[["order", "context"]])), own["byte"]] = own["n"]
        chance = np.full((n, 256), 1 / 256, np.float32)
        for order in range(ORDER + 1):
            at = np.flatnonzero(orders == order)
            shorter = chance[parent[at]] if order else chance[at]
            seen, total = counts[at] > 0, counts[at].sum(1, keepdims=True)
            distinct = seen.sum(1, keepdims=True)
            rest = np.where(seen, 0, shorter)
            left = rest.sum(1, keepdims=True)
            escape = np.where(left > 0, distinct / np.maximum(total + distinct, 1), 0)
            here = np.where(seen, counts[at] / np.maximum(total, 1) * (1 - escape), escape * rest / np.maximum(left, 1e-30))
            chance[at] = np.where(total > 0, here, shorter)
        costs.append(-np.log2(chance).astype(np.float32).ravel())
    return ContextModels(labels, child.ravel(), np.stack(costs))
