"""Exact similarity join of documents on their sets of five-word shingles.

Two documents link when their sets' Jaccard similarity is at least 0.8.

1. Equal sets become one. Of each set only the smallest hashes are looked at
   first: a linked pair shares at least a known number of them, so sets that share
   fewer with all others together are done.
2. The rest get their whole sets back, ordered by how many sets hold each shingle,
   rarest first. Sets that share one of their first shingles are candidates, and
   candidates of candidates form groups.
3. In each group the ordered sets form a prefix tree. One walk over it adds up the
   overlap of every branch with all sets at once, so sets with a common beginning
   share that work. A set is given up where even all remaining shingles could not
   make a link, and a branch once all sets left are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.components import connected_components
from campaign_lens.llm.tables import broadcast_if_small, tidy, written

WORDS = 5
#: Sets link at an overlap of SHARED / WHOLE of their union.
SHARED, WHOLE = 80, 100
#: Share of a set by which the first look exceeds the least that must be seen.
EXTRA = 0.08
#: Sets in one prefix tree. Larger groups are cut, and all pairs of parts joined.
BLOCK_SETS = 2048
WINDOW = 1 << 20
#: Overlap of a set that cannot link to anything further down a branch.
LOST = -(1 << 40)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """Hashes of a text's distinct shingles, by array operations on its bytes."""

    def __init__(self) -> None:
        base = 0x9E3779B97F4A7C15 | 1
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.values = _mix(np.arange(1, 257, dtype=np.uint64))
        self.values[65:91] = self.values[97:123]  # A-Z read as a-z
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        self.up = self.down = np.ones(0, np.uint64)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of every word: a polynomial of its bytes."""
        if len(data) > len(self.up):
            steps = np.full(len(data) + 1, self.base)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = self.inverse
            self.down = np.multiply.accumulate(steps)
        inside = ~self.space[data]
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        total = np.r_[np.uint64(0), np.cumsum(self.values[data] * self.up[: len(data)], dtype=np.uint64)]
        return _mix((total[stop] - total[start]) * self.down[start]), start

    def sets(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text."""
        held, size = [], 0
        for text in texts:
            data = (text or "").encode()
            held.append(data)
            size += len(data)
            if size > WINDOW:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, held: list[bytes]) -> Iterator[np.ndarray]:
        if not held:
            return
        starts = np.cumsum([0, *(len(x) + 1 for x in held)])
        data, hashes, places, at = b"\n".join(held), [], [], 0
        while at < len(data):  # windows end between words
            stop = at + 4 * WINDOW
            while stop < len(data) and not self.space[data[stop]]:
                stop += 1
            found, start = self.words(np.frombuffer(data[at:stop], np.uint8))
            hashes.append(found)
            places.append(start + at)
            at = stop
        words = np.concatenate([*hashes, np.zeros(WORDS, np.uint64)])
        first = np.searchsorted(np.concatenate([*places, np.empty(0, np.int64)]), starts)
        shingles = np.zeros(len(words) - WORDS, np.uint64)
        for j in range(WORDS):
            shingles += words[j : len(words) - WORDS + j] * np.uint64(2 * j + 3) ** np.uint64(9)
        shingles = _mix(shingles)
        for low, high in zip(first[:-1], first[1:], strict=True):
            if high - low >= WORDS:
                yield np.unique(shingles[low : high - WORDS + 1])
            else:  # all words at once; a different rule than for five
                yield _mix(np.array([_hash_few(words[low:high])], np.uint64)) if high > low else np.empty(0, np.uint64)


def _hash_few(words: np.ndarray) -> int:
    total = len(words)
    for w in words.tolist():
        total = (total * 0x100000001B3 + w) % (1 << 64)
    return total


def _least(n: int) -> int:
    """The smallest overlap by which a set of ``n`` can link to any other."""
    return -(-SHARED * n // WHOLE)


def _first_look(docs: DataFrame) -> DataFrame:
    """Per document: its set's size and identity, and its smallest hashes.

    ``text_key`` tells rows apart that share a ``doc_id`` but not a text.
    """

    @tidy
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            sizes, ids, low = [], [], []
            for own in hasher.sets(x.as_py() for x in batch["text"]):
                sizes.append(len(own))
                ids.append(int(np.add.reduce(_mix(own + np.uint64(len(own))), dtype=np.uint64).view(np.int64)))
                # A copy, as a slice would keep the whole set in memory.
                low.append(own[: len(own) - _least(len(own)) + max(1, int(EXTRA * len(own)))].view(np.int64).copy())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], *(pa.array(x, pa.int64()) for x in (sizes, ids)), pa.array(low, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n", "set_id", "low"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        look, "doc_id long, text_key long, n long, set_id long, low array<long>"
    )


def _whole_sets(docs: DataFrame) -> DataFrame:
    @tidy
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher()
        for batch in batches:
            yield pd.DataFrame({"set_id": batch["set_id"], "shingle": [x.view(np.int64) for x in hasher.sets(batch["text"])]})

    return docs.select("set_id", "text").mapInPandas(look, "set_id long, shingle array<long>")


def tree_links(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set the first set of its links' component.

    ``sets`` hold ranks in one global order, ascending; ``sizes`` are the whole
    sets' sizes, which may count shingles that no other set has.
    """
    count = len(sets)
    root = np.arange(count)
    order = sorted(range(count), key=lambda i: sets[i].tolist())
    total = np.array([len(s) for s in sets])
    ranks, owners = np.concatenate(sets), np.repeat(np.arange(count), total)
    owners = owners[np.argsort(ranks, kind="stable")]
    holders = np.split(owners, np.cumsum(np.bincount(ranks))[:-1])

    def added(overlap: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        if not len(ranks):
            return overlap
        return overlap + np.bincount(np.concatenate([holders[r] for r in ranks.tolist()]), minlength=count)

    def common(a: int, b: int) -> int:
        n = min(len(sets[a]), len(sets[b]))
        differ = np.flatnonzero(sets[a][:n] != sets[b][:n])
        return int(differ[0]) if len(differ) else n

    # Branches on the way to the current set: (depth, overlap with every set).
    path, finished = [(0, np.zeros(count, np.int64))], None
    for place, i in enumerate(order):
        shared = common(order[place - 1], i) if place else 0
        if finished is not None and shared >= finished:
            continue
        finished = None
        while path[-1][0] > shared:
            path.pop()
        ahead = common(i, order[place + 1]) if place + 1 < count else 0
        depth, overlap = path[-1]
        for stop in sorted({shared, ahead}):
            if stop > depth:
                overlap, depth = added(overlap, sets[i][depth:stop]), stop
                # Whatever follows, the union keeps what a set has missed so far.
                overlap[SHARED * (sizes + depth - overlap) > WHOLE * sizes] = LOST
                path.append((depth, overlap))
                held = root[overlap >= 0]  # also sets that may share only what follows
                if (held == held[0]).all():
                    finished = depth
                    break
        if finished is not None:
            continue
        need = -(-SHARED * (sizes[i] + sizes) // (WHOLE + SHARED))
        alive = (np.minimum(total, overlap + len(sets[i]) - depth) >= need) & (root != root[i])
        if not alive.any():
            continue
        overlap = added(overlap, sets[i][depth:])
        for other in np.unique(root[alive & (overlap >= need)]):
            first, second = sorted((root[i], other))
            root[root == second] = first
    return root


def _join_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the sets of one block, as a star around each component's first."""
    rows = rows.drop_duplicates("set_id").sort_values("set_id")
    shingles, holders = np.concatenate(rows["shingles"].to_list()), np.concatenate(rows["holders"].to_list())
    order = np.lexsort((shingles, holders))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.r_[0, np.diff(shingles[order]) != 0])
    sets = np.split(ranks, np.cumsum(rows["shingles"].map(len))[:-1])
    root = tree_links(sets, rows["n"].to_numpy())
    ids = rows["set_id"].to_numpy()
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _linked_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n`` and ``first`` of every row.

    ``first`` names the first row that links reach: the one with the smallest
    ``doc_id``, then ``text_key``; null ids come last. It is null without words.
    """
    look = written(_first_look(docs), "shingles")
    sets = look.where("n > 0").groupBy("set_id", "n").agg(F.min(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"), F.count(F.lit(1)).alias("copies"))
    low = look.where("n > 0").select("set_id", F.explode("low").alias("shingle"))
    shared = low.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("shingle")
    seen = low.join(shared, "shingle").groupBy("set_id").agg(F.count(F.lit(1)).alias("seen"))
    # A linked pair has this many of the smallest hashes in common.
    must = F.greatest(F.lit(1), F.floor(F.col("n") * EXTRA * SHARED / WHOLE))
    open_sets = written(sets.join(seen, "set_id").where(F.col("seen") >= must * F.col("copies")).select("set_id", "n", "first"), "open-sets")
    wanted = broadcast_if_small(open_sets.select("first.doc_id", "first.text_key", "set_id"))
    texts = docs.select("doc_id", "text").join(wanted, _same_row(docs, wanted)).select("set_id", "text")
    whole = written(_whole_sets(texts.dropDuplicates(["set_id"])), "whole-sets")

    each = whole.select("set_id", F.explode("shingle").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = written(
        each.join(common, "shingle").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ordered"))
        .join(open_sets, "set_id").where(F.size("ordered") * WHOLE >= F.col("n") * SHARED)
        .select("set_id", "n", F.col("ordered.holders").alias("holders"), F.col("ordered.shingle").alias("shingles")),
        "ordered-sets",
    )
    # Shingles that only one set holds come first in the order and match nothing.
    alone = F.col("n") - F.size("shingles")
    first = F.col("n") - F.ceil(F.col("n") * SHARED / WHOLE) + 1 - alone
    begins = ordered.select("set_id", F.explode(F.slice("shingles", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))).alias("shingle"))
    heads = begins.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last").select("shingle", "b")
    groups = connected_components(begins.join(heads, "shingle").select(F.col("set_id").alias("a"), "b").where("a != b").distinct())

    parts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = groups.join(parts, "component").select(
        F.col("node").alias("set_id"), "component", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other)
        )).alias("block"))
    links = ordered.join(blocks, "set_id").groupBy("component", "block").applyInPandas(_join_block, "a long, b long")
    linked = connected_components(links)

    named = linked.join(sets, linked["node"] == sets["set_id"]).select("component", "set_id", "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("reached"))
    ids = sets.join(named.join(smallest, "component").select("set_id", "reached"), "set_id", "left").select(
        "set_id", F.coalesce("reached", "first").alias("first"))
    return look.join(ids, "set_id", "left").select("doc_id", "text_key", "n", F.when(F.col("n") > 0, F.col("first")).alias("first"))


def _same_row(docs: DataFrame, keys: DataFrame) -> Column:
    return (F.xxhash64(docs["text"]) == keys["text_key"]) & docs["doc_id"].eqNullSafe(keys["doc_id"])


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    A text is lower-cased (A-Z) and split at ASCII white space. One with fewer
    than five words has all of them as its only shingle; one without words has
    none and links with nothing. ``component_id`` is the smallest ``doc_id`` that
    links reach, the document's own included. Rows may share a ``doc_id``: each
    is linked by its own text.
    """
    return _linked_rows(docs).select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def link_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies.

    It is the row with the smallest ``doc_id``; a null id stays only if the group
    has no other. Of repeated rows one stays. Texts without words are nobody's
    copies and all stay.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    surplus = written(
        _linked_rows(docs).where("n > 0").groupBy("doc_id", "text_key", stays.alias("stays")).agg(F.count(F.lit(1)).alias("times"))
        .where("not stays or times > 1").select("doc_id", "text_key", "stays"),
        "surplus-copies",
    )
    copies, repeated = broadcast_if_small(surplus), broadcast_if_small(surplus.where("stays"))
    return docs.join(copies, _same_row(docs, copies), "left_anti").union(
        docs.join(repeated, _same_row(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    )
