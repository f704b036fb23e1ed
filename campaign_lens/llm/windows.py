"""Fill training windows of a fixed number of tokens with whole documents, best fit first.

Documents longer than a window are cut into full windows. What is left of them and
all shorter ones go, longest first, to the open window with the least room that still
takes them, which a segment tree over the windows' remaining room finds. In the end
the emptiest windows are poured into the gaps of the others, so that only there
documents are cut, and the last tokens make windows of sizes that need no padding.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.tables import tidy
from campaign_lens.llm.tokens import ByteCoder

WINDOW_TOKENS = 2048
END_ID = 1
#: Bytes of text that one task packs at a time; a row counts as some bytes itself.
BUCKET_BYTES, ROW_BYTES = 8 << 20, 256
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


class OpenWindows:
    """Windows by their remaining room, with the room's values as leaves of a segment tree.

    A node tells whether any window below it is open.
    """

    def __init__(self, largest: int) -> None:
        self.leaves = 1 << largest.bit_length()
        self.held: list[list[int]] = [[] for _ in range(self.leaves)]
        self.any = [False] * (2 * self.leaves)

    def add(self, window: int, room: int) -> None:
        self.held[room].append(window)
        node = self.leaves + room
        while node and not self.any[node]:
            self.any[node] = True
            node //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and its room."""
        node = self.leaves + need
        if not self.any[node]:
            while node % 2 or not self.any[node + 1]:  # up to the next subtree on the right that holds a window
                node //= 2
                if node < 2:
                    return None
            node += 1
            while node < self.leaves:  # down to its leftmost one
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.held[room].pop()
        if not self.held[room]:
            self.any[node] = False
            while node > 1 and not self.any[node ^ 1]:
                node //= 2
                self.any[node] = False
        return window, room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, list[int]]:
    """The window of each piece, none of them cut, and every window's remaining room."""
    windows, rooms, tree = np.empty(len(lengths), np.int64), [], OpenWindows(size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take(need)
        if found is None:
            found = len(rooms), size
            rooms.append(size)
        windows[i], left = found[0], found[1] - need
        rooms[found[0]] = left
        if left:
            tree.add(found[0], left)
    return windows, rooms


def pour_rest(lengths: np.ndarray, windows: np.ndarray, rooms: list[int], size: int) -> list[tuple[int, int, int, int]]:
    """Pieces as (document, first token, tokens, window), after the gaps are closed.

    The emptiest windows are taken apart, as few as have enough to fill the gaps of
    all others. What then remains is less than a window; it is dealt to windows
    whose sizes are powers of two.
    """
    gap, content, poured = sum(rooms), 0, set()
    for w in sorted((w for w, room in enumerate(rooms) if room), key=lambda w: -rooms[w]):
        if content >= gap:
            break
        poured.add(w)
        gap, content = gap - rooms[w], content + size - rooms[w]
    places = [(rooms[w], w) for w in range(len(rooms)) if rooms[w] and w not in poured]
    rest = content - gap
    places += [(1 << bit, len(rooms) + bit) for bit in range(rest.bit_length()) if rest >> bit & 1]
    out, room, target = [], 0, None
    for i in np.argsort(-lengths, kind="stable").tolist():
        if windows[i] not in poured:
            out.append((i, 0, int(lengths[i]), int(windows[i])))
            continue
        start = 0
        while start < lengths[i]:
            if not room:
                room, target = places.pop()
            taken = min(room, int(lengths[i]) - start)
            out.append((i, start, taken, target))
            start, room = start + taken, room - taken
    return out


def _cut(docs: DataFrame, coder: ByteCoder, size: int, end_id: int, buckets: int) -> DataFrame:
    """Every document's full windows and its rest, dealt evenly to ``buckets``."""
    shared = docs.sparkSession.sparkContext.broadcast(coder.file)  # plain bytes, as executors may lack the library

    @tidy
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, rows, held = ByteCoder(shared.value), [], 0
        deal = itertools.count(TaskContext.get().partitionId() * 7919)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*coder.encode(text or ""), end_id], coder.id_type)
                for start in range(0, len(ids), size):
                    own = ids[start : start + size]
                    rows.append((doc_id, start, len(own), len(ids), own.tobytes(), next(deal) % buckets))
                held += len(ids)
                if held > 1_000_000:
                    yield _frame(rows)
                    rows, held = [], 0
        yield _frame(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECE + ", bucket long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "bucket"]).astype({"doc_id": "Int64"})


def fill_windows(docs: DataFrame, coder: ByteCoder, size: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` are little-endian unsigned 32-bit token ids. A document's end with
    ``end_id``; a null or empty text is that id alone, and repeated rows are
    documents of their own. Each id lies in one piece. Windows hold ``size``
    tokens, but for a few whose length is a power of two. Writing a window means
    to join its pieces' ids by offset.
    """
    weight = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES)
    buckets = -(-(docs.agg(weight).first()[0] or 1) // BUCKET_BYTES)
    kind = coder.id_type

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        pieces = pour_rest(lengths, *best_fit_decreasing(lengths, size), size)
        at, first, length, window = np.array(pieces, np.int64).T
        own = rows.iloc[at]
        ids = [np.frombuffer(x, kind)[a : a + n].astype("<u4").tobytes() for x, a, n in zip(own["ids"], first, length, strict=True)]
        placed = own.assign(start=own["start"] + first, length=length, ids=ids, sequence_id=window * buckets + key[0])
        return placed.assign(offset=placed.groupby("sequence_id")["length"].cumsum() - length).drop(columns="bucket")

    return _cut(docs, coder, size, end_id, buckets).groupBy("bucket").applyInPandas(pack, PIECE + ", sequence_id long, offset long")


def fill_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum for its ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return fill_windows(docs, ByteCoder.read()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
