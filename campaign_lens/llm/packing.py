"""Pack tokenized documents into training sequences of bounded length.

A document longer than a sequence is cut into full pieces, the first of which
may be shorter. Pieces go, longest first, to the open sequence with the smallest
residual once they are in it. A residual has three parts: free tokens, free
document places, and free attention cost (the sum of squared piece lengths), and
a sequence takes a piece only if none of them runs out.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.tables import tidy

SEQUENCE_TOKENS = 2048
#: How much each part of the residual counts. Free tokens decide; the other two
#: break ties.
WEIGHTS = (1.0, 1e-4, 1e-4)
#: Documents that are packed by one task at a time.
BUCKET_DOCS = 8192
#: How the vocabulary's byte-level merges split a text first.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
SEPARATOR_ID = 0


def tokenize_pieces(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every document's pieces.

    ``ids`` are little-endian unsigned 32-bit token ids; each document ends with
    id 0, so a null or empty text is that id alone. ``tokenizer_dir`` (default:
    the environment's ``TOKENIZER_DIR``) holds ``byte_bpe_50k.tiktoken``. It is
    read once and sent to the executors.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @tidy
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: END_OF_TEXT_ID})
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                found = coder.encode(text, allowed_special="all") if END_OF_TEXT in text else coder.encode_ordinary(text)
                ids = np.array([*found, SEPARATOR_ID], "<u4")
                first = (len(ids) - 1) % longest + 1
                for piece, start in enumerate([0, *range(first, len(ids), longest)]):
                    own = ids[start : start + longest] if piece else ids[:first]
                    rows.append((doc_id, piece, start, len(own), own.tobytes()))
                held += len(ids)
                if held > 1_000_000:
                    yield _frame(rows)
                    rows, held = [], 0
            yield _frame(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
    return frame.astype({"doc_id": "Int64"})


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``capacity`` is (tokens, documents, cost)."""
    need = np.stack([lengths, np.ones_like(lengths), lengths**2], 1) / capacity
    left = np.empty((len(lengths), 3))
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order, first, used = np.argsort(-lengths, kind="stable"), 0, 0
    smallest = need[order[-1]] if len(order) else None
    open_bins = np.empty(len(lengths), np.int64)
    count = 0
    for at, i in enumerate(order):
        own = open_bins[:count]
        after = left[own] - need[i]
        fits = np.flatnonzero((after > -1e-12).all(1))
        if len(fits):
            chosen = own[fits[((after[fits] ** 2) @ weights).argmin()]]
        else:
            chosen, used = used, used + 1
            left[chosen] = 1.0
            open_bins[count] = chosen
            count += 1
        bins[i], offsets[i] = chosen, round((1 - left[chosen, 0]) * capacity[0])
        left[chosen] -= need[i]
        if at % 64 == 63 or left[chosen, 0] < smallest[0]:  # full bins need no further look
            still = open_bins[:count][(left[open_bins[:count]] - smallest > -1e-12).all(1)]
            count = len(still)
            open_bins[:count] = still
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, buckets: int, tokens: int = SEQUENCE_TOKENS, documents: int = SEQUENCE_TOKENS,
    attention: int = SEQUENCE_TOKENS**2, weights: tuple[float, float, float] = WEIGHTS,
) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, packed in ``buckets`` parts.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``; other columns, such as
    the ids themselves, go along. No piece may exceed a capacity by itself. The
    default limits on documents and attention cost never bind before the tokens.
    """
    capacity, weight = np.array([tokens, documents, attention], float), np.array(weights)
    schema = pieces.schema

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="bucket").sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(rows["length"].to_numpy(np.int64), capacity, weight)
        return rows.assign(sequence_id=bins * buckets + key[0], offset=offsets)

    out = schema.add("sequence_id", "long").add("offset", "long")
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).alias("bucket")
    return pieces.select("*", spread).groupBy("bucket").applyInPandas(pack, out)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece with its ``ids``, ``sequence_id`` and ``offset`` in the sequence.

    Writing a sequence means to join its pieces' ids by offset.
    """
    return pack_pieces(tokenize_pieces(docs, tokenizer_dir), -(-docs.count() // BUCKET_DOCS) or 1)


def pack_lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """As ``pack_documents``, but with ``ids_crc32``, a checksum, for the ids."""
    pieces = tokenize_pieces(docs, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, -(-docs.count() // BUCKET_DOCS) or 1)


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_lengths(spark.read.parquet(f"{base_dir}/documents.parquet"))
