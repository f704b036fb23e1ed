"""Windows hold every token once, without padding; the segment tree finds the tightest one."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campaign_lens.llm.tokens import ByteCoder
from campaign_lens.llm.windows import best_fit_decreasing, fill_windows, fill_windows_job, pour_rest


@pytest.fixture(scope="module")
def coder() -> ByteCoder:
    return ByteCoder.read()


def library_ids(text: str) -> list[int]:
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["", "  two  blanks \n\n\t x", "It's 'quoted' 12345 ¿Qué? naïve 🙂🙂 中文 \u0000  end", "a<|endoftext|>b", "don't DON'T'll", "ẞ" * 50])
def test_ids_equal_the_vocabulary_files_own_library(coder, text):
    assert coder.encode(text) == library_ids(text)


def tightest(lengths: list[int], size: int) -> list[int]:
    """Windows chosen by looking at all of them; returns their contents."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= n]
        room = min(fits) if fits else size
        if fits:
            rooms.remove(room)
        rooms.append(room - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_best_fit_and_gaps(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 64, 2048])
    lengths = np.array([rng.choice([rng.randint(1, size), size, 1, size // 2 + 1]) for _ in range(rng.randint(1, 300))])
    windows, rooms = best_fit_decreasing(lengths, size)
    assert sorted(rooms) == tightest(lengths.tolist(), size)
    assert [size - r for r in rooms] == np.bincount(windows, lengths).tolist()
    filled, covered = {}, {}
    for doc, start, taken, window in pour_rest(lengths, windows, rooms, size):
        filled[window] = filled.get(window, 0) + taken
        assert taken > 0 and start == covered.get(doc, 0)
        covered[doc] = start + taken
    assert [covered[i] for i in range(len(lengths))] == lengths.tolist()
    short = [n for n in filled.values() if n != size]
    assert all(n < size and n & (n - 1) == 0 for n in short) and len(short) == len(set(short))


def test_windows_of_odd_documents(spark, coder):
    """Made-up texts: null, empty, repeated and very long ones, and columns named like the result's."""
    rows = [(i, f"text {i} " * (i % 90)) for i in range(300)]
    rows += [(None, None), (None, "no id"), (7, "twice"), (7, "twice"), (900, "word " * 60_000), (901, "")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, start int, sequence_id string").repartition(4)
    pieces = fill_windows(docs, coder).collect()
    sequences, texts = {}, {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
        assert len(p["ids"]) == 4 * p["length"]
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences.values())
    for p in sorted(pieces, key=lambda p: p["start"]):
        if p["doc_id"] not in (None, 7):
            texts.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert texts == {i: [*coder.encode(t or ""), 1] for i, t in rows if i not in (None, 7)}
    assert sum(p["length"] for p in pieces) == sum(len(coder.encode(t or "")) + 1 for _, t in rows)
    assert fill_windows(docs.limit(0), coder).count() == 0


def test_windows_of_the_corpus_need_no_padding(spark, small_dir):
    packed = fill_windows_job(spark, small_dir)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sizes.where("n != end or (n != 2048 and bit_count(n) != 1)").count() == 0
    whole = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).where("n = doc_tokens").count()
    assert whole == spark.read.parquet(f"{small_dir}/documents.parquet").count()
