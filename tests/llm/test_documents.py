"""Operators over documents, on small made-up tables with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import functools
import math
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from campaign_lens.llm import domain_scores
from campaign_lens.llm.domain_scores import score_documents
from campaign_lens.llm.context_models import count_grams, fit_models
from campaign_lens.llm.language import identify_languages, identify_languages_job, keep_known_languages, sampled
from campaign_lens.llm.mixing import mix_sources, repeat_by_mix, target_words
from campaign_lens.llm.packing import best_fit, pack_documents, pack_lengths, tokenize_pieces
from campaign_lens.llm.sharding import shard_documents
from campaign_lens.llm.shingle_join import keep_one_of_each, link_documents, tree_links
from campaign_lens.llm.toxicity import drop_toxic, score_toxicity, score_toxicity_job

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, held_out string"
WORDS = "river stone cloud lamp paper green window under seven quiet table morning silver bread across".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + f" end{seed}"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls in every column but the id, empty, very long, equal and repeated ones."""
    rows = [(i, prose(i, 5 + i * 3), "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None) for i in range(40)]
    rows += [(100, None, "en", "s0"), (101, "", None, None), (102, " \n ", "en", "s1"), (103, prose(9, 32), "en", "s9"), (104, prose(500, 30000), "en", "s0")]
    rows += [(105, "one two", "en", "s2"), (106, "One  TWO", "en", "s2"), (105, "one two", "en", "s2"), (107, "12 34 !!", "en", "s1")]
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, i % 2) for i in range(40)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    rows = [(r["text"] or "", r) for r in shard_documents(docs, 3).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()]
    assert len(rows) == docs.count()
    assert len({(t, r["shard"]) for t, r in rows}) == len({t for t, _ in rows})
    for shard in {r["shard"] for _, r in rows}:
        own = [r for _, r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert all(r["size"] == len(t.encode()) + 1 and r["text_crc32"] == zlib.crc32(t.encode()) for t, r in rows)


@pytest.mark.parametrize("sizes", [[1] * 50, [30, 1, 1, 1, 30, 2, 2], [5, 9, 1, 7, 3, 8, 2, 6, 4] * 9])
def test_no_contiguous_split_has_a_smaller_largest_shard(spark, sizes):
    texts = spark.createDataFrame([(i, f"{i:04d}".ljust(20 * s, "x")) for i, s in enumerate(sizes)], "doc_id long, text string")
    got = shard_documents(texts, 4)
    order = [r["size"] for r in got.join(texts, "doc_id").orderBy(F.xxhash64("text")).collect()]
    best = {0: 0}  # fewest bytes in the largest shard, by how many rows are placed
    for _ in range(4):
        best = {j: min(max(best[i], sum(order[i:j])) for i in best if i <= j) for j in range(len(order) + 1)}
    assert got.groupBy("shard").agg(F.sum("size").alias("n")).agg(F.max("n")).first()[0] == best[len(order)]


def test_languages_of_held_out_texts(spark, small_dir, docs):
    truth = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    seen = identify_languages_job(spark, small_dir).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert seen.where("lang = lang_pred").count() >= 0.95 * seen.count() > 0
    found = {r["doc_id"]: r["language"]["lang"] for r in identify_languages(docs).collect()}
    assert {found[i] for i in (100, 101, 102, 107)} == {"und"} and found[1] == "en"
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_noise_is_in_no_language(spark, small_dir):
    """Made-up random letters go; labelled texts, however short or full of numbers, stay."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    rng = random.Random(2)
    noise = spark.createDataFrame([(10_000 + i, "".join(chr(rng.randrange(0x3400, 0x9000)) for _ in range(400)), None, None, 400) for i in range(5)], docs.schema)
    kept = keep_known_languages(docs.union(noise))
    assert kept.where("doc_id >= 10000").count() == 0
    assert docs.where("lang is not null and text rlike '\\\\p{L}'").join(kept, "doc_id", "left_anti").count() == 0


def test_a_sample_of_a_huge_language_is_not_empty(spark):
    assert 0 < spark.range(3_000_000).where(sampled("id", 100_000, 10_000_000_000)).count() < 100


def byte_by_byte(counts: dict, text: bytes) -> float:
    """Code length of ``text``, each byte by the contexts before it, from the shortest to the longest."""
    bits = 0.0
    for i in range(3, len(text)):
        chances = [1 / 256] * 256
        for order in range(4):
            seen = counts.get(text[i - order : i])
            if not seen:
                break
            total, rest = sum(seen.values()), sum(c for b, c in enumerate(chances) if b not in seen)
            escape = len(seen) / (total + len(seen)) if rest else 0
            chances = [seen[b] / total * (1 - escape) if b in seen else escape * c / rest for b, c in enumerate(chances)]
        bits -= math.log2(chances[text[i]])
    return bits


def test_code_lengths_equal_a_byte_at_a_time_version(spark):
    texts = {"en": ["the river and the stone", "then there", "the thin tin"], "es": ["el río y la piedra", "entonces"]}
    models = fit_models(count_grams(spark.createDataFrame([(k, t) for k, own in texts.items() for t in own], "label string, text string")))
    asked = ["the stone", "la río", "zz top", ""]
    bits, size = models.bits(pd.Series(asked))
    for k, label in enumerate(models.labels):
        counts = {}
        for text in texts[label]:
            data = b"\0" * 3 + text.encode()
            for i in range(3, len(data)):
                for order in range(4):
                    seen = counts.setdefault(data[i - order : i], {})
                    seen[data[i]] = seen.get(data[i], 0) + 1
        want = [byte_by_byte(counts, b"\0" * 3 + t.encode()) for t in asked]
        np.testing.assert_allclose(bits[:, k], want, rtol=1e-4, atol=1e-4)
    assert size.tolist() == [len(t.encode()) for t in asked]


def test_texts_stay_where_no_language_is_labelled(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(unlabelled).count() == docs.count() - 4


def test_toxicity_of_held_out_texts(spark, data_root, docs, labels):
    base = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(base, "labels.parquet")).select("doc_id", "toxic")
    table = {(r["toxic"], r["predicted"]): r["count"] for r in
             score_toxicity_job(spark, base).where("held_out").join(truth, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] >= 0.7 * (table[1, 1] + table.get((1, 0), 0)) and table.get((0, 1), 0) <= 0.03 * table[0, 0]
    assert score_toxicity(docs, labels).where("toxicity between 0 and 1").count() == docs.count()
    insulting = spark.createDataFrame([(1, "you are an idiot"), (2, "a quiet table"), (3, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_toxic(insulting, labels.limit(0)).collect()} == {2, 3}


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_near_copies_equal_brute_force(spark, docs):
    rng, rows = random.Random(3), [(r["doc_id"], r["text"]) for r in docs.collect()]
    for i in range(1000, 1120):  # made-up copies of four texts, some words changed
        words = prose(i % 4 + 900, 80).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(table).collect()}
    assert got == brute_components(dict(rows).items())
    assert keep_one_of_each(docs).columns == docs.columns


def crossing_branches():
    """H links only the Is, G only the Js, and every I every J, in branches that start with different shingles."""
    p, x, y, u, v, i_own, j_own, core = 0, 1, 2, 3, 4, range(5, 11), range(11, 17), range(17, 109)
    return [[p, u, *i_own, *core[:85]], [p, v, *j_own, *core[7:]], [x, u, *i_own, *core], [x, *i_own, *core], [y, v, *j_own, *core], [y, *j_own, *core]]


def chains_of_versions(seed):
    """Texts that change a few shingles at a time; edits also occur in other chains."""
    rng, made = random.Random(seed), []
    for _ in range(5):
        now = set(rng.sample(range(60, 200), 80))
        for _ in range(12):
            now = now - set(rng.sample(sorted(now), 7)) | set(rng.sample(range(60), 7))
            made.append(sorted(now))
        made.append(sorted(set(made[-1][9:]) | set(made[0][:9])))
    return made


@pytest.mark.parametrize("sets", [crossing_branches(), *map(chains_of_versions, range(20))])
def test_no_link_is_lost_between_branches(sets):
    sizes = [max(100, len(s)) if len(sets) == 6 else len(s) for s in sets]
    name = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(set(sets[a]) & set(sets[b]))
            if 100 * shared >= 80 * (sizes[a] + sizes[b] - shared):
                low, high = sorted((name[a], name[b]))
                name = [low if n == high else n for n in name]
    assert tree_links([np.array(s) for s in sets], np.array(sizes)).tolist() == name


def test_rows_that_share_an_id_are_linked_by_their_own_texts(spark):
    text, other = prose(1, 60), prose(2, 60)
    rows = [(7, other), (7, text), (7, text), (3, text.upper()), (None, text + " more"), (None, prose(3, 60)), (None, prose(3, 60)), (8, other + " more"), (9, ""), (9, "")]
    table = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, text_key string")
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in link_documents(table).collect())
    assert got == [(0, 57, 0), (0, 57, 0), (0, 58, 3), (3, 57, 3), (7, 57, 3), (7, 57, 3), (7, 57, 7), (8, 58, 7), (9, 0, 9), (9, 0, 9)]
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in keep_one_of_each(table).collect())
    assert kept == sorted([(0, prose(3, 60)), (3, text.upper()), (7, other), (9, ""), (9, "")])


def test_mix_meets_its_targets(spark, docs):
    assert target_words({"b": 10, "a": 10, None: 100}) == pytest.approx({"a": 30, "b": 30, None: 60})
    mixed = mix_sources(docs)
    first, again = sorted(map(tuple, mixed.collect())), sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert str(first) == str(again) and mixed.count() == docs.count() and mixed.where("taken > 3 * size").count() == 0
    even = spark.createDataFrame([(i, prose(i, 20), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    for r in mix_sources(even).groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r["n"] - r["t"]) <= 21
    assert repeat_by_mix(docs).columns == docs.columns


def test_rows_that_share_an_id_are_mixed_one_by_one(spark):
    table = spark.createDataFrame([(None, prose(i, 20), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    wanted = {r["source"]: r["target"] for r in mix_sources(table).select("source", "target").distinct().collect()}
    taken = {r["source"]: 21 * r["count"] for r in repeat_by_mix(table).groupBy("source").count().collect()}
    assert all(abs(taken[s] - n) <= 21 for s, n in wanted.items())


def test_packed_pieces_are_the_documents(spark, docs):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = spark.createDataFrame([(200, "a  b\n\n c\t<|endoftext|> d é 12,5 it's"), (201, "x" * 9000)], "doc_id long, text string")
    rows = docs.dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(odd)
    texts, pieces = dict(map(tuple, rows.collect())), pack_documents(rows).collect()
    for i, text in texts.items():
        own = b"".join(bytes(p["ids"]) for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]))
        assert np.frombuffer(own, "<u4").tolist() == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
    for s in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == s), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
    assert tokenize_pieces(docs.limit(0)).count() == 0


def test_every_capacity_of_a_sequence_holds():
    lengths = np.random.default_rng(1).integers(1, 60, 300)
    bins, _ = best_fit(lengths, np.array([100.0, 4, 4000]), np.ones(3))
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 4000


def test_documents_like_the_target_score_lower(spark, docs):
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choices(WORDS if i % 2 else ["zig", "zag", "zug"], k=60))) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_documents(table, table.where("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert max(s for i, s in scores.items() if i % 2) < min(s for i, s in scores.items() if not i % 2)
    assert score_documents(docs, docs.limit(0)).where("score is null").count() == docs.count()


def brute_losses(texts, learned):
    """Bits per byte of each text under a model of all n-grams in ``learned``, one byte at a time."""
    follow = {}
    for text in learned:
        data = b"\0\0\0" + text.encode()
        for i in range(3, len(data)):
            for k in range(4):
                after = follow.setdefault(data[i - k : i], {})
                after[data[i]] = after.get(data[i], 0) + 1

    @functools.cache
    def chances(context):
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        if not (after := follow.get(context)):
            return shorter
        total, escape = sum(after.values()), len(after) / (sum(after.values()) + len(after))
        left = sum(p for b, p in enumerate(shorter) if b not in after)
        return [after[b] / total * (1 - escape) if b in after else escape * p / left for b, p in enumerate(shorter)]

    padded = [b"\0\0\0" + t.encode() for t in texts]
    return [-sum(math.log2(chances(d[i - 3 : i])[d[i]]) for i in range(3, len(d))) / (len(d) - 3) for d in padded]


@pytest.mark.parametrize("broadcast", [1 << 21, 100, 0])
def test_scores_use_every_ngram(spark, monkeypatch, broadcast):
    monkeypatch.setattr(domain_scores, "BROADCAST_GRAMS", broadcast)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghij é", k=400)) for _ in range(60)]
    table = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"] or 0: (r["target_loss"], r["corpus_loss"]) for r in score_documents(table, table.where("doc_id < 4")).collect()}
    want = zip(brute_losses(texts, texts[1:4]), brute_losses(texts, texts), strict=True)
    assert [got[i] for i in range(60)] == [pytest.approx(x, rel=1e-5) for x in want]


@pytest.mark.parametrize("operator", [
    shard_documents, identify_languages, keep_known_languages, link_documents, keep_one_of_each, mix_sources, repeat_by_mix, pack_lengths,
])
def test_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0
