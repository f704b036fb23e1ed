"""The manifest equals a tree built node by node, and its proofs tell changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from campaign_lens.llm.manifest import document_manifest_job, fold_path, merkle_manifest, path_digest, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and every node's siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 3 * 3
            proofs[leaf] += nodes[run:place] + nodes[place + 1 : run + 3]
        nodes, at = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def brute(rows: list[tuple]) -> dict[int, tuple]:
    groups = {}
    for doc_id, text, lang, source, n_chars in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(source, []).append((doc_id, sha(encoded(doc_id, source, lang, n_chars, text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([leaf for _, leaf in groups[s]]) for s in order}
    root, outer = tree([inner[s][0] for s in order])
    return {doc_id: (leaf, inner[s][0], root, sha("".join(proof + outer[i])))
            for i, s in enumerate(order) for (doc_id, leaf), proof in zip(groups[s], inner[s][1], strict=True)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up rows: one group of over two blocks, one of a single row, null and unusual names and values."""
    big = [(i, f"line {i}\nend" if i % 3 else f"text {i}", "en" if i % 5 else None, "hot", i) for i in range(600)]
    odd = [(1000, None, None, None, None), (1001, "", "", "", 0), (1002, "ñandú \n", "es", "Zürich", 7), (1003, "x" * 100_000, "en", "=", 1), (1004, "\n", "en", "-", 1)]
    return big + odd + [(2000 + i, f"t{i}", "en", f"s{i % 7}", i) for i in range(244)]


def test_manifest_equals_a_tree_built_node_by_node(spark, rows, tmp_dir):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_dir}/documents.parquet")
    got = document_manifest_job(spark, tmp_dir)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = {r["doc_id"]: r for r in got.collect()}
    want, texts = brute(rows), {r[0]: r[1] for r in rows}
    assert {i: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for i, r in found.items()} == want
    import zlib

    for i, r in found.items():
        changed = zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (texts[i] or "")
        assert r["verified"] == (r["folded_root"] == r["root"]) == (not changed)


def test_manifest_of_repeated_rows_clashing_names_and_nothing(spark):
    rows = [(1, "a", "s", "x"), (1, "a", "s", "x"), (None, "b", None, "y"), (None, None, "s", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, path string")
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))).withColumnRenamed("text", "place")
    manifest = merkle_manifest(leaves, "source", "doc_id")
    assert manifest.columns == ["doc_id", "place", "source", "leaf", "subroot", "root", "path"]
    folded = manifest.select("place", "root", fold_path(F.col("leaf"), F.col("path")).alias("f"), path_digest(F.col("path")).alias("p")).collect()
    assert len(folded) == 4 and all(r["f"] == r["root"] for r in folded)
    assert merkle_manifest(leaves.limit(0), "source", "doc_id").count() == 0
    alone = merkle_manifest(leaves.where("doc_id is null and source is null"), "source", "doc_id").first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["path"] == []
