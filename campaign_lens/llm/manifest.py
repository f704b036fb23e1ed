"""Merkle manifest of a table: one digest per row, group and table, with proofs.

Rows are leaves. While a group has several nodes, every ``FAN`` consecutive ones
become one; the groups' last nodes, ordered by group, grow together in the same way.

The tree is built in aligned blocks of ``BLOCK`` nodes. A block keeps each of its
levels as one string of concatenated digests, so that parents are hashes of
fixed-width substrings, and a node's siblings are the substrings on both sides of it
in its run. The blocks' roots are the nodes of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lens.llm.tables import written

FAN = 3
#: Levels in a block; as many rounds are needed as the block size has powers in the row count.
LEVELS = 5
BLOCK = FAN**LEVELS
#: Characters of a digest.
WIDTH = 64


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value's UTF-8 byte count, a colon and the value, or ``-`` for null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings in ``path``, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the group (from 0) and the group's ``total``.

    Slices of a total order are numbered apart, so a group may span many tasks.
    """
    sliced = written(rows.repartitionByRange(group, *order).withColumn("slice", F.spark_partition_id()), "manifest-slices")
    sizes = sliced.groupBy(group, "slice").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("slice")) - F.col("n")
    starts = sizes.select(group, "slice", before.alias("start"), F.sum("n").over(whole).alias("total"))
    own = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order))
    return sliced.withColumn("own", own).join(starts, [group, "slice"]).withColumn("place", F.col("start") + F.col("own") - 1).drop(
        "slice", "own", "start")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: its ``nodes`` in order, and the strings of its ``levels``.

    ``nodes`` has ``group``, ``total``, ``place``, ``digest`` and ``row``, which goes along.
    """
    blocks = nodes.groupBy("group", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))

    def parents(level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(level), F.lit(FAN * WIDTH))
        return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(FAN * WIDTH)), 256)), "")

    # A block that is not its group's only one always goes up by all its levels.
    def grown(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        done = (F.length(top) == WIDTH) & (F.col("total") <= BLOCK)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(parents(top))))

    leaves = F.array(F.array_join(F.col("nodes.digest"), ""))
    return blocks.withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), leaves, grown))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node's ancestors in their runs, upwards in its block."""

    def run(level: Column, height: Column) -> Column:
        node = F.floor(F.pmod(place, F.lit(BLOCK)) / F.pow(F.lit(FAN), height)).cast("int")
        inside = F.pmod(node, F.lit(FAN))
        return F.struct(
            F.substring(level, (node - inside) * WIDTH + 1, inside * WIDTH).alias("left"),
            F.substring(level, (node + 1) * WIDTH + 1, (FAN - 1 - inside) * WIDTH).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), run)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, and the last node of each group."""
    rounds = []
    while True:
        blocks = written(_blocks(nodes), "manifest-blocks")
        rounds.append(blocks)
        nodes = blocks.select("group", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"),
                              F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("row"))
        if not blocks.where(F.col("total") > BLOCK).take(1):
            return rounds, nodes


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row``, ``digest`` and the whole ``path`` of every node of the first round, and its group's ``top``.

    ``tops`` has every group's ``top`` and ``above``, the path from there on.
    """
    above = tops.select("group", F.lit(0).cast("long").alias("block"), "above", "top")
    for blocks in reversed(rounds):
        paths = F.transform("nodes", lambda node: F.struct(
            node["place"].alias("block"), F.concat(_siblings(F.col("levels"), node["place"]), F.col("above")).alias("above"),
            node["digest"].alias("digest"), node["row"].alias("row")))
        above = blocks.join(above, ["group", "block"]).select("group", "top", F.explode(paths).alias("node")).select("group", "top", "node.*")
    return above.select("row", "digest", F.col("above").alias("path"), "top")


def merkle_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` plus ``subroot``, ``root`` and ``path``, each row's proof.

    ``leaves`` has a column ``leaf`` with digests. A group's rows ascend by
    ``order``, null first, then by leaf; repeated rows are leaves of their own.
    The groups, whose names are text, ascend by their UTF-8 bytes; null is a group
    too, the first. ``path`` has the digests ``left`` and ``right`` of the node on
    every level, and leads from the leaf to the root (``fold_path``). An empty table
    has an empty manifest. Columns of ``leaves`` by the three new names are replaced.
    """
    rows = leaves.drop("subroot", "root", "path")
    # No name is null or clashes with the one for null.
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    nodes = rows.select(name.alias("group"), F.col(order).alias("order"), F.col("leaf").alias("digest"), F.struct(*rows.drop("leaf").columns).alias("row"))
    rounds, subroots = _climb(_numbered(nodes, "group", ["order", "digest"]))
    named = subroots.select(F.lit("").alias("group"), "digest", F.col("group").alias("row"))
    group_rounds, last = _climb(_numbered(named, "group", ["row"]))
    root = last.first()
    nothing = F.expr("array()").cast("array<struct<left: string, right: string>>")
    groups = _descend(group_rounds, last.select("group", nothing.alias("above"), F.col("digest").alias("top")))
    tops = groups.select(F.col("row").alias("group"), F.col("path").alias("above"), F.col("digest").alias("top"))
    own = [F.col("digest").alias(c) if c == "leaf" else F.col(f"row.{c}") for c in rows.columns]
    return _descend(rounds, tops).select(*own, F.col("top").alias("subroot"), F.lit(root and root["digest"]).alias("root"), "path")


def document_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof, and whether it holds once line ends are lost.

    Half of the documents, chosen by their id, lose the line ends of their text
    after the manifest is made; those that had any no longer lead to the root.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")

    def digest(text: Column) -> Column:
        return row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         F.when(changed, digest(F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    folded = merkle_manifest(leaves, "source", "doc_id").withColumn(
        "folded_root", fold_path(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
