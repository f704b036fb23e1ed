"""Streaming sessions of contact: each member's bursts of messages, kept current.

Two contacts in one seven-day block always belong together, so the stream keeps one row
per member and block, with its first and last contact. Such rows merge in any order and
any number of times; sessions are blocks that follow each other closely enough. No
contact is therefore too late, and a late one may join two sessions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.operators.engagement import contact_updates
from campaign_lens.streaming.common import SNAPSHOT_BATCHES, batch_folder, compact, drain, read_changes, read_table_stream

BLOCK_DAYS = 7
BLOCK_SCHEMA = ("member_id bigint, block int, first timestamp_ntz, last timestamp_ntz, "
                "sent_for array<struct<gst_cmp_id: bigint, gst_canal: string>>")


def contact_blocks(contacts: DataFrame) -> DataFrame:
    """Sent and dated contacts as one row per member and block, with the campaigns and channels they were for."""
    sent = contact_updates(contacts).where("gst_enviado AND gst_fecha IS NOT NULL")
    block = F.floor(F.datediff("gst_fecha", F.lit("1970-01-01").cast("date")) / BLOCK_DAYS).cast("int")
    return sent.groupBy("member_id", block.alias("block")).agg(
        F.min("gst_fecha").alias("first"), F.max("gst_fecha").alias("last"), F.collect_set(F.struct("gst_cmp_id", "gst_canal")).alias("sent_for"))


def fold_blocks(blocks: DataFrame) -> DataFrame:
    """One row per member and block from any number of them."""
    return blocks.groupBy("member_id", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_set("sent_for"))).alias("sent_for"))


def sessions_of(blocks: DataFrame) -> DataFrame:
    """``member_id``, ``session_start``, ``session_end`` and ``n_contacts``, distinct campaigns and channels, of every session.

    A member has one row per block, so its window is as long as the calendar,
    however many contacts it gets.
    """
    order = Window.partitionBy("member_id").orderBy("block")
    apart = F.col("first") >= F.lag("last").over(order) + F.expr(f"INTERVAL {BLOCK_DAYS} DAYS")
    numbered = blocks.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("session", F.sum("apart").over(order))
    return numbered.groupBy("member_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sent_for")))).cast("bigint").alias("n_contacts")).drop("session")


def run_contact_sessions_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None, snapshot_batches: int = SNAPSHOT_BATCHES) -> None:
    """Add the contact files available in ``source_dir`` to the sessions under ``out_dir`` and stop (resumable).

    Every micro-batch writes the blocks it touches; every ``snapshot_batches``
    batches all blocks are stored anew. The stream itself keeps no state.
    """
    root = os.path.join(out_dir, "blocks")

    def sink(batch: DataFrame, batch_id: int) -> None:
        contact_blocks(batch).write.mode("overwrite").parquet(batch_folder(root, batch_id))
        compact(batch.sparkSession, root, BLOCK_SCHEMA, fold_blocks, batch_id, snapshot_batches)

    drain(read_table_stream(spark, "contacts", source_dir, max_files_per_trigger).writeStream.foreachBatch(sink), checkpoint_dir)


def contact_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions, from the latest snapshot of the blocks and the changes since."""
    return sessions_of(fold_blocks(read_changes(spark, os.path.join(out_dir, "blocks"), BLOCK_SCHEMA)))
