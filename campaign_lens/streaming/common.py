"""Shared pieces of the streaming jobs.

Each job keeps its progress (source offsets) in a checkpoint location, and its
sink writes one folder per micro-batch id with overwrite semantics. Structured Streaming replays a batch id with the same
input after a failure, so a replay rewrites its own folder and nothing is
counted twice. The merges are order-free and idempotent (any-true, earliest,
largest), so the current state is the fold of all change folders. From time to
time that fold is stored as a snapshot, and only later changes are read with it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from campaign_lens.sources.contracts import CONTRACTS

#: Micro-batches between two snapshots of a stream's state.
SNAPSHOT_BATCHES = 16


def read_table_stream(spark: SparkSession, table: str, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir`` under the table's declared schema."""
    reader = spark.readStream.schema(CONTRACTS[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def drain(writer: DataStreamWriter, checkpoint_dir: str, name: str | None = None) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    w = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_or_empty(spark: SparkSession, schema: str, root: str, pattern: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(os.path.join(root, pattern))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The latest snapshot and all changes after it (empty when none yet)."""
    names = StructType.fromDDL(schema).names
    through = _read_or_empty(spark, "through long", root, "snapshots_done").agg(F.max("through")).first()[0]
    changes = _read_or_empty(spark, f"{schema}, batch_id long", root, "batch_id=*")
    if through is None:
        return changes.select(*names)
    snapshot = spark.read.schema(schema).parquet(os.path.join(root, f"snapshot={through}"))
    return snapshot.select(*names).unionByName(changes.where(F.col("batch_id") > through).select(*names))


def compact(spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], batch_id: int, every: int) -> None:
    """After each ``every`` batches, store the folded state, so that readers skip older changes.

    A snapshot counts only once it is listed in ``snapshots_done``, after it is
    fully written. A replayed batch that a snapshot already holds changes nothing,
    since the folds are idempotent.
    """
    if (batch_id + 1) % every:
        return
    listed = _read_or_empty(spark, "through long", root, "snapshots_done").where(F.col("through") >= batch_id)
    if listed.isEmpty():
        fold(read_changes(spark, root, schema)).write.mode("overwrite").parquet(os.path.join(root, f"snapshot={batch_id}"))
        spark.createDataFrame([(batch_id,)], "through long").coalesce(1).write.mode("append").parquet(os.path.join(root, "snapshots_done"))
