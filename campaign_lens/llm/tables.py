"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.session import new_run_dir

#: Up to so many rows of ids (a few dozen MB) are broadcast.
BROADCAST_IDS = 2_000_000


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function over a task's batches, which at the end frees what they took.

    Python workers outlive their tasks. Without this, each keeps room for its largest
    batches of text while later stages need the executor's memory.
    """

    @wraps(run)
    def tidied(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """``ids``, a narrow table, marked for broadcast if its count allows it.

    The wide table it is joined to then stays where it is. Beyond that count
    the join shuffles both.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table, read back.

    A lost executor costs no recomputation of what came before, readers take only
    the columns they need, and the optimizer knows the table's size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
