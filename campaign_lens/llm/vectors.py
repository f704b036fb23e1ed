"""What the vector searches share: usable rows and queries in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries that are sent to the executors at a time.
BLOCK_QUERIES = 4096


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that have both.

    Vectors that are null or empty or hold a null, NaN or infinite component are
    left out; other columns than those to ``keep`` are dropped.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep)
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~broken)


def query_blocks(queries: DataFrame) -> Iterator[pd.DataFrame]:
    """The queries in blocks of about ``BLOCK_QUERIES`` rows, one at a time."""
    blocks = -(-queries.count() // BLOCK_QUERIES)
    for i in range(blocks):
        yield queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).orderBy("vec_id").toPandas()


def by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row positions and matrix of the vectors of each length."""
    lengths = vectors.map(len).to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.stack(vectors.iloc[at].to_list())
