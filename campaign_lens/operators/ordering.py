"""Global and per-group numbering that never puts a whole group in one task.

``row_number`` over ``Window.partitionBy(group)`` sends every row of a group to
one task, and an unpartitioned window sends the whole table to one task. Here
the rows are range-partitioned on (group, order) instead, so a hot group is
spread over many partitions. Each partition numbers its own rows, and a small
table of per-(partition, group) counts, at most one row per group and
partition, gives every slice its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.session import checkpointed

_PID = "_slice"
_LOCAL = "_local_rank"


def _ranged(df: DataFrame, cols: list[str], num_partitions: int | None) -> DataFrame:
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).withColumn(_PID, F.spark_partition_id())
    # The partition id is only stable for this shuffle's output, so the slices
    # are written to the shared checkpoint folder: a lost executor re-reads
    # them instead of recomputing a possibly different range split.
    return checkpointed(ranged)


def sequence_within(
    df: DataFrame,
    group_cols,
    order_cols,
    out: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order_cols`` order.

    ``order_cols`` must be unique within a group (add tie-breakers), so the
    numbering is the same under any partitioning.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    sliced = _ranged(df, group_cols + order_cols, num_partitions)
    local = sliced.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PID, *group_cols).orderBy(*order_cols))
    )
    counts = sliced.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per (slice, group): a group spans only a few slices.
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [_PID, *group_cols], "inner")
        .withColumn(out, (F.col("_offset") + F.col(_LOCAL)).cast("int"))
        .drop(_PID, _LOCAL, "_offset")
    )


def global_sequence(
    df: DataFrame,
    order_cols,
    out: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order_cols`` order (unique).

    Slice offsets come from one row per partition, collected to the driver
    (bounded by the partition count, not the data) and broadcast back.
    """
    order_cols = list(order_cols)
    sliced = _ranged(df, order_cols, num_partitions)
    counts = sorted((r[_PID], r["_n"]) for r in sliced.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    spark = df.sparkSession
    off_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, _offset long")
    local = sliced.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PID).orderBy(*order_cols)))
    return (
        local.join(F.broadcast(off_df), _PID, "inner")
        .withColumn(out, (F.lit(start) + F.col("_offset") + F.col(_LOCAL) - F.lit(1)).cast("bigint"))
        .drop(_PID, _LOCAL, "_offset")
    )


def totals_before(
    df: DataFrame,
    group_cols,
    order_col: str,
    sum_cols,
    num_partitions: int | None = None,
) -> DataFrame:
    """For each distinct (group, ``order_col``) value: the sums of ``sum_cols``
    over the group's rows with a strictly smaller ``order_col``.

    Equal to ``sum(c).over(partitionBy(group).orderBy(order).rangeBetween(
    unboundedPreceding, -1))`` (0 where nothing precedes), without sending a
    group to one task: rows are first summed per (group, order) value, the
    sums are range-sliced, and each slice adds the totals of the group's
    earlier slices. Null groups form a group of their own, as in a window.
    """
    group_cols, sum_cols = list(group_cols), list(sum_cols)
    keys = group_cols + [order_col]
    per_key = df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sum_cols])
    sliced = _ranged(per_key, keys, num_partitions)
    inside = Window.partitionBy(_PID, *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(_PID, *keys, *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{c}") for c in sum_cols])
    slice_totals = sliced.groupBy(_PID, *group_cols).agg(*[F.sum(c).alias(c) for c in sum_cols])
    # At most one row per (slice, group), as in ``sequence_within``.
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(_PID, *group_cols, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_off_{c}")
                                                       for c in sum_cols])
    l, o = local.alias("l"), offsets.alias("o")
    cond = F.col(f"l.{_PID}") == F.col(f"o.{_PID}")
    for g in group_cols:
        cond = cond & F.col(f"l.{g}").eqNullSafe(F.col(f"o.{g}"))
    return l.join(o, cond, "inner").select(
        *[F.col(f"l.{k}").alias(k) for k in keys],
        *[(F.col(f"l._in_{c}") + F.col(f"o._off_{c}")).alias(c) for c in sum_cols],
    )
