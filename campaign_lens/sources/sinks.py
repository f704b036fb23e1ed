"""Keyed and ordered writes: whole-batch appends, identity ids and clustered layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.operators.ordering import global_sequence
from campaign_lens.operators.quality import key_parts, length_fault
from campaign_lens.session import checkpointed
from campaign_lens.sources.contracts import CONTRACTS, TableContract

REJECT_REASONS = ("null_key", "null_value", "too_long", "duplicate_key", "key_stored")


def _contract(c: TableContract | str) -> TableContract:
    return CONTRACTS[c] if isinstance(c, str) else c


def _stored(spark: SparkSession, contract: TableContract, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(contract.schema).parquet(path)
    except Exception as exc:  # an absent store is an empty store
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None
        raise


@dataclass(frozen=True)
class AppendResult:
    accepted: bool
    reason: str | None
    batch_rows: int


def batch_verdicts(batches: DataFrame, contract: TableContract | str, batch_cols, stored: DataFrame | None) -> DataFrame:
    """Per batch: row count and the first rejection reason, in one aggregate.

    Reasons, in order: a null key part, a text key value over its bound, a key
    held by two rows of the batch, a key already stored.
    """
    contract = _contract(contract)
    batch_cols = list(batch_cols)
    keys = list(contract.key)
    kp = key_parts(contract)
    rows = batches.select(*batch_cols, *[p.alias(f"_k_{k}") for p, k in zip(kp, keys)],
                          F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)).alias("_null"),
                          length_fault(TableContract(contract.name, tuple(contract.column(k) for k in keys))).alias("_long"))
    kcols = [f"_k_{k}" for k in keys]
    per_key = rows.groupBy(*batch_cols, *kcols).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_null").alias("_null"), F.max("_long").alias("_long")
    )
    if stored is not None:
        sk = stored.select(*[p.alias(f"_k_{k}") for p, k in zip(key_parts(contract), keys)]).distinct().withColumn("_stored", F.lit(True))
        per_key = per_key.join(sk, kcols, "left")
    else:
        per_key = per_key.withColumn("_stored", F.lit(False))
    agg = per_key.groupBy(*batch_cols).agg(
        F.sum("_n").alias("batch_rows"),
        F.max("_null").alias("_null"),
        F.max("_long").alias("_long"),
        F.max((F.col("_n") > 1) & ~F.col("_null")).alias("_dup"),
        F.max(F.coalesce("_stored", F.lit(False)) & ~F.col("_null")).alias("_st"),
    )
    reason = (
        F.when(F.col("_null"), "null_key").when(F.col("_long"), "too_long")
        .when(F.col("_dup"), "duplicate_key").when(F.col("_st"), "key_stored")
    )
    return agg.select(*batch_cols, F.col("batch_rows").cast("bigint"), reason.alias("reason"), reason.isNull().alias("accepted"))


def append_rows(batch: DataFrame, contract: TableContract | str, path: str) -> AppendResult:
    """Append ``batch`` to the keyed store at ``path``, or reject it whole.

    A null in a required column or a text over its bound rejects the batch in
    every table, as does a repeated or stored key in a keyed one. Only a clean
    batch is written, so a rejected batch leaves the store unchanged. Keyless
    tables accept repeated rows. Assumes a single writer per store.
    """
    contract = _contract(contract)
    spark = batch.sparkSession
    data = batch.select(*contract.column_names)
    if contract.key:
        v = batch_verdicts(data.withColumn("_batch", F.lit(0)), contract, ["_batch"], _stored(spark, contract, path)).collect()
        if not v:
            return AppendResult(True, None, 0)
        row = v[0]
        if not row["accepted"]:
            return AppendResult(False, row["reason"], row["batch_rows"])
    null = F.greatest(*[F.col(c).isNull() for c in contract.required], F.lit(False), F.lit(False))
    found = data.agg(F.count(F.lit(1)).alias("n"), F.max(null).alias("null"), F.max(length_fault(contract)).alias("long")).first()
    n = found["n"]
    if found["null"] or found["long"]:
        return AppendResult(False, "null_value" if found["null"] else "too_long", n)
    data.write.mode("append").parquet(path)
    return AppendResult(True, None, n)


def append_batches(df: DataFrame, contract: TableContract | str, batch_col: str, path: str) -> DataFrame:
    """Append the batches of ``df`` (one per ``batch_col`` value, ascending) to the store at ``path``.

    When ``batch_col`` is part of the declared key, two batches can never share
    a key, so every batch's verdict depends only on itself and on what was
    stored before the run. All verdicts then come from one aggregate, and all
    accepted batches are written by one job, exactly as if appended in order.
    Returns one row per batch with the store's row count after it.
    """
    contract = _contract(contract)
    if batch_col not in contract.key:
        raise ValueError("batches must be split on a key column; append them one by one with append_rows")
    spark = df.sparkSession
    stored = _stored(spark, contract, path)
    before = stored.count() if stored is not None else 0
    verdicts = checkpointed(batch_verdicts(df, contract, [batch_col], stored))
    accepted = verdicts.where("accepted").select(batch_col)
    df.join(accepted, batch_col, "left_semi").select(*contract.column_names).write.mode("append").parquet(path)
    running = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    # One row per batch: the running total is over the small verdict table only.
    return verdicts.select(
        batch_col, "batch_rows", "accepted", "reason",
        (F.lit(before) + F.sum(F.when(F.col("accepted"), F.col("batch_rows")).otherwise(0)).over(running)).cast("bigint").alias("stored_rows"),
    )


def assign_identity(batch: DataFrame, order_by, existing_max: int = 0, id_col: str = "id") -> DataFrame:
    """Give new rows identity ids ``existing_max + 1, + 2, ...`` in ``order_by`` order.

    Rows arriving with their own id are rejected (seed 1, step 1, like the
    declared identity). Numbering uses range slices and per-slice offsets, so
    it is the same under any partitioning and never funnels rows into one task.
    """
    ident = id_col
    if ident in batch.columns:
        if batch.where(F.col(ident).isNotNull()).limit(1).count():
            raise ValueError(f"new rows must not carry {ident}; it is assigned")
        batch = batch.drop(ident)
    numbered = global_sequence(batch, order_by, out=ident, start=existing_max + 1)
    return numbered.select(ident, *[c for c in batch.columns])


def append_identity_batches(rows: DataFrame, contract: TableContract | str, batch_col: str, order_col: str, path: str) -> DataFrame:
    """Append batches of new rows, numbered after the largest stored id, or reject them whole.

    Batches go in ascending order of ``batch_col``, null first, and their rows by
    ``order_col``, which is unique. A batch is rejected if any of its rows brings an
    id of its own, lacks a required value or holds a text over its bound; it then
    uses up no ids. All accepted rows are published by one write, so a run that
    stops leaves the store as it was. Returns ``order_col``, ``batch``,
    ``accepted`` and ``new_id`` of every new row. Assumes a single writer per store.
    """
    contract = _contract(contract)
    ident = contract.identity
    columns = [c for c in contract.column_names if c != ident]
    texts = TableContract(contract.name, tuple(contract.column(c) for c in columns))
    faults = [F.col(c).isNull() for c in texts.required] + [length_fault(texts)]
    if ident in rows.columns:
        faults.append(F.col(ident).isNotNull())
    marked = rows.select(*columns, F.col(order_col).alias("_order"), F.col(batch_col).alias("_batch"), F.greatest(*faults, F.lit(False)).alias("_fault"))
    verdicts = checkpointed(marked.groupBy("_batch").agg(F.bool_or("_fault").alias("_rejected"))).alias("v")
    judged = marked.alias("m").join(verdicts, F.col("m._batch").eqNullSafe(F.col("v._batch"))).select("m.*", "_rejected")
    start = stored_max_identity(rows.sparkSession, contract, path) + 1
    numbered = global_sequence(judged.where("NOT _rejected").drop("_fault", "_rejected"), ["_batch", "_order"], out="_id", start=start)
    numbered.select(*[F.col("_id").alias(c) if c == ident else c for c in contract.column_names]).write.mode("append").parquet(path)
    rejected = judged.where("_rejected").select("_order", "_batch", F.lit(False).alias("accepted"), F.lit(None).cast("bigint").alias("new_id"))
    return numbered.select("_order", "_batch", F.lit(True).alias("accepted"), F.col("_id").alias("new_id")).unionByName(rejected).select(
        F.col("_order").alias(order_col), F.col("_batch").alias("batch"), "accepted", "new_id")


def stored_max_identity(spark: SparkSession, contract: TableContract | str, path: str) -> int:
    contract = _contract(contract)
    stored = _stored(spark, contract, path)
    if stored is None:
        return 0
    m = stored.agg(F.max(contract.identity)).first()[0]
    return int(m or 0)


def write_key_ordered(df: DataFrame, key, path: str, num_partitions: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``key``, then read it back.

    Files hold disjoint, ascending key ranges with rows sorted inside, so
    Parquet min/max statistics let a key lookup skip most files and row groups.
    """
    key = [key] if isinstance(key, str) else list(key)
    ranged = df.repartitionByRange(num_partitions, *key) if num_partitions else df.repartitionByRange(*key)
    ranged.sortWithinPartitions(*key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
