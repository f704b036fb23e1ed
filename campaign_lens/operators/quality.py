"""Constraint checks the stored files cannot enforce: types, lengths, nulls and keys.

Parquet accepts nulls in declared ``NOT NULL`` columns, any text length and
repeated keys, so each declared constraint is an explicit DataFrame check here.
All checks are narrow projections plus partial aggregates; only the key check
shuffles, on the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_lens.functions.text import key_text
from campaign_lens.sources.contracts import CONTRACTS, ColumnSpec, TableContract


def _contract(c: TableContract | str) -> TableContract:
    return CONTRACTS[c] if isinstance(c, str) else c


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- types -----------------------------------------------------------------------------------

def conform_types(df: DataFrame, contract: TableContract | str) -> DataFrame:
    """Cast raw (text) columns to the declared types.

    A non-null value that does not convert, or overflows its type or decimal
    precision, becomes null and its column name joins ``type_errors`` (declared
    order). Decimals round half up to their scale.
    """
    contract = _contract(contract)
    casts, errors = [], []
    for c in contract.columns:
        raw = F.col(c.name)
        target = c.spark_type
        if isinstance(target, T.StringType):
            value = raw.cast("string")
        else:
            value = raw.try_cast(target)
        casts.append(value.alias(c.name))
        errors.append(F.when(raw.isNotNull() & value.isNull(), F.lit(c.name)))
    return df.select(*casts, F.array_compact(F.array(*errors)).alias("type_errors"))


# --- lengths ---------------------------------------------------------------------------------

def text_length(spec: ColumnSpec, c: Column) -> Column:
    """Length after removing trailing blanks: UTF-16 units for national types, else characters."""
    trimmed = F.rtrim(c)
    if spec.utf16:
        return (F.octet_length(F.encode(trimmed, "UTF-16BE")) / 2).cast("int")
    return F.length(trimmed).cast("int")


def length_fault(contract: TableContract) -> Column:
    """True when any bounded text value of the row is longer than its bound."""
    checks = [F.coalesce(text_length(s, F.col(s.name)) > F.lit(s.bound), F.lit(False)) for s in contract.bounded]
    return F.greatest(*checks, F.lit(False)) if checks else F.lit(False)


def check_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column, value) longer than its declared bound, with its row count.

    Each table is scanned once: every row yields only its over-long values (a
    filtered array of (column, value, length, bound) entries), which are then
    counted.
    """
    parts = []
    for name, df in tables.items():
        contract = _contract(name)
        if not contract.bounded:
            continue
        entries = F.array(*[
            F.struct(F.lit(spec.name).alias("column_name"), F.col(spec.name).alias("value"),
                     text_length(spec, F.col(spec.name)).alias("length"), F.lit(spec.bound).alias("bound"))
            for spec in contract.bounded
        ])
        over = F.filter(entries, lambda e: e["length"] > e["bound"])
        parts.append(
            df.select(F.explode(over).alias("e"))
            .groupBy("e.column_name", "e.value", "e.length", "e.bound")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", F.col("length").cast("int"),
                    F.col("bound").cast("int"), "n_rows")
        )
    return _union_all(parts)


def pad_fixed_char(df: DataFrame, contract: TableContract | str) -> DataFrame:
    """Apply the declared padding rules without ever dropping a non-blank character.

    Within its bound a value is unchanged. A longer value loses trailing blanks
    beyond the bound (all of them when its non-blank part already exceeds it).
    ``nchar(n)`` / ``char(n)`` values shorter than ``n`` are blank-padded.
    """
    contract = _contract(contract)
    cols = []
    for spec in contract.columns:
        c = F.col(spec.name)
        if spec.bound is None:
            cols.append(c)
            continue
        n = F.lit(spec.bound)
        rt = F.rtrim(c)
        longer = F.when(F.length(rt) >= n, rt).otherwise(F.substring(c, 1, spec.bound))
        shaped = F.when(F.length(c) <= n, c).otherwise(longer)
        if spec.fixed_width:
            shaped = F.when(F.length(shaped) < n, F.rpad(shaped, spec.bound, " ")).otherwise(shaped)
        cols.append(shaped.alias(spec.name))
    return df.select(*cols, *[c for c in df.columns if c not in contract.column_names])


# --- nulls -----------------------------------------------------------------------------------

def null_fault(contract: TableContract) -> Column:
    req = contract.required
    return F.greatest(*[F.col(c).isNull() for c in req], F.lit(False)) if req else F.lit(False)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls per required column of each table, zeros included.

    One single-row aggregate per table, all in one job through a union.
    """
    parts = []
    for name, df in tables.items():
        req = _contract(name).required
        if not req:
            continue
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in req])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in req]))
        parts.append(agg.select(stacked.alias("s")).select(
            F.lit(name).alias("table_name"), F.col("s.column_name").alias("column_name"), F.col("s.n").cast("bigint").alias("n_nulls")
        ))
    return _union_all(parts)


# --- keys ------------------------------------------------------------------------------------

def key_parts(contract: TableContract) -> list[Column]:
    """Key columns in compare form: text upper-cased without trailing blanks."""
    out = []
    for k in contract.key:
        spec = contract.column(k)
        out.append((key_text(k) if spec.is_text else F.col(k)).alias(k))
    return out


def key_text_of(contract: TableContract) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in contract.key])


def duplicate_keys(df: DataFrame, contract: TableContract | str) -> DataFrame:
    """Compare-form keys held by more than one row, with their row counts (partial aggregate)."""
    contract = _contract(contract)
    return (
        df.select(*key_parts(contract))
        .groupBy(*contract.key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicated declared keys of the keyed tables, as ``a|b|c`` text with row counts."""
    parts = []
    for name, df in tables.items():
        contract = _contract(name)
        if not contract.key:
            continue
        parts.append(duplicate_keys(df, contract).select(
            F.lit(name).alias("table_name"), key_text_of(contract).alias("key_text"), F.col("n_rows").cast("bigint")
        ))
    return _union_all(parts)


def flag_faults(df: DataFrame, contract: TableContract | str) -> DataFrame:
    """Add ``null_fault``, ``length_fault`` and ``key_fault`` to every row.

    The key fault joins the (usually tiny) set of duplicated keys back on the
    key; a hot duplicated key is split by adaptive skew-join handling.
    """
    contract = _contract(contract)
    out = df.withColumn("null_fault", null_fault(contract)).withColumn("length_fault", length_fault(contract))
    if not contract.key:
        return out.withColumn("key_fault", F.lit(False))
    dup = duplicate_keys(df, contract).select(*[F.col(k).alias(f"_k_{k}") for k in contract.key], F.lit(True).alias("key_fault"))
    parts = key_parts(contract)
    keyed = out.select("*", *[p.alias(f"_k_{k}") for p, k in zip(parts, contract.key)])
    keys = [f"_k_{k}" for k in contract.key]
    # Null key parts never equal anything, so they are matched null-safely.
    cond = [keyed[k].eqNullSafe(dup[k]) for k in keys]
    joined = keyed.join(dup, cond, "left")
    return joined.select(
        *[keyed[c] for c in out.columns], F.coalesce(dup["key_fault"], F.lit(False)).alias("key_fault")
    )


# --- profile ---------------------------------------------------------------------------------

def data_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, exact distinct values and longest text of every column of every table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"), F.count_distinct(c).alias(f"{f.name}__distinct")]
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.max(F.length(c)).alias(f"{f.name}__maxlen"))
        agg = df.agg(*aggs)
        items = []
        for f in df.schema.fields:
            maxlen = F.col(f"{f.name}__maxlen") if isinstance(f.dataType, T.StringType) else F.lit(None)
            items.append(F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").cast("bigint").alias("n_nulls"),
                F.col(f"{f.name}__distinct").cast("bigint").alias("n_distinct"),
                maxlen.cast("int").alias("max_length"),
            ))
        parts.append(agg.select(F.col("_rows").cast("bigint").alias("n_rows"), F.explode(F.array(*items)).alias("s")).select(
            F.lit(name).alias("table_name"), F.col("s.column_name").alias("column_name"), "n_rows",
            F.col("s.n_nulls").alias("n_nulls"), F.col("s.n_distinct").alias("n_distinct"), F.col("s.max_length").alias("max_length"),
        ))
    return _union_all(parts)
