"""Typed reads of the campaign tables.

Nothing is inferred: the declared schema is applied, and a Parquet file whose
stored column types differ from the declaration is an error rather than a
silent cast.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from campaign_lens.sources.contracts import CONTRACTS, TableContract


class SchemaMismatch(ValueError):
    """A stored file does not hold the declared columns and types."""


def _contract(contract: TableContract | str) -> TableContract:
    return CONTRACTS[contract] if isinstance(contract, str) else contract


def typed_scan(
    spark: SparkSession,
    contract: TableContract | str,
    path: str,
    format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read ``path`` with exactly the contract's columns, order and types.

    The footers of all Parquet files are compared with the declaration before
    the scan (a distributed metadata read), so an ``int`` column of any file is
    never widened into a declared ``bigint``. CSV and JSON lines are parsed in FAILFAST mode under the
    declared schema. Values are returned as stored: case, blanks, repeated rows
    and nulls in required columns are all kept.
    """
    contract = _contract(contract)
    schema = contract.schema
    if format == "parquet":
        files = spark.read.option("mergeSchema", "true").options(**(options or {}))
        try:
            stored = files.parquet(path).schema
        except (PySparkException, Py4JJavaError) as exc:
            if "CANNOT_MERGE" in str(exc):
                raise SchemaMismatch(f"{contract.name} at {path}: files differ in their column types") from exc
            raise
        stored_types = {f.name: f.dataType for f in stored.fields}
        problems = []
        for f in schema.fields:
            if f.name not in stored_types:
                problems.append(f"{f.name}: missing")
            elif stored_types[f.name] != f.dataType:
                problems.append(f"{f.name}: stored {stored_types[f.name].simpleString()}, "
                                f"declared {f.dataType.simpleString()}")
        if problems:
            raise SchemaMismatch(f"{contract.name} at {path}: " + "; ".join(problems))
        return spark.read.schema(schema).options(**(options or {})).parquet(path).select(*contract.column_names)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if format == "csv":
        reader = reader.option("header", "true")
    return reader.options(**(options or {})).format(format).load(path).select(*contract.column_names)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in an extract folder of ``<name>.parquet`` files."""
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Typed scan of one table of an extract folder."""
    return typed_scan(spark, name, table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: load_table(spark, base_dir, n) for n in names}
