"""Storage jobs: checked ingestion, keyed appends, identities, ordered layouts and period loads."""

from __future__ import annotations

import os
import secrets
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campaign_lens.operators import quality as Q
from campaign_lens.operators.pseudonyms import MEMBER_COLUMNS, pseudonymized
from campaign_lens.session import job_dir, new_run_dir
from campaign_lens.sources import sinks as S
from campaign_lens.sources.contracts import CONTRACTS, RAW_TABLES
from campaign_lens.sources.scan import load_table, table_path

INGEST_SCHEMA = ("table_name string, rows_read bigint, null_violations bigint, length_violations bigint, "
                 "key_violations bigint, rows_quarantined bigint, rows_written bigint")


def ingest_table(spark: SparkSession, base_dir: str, name: str, out_dir: str) -> tuple:
    """Typed read of one raw table, fault flags per row, accepted and quarantined outputs.

    Accepted rows go to ``<out_dir>/typed/<name>`` with declared columns and
    values unchanged; faulty rows go to ``<out_dir>/quarantine/<name>`` with
    their fault kinds. Both outputs are replaced on a rerun. Faults are counted
    while the accepted rows are written. Returns the table's row of the report.
    """
    contract = CONTRACTS[name]
    flagged = Q.flag_faults(load_table(spark, base_dir, name), contract)
    bad = F.col("null_fault") | F.col("length_fault") | F.col("key_fault")
    counts = Observation()
    flagged.observe(
        counts, F.count(F.lit(1)).alias("rows_read"), F.count_if("null_fault").alias("null_violations"),
        F.count_if("length_fault").alias("length_violations"), F.count_if("key_fault").alias("key_violations"),
        F.count_if(bad).alias("rows_quarantined"),
    ).where(~bad).select(*contract.column_names).write.mode("overwrite").parquet(os.path.join(out_dir, "typed", name))
    rep = counts.get
    kinds = F.array_compact(F.array(
        F.when(F.col("null_fault"), F.lit("null")), F.when(F.col("length_fault"), F.lit("length")),
        F.when(F.col("key_fault"), F.lit("key"))))
    faulty = flagged.where(bad).select(*contract.column_names, kinds.alias("faults"))
    if not rep["rows_quarantined"]:  # nothing to read the table again for
        faulty = spark.createDataFrame([], faulty.schema)
    faulty.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", name))
    return (name, rep["rows_read"], rep["null_violations"], rep["length_violations"], rep["key_violations"],
            rep["rows_quarantined"], rep["rows_read"] - rep["rows_quarantined"])


def ingest_raw_tables_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, tables=RAW_TABLES,
                          concurrent_tables: int = 4) -> DataFrame:
    """Ingest every raw table and report rows read, faults, quarantined and written per table.

    Tables are independent, so up to ``concurrent_tables`` of them are
    submitted at once and small tables do not leave the cluster idle. Without
    ``out_dir``, an application's runs over one extract share a folder, so each
    replaces the outputs of the one before.
    """
    out = out_dir or job_dir(spark, "ingest", base_dir)
    with ThreadPoolExecutor(max_workers=concurrent_tables) as pool:
        rows = list(pool.map(lambda name: ingest_table(spark, base_dir, name, out), tables))
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def append_rows_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append contacts split by campaign, in ascending campaign order, to a keyed contacts store."""
    path = store or new_run_dir(spark, "contacts_store")
    return S.append_batches(load_table(spark, base_dir, "contacts"), "contacts", "gst_cmp_id", path)


def assign_identity_job(spark: SparkSession, base_dir: str, existing_max: int = 5000) -> DataFrame:
    """Identity ids for the employer rows, continuing after ``existing_max``, in stored key order."""
    emp = load_table(spark, base_dir, "employer_disaffiliations")
    return S.assign_identity(emp, ["Empresa_Rut"], existing_max, id_col="id")


def write_key_ordered_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The employer table written in clustered key order and read back."""
    path = out_dir or new_run_dir(spark, "employers_ordered")
    return S.write_key_ordered(load_table(spark, base_dir, "employer_disaffiliations"), "Empresa_Rut", path)


def load_member_periods(members: DataFrame, store: str) -> list[int]:
    """Write each ``Periodo`` of ``members`` as its own partition of ``store``, resumably.

    One pass over the rows splits all periods that are not done yet. A period is
    marked done, in ``<store>/_periods_done``, only after its partition is fully
    written; a rerun skips done periods and replaces the partition of a period
    whose write was interrupted. Returns the periods written now.
    """
    spark = members.sparkSession
    done_path = os.path.join(store, "_periods_done")
    try:
        done = {r["Periodo"] for r in spark.read.schema("Periodo int").parquet(done_path).collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc).lower():
            raise
        done = set()
    # The period list is small: one value per month.
    found = [r["Periodo"] for r in members.select("Periodo").distinct().collect()]
    if None in found:
        raise ValueError("members without a period cannot be stored by period")
    pending = sorted(set(found) - done)
    if pending:
        members.where(F.col("Periodo").isin(pending)).hint("rebalance", "Periodo").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("Periodo").parquet(store)
        spark.createDataFrame([(p,) for p in pending], "Periodo int").coalesce(1).write.mode("append").parquet(done_path)
    return pending


def period_report(store: DataFrame) -> DataFrame:
    """Per period of a loaded store: rows, null ids, distinct members and repeated rows."""
    cols = [c for c in store.columns if c != "Periodo"]
    distinct_rows = store.groupBy("Periodo", *cols).agg(F.count(F.lit(1)).alias("_n")).groupBy("Periodo").agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    base = store.groupBy("Periodo").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Afiliado_Rut").isNull()).alias("null_ids"),
        F.count_distinct("Afiliado_Rut").alias("distinct_members"))
    return base.join(distinct_rows, "Periodo").select(
        F.col("Periodo").cast("int"), F.col("n_rows").cast("bigint"), F.col("null_ids").cast("bigint"),
        F.col("distinct_members").cast("bigint"), (F.col("n_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def load_member_periods_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Load the periods that a period-partitioned store lacks and report each period.

    Without ``store``, an application's runs over one extract share a store; name
    one to go on where an earlier application stopped.
    """
    path = store or job_dir(spark, "member_periods", base_dir)
    load_member_periods(load_table(spark, base_dir, "members"), path)
    schema = "Afiliado_Rut int, Segmento string, PreAprobado int, Periodo int"
    loaded = spark.read.schema(schema).option("basePath", path).parquet(os.path.join(path, "Periodo=*"))
    return period_report(loaded)


def publish_pseudonymized_tables_job(spark: SparkSession, base_dir: str, secret: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Copies of all member tables with tokens for people; returns the rows per table and member token.

    The same ``secret`` gives the same tokens. Without one, a random secret is used
    and forgotten, so that this run's copies fit together and no others.
    """
    out, key = out_dir or new_run_dir(spark, "pseudonymized"), secret or secrets.token_bytes(32)
    for table in MEMBER_COLUMNS:
        pseudonymized(spark.read.parquet(table_path(base_dir, table)), table, key).write.mode("errorifexists").parquet(os.path.join(out, table))
    copies = [spark.read.parquet(os.path.join(out, table)).select(F.lit(table).alias("table_name"), "member_token") for table in MEMBER_COLUMNS]
    return reduce(DataFrame.unionByName, copies).groupBy("table_name", "member_token").agg(F.count(F.lit(1)).alias("n_rows"))
