"""Constraint checks and keyed sinks on hand-written rows, including every rejection path."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from campaign_lens.operators import quality as Q
from campaign_lens.sources import sinks as S
from campaign_lens.sources.contracts import CONTRACTS, ColumnSpec, TableContract
from campaign_lens.sources.scan import SchemaMismatch, typed_scan

CONTACT_COLS = "gst_cmp_id long, gst_nom_rut string, gst_canal string, gst_fecha timestamp_ntz, gst_enviado boolean, gst_recibido short, gst_abierto boolean, gst_click boolean, gst_desuscrito boolean"


def contact(cmp, rut, canal):
    return (cmp, rut, canal, dt.datetime(2024, 1, 1), True, 1, False, False, False)


def test_conform_types_faults(spark):
    c = TableContract("t", (ColumnSpec("a", "int"), ColumnSpec("b", "smallint"), ColumnSpec("c", "decimal(15,2)"),
                            ColumnSpec("d", "decimal(15,2)"), ColumnSpec("e", "datetime")))
    # Deliberately malformed values, made up for the test.
    df = spark.createDataFrame([("abc", "40000", "1e14", "1.005", "2024-01-02 03:04:05"),
                                ("7", "12", None, "2.50", None)], "a string, b string, c string, d string, e string")
    rows = Q.conform_types(df, c).collect()
    assert rows[0]["type_errors"] == ["a", "b", "c"]
    assert rows[0]["d"] == Decimal("1.01") and rows[0]["e"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[1]["type_errors"] == [] and rows[1]["a"] == 7 and rows[1]["c"] is None


def test_lengths_and_padding(spark):
    c = TableContract("t", (ColumnSpec("v", "varchar(5)"), ColumnSpec("n", "nchar(15)")))
    df = spark.createDataFrame([("MAILING", "123"), ("MAIL  ", "1"), ("MAIL", None)], "v string, n string")
    lengths = df.select(Q.text_length(c.column("v"), F.col("v")).alias("l")).collect()
    assert [r["l"] for r in lengths] == [7, 4, 4]
    padded = Q.pad_fixed_char(df, c).collect()
    assert [r["v"] for r in padded] == ["MAILING", "MAIL ", "MAIL"]
    assert padded[0]["n"] == "123" + " " * 12 and padded[2]["n"] is None


def test_utf16_length(spark):
    c = TableContract("t", (ColumnSpec("v", "nvarchar(3)"),))
    df = spark.createDataFrame([("a\U0001F600",), ("abc  ",)], "v string")
    assert [r[0] for r in df.select(Q.text_length(c.column("v"), F.col("v"))).collect()] == [3, 3]


def test_typed_scan_rejects_other_types(spark, tmp_dir):
    path = os.path.join(tmp_dir, "c.parquet")
    spark.createDataFrame([(1, "x")], "gst_cmp_id int, gst_nom_rut string").write.parquet(path)
    try:
        typed_scan(spark, "contacts", path)
        raised = False
    except SchemaMismatch:
        raised = True
    assert raised


def test_append_rows_rejection_paths(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    ok = spark.createDataFrame([contact(1, "5-1", "SMS"), contact(1, "6-K", "MAIL")], CONTACT_COLS)
    assert S.append_rows(ok, "contacts", store).accepted
    cases = {
        "null_key": [contact(2, None, "SMS")],
        "too_long": [contact(2, "123456789-0", "SMS")],
        "duplicate_key": [contact(2, "7", "MAIL"), contact(2, "7", "mail ")],
        "key_stored": [contact(1, "5-1", "sms")],
    }
    for reason, rows in cases.items():
        res = S.append_rows(spark.createDataFrame(rows, CONTACT_COLS), "contacts", store)
        assert (res.accepted, res.reason) == (False, reason)
    assert spark.read.parquet(store).count() == 2


def test_append_batches_matches_one_by_one(spark, tmp_dir):
    rows = [contact(1, "5", "SMS"), contact(2, "5", "SMS"), contact(2, "5", "sms "), contact(3, "6", "CALL")]
    df = spark.createDataFrame(rows, CONTACT_COLS)
    rep = {r["gst_cmp_id"]: (r["accepted"], r["reason"], r["stored_rows"])
           for r in S.append_batches(df, "contacts", "gst_cmp_id", os.path.join(tmp_dir, "a")).collect()}
    assert rep == {1: (True, None, 1), 2: (False, "duplicate_key", 1), 3: (True, None, 2)}
    one_store = os.path.join(tmp_dir, "b")
    for cmp in (1, 2, 3):
        S.append_rows(df.where(F.col("gst_cmp_id") == cmp), "contacts", one_store)
    assert spark.read.parquet(one_store).count() == 2


def test_assign_identity(spark):
    emp = spark.createDataFrame([(f"{76000000 + i:<15}", "0") for i in (5, 1, 9, 3)], "Empresa_Rut string, Empresa_Dv string")
    first = S.assign_identity(emp, ["Empresa_Rut"], 0).orderBy("id").collect()
    assert [r["id"] for r in first] == [1, 2, 3, 4]
    assert [r["Empresa_Rut"].strip() for r in first] == ["76000001", "76000003", "76000005", "76000009"]
    again = S.assign_identity(emp.repartition(3), ["Empresa_Rut"], 25, id_col="id")
    assert sorted(r["id"] for r in again.collect()) == [26, 27, 28, 29]


def test_write_key_ordered_layout(spark, small_dir, tmp_dir):
    emp = spark.read.parquet(os.path.join(small_dir, "employer_disaffiliations.parquet"))
    path = os.path.join(tmp_dir, "emp")
    back = S.write_key_ordered(emp, "Empresa_Rut", path, num_partitions=4)
    assert back.exceptAll(emp).count() == 0 and emp.exceptAll(back).count() == 0
    ranges = []
    for f in sorted(os.listdir(path)):
        if f.endswith(".parquet"):
            keys = pq.read_table(os.path.join(path, f)).column("Empresa_Rut").to_pylist()
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_ingest_report_and_rerun(spark, odd_dir, tmp_dir):
    from campaign_lens.plans.storage import ingest_raw_tables_job
    out = os.path.join(tmp_dir, "ingest")
    rep = {r["table_name"]: r for r in ingest_raw_tables_job(spark, odd_dir, out, tables=("contacts", "members")).collect()}
    c = rep["contacts"]
    assert c["rows_written"] == c["rows_read"] - c["rows_quarantined"]
    assert spark.read.parquet(os.path.join(out, "typed", "contacts")).count() == c["rows_written"]
    assert spark.read.parquet(os.path.join(out, "quarantine", "contacts")).count() == c["rows_quarantined"]
    ingest_raw_tables_job(spark, odd_dir, out, tables=("contacts",))
    assert spark.read.parquet(os.path.join(out, "typed", "contacts")).count() == c["rows_written"]
    assert rep["members"]["key_violations"] == 0


def test_load_member_periods_resumes(spark, small_dir, tmp_dir):
    from campaign_lens.plans.storage import load_member_periods, load_member_periods_job
    m = spark.read.parquet(os.path.join(small_dir, "members.parquet"))
    store = os.path.join(tmp_dir, "periods")
    first = load_member_periods(m.where(F.col("Periodo") <= 202403), store)   # a run stopped after three periods
    rest = load_member_periods(m, store)
    assert first == [202401, 202402, 202403] and rest[0] == 202404
    assert load_member_periods(m, store) == []
    rep = {r["Periodo"]: r["n_rows"] for r in load_member_periods_job(spark, small_dir, store).collect()}
    want = {r["Periodo"]: r["count"] for r in m.groupBy("Periodo").count().collect()}
    assert rep == want


def test_storage_jobs_reuse_their_folders(spark, odd_dir, small_dir):
    from campaign_lens.plans.storage import ingest_raw_tables_job, load_member_periods_job
    from campaign_lens.session import job_dir
    for _ in range(2):
        rep = ingest_raw_tables_job(spark, odd_dir, tables=("members",)).first()
        typed = spark.read.parquet(os.path.join(job_dir(spark, "ingest", odd_dir), "typed", "members"))
        assert typed.count() == rep["rows_written"]
    store = os.path.join(job_dir(spark, "member_periods", small_dir), "Periodo=*")
    first = load_member_periods_job(spark, small_dir).collect()
    files = set(spark.read.parquet(store).inputFiles())
    again = load_member_periods_job(spark, small_dir).collect()
    assert sorted(first) == sorted(again) and set(spark.read.parquet(store).inputFiles()) == files


def test_ingest_an_empty_table(spark, odd_dir, tmp_dir):
    from campaign_lens.plans.storage import ingest_raw_tables_job
    for name in ("members", "contacts"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    rep = ingest_raw_tables_job(spark, tmp_dir, os.path.join(tmp_dir, "out"), tables=("members", "contacts")).collect()
    assert [tuple(r)[1:] for r in rep] == [(0,) * 6] * 2
