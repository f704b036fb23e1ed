"""Streams equal their batch reports for any split, arrival order, restart and replay."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from campaign_lens.operators import engagement as E
from campaign_lens.sources.contracts import CONTRACTS
from campaign_lens.streaming.common import batch_folder, compact, read_changes
from campaign_lens.streaming.contacts import keyed_contacts, run_contacts_upsert_stream
from campaign_lens.streaming.sessions import contact_sessions, run_contact_sessions_stream
from campaign_lens.streaming.mail import (
    appended_blacklist,
    blacklist_table,
    mail_metrics_state,
    run_mail_metrics_stream,
    run_unsubscribe_blacklist_stream,
)
from tests.helpers import rows_of


def _arrive(df, landing, run, parts=3):
    """Land ``df`` in ``parts`` files, newest first, restarting the stream after each; then replay one."""
    key = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in reversed(range(parts)):
        df.where(key == i).write.parquet(os.path.join(landing, f"part_{i}"))
        run(os.path.join(landing, "part_*"))
    df.where(key == 1).write.parquet(os.path.join(landing, "part_again"))
    run(os.path.join(landing, "part_*"))


def test_mail_metrics_stream(spark, small_dir, tmp_dir):
    log = spark.read.parquet(f"{small_dir}/mail_log.parquet")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _arrive(log, os.path.join(tmp_dir, "in"), lambda src: run_mail_metrics_stream(spark, src, out, ckpt, snapshot_batches=3))
    assert rows_of(mail_metrics_state(spark, out)) == rows_of(E.mail_roster_metrics(E.collapse_mail_log(log)))


def test_contacts_upsert_stream(spark, odd_dir, tmp_dir):
    raw = spark.read.parquet(f"{odd_dir}/contacts.parquet")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _arrive(raw, os.path.join(tmp_dir, "in"), lambda src: run_contacts_upsert_stream(spark, src, out, ckpt, snapshot_batches=2))
    assert rows_of(keyed_contacts(spark, out)) == rows_of(E.merge_contacts(raw))


def test_unsubscribe_stream(spark, small_dir, tmp_dir):
    log = spark.read.parquet(f"{small_dir}/mail_log.parquet")
    bl = spark.read.parquet(f"{small_dir}/blacklist.parquet")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _arrive(log, os.path.join(tmp_dir, "in"), lambda src: run_unsubscribe_blacklist_stream(spark, src, bl, out, ckpt))
    got = appended_blacklist(spark, out)
    assert got.count() == got.distinct().count()
    assert rows_of(got) == rows_of(E.extend_blacklist(bl, E.collapse_mail_log(log)))
    assert rows_of(blacklist_table(spark, out)) == rows_of(bl.unionByName(got))


def test_changes_before_a_snapshot_are_not_read(spark, tmp_dir):
    schema = "k long, v long"

    def fold(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    for batch, rows in enumerate([[(1, 1), (2, 5)], [(1, 3)], [(3, 7)]]):
        for _ in range(2):  # every batch is replayed
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(batch_folder(tmp_dir, batch))
            compact(spark, tmp_dir, schema, fold, batch, every=2)
    # A row that would show if the first changes were still read.
    spark.createDataFrame([(9, 9)], schema).write.mode("overwrite").parquet(batch_folder(tmp_dir, 0))
    assert sorted(map(tuple, read_changes(spark, tmp_dir, schema).collect())) == [(1, 3), (2, 5), (3, 7)]


def test_late_contacts_join_sessions(spark, tmp_dir):
    """Three files: the last one brings contacts between, exactly a week after, and equal to earlier ones."""
    schema = CONTRACTS["contacts"].schema
    start = dt.datetime(2024, 3, 1, 12)

    def land(name, rows):
        full = [{f.name: None for f in schema} | {"gst_cmp_id": c, "gst_nom_rut": m, "gst_canal": ch, "gst_fecha": start + dt.timedelta(hours=h), "gst_enviado": True}
                for c, m, ch, h in rows]
        spark.createDataFrame([tuple(r.values()) for r in full], schema).write.parquet(f"{tmp_dir}/in/{name}")
        run_contact_sessions_stream(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out", f"{tmp_dir}/ckpt", snapshot_batches=2)
        return {(r[0], (r[1] - start).total_seconds() / 3600, (r[2] - start).total_seconds() / 3600, r[3]) for r in contact_sessions(spark, f"{tmp_dir}/out").collect()}

    assert land("a", [(1, "5", "SMS", 0), (1, "5", "MAIL", 300)]) == {(5, 0, 0, 1), (5, 300, 300, 1)}
    assert land("b", [(1, "7", "SMS", 0), (2, "7", "SMS", 168)]) == {(5, 0, 0, 1), (5, 300, 300, 1), (7, 0, 0, 1), (7, 168, 168, 1)}
    assert land("c", [(1, "5-1", "sms ", 150), (1, "5", "SMS", 0), (9, "7", "SMS", 335)]) == {(5, 0, 300, 2), (7, 0, 0, 1), (7, 168, 335, 2)}


def test_batches_store_only_their_own_rows(spark, small_dir, tmp_dir):
    """No state of earlier members or contacts is loaded, kept or written again when more files arrive."""
    for table, run, changes, fold in (
        ("mail_log", run_mail_metrics_stream, "member_state", E.collapse_mail_log),
        ("contacts", run_contacts_upsert_stream, "changes", lambda rows: E.merge_contacts(rows).drop("gst_nom_rut")),
    ):
        rows, root = spark.read.parquet(f"{small_dir}/{table}.parquet"), os.path.join(tmp_dir, table)
        half = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
        for i in range(2):
            rows.where(half == i).write.parquet(f"{root}/in/part_{i}")
            run(spark, f"{root}/in/part_*", f"{root}/out", f"{root}/ckpt")
            assert rows_of(spark.read.parquet(batch_folder(f"{root}/out/{changes}", i))) == rows_of(fold(rows.where(half == i)))
        assert not os.path.exists(f"{root}/ckpt/state")
