"""Ids that end in their check digit, channel lookups, identity appends and monthly rosters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from campaign_lens.operators import campaigns as C
from campaign_lens.operators import keys as K
from campaign_lens.operators import rosters as R
from campaign_lens.plans.workflows import plan_monthly_rosters
from campaign_lens.sources.contracts import CONTRACTS
from campaign_lens.sources.sinks import append_identity_batches


def test_each_reading_of_an_id_without_a_hyphen(spark):
    # The check digits of 12345678, 1234567 and 6 are 5, 4 and K.
    members = spark.createDataFrame([(202401, 12345678), (202402, 1234567), (202402, 12345674), (202402, 6), (202402, None)], "Periodo int, Afiliado_Rut int")
    texts = ["123456785", " 12.345.6785 ", "12345678", "12345674", "6k", "999", "123456784", "12345678-5", "12345678901", None, "5", ""]
    contacts = spark.createDataFrame([(t,) for t in texts], "gst_nom_rut string")
    resolved = K.resolve_appended_digits({"contacts": contacts}, members)
    got = {r["id_text"]: (r["resolution"], r["member_id"], r["n_rows"]) for r in resolved.collect()}
    assert got == {"123456785": ("appended", 12345678, 2), "12345678": ("bare", 12345678, 1), "12345674": ("ambiguous", None, 1),
                   "6K": ("appended", 6, 1), "999": ("unknown", None, 1), "123456784": ("unknown", None, 1)}
    found = K.with_resolved_ids(contacts, "contacts", "gst_nom_rut", resolved)
    assert {r["gst_nom_rut"]: r["member_id"] for r in found.collect()} == {
        "123456785": 12345678, " 12.345.6785 ": 12345678, "12345678": 12345678, "12345674": 12345674, "6k": 6, "999": 999, "123456784": 123456784,
        "12345678-5": 12345678, "12345678901": None, None: None, "5": 5, "": None}
    split = K.normalize_ids(contacts, "gst_nom_rut", dv_appended=True).collect()
    assert {r["gst_nom_rut"]: (r["member_id"], r["check_digit"]) for r in split if r["member_id"]} == {
        "123456785": (12345678, "5"), " 12.345.6785 ": (12345678, "5"), "12345678": (1234567, "8"), "12345674": (1234567, "4"), "6k": (6, "K"),
        "999": (99, "9"), "123456784": (12345678, "4"), "12345678-5": (12345678, "5")}


def test_channel_ids_come_from_the_lookup(spark):
    campaigns = spark.createDataFrame([(1, 1, 2, 0)], "cmp_id long, cmp_canal_sms int, cmp_canal_mail int, cmp_canal_call int")
    lookup = spark.createDataFrame([(9, "sms "), (7, " SMS"), (8, None)], "can_id long, can_nombre string")
    assert {tuple(r) for r in C.campaign_channels(campaigns, lookup).collect()} == {(1, "SMS", 7), (1, "MAIL", None)}


def filters(spark, rows):
    return spark.createDataFrame(rows, "Id_Filtro long, Nombre_Filtro string, Segmento string, Fuente_Filtro string, Orden long, copied long")


def test_identity_batches(spark, tmp_dir):
    """Batches made up for the test: one too long, one with its own id, one with a missing name."""
    store = os.path.join(tmp_dir, "filters")
    filters(spark, [(40, "stored", "A", None, 1, 0)]).drop("copied").write.parquet(store)
    rows = [(None, "n" * 255 + "  ", "A", None, None, 9), (None, "b", "A", None, 2, 7), (None, "a", "A", None, 2, 3), (None, "x" * 256, "A", None, 1, 5),
            (None, "ok", "A", None, 1, 4), (77, "own id", "A", None, 3, 1), (None, None, "A", None, 4, 2), (None, "last", "A", None, 5, 8)]
    new = filters(spark, rows).withColumn("batch", F.col("Orden")).withColumn("Orden", F.coalesce("Orden", F.lit(0)))
    got = {r["copied"]: (r["batch"], r["accepted"], r["new_id"]) for r in append_identity_batches(new.repartition(4), "cascade_filters", "batch", "copied", store).collect()}
    assert got == {9: (None, True, 41), 3: (2, True, 42), 7: (2, True, 43), 8: (5, True, 44), 5: (1, False, None), 4: (1, False, None), 1: (3, False, None), 2: (4, False, None)}
    stored = {r["Id_Filtro"]: r["Nombre_Filtro"] for r in spark.read.parquet(store).collect()}
    assert stored == {40: "stored", 41: "n" * 255 + "  ", 42: "a", 43: "b", 44: "last"}
    more = append_identity_batches(new.drop("Id_Filtro").where("copied = 8"), "cascade_filters", "batch", "copied", store)
    assert more.first()["new_id"] == 45


def test_too_many_contacts_before_a_date(spark):
    """Four contacts count from the thirtieth day before a start up to the day before it."""
    days = {1: [1, 1, 10, 30], 2: [0, 1, 10, 30], 3: [1, 10, 30, 31], 4: [31] * 9, 5: [2, 2, 2, 2]}
    start, later = dt.date(2024, 7, 1), dt.date(2024, 7, 3)
    rows = [(m, dt.datetime(2024, 6, 1, 23) + dt.timedelta(d - 1), True) for m, own in days.items() for d in own]
    merged = spark.createDataFrame([*rows, (6, None, True)], "member_id long, gst_fecha timestamp_ntz, gst_enviado boolean")
    got = {r["member_id"]: r["saturated"] for r in R.contacted_too_often(merged, [later, start, start]).collect()}
    assert got == {1: [start], 4: [later], 5: [start]}
    assert R.contacted_too_often(merged, []).count() == 0


def test_rosters_are_written_and_sized(spark, small_dir, tmp_dir):
    paths = plan_monthly_rosters(spark, small_dir, tmp_dir)
    report = {r["cmp_id"]: r for r in spark.read.parquet(paths["report"]).collect()}
    rosters = spark.read.parquet(paths["rosters"])
    sizes = {r[0]: (r[1], r[2]) for r in rosters.groupBy("gst_cmp_id").agg(F.count_distinct("member_id"), F.count("*")).collect()}
    assert report and sizes == {c: (r["n_roster"], r["n_roster"] * r["n_channels"]) for c, r in report.items() if r["n_roster"]}
    assert all(r["n_eligible"] == r["n_blacklisted"] + r["n_saturated"] + r["n_roster"] for r in report.values())
    planned = {r["cmp_id"]: r["cmp_cant_nomina"] for r in spark.read.schema(CONTRACTS["campaigns"].schema).parquet(paths["campaigns"]).collect()}
    before = {r["cmp_id"]: r["cmp_cant_nomina"] for r in spark.read.parquet(f"{small_dir}/campaigns.parquet").collect()}
    assert planned == before | {c: r["n_roster"] for c, r in report.items()}
    other = plan_monthly_rosters(spark, small_dir, f"{tmp_dir}/none", period=201001)
    assert spark.read.parquet(other["report"]).count() == spark.read.parquet(other["rosters"]).count() == 0
