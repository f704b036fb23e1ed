"""Merging, funnels, histories and attribution on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.operators import campaigns as C
from campaign_lens.operators import engagement as E
from campaign_lens.operators import models as M
from campaign_lens.operators import placements as P
from campaign_lens.operators.ordering import global_sequence, sequence_within, totals_before
from tests.helpers import rows_of

CONTACTS = ("gst_cmp_id long, gst_nom_rut string, gst_canal string, gst_fecha timestamp_ntz, gst_enviado boolean, "
            "gst_recibido short, gst_abierto boolean, gst_click boolean, gst_desuscrito boolean")
PLACEMENTS = ("eco_cmp_id long, eco_nom_rut string, eco_canal string, eco_fecha_colocacion timestamp_ntz, "
              "eco_fecha_desembolso timestamp_ntz, eco_monto_credito_neto decimal(15,2), eco_monto_credito_bruto decimal(15,2), "
              "eco_plazo int, eco_tasa decimal(15,2), eco_nombre_ejecutivo string, eco_rut_ejecutivo string, eco_oficina_colocacion string")
T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def test_merge_is_order_free_and_replay_safe(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/contacts.parquet")
    once = E.merge_contacts(raw)
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    incremental = E.merge_contacts(E.merge_contacts(halves[1]), halves[0])
    replayed = E.merge_contacts(E.merge_contacts(raw), halves[0])
    assert rows_of(once) == rows_of(incremental) == rows_of(replayed)


def test_merge_rules(spark):
    # Contact updates made up for the test, one with an unparseable id.
    rows = [(1, "5-1", "sms ", T0, None, 0, None, True, None),
            (1, "5", "SMS", T0 - dt.timedelta(days=1), False, 2, None, None, None),   # older update arriving late
            (1, "x", "SMS", T0, True, 1, True, True, True)]                            # unparseable id: dropped
    m = E.merge_contacts(spark.createDataFrame(rows, CONTACTS)).collect()
    assert len(m) == 1
    r = m[0]
    assert (r["gst_nom_rut"], r["gst_canal"], r["gst_fecha"], r["gst_enviado"], r["gst_recibido"], r["gst_abierto"], r["gst_click"]) == \
        ("5-1", "SMS", T0 - dt.timedelta(days=1), False, 2, None, True)


def test_funnel_zero_denominators(spark):
    rows = [(1, "5", "SMS", T0, False, 0, None, True, None)]
    f = E.engagement_funnel(E.merge_contacts(spark.createDataFrame(rows, CONTACTS))).first()
    assert (f["sent"], f["clicked"], f["received_rate"], f["open_rate"], f["click_rate"]) == (0, 1, None, None, None)


def test_attribution_labels(spark):
    contacts = spark.createDataFrame([
        (1, "5", "SMS", T0, True, 1, None, None, None), (2, "5", "SMS", T0, False, 1, None, None, None),
        (3, "5", "SMS", None, True, 1, None, None, None)], CONTACTS)
    loans = spark.createDataFrame([
        (1, "5-1", "SMS", T0, None, Decimal("1.00"), None, None, None, None, None, None),                          # at the instant
        (1, "5", "sms", T0 + dt.timedelta(days=30, hours=13), None, None, None, None, None, None, None, None),  # day 30: inside
        (1, "5", "SMS ", T0 + dt.timedelta(days=31), None, None, None, None, None, None, None, None),           # one day past
        (1, "5", "CALL", T0, None, None, None, None, None, None, None, None),
        (2, "5", "SMS", T0, None, None, None, None, None, None, None, None),
        (3, "5", "SMS", T0, None, None, None, None, None, None, None, None),
        (1, "5", "SMS", T0 - dt.timedelta(seconds=1), None, None, None, None, None, None, None, None),
        (1, "5", "SMS", None, None, None, None, None, None, None, None, None),
    ], PLACEMENTS)
    got = [r["label"] for r in P.attribute_placements(loans, E.merge_contacts(contacts), 30).collect()]
    assert got == ["attributed", "attributed", "outside_window", "no_contact", "not_sent", "undated", "before_contact", "undated"]


def test_rank_executive_ties(spark):
    rows = [(1, "1", "SMS", T0, None, Decimal("10.00"), None, None, None, "B", f"{e}-0", "OF") for e in (30, 20, 10, 40)]
    rows.append((1, "1", "SMS", T0, None, Decimal("5.00"), None, None, None, "C", "50-0", "OF"))
    r = P.rank_executives(spark.createDataFrame(rows, PLACEMENTS), 3).orderBy("rank").collect()
    assert [x["executive_id"] for x in r] == [10, 20, 30]
    assert abs(r[0]["share"] - 10 / 45) < 1e-12


def test_first_touch_counts_each_loan_once(spark):
    contacts = spark.createDataFrame([
        (1, "5", "SMS", T0, True, 1, None, None, None), (1, "5", "CALL", T0, True, 1, None, None, None),
        (1, "5", "MAIL", T0 - dt.timedelta(days=1), False, 1, None, None, None)], CONTACTS)
    loans = spark.createDataFrame([
        (1, "5-1", "MAIL", T0, None, Decimal("3.00"), None, None, None, None, None, None),
        (1, "5", "SMS", T0 - dt.timedelta(hours=1), None, Decimal("2.00"), None, None, None, None, None, None),
        (1, "x", "SMS", T0, None, None, None, None, None, None, None, None)], PLACEMENTS)
    got = {(r["credited_channel"]): (r["n_loans"], r["net_total"]) for r in
           P.first_touch_attribution(loans, E.merge_contacts(contacts)).collect()}
    assert got == {"CALL": (1, Decimal("3.00")), "NONE": (2, Decimal("2.00"))}


def test_sequence_within_matches_window_under_skew(spark):
    # A hot group holding most rows spans several range slices.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 37).alias("g"),
                                     (F.col("id") * 7919 % 3001).alias("o"))
    got = sequence_within(df, ["g"], ["o"], num_partitions=6)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert rows_of(got.select("g", "o", "seq")) == rows_of(want.select("g", "o", "seq"))
    ids = global_sequence(df.select("o").distinct(), ["o"], start=5, num_partitions=4).collect()
    assert sorted(r["id"] for r in ids) == list(range(5, 5 + len(ids)))
    assert all(a["o"] < b["o"] for a, b in zip(sorted(ids, key=lambda r: r["id"]), sorted(ids, key=lambda r: r["id"])[1:]))


def test_totals_before_matches_window_under_skew(spark):
    # Made-up rows: a hot group over several slices, a null group, and ties in the order column.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 == 7, F.lit(None)).otherwise(F.col("id") % 29).alias("g"),
        (F.col("id") * 7919 % 1500).alias("o"), (F.col("id") % 3).alias("x"), F.lit(1).cast("bigint").alias("n"))
    got = totals_before(df, ["g"], "o", ["x", "n"], num_partitions=6)
    w = Window.partitionBy("g").orderBy("o").rangeBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "o", F.coalesce(F.sum("x").over(w), F.lit(0)).alias("x"),
                     F.coalesce(F.sum("n").over(w), F.lit(0)).alias("n")).distinct()
    assert got.count() == df.select("g", "o").distinct().count()
    assert rows_of(got.select("g", "o", "x", "n")) == rows_of(want)


def test_prior_contact_features_match_window(spark, small_dir):
    merged = E.merge_contacts(spark.read.parquet(f"{small_dir}/contacts.parquet"))
    camps, members = spark.read.parquet(f"{small_dir}/campaigns.parquet"), spark.read.parquet(f"{small_dir}/members.parquet")
    got = M.contact_features(merged, camps, members)
    sent = merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNotNull())
    w = Window.partitionBy("member_id").orderBy(F.col("gst_fecha").cast("timestamp").cast("long")).rangeBetween(
        Window.unboundedPreceding, -1)
    want = sent.select("gst_cmp_id", "member_id", "gst_canal",
                       F.log1p(F.count(F.lit(1)).over(w)).alias("prior_contacts_log"),
                       F.coalesce(F.try_divide(F.count_if(F.coalesce("gst_abierto", F.lit(False))).over(w).cast("double"),
                                               F.count(F.lit(1)).over(w).cast("double")), F.lit(0.0)).alias("prior_open_rate"))
    undated = merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNull()).select(
        "gst_cmp_id", "member_id", "gst_canal", F.lit(0.0).alias("prior_contacts_log"), F.lit(0.0).alias("prior_open_rate"))
    cols = ["gst_cmp_id", "member_id", "gst_canal", "prior_contacts_log", "prior_open_rate"]
    assert rows_of(got.select(*cols)) == rows_of(want.unionByName(undated))


def test_frequency_caps_brute_force(spark, small_dir):
    merged = E.merge_contacts(spark.read.parquet(f"{small_dir}/contacts.parquet"))
    got = {r["member_id"]: (r["max_in_30_days"], r["window_start"]) for r in E.contact_frequency_caps(merged).collect()}
    days = {}
    for r in merged.where("gst_enviado AND gst_fecha IS NOT NULL").select("member_id", F.to_date("gst_fecha").alias("d")).collect():
        days.setdefault(r["member_id"], []).append(r["d"])
    want = {}
    for m, ds in days.items():
        best = max((sum(1 for e in ds if d <= e <= d + dt.timedelta(days=29)), -d.toordinal()) for d in ds)
        if best[0] > 4:
            want[m] = (best[0], dt.date.fromordinal(-best[1]))
    assert got == want


def test_campaign_windows_and_days(spark):
    camps = spark.createDataFrame([(1, 20240105, 20240110, 1), (2, None, 20240103, 0), (3, 20240231, 20240301, 1), (4, 20240107, None, 2)],
                                  "cmp_id long, cmp_fecha_inicio long, cmp_fecha_termino long, cmp_canal_mail int")
    loans = spark.createDataFrame([(9, "1", "SMS", dt.datetime(2024, 1, d)) for d in (1, 5, 10, 11)],
                                  "eco_cmp_id long, eco_nom_rut string, eco_canal string, eco_fecha_colocacion timestamp_ntz")
    got = sorted((r["placement_date"].day, r["active_cmp_id"]) for r in C.active_campaigns(loans, camps).collect())
    assert got == [(1, 2), (5, 1), (10, 1), (10, 4), (11, 4)]
    per_day = {r["day"].day: (r["n_active"], r["n_active_mail"]) for r in
               C.active_campaigns_per_day(camps, dt.date(2024, 1, 1), dt.date(2024, 1, 12)).collect()}
    assert per_day[1] == (1, 0) and per_day[4] == (0, 0) and per_day[8] == (2, 2) and per_day[12] == (1, 1)
