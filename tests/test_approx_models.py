"""Approximate reports stay within their stated bounds; models are deterministic and useful."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.operators import approx as X
from campaign_lens.operators import engagement as E
from campaign_lens.operators import models as M
from campaign_lens.operators import placements as P
from campaign_lens.plans import engagement as jobs
from campaign_lens.plans.storage import ingest_raw_tables_job


def test_distinct_estimate_within_five_percent(spark, small_dir):
    c = spark.read.parquet(f"{small_dir}/contacts.parquet")
    est = {(r["gst_cmp_id"], r["gst_canal"]): r["approx_members"] for r in X.approx_distinct_contacted(c).collect()}
    exact = c.where("gst_enviado").groupBy("gst_cmp_id", F.upper(F.rtrim(F.trim("gst_canal"))).alias("ch")).agg(
        F.count_distinct(member_id_of("gst_nom_rut")).alias("n")).collect()
    for r in exact:
        if r["n"]:
            assert abs(est[(r["gst_cmp_id"], r["ch"])] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_rank_bounds(spark, small_dir):
    p = spark.read.parquet(f"{small_dir}/placements.parquet")
    q = {r["office"]: r for r in P.approx_lag_quantiles(p).collect()}
    lags = {}
    for r in P.loan_lags(p).where("lag IS NOT NULL").collect():
        lags.setdefault(r["office"], []).append(r["lag"])
    for office, ls in lags.items():
        n = len(ls)
        for name, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[office][name]
            assert v in ls
            assert sum(x <= v for x in ls) >= (qq - 0.01) * n and sum(x >= v for x in ls) >= (1 - qq - 0.01) * n


def test_frequent_members_bounds(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/mail_log.parquet")
    counts = {r["m"]: r["n"] for r in log.select(member_id_of("ges_afiliado_rut").alias("m")).where("m IS NOT NULL").groupBy("m").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r["member_id"]: r["approx_rows"] for r in X.frequent_members(log).collect()}
    for m, n in counts.items():
        if n >= 0.001 * total:
            assert m in got
        if n < 0.0005 * total:
            assert m not in got
    for m, a in got.items():
        assert abs(a - counts[m]) <= 0.0005 * total


def test_response_propensity_auc_and_determinism(spark, data_root):
    base = f"{data_root}/sf0.01"
    merged = E.merge_contacts(spark.read.parquet(f"{base}/contacts.parquet"))
    camps, members = spark.read.parquet(f"{base}/campaigns.parquet"), spark.read.parquet(f"{base}/members.parquet")
    a = M.response_propensity(merged, camps, members)
    b = M.response_propensity(merged, camps, members)
    labels = merged.where("gst_enviado").select("gst_cmp_id", "member_id", "gst_canal",
                                                F.coalesce("gst_abierto", F.lit(False)).cast("double").alias("label"))
    scored = a.join(labels, ["gst_cmp_id", "member_id", "gst_canal"])
    assert scored.count() == a.count() > 0
    assert M.roc_auc(scored) >= 0.55
    assert a.join(b.withColumnRenamed("score", "s2"), ["gst_cmp_id", "member_id", "gst_canal"]).where(
        F.abs(F.col("score") - F.col("s2")) > 1e-12).count() == 0
    assert a.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_models_score_after_an_ingest_in_the_same_session(spark, small_dir, tmp_dir):
    ingest_raw_tables_job(spark, small_dir, tmp_dir)
    for job in (jobs.response_propensity_job, jobs.placement_propensity_job):
        assert job(spark, small_dir).where("score BETWEEN 0 AND 1").count() > 0
