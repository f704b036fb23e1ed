"""End-to-end jobs without reference SQL, checked by brute force or by their invariants."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.operators import audience as A
from campaign_lens.operators import engagement as E
from campaign_lens.operators import validation as V
from campaign_lens.operators.models import roc_auc, with_finances
from campaign_lens.plans import audience as PA
from campaign_lens.plans import engagement as PE
from campaign_lens.plans import quality as PQ
from campaign_lens.plans import validation as PV
from campaign_lens.plans import workflows as W
from tests.helpers import rows_of


def _union_find_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for m, e in pairs:
        find(m)
        if e in by_email:
            parent[find(m)] = find(by_email[e])
        else:
            by_email[e] = m
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_email_clusters_equal_union_find(spark, odd_dir, data_root):
    for base in (odd_dir, os.path.join(data_root, "sf0.01")):
        d = spark.read.parquet(os.path.join(base, "member_directory.parquet"))
        pairs = [(r["m"], r["e"]) for r in d.select(member_id_of("Afiliado_Rut").alias("m"), F.lower(F.trim("Email")).alias("e"))
                 .where("m IS NOT NULL AND e IS NOT NULL").collect()]
        got = {r["member_id"]: (r["cluster_id"], r["cluster_size"]) for r in PQ.email_identity_clusters_job(spark, base).collect()}
        assert got == _union_find_clusters(pairs)


def test_email_clusters_follow_long_chains(spark):
    # A chain of members linked pairwise by made-up addresses: one component however long.
    rows = [(f"{i}", None, f"link{i}@example.test", dt.datetime(2024, 1, 1)) for i in range(1, 40)]
    rows += [(f"{i + 1}", None, f" LINK{i}@Example.test ", dt.datetime(2024, 1, 1)) for i in range(1, 40)]
    d = spark.createDataFrame(rows, "Afiliado_Rut string, Empresa_Rut string, Email string, Fecha_Actualizacion timestamp_ntz")
    from campaign_lens.operators.keys import email_identity_clusters
    got = {r["member_id"]: (r["cluster_id"], r["cluster_size"]) for r in email_identity_clusters(d).collect()}
    assert got == {m: (1, 40) for m in range(1, 41)}


def test_select_audience_artefacts(spark, small_dir, tmp_dir):
    paths = W.select_audience(spark, small_dir, tmp_dir)
    roster = spark.read.parquet(paths["roster"])
    cascaded = PA.apply_cascade_job(spark, small_dir)
    camps = spark.read.parquet(os.path.join(small_dir, "campaigns.parquet"))
    from campaign_lens.operators.campaigns import enabled_channels
    channels = enabled_channels(camps, 13)
    assert roster.count() == cascaded.where("eligible").count() * len(channels)
    assert roster.select("gst_nom_rut").where(~F.col("gst_nom_rut").rlike(r"^[0-9]+-[0-9K]$")).count() == 0
    size = roster.select("member_id").distinct().count()
    planned = spark.read.parquet(paths["campaigns"]).where("cmp_id = 13").first()["cmp_cant_nomina"]
    assert planned == size
    assert rows_of(spark.read.parquet(paths["waterfall"])) == rows_of(PA.cascade_waterfall_job(spark, small_dir))
    errors = spark.read.parquet(paths["validation_errors"])
    statuses = PV.run_validations_job(spark, small_dir).where("status IN ('fail', 'error')").count()
    assert errors.count() == statuses


def test_validation_history_counts_scheduled_runs(spark, small_dir, tmp_dir):
    runs = PV.monthly_schedule()
    rules, tables = PV.rule_inputs(spark, small_dir)
    results = V.run_validation_rounds(spark, rules, tables, runs)
    failing = results.where("status IN ('fail', 'error')").collect()
    want = {}
    for r in failing:
        key = (r["Periodo"], f"{r['Codigo'] or ''}: {r['Descripcion'] or ''}")
        want.setdefault(key, set()).add(r["FechaEjecucion"])
    got = {(r["Periodo"], r["Descripcion"]): r["failing_runs"] for r in
           PV.validation_history_job(spark, small_dir, log_path=os.path.join(tmp_dir, "log")).collect()}
    assert got == {k: len(v) for k, v in want.items()}
    assert any(n == 2 for (p, _), n in got.items() if p == 202406)


def test_placement_propensity_scores_the_snapshot(spark, small_dir):
    a = PE.placement_propensity_job(spark, small_dir)
    b = PE.placement_propensity_job(spark, small_dir)
    snap = A.member_snapshot(spark.read.parquet(os.path.join(small_dir, "members.parquet")), 202406)
    assert a.count() == snap.count() == a.select("member_id").distinct().count()
    assert a.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert rows_of(a) == rows_of(b)


def test_placement_propensity_ranks_later_borrowers_first(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    later = spark.read.parquet(os.path.join(base, "placements.parquet")).where(F.col("eco_fecha_colocacion") >= F.lit(dt.date(2024, 7, 1)))
    borrowed = later.select(member_id_of("eco_nom_rut").alias("member_id")).distinct().withColumn("label", F.lit(1.0))
    scored = PE.placement_propensity_job(spark, base).join(borrowed, "member_id", "left").fillna(0.0, ["label"])
    assert roc_auc(scored) >= 0.62


def test_missing_finances_are_flagged(spark):
    profiles = spark.createDataFrame([(1, 0, None, 3, " indefinido "), (2, None, 5, None, None)],
                                     "Afiliado_Rut long, Renta_Mensual long, Deuda_Vigente long, Consultas_Credito int, Situacion_Laboral string")
    got = with_finances(spark.createDataFrame([(1,), (2,), (3,), (None,)], "member_id long"), profiles)
    rows = {r["member_id"]: (r["employment"], r["income"], r["enquiries"], r["no_income"], r["no_debt"], r["no_enquiries"]) for r in got.collect()}
    assert rows == {1: ("INDEFINIDO", 0, 3, 0, 1, 0), 2: ("UNKNOWN", 0, 0, 1, 0, 1), 3: ("UNKNOWN", 0, 0, 1, 1, 1), None: ("UNKNOWN", 0, 0, 1, 1, 1)}


def test_mail_updates_fold_into_contacts(spark, small_dir):
    out = PE.mail_updates_to_contacts_job(spark, small_dir)
    merged = E.merge_contacts(spark.read.parquet(os.path.join(small_dir, "contacts.parquet")))
    keys = ["gst_cmp_id", "member_id", "gst_canal"]
    assert out.select(*keys).distinct().count() == out.count()
    assert merged.select(*keys).subtract(out.select(*keys)).count() == 0
    # Folding the same updates again changes nothing.
    assert rows_of(E.fold_contacts(out.drop("gst_nom_rut").unionByName(out.drop("gst_nom_rut")))) == rows_of(out)
