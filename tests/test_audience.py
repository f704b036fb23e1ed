"""Audience snapshots, exclusions and the cascade on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaign_lens.operators import audience as A

MEMBERS = "Periodo int, Afiliado_Rut int, Segmento string, PreAprobado int"
FILTERS = "Id_Filtro long, Nombre_Filtro string, Segmento string, Fuente_Filtro string, Orden long"


def members(spark, rows):
    return spark.createDataFrame(rows, MEMBERS)


def test_snapshot_tie_rule(spark):
    m = members(spark, [
        (202406, 1, "b ", 0), (202406, 1, "A", 1), (202406, 1, "C", 1),   # highest PreAprobado, then smallest segment
        (202406, 2, None, None), (202406, 2, "x", None),                  # null PreAprobado only: non-null segment first
        (202406, 3, "y", 5000),                                           # an amount counts as pre-approved
        (202406, None, "z", 1), (202405, 4, "w", 1),                      # null id and other periods are dropped
    ])
    got = {r["member_id"]: (r["segment"], r["PreAprobado"], r["preapproved"]) for r in A.member_snapshot(m, 202406).collect()}
    assert got == {1: ("A", 1, True), 2: ("X", None, False), 3: ("Y", 5000, True)}


def test_exclusion_boundaries(spark):
    aud = A.member_snapshot(members(spark, [(202406, 1, "S", 1), (202406, 2, "S", 1), (202406, 3, "S", 1)]), 202406)
    dead = spark.createDataFrame([("1    ", "0", dt.date(2024, 6, 30)), ("2.", "0", dt.date(2024, 7, 1))],
                                 "Afiliado_Rut string, Afiliado_Dv string, Fecha_Defuncion date")
    kept = {r["member_id"] for r in A.exclude_deceased(aud, dead, dt.date(2024, 6, 30)).collect()}
    assert kept == {2, 3}
    from decimal import Decimal
    leave = spark.createDataFrame([(Decimal(3),), (Decimal(3),), (Decimal(99),)], "Afiliado_Rut decimal(9,0)")
    assert {r["member_id"] for r in A.exclude_on_leave(aud, leave).collect()} == {1, 2}


def test_blacklist_by_id_and_email(spark):
    aud = A.member_snapshot(members(spark, [(202406, i, "S", 1) for i in (1, 2, 3, 4)]), 202406)
    # Blacklist entries and addresses made up for the test.
    bl = spark.createDataFrame([
        ("1-9", 13, None, None),               # id match, this campaign
        (None, None, None, " M2@Mail.test "),  # email only, every campaign
        ("3", 14, None, None),                 # another campaign: no effect
        (None, None, None, None),              # matches nothing
    ], "Afiliado_Rut string, Camp_Id int, Nomina_Id int, Email string")
    directory = spark.createDataFrame([("2-7", None, "m2@mail.test", dt.datetime(2024, 1, 1)),
                                       ("4", None, None, dt.datetime(2024, 1, 1))],
                                      "Afiliado_Rut string, Empresa_Rut string, Email string, Fecha_Actualizacion timestamp_ntz")
    kept = {r["member_id"] for r in A.exclude_blacklisted(aud, bl, directory, campaign_id=13).collect()}
    assert kept == {3, 4}


def _cascade(spark, filter_rows, sources=None):
    aud = A.member_snapshot(members(spark, [(202406, i, "S", 1 if i != 4 else 0) for i in (1, 2, 3, 4, 5)]
                                    + [(202406, 6, None, 1), (202406, 7, "NOFILTERS", 1)]), 202406)
    ids = lambda xs: spark.createDataFrame([(x,) for x in xs], "member_id long")
    src = sources or {"a": ids([1, 2]), "b": ids([2, 3, 6, 7]), "not_preapproved": ~F.col("preapproved")}
    return aud, spark.createDataFrame(filter_rows, FILTERS), src


def test_cascade_first_hit_and_ties(spark):
    aud, flt, src = _cascade(spark, [
        (10, "fa", "s ", "a", 20), (11, "fb", "S", "b", 10), (9, "fb2", "S", "b", 20),   # equal Orden: Id_Filtro decides
        (12, "manual", "S", None, 5), (13, "np", "S", "not_preapproved", 30), (14, "other", "EMPTY", "a", 10),
    ])
    res = {r["member_id"]: (r["eligible"], r["Id_Filtro"]) for r in A.apply_cascade(aud, flt, src).collect()}
    assert res == {1: (False, 10), 2: (False, 11), 3: (False, 11), 4: (False, 13), 5: (True, None),
                   6: (True, None), 7: (True, None)}
    wf = {r["Id_Filtro"]: (r["n_in"], r["n_removed"], r["n_out"]) for r in A.cascade_waterfall(A.apply_cascade(aud, flt, src), flt).collect()}
    assert wf == {12: (5, 0, 5), 11: (5, 2, 3), 9: (3, 0, 3), 10: (3, 1, 2), 13: (2, 1, 1), 14: (0, 0, 0)}


def test_reordering_changes_charges_not_eligibility(spark):
    aud, flt, src = _cascade(spark, [(10, "fa", "S", "a", 10), (11, "fb", "S", "b", 20), (13, "np", "S", "not_preapproved", 30)])
    _, flt2, _ = _cascade(spark, [(10, "fa", "S", "a", 30), (11, "fb", "S", "b", 10), (13, "np", "S", "not_preapproved", 20)])
    one = {r["member_id"]: r["eligible"] for r in A.apply_cascade(aud, flt, src).collect()}
    two = {r["member_id"]: r["eligible"] for r in A.apply_cascade(aud, flt2, src).collect()}
    assert one == two


def test_unknown_source_raises(spark):
    aud, flt, src = _cascade(spark, [(10, "fx", "S", "nosuch", 10)])
    with pytest.raises(ValueError):
        A.apply_cascade(aud, flt, src)


def test_cascade_survivors_equal_chained_exclusions(spark, small_dir):
    from campaign_lens.sources.scan import load_tables
    from campaign_lens.plans.audience import CASCADE_TABLES
    t = load_tables(spark, small_dir, CASCADE_TABLES)
    snap = A.member_snapshot(t["members"], 202406)
    every = spark.createDataFrame(
        [(i + 1, f"f{i}", seg, s, i) for seg in [r[0] for r in snap.select("segment").distinct().collect() if r[0]]
         for i, s in enumerate(A.SOURCE_NAMES)], FILTERS)
    every = every.withColumn("Id_Filtro", F.monotonically_increasing_id())
    cascaded = A.apply_cascade(snap, every, A.standard_sources(t, dt.date(2024, 6, 30)))
    chained = A.exclude_leaving_employers(
        A.exclude_blacklisted(A.exclude_on_leave(A.exclude_deceased(snap, t["deceased_members"], dt.date(2024, 6, 30)),
                                                 t["members_on_leave"]), t["blacklist"]),
        t["member_directory"], t["employer_disaffiliations"]).where("preapproved")
    survivors = {r["member_id"] for r in cascaded.where("eligible AND segment IS NOT NULL").collect()}
    assert survivors == {r["member_id"] for r in chained.where("segment IS NOT NULL").collect()}


def test_cascade_trend_matches_waterfall_per_period(spark, small_dir):
    from campaign_lens.plans.audience import cascade_trend_job, cascade_waterfall_job
    trend = {(r["Periodo"], r["segment"]): (r["n_members"], r["n_eligible"]) for r in cascade_trend_job(spark, small_dir).collect()}
    for period in (202401, 202406, 202412):
        wf = cascade_waterfall_job(spark, small_dir, period, A.period_as_of(period)).collect()
        by_seg = {}
        for r in wf:
            first = by_seg.setdefault(r["Segmento"], [None, None, -1, -1])
            if (r["Orden"], r["Id_Filtro"]) < (first[2], first[3]) or first[2] == -1:
                first[0], first[2], first[3] = r["n_in"], r["Orden"], r["Id_Filtro"]
        last = {}
        for r in sorted(wf, key=lambda r: (r["Orden"], r["Id_Filtro"])):
            last[r["Segmento"]] = r["n_out"]
        for seg, v in by_seg.items():
            assert trend[(period, seg)] == (v[0], last[seg])


def test_control_group_is_stable_and_near_ten_percent(spark):
    aud = spark.range(0, 50000).select(F.col("id").alias("member_id"), F.lit("S").alias("segment"))
    a = A.control_group_split(aud, "cg-2024-06")
    b = A.control_group_split(aud.repartition(13), "cg-2024-06")
    share = a.agg(F.avg(F.col("is_control").cast("double"))).first()[0]
    assert 0.09 <= share <= 0.11
    assert a.subtract(b).count() == 0
