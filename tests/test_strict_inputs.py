"""Inputs at the edge of their declarations: long ids, mixed files, broken rules, far end dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaign_lens.functions.ids import check_digit, member_id_of
from campaign_lens.operators import campaigns as C
from campaign_lens.operators import engagement as E
from campaign_lens.operators import validation as V
from campaign_lens.operators.audience import deceased_still_active
from campaign_lens.plans.storage import load_member_periods
from campaign_lens.sources.contracts import CONTRACTS
from campaign_lens.sources.scan import SchemaMismatch, typed_scan
from campaign_lens.sources.sinks import append_rows


def test_check_digits_of_long_bodies(spark):
    # 1234567890 by hand: 0*2 + 9*3 + 8*4 + 7*5 + 6*6 + 5*7 + 4*2 + 3*3 + 2*4 + 1*5 = 195, which is 8 modulo 11.
    bodies = [1234567890, 123456789012345, 999999999999999999]

    def by_hand(body: int) -> str:
        total = sum(int(d) * (2, 3, 4, 5, 6, 7)[i % 6] for i, d in enumerate(reversed(str(body))))
        return "0K987654321"[total % 11]

    got = spark.createDataFrame([(b,) for b in bodies], "b long").select("b", check_digit("b").alias("d")).collect()
    assert {r["b"]: r["d"] for r in got} == {b: by_hand(b) for b in bodies}
    assert by_hand(1234567890) == "3"


def test_id_with_a_line_break_is_no_id(spark):
    assert spark.createDataFrame([("12345\n",)], "x string").select(member_id_of("x")).first()[0] is None


def test_one_file_of_another_type_is_an_error(spark, tmp_dir):
    contract = CONTRACTS["contacts"]
    path = f"{tmp_dir}/contacts"
    rows = spark.createDataFrame([], contract.schema).repartition(1)
    rows.write.parquet(path)
    rows.withColumn("gst_cmp_id", F.col("gst_cmp_id").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, "contacts", path)


def test_rule_statuses(spark):
    table = spark.createDataFrame([(1,)], "a int")
    rules = spark.createDataFrame(
        [("none", None), ("blank", "  "), ("map", "SELECT map('a', a) AS m FROM t"), ("cast", "SELECT CAST('x' AS INT) AS i FROM t"), ("pass", "SELECT * FROM t WHERE a > 1")],
        "Codigo string, Consulta string").withColumn("Descripcion", F.lit("d"))
    got = {r["Codigo"]: r["status"] for r in V.run_validations(spark, rules, {"t": table}, 202406).collect()}
    assert got == {"none": "skipped", "blank": "error", "map": "fail", "cast": "error", "pass": "pass"}


def _campaigns(spark, rows):
    schema = CONTRACTS["campaigns"].schema
    full = [{f.name: None for f in schema} | {"cmp_id": i, "cmp_fecha_inicio": a, "cmp_fecha_termino": b} for i, a, b in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], schema)


def test_campaigns_without_a_near_end_overlap(spark):
    pairs = C.overlapping_campaign_pairs(_campaigns(spark, [(1, 20240101, 99991231), (2, 20240110, 20240112), (3, 20230101, 20230105)]))
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 3)]


def _rows_shuffled(node) -> int:
    """Rows written to all exchanges of an executed plan without adaptive stages."""
    written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    return (written.get().value() if written.isDefined() else 0) + sum(_rows_shuffled(children.apply(i)) for i in range(children.size()))


def test_overlapping_campaigns_do_not_multiply_shuffled_contacts(spark):
    """1,000 members with two contacts each, from 20 campaigns that all run at once."""
    schema, n = CONTRACTS["contacts"].schema, 20
    sent = spark.range(2000).select(((F.col("id") + F.floor(F.col("id") / 1000)) % n).alias("gst_cmp_id"), (F.col("id") % 1000 + 1).cast("string").alias("gst_nom_rut"), F.lit(True).alias("gst_enviado"))
    contacts = sent.select(*[f.name if f.name in sent.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = C.campaign_overlap_members(_campaigns(spark, [(i, 20240101, 20240131) for i in range(n)]), contacts)
        got = sorted(map(tuple, found.collect()))
        shuffled = _rows_shuffled(found._jdf.queryExecution().executedPlan())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted([(i, i + 1, 31, 50) for i in range(n - 1)] + [(0, n - 1, 31, 50)])
    assert 2000 <= shuffled < 5 * 2000


def test_members_without_a_period_are_not_dropped(spark, tmp_dir):
    members = spark.createDataFrame([(None, 1), (202401, 2)], "Periodo int, Afiliado_Rut int")
    with pytest.raises(ValueError):
        load_member_periods(members, f"{tmp_dir}/store")


def test_impossible_period_is_no_presence(spark):
    deaths = spark.createDataFrame([("5", "1", dt.date(2024, 1, 5))], "Afiliado_Rut string, Afiliado_Dv string, Fecha_Defuncion date")
    members = spark.createDataFrame([(202413, 5), (202403, 5)], "Periodo int, Afiliado_Rut int")
    assert [r["first_period_after"] for r in deceased_still_active(deaths, members).collect()] == [202403]


def test_keyless_table_rejects_null_and_long_values(spark, tmp_dir):
    schema = CONTRACTS["employer_disaffiliations"].schema
    path = f"{tmp_dir}/employers"
    good = ("1", "9", "A", "VIGENTE")
    for bad in (("2", "7", "B", None), ("2", "7", "B" * 600, "VIGENTE")):
        assert not append_rows(spark.createDataFrame([good, bad], schema), "employer_disaffiliations", path).accepted
    assert append_rows(spark.createDataFrame([good], schema), "employer_disaffiliations", path).accepted
