"""Reports on a few made-up rows with nulls, repeats and ties, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from campaign_lens.operators import audience as A
from campaign_lens.operators import campaigns as C
from campaign_lens.operators import engagement as E
from campaign_lens.operators import keys as K
from campaign_lens.operators import placements as P
from campaign_lens.operators import quality as Q
from tests.helpers import rows_of

MEMBERS = "Periodo int, Afiliado_Rut int, Segmento string, PreAprobado int"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 5, n)


def test_required_columns_and_keys(spark):
    channels = spark.createDataFrame([(1, "SMS"), (1, None), (2, "MAIL"), (None, "CALL"), (None, "CALL")], "can_id long, can_nombre string")
    nulls = {(r["table_name"], r["column_name"]): r["n_nulls"] for r in Q.check_not_null({"channels": channels}).collect()}
    assert nulls[("channels", "can_id")] == 2
    contacts = spark.createDataFrame([(1, "5-1", "MAIL"), (1, "5-1", "mail "), (1, "5-1", "SMS")], "gst_cmp_id long, gst_nom_rut string, gst_canal string")
    found = Q.check_primary_key({"contacts": contacts}).collect()
    assert [(r["table_name"], r["n_rows"]) for r in found] == [("contacts", 2)]


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "ab"), (1, None), (None, "")], "n int, s string")
    assert rows_of(Q.data_quality_profile({"t": df})) == [("t", "n", 3, 1, 1, None), ("t", "s", 3, 1, 2, 2)]


def test_orphans_count_every_child_row(spark):
    child = spark.createDataFrame([(1,), (7,), (7,), (None,)], "c long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "p long")
    assert rows_of(K.find_orphans(child, "c", parent, "p", "child", "parent")) == [("child", "parent", 7, 2)]


def test_segments(spark):
    members = spark.createDataFrame([
        (202401, 1, "A", 1), (202401, 1, "A", 1), (202401, 2, "a ", 0), (202401, 3, "B", None), (202401, None, "B", 1),
        (202402, 1, "B", 1), (202402, 2, "A", 0), (202402, 4, "B", 0),
    ], MEMBERS)
    assert rows_of(A.segment_profile(members)) == [
        (202401, "A", 2, 1, 0.5), (202401, "B", 1, 0, 0.0), (202402, "A", 1, 0, 0.0), (202402, "B", 2, 1, 0.5)]
    moves = {(r["old_segment"], r["new_segment"], r["status"]): r["n_members"] for r in A.segment_migration(members, 202401, 202402).collect()}
    assert moves == {("A", "B", "moved"): 1, ("A", "A", "stayed"): 1, ("B", None, "left"): 1, (None, "B", "entered"): 1}


def test_campaign_reports(spark):
    campaigns = spark.createDataFrame([
        (1, 1, 0, 2, "Loan", "x", 4), (2, None, 1, 0, "LOAN ", "y", 0), (3, 0, 0, 0, None, None, None),
    ], "cmp_id long, cmp_canal_sms int, cmp_canal_mail int, cmp_canal_call int, cmp_concepto string, cmp_sub_concepto string, cmp_cant_nomina long")
    assert {(r["cmp_id"], r["channel"]) for r in C.campaign_channels(campaigns).collect()} == {(1, "SMS"), (1, "CALL"), (2, "MAIL")}
    totals = {(r["level"], r["concept"], r["sub_concept"]): (r["n_campaigns"], r["roster_total"]) for r in C.campaign_rollup(campaigns).collect()}
    assert totals[(1, "LOAN", None)] == (2, 4) and totals[(2, None, None)] == (3, 4) and totals[(0, None, None)] == (1, None)
    contacts = spark.createDataFrame([(1, "5-1", True), (1, "5", True), (1, "6", False), (1, "7", None), (2, "5", True)],
                                     "gst_cmp_id long, gst_nom_rut string, gst_enviado boolean")
    assert rows_of(C.roster_coverage(campaigns, contacts)) == [(1, 4, 1, 0.25), (2, 0, 1, None), (3, None, 0, None)]


def test_mail_reports(spark):
    log = spark.createDataFrame([
        (9, "5-1", 20240503, 1, 0, None, 0, 1, day(1).date()), (9, "5", 20240231, 0, 1, 0, 0, 1, day(2).date()),
        (9, "6", None, 0, 0, 1, 0, 1, day(1).date()), (9, None, 20240501, 1, 1, 1, 1, 1, day(1).date()),
    ], "ges_nomina int, ges_afiliado_rut string, ges_fecha_accion int, ges_abierto int, ges_desuscrito int, ges_rebotado int, "
       "ges_click int, ges_envio int, ges_fecha_envio date")
    collapsed = E.collapse_mail_log(log)
    first = collapsed.where("member_id = 5").first()
    assert (first["opened"], first["unsubscribed"], first["bounced"]) == (True, True, False)
    assert (first["first_send_date"], first["first_action_date"]) == (dt.date(2024, 5, 1), dt.date(2024, 5, 3))
    assert rows_of(E.mail_roster_metrics(collapsed)) == [(9, 2, 0.5, 0.5, 0.0, 0.5, 2.0)]
    columns = "Afiliado_Rut string, Camp_Id int, Nomina_Id int, Email string"
    other = spark.createDataFrame([("5-1", 1, None, None), ("5-1", None, 8, None)], columns)
    assert [r["Nomina_Id"] for r in E.extend_blacklist(other, collapsed).collect()] == [9]
    for covering in (("5-1", None, 9, None), ("5", None, None, None)):
        assert E.extend_blacklist(spark.createDataFrame([covering], columns), collapsed).isEmpty()


def test_loan_reports(spark):
    loans = spark.createDataFrame([
        ("Sur", day(1), day(3), Decimal(100), Decimal(110), 12, Decimal(1)), ("Sur", day(1), day(5), Decimal(300), None, 24, Decimal(2)),
        ("Sur", day(1), None, None, Decimal(50), None, Decimal(9)),
    ], "eco_oficina_colocacion string, eco_fecha_colocacion timestamp_ntz, eco_fecha_desembolso timestamp_ntz, "
       "eco_monto_credito_neto decimal(15,2), eco_monto_credito_bruto decimal(15,2), eco_plazo int, eco_tasa decimal(15,2)")
    assert [r[1:] for r in rows_of(P.placement_terms(loans))] == [(3, 400.0, 160.0, 10.0, 18.0, 1.75)]
    assert [r[1:] for r in rows_of(P.disbursement_lag(loans))] == [(3, 2, 1, 3.0, 3.0, 4)]


def test_an_id_listed_often_counts_once_in_the_cascade(spark):
    audience = spark.createDataFrame([(5, "A"), (6, "A")], "member_id long, segment string")
    filters = spark.createDataFrame([(1, "dead", "A", 1, "deceased")], "Id_Filtro long, Nombre_Filtro string, Segmento string, Orden long, Fuente_Filtro string")
    listed = spark.createDataFrame([(5,)] * 40, "member_id long")
    got = A.apply_cascade(audience, filters, {"deceased": listed})
    assert {(r["member_id"], r["eligible"]) for r in got.collect()} == {(5, False), (6, True)}


def test_members_of_leaving_employers_are_left_out(spark):
    audience = spark.createDataFrame([(5,), (6,), (7,)], "member_id long")
    directory = spark.createDataFrame([("5-1", "76000001-1", None, day(1)), ("6", "76000002-2", None, day(1)), ("7", None, None, day(1))],
                                      "Afiliado_Rut string, Empresa_Rut string, Email string, Fecha_Actualizacion timestamp_ntz")
    employers = spark.createDataFrame([("76000001       ", "desafiliada "), ("76000002       ", "VIGENTE"), ("76000003       ", None)],
                                      "Empresa_Rut string, Estado string")
    assert rows_of(A.exclude_leaving_employers(audience, directory, employers)) == [(6,), (7,)]


def test_campaign_effectiveness(spark):
    merged = spark.createDataFrame([(1, "SMS", True), (1, "SMS", True), (1, "MAIL", False)], "gst_cmp_id long, gst_canal string, gst_enviado boolean")
    loans = spark.createDataFrame([(1, "SMS", "attributed", Decimal(10), None), (1, "SMS", "other", Decimal(99), Decimal(99))],
                                  "eco_cmp_id long, channel string, label string, eco_monto_credito_neto decimal(15,2), eco_monto_credito_bruto decimal(15,2)")
    assert rows_of(P.campaign_effectiveness(merged, loans)) == [(1, "MAIL", 0, 0, None, 0.0, 0.0), (1, "SMS", 2, 1, 0.5, 10.0, 0.0)]
