"""Executives found by name, and tokens in place of people."""

from __future__ import annotations

import hashlib
import hmac
import random

from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.operators.executives import nearest_executives, reconcile_executives
from campaign_lens.plans.storage import publish_pseudonymized_tables_job


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    rng = random.Random(4)
    known = [("".join(rng.choices("AB Ñ", k=rng.randint(1, 6))), i % 40) for i in range(60)]
    asked = {"".join(rng.choices("ABÑ C", k=rng.randint(1, 8))) for _ in range(150)}
    got = {r["name"]: r["nearest_id"] for r in nearest_executives(
        spark.createDataFrame([(a,) for a in asked], "name string"), spark.createDataFrame(known, "name string, executive_id long")).collect()}
    want = {}
    for a in asked:
        least = min(distance(a, k) for k, _ in known)
        if least <= 2:
            ids = {i for k, i in known if distance(a, k) == least}
            want[a] = ids.pop() if len(ids) == 1 else None
    assert got == want


def test_executives_by_id_or_name(spark):
    # People made up for the test; 5, 4 and K are the check digits of 12345678, 1234567 and 6.
    rows = [("12345678-5", "Ana  Rojas"), ("12345678-5", None), ("1234567-4", "Luis Soto"), ("6-k", "LUIS SOTO"), (None, " ana rojaz "), ("12345678-9", "Ana Rojas"),
            ("1", "Luis Soto"), (None, "Eva Paz"), (None, None), (None, "  "), (None, None)]
    got = {(r[0], r[1]): (r["n_loans"], r["match"], r["executive_id"]) for r in
           reconcile_executives(spark.createDataFrame(rows, "eco_rut_ejecutivo string, eco_nombre_ejecutivo string")).collect()}
    assert got == {rows[0]: (1, "id", 12345678), rows[1]: (1, "id", 12345678), rows[2]: (1, "id", 1234567), rows[3]: (1, "id", 6), rows[4]: (1, "name", 12345678),
                   rows[5]: (1, "name", 12345678), rows[6]: (1, "ambiguous", None), rows[7]: (1, "none", None), (None, None): (2, "none", None), rows[9]: (1, "none", None)}


def test_tokens_join_like_ids_and_need_the_secret(spark, small_dir, tmp_dir):
    report = publish_pseudonymized_tables_job(spark, small_dir, b"made up for the test", f"{tmp_dir}/a")
    sizes = {r[0]: r[1] for r in report.groupBy("table_name").agg(F.sum("n_rows")).collect()}
    assert sizes == {t: spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in sizes} and len(sizes) == 9
    contacts = spark.read.parquet(f"{small_dir}/contacts.parquet").select(member_id_of("gst_nom_rut").alias("id"))
    loans = spark.read.parquet(f"{small_dir}/placements.parquet").select(member_id_of("eco_nom_rut").alias("id"))
    copies = [spark.read.parquet(f"{tmp_dir}/a/{t}") for t in ("contacts", "placements", "deceased_members")]
    assert copies[0].join(copies[1], "member_token").count() == contacts.join(loans, "id").count() > 0
    assert "Afiliado_Dv" not in copies[2].columns
    one = contacts.where("id is not null").first()["id"]
    token = hmac.new(b"made up for the test", f"member:{one}".encode(), hashlib.sha256).hexdigest()
    assert copies[0].where(F.col("member_token") == token).count() == contacts.where(F.col("id") == one).count()
    other = publish_pseudonymized_tables_job(spark, small_dir)
    assert other.join(report, "member_token").count() == 0
