"""Loans by hand: credits of channels, lift, curves, survival, consolidated loans and their income."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.operators import attribution as T
from campaign_lens.operators import placements as P
from campaign_lens.plans.audience import control_group_split_job
from campaign_lens.plans.placements import campaign_lift_job
from campaign_lens.sources.contracts import CONTRACTS

MERGED = "gst_cmp_id long, member_id long, gst_canal string, gst_fecha timestamp_ntz, gst_enviado boolean"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(day, hours=hour)


def loans(spark, rows):
    """Placements from (campaign, id text, channel, placed, disbursed, gross, term, rate); other columns are null."""
    schema, names = CONTRACTS["placements"].schema, ("eco_cmp_id", "eco_nom_rut", "eco_canal", "eco_fecha_colocacion", "eco_fecha_desembolso",
                                                     "eco_monto_credito_bruto", "eco_plazo", "eco_tasa")
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in schema) for r in rows], schema)


def brute_credits(contacts, placed):
    cases = {}
    for cmp, member, channel, when, sent in contacts:
        if sent and when:
            cases.setdefault((cmp, member), []).append((when, channel))
    sets = {}
    for case, touches in cases.items():
        later = [p for c, m, p in placed if (c, m) == case and p and p >= min(touches)[0]]
        sets[case] = frozenset(ch for when, ch in touches if not later or when <= min(later)), bool(later)
    tally = {}
    for s, won in sets.values():
        tally.setdefault(s, []).append(won)
    value = {s: sum(w) / len(w) for s, w in tally.items()}
    out = {}
    for (cmp, _), (s, won) in sets.items():
        orders = list(itertools.permutations(s))
        for ch in s:
            row = out.setdefault((cmp, ch), [0, 0, 0.0])
            row[0] += 1
            if won:
                gains = [value.get(frozenset(o[: o.index(ch) + 1]), 0) - value.get(frozenset(o[: o.index(ch)]), 0) for o in orders]
                row[1] += 1
                row[2] += sum(gains) / len(orders) / value[s]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_credits_equal_all_channel_orders(spark, seed):
    rng = random.Random(seed)
    contacts = [(c, m, ch, at(rng.randrange(20), rng.randrange(24)) if rng.random() > 0.05 else None, rng.random() > 0.1)
                for c in (1, 2) for m in range(60) for ch in ("CALL", "FAX", "MAIL", "SMS") if rng.random() > 0.45]
    placed = [(rng.choice((1, 2)), rng.randrange(60), at(rng.randrange(30))) for _ in range(70)]
    got = T.multi_touch_attribution(spark.createDataFrame(contacts, MERGED), loans(spark, [(c, str(m), "SMS", p) for c, m, p in placed]))
    found = {(r[0], r[1]): tuple(r)[2:] for r in got.collect()}
    want = brute_credits(contacts, placed)
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)
    won = {(c, m) for c, m, ch, when, sent in contacts if sent and when and any((c, m) == (a, b) and p >= min(
        w for x, y, _, w, s in contacts if (x, y) == (c, m) and s and w) for a, b, p in placed)}
    assert sum(r[2] for r in found.values()) == pytest.approx(len(won))
    assert T.multi_touch_attribution(spark.createDataFrame([], MERGED), loans(spark, [])).count() == 0


def test_lift_agrees_with_the_split(spark, small_dir):
    lift, split = campaign_lift_job(spark, small_dir), control_group_split_job(spark, small_dir)
    took = {r[0] for r in spark.read.parquet(f"{small_dir}/placements.parquet").where(
        "eco_fecha_colocacion >= '2024-07-01' AND eco_fecha_colocacion < '2024-07-31'").select(member_id_of("eco_nom_rut")).collect()}
    want = {}
    for r in split.collect():
        row = want.setdefault(r["segment"], [0] * 4)
        row[r["is_control"]] += 1
        row[2 + r["is_control"]] += r["member_id"] in took
    got = {r["segment"]: r for r in lift.collect()}
    assert {s: [r["n_target"], r["n_control"], r["target_converted"], r["control_converted"]] for s, r in got.items()} == want
    for r in got.values():
        assert r["n_members"] == r["n_target"] + r["n_control"] and r["n_converted"] == r["target_converted"] + r["control_converted"]
        assert (r["lift"] is None) == (not r["n_target"] or not r["n_control"])


def test_one_row_per_loan(spark):
    p = loans(spark, [
        (1, "12345678", "SMS", at(1)), (1, "12345678-5", "sms ", None), (1, "12.345.678-5", "SMS", at(2)),  # one loan; the dotted text is smaller
        (1, "12345678-5", "MAIL", at(3)), (2, "???", "SMS", at(4)), (2, "???", "SMS", at(4)), (2, None, "SMS", None)])
    once = P.consolidate_placements(p)
    rows = {(r["eco_cmp_id"], r["eco_nom_rut"], r["eco_canal"], r["n_rows"], r["eco_fecha_colocacion"]) for r in once.collect()}
    assert rows == {(1, "12.345.678-5", "SMS", 3, at(2)), (1, "12345678-5", "MAIL", 1, at(3)), (2, "???", "SMS", 1, at(4)), (2, None, "SMS", 1, None)}
    assert once.count() == 5 and once.agg(F.sum("n_rows")).first()[0] == 7
    again = P.consolidate_placements(once.select(*p.columns))
    assert again.drop("n_rows").exceptAll(once.drop("n_rows")).count() == 0 and again.count() == 5


def test_survival_by_hand(spark):
    """Days 2, 2, 5 disbursed and 3, 9 pending: 3/5 after day 2, then half of that after day 5."""
    rows = [(1, str(i), "SMS", at(10), at(10 + d) if done else None) for i, (d, done) in enumerate([(2, 1), (2, 1), (5, 1)])]
    rows += [(1, "8", "SMS", at(16), None), (1, "9", "SMS", at(10), at(40)), (1, "10", "SMS", at(12), at(11)), (1, "11", "SMS", at(30), None), (1, "12", "SMS", None, at(3))]
    got = [tuple(r) for r in P.disbursement_survival(loans(spark, rows), at(19).date()).orderBy("day").collect()]
    assert got == [(None, 2, 5, 2, pytest.approx(0.6)), (None, 5, 2, 1, pytest.approx(0.3))]
    done = P.disbursement_survival(loans(spark, rows[:3]), at(19).date()).orderBy("day").collect()
    assert [r["waiting_share"] for r in done] == [pytest.approx(1 / 3), 0.0]


def test_income_pays_back_each_loan(spark):
    rows = [(1, "1", "SMS", at(0), at(30), Decimal("1200.00"), 12, Decimal("0.00")), (2, "1", "SMS", at(0), at(0), Decimal("1000.00"), 2, Decimal("10.00")),
            (3, "1", "SMS", at(0), at(0), None, 2, Decimal("1.00")), (3, "2", "SMS", at(0), at(0), Decimal("5.00"), 121, Decimal("1.00")), (3, "3", "SMS", at(0), None, None, 2, None)]
    income, aside = P.campaign_loan_income(loans(spark, rows))
    got = {(r["eco_cmp_id"], r["due_period"]): (r["principal_due"], r["interest_due"]) for r in income.collect()}
    assert len(got) == 14 and got[1, 202402] == got[1, 202501] == (100.0, 0.0)
    payment = 1000 * 0.1 / (1 - 1.1**-2)
    assert got[2, 202402] == pytest.approx((payment - 100, 100)) and got[2, 202403] == pytest.approx((payment / 1.1, payment - payment / 1.1))
    assert math.isclose(sum(p for (c, _), (p, _) in got.items() if c == 2), 1000) and sorted(r["eco_nom_rut"] for r in aside.collect()) == ["1", "2"]
