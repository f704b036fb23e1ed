"""Members shared among campaigns: the best total within planned sizes, and what a member is worth."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from campaign_lens.operators import allocation as L
from campaign_lens.plans.workflows import ROSTER_VALUES_SQL, allocate_contacts
from tests.helpers import duckdb_rows


def best_total(values, sizes) -> float:
    """The greatest total over every way to give each member one campaign or none."""
    places = range(len(sizes) + 1)
    totals = [sum(0 if c == len(sizes) else values[m][c] for m, c in enumerate(way)) for way in itertools.product(places, repeat=len(values))
              if all(way.count(c) <= size for c, size in enumerate(sizes))]
    return max(totals)


def test_sharing_out_reaches_the_best_total():
    rng = np.random.default_rng(3)
    for _ in range(150):
        counts = rng.integers(1, 3, 3)
        values = np.where(rng.random((3, 3)) < 0.25, -np.inf, rng.integers(0, 6, (3, 3)) / 7)
        sizes = rng.choice([0, 1, 2, 3, np.inf], 3)
        given = L.share_out(counts, values, sizes)
        assert (given >= 0).all() and (given.sum(axis=1) == counts).all() and (given[:, :-1].sum(axis=0) <= sizes).all()
        assert not given[:, :-1][np.isneginf(values)].any()
        total = (given[:, :-1] * np.where(np.isneginf(values), 0, values)).sum()
        assert np.isclose(total, best_total(np.repeat(values, counts, axis=0).tolist(), sizes))


def test_parts_of_a_size_add_up():
    for size in (0, 1, 7, 100):
        assert all(sum(L.part_of_size(size, c, g, 8) for g in range(8)) == size for c in range(10))
    assert L.part_of_size(None, 0, 0, 8) == np.inf and L.part_of_size(-5, 0, 3, 8) == 0


def test_groups_come_near_the_best_total(spark):
    """6,000 members of three segments, one of them null; some are kept off a roster."""
    campaigns = [(1, "A", 900), (2, "B", 1500), (3, None, 700), (4, "A", -1), (5, "B", 0)]
    member = spark.range(6000).select(F.col("id").alias("member_id"), F.element_at(F.array(F.lit("X"), F.lit("Y"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("segment"))
    standing = [F.struct(F.lit(c).cast("bigint").alias("cmp_id"), F.when(F.col("member_id") % (7 * c) == 0, "blacklisted").otherwise("roster").alias("status")) for c, _, _ in campaigns]
    plans = member.withColumn("plans", F.array(*standing))
    rates = spark.createDataFrame([("X", "A", 0.5), ("X", "B", 0.4), ("X", None, 0.1), ("Y", "A", 0.4), ("Y", "B", 0.1), (None, "B", 0.2), (None, None, 0.3)],
                                  "segment string, concept string, rate double")
    totals = {}
    for size in (10_000, 1_000):
        got = L.allocate_members(plans, rates, campaigns, size).toPandas()
        assert got["member_id"].is_unique and not (got["member_id"] % (7 * got["cmp_id"]) == 0).any()
        sizes = got.groupby("cmp_id").size().to_dict()
        assert sizes == {1: 900, 2: 1500, 3: 700}
        totals[size] = got["value"].sum()
    # 1,857 members of X are on a roster: 1,500 go to campaign 2 and 357 to campaign 1, whose other 543 come from Y.
    assert np.isclose(totals[10_000], 1500 * 0.4 + 357 * 0.5 + 543 * 0.4 + 700 * 0.3)
    assert totals[1_000] >= 0.99 * totals[10_000]
    assert L.allocate_members(plans, rates, []).count() == L.allocate_members(plans.limit(0), rates, campaigns).count() == 0


def test_allocated_contacts_are_worth_most(spark, data_root, odd_dir, tmp_dir):
    for base in (odd_dir, os.path.join(data_root, "sf0.01")):
        paths = allocate_contacts(spark, base, os.path.join(tmp_dir, os.path.basename(base)))
        got = {r["member_id"]: (r["cmp_id"], r["value"]) for r in spark.read.parquet(paths["allocation"]).collect()}
        _, pairs = duckdb_rows(base, ROSTER_VALUES_SQL)
        values = {(m, c): v for m, c, v, _ in pairs}
        planned = {c: n for _, c, _, n in pairs}
        assert got and all(abs(values[m, c] - v) < 1e-6 for m, (c, v) in got.items())
        # These planned sizes are zero or above the number of members, so each member gets its best campaign.
        assert all(n is None or n <= 0 or n >= len(got) for n in planned.values())
        best = {}
        for (m, c), v in values.items():
            if planned[c] is None or planned[c] > 0:
                best[m] = max(best.get(m, 0), v)
        assert got.keys() == best.keys() and abs(sum(best.values()) - sum(v for _, v in got.values())) < 1e-3
        assert sum(best.values()) > 0
        rosters = spark.read.parquet(paths["rosters"])
        assert {(r[0], r[1]) for r in rosters.select("member_id", "gst_cmp_id").distinct().collect()} == {(m, c) for m, (c, _) in got.items()}
        assert rosters.distinct().count() == rosters.count()
