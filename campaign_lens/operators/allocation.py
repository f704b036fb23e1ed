"""Sharing members among the campaigns of a month, so that each gets at most one contact offer.

Members of one segment whose rosters list the same campaigns are interchangeable,
so the choice is made on their numbers. Members are spread by a hash of their id over
groups of bounded size, and each group shares out its part of every planned roster
size on its own. Within a group the allocation is the best possible one. Groups are
random samples of all members, so what is lost by solving them apart shrinks as they
grow; a table that fits one group is solved exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.functions.ids import rut_text
from campaign_lens.functions.text import key_text
from campaign_lens.operators.placements import attribute_placements

MEMBERS_PER_GROUP = 1_000_000


def past_loan_rates(merged: DataFrame, placements: DataFrame, campaigns: DataFrame, members: DataFrame, before) -> DataFrame:
    """Per ``segment`` and ``concept``: the share of contacts sent before ``before`` that an attributed loan followed by then.

    ``members`` gives each member's one ``segment``. Null segments and concepts count like any other.
    """
    loans = attribute_placements(placements.where(F.col("eco_fecha_colocacion") < F.lit(before)), merged)
    took = loans.where("label = 'attributed'").select(
        F.col("eco_cmp_id").alias("gst_cmp_id"), "member_id", F.col("channel").alias("gst_canal"), F.lit(1).alias("took")).distinct()
    sent = merged.where(F.col("gst_enviado") & (F.col("gst_fecha") < F.lit(before))).select("gst_cmp_id", "member_id", "gst_canal")
    concepts = campaigns.select(F.col("cmp_id").alias("gst_cmp_id"), key_text(F.trim("cmp_concepto")).alias("concept"))
    # Summed per member and concept first, so that only one row of each meets the member's segment.
    per_member = sent.join(took, ["gst_cmp_id", "member_id", "gst_canal"], "left").join(concepts, "gst_cmp_id").groupBy("member_id", "concept").agg(
        F.count(F.lit(1)).alias("n"), F.count("took").alias("n_took"))
    return per_member.join(members.select("member_id", "segment"), "member_id").groupBy("segment", "concept").agg(
        (F.sum("n_took") / F.sum("n")).alias("rate"))


def share_out(counts: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many of each kind of member every campaign gets, for the greatest total value.

    ``values`` has a row per kind and a column per campaign, ``-inf`` where the kind is
    not on the roster. All members start at their best campaign. While one holds too
    many, some are passed on along the chain of moves that costs least and ends where
    there is room, or at no campaign at all (the last column of the result).
    """
    kinds, none = values.shape
    worth = np.column_stack([values, np.zeros(kinds)])
    room = np.append(sizes, np.inf)
    given = np.zeros(worth.shape, dtype=np.int64)
    given[np.arange(kinds), worth.argmax(axis=1)] = counts
    while (given.sum(axis=0) > room).any():
        load = given.sum(axis=0)
        cost = np.full((none + 1, none + 1), np.inf)
        for c in np.flatnonzero(load):
            held = worth[given[:, c] > 0]
            cost[c] = (held[:, [c]] - held).min(axis=0)
        distance, came_from = np.where(load > room, 0.0, np.inf), np.full(none + 1, -1)
        for _ in range(none + 1):
            through = distance[:, None] + cost
            nearer = through.min(axis=0) < distance - 1e-12
            if not nearer.any():
                break
            came_from[nearer] = through.argmin(axis=0)[nearer]
            distance = np.where(nearer, through.min(axis=0), distance)
        end = int(np.where(load < room, distance, np.inf).argmin())
        moves, at = [], end
        while came_from[at] >= 0:
            moves.append((int(came_from[at]), at))
            at = int(came_from[at])
        movable = []
        for a, b in moves:
            lost = np.subtract(worth[:, a], worth[:, b], out=np.full(kinds, np.inf), where=given[:, a] > 0)
            movable.append(np.where(lost <= cost[a, b], given[:, a], 0))
        amount = int(min(load[at] - room[at], room[end] - load[end], *(m.sum() for m in movable)))
        for (a, b), most in zip(moves, movable, strict=True):
            taken = np.minimum(most, np.maximum(amount - (np.cumsum(most) - most), 0))
            given[:, a] -= taken
            given[:, b] += taken
    return given


def part_of_size(size: int | None, campaign: int, group: int, groups: int) -> float:
    """``group``'s part of a planned size: no limit if null, none if negative; parts add up to the size."""
    if size is None:
        return np.inf
    return max(size, 0) // groups + ((group - campaign) % groups < max(size, 0) % groups)


def allocate_members(plans: DataFrame, rates: DataFrame, campaigns: list[tuple[int, str | None, int | None]],
                     members_per_group: int = MEMBERS_PER_GROUP) -> DataFrame:
    """At most one campaign per member, within the planned sizes, for the greatest total ``value``.

    ``plans`` holds each member's standing per campaign (``rosters.plan_rosters``),
    ``rates`` what a segment is worth to a concept, and ``campaigns`` the id, concept
    and planned size of each campaign. Returns a row per member that gets a campaign.
    """
    spark = plans.sparkSession
    if not campaigns:
        return spark.createDataFrame([], "member_id bigint, cmp_id bigint, value double")
    ids = [c for c, _, _ in campaigns]
    groups = max(1, -(-plans.count() // members_per_group))
    on_roster = F.transform(F.filter("plans", lambda p: p["status"] == "roster"), lambda p: p["cmp_id"])
    listed = plans.select("member_id", "segment", F.array_sort(on_roster).alias("open"),
                          F.pmod(F.xxhash64("member_id"), F.lit(groups)).cast("int").alias("group")).where(F.size("open") > 0)
    worth = rates.groupBy("segment").agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("concept").eqNullSafe(F.lit(k)), F.col("rate"))), F.lit(0.0)) for _, k, _ in campaigns]).alias("worth"))
    kinds = listed.groupBy("group", "segment", "open").agg(F.count(F.lit(1)).alias("n")).alias("k").join(
        worth.alias("w"), F.col("k.segment").eqNullSafe(F.col("w.segment")), "left").select(
        "k.*", F.coalesce("w.worth", F.array(*[F.lit(0.0)] * len(ids))).alias("worth"))

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n", ascending=False, kind="stable")
        on = np.array([np.isin(ids, o) for o in rows["open"]])
        values = np.where(on, np.stack(rows["worth"]), -np.inf)
        sizes = np.array([part_of_size(size, i, int(key[0]), groups) for i, (_, _, size) in enumerate(campaigns)], dtype=float)
        given = share_out(rows["n"].to_numpy(), values, sizes)[:, :-1]
        return rows[["group", "segment", "open", "worth"]].assign(up_to=list(given.cumsum(axis=1)))

    solved = kinds.groupBy("group").applyInPandas(solve, "group int, segment string, open array<bigint>, worth array<double>, up_to array<bigint>")
    # Members of a kind take its places in the order of their ids.
    place = F.row_number().over(Window.partitionBy("group", "segment", "open").orderBy("member_id"))
    m, s = listed.withColumn("place", place).alias("m"), solved.alias("s")
    same = (F.col("m.group") == F.col("s.group")) & F.col("m.segment").eqNullSafe(F.col("s.segment")) & (F.col("m.open") == F.col("s.open"))
    position = F.array_position(F.transform("up_to", lambda upper: F.col("place") <= upper), True).cast("int")
    found = m.join(s, same).select("member_id", "worth", position.alias("position")).where("position > 0")
    return found.select("member_id", F.element_at(F.array(*[F.lit(c).cast("bigint") for c in ids]), F.col("position")).alias("cmp_id"),
                        F.element_at("worth", F.col("position")).alias("value"))


def allocated_rosters(allocation: DataFrame, channels: dict[int, list[str]]) -> DataFrame:
    """The allocated members in the key shape of contacts: one row per member and channel of its campaign."""
    enabled = allocation.sparkSession.createDataFrame([(c, ch) for c, own in channels.items() for ch in own], "cmp_id bigint, gst_canal string")
    return allocation.join(F.broadcast(enabled), "cmp_id").select(
        F.col("cmp_id").alias("gst_cmp_id"), "member_id", rut_text("member_id").alias("gst_nom_rut"), "gst_canal")
