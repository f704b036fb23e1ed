"""Rosters of many campaigns at once: who may be contacted for each of them.

The campaigns of a month are configuration, a short list. What keeps a member off a
roster is gathered once per member: the campaigns it is blacklisted for, and the
start dates before which it was contacted too often. Contacts are therefore never
paired with campaigns; a member's days of contact are summed per start date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of, rut_text
from campaign_lens.functions.text import norm_email
from campaign_lens.operators.audience import directory_links
from campaign_lens.operators.campaigns import campaign_channels
from campaign_lens.operators.keys import decode_int_dates

CAP, SPAN_DAYS = 4, 30


def starting_campaigns(campaigns: DataFrame, period: int) -> list[tuple[int, dt.date, list[str]]]:
    """Id, start date and channels of the campaigns that start in ``period`` and enable a channel."""
    channels = campaign_channels(campaigns).groupBy("cmp_id").agg(F.array_sort(F.collect_set("channel")).alias("channels"))
    starts = decode_int_dates(campaigns).where(F.col("start_period") == period).select("cmp_id", "start_date")
    return [tuple(r) for r in starts.join(channels, "cmp_id").orderBy("cmp_id").collect()]


def blacklisted_for(blacklist: DataFrame, directory: DataFrame, campaign_ids: list[int]) -> DataFrame:
    """Per member: ``for_all`` campaigns, or the ``for_campaigns`` that an entry names, by id or e-mail."""
    entries = blacklist.where(F.col("Camp_Id").isNull() | F.col("Camp_Id").isin(campaign_ids)).select(
        member_id_of("Afiliado_Rut").alias("member_id"), norm_email("Email").alias("email"), F.col("Camp_Id").cast("bigint").alias("cmp_id"))
    links = directory_links(directory).where("member_id IS NOT NULL AND email IS NOT NULL").select("member_id", "email").distinct()
    by_email = entries.where("email IS NOT NULL").select("email", "cmp_id").distinct().join(links, "email").select("member_id", "cmp_id")
    return entries.where("member_id IS NOT NULL").select("member_id", "cmp_id").unionByName(by_email).groupBy("member_id").agg(
        F.bool_or(F.col("cmp_id").isNull()).alias("for_all"), F.collect_set("cmp_id").alias("for_campaigns"))


def contacted_too_often(merged: DataFrame, dates: list[dt.date], cap: int = CAP, span_days: int = SPAN_DAYS) -> DataFrame:
    """Per member: the ``saturated`` dates, with ``cap`` or more sent contacts in the ``span_days`` days before.

    A member's contacts become one number per day, and the few days that matter
    one row, however many contacts there are.
    """
    if not dates:
        return merged.sparkSession.createDataFrame([], "member_id bigint, saturated array<date>")
    day = F.to_date("gst_fecha")
    first, last = min(dates) - dt.timedelta(span_days), max(dates)
    daily = merged.where(F.col("gst_enviado") & (day >= F.lit(first)) & (day < F.lit(last))).groupBy("member_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    per_member = daily.groupBy("member_id").agg(F.collect_list(F.struct("day", "n")).alias("days"))

    def reached(date: Column) -> Column:
        inside = F.filter("days", lambda x: (x["day"] < date) & (x["day"] >= F.date_sub(date, span_days)))
        return F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, x: total + x["n"]) >= cap

    found = F.filter(F.array(*[F.lit(d) for d in sorted(set(dates))]), reached)
    return per_member.select("member_id", found.alias("saturated")).where(F.size("saturated") > 0)


def plan_rosters(eligible: DataFrame, starting: list[tuple[int, dt.date, list[str]]], blacklist: DataFrame, directory: DataFrame,
                 merged: DataFrame) -> DataFrame:
    """Every eligible member's standing for every campaign in ``starting``.

    One row per member, with ``segment`` and ``plans``: per campaign its
    ``cmp_id``, ``channels`` and ``status``, which is ``blacklisted``,
    ``saturated`` or ``roster``.
    """
    black = blacklisted_for(blacklist, directory, [c for c, _, _ in starting])
    often = contacted_too_often(merged, [d for _, d, _ in starting])

    def plan(cmp_id: int, start: dt.date, channels: list[str]) -> Column:
        listed = F.coalesce(F.col("for_all") | F.array_contains("for_campaigns", F.lit(cmp_id).cast("bigint")), F.lit(False))
        full = F.coalesce(F.array_contains("saturated", F.lit(start)), F.lit(False))
        status = F.when(listed, "blacklisted").when(full, "saturated").otherwise("roster")
        return F.struct(F.lit(cmp_id).cast("bigint").alias("cmp_id"), F.array(*map(F.lit, channels)).alias("channels"), status.alias("status"))

    known = eligible.select("member_id", "segment").join(black, "member_id", "left").join(often, "member_id", "left")
    plans = F.array(*[plan(*c) for c in starting]).cast("array<struct<cmp_id: bigint, channels: array<string>, status: string>>")
    return known.select("member_id", "segment", plans.alias("plans"))


def roster_rows(plans: DataFrame) -> DataFrame:
    """The rosters in the key shape of contacts: one row per campaign, member and channel."""
    listed = plans.select("member_id", "segment", F.explode("plans").alias("p")).where("p.status = 'roster'")
    return listed.select(F.col("p.cmp_id").alias("gst_cmp_id"), "member_id", rut_text("member_id").alias("gst_nom_rut"),
                         F.explode("p.channels").alias("gst_canal"), "segment")


def roster_report(plans: DataFrame, starting: list[tuple[int, dt.date, list[str]]]) -> DataFrame:
    """Per campaign: eligible, blacklisted, saturated and rostered members."""
    counts = plans.select(F.explode("plans").alias("p")).groupBy("p.cmp_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("p.status") == s).alias(s) for s in ("blacklisted", "saturated", "roster")])
    named = plans.sparkSession.createDataFrame([(c, d, len(ch)) for c, d, ch in starting], "cmp_id bigint, start_date date, n_channels bigint")
    return named.join(counts, "cmp_id", "left").select(
        "cmp_id", "start_date", "n_channels", F.coalesce("n", F.lit(0)).alias("n_eligible"), F.coalesce("blacklisted", F.lit(0)).alias("n_blacklisted"),
        F.coalesce("saturated", F.lit(0)).alias("n_saturated"), F.coalesce("roster", F.lit(0)).alias("n_roster"))
