"""Campaign catalogue: channels, run windows, roll-ups, coverage and overlaps.

Run windows are turned into equi-joins on calendar days: a campaign becomes one
row per day it runs, and a dated row joins the campaign-days of its date. That
replaces a range join (a nested loop in Spark) with a hash join whose build
side is the small campaign-day table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.functions.text import is_set, key_text
from campaign_lens.operators.keys import decode_int_dates
from campaign_lens.operators.sizing import broadcast_if_small
from campaign_lens.sources.contracts import CHANNEL_FLAGS, CHANNEL_IDS


def channel_lookup(channels: DataFrame) -> DataFrame:
    """``channel`` and its smallest ``can_id`` from the channel table; names ignore case and outer blanks."""
    return channels.where("can_nombre IS NOT NULL").groupBy(key_text(F.trim("can_nombre")).alias("channel")).agg(F.min("can_id").cast("bigint").alias("can_id"))


def campaign_channels(campaigns: DataFrame, channels: DataFrame | None = None) -> DataFrame:
    """One row per campaign and enabled channel (flag non-null and non-zero), with its lookup id.

    The id comes from ``channels``, null where that table lacks the name, or by
    default from the standard lookup.
    """
    items = F.array(*[
        F.struct(F.lit(ch).alias("channel"), F.lit(CHANNEL_IDS[ch]).alias("can_id"), is_set(flag).alias("on"))
        for ch, flag in CHANNEL_FLAGS.items()
    ])
    enabled = (
        campaigns.select("cmp_id", F.explode(items).alias("c"))
        .where("c.on")
        .select("cmp_id", F.col("c.channel").alias("channel"), F.col("c.can_id").cast("int").alias("can_id"))
    )
    if channels is None:
        return enabled
    return enabled.drop("can_id").join(channel_lookup(channels), "channel", "left").select("cmp_id", "channel", "can_id")


def reconcile_channels(campaigns: DataFrame, merged: DataFrame, channels: DataFrame) -> DataFrame:
    """Per campaign and channel, enabled or used: contacts sent, and what is wrong with the pair, if anything."""
    enabled = campaign_channels(campaigns).select("cmp_id", "channel", F.lit(True).alias("enabled"))
    used = merged.where("gst_enviado").groupBy(F.col("gst_cmp_id").alias("cmp_id"), F.col("gst_canal").alias("channel")).agg(F.count(F.lit(1)).alias("n"))
    known = campaigns.select("cmp_id", F.lit(True).alias("known"))
    pairs = enabled.join(used, ["cmp_id", "channel"], "full_outer").join(known, "cmp_id", "left").join(channel_lookup(channels), "channel", "left")
    status = (
        F.when(F.col("known").isNull(), "unknown_campaign").when(F.col("can_id").isNull(), "unknown_channel")
        .when(F.col("enabled").isNull(), "not_enabled").when(F.col("n").isNull(), "unused").otherwise("ok")
    )
    return pairs.select("cmp_id", "channel", "can_id", F.coalesce("n", F.lit(0)).alias("n_sent"), status.alias("status"))


def enabled_channels(campaigns: DataFrame, campaign_id: int) -> list[str]:
    """Enabled channel names of one campaign (configuration: at most three values)."""
    rows = campaign_channels(campaigns.where(F.col("cmp_id") == F.lit(campaign_id))).orderBy("can_id").collect()
    return [r["channel"] for r in rows]


def campaign_windows(campaigns: DataFrame) -> DataFrame:
    """Decoded windows; ``runnable`` is false when a bound is invalid (it then matches nothing)."""
    d = decode_int_dates(campaigns)
    return d.select(
        "cmp_id", "start_date", "end_date",
        (~F.col("start_invalid") & ~F.col("end_invalid")).alias("runnable"),
    )


def campaign_days(campaigns: DataFrame, lo: dt.date, hi: dt.date, extra_cols=()) -> DataFrame:
    """One row per runnable campaign and day it runs within ``[lo, hi]``.

    A null bound is open and is clamped to the probed range, which keeps the
    expansion exact and bounded by (campaigns x days probed).
    """
    w = campaign_windows(campaigns)
    if extra_cols:
        w = w.join(campaigns.select("cmp_id", *extra_cols), "cmp_id")
    start = F.greatest(F.coalesce("start_date", F.lit(lo)), F.lit(lo))
    end = F.least(F.coalesce("end_date", F.lit(hi)), F.lit(hi))
    return (
        w.where("runnable")
        .where(start <= end)
        .select("cmp_id", *extra_cols, F.explode(F.sequence(start, end)).alias("day"))
    )


def active_campaigns(placements: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every loan paired with every campaign running on its placement day (bounds included)."""
    loans = placements.select("eco_cmp_id", "eco_nom_rut", "eco_canal", F.to_date("eco_fecha_colocacion").alias("placement_date"))
    loans = loans.where(F.col("placement_date").isNotNull())
    # The probed date range bounds open-ended windows (two scalars to the driver).
    lo, hi = loans.agg(F.min("placement_date"), F.max("placement_date")).first()
    if lo is None:
        return loans.select("eco_cmp_id", "eco_nom_rut", "eco_canal", "placement_date",
                            F.lit(None).cast("bigint").alias("active_cmp_id")).limit(0)
    days = campaign_days(campaigns, lo, hi).select(F.col("cmp_id").alias("active_cmp_id"), F.col("day").alias("placement_date"))
    return loans.join(broadcast_if_small(days), "placement_date", "inner").select(
        "eco_cmp_id", "eco_nom_rut", "eco_canal", "placement_date", "active_cmp_id"
    )


def active_campaigns_per_day(campaigns: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per day of ``[first_day, last_day]``: campaigns running and those of them with mail enabled."""
    spark = campaigns.sparkSession
    days = campaign_days(campaigns, first_day, last_day, extra_cols=("cmp_canal_mail",))
    per_day = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_active"), F.count_if(is_set("cmp_canal_mail")).alias("n_active_mail")
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    return calendar.join(per_day, "day", "left").select(
        "day",
        F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
        F.coalesce("n_active_mail", F.lit(0)).cast("bigint").alias("n_active_mail"),
    )


def campaign_rollup(campaigns: DataFrame) -> DataFrame:
    """Campaign counts and roster totals by concept and sub-concept, with subtotals and a grand total."""
    c = campaigns.select(
        key_text(F.trim("cmp_concepto")).alias("concept"),
        key_text(F.trim("cmp_sub_concepto")).alias("sub_concept"),
        "cmp_cant_nomina",
    )
    g = c.rollup("concept", "sub_concept").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).cast("bigint").alias("n_campaigns"),
        F.sum("cmp_cant_nomina").cast("bigint").alias("roster_total"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "concept", "sub_concept", "n_campaigns", "roster_total")


def sent_members(contacts: DataFrame) -> DataFrame:
    """Distinct (campaign, member) pairs with a contact row whose ``gst_enviado`` is true."""
    return (
        contacts.where(F.col("gst_enviado"))
        .select(F.col("gst_cmp_id").alias("cmp_id"), member_id_of("gst_nom_rut").alias("member_id"))
        .where(F.col("member_id").isNotNull())
        .distinct()
    )


def roster_coverage(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per campaign: planned roster, distinct members sent to, and their ratio."""
    sent = sent_members(contacts).groupBy("cmp_id").agg(F.count(F.lit(1)).alias("sent_members"))
    return campaigns.select("cmp_id", F.col("cmp_cant_nomina").alias("planned")).join(sent, "cmp_id", "left").select(
        "cmp_id",
        F.col("planned").cast("bigint"),
        F.coalesce("sent_members", F.lit(0)).cast("bigint").alias("sent_members"),
        F.when(F.col("planned") != 0, F.coalesce("sent_members", F.lit(0)).cast("double") / F.col("planned").cast("double")).alias("coverage_ratio"),
    )


def late_contacts(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per campaign: contact rows undated, with an unknown window, before the start or after the end.

    Contacts are pre-aggregated to (campaign, day) counts before meeting the
    campaign windows, so the join input is one row per campaign-day.
    """
    per_day = contacts.groupBy(F.col("gst_cmp_id").alias("cmp_id"), F.to_date("gst_fecha").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = decode_int_dates(campaigns)
    known = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    j = w.join(per_day, "cmp_id", "left")
    agg = j.groupBy("cmp_id").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("n_rows"),
        F.sum(F.when(F.col("n").isNotNull() & F.col("d").isNull(), F.col("n")).otherwise(0)).alias("n_undated"),
        F.sum(F.when(F.col("d").isNotNull() & ~known, F.col("n")).otherwise(0)).alias("n_window_unknown"),
        F.sum(F.when(F.col("d").isNotNull() & known & (F.col("d") < F.col("start_date")), F.col("n")).otherwise(0)).alias("n_before_start"),
        F.sum(F.when(F.col("d").isNotNull() & known & (F.col("d") > F.col("end_date")), F.col("n")).otherwise(0)).alias("n_after_end"),
    )
    return agg.select("cmp_id", *[F.col(c).cast("bigint").alias(c) for c in
                                  ("n_rows", "n_undated", "n_window_unknown", "n_before_start", "n_after_end")])


def overlapping_campaign_pairs(campaigns: DataFrame) -> DataFrame:
    """Pairs ``cmp_a < cmp_b`` of fully dated campaigns whose windows share a day, with the shared days.

    Two intervals overlap exactly when one's start lies inside the other. Each
    campaign's start is joined to the campaign-days of the others, so only
    overlapping pairs are ever produced: an equi-join on the day, no cross join.
    Only start days are looked up, so a window counts no further than the last
    of them, however far its end lies.
    """
    w = decode_int_dates(campaigns).where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    ).select("cmp_id", "start_date", "end_date")
    last_start = w.agg(F.max("start_date")).first()[0]
    until = F.least("end_date", F.lit(last_start).cast("date"))
    days = w.select(F.col("cmp_id").alias("host"), F.explode(F.sequence("start_date", until)).alias("day"))
    starts = w.select(F.col("cmp_id").alias("guest"), F.col("start_date").alias("day"))
    hits = days.join(starts, "day").where(F.col("host") != F.col("guest"))
    pairs = hits.select(F.least("host", "guest").alias("cmp_a"), F.greatest("host", "guest").alias("cmp_b")).distinct()
    a = w.select(F.col("cmp_id").alias("cmp_a"), F.col("start_date").alias("sa"), F.col("end_date").alias("ea"))
    b = w.select(F.col("cmp_id").alias("cmp_b"), F.col("start_date").alias("sb"), F.col("end_date").alias("eb"))
    return pairs.join(a, "cmp_a").join(b, "cmp_b").select(
        "cmp_a", "cmp_b",
        (F.datediff(F.least("ea", "eb"), F.greatest("sa", "sb")) + 1).cast("int").alias("overlap_days"),
    )


def campaign_overlap_members(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """For overlapping campaign pairs: distinct members sent contacts by both.

    The sent list meets itself on the member, and the pairs of campaigns found
    are counted at once, before any shuffle. What is shuffled is therefore the
    sent list and the counts, however many campaigns overlap. A member has at
    most one row per campaign, so its pairs are bounded by the catalogue squared.
    """
    pairs = broadcast_if_small(overlapping_campaign_pairs(campaigns))
    sent = sent_members(contacts)
    side_a = sent.select("member_id", F.col("cmp_id").alias("cmp_a"))
    side_b = sent.select("member_id", F.col("cmp_id").alias("cmp_b"))
    shared = side_a.join(side_b, "member_id").where(F.col("cmp_a") < F.col("cmp_b")).groupBy("cmp_a", "cmp_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("shared_members"))
    return pairs.join(shared, ["cmp_a", "cmp_b"]).select("cmp_a", "cmp_b", "overlap_days", "shared_members")
