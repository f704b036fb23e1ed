"""What each channel adds to a campaign's loans, and what a campaign adds at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.session import checkpointed

CASE = ["gst_cmp_id", "member_id"]
MOST_CHANNELS = 12
SENT = "gst_enviado AND gst_fecha IS NOT NULL AND gst_canal IS NOT NULL"


def contact_cases(merged: DataFrame, placements: DataFrame, channels: list[str]) -> DataFrame:
    """Per campaign and contacted member: whether a loan followed, and by which channels' contacts.

    ``channels`` gives each channel its bit in ``mask``. A case converts at its
    first loan at or after its first contact; contacts after that loan do not count.
    """
    bit = F.element_at(F.create_map(*[x for i, c in enumerate(channels) for x in (F.lit(c), F.lit(1 << i))]), F.col("gst_canal"))
    touches = merged.where(SENT).groupBy(*CASE).agg(
        F.min("gst_fecha").alias("first"), F.collect_list(F.struct(F.col("gst_fecha").alias("at"), bit.alias("bit"))).alias("touches"))
    loans = placements.select(F.col("eco_cmp_id").alias("gst_cmp_id"), member_id_of("eco_nom_rut").alias("member_id"), "eco_fecha_colocacion")
    won = touches.select(*CASE, "first").join(loans, CASE).where("eco_fecha_colocacion >= first").groupBy(*CASE).agg(
        F.min("eco_fecha_colocacion").alias("loan"))
    counted = F.filter("touches", lambda t: F.col("loan").isNull() | (t["at"] <= F.col("loan")))
    mask = F.aggregate(counted, F.lit(0), lambda found, t: found.bitwiseOR(t["bit"]))
    return touches.join(won, CASE, "left").select(*CASE, mask.alias("mask"), F.col("loan").isNotNull().alias("converted"))


def shapley_credits(values: DataFrame, n_channels: int) -> DataFrame:
    """``credit`` of each channel (its bit's number) in a converted case, per set of channels.

    ``values`` has the share of cases that convert (``value``) for each exact set
    (``mask``). A channel's credit is what it adds to the channels before it, averaged
    over all orders, as a share of the whole set's value; a set's credits add to one.
    """
    def value_of(name: str) -> DataFrame:
        return values.select(F.col("mask").alias(f"{name}_mask"), F.col("value").alias(name))

    wholes = values.where("value > 0").select("mask", "value", F.explode(F.sequence(F.lit(0), F.col("mask"))).alias("before_mask"))
    joins = wholes.where("before_mask & mask = before_mask").select("*", F.explode(F.array(*map(F.lit, range(n_channels)))).alias("channel"))
    joins = joins.withColumn("after_mask", F.col("before_mask").bitwiseOR(F.expr("shiftleft(1, channel)"))).where(
        "after_mask != before_mask AND after_mask & mask = after_mask")
    size, ahead = F.bit_count("mask"), F.bit_count("before_mask")
    weight = F.factorial(ahead) * F.factorial(size - ahead - 1) / F.factorial(size)
    gained = F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
    return joins.join(value_of("before"), "before_mask", "left").join(value_of("after"), "after_mask", "left").groupBy("mask", "channel").agg(
        F.sum(weight * gained / F.col("value")).alias("credit"))


def multi_touch_attribution(merged: DataFrame, placements: DataFrame) -> DataFrame:
    """Per campaign and channel: cases, converted cases and the channel's credit for them.

    Members are counted per campaign and set of channels first; credits are worked
    out on the sets, of which there are few. The channel names are collected, and
    more than ``MOST_CHANNELS`` of them are an error, as their sets would be many.
    """
    channels = [r[0] for r in merged.where(SENT).select("gst_canal").distinct().orderBy("gst_canal").limit(MOST_CHANNELS + 1).collect()]
    if len(channels) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} channels; map them to fewer first")
    if not channels:
        return merged.sparkSession.createDataFrame([], "gst_cmp_id bigint, gst_canal string, n_cases bigint, n_converted bigint, credit double")
    sets = checkpointed(contact_cases(merged, placements, channels).groupBy("gst_cmp_id", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("won")))
    values = sets.groupBy("mask").agg((F.sum("won") / F.sum("n")).alias("value"))
    credits = shapley_credits(values, len(channels))
    each = sets.select("*", F.explode(F.array(*map(F.lit, range(len(channels))))).alias("channel")).where("mask & shiftleft(1, channel) != 0")
    names = F.element_at(F.array(*map(F.lit, channels)), F.col("channel") + 1)
    return each.join(credits, ["mask", "channel"], "left").groupBy("gst_cmp_id", names.alias("gst_canal")).agg(
        F.sum("n").alias("n_cases"), F.sum("won").alias("n_converted"), F.sum(F.col("won") * F.coalesce("credit", F.lit(0.0))).alias("credit"))


def campaign_lift(groups: DataFrame, placements: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per segment: loan conversion of the target group against the control group.

    ``groups`` is the output of ``control_group_split``. A member converts with any
    loan placed from ``first_day`` to ``last_day``, however many it takes.
    """
    placed = F.to_date("eco_fecha_colocacion")
    took = placements.where(placed.between(F.lit(first_day), F.lit(last_day))).select(member_id_of("eco_nom_rut").alias("member_id")).where(
        "member_id IS NOT NULL").distinct().withColumn("took", F.lit(True))
    control, took_one = F.col("is_control"), F.col("took").isNotNull()
    counts = groups.join(took, "member_id", "left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if(took_one).alias("n_converted"), F.count_if(~control).alias("n_target"), F.count_if(control).alias("n_control"),
        F.count_if(~control & took_one).alias("target_converted"), F.count_if(control & took_one).alias("control_converted"))
    rates = counts.withColumn("target_rate", F.try_divide("target_converted", "n_target")).withColumn(
        "control_rate", F.try_divide("control_converted", "n_control"))
    return rates.withColumn("lift", F.col("target_rate") - F.col("control_rate"))
