"""Approximate reports: bounded-memory distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.functions.text import key_text


def approx_distinct_contacted(contacts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct members sent a contact per campaign and channel.

    Uses the DataSketches HLL aggregate: small groups are held as exact coupon
    lists, large ones in ``2^lg_config_k`` registers (relative standard error
    about 0.8% at 14), and sketches merge map-side. Repeated rows and keys hash
    to the same coupon, so they cannot inflate the estimate.
    """
    c = contacts.where(F.col("gst_enviado")).select(
        "gst_cmp_id", key_text(F.trim("gst_canal")).alias("gst_canal"), member_id_of("gst_nom_rut").alias("member_id"))
    return c.groupBy("gst_cmp_id", "gst_canal").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("double").alias("approx_members"))


def frequent_members(mail_log: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Members holding at least ``support`` of the mail log's identified rows.

    Counts are combined map-side per member (the hash aggregate spills, so
    memory per task is bounded), which makes them exact and well within
    ``error``; the threshold sits between ``support - error`` and ``support``
    so members in the grey zone may appear, and none below it does.
    """
    ids = mail_log.select(member_id_of("ges_afiliado_rut").alias("member_id")).where(F.col("member_id").isNotNull())
    # N is one scalar; the threshold is then a literal filter on the counts.
    total = ids.count()
    counts = ids.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit((support - error / 2) * total)).select(
        "member_id", F.col("n").cast("double").alias("approx_rows"))
