"""Placement effectiveness: loan attribution, office terms, lags and rankings.

Money stays decimal end to end; ratios are doubles and null on a zero
denominator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.functions.dates import month_index, period_of, period_of_month_index
from campaign_lens.functions.ids import given_check_digit, member_id_of
from campaign_lens.functions.text import key_text
from campaign_lens.session import checkpointed

LOAN_KEY = ["eco_cmp_id", "eco_nom_rut", "eco_canal"]
MONEY = "decimal(25,2)"


def office_of(c="eco_oficina_colocacion"):
    return key_text(F.trim(c))


def keyed_loans(placements: DataFrame) -> DataFrame:
    """Loans with the contact key: campaign, normalized member id, normalized channel."""
    return placements.withColumn("member_id", member_id_of("eco_nom_rut")).withColumn(
        "channel", key_text(F.trim("eco_canal")))


def attribute_placements(placements: DataFrame, merged: DataFrame, window_days: int | None = 30) -> DataFrame:
    """Label every loan with why it is, or is not, attributed to its campaign contact.

    The merged contacts hold one row per key, so the left join never
    duplicates a loan. Labels, first that applies: ``no_contact``,
    ``not_sent``, ``undated``, ``before_contact``, ``outside_window``,
    ``attributed``.
    """
    loans = keyed_loans(placements)
    c = merged.select(F.col("gst_cmp_id").alias("eco_cmp_id"), "member_id", F.col("gst_canal").alias("channel"),
                      "gst_fecha", "gst_enviado", F.lit(True).alias("_matched"))
    j = loans.join(c, ["eco_cmp_id", "member_id", "channel"], "left")
    placed, contacted = F.col("eco_fecha_colocacion"), F.col("gst_fecha")
    label = (
        F.when(F.col("_matched").isNull(), "no_contact")
        .when(~F.coalesce(F.col("gst_enviado"), F.lit(False)), "not_sent")
        .when(placed.isNull() | contacted.isNull(), "undated")
        .when(placed < contacted, "before_contact")
    )
    if window_days is not None:
        label = label.when(F.datediff(F.to_date(placed), F.to_date(contacted)) > F.lit(window_days), "outside_window")
    label = label.otherwise("attributed")
    return j.select(*LOAN_KEY, "member_id", label.alias("label"), "eco_monto_credito_neto", "eco_monto_credito_bruto",
                    F.col("channel"))


def campaign_effectiveness(merged: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per (campaign, channel) of the merged contacts: sent, attributed loans, conversion and totals.

    Each side is aggregated on the group key before the join, so the join is
    one row per group on both sides.
    """
    sent = merged.groupBy("gst_cmp_id", "gst_canal").agg(F.count_if(F.col("gst_enviado")).alias("sent"))
    won = labelled.where(F.col("label") == "attributed").groupBy(
        F.col("eco_cmp_id").alias("gst_cmp_id"), F.col("channel").alias("gst_canal")).agg(
        F.count(F.lit(1)).alias("attributed_loans"),
        F.sum("eco_monto_credito_neto").alias("net"), F.sum("eco_monto_credito_bruto").alias("gross"))
    zero = F.lit(0).cast(MONEY)
    return sent.join(won, ["gst_cmp_id", "gst_canal"], "left").select(
        "gst_cmp_id", "gst_canal", F.col("sent").cast("bigint"),
        F.coalesce("attributed_loans", F.lit(0)).cast("bigint").alias("attributed_loans"),
        F.when(F.col("sent") != 0, F.coalesce("attributed_loans", F.lit(0)).cast("double") / F.col("sent").cast("double")).alias("conversion_rate"),
        F.coalesce(F.col("net").cast(MONEY), zero).alias("net_total"),
        F.coalesce(F.col("gross").cast(MONEY), zero).alias("gross_total"),
    )


def placement_terms(placements: DataFrame, by=None) -> DataFrame:
    """Per office (or ``by``): loans, net and gross totals, spread, mean term and net-weighted rate."""
    group = [office_of().alias("office")] if by is None else list(by)
    names = ["office"] if by is None else list(by)
    net, gross, rate = F.col("eco_monto_credito_neto"), F.col("eco_monto_credito_bruto"), F.col("eco_tasa")
    both = net.isNotNull() & gross.isNotNull()
    weighted = rate.isNotNull() & net.isNotNull()
    g = placements.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        F.sum(net).cast(MONEY).alias("net_total"),
        F.sum(gross).cast(MONEY).alias("gross_total"),
        F.sum(F.when(both, gross - net)).cast(MONEY).alias("spread_total"),
        F.avg(F.col("eco_plazo").cast("double")).alias("mean_term"),
        F.sum(F.when(weighted, rate * net)).alias("_rn"),
        F.sum(F.when(weighted, net)).alias("_n"),
    )
    return g.select(
        *names,
        "n_loans", "net_total", "gross_total", "spread_total", "mean_term",
        F.when(F.col("_n") != 0, F.col("_rn").cast("double") / F.col("_n").cast("double")).alias("weighted_rate"),
    )


def loan_lags(placements: DataFrame) -> DataFrame:
    return placements.select(
        office_of().alias("office"),
        F.col("eco_fecha_desembolso").isNotNull().alias("disbursed"),
        F.datediff(F.to_date("eco_fecha_desembolso"), F.to_date("eco_fecha_colocacion")).alias("lag"),
    )


def disbursement_lag(placements: DataFrame) -> DataFrame:
    """Per office: disbursed and pending loans; mean, exact median and max lag in days.

    The exact median keeps a count per distinct lag value (days), so its
    buffer is bounded by the lag range, not by the number of loans.
    """
    g = loan_lags(placements).groupBy("office").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        F.count_if("disbursed").cast("bigint").alias("n_disbursed"),
        F.count_if(~F.col("disbursed")).cast("bigint").alias("n_pending"),
        F.avg("lag").cast("double").alias("mean_lag_days"),
        F.median("lag").cast("double").alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )
    return g


def approx_lag_quantiles(placements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per office with a lag: approximate 50th, 90th and 99th percentile lags.

    ``percentile_approx`` returns actual lags with rank error 1/accuracy.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    g = loan_lags(placements).where(F.col("lag").isNotNull()).groupBy("office").agg(q.alias("q"))
    return g.select("office", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"))


def rank_executives(placements: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` executives per office by net amount, with their share of the office total.

    Loans are aggregated to one row per (office, executive) first; the ranking
    window then runs over that small table and Spark applies a per-group limit.
    """
    p = placements.select(office_of().alias("office"), member_id_of("eco_rut_ejecutivo").alias("executive_id"),
                          "eco_nombre_ejecutivo", "eco_monto_credito_neto").where(
        F.col("office").isNotNull() & F.col("executive_id").isNotNull())
    per = p.groupBy("office", "executive_id").agg(
        F.coalesce(F.sum("eco_monto_credito_neto"), F.lit(0).cast("decimal(25,2)")).cast(MONEY).alias("net_total"),
        F.min("eco_nombre_ejecutivo").alias("executive_name"))
    w_rank = Window.partitionBy("office").orderBy(F.col("net_total").desc(), F.col("executive_id").asc())
    w_all = Window.partitionBy("office")
    r = per.withColumn("rank", F.row_number().over(w_rank)).withColumn("office_total", F.sum("net_total").over(w_all))
    return r.where(F.col("rank") <= k).select(
        "office", F.col("rank").cast("int"), "executive_id", "executive_name", "net_total",
        F.when(F.col("office_total") != 0, F.col("net_total").cast("double") / F.col("office_total").cast("double")).alias("share"),
    )


def first_touch_attribution(placements: DataFrame, merged: DataFrame) -> DataFrame:
    """Credit each loan to the first channel that reached the member for its campaign.

    Touches of a loan are the merged contacts of its (campaign, member), any
    channel, sent and dated at or before the placement; the earliest wins,
    ties to the smallest channel name. Loans without a touch are ``NONE``.
    The earliest touch of each (campaign, member) joins the loans on a unique
    key, so every loan row is counted once, copies included.
    """
    loans = keyed_loans(placements).select("eco_cmp_id", "member_id", "eco_fecha_colocacion", "eco_monto_credito_neto")
    touches = (
        merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNotNull())
        .groupBy(F.col("gst_cmp_id").alias("eco_cmp_id"), "member_id")
        .agg(F.min(F.struct("gst_fecha", "gst_canal")).alias("touch"))
    )
    j = loans.join(touches, ["eco_cmp_id", "member_id"], "left")
    credited = F.when(F.col("touch.gst_fecha") <= F.col("eco_fecha_colocacion"), F.col("touch.gst_canal")).otherwise(F.lit("NONE"))
    return j.groupBy("eco_cmp_id", credited.alias("credited_channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        F.coalesce(F.sum("eco_monto_credito_neto"), F.lit(0)).cast(MONEY).alias("net_total"))


def office_monthly_placements(placements: DataFrame) -> DataFrame:
    """Per office and month: loans, net amount and the office's year-to-date net."""
    p = placements.where(F.col("eco_fecha_colocacion").isNotNull()).select(
        office_of().alias("office"), period_of("eco_fecha_colocacion").alias("month"), "eco_monto_credito_neto")
    g = p.groupBy("office", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        F.coalesce(F.sum("eco_monto_credito_neto"), F.lit(0)).cast(MONEY).alias("net_total"))
    w = Window.partitionBy("office", F.floor(F.col("month") / 100)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("ytd_net", F.sum("net_total").over(w).cast(MONEY))


def consolidate_placements(placements: DataFrame) -> DataFrame:
    """One row per loan, where one loan may be entered under two spellings of the member id.

    Rows of one campaign, normalized member and channel are one loan; a row
    without a readable member is a loan of its own. Kept is the row whose id has a
    check digit, then the smallest id text, then the smallest channel text. Its
    columns stay as stored; ``member_id`` and ``n_rows``, the loan's rows, are
    added. Choosing is a ``min`` per loan, combined before the shuffle.
    """
    columns = placements.columns
    own = [c for c in columns if c not in LOAN_KEY]
    rank = F.struct(given_check_digit("eco_nom_rut").isNull().alias("no_digit"), F.col("eco_nom_rut"), F.col("eco_canal"), F.struct(*own).alias("rest"))
    rows = placements.select("eco_cmp_id", member_id_of("eco_nom_rut").alias("member_id"), key_text(F.trim("eco_canal")).alias("channel"), rank.alias("row"))
    known = rows.where("member_id IS NOT NULL").groupBy("eco_cmp_id", "member_id", "channel").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("n_rows"))
    unknown = rows.where("member_id IS NULL").withColumn("n_rows", F.lit(1).cast("bigint"))
    stored = {"eco_cmp_id": "eco_cmp_id", "eco_nom_rut": "row.eco_nom_rut", "eco_canal": "row.eco_canal"} | {c: f"row.rest.{c}" for c in own}
    return known.unionByName(unknown).select(*[F.col(stored[c]).alias(c) for c in columns], "member_id", "n_rows")


def loan_response_curve(merged: DataFrame, placements: DataFrame, last_day: int = 90) -> DataFrame:
    """Per channel and day: contacts, and those followed by a loan within so many days.

    A contact counts from the day of its first loan at or after it, matched on the
    shared key, so a loan entered twice counts once. The curve accumulates over one
    row per channel and day, not over contacts.
    """
    contacts = merged.where("gst_enviado AND gst_fecha IS NOT NULL").select("gst_cmp_id", "member_id", "gst_canal", "gst_fecha")
    loans = keyed_loans(placements).select(F.col("eco_cmp_id").alias("gst_cmp_id"), "member_id", F.col("channel").alias("gst_canal"), "eco_fecha_colocacion")
    key = ["gst_cmp_id", "member_id", "gst_canal"]
    days = F.when(F.col("eco_fecha_colocacion") >= F.col("gst_fecha"), F.datediff("eco_fecha_colocacion", "gst_fecha"))
    first = contacts.join(loans, key, "left").groupBy(*key).agg(F.min(days).alias("day"))
    per_day = checkpointed(first.groupBy("gst_canal", "day").agg(F.count(F.lit(1)).alias("n")))
    grid = per_day.groupBy("gst_canal").agg(F.sum("n").alias("n_contacts")).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(last_day))))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("gst_canal").orderBy("day"))
    return grid.join(per_day, ["gst_canal", "day"], "left").withColumn("n_responded", so_far).select(
        "gst_canal", "day", "n_contacts", "n_responded", (F.col("n_responded") / F.col("n_contacts")).alias("response_rate"))


def disbursement_survival(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier share of each office's loans still waiting for their money, by days since placement.

    ``loans`` is one row per loan. Those pending on ``as_of`` count as waiting for
    as long as they have been, instead of being left out. Loans placed later than
    that, or disbursed before they were placed, take no part.
    """
    placed, paid, end = F.to_date("eco_fecha_colocacion"), F.to_date("eco_fecha_desembolso"), F.lit(as_of)
    done = F.coalesce(paid <= end, F.lit(False))
    spans = loans.where((placed <= end) & F.coalesce(paid >= placed, F.lit(True))).select(
        office_of().alias("office"), F.datediff(F.when(done, paid).otherwise(end), placed).alias("day"), done.alias("done"))
    days = spans.groupBy("office", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("done").alias("n_disbursed"))
    later = Window.partitionBy("office").orderBy(F.desc("day"))
    waiting = days.withColumn("n_waiting", F.sum("n").over(later)).where("n_disbursed > 0")
    stays = 1 - F.col("n_disbursed") / F.col("n_waiting")
    so_far = Window.partitionBy("office").orderBy("day")
    # A product as a sum of logarithms; once nobody waits, nobody does later.
    share = F.when(F.min(stays).over(so_far) > 0, F.exp(F.sum(F.when(stays > 0, F.ln(stays))).over(so_far))).otherwise(0.0)
    return waiting.select("office", "day", "n_waiting", "n_disbursed", share.alias("waiting_share"))


def campaign_loan_income(loans: DataFrame, last_term: int = 120, highest_rate: int = 10) -> tuple[DataFrame, DataFrame]:
    """What each campaign's disbursed loans pay back per month, and the loans set aside.

    ``loans`` is one row per loan. Each is repaid in equal instalments at its
    monthly rate, from the month after disbursement on. After k of n instalments a
    loan of P at rate i owes P * (1 - (1+i)^(k-n)) / (1 - (1+i)^-n), so every
    instalment is computed by itself. Loans without a positive amount, a term up to
    ``last_term`` months or a rate up to ``highest_rate`` percent are set aside.
    """
    amount, term, rate = F.col("eco_monto_credito_bruto"), F.col("eco_plazo"), F.col("eco_tasa")
    usable = F.coalesce((amount > 0) & term.between(1, last_term) & rate.between(0, highest_rate), F.lit(False))
    disbursed = loans.where("eco_fecha_desembolso IS NOT NULL")
    owed = disbursed.where(usable).select(
        "eco_cmp_id", month_index(period_of("eco_fecha_desembolso")).alias("start"), amount.cast("double").alias("p"), term.alias("n"),
        (rate.cast("double") / 100).alias("i"), F.explode(F.sequence(F.lit(1), term)).alias("k"))
    p, n, i, k = (F.col(c) for c in "pnik")

    def factor(months: Column) -> Column:
        """1 - (1+i)^-months, exact also for small rates."""
        return -F.expm1(-months * F.log1p(i))

    interest = F.when(i > 0, i * p * factor(n - k + 1) / factor(n)).otherwise(0.0)
    principal = F.when(i > 0, p * i / factor(n) - interest).otherwise(p / n)
    income = owed.groupBy("eco_cmp_id", period_of_month_index(F.col("start") + k).alias("due_period")).agg(
        F.count(F.lit(1)).alias("n_instalments"), F.sum(principal).alias("principal_due"), F.sum(interest).alias("interest_due"))
    return income, disbursed.where(~usable)
