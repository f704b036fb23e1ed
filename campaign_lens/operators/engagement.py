"""Engagement: keyed contact state, funnels, the mail action log and compliance checks.

Contact responses arrive as repeated and out-of-order updates. Their merge uses
only order-free, idempotent aggregates (any-true flags, earliest date, largest
receipt code), so replaying or reordering updates never changes the merged
state, and every merge is a partial aggregate on the contact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.functions.dates import decode_yyyymmdd, period_of
from campaign_lens.functions.ids import member_id_of, padded_body_id, rut_text
from campaign_lens.functions.text import is_set, key_text, norm_email
from campaign_lens.operators.audience import death_dates, on_leave_ids, snapshot_rows
from campaign_lens.operators.ordering import sequence_within

CONTACT_KEY = ["gst_cmp_id", "member_id", "gst_canal"]
MERGED_COLUMNS = [
    "gst_cmp_id", "member_id", "gst_canal", "gst_nom_rut", "gst_fecha",
    "gst_enviado", "gst_recibido", "gst_abierto", "gst_click", "gst_desuscrito",
]


def contact_updates(contacts: DataFrame) -> DataFrame:
    """Raw contact rows keyed by (campaign, member id, channel); rows without an id are dropped."""
    return contacts.select(
        "gst_cmp_id",
        member_id_of("gst_nom_rut").alias("member_id"),
        key_text(F.trim("gst_canal")).alias("gst_canal"),
        "gst_fecha", "gst_enviado", "gst_recibido", "gst_abierto", "gst_click", "gst_desuscrito",
    ).where(F.col("member_id").isNotNull())


def fold_contacts(updates: DataFrame) -> DataFrame:
    """Fold keyed updates (raw or already merged) into one row per key.

    Flags: true if any update is true, else false if any is false, else null.
    Date: earliest non-null. Receipt: largest non-null value.
    """
    agg = updates.groupBy(*CONTACT_KEY).agg(
        F.min("gst_fecha").alias("gst_fecha"),
        F.bool_or("gst_enviado").alias("gst_enviado"),
        F.max("gst_recibido").alias("gst_recibido"),
        F.bool_or("gst_abierto").alias("gst_abierto"),
        F.bool_or("gst_click").alias("gst_click"),
        F.bool_or("gst_desuscrito").alias("gst_desuscrito"),
    )
    return agg.select(
        "gst_cmp_id", "member_id", "gst_canal", rut_text("member_id").alias("gst_nom_rut"),
        "gst_fecha", "gst_enviado", F.col("gst_recibido").cast("smallint"), "gst_abierto", "gst_click", "gst_desuscrito",
    )


def merge_contacts(current: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Keyed upsert of contact responses.

    With one argument, folds raw ``contacts`` rows. With two, ``current`` is a
    merged table and ``updates`` raw rows; the result equals folding all raw
    rows at once, so replaying a batch changes nothing.
    """
    if updates is None:
        return fold_contacts(contact_updates(current))
    return fold_contacts(current.select(*MERGED_COLUMNS).drop("gst_nom_rut").unionByName(contact_updates(updates)))


def _counts(prefix=""):
    return [
        F.count_if(F.col("gst_enviado")).cast("bigint").alias("sent"),
        F.count_if(is_set("gst_recibido")).cast("bigint").alias("received"),
        F.count_if(F.col("gst_abierto")).cast("bigint").alias("opened"),
        F.count_if(F.col("gst_click")).cast("bigint").alias("clicked"),
    ]


def _rate(num, den):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def engagement_funnel(merged: DataFrame, by=("gst_cmp_id", "gst_canal")) -> DataFrame:
    """Sent, received, opened, clicked and unsubscribed counts with the funnel's step rates."""
    by = list(by)
    g = merged.groupBy(*by).agg(*_counts(), F.count_if(F.col("gst_desuscrito")).cast("bigint").alias("unsubscribed"))
    return g.select(
        *by, "sent", "received", "opened", "clicked", "unsubscribed",
        _rate("received", "sent").alias("received_rate"),
        _rate("opened", "received").alias("open_rate"),
        _rate("clicked", "opened").alias("click_rate"),
        _rate("unsubscribed", "received").alias("unsubscribe_rate"),
    )


def channel_weekly_funnel(merged: DataFrame) -> DataFrame:
    """Weekly (Monday-started) sent, received, opened and clicked contacts per channel."""
    dated = merged.where(F.col("gst_fecha").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("gst_fecha")))
    )
    return dated.groupBy("week_start", "gst_canal").agg(*_counts())


# --- mail log --------------------------------------------------------------------------------

def collapse_mail_log(mail_log: DataFrame) -> DataFrame:
    """One row per roster and member: actions ever taken, first send, first and last real action date."""
    m = mail_log.select(
        "ges_nomina", member_id_of("ges_afiliado_rut").alias("member_id"),
        is_set("ges_envio").alias("s"), is_set("ges_abierto").alias("o"), is_set("ges_click").alias("c"),
        is_set("ges_rebotado").alias("b"), is_set("ges_desuscrito").alias("u"),
        "ges_fecha_envio", decode_yyyymmdd("ges_fecha_accion").alias("action_date"),
    ).where(F.col("member_id").isNotNull())
    return m.groupBy("ges_nomina", "member_id").agg(
        F.bool_or("s").alias("sent"), F.bool_or("o").alias("opened"), F.bool_or("c").alias("clicked"),
        F.bool_or("b").alias("bounced"), F.bool_or("u").alias("unsubscribed"),
        F.min("ges_fecha_envio").alias("first_send_date"),
        F.min("action_date").alias("first_action_date"), F.max("action_date").alias("last_action_date"),
    )


def mail_roster_metrics(collapsed: DataFrame) -> DataFrame:
    """Per roster, over collapsed members: members sent to, action rates and mean days to first action."""
    s = F.col("sent")
    g = collapsed.groupBy("ges_nomina").agg(
        F.count_if(s).alias("members_sent"),
        F.count_if(s & F.col("bounced")).alias("nb"), F.count_if(s & F.col("opened")).alias("no"),
        F.count_if(s & F.col("clicked")).alias("nc"), F.count_if(s & F.col("unsubscribed")).alias("nu"),
        F.avg(F.when(s, F.datediff("first_action_date", "first_send_date"))).alias("mean_days_to_first_action"),
    )
    return g.select(
        "ges_nomina", F.col("members_sent").cast("bigint"),
        _rate("nb", "members_sent").alias("bounce_rate"), _rate("no", "members_sent").alias("open_rate"),
        _rate("nc", "members_sent").alias("click_rate"), _rate("nu", "members_sent").alias("unsubscribe_rate"),
        F.col("mean_days_to_first_action").cast("double"),
    )


def mail_action_daily(mail_log: DataFrame) -> DataFrame:
    """Per roster and real action day: actions, opens, clicks, unsubscribes and days after the roster's first send."""
    first_send = mail_log.groupBy("ges_nomina").agg(F.min("ges_fecha_envio").alias("first_send"))
    acts = mail_log.select("ges_nomina", decode_yyyymmdd("ges_fecha_accion").alias("action_date"),
                           "ges_abierto", "ges_click", "ges_desuscrito").where(F.col("action_date").isNotNull())
    g = acts.groupBy("ges_nomina", "action_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(is_set("ges_abierto")).cast("bigint").alias("n_opens"),
        F.count_if(is_set("ges_click")).cast("bigint").alias("n_clicks"),
        F.count_if(is_set("ges_desuscrito")).cast("bigint").alias("n_unsubscribes"),
    )
    return g.join(first_send, "ges_nomina", "left").select(
        "ges_nomina", "action_date", "n_rows", "n_opens", "n_clicks", "n_unsubscribes",
        F.datediff("action_date", "first_send").cast("int").alias("days_after_send"),
    )


def extend_blacklist(blacklist: DataFrame, collapsed: DataFrame, include_bounces: bool = False) -> DataFrame:
    """New blacklist rows for members who unsubscribed from a roster and are not yet covered for it.

    Covered: an entry for the member with that roster, or one with neither
    roster nor campaign. Two equi anti-joins.
    """
    hit = F.col("unsubscribed") | (F.col("bounced") if include_bounces else F.lit(False))
    cand = collapsed.where(hit).select("member_id", F.col("ges_nomina").alias("Nomina_Id")).distinct()
    entries = blacklist.select(member_id_of("Afiliado_Rut").alias("member_id"), "Camp_Id", "Nomina_Id").where(
        F.col("member_id").isNotNull())
    for_roster = entries.where(F.col("Nomina_Id").isNotNull()).select("member_id", "Nomina_Id")
    everywhere = entries.where(F.col("Nomina_Id").isNull() & F.col("Camp_Id").isNull()).select("member_id")
    new = cand.join(for_roster, ["member_id", "Nomina_Id"], "left_anti").join(everywhere, "member_id", "left_anti")
    return new.select(
        rut_text("member_id").alias("Afiliado_Rut"), F.lit(None).cast("int").alias("Camp_Id"),
        F.col("Nomina_Id").cast("int"), F.lit(None).cast("string").alias("Email"),
    )


def consolidate_blacklist(blacklist: DataFrame) -> DataFrame:
    """Collapse entries equal after id and e-mail normalization (nulls equal to nulls)."""
    email = norm_email("Email")
    n = blacklist.select(
        member_id_of("Afiliado_Rut").alias("member_id"), F.when(email != "", email).alias("email"),
        "Camp_Id", "Nomina_Id", "Afiliado_Rut",
    ).where(F.col("member_id").isNotNull() | F.col("email").isNotNull())
    return n.groupBy("member_id", "email", "Camp_Id", "Nomina_Id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("Afiliado_Rut").cast("bigint").alias("n_spellings"),
    )


def mail_updates(collapsed: DataFrame, roster_map: DataFrame) -> DataFrame:
    """Collapsed mail actions as ``MAIL`` contact updates of each roster's campaign.

    ``roster_map`` has ``(roster_id, campaign_id)``. A sent member was received
    unless the mail bounced; the contact date is the first send date.
    """
    m = collapsed.join(roster_map.select(F.col("roster_id").alias("ges_nomina"), F.col("campaign_id").cast("bigint").alias("gst_cmp_id")), "ges_nomina")
    return m.select(
        "gst_cmp_id", "member_id", F.lit("MAIL").alias("gst_canal"),
        F.to_timestamp_ntz(F.col("first_send_date").cast("string")).alias("gst_fecha"),
        F.col("sent").alias("gst_enviado"),
        F.when(F.col("sent") & ~F.col("bounced"), 1).otherwise(0).cast("smallint").alias("gst_recibido"),
        F.col("opened").alias("gst_abierto"), F.col("clicked").alias("gst_click"), F.col("unsubscribed").alias("gst_desuscrito"),
    )


# --- per-member histories --------------------------------------------------------------------

def contact_history(merged: DataFrame) -> DataFrame:
    """Sequence number and days since the previous contact, per member, over sent and dated contacts.

    Numbering uses range slices (a hot member spans many tasks), and the
    previous contact is found by an equi-join on (member, seq - 1), a unique key.
    """
    sent = merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNotNull()).select(
        "member_id", "gst_fecha", "gst_cmp_id", "gst_canal")
    seq = sequence_within(sent, ["member_id"], ["gst_fecha", "gst_cmp_id", "gst_canal"], out="seq")
    prev = seq.select("member_id", (F.col("seq") + 1).alias("seq"), F.col("gst_fecha").alias("prev_fecha"))
    return seq.join(prev, ["member_id", "seq"], "left").select(
        "member_id", "seq", "gst_cmp_id", "gst_canal", "gst_fecha",
        F.datediff(F.to_date("gst_fecha"), F.to_date("prev_fecha")).cast("int").alias("days_since_prev"),
    )


def contact_frequency_caps(merged: DataFrame, cap: int = 4, span_days: int = 30) -> DataFrame:
    """Members sent more than ``cap`` contacts within some ``span_days``-day span.

    Contacts are first counted per (member, day), so a member's window holds at
    most one row per calendar day however many contacts it received.
    """
    per_day = (
        merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNotNull())
        .groupBy("member_id", F.to_date("gst_fecha").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("dn", F.datediff("d", F.lit("1970-01-01")))
    )
    w = Window.partitionBy("member_id").orderBy("dn").rangeBetween(0, span_days - 1)
    win = per_day.withColumn("in_span", F.sum("n").over(w))
    best = win.groupBy("member_id").agg(F.max(F.struct("in_span", (-F.col("dn")).alias("neg"), "d")).alias("b"))
    return best.where(F.col("b.in_span") > cap).select(
        "member_id", F.col("b.in_span").cast("bigint").alias("max_in_30_days"), F.col("b.d").alias("window_start"))


def contact_after_unsubscribe(merged: DataFrame) -> DataFrame:
    """Members sent contacts strictly after their earliest dated unsubscribe."""
    unsub = merged.where(F.col("gst_desuscrito") & F.col("gst_fecha").isNotNull()).groupBy("member_id").agg(
        F.min("gst_fecha").alias("unsubscribed_at"))
    later = merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNotNull()).select("member_id", "gst_fecha").join(
        unsub, "member_id").where(F.col("gst_fecha") > F.col("unsubscribed_at"))
    return later.groupBy("member_id").agg(
        F.min("unsubscribed_at").alias("unsubscribed_at"),
        F.count(F.lit(1)).cast("bigint").alias("n_later_contacts"),
        F.max("gst_fecha").alias("last_contact_at"),
    )


def segment_engagement(merged: DataFrame, members: DataFrame) -> DataFrame:
    """Sent, opened and clicked per segment (as of the contact's month) and channel."""
    snap = snapshot_rows(members).select("Periodo", "member_id", "segment", F.lit(True).alias("_found"))
    dated = merged.where(F.col("gst_fecha").isNotNull()).withColumn("Periodo", period_of("gst_fecha"))
    j = dated.join(snap, ["Periodo", "member_id"], "left")
    seg = F.when(F.col("_found").isNull(), F.lit("UNKNOWN")).otherwise(F.col("segment"))
    g = j.groupBy(seg.alias("segment"), "gst_canal").agg(
        F.count_if(F.col("gst_enviado")).cast("bigint").alias("sent"),
        F.count_if(F.col("gst_abierto")).cast("bigint").alias("opened"),
        F.count_if(F.col("gst_click")).cast("bigint").alias("clicked"),
    )
    return g.select("segment", "gst_canal", "sent", "opened", "clicked", _rate("opened", "sent").alias("open_rate"))


def contacts_to_excluded_members(merged: DataFrame, deceased: DataFrame, blacklist: DataFrame, on_leave: DataFrame) -> DataFrame:
    """Sent contacts that reached a deceased, blacklisted (for that campaign) or on-leave member."""
    c = merged.where(F.col("gst_enviado") & F.col("gst_fecha").isNotNull()).select(
        "gst_cmp_id", "member_id", "gst_canal", F.to_date("gst_fecha").alias("d"))
    dead = c.join(death_dates(deceased), "member_id").where(F.col("death_date") <= F.col("d")).select(
        "gst_cmp_id", "member_id", "gst_canal", F.lit("deceased").alias("reason"))
    entries = blacklist.select(member_id_of("Afiliado_Rut").alias("member_id"), "Camp_Id").where(F.col("member_id").isNotNull())
    everywhere = entries.where(F.col("Camp_Id").isNull()).select("member_id").distinct()
    for_campaign = entries.where(F.col("Camp_Id").isNotNull()).select("member_id", F.col("Camp_Id").cast("bigint").alias("gst_cmp_id")).distinct()
    bl = c.join(everywhere, "member_id", "left_semi").unionByName(c.join(for_campaign, ["member_id", "gst_cmp_id"], "left_semi"))
    black = bl.select("gst_cmp_id", "member_id", "gst_canal").distinct().withColumn("reason", F.lit("blacklisted"))
    leave = c.join(on_leave_ids(on_leave).distinct(), "member_id", "left_semi").select(
        "gst_cmp_id", "member_id", "gst_canal", F.lit("on_leave").alias("reason"))
    allr = dead.unionByName(black).unionByName(leave)
    return allr.groupBy("gst_cmp_id", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_contacts"), F.count_distinct("member_id").cast("bigint").alias("n_members"))


def member_360(members: DataFrame, merged: DataFrame, placements: DataFrame, deceased: DataFrame,
               blacklist: DataFrame, on_leave: DataFrame) -> DataFrame:
    """One row per member: latest period and segment, contacts, opens, loans and list status.

    Every side is first aggregated to one row per member, so all joins are on
    a unique key.
    """
    latest = snapshot_rows(members).groupBy("member_id").agg(F.max(F.struct("Periodo", "segment")).alias("l"))
    contacts = merged.groupBy("member_id").agg(
        F.count_distinct(F.when(F.col("gst_enviado"), F.col("gst_cmp_id"))).alias("n_campaigns_sent"),
        F.count_if(F.col("gst_abierto")).alias("n_opened"))
    loans = placements.select(member_id_of("eco_nom_rut").alias("member_id"), "eco_monto_credito_neto").where(
        F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("eco_monto_credito_neto").alias("net"))
    dead = deceased.select(padded_body_id("Afiliado_Rut").alias("member_id")).distinct().withColumn("is_deceased", F.lit(True))
    black = blacklist.select(member_id_of("Afiliado_Rut").alias("member_id")).where(F.col("member_id").isNotNull()).distinct().withColumn(
        "is_blacklisted", F.lit(True))
    leave = on_leave_ids(on_leave).distinct().withColumn("on_leave", F.lit(True))
    j = latest.join(contacts, "member_id", "left").join(loans, "member_id", "left").join(dead, "member_id", "left").join(
        black, "member_id", "left").join(leave, "member_id", "left")
    return j.select(
        "member_id", F.col("l.Periodo").cast("int").alias("last_period"), F.col("l.segment").alias("last_segment"),
        F.coalesce("n_campaigns_sent", F.lit(0)).cast("bigint").alias("n_campaigns_sent"),
        F.coalesce("n_opened", F.lit(0)).cast("bigint").alias("n_opened"),
        F.coalesce("n_loans", F.lit(0)).cast("bigint").alias("n_loans"),
        F.coalesce("net", F.lit(0)).cast("decimal(25,2)").alias("net_total"),
        F.coalesce("is_deceased", F.lit(False)).alias("is_deceased"),
        F.coalesce("is_blacklisted", F.lit(False)).alias("is_blacklisted"),
        F.coalesce("on_leave", F.lit(False)).alias("on_leave"),
    )
