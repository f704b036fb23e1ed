"""Engagement jobs over merged contacts and the mail log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.operators import approx as X
from campaign_lens.operators import engagement as E
from campaign_lens.operators import models as M
from campaign_lens.session import new_run_dir
from campaign_lens.sources.scan import load_table, load_tables, table_path
from campaign_lens.plans import sqltext as _q


def merged_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.merge_contacts(load_table(spark, base_dir, "contacts"))


def merge_contacts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold raw contact responses into the keyed contacts table, written to a new location."""
    out = out_dir or new_run_dir(spark, "merge_contacts")
    merged_contacts(spark, base_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def engagement_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts and step rates per campaign and channel."""
    return E.engagement_funnel(merged_contacts(spark, base_dir))


def collapse_mail_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mail log collapsed to one row per roster and member."""
    return E.collapse_mail_log(load_table(spark, base_dir, "mail_log"))


def mail_roster_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster: members sent to, action rates and days to first action."""
    return E.mail_roster_metrics(E.collapse_mail_log(load_table(spark, base_dir, "mail_log")))


def extend_blacklist_job(spark: SparkSession, base_dir: str, blacklist_out: str | None = None) -> DataFrame:
    """New blacklist entries for unsubscribes, appended to a blacklist table copy."""
    t = load_tables(spark, base_dir, ("mail_log", "blacklist"))
    new = E.extend_blacklist(t["blacklist"], E.collapse_mail_log(t["mail_log"]))
    out = blacklist_out or new_run_dir(spark, "blacklist")
    if blacklist_out is None:
        t["blacklist"].write.parquet(out)
    new_dir = new_run_dir(spark, "blacklist_new")
    new.write.parquet(new_dir)
    appended = spark.read.schema(new.schema).parquet(new_dir)
    appended.write.mode("append").parquet(out)
    return appended


def contact_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's sent contacts numbered in time order, with days since the previous one."""
    return E.contact_history(merged_contacts(spark, base_dir))


def mail_action_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster and action day: actions and days after the roster's send."""
    return E.mail_action_daily(load_table(spark, base_dir, "mail_log"))


def channel_weekly_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly funnel counts per channel."""
    return E.channel_weekly_funnel(merged_contacts(spark, base_dir))


def contact_frequency_caps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members sent more than four contacts within thirty days."""
    return E.contact_frequency_caps(merged_contacts(spark, base_dir))


def contact_after_unsubscribe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members contacted after they unsubscribed."""
    return E.contact_after_unsubscribe(merged_contacts(spark, base_dir))


def segment_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sent, opened and clicked per segment of the contact's month and channel."""
    return E.segment_engagement(merged_contacts(spark, base_dir), load_table(spark, base_dir, "members"))


def contacts_to_excluded_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sent contacts that reached deceased, blacklisted or on-leave members."""
    t = load_tables(spark, base_dir, ("deceased_members", "blacklist", "members_on_leave"))
    return E.contacts_to_excluded_members(merged_contacts(spark, base_dir), t["deceased_members"], t["blacklist"], t["members_on_leave"])


def member_360_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per member across snapshots, contacts, loans and lists."""
    t = load_tables(spark, base_dir, ("members", "placements", "deceased_members", "blacklist", "members_on_leave"))
    return E.member_360(t["members"], merged_contacts(spark, base_dir), t["placements"], t["deceased_members"],
                        t["blacklist"], t["members_on_leave"])


def consolidate_blacklist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blacklist entries collapsed across id spellings, e-mail case and repeats."""
    return E.consolidate_blacklist(load_table(spark, base_dir, "blacklist"))


def mail_updates_to_contacts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged contacts after folding in collapsed mail actions as MAIL updates.

    The ``roster_map`` table names each roster's campaign. Actions of a roster
    without one update nothing: they are written to ``unmapped`` under ``out_dir``,
    beside the merged table in ``contacts``.
    """
    out = out_dir or new_run_dir(spark, "mail_updates")
    collapsed = E.collapse_mail_log(load_table(spark, base_dir, "mail_log"))
    given = spark.read.parquet(table_path(base_dir, "roster_map")).where("Camp_Id IS NOT NULL").select(
        F.col("Nomina_Id").cast("bigint").alias("roster_id"), F.col("Camp_Id").cast("bigint").alias("campaign_id"))
    collapsed.join(given, F.col("ges_nomina") == F.col("roster_id"), "left_anti").write.mode("errorifexists").parquet(f"{out}/unmapped")
    merged = merged_contacts(spark, base_dir).drop("gst_nom_rut").unionByName(E.mail_updates(collapsed, given))
    E.fold_contacts(merged).write.mode("errorifexists").parquet(f"{out}/contacts")
    return spark.read.parquet(f"{out}/contacts")


def approx_distinct_contacted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct members sent to per campaign and channel."""
    return X.approx_distinct_contacted(load_table(spark, base_dir, "contacts"))


def approx_frequent_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members holding at least a thousandth of the mail log's rows."""
    return X.frequent_members(load_table(spark, base_dir, "mail_log"))


def response_propensity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open propensity learnt on earlier campaigns, scored on later ones."""
    t = load_tables(spark, base_dir, ("campaigns", "members"))
    return M.response_propensity(merged_contacts(spark, base_dir), t["campaigns"], t["members"])


def placement_propensity_job(spark: SparkSession, base_dir: str, period: int = 202406) -> DataFrame:
    """Loan propensity of the period's members if contacted."""
    t = load_tables(spark, base_dir, ("placements", "campaigns", "members", "credit_profiles"))
    return M.placement_propensity(merged_contacts(spark, base_dir), t["placements"], t["campaigns"], t["members"], t["credit_profiles"], period)


# --- reference SQL (DuckDB) of the engagement reports -------------------------------------------


_MERGED = _q.merged_contacts()

MERGE_CONTACTS_SQL = f"SELECT * FROM {_MERGED}"


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / {d} END"


ENGAGEMENT_FUNNEL_SQL = f"""
SELECT gst_cmp_id, gst_canal, sent, received, opened, clicked, unsubscribed,
       {_rate('received', 'sent')} AS received_rate, {_rate('opened', 'received')} AS open_rate,
       {_rate('clicked', 'opened')} AS click_rate, {_rate('unsubscribed', 'received')} AS unsubscribe_rate
FROM (SELECT gst_cmp_id, gst_canal, count(*) FILTER (WHERE gst_enviado) AS sent,
             count(*) FILTER (WHERE {_q.is_set('gst_recibido')}) AS received, count(*) FILTER (WHERE gst_abierto) AS opened,
             count(*) FILTER (WHERE gst_click) AS clicked, count(*) FILTER (WHERE gst_desuscrito) AS unsubscribed
      FROM {_MERGED} GROUP BY 1, 2)
"""

_COLLAPSED = f"""(
  SELECT ges_nomina, {_q.member_id('ges_afiliado_rut')} AS member_id,
         bool_or({_q.is_set('ges_envio')}) AS sent, bool_or({_q.is_set('ges_abierto')}) AS opened,
         bool_or({_q.is_set('ges_click')}) AS clicked, bool_or({_q.is_set('ges_rebotado')}) AS bounced,
         bool_or({_q.is_set('ges_desuscrito')}) AS unsubscribed, min(ges_fecha_envio) AS first_send_date,
         min({_q.int_date('ges_fecha_accion')}) AS first_action_date, max({_q.int_date('ges_fecha_accion')}) AS last_action_date
  FROM mail_log WHERE {_q.member_id('ges_afiliado_rut')} IS NOT NULL GROUP BY 1, 2
)"""

COLLAPSE_MAIL_LOG_SQL = f"SELECT * FROM {_COLLAPSED}"

MAIL_ROSTER_METRICS_SQL = f"""
SELECT ges_nomina, members_sent, {_rate('nb', 'members_sent')} AS bounce_rate, {_rate('no', 'members_sent')} AS open_rate,
       {_rate('nc', 'members_sent')} AS click_rate, {_rate('nu', 'members_sent')} AS unsubscribe_rate,
       mean_days_to_first_action
FROM (SELECT ges_nomina, count(*) FILTER (WHERE sent) AS members_sent,
             count(*) FILTER (WHERE sent AND bounced) AS nb, count(*) FILTER (WHERE sent AND opened) AS no,
             count(*) FILTER (WHERE sent AND clicked) AS nc, count(*) FILTER (WHERE sent AND unsubscribed) AS nu,
             avg(first_action_date - first_send_date) FILTER (WHERE sent) AS mean_days_to_first_action
      FROM {_COLLAPSED} GROUP BY 1)
"""

EXTEND_BLACKLIST_SQL = f"""
WITH c AS (SELECT DISTINCT member_id, ges_nomina FROM {_COLLAPSED} WHERE unsubscribed),
e AS (SELECT {_q.member_id('Afiliado_Rut')} AS member_id, Camp_Id, Nomina_Id FROM blacklist)
SELECT {_q.rut_text('member_id')} AS Afiliado_Rut, CAST(NULL AS INTEGER) AS Camp_Id, ges_nomina AS Nomina_Id,
       CAST(NULL AS VARCHAR) AS Email
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.member_id = c.member_id
                         AND (e.Nomina_Id = c.ges_nomina OR (e.Nomina_Id IS NULL AND e.Camp_Id IS NULL)))
"""

CONSOLIDATE_BLACKLIST_SQL = f"""
SELECT member_id, email, Camp_Id, Nomina_Id, count(*) AS n_rows, count(DISTINCT Afiliado_Rut) AS n_spellings
FROM (SELECT {_q.member_id('Afiliado_Rut')} AS member_id, nullif({_q.email('Email')}, '') AS email, Camp_Id, Nomina_Id, Afiliado_Rut
      FROM blacklist)
WHERE member_id IS NOT NULL OR email IS NOT NULL GROUP BY 1, 2, 3, 4
"""

MAIL_ACTION_DAILY_SQL = f"""
WITH f AS (SELECT ges_nomina, min(ges_fecha_envio) AS first_send FROM mail_log GROUP BY 1)
SELECT m.ges_nomina, {_q.int_date('ges_fecha_accion')} AS action_date, count(*) AS n_rows,
       count(*) FILTER (WHERE {_q.is_set('ges_abierto')}) AS n_opens, count(*) FILTER (WHERE {_q.is_set('ges_click')}) AS n_clicks,
       count(*) FILTER (WHERE {_q.is_set('ges_desuscrito')}) AS n_unsubscribes,
       CAST(any_value({_q.int_date('ges_fecha_accion')} - f.first_send) AS INTEGER) AS days_after_send
FROM mail_log m JOIN f USING (ges_nomina) WHERE {_q.int_date('ges_fecha_accion')} IS NOT NULL GROUP BY 1, 2
"""

CONTACT_HISTORY_SQL = f"""
WITH s AS (SELECT member_id, gst_cmp_id, gst_canal, gst_fecha,
                  row_number() OVER (PARTITION BY member_id ORDER BY gst_fecha, gst_cmp_id, gst_canal) AS seq,
                  lag(gst_fecha) OVER (PARTITION BY member_id ORDER BY gst_fecha, gst_cmp_id, gst_canal) AS prev
           FROM {_MERGED} WHERE gst_enviado AND gst_fecha IS NOT NULL)
SELECT member_id, CAST(seq AS INTEGER) AS seq, gst_cmp_id, gst_canal, gst_fecha,
       CAST(CAST(gst_fecha AS DATE) - CAST(prev AS DATE) AS INTEGER) AS days_since_prev
FROM s
"""

CHANNEL_WEEKLY_FUNNEL_SQL = f"""
SELECT CAST(date_trunc('week', gst_fecha) AS DATE) AS week_start, gst_canal, count(*) FILTER (WHERE gst_enviado) AS sent,
       count(*) FILTER (WHERE {_q.is_set('gst_recibido')}) AS received, count(*) FILTER (WHERE gst_abierto) AS opened,
       count(*) FILTER (WHERE gst_click) AS clicked
FROM {_MERGED} WHERE gst_fecha IS NOT NULL GROUP BY 1, 2
"""

CONTACT_FREQUENCY_CAPS_SQL = f"""
WITH c AS (SELECT member_id, CAST(gst_fecha AS DATE) AS d FROM {_MERGED} WHERE gst_enviado AND gst_fecha IS NOT NULL),
w AS (SELECT a.member_id, a.d, (SELECT count(*) FROM c b WHERE b.member_id = a.member_id AND b.d BETWEEN a.d AND a.d + 29) AS n
      FROM c a)
SELECT member_id, max(n) AS max_in_30_days, min(d) FILTER (WHERE n = mx) AS window_start
FROM (SELECT *, max(n) OVER (PARTITION BY member_id) AS mx FROM w) GROUP BY 1 HAVING max(n) > 4
"""

CONTACT_AFTER_UNSUBSCRIBE_SQL = f"""
WITH m AS {_MERGED},
u AS (SELECT member_id, min(gst_fecha) AS unsubscribed_at FROM m WHERE gst_desuscrito AND gst_fecha IS NOT NULL GROUP BY 1)
SELECT u.member_id, any_value(u.unsubscribed_at) AS unsubscribed_at, count(*) AS n_later_contacts, max(m.gst_fecha) AS last_contact_at
FROM u JOIN m ON m.member_id = u.member_id AND m.gst_enviado AND m.gst_fecha > u.unsubscribed_at GROUP BY 1
"""

SEGMENT_ENGAGEMENT_SQL = f"""
WITH s AS {_q.snapshot()},
j AS (SELECT c.*, CASE WHEN s.member_id IS NULL THEN 'UNKNOWN' ELSE s.segment END AS seg
      FROM {_MERGED} c LEFT JOIN s ON s.member_id = c.member_id
       AND s.Periodo = year(c.gst_fecha) * 100 + month(c.gst_fecha)
      WHERE c.gst_fecha IS NOT NULL)
SELECT seg AS segment, gst_canal, count(*) FILTER (WHERE gst_enviado) AS sent, count(*) FILTER (WHERE gst_abierto) AS opened,
       count(*) FILTER (WHERE gst_click) AS clicked,
       {_rate('count(*) FILTER (WHERE gst_abierto)', 'count(*) FILTER (WHERE gst_enviado)')} AS open_rate
FROM j GROUP BY 1, 2
"""

CONTACTS_TO_EXCLUDED_MEMBERS_SQL = f"""
WITH c AS (SELECT gst_cmp_id, member_id, gst_canal, CAST(gst_fecha AS DATE) AS d FROM {_MERGED}
           WHERE gst_enviado AND gst_fecha IS NOT NULL),
r AS (
  SELECT c.*, 'deceased' AS reason FROM c WHERE EXISTS (
    SELECT 1 FROM deceased_members x WHERE {_q.padded_body('x.Afiliado_Rut')} = c.member_id AND x.Fecha_Defuncion <= c.d)
  UNION ALL SELECT c.*, 'blacklisted' FROM c WHERE EXISTS (
    SELECT 1 FROM blacklist b WHERE {_q.member_id('b.Afiliado_Rut')} = c.member_id AND (b.Camp_Id IS NULL OR b.Camp_Id = c.gst_cmp_id))
  UNION ALL SELECT c.*, 'on_leave' FROM c WHERE EXISTS (
    SELECT 1 FROM members_on_leave l WHERE CAST(l.Afiliado_Rut AS BIGINT) = c.member_id)
)
SELECT gst_cmp_id, reason, count(*) AS n_contacts, count(DISTINCT member_id) AS n_members FROM r GROUP BY 1, 2
"""

MEMBER_360_SQL = f"""
WITH s AS {_q.snapshot()},
latest AS (SELECT member_id, Periodo AS last_period, segment AS last_segment
           FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY Periodo DESC) AS rn FROM s) WHERE rn = 1),
m AS {_MERGED},
c AS (SELECT member_id, count(DISTINCT gst_cmp_id) FILTER (WHERE gst_enviado) AS n_campaigns_sent,
             count(*) FILTER (WHERE gst_abierto) AS n_opened FROM m GROUP BY 1),
p AS (SELECT {_q.member_id('eco_nom_rut')} AS member_id, count(*) AS n_loans, sum(eco_monto_credito_neto) AS net
      FROM placements GROUP BY 1)
SELECT l.member_id, l.last_period, l.last_segment, coalesce(c.n_campaigns_sent, 0) AS n_campaigns_sent,
       coalesce(c.n_opened, 0) AS n_opened, coalesce(p.n_loans, 0) AS n_loans,
       CAST(coalesce(p.net, 0) AS DECIMAL(25, 2)) AS net_total,
       EXISTS (SELECT 1 FROM deceased_members x WHERE {_q.padded_body('x.Afiliado_Rut')} = l.member_id) AS is_deceased,
       EXISTS (SELECT 1 FROM blacklist b WHERE {_q.member_id('b.Afiliado_Rut')} = l.member_id) AS is_blacklisted,
       EXISTS (SELECT 1 FROM members_on_leave o WHERE CAST(o.Afiliado_Rut AS BIGINT) = l.member_id) AS on_leave
FROM latest l LEFT JOIN c USING (member_id) LEFT JOIN p USING (member_id)
"""

MAIL_UPDATES_TO_CONTACTS_SQL = f"""
WITH u AS (SELECT gst_cmp_id, member_id, gst_canal, gst_fecha, gst_enviado, gst_recibido, gst_abierto, gst_click, gst_desuscrito FROM {_MERGED}
           UNION ALL
           SELECT r.Camp_Id, c.member_id, 'MAIL', CAST(c.first_send_date AS TIMESTAMP), c.sent, CAST(c.sent AND NOT c.bounced AS SMALLINT), c.opened,
                  c.clicked, c.unsubscribed
           FROM {_COLLAPSED} c JOIN roster_map r ON r.Nomina_Id = c.ges_nomina WHERE r.Camp_Id IS NOT NULL)
SELECT gst_cmp_id, member_id, gst_canal, {_q.rut_text('member_id')} AS gst_nom_rut, min(gst_fecha) AS gst_fecha, bool_or(gst_enviado) AS gst_enviado,
       max(gst_recibido) AS gst_recibido, bool_or(gst_abierto) AS gst_abierto, bool_or(gst_click) AS gst_click, bool_or(gst_desuscrito) AS gst_desuscrito
FROM u GROUP BY 1, 2, 3
"""
