"""Campaign catalogue jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import campaigns as C
from campaign_lens.operators.engagement import merge_contacts
from campaign_lens.sources.scan import load_table, load_tables, table_path
from campaign_lens.plans import sqltext as _q

ACTIVITY_START = dt.date(2024, 1, 1)
ACTIVITY_END = dt.date(2025, 3, 31)


def campaign_channels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per campaign and enabled channel, with the channel lookup id."""
    return C.campaign_channels(load_table(spark, base_dir, "campaigns"))


def active_campaigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loan paired with every campaign running on its placement day."""
    t = load_tables(spark, base_dir, ("placements", "campaigns"))
    return C.active_campaigns(t["placements"], t["campaigns"])


def campaign_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign counts and roster totals by concept and sub-concept with subtotals."""
    return C.campaign_rollup(load_table(spark, base_dir, "campaigns"))


def roster_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned roster against distinct members actually sent to, per campaign."""
    t = load_tables(spark, base_dir, ("campaigns", "contacts"))
    return C.roster_coverage(t["campaigns"], t["contacts"])


def active_campaigns_per_day_job(spark: SparkSession, base_dir: str, first_day=ACTIVITY_START, last_day=ACTIVITY_END) -> DataFrame:
    """Campaigns running per day of the activity span, and how many by mail."""
    return C.active_campaigns_per_day(load_table(spark, base_dir, "campaigns"), first_day, last_day)


def late_contacts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows outside, or without, their campaign's window."""
    t = load_tables(spark, base_dir, ("campaigns", "contacts"))
    return C.late_contacts(t["campaigns"], t["contacts"])


def campaign_overlap_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members sent to by both campaigns of each overlapping pair."""
    t = load_tables(spark, base_dir, ("campaigns", "contacts"))
    return C.campaign_overlap_members(t["campaigns"], t["contacts"])


def reconcile_campaign_channels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels that campaigns enabled against those their contacts went through."""
    t = load_tables(spark, base_dir, ("campaigns", "contacts"))
    channels = spark.read.parquet(table_path(base_dir, "channels"))
    return C.reconcile_channels(t["campaigns"], merge_contacts(t["contacts"]), channels)


# --- reference SQL (DuckDB) of the campaign reports ---------------------------------------------


_WINDOWS = f"""(SELECT cmp_id, {_q.int_date('cmp_fecha_inicio')} AS start_date, {_q.int_date('cmp_fecha_termino')} AS end_date,
  (cmp_fecha_inicio IS NULL OR {_q.int_date('cmp_fecha_inicio')} IS NOT NULL)
  AND (cmp_fecha_termino IS NULL OR {_q.int_date('cmp_fecha_termino')} IS NOT NULL) AS runnable, cmp_canal_mail FROM campaigns)"""

CAMPAIGN_CHANNELS_SQL = f"""
SELECT cmp_id, 'SMS' AS channel, 1 AS can_id FROM campaigns WHERE {_q.is_set('cmp_canal_sms')}
UNION ALL SELECT cmp_id, 'MAIL', 2 FROM campaigns WHERE {_q.is_set('cmp_canal_mail')}
UNION ALL SELECT cmp_id, 'CALL', 3 FROM campaigns WHERE {_q.is_set('cmp_canal_call')}
"""

ACTIVE_CAMPAIGNS_SQL = f"""
SELECT p.eco_cmp_id, p.eco_nom_rut, p.eco_canal, CAST(p.eco_fecha_colocacion AS DATE) AS placement_date, w.cmp_id AS active_cmp_id
FROM placements p JOIN {_WINDOWS} w
  ON w.runnable AND CAST(p.eco_fecha_colocacion AS DATE) >= coalesce(w.start_date, DATE '0001-01-01')
 AND CAST(p.eco_fecha_colocacion AS DATE) <= coalesce(w.end_date, DATE '9999-12-31')
WHERE p.eco_fecha_colocacion IS NOT NULL
"""

CAMPAIGN_ROLLUP_SQL = f"""
SELECT CAST(grouping(concept) + grouping(sub_concept) AS INTEGER) AS level, concept, sub_concept, count(*) AS n_campaigns,
       sum(cmp_cant_nomina) AS roster_total
FROM (SELECT {_q.key('trim(cmp_concepto)')} AS concept, {_q.key('trim(cmp_sub_concepto)')} AS sub_concept, cmp_cant_nomina FROM campaigns)
GROUP BY ROLLUP (concept, sub_concept)
"""

ROSTER_COVERAGE_SQL = f"""
WITH s AS (SELECT gst_cmp_id AS cmp_id, count(DISTINCT {_q.member_id('gst_nom_rut')}) AS n FROM contacts WHERE gst_enviado GROUP BY 1)
SELECT c.cmp_id, c.cmp_cant_nomina AS planned, coalesce(s.n, 0) AS sent_members,
       CASE WHEN c.cmp_cant_nomina <> 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / c.cmp_cant_nomina END AS coverage_ratio
FROM campaigns c LEFT JOIN s USING (cmp_id)
"""

ACTIVE_CAMPAIGNS_PER_DAY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d))
SELECT day, count(w.cmp_id) AS n_active, count(w.cmp_id) FILTER (WHERE {_q.is_set('w.cmp_canal_mail')}) AS n_active_mail
FROM days LEFT JOIN {_WINDOWS} w ON w.runnable AND day >= coalesce(w.start_date, DATE '0001-01-01')
 AND day <= coalesce(w.end_date, DATE '9999-12-31')
GROUP BY day
"""

LATE_CONTACTS_SQL = f"""
SELECT w.cmp_id, count(c.gst_cmp_id) AS n_rows,
       count(*) FILTER (WHERE c.gst_cmp_id IS NOT NULL AND c.gst_fecha IS NULL) AS n_undated,
       count(*) FILTER (WHERE c.gst_fecha IS NOT NULL AND (w.start_date IS NULL OR w.end_date IS NULL)) AS n_window_unknown,
       count(*) FILTER (WHERE w.start_date IS NOT NULL AND w.end_date IS NOT NULL AND CAST(c.gst_fecha AS DATE) < w.start_date) AS n_before_start,
       count(*) FILTER (WHERE w.start_date IS NOT NULL AND w.end_date IS NOT NULL AND CAST(c.gst_fecha AS DATE) > w.end_date) AS n_after_end
FROM {_WINDOWS} w LEFT JOIN contacts c ON c.gst_cmp_id = w.cmp_id GROUP BY 1
"""

CAMPAIGN_OVERLAP_MEMBERS_SQL = f"""
WITH w AS (SELECT cmp_id, start_date, end_date FROM {_WINDOWS} WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
pairs AS (SELECT a.cmp_id AS cmp_a, b.cmp_id AS cmp_b,
                 CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
          FROM w a JOIN w b ON a.cmp_id < b.cmp_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
          WHERE least(a.end_date, b.end_date) >= greatest(a.start_date, b.start_date)),
s AS (SELECT DISTINCT gst_cmp_id AS cmp_id, {_q.member_id('gst_nom_rut')} AS member_id FROM contacts
      WHERE gst_enviado AND {_q.member_id('gst_nom_rut')} IS NOT NULL)
SELECT p.cmp_a, p.cmp_b, p.overlap_days, count(*) AS shared_members
FROM pairs p JOIN s sa ON sa.cmp_id = p.cmp_a JOIN s sb ON sb.cmp_id = p.cmp_b AND sb.member_id = sa.member_id
GROUP BY 1, 2, 3
"""

RECONCILE_CAMPAIGN_CHANNELS_SQL = f"""
WITH e AS (SELECT cmp_id, channel, true AS enabled FROM ({CAMPAIGN_CHANNELS_SQL})),
u AS (SELECT gst_cmp_id AS cmp_id, gst_canal AS channel, count(*) AS n FROM {_q.merged_contacts()} WHERE gst_enviado GROUP BY 1, 2),
p AS (SELECT cmp_id, channel, enabled, n, (SELECT min(can_id) FROM channels WHERE upper(trim(can_nombre)) = channel) AS can_id
      FROM e FULL JOIN u USING (cmp_id, channel))
SELECT cmp_id, channel, can_id, coalesce(n, 0) AS n_sent,
       CASE WHEN cmp_id NOT IN (SELECT cmp_id FROM campaigns) THEN 'unknown_campaign' WHEN can_id IS NULL THEN 'unknown_channel'
            WHEN enabled IS NULL THEN 'not_enabled' WHEN n IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM p
"""
