"""Placement effectiveness jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.operators import attribution as T
from campaign_lens.operators import engagement as E
from campaign_lens.operators import placements as P
from campaign_lens.operators.audience import member_snapshot
from campaign_lens.operators.executives import reconcile_executives
from campaign_lens.operators.keys import decode_int_dates
from campaign_lens.operators.sizing import broadcast_if_small
from campaign_lens.functions.ids import member_id_of
from campaign_lens.session import new_run_dir
from campaign_lens.sources.scan import load_table, load_tables
from campaign_lens.plans import sqltext as _q
from campaign_lens.plans.audience import control_group_split_job


def attribute_placements_job(spark: SparkSession, base_dir: str, window_days: int = 30) -> DataFrame:
    """Every loan with its attribution label against its campaign contact."""
    t = load_tables(spark, base_dir, ("placements", "contacts"))
    lab = P.attribute_placements(t["placements"], E.merge_contacts(t["contacts"]), window_days)
    return lab.select("eco_cmp_id", "eco_nom_rut", "eco_canal", "member_id", "label", "eco_monto_credito_neto")


def placement_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office: loans, totals, spread, mean term and weighted rate."""
    return P.placement_terms(load_table(spark, base_dir, "placements"))


def disbursement_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office: disbursed and pending loans and lag statistics."""
    return P.disbursement_lag(load_table(spark, base_dir, "placements"))


def approx_disbursement_lag_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office: approximate 50th, 90th and 99th percentile lags."""
    return P.approx_lag_quantiles(load_table(spark, base_dir, "placements"))


def rank_executives_job(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top executives per office by net amount."""
    return P.rank_executives(load_table(spark, base_dir, "placements"), k)


def first_touch_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans credited to the first channel that reached the member."""
    t = load_tables(spark, base_dir, ("placements", "contacts"))
    return P.first_touch_attribution(t["placements"], E.merge_contacts(t["contacts"]))


def office_monthly_placements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per office and month: loans, net amount and year-to-date net."""
    return P.office_monthly_placements(load_table(spark, base_dir, "placements"))


def preapproval_conversion_job(spark: SparkSession, base_dir: str, period: int = 202406) -> DataFrame:
    """Loan conversion of members contacted by the period's campaigns, by segment and pre-approval."""
    t = load_tables(spark, base_dir, ("members", "campaigns", "contacts", "placements"))
    june = broadcast_if_small(decode_int_dates(t["campaigns"]).where(F.col("start_period") == F.lit(period)).select("cmp_id"))
    merged = E.merge_contacts(t["contacts"])
    sent = merged.where(F.col("gst_enviado")).select(F.col("gst_cmp_id").alias("cmp_id"), "member_id").distinct()
    sent = sent.join(june, "cmp_id", "left_semi")
    placed = t["placements"].select(F.col("eco_cmp_id").alias("cmp_id"), member_id_of("eco_nom_rut").alias("member_id")).where(
        F.col("member_id").isNotNull()).distinct().join(june, "cmp_id", "left_semi")
    converted = sent.join(placed, ["cmp_id", "member_id"]).select("member_id").distinct().withColumn("conv", F.lit(True))
    cohort = member_snapshot(t["members"], period).join(sent.select("member_id").distinct(), "member_id", "left_semi")
    g = cohort.join(converted, "member_id", "left").groupBy("segment", "preapproved").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_contacted"), F.count_if(F.col("conv").isNotNull()).cast("bigint").alias("n_converted"))
    return g.withColumn("conversion_rate", F.col("n_converted").cast("double") / F.col("n_contacted").cast("double"))


def consolidate_placements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per loan, whatever spellings of the member id it was entered under."""
    return P.consolidate_placements(load_table(spark, base_dir, "placements"))


def loan_response_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each channel's contacts followed by a loan within 0 to 90 days."""
    t = load_tables(spark, base_dir, ("placements", "contacts"))
    return P.loan_response_curve(E.merge_contacts(t["contacts"]), t["placements"])


def disbursement_survival_job(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Share of each office's loans that still wait for their money after each number of days."""
    return P.disbursement_survival(consolidate_placements_job(spark, base_dir), as_of)


def campaign_loan_income_job(spark: SparkSession, base_dir: str, set_aside_dir: str | None = None) -> DataFrame:
    """Principal and interest due per campaign and month; loans that cannot be projected are written apart."""
    income, faulty = P.campaign_loan_income(consolidate_placements_job(spark, base_dir))
    faulty.write.mode("errorifexists").parquet(set_aside_dir or new_run_dir(spark, "loans_set_aside"))
    return income


def multi_touch_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit for each campaign's loans, shared among the channels that contacted the borrower."""
    t = load_tables(spark, base_dir, ("placements", "contacts"))
    return T.multi_touch_attribution(E.merge_contacts(t["contacts"]), t["placements"])


def campaign_lift_job(spark: SparkSession, base_dir: str, first_day: dt.date = dt.date(2024, 7, 1), last_day: dt.date = dt.date(2024, 7, 30)) -> DataFrame:
    """Loan conversion per segment of the June 2024 audience against its hold-out group."""
    return T.campaign_lift(control_group_split_job(spark, base_dir), load_table(spark, base_dir, "placements"), first_day, last_day)


def reconcile_executives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executive behind every stored pair of executive id and name."""
    return reconcile_executives(load_table(spark, base_dir, "placements"))


# --- reference SQL (DuckDB) of the placement reports --------------------------------------------


_MERGED = _q.merged_contacts()
_OFFICE = _q.key("trim(eco_oficina_colocacion)")


def _attributed(window_days: int = 30) -> str:
    return f"""(
  SELECT p.eco_cmp_id, p.eco_nom_rut, p.eco_canal, {_q.member_id('p.eco_nom_rut')} AS member_id,
         CASE WHEN m.member_id IS NULL THEN 'no_contact'
              WHEN NOT coalesce(m.gst_enviado, false) THEN 'not_sent'
              WHEN p.eco_fecha_colocacion IS NULL OR m.gst_fecha IS NULL THEN 'undated'
              WHEN p.eco_fecha_colocacion < m.gst_fecha THEN 'before_contact'
              WHEN CAST(p.eco_fecha_colocacion AS DATE) - CAST(m.gst_fecha AS DATE) > {window_days} THEN 'outside_window'
              ELSE 'attributed' END AS label,
         p.eco_monto_credito_neto, p.eco_monto_credito_bruto, {_q.key('trim(p.eco_canal)')} AS channel
  FROM placements p LEFT JOIN {_MERGED} m
    ON m.gst_cmp_id = p.eco_cmp_id AND m.member_id = {_q.member_id('p.eco_nom_rut')} AND m.gst_canal = {_q.key('trim(p.eco_canal)')}
)"""


ATTRIBUTE_PLACEMENTS_SQL = f"""
SELECT eco_cmp_id, eco_nom_rut, eco_canal, member_id, label, eco_monto_credito_neto FROM {_attributed()}
"""

MEASURE_CAMPAIGNS_SQL = f"""
WITH s AS (SELECT gst_cmp_id, gst_canal, count(*) FILTER (WHERE gst_enviado) AS sent FROM {_MERGED} GROUP BY 1, 2),
w AS (SELECT eco_cmp_id AS gst_cmp_id, channel AS gst_canal, count(*) AS n, sum(eco_monto_credito_neto) AS net,
             sum(eco_monto_credito_bruto) AS gross FROM {_attributed()} WHERE label = 'attributed' GROUP BY 1, 2)
SELECT s.gst_cmp_id, s.gst_canal, s.sent, coalesce(w.n, 0) AS attributed_loans,
       CASE WHEN s.sent <> 0 THEN CAST(coalesce(w.n, 0) AS DOUBLE) / s.sent END AS conversion_rate,
       CAST(coalesce(w.net, 0) AS DECIMAL(25, 2)) AS net_total, CAST(coalesce(w.gross, 0) AS DECIMAL(25, 2)) AS gross_total
FROM s LEFT JOIN w USING (gst_cmp_id, gst_canal)
"""

PLACEMENT_TERMS_SQL = f"""
SELECT {_OFFICE} AS office, count(*) AS n_loans, CAST(sum(eco_monto_credito_neto) AS DECIMAL(25, 2)) AS net_total,
       CAST(sum(eco_monto_credito_bruto) AS DECIMAL(25, 2)) AS gross_total,
       CAST(sum(eco_monto_credito_bruto - eco_monto_credito_neto) AS DECIMAL(25, 2)) AS spread_total,
       avg(eco_plazo) AS mean_term,
       CASE WHEN sum(eco_monto_credito_neto) FILTER (WHERE eco_tasa IS NOT NULL) <> 0
            THEN CAST(sum(eco_tasa * eco_monto_credito_neto) AS DOUBLE)
                 / CAST(sum(eco_monto_credito_neto) FILTER (WHERE eco_tasa IS NOT NULL) AS DOUBLE) END AS weighted_rate
FROM placements GROUP BY 1
"""

_LAGS = f"""(SELECT {_OFFICE} AS office, eco_fecha_desembolso IS NOT NULL AS disbursed,
          CAST(eco_fecha_desembolso AS DATE) - CAST(eco_fecha_colocacion AS DATE) AS lag FROM placements)"""

DISBURSEMENT_LAG_SQL = f"""
SELECT office, count(*) AS n_loans, count(*) FILTER (WHERE disbursed) AS n_disbursed, count(*) FILTER (WHERE NOT disbursed) AS n_pending,
       avg(lag) AS mean_lag_days, CAST(quantile_cont(lag, 0.5) AS DOUBLE) AS median_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM {_LAGS} GROUP BY 1
"""

RANK_EXECUTIVES_SQL = f"""
WITH p AS (SELECT {_OFFICE} AS office, {_q.member_id('eco_rut_ejecutivo')} AS executive_id, eco_nombre_ejecutivo, eco_monto_credito_neto
           FROM placements),
e AS (SELECT office, executive_id, CAST(coalesce(sum(eco_monto_credito_neto), 0) AS DECIMAL(25, 2)) AS net_total,
             min(eco_nombre_ejecutivo) AS executive_name
      FROM p WHERE office IS NOT NULL AND executive_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY office ORDER BY net_total DESC, executive_id) AS rank,
             sum(net_total) OVER (PARTITION BY office) AS total FROM e)
SELECT office, CAST(rank AS INTEGER) AS rank, executive_id, executive_name, net_total,
       CASE WHEN total <> 0 THEN CAST(net_total AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rank <= 3
"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""
WITH m AS {_MERGED},
l AS (SELECT eco_cmp_id, {_q.member_id('eco_nom_rut')} AS member_id, eco_fecha_colocacion, eco_monto_credito_neto,
             row_number() OVER () AS loan FROM placements),
t AS (SELECT l.loan, m.gst_canal, row_number() OVER (PARTITION BY l.loan ORDER BY m.gst_fecha, m.gst_canal) AS rn
      FROM l JOIN m ON m.gst_cmp_id = l.eco_cmp_id AND m.member_id = l.member_id
      WHERE m.gst_enviado AND m.gst_fecha IS NOT NULL AND m.gst_fecha <= l.eco_fecha_colocacion)
SELECT l.eco_cmp_id, coalesce(t.gst_canal, 'NONE') AS credited_channel, count(*) AS n_loans,
       CAST(coalesce(sum(l.eco_monto_credito_neto), 0) AS DECIMAL(25, 2)) AS net_total
FROM l LEFT JOIN t ON t.loan = l.loan AND t.rn = 1 GROUP BY 1, 2
"""

OFFICE_MONTHLY_PLACEMENTS_SQL = f"""
WITH g AS (SELECT {_OFFICE} AS office, year(eco_fecha_colocacion) * 100 + month(eco_fecha_colocacion) AS month, count(*) AS n_loans,
                  CAST(coalesce(sum(eco_monto_credito_neto), 0) AS DECIMAL(25, 2)) AS net_total
           FROM placements WHERE eco_fecha_colocacion IS NOT NULL GROUP BY 1, 2)
SELECT office, CAST(month AS INTEGER) AS month, n_loans, net_total,
       CAST(sum(net_total) OVER (PARTITION BY office, month // 100 ORDER BY month) AS DECIMAL(25, 2)) AS ytd_net
FROM g
"""

PREAPPROVAL_CONVERSION_SQL = f"""
WITH june AS (SELECT cmp_id FROM campaigns WHERE {_q.int_date('cmp_fecha_inicio')} BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
sent AS (SELECT DISTINCT gst_cmp_id AS cmp_id, member_id FROM {_MERGED} WHERE gst_enviado AND gst_cmp_id IN (SELECT cmp_id FROM june)),
placed AS (SELECT DISTINCT eco_cmp_id AS cmp_id, {_q.member_id('eco_nom_rut')} AS member_id FROM placements
           WHERE eco_cmp_id IN (SELECT cmp_id FROM june)),
conv AS (SELECT DISTINCT s.member_id FROM sent s JOIN placed p USING (cmp_id, member_id)),
cohort AS (SELECT * FROM {_q.snapshot('Periodo = 202406')} WHERE member_id IN (SELECT member_id FROM sent))
SELECT segment, preapproved, count(*) AS n_contacted, count(conv.member_id) AS n_converted,
       CAST(count(conv.member_id) AS DOUBLE) / count(*) AS conversion_rate
FROM cohort LEFT JOIN conv USING (member_id) GROUP BY 1, 2
"""

_LOANS = f"""(
  SELECT * EXCLUDE (rn, channel) FROM (
    SELECT *, row_number() OVER (PARTITION BY eco_cmp_id, member_id, channel, CASE WHEN member_id IS NULL THEN row_id END
                                 ORDER BY no_digit, eco_nom_rut, eco_canal) AS rn,
           count(*) OVER (PARTITION BY eco_cmp_id, member_id, channel, CASE WHEN member_id IS NULL THEN row_id END) AS n_rows
    FROM (SELECT *, {_q.member_id('eco_nom_rut')} AS member_id, {_q.key('trim(eco_canal)')} AS channel,
                 {_q.given_dv('eco_nom_rut')} IS NULL AS no_digit, row_number() OVER () AS row_id FROM placements))
  WHERE rn = 1
)"""

CONSOLIDATE_PLACEMENTS_SQL = f"SELECT * EXCLUDE (no_digit, row_id) FROM {_LOANS}"

LOAN_RESPONSE_CURVE_SQL = f"""
WITH c AS (SELECT gst_cmp_id, member_id, gst_canal, gst_fecha FROM {_MERGED} WHERE gst_enviado AND gst_fecha IS NOT NULL),
r AS (SELECT c.gst_canal, (SELECT min(CAST(p.eco_fecha_colocacion AS DATE) - CAST(c.gst_fecha AS DATE)) FROM placements p
                           WHERE p.eco_cmp_id = c.gst_cmp_id AND {_q.member_id('p.eco_nom_rut')} = c.member_id
                             AND {_q.key('trim(p.eco_canal)')} = c.gst_canal AND p.eco_fecha_colocacion >= c.gst_fecha) AS d FROM c)
SELECT r.gst_canal, CAST(g.day AS INTEGER) AS day, count(*) AS n_contacts, count(*) FILTER (WHERE r.d <= g.day) AS n_responded,
       count(*) FILTER (WHERE r.d <= g.day) / count(*) AS response_rate
FROM r, range(91) g(day) GROUP BY 1, 2
"""

DISBURSEMENT_SURVIVAL_SQL = f"""
WITH l AS (SELECT {_OFFICE} AS office, CAST(eco_fecha_colocacion AS DATE) AS placed, CAST(eco_fecha_desembolso AS DATE) AS paid FROM {_LOANS}),
s AS (SELECT office, coalesce(paid <= DATE '2025-03-31', false) AS done, least(coalesce(paid, DATE '2025-03-31'), DATE '2025-03-31') - placed AS day
      FROM l WHERE placed <= DATE '2025-03-31' AND coalesce(paid >= placed, true)),
d AS (SELECT office, day, count(*) AS n, count(*) FILTER (WHERE done) AS n_disbursed FROM s GROUP BY 1, 2),
w AS (SELECT *, sum(n) OVER (PARTITION BY office ORDER BY day DESC) AS n_waiting FROM d)
SELECT office, CAST(day AS INTEGER) AS day, CAST(n_waiting AS BIGINT) AS n_waiting, n_disbursed,
       product(1 - n_disbursed / n_waiting) OVER (PARTITION BY office ORDER BY day) AS waiting_share
FROM w WHERE n_disbursed > 0
"""

CAMPAIGN_LOAN_INCOME_SQL = f"""
WITH RECURSIVE l AS (
  SELECT row_number() OVER () AS loan, eco_cmp_id, date_trunc('month', eco_fecha_desembolso) AS start, CAST(eco_monto_credito_bruto AS DOUBLE) AS p,
         CAST(eco_tasa AS DOUBLE) / 100 AS i, eco_plazo AS n
  FROM {_LOANS} WHERE eco_fecha_desembolso IS NOT NULL AND eco_monto_credito_bruto > 0 AND eco_plazo BETWEEN 1 AND 120 AND eco_tasa BETWEEN 0 AND 10),
a AS (SELECT *, CASE WHEN i = 0 THEN p / n ELSE p * i / (1 - pow(1 + i, -n)) END AS instalment FROM l),
s AS (SELECT loan, eco_cmp_id, start, i, n, instalment, 1 AS k, p * i AS interest, p - (instalment - p * i) AS owed FROM a
      UNION ALL SELECT loan, eco_cmp_id, start, i, n, instalment, k + 1, owed * i, owed - (instalment - owed * i) FROM s WHERE k < n)
SELECT eco_cmp_id, CAST(strftime(start + to_months(k), '%Y%m') AS INTEGER) AS due_period, count(*) AS n_instalments,
       sum(instalment - interest) AS principal_due, sum(interest) AS interest_due
FROM s GROUP BY 1, 2
"""

_NAME = "nullif(trim(regexp_replace(upper(eco_nombre_ejecutivo), '\\s+', ' ', 'g')), '')"

RECONCILE_EXECUTIVES_SQL = f"""
WITH p AS (SELECT eco_rut_ejecutivo, eco_nombre_ejecutivo, count(*) AS n_loans, any_value({_NAME}) AS name,
                  any_value(CASE WHEN {_q.given_dv('eco_rut_ejecutivo')} = {_q.check_digit(_q.member_id('eco_rut_ejecutivo'))}
                                 THEN {_q.member_id('eco_rut_ejecutivo')} END) AS sound
           FROM placements GROUP BY 1, 2),
k AS (SELECT DISTINCT name AS known, sound AS id FROM p WHERE sound IS NOT NULL AND name IS NOT NULL),
d AS (SELECT name, levenshtein(name, known) AS edits, id FROM (SELECT DISTINCT name FROM p WHERE sound IS NULL), k WHERE levenshtein(name, known) <= 2),
b AS (SELECT name, count(DISTINCT id) AS n, min(id) AS id FROM d WHERE edits = (SELECT min(edits) FROM d x WHERE x.name = d.name) GROUP BY 1)
SELECT eco_rut_ejecutivo, eco_nombre_ejecutivo, n_loans,
       CASE WHEN sound IS NOT NULL THEN 'id' WHEN b.n = 1 THEN 'name' WHEN b.n > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       CASE WHEN sound IS NOT NULL THEN sound WHEN b.n = 1 THEN b.id END AS executive_id
FROM p LEFT JOIN b ON b.name = p.name
"""
