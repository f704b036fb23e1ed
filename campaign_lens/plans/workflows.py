"""End-to-end workflows: select a campaign audience, and measure every campaign."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.functions.text import key_text
from campaign_lens.operators import allocation as L
from campaign_lens.operators import audience as A
from campaign_lens.operators import engagement as E
from campaign_lens.operators import placements as P
from campaign_lens.operators import rosters as R
from campaign_lens.operators import validation as V
from campaign_lens.operators.campaigns import enabled_channels
from campaign_lens.plans import sqltext as _q
from campaign_lens.plans.audience import CASCADE_TABLES
from campaign_lens.plans.validation import RULE_TABLES
from campaign_lens.session import checkpointed, new_run_dir
from campaign_lens.sources.scan import load_table, load_tables

ROSTER_SCHEMA = "gst_cmp_id bigint, member_id bigint, gst_nom_rut string, gst_canal string, segment string"


def select_audience(spark: SparkSession, base_dir: str, out_dir: str, period: int = 202406,
                    as_of: dt.date = dt.date(2024, 6, 30), campaign_id: int = 13,
                    run_at: dt.datetime = dt.datetime(2024, 7, 1, 6, 0, 0)) -> dict[str, str]:
    """Choose a campaign's audience for a period and write every artefact of the run.

    Writes, under ``out_dir``: ``waterfall`` (the cascade report),
    ``validation_errors`` (failing rules appended), ``roster`` (one row per
    eligible member and enabled channel, in the key shape of contacts) and
    ``campaigns`` (the catalogue with the campaign's planned roster size set
    to the roster's distinct members). The cascade is checkpointed once and
    feeds both the waterfall and the roster.
    """
    t = load_tables(spark, base_dir, CASCADE_TABLES + ("campaigns",))
    snap = A.member_snapshot(t["members"], period)
    cascaded = checkpointed(A.apply_cascade(snap, t["cascade_filters"], A.standard_sources(t, as_of)))
    paths = {k: os.path.join(out_dir, k) for k in ("waterfall", "validation_errors", "roster", "campaigns")}
    A.cascade_waterfall(cascaded, t["cascade_filters"]).write.mode("overwrite").parquet(paths["waterfall"])

    rules = load_table(spark, base_dir, "validation_rules")
    results = V.run_validations(spark, rules, {n: load_table(spark, base_dir, n) for n in RULE_TABLES}, period)
    V.log_validation_errors(results, period, run_at, paths["validation_errors"])

    channels = enabled_channels(t["campaigns"], campaign_id)
    roster = A.build_roster(cascaded, channels, campaign_id)
    roster.write.mode("overwrite").parquet(paths["roster"])
    stored = spark.read.schema(ROSTER_SCHEMA).parquet(paths["roster"])
    size = stored.select("member_id").distinct().count()
    planned = F.when(F.col("cmp_id") == F.lit(campaign_id), F.lit(size).cast("bigint")).otherwise(F.col("cmp_cant_nomina"))
    t["campaigns"].withColumn("cmp_cant_nomina", planned).write.mode("overwrite").parquet(paths["campaigns"])
    return paths


def select_audience_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The roster of campaign 13 for June 2024, after writing the run's artefacts."""
    out = out_dir or new_run_dir(spark, "select_audience")
    paths = select_audience(spark, base_dir, out)
    return spark.read.schema(ROSTER_SCHEMA).parquet(paths["roster"])


def measure_campaigns(spark: SparkSession, base_dir: str, out_dir: str, window_days: int = 30) -> dict[str, str]:
    """Merge contacts, label loans and report effectiveness; each step is written under ``out_dir``.

    The merged table is written first and read back, so the labels and the
    report reuse it instead of re-merging the raw contacts.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("contacts_merged", "loans_labelled", "effectiveness")}
    E.merge_contacts(load_table(spark, base_dir, "contacts")).write.mode("overwrite").parquet(paths["contacts_merged"])
    merged = spark.read.parquet(paths["contacts_merged"])
    P.attribute_placements(load_table(spark, base_dir, "placements"), merged, window_days).write.mode("overwrite").parquet(
        paths["loans_labelled"])
    labelled = spark.read.parquet(paths["loans_labelled"])
    P.campaign_effectiveness(merged, labelled).write.mode("overwrite").parquet(paths["effectiveness"])
    return paths


def measure_campaigns_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sends, attributed loans, conversion and amounts per campaign and channel."""
    out = out_dir or new_run_dir(spark, "measure_campaigns")
    return spark.read.parquet(measure_campaigns(spark, base_dir, out)["effectiveness"])


def plan_monthly_rosters(spark: SparkSession, base_dir: str, out_dir: str, period: int = 202407, audience_period: int = 202406,
                         as_of: dt.date = dt.date(2024, 6, 30)) -> dict[str, str]:
    """Plan the roster of every campaign that starts in ``period``, from the latest audience.

    Writes, under ``out_dir``: ``report`` (per campaign: eligible, blacklisted,
    saturated and rostered members), ``rosters`` (one row per campaign, member and
    enabled channel, in the key shape of contacts) and ``campaigns`` (the catalogue
    with the rosters' sizes as planned sizes). A member may be on several rosters.
    """
    t = load_tables(spark, base_dir, CASCADE_TABLES + ("campaigns", "contacts"))
    snap = A.member_snapshot(t["members"], audience_period)
    eligible = A.apply_cascade(snap, t["cascade_filters"], A.standard_sources(t, as_of)).where("eligible")
    starting = R.starting_campaigns(t["campaigns"], period)
    plans = checkpointed(R.plan_rosters(eligible, starting, t["blacklist"], t["member_directory"], E.merge_contacts(t["contacts"])))
    paths = {k: os.path.join(out_dir, k) for k in ("report", "rosters", "campaigns")}
    R.roster_rows(plans).write.mode("errorifexists").parquet(paths["rosters"])
    R.roster_report(plans, starting).write.mode("errorifexists").parquet(paths["report"])
    sizes = spark.read.parquet(paths["report"]).select("cmp_id", "n_roster")
    catalogue = t["campaigns"].join(sizes, "cmp_id", "left").withColumn("cmp_cant_nomina", F.coalesce("n_roster", "cmp_cant_nomina"))
    catalogue.select(*t["campaigns"].columns).write.mode("errorifexists").parquet(paths["campaigns"])
    return paths


def plan_monthly_rosters_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members on, and kept off, the roster of every campaign starting in July 2024."""
    return spark.read.parquet(plan_monthly_rosters(spark, base_dir, out_dir or new_run_dir(spark, "monthly_rosters"))["report"])


def allocate_contacts(spark: SparkSession, base_dir: str, out_dir: str, period: int = 202407, audience_period: int = 202406,
                      as_of: dt.date = dt.date(2024, 6, 30), members_per_group: int = L.MEMBERS_PER_GROUP) -> dict[str, str]:
    """Give each member at most one of the campaigns that start in ``period`` and whose roster lists it.

    A member is worth to a campaign what its segment's past loan rate is for the
    campaign's concept; no campaign gets more members than its stored planned size.
    Writes, under ``out_dir``: ``allocation`` (member, campaign and value) and
    ``rosters`` (one row per member and enabled channel, in the key shape of contacts).
    """
    t = load_tables(spark, base_dir, CASCADE_TABLES + ("campaigns", "contacts", "placements"))
    merged = checkpointed(E.merge_contacts(t["contacts"]))
    cascaded = checkpointed(A.apply_cascade(A.member_snapshot(t["members"], audience_period), t["cascade_filters"], A.standard_sources(t, as_of)))
    starting = R.starting_campaigns(t["campaigns"], period)
    plans = checkpointed(R.plan_rosters(cascaded.where("eligible"), starting, t["blacklist"], t["member_directory"], merged))
    rates = L.past_loan_rates(merged, t["placements"], t["campaigns"], cascaded, dt.date(period // 100, period % 100, 1))
    terms = t["campaigns"].where(F.col("cmp_id").isin([c for c, _, _ in starting])).select(
        F.col("cmp_id").cast("bigint"), key_text(F.trim("cmp_concepto")), F.col("cmp_cant_nomina").cast("bigint")).orderBy("cmp_id")
    paths = {k: os.path.join(out_dir, k) for k in ("allocation", "rosters")}
    L.allocate_members(plans, rates, [tuple(r) for r in terms.collect()], members_per_group).write.mode("errorifexists").parquet(paths["allocation"])
    L.allocated_rosters(spark.read.parquet(paths["allocation"]), {c: ch for c, _, ch in starting}).write.mode("errorifexists").parquet(paths["rosters"])
    return paths


def allocate_contacts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one July 2024 campaign that each member is contacted for, and what the contact is worth."""
    return spark.read.parquet(allocate_contacts(spark, base_dir, out_dir or new_run_dir(spark, "allocated_contacts"))["allocation"])


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

PLAN_MONTHLY_ROSTERS_SQL = f"""
WITH c AS (SELECT * FROM (SELECT cmp_id, {_q.int_date('cmp_fecha_inicio')} AS start_date,
                                 CAST({_q.is_set('cmp_canal_sms')} AS INT) + CAST({_q.is_set('cmp_canal_mail')} AS INT) + CAST({_q.is_set('cmp_canal_call')} AS INT) AS n_channels
                          FROM campaigns) WHERE n_channels > 0 AND start_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'),
e AS (SELECT member_id FROM {_q.cascade(202406, '2024-06-30')} WHERE eligible),
b AS (SELECT {_q.member_id('Afiliado_Rut')} AS member_id, Camp_Id FROM blacklist
      UNION SELECT {_q.member_id('d.Afiliado_Rut')}, l.Camp_Id FROM blacklist l JOIN member_directory d ON {_q.email('d.Email')} = {_q.email('l.Email')}),
o AS (SELECT c.cmp_id, m.member_id FROM c JOIN {_q.merged_contacts()} m
        ON m.gst_enviado AND CAST(m.gst_fecha AS DATE) < c.start_date AND CAST(m.gst_fecha AS DATE) >= c.start_date - 30
      GROUP BY 1, 2 HAVING count(*) >= 4),
x AS (SELECT c.cmp_id, e.member_id,
             EXISTS (SELECT 1 FROM b WHERE b.member_id = e.member_id AND coalesce(b.Camp_Id, c.cmp_id) = c.cmp_id) AS listed,
             EXISTS (SELECT 1 FROM o WHERE o.member_id = e.member_id AND o.cmp_id = c.cmp_id) AS saturated FROM c, e)
SELECT cmp_id, any_value(start_date) AS start_date, CAST(any_value(n_channels) AS BIGINT) AS n_channels, count(member_id) AS n_eligible,
       count(*) FILTER (WHERE listed) AS n_blacklisted, count(*) FILTER (WHERE NOT listed AND saturated) AS n_saturated,
       count(*) FILTER (WHERE NOT listed AND NOT saturated) AS n_roster
FROM c LEFT JOIN x USING (cmp_id) GROUP BY 1
"""

# What every member on a roster is worth to its campaign; an allocation picks at most one row per member.
ROSTER_VALUES_SQL = f"""
WITH c AS (SELECT * FROM (SELECT cmp_id, cmp_cant_nomina, {_q.key('trim(cmp_concepto)')} AS concept, {_q.int_date('cmp_fecha_inicio')} AS start_date,
                                 {_q.is_set('cmp_canal_sms')} OR {_q.is_set('cmp_canal_mail')} OR {_q.is_set('cmp_canal_call')} AS enabled FROM campaigns)
           WHERE enabled AND start_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'),
s AS (SELECT * FROM {_q.cascade(202406, '2024-06-30')}),
m AS (SELECT * FROM {_q.merged_contacts()}),
b AS (SELECT {_q.member_id('Afiliado_Rut')} AS member_id, Camp_Id FROM blacklist
      UNION SELECT {_q.member_id('d.Afiliado_Rut')}, l.Camp_Id FROM blacklist l JOIN member_directory d ON {_q.email('d.Email')} = {_q.email('l.Email')}),
o AS (SELECT c.cmp_id, m.member_id FROM c JOIN m ON m.gst_enviado AND CAST(m.gst_fecha AS DATE) < c.start_date AND CAST(m.gst_fecha AS DATE) >= c.start_date - 30
      GROUP BY 1, 2 HAVING count(*) >= 4),
r AS (SELECT s.segment, {_q.key('trim(k.cmp_concepto)')} AS concept,
             avg(CASE WHEN EXISTS (SELECT 1 FROM placements p WHERE p.eco_cmp_id = m.gst_cmp_id AND {_q.member_id('p.eco_nom_rut')} = m.member_id
                                     AND {_q.key('trim(p.eco_canal)')} = m.gst_canal AND p.eco_fecha_colocacion < DATE '2024-07-01'
                                     AND p.eco_fecha_colocacion >= m.gst_fecha
                                     AND CAST(p.eco_fecha_colocacion AS DATE) - CAST(m.gst_fecha AS DATE) <= 30) THEN 1.0 ELSE 0.0 END) AS rate
      FROM m JOIN s USING (member_id) JOIN campaigns k ON k.cmp_id = m.gst_cmp_id WHERE m.gst_enviado AND m.gst_fecha < DATE '2024-07-01' GROUP BY 1, 2)
SELECT s.member_id, c.cmp_id, CAST(coalesce(r.rate, 0) AS DOUBLE) AS value, c.cmp_cant_nomina AS planned
FROM s CROSS JOIN c LEFT JOIN r ON r.segment IS NOT DISTINCT FROM s.segment AND r.concept IS NOT DISTINCT FROM c.concept
WHERE s.eligible AND NOT EXISTS (SELECT 1 FROM b WHERE b.member_id = s.member_id AND coalesce(b.Camp_Id, c.cmp_id) = c.cmp_id)
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.member_id = s.member_id AND o.cmp_id = c.cmp_id)
"""
