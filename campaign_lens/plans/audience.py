"""Audience jobs: snapshots, exclusions, the cascade and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import audience as A
from campaign_lens.sources.scan import load_table, load_tables
from campaign_lens.plans import sqltext as _q

CASCADE_TABLES = (
    "members",
    "cascade_filters",
    "deceased_members",
    "members_on_leave",
    "blacklist",
    "member_directory",
    "employer_disaffiliations",
)

DEFAULT_PERIOD = 202406
DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_CAMPAIGN = 13
YEAR_2024 = tuple(range(202401, 202413))


def june_snapshot(spark: SparkSession, base_dir: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    return A.member_snapshot(load_table(spark, base_dir, "members"), period)


def member_snapshot_job(spark: SparkSession, base_dir: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    """One row per member of ``period`` under the fixed tie rule."""
    return june_snapshot(spark, base_dir, period)


def exclude_deceased_job(spark, base_dir, period=DEFAULT_PERIOD, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The period's audience without members who died on or before ``as_of``."""
    return A.exclude_deceased(june_snapshot(spark, base_dir, period), load_table(spark, base_dir, "deceased_members"), as_of)


def exclude_on_leave_job(spark, base_dir, period=DEFAULT_PERIOD) -> DataFrame:
    """The period's audience without members on the leave list."""
    return A.exclude_on_leave(june_snapshot(spark, base_dir, period), load_table(spark, base_dir, "members_on_leave"))


def exclude_blacklisted_job(spark, base_dir, period=DEFAULT_PERIOD, campaign_id=DEFAULT_CAMPAIGN) -> DataFrame:
    """The period's audience without members blacklisted for the campaign, by id or e-mail."""
    t = load_tables(spark, base_dir, ("blacklist", "member_directory"))
    return A.exclude_blacklisted(
        june_snapshot(spark, base_dir, period), t["blacklist"], t["member_directory"], campaign_id=campaign_id
    )


def exclude_leaving_employers_job(spark, base_dir, period=DEFAULT_PERIOD) -> DataFrame:
    """The period's audience without members linked to a leaving employer."""
    t = load_tables(spark, base_dir, ("member_directory", "employer_disaffiliations"))
    return A.exclude_leaving_employers(june_snapshot(spark, base_dir, period), t["member_directory"], t["employer_disaffiliations"])


def cascaded_audience(spark, base_dir, period=DEFAULT_PERIOD, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, dict]:
    t = load_tables(spark, base_dir, CASCADE_TABLES)
    snap = A.member_snapshot(t["members"], period)
    return A.apply_cascade(snap, t["cascade_filters"], A.standard_sources(t, as_of)), t


def apply_cascade_job(spark, base_dir, period=DEFAULT_PERIOD, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every audience member with eligibility and the filter charged with its removal."""
    return cascaded_audience(spark, base_dir, period, as_of)[0]


def cascade_waterfall_job(spark, base_dir, period=DEFAULT_PERIOD, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per segment and filter step: members in, removed and out."""
    cascaded, t = cascaded_audience(spark, base_dir, period, as_of)
    return A.cascade_waterfall(cascaded, t["cascade_filters"])


def segment_profile_job(spark, base_dir) -> DataFrame:
    """Per period and segment: members, pre-approved members, pre-approval rate."""
    return A.segment_profile(load_table(spark, base_dir, "members"))


def segment_migration_job(spark, base_dir, from_period=202405, to_period=202406) -> DataFrame:
    """Members by old segment, new segment and status between two snapshots."""
    return A.segment_migration(load_table(spark, base_dir, "members"), from_period, to_period)


def exclusion_overlap_job(spark, base_dir, period=DEFAULT_PERIOD, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairwise overlap of the five exclusion sources within the period's audience."""
    t = load_tables(spark, base_dir, CASCADE_TABLES)
    snap = A.member_snapshot(t["members"], period)
    return A.exclusion_overlap(snap, A.standard_sources(t, as_of))


def control_group_split_job(spark, base_dir, period=DEFAULT_PERIOD, as_of=DEFAULT_AS_OF, salt="cg-2024-06") -> DataFrame:
    """A stable ten percent hold-out of the eligible audience."""
    cascaded, _ = cascaded_audience(spark, base_dir, period, as_of)
    return A.control_group_split(cascaded.where("eligible"), salt)


def member_presence_spells_job(spark, base_dir) -> DataFrame:
    """Runs of consecutive monthly presence per member."""
    return A.member_presence_spells(load_table(spark, base_dir, "members"))


def deceased_still_active_job(spark, base_dir) -> DataFrame:
    """Deceased members still listed in later snapshots."""
    t = load_tables(spark, base_dir, ("deceased_members", "members"))
    return A.deceased_still_active(t["deceased_members"], t["members"])


def employer_exposure_job(spark, base_dir, period=DEFAULT_PERIOD) -> DataFrame:
    """Per employer status: employers and linked members, overall and in ``period``."""
    t = load_tables(spark, base_dir, ("employer_disaffiliations", "member_directory", "members"))
    return A.employer_exposure(t["employer_disaffiliations"], t["member_directory"], t["members"], period)


def cascade_trend_job(spark, base_dir, periods=YEAR_2024) -> DataFrame:
    """The cascade of every month of 2024: members, eligible and removed per segment."""
    t = load_tables(spark, base_dir, CASCADE_TABLES)
    cascaded = A.cascade_all_periods(t, periods)
    return A.cascade_trend(cascaded, t["cascade_filters"], periods)


# --- reference SQL (DuckDB) of the audience reports ---------------------------------------------


_SNAP_JUNE = _q.snapshot("Periodo = 202406")

MEMBER_SNAPSHOT_SQL = f"SELECT * FROM {_SNAP_JUNE}"

EXCLUDE_DECEASED_SQL = f"""
SELECT s.* FROM {_SNAP_JUNE} s WHERE NOT EXISTS (
  SELECT 1 FROM deceased_members d
  WHERE {_q.padded_body('d.Afiliado_Rut')} = s.member_id AND d.Fecha_Defuncion <= DATE '2024-06-30')
"""

EXCLUDE_ON_LEAVE_SQL = f"""
SELECT s.* FROM {_SNAP_JUNE} s WHERE NOT EXISTS (
  SELECT 1 FROM members_on_leave l WHERE CAST(l.Afiliado_Rut AS BIGINT) = s.member_id)
"""

EXCLUDE_BLACKLISTED_SQL = f"""
WITH bl AS (SELECT * FROM blacklist WHERE Camp_Id IS NULL OR Camp_Id = 13)
SELECT s.* FROM {_SNAP_JUNE} s
WHERE NOT EXISTS (SELECT 1 FROM bl WHERE {_q.member_id('bl.Afiliado_Rut')} = s.member_id)
  AND NOT EXISTS (
    SELECT 1 FROM member_directory d JOIN bl ON {_q.email('bl.Email')} = {_q.email('d.Email')}
    WHERE {_q.member_id('d.Afiliado_Rut')} = s.member_id)
"""

EXCLUDE_LEAVING_EMPLOYERS_SQL = f"""
SELECT s.* FROM {_SNAP_JUNE} s WHERE NOT EXISTS (
  SELECT 1 FROM member_directory d JOIN employer_disaffiliations e
    ON {_q.member_id('d.Empresa_Rut')} = TRY_CAST(trim(e.Empresa_Rut) AS BIGINT)
  WHERE upper(trim(e.Estado)) IN ('DESAFILIADA', 'EN PROCESO') AND {_q.member_id('d.Afiliado_Rut')} = s.member_id)
"""

APPLY_CASCADE_SQL = f"SELECT * FROM {_q.cascade(202406, '2024-06-30')}"

CASCADE_WATERFALL_SQL = f"""
WITH c AS {_q.cascade(202406, '2024-06-30')},
seg AS (SELECT segment, count(*) AS n FROM c GROUP BY 1),
rem AS (SELECT Id_Filtro, count(*) AS n FROM c WHERE Id_Filtro IS NOT NULL GROUP BY 1),
steps AS (
  SELECT {_q.key('f.Segmento')} AS Segmento, f.Id_Filtro, f.Orden, f.Nombre_Filtro,
         coalesce(seg.n, 0) AS members, coalesce(rem.n, 0) AS n_removed
  FROM cascade_filters f LEFT JOIN rem USING (Id_Filtro) LEFT JOIN seg ON seg.segment = {_q.key('f.Segmento')}
)
SELECT Segmento, Id_Filtro, Orden, Nombre_Filtro,
       members - coalesce(sum(n_removed) OVER (PARTITION BY Segmento ORDER BY Orden, Id_Filtro
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_in,
       n_removed,
       members - coalesce(sum(n_removed) OVER (PARTITION BY Segmento ORDER BY Orden, Id_Filtro
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS n_out
FROM steps
"""

SEGMENT_PROFILE_SQL = f"""
SELECT Periodo, segment, count(*) AS n_members, count(*) FILTER (WHERE preapproved) AS n_preapproved,
       count(*) FILTER (WHERE preapproved) / count(*) AS preapproval_rate
FROM {_q.snapshot()} GROUP BY 1, 2
"""

SEGMENT_MIGRATION_SQL = f"""
WITH o AS {_q.snapshot('Periodo = 202405')}, n AS {_q.snapshot('Periodo = 202406')}
SELECT o.segment AS old_segment, n.segment AS new_segment,
       CASE WHEN o.member_id IS NULL THEN 'entered' WHEN n.member_id IS NULL THEN 'left'
            WHEN o.segment IS NOT DISTINCT FROM n.segment THEN 'stayed' ELSE 'moved' END AS status,
       count(*) AS n_members
FROM o FULL OUTER JOIN n ON o.member_id = n.member_id GROUP BY 1, 2, 3
"""

EXCLUSION_OVERLAP_SQL = f"""
WITH snap AS {_SNAP_JUNE},
src AS (SELECT DISTINCT s.member_id, x.source FROM snap s JOIN {_q.cascade_sources('2024-06-30')} x USING (member_id)
        UNION SELECT member_id, 'not_preapproved' FROM snap WHERE NOT preapproved),
names AS (SELECT * FROM (VALUES ('blacklist'), ('deceased'), ('leaving_employer'), ('not_preapproved'), ('on_leave')) v(s))
SELECT a.s AS source_a, b.s AS source_b,
       (SELECT count(*) FROM src x JOIN src y ON x.member_id = y.member_id WHERE x.source = a.s AND y.source = b.s) AS n_members
FROM names a JOIN names b ON a.s <= b.s
"""

MEMBER_PRESENCE_SPELLS_SQL = """
WITH m AS (SELECT DISTINCT CAST(Afiliado_Rut AS BIGINT) AS member_id, (Periodo // 100) * 12 + Periodo % 100 - 1 AS i
           FROM members WHERE Afiliado_Rut IS NOT NULL),
g AS (SELECT member_id, i, i - row_number() OVER (PARTITION BY member_id ORDER BY i) AS grp FROM m)
SELECT member_id, (min(i) // 12) * 100 + min(i) % 12 + 1 AS spell_start, (max(i) // 12) * 100 + max(i) % 12 + 1 AS spell_end,
       count(*) AS n_periods
FROM g GROUP BY member_id, grp
"""

DECEASED_STILL_ACTIVE_SQL = f"""
WITH d AS (SELECT {_q.padded_body('Afiliado_Rut')} AS member_id, min(Fecha_Defuncion) AS death_date
           FROM deceased_members GROUP BY 1),
m AS (SELECT CAST(Afiliado_Rut AS BIGINT) AS member_id, Periodo FROM members WHERE Afiliado_Rut IS NOT NULL),
j AS (SELECT m.member_id, d.death_date, m.Periodo,
             CAST(strptime(CAST(m.Periodo AS VARCHAR) || '01', '%Y%m%d') AS DATE) > d.death_date AS after
      FROM m JOIN d USING (member_id))
SELECT member_id, any_value(death_date) AS death_date, min(Periodo) FILTER (WHERE after) AS first_period_after,
       max(Periodo) AS last_period, count(DISTINCT Periodo) FILTER (WHERE after) AS periods_after_death
FROM j GROUP BY member_id HAVING count(*) FILTER (WHERE after) > 0
"""

EMPLOYER_EXPOSURE_SQL = f"""
WITH e AS (SELECT TRY_CAST(trim(Empresa_Rut) AS BIGINT) AS employer_id, upper(trim(Estado)) AS status
           FROM employer_disaffiliations),
l AS (SELECT DISTINCT {_q.member_id('Afiliado_Rut')} AS member_id, {_q.member_id('Empresa_Rut')} AS employer_id
      FROM member_directory),
p AS (SELECT DISTINCT CAST(Afiliado_Rut AS BIGINT) AS member_id FROM members WHERE Periodo = 202406),
j AS (SELECT e.status, e.employer_id, l.member_id, p.member_id IS NOT NULL AS present
      FROM e JOIN l ON l.employer_id = e.employer_id AND l.member_id IS NOT NULL LEFT JOIN p ON p.member_id = l.member_id)
SELECT s.status, s.n_employers, coalesce(x.n_linked, 0) AS n_linked_employers, coalesce(x.n_members, 0) AS n_members,
       coalesce(x.n_present, 0) AS n_members_in_202406
FROM (SELECT status, count(*) AS n_employers FROM e GROUP BY 1) s
LEFT JOIN (SELECT status, count(DISTINCT employer_id) AS n_linked, count(DISTINCT member_id) AS n_members,
                  count(DISTINCT member_id) FILTER (WHERE present) AS n_present FROM j GROUP BY 1) x USING (status)
"""

CASCADE_TREND_SQL = None  # Needs one cascade per month; checked against cascade_waterfall per period in tests.
