"""SQL fragments (DuckDB dialect) of the shared rules, for the reference SQL of each report.

They restate, in plain SQL, the id, date, flag and text rules that the Spark
expressions of :mod:`campaign_lens.functions` implement, so a report's
reference SQL can be checked independently of Spark.
"""

from __future__ import annotations

from campaign_lens.functions.ids import CHECK_DIGITS, DIGIT_WEIGHTS, MAX_BODY_DIGITS


def clean_id(x: str) -> str:
    return f"regexp_replace(upper(trim({x})), '\\.', '', 'g')"


def member_id(x: str) -> str:
    s = clean_id(x)
    return (f"(CASE WHEN regexp_matches({s}, '^[0-9]{{1,9}}(-[0-9K])?$') "
            f"THEN CAST(regexp_extract({s}, '^([0-9]{{1,9}})', 1) AS BIGINT) END)")


def given_dv(x: str) -> str:
    s = clean_id(x)
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]{{1,9}}-[0-9K]$') THEN right({s}, 1) END)"


def padded_body(x: str) -> str:
    s = f"regexp_replace(trim({x}), '\\.', '', 'g')"
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]{{1,18}}$') THEN CAST({s} AS BIGINT) END)"


def check_digit(b: str) -> str:
    terms = " + ".join(f"((({b}) // {10 ** i}) % 10) * {DIGIT_WEIGHTS[i % 6]}" for i in range(MAX_BODY_DIGITS))
    return f"(CASE WHEN ({b}) IS NOT NULL THEN substr('{CHECK_DIGITS}', CAST(({terms}) % 11 AS INTEGER) + 1, 1) END)"


def rut_text(b: str) -> str:
    return f"(CAST({b} AS VARCHAR) || '-' || {check_digit(b)})"


def key(x: str) -> str:
    return f"upper(rtrim({x}))"


def email(x: str) -> str:
    return f"lower(trim({x}))"


def is_set(x: str) -> str:
    return f"coalesce(({x}) <> 0, false)"


def int_date(x: str) -> str:
    return (f"(CASE WHEN ({x}) BETWEEN 10000101 AND 99991231 "
            f"THEN CAST(try_strptime(CAST(({x}) AS VARCHAR), '%Y%m%d') AS DATE) END)")


def snapshot(where: str = "TRUE") -> str:
    """One row per (Periodo, member) of ``members`` rows matching ``where`` (the tie rule of the snapshots)."""
    return f"""(
  SELECT Periodo, member_id, segment, PreAprobado, coalesce(PreAprobado <> 0, false) AS preapproved FROM (
    SELECT Periodo, CAST(Afiliado_Rut AS BIGINT) AS member_id, {key('Segmento')} AS segment, PreAprobado,
           row_number() OVER (PARTITION BY Periodo, Afiliado_Rut
                              ORDER BY PreAprobado DESC NULLS LAST, {key('Segmento')} ASC NULLS LAST) AS rn
    FROM members WHERE Afiliado_Rut IS NOT NULL AND ({where})
  ) WHERE rn = 1
)"""


def merged_contacts() -> str:
    """The keyed merge of contacts."""
    mid = member_id("gst_nom_rut")
    return f"""(
  SELECT gst_cmp_id, member_id, gst_canal, {rut_text('member_id')} AS gst_nom_rut, gst_fecha, gst_enviado,
         gst_recibido, gst_abierto, gst_click, gst_desuscrito FROM (
    SELECT gst_cmp_id, {mid} AS member_id, {key('trim(gst_canal)')} AS gst_canal, min(gst_fecha) AS gst_fecha,
           bool_or(gst_enviado) AS gst_enviado, CAST(max(gst_recibido) AS SMALLINT) AS gst_recibido,
           bool_or(gst_abierto) AS gst_abierto, bool_or(gst_click) AS gst_click, bool_or(gst_desuscrito) AS gst_desuscrito
    FROM contacts WHERE {mid} IS NOT NULL GROUP BY 1, 2, 3
  )
)"""


def cascade_sources(as_of: str, period_col: str | None = None) -> str:
    """Union of (member_id, source) of the four id-list sources."""
    return f"""(
  SELECT {padded_body('Afiliado_Rut')} AS member_id, 'deceased' AS source FROM deceased_members
    WHERE Fecha_Defuncion <= DATE '{as_of}'
  UNION ALL SELECT CAST(Afiliado_Rut AS BIGINT), 'on_leave' FROM members_on_leave
  UNION ALL SELECT {member_id('Afiliado_Rut')}, 'blacklist' FROM blacklist
  UNION ALL SELECT {member_id('d.Afiliado_Rut')}, 'leaving_employer'
    FROM member_directory d JOIN employer_disaffiliations e
      ON {member_id('d.Empresa_Rut')} = TRY_CAST(trim(e.Empresa_Rut) AS BIGINT)
    WHERE upper(trim(e.Estado)) IN ('DESAFILIADA', 'EN PROCESO')
)"""


def cascade(period: int, as_of: str) -> str:
    """apply_cascade's rows for one period as a subquery."""
    return f"""(
  WITH snap AS {snapshot(f'Periodo = {period}')},
  src AS (SELECT * FROM {cascade_sources(as_of)} WHERE member_id IS NOT NULL
          UNION ALL SELECT member_id, 'not_preapproved' FROM snap WHERE NOT preapproved),
  hits AS (
    SELECT s.member_id, f.Id_Filtro, f.Nombre_Filtro,
           row_number() OVER (PARTITION BY s.member_id ORDER BY f.Orden, f.Id_Filtro) AS rn
    FROM snap s JOIN src ON src.member_id = s.member_id
    JOIN cascade_filters f ON {key('f.Segmento')} = s.segment AND f.Fuente_Filtro = src.source
  )
  SELECT s.member_id, s.segment, h.Id_Filtro IS NULL AS eligible, h.Id_Filtro, h.Nombre_Filtro
  FROM snap s LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON h.member_id = s.member_id
)"""
