"""Data-quality jobs over the raw extract: types, lengths, nulls, keys, ids and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import keys as K
from campaign_lens.operators import quality as Q
from campaign_lens.sources.contracts import CONTRACTS, KEYED_TABLES, RAW_TABLES
from campaign_lens.sources.scan import load_table, load_tables
from campaign_lens.plans import sqltext as _q

LENGTH_TABLES = ("members", "deceased_members", "blacklist", "employer_disaffiliations", "campaigns",
                 "cascade_filters", "validation_rules", "contacts", "mail_log", "placements")
NOT_NULL_TABLES = ("members", "members_on_leave", "deceased_members", "employer_disaffiliations", "member_directory",
                   "campaigns", "cascade_filters", "contacts", "mail_log", "placements")
AUDIT_TABLES = ("deceased_members", "employer_disaffiliations", "blacklist", "member_directory", "contacts", "mail_log", "placements")
CROSSWALK_TABLES = ("blacklist", "member_directory", "contacts", "mail_log", "placements", "deceased_members")
ORPHAN_TABLES = ("contacts", "placements", "blacklist", "campaigns", "members_on_leave", "deceased_members", "members")


def typed_scan_job(spark: SparkSession, base_dir: str, table: str = "contacts") -> DataFrame:
    """The table as stored, under its declared columns and types."""
    return load_table(spark, base_dir, table)


def conform_types_job(spark: SparkSession, text_table: DataFrame, table: str = "placements") -> DataFrame:
    """Cast a text-typed copy of ``table`` back to its declared types, listing failures per row."""
    return Q.conform_types(text_table, CONTRACTS[table])


def check_lengths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bounded text value over its declared length, with its row count."""
    return Q.check_lengths(load_tables(spark, base_dir, LENGTH_TABLES))


def pad_fixed_char_job(spark: SparkSession, base_dir: str, table: str = "contacts") -> DataFrame:
    """The table with the declared padding rules applied to its bounded text."""
    return Q.pad_fixed_char(load_table(spark, base_dir, table), CONTRACTS[table])


def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per required column of every table."""
    return Q.check_not_null(load_tables(spark, base_dir, NOT_NULL_TABLES))


def check_primary_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated declared keys of the keyed tables."""
    return Q.check_primary_key(load_tables(spark, base_dir, KEYED_TABLES))


def data_quality_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and longest text of every column of the twelve tables."""
    return Q.data_quality_profile(load_tables(spark, base_dir, RAW_TABLES))


def normalize_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct mail-log id spelling with its normalized key and row count."""
    return K.id_spellings(load_table(spark, base_dir, "mail_log"), "ges_afiliado_rut")


def audit_check_digits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-digit status counts of every id column of the exclusion lists and activity tables."""
    return K.audit_check_digits(load_tables(spark, base_dir, AUDIT_TABLES))


def decode_int_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign run dates decoded, with invalid flags and periods."""
    return K.decode_int_dates(load_table(spark, base_dir, "campaigns"))


def find_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child keys without parents along the implied links."""
    return K.standard_orphans(load_tables(spark, base_dir, ORPHAN_TABLES))


def member_id_crosswalk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw id spellings per normalized member id, with check-digit conflicts."""
    return K.member_id_crosswalk(load_tables(spark, base_dir, CROSSWALK_TABLES))


def id_key_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact and loan keys that collide after normalization."""
    t = load_tables(spark, base_dir, ("contacts", "placements"))
    return K.id_key_collisions(t["contacts"], "contacts", "gst_cmp_id", "gst_nom_rut", "gst_canal").unionByName(
        K.id_key_collisions(t["placements"], "placements", "eco_cmp_id", "eco_nom_rut", "eco_canal"))


def email_identity_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of members connected through shared e-mail addresses."""
    return K.email_identity_clusters(load_table(spark, base_dir, "member_directory"))


def resolve_appended_check_digits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ids written without a hyphen end in a check digit, by the members they name."""
    t = load_tables(spark, base_dir, [name for name, _ in K.TEXT_ID_COLUMNS])
    return K.resolve_appended_digits(t, load_table(spark, base_dir, "members"))


# --- reference SQL (DuckDB) of the data-quality reports -----------------------------------------


TYPED_SCAN_SQL = """
SELECT gst_cmp_id, gst_nom_rut, gst_canal, gst_fecha, gst_enviado, gst_recibido, gst_abierto, gst_click, gst_desuscrito
FROM contacts
"""

PAD_FIXED_CHAR_SQL = """
SELECT gst_cmp_id,
  CASE WHEN length(gst_nom_rut) <= 10 THEN gst_nom_rut WHEN length(rtrim(gst_nom_rut)) >= 10 THEN rtrim(gst_nom_rut)
       ELSE substr(gst_nom_rut, 1, 10) END AS gst_nom_rut,
  CASE WHEN length(gst_canal) <= 5 THEN gst_canal WHEN length(rtrim(gst_canal)) >= 5 THEN rtrim(gst_canal)
       ELSE substr(gst_canal, 1, 5) END AS gst_canal,
  gst_fecha, gst_enviado, gst_recibido, gst_abierto, gst_click, gst_desuscrito
FROM contacts
"""

NORMALIZE_IDS_SQL = f"""
SELECT ges_afiliado_rut AS raw_id, {_q.member_id('ges_afiliado_rut')} AS member_id, {_q.given_dv('ges_afiliado_rut')} AS check_digit,
       count(*) AS n_rows
FROM mail_log GROUP BY ges_afiliado_rut
"""


def _audit(table: str, column: str, body: str, digit: str) -> str:
    d = f"upper(trim({digit}))"
    status = (f"CASE WHEN {body} IS NULL THEN 'unparseable' WHEN {d} IS NULL OR {d} = '' THEN 'missing' "
              f"WHEN {d} = {_q.check_digit(body)} THEN 'valid' ELSE 'mismatch' END")
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, {status} AS status FROM {table} WHERE {column} IS NOT NULL"


AUDIT_CHECK_DIGITS_SQL = "SELECT table_name, column_name, status, count(*) AS n_rows FROM (\n" + "\nUNION ALL\n".join([
    _audit("deceased_members", "Afiliado_Rut", _q.padded_body("Afiliado_Rut"), "Afiliado_Dv"),
    _audit("employer_disaffiliations", "Empresa_Rut", _q.padded_body("Empresa_Rut"), "Empresa_Dv"),
    *[_audit(t, c, _q.member_id(c), _q.given_dv(c)) for t, c in (
        ("blacklist", "Afiliado_Rut"), ("member_directory", "Afiliado_Rut"), ("contacts", "gst_nom_rut"),
        ("mail_log", "ges_afiliado_rut"), ("placements", "eco_nom_rut"), ("placements", "eco_rut_ejecutivo"))],
]) + "\n) GROUP BY 1, 2, 3"

DECODE_INT_DATES_SQL = f"""
SELECT cmp_id, {_q.int_date('cmp_fecha_inicio')} AS start_date, {_q.int_date('cmp_fecha_termino')} AS end_date,
       cmp_fecha_inicio IS NOT NULL AND {_q.int_date('cmp_fecha_inicio')} IS NULL AS start_invalid,
       cmp_fecha_termino IS NOT NULL AND {_q.int_date('cmp_fecha_termino')} IS NULL AS end_invalid,
       CAST(year({_q.int_date('cmp_fecha_inicio')}) * 100 + month({_q.int_date('cmp_fecha_inicio')}) AS INTEGER) AS start_period,
       CAST(year({_q.int_date('cmp_fecha_termino')}) * 100 + month({_q.int_date('cmp_fecha_termino')}) AS INTEGER) AS end_period
FROM campaigns
"""


def _orphans(child: str, expr: str, parent: str, pexpr: str, table: str, ptable: str) -> str:
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, CAST(k AS BIGINT) AS orphan_key, count(*) AS n_rows "
            f"FROM (SELECT {expr} AS k FROM {table}) WHERE k IS NOT NULL AND k NOT IN "
            f"(SELECT {pexpr} FROM {ptable} WHERE {pexpr} IS NOT NULL) GROUP BY k")


FIND_ORPHANS_SQL = "\nUNION ALL\n".join([
    _orphans("contacts.gst_cmp_id", "gst_cmp_id", "campaigns.cmp_id", "cmp_id", "contacts", "campaigns"),
    _orphans("placements.eco_cmp_id", "eco_cmp_id", "campaigns.cmp_id", "cmp_id", "placements", "campaigns"),
    _orphans("blacklist.Camp_Id", "Camp_Id", "campaigns.cmp_id", "cmp_id", "blacklist", "campaigns"),
    _orphans("members_on_leave.Afiliado_Rut", "CAST(Afiliado_Rut AS BIGINT)", "members.Afiliado_Rut",
             "CAST(Afiliado_Rut AS BIGINT)", "members_on_leave", "members"),
    _orphans("deceased_members.Afiliado_Rut", _q.padded_body("Afiliado_Rut"), "members.Afiliado_Rut",
             "CAST(Afiliado_Rut AS BIGINT)", "deceased_members", "members"),
])

_REQUIRED = (
    ("members", ("Periodo",)), ("members_on_leave", ("Afiliado_Rut",)),
    ("deceased_members", ("Afiliado_Rut", "Afiliado_Dv", "Fecha_Defuncion")),
    ("employer_disaffiliations", ("Empresa_Rut", "Estado")), ("member_directory", ("Afiliado_Rut", "Fecha_Actualizacion")),
    ("campaigns", ("cmp_id",)), ("cascade_filters", ("Id_Filtro", "Nombre_Filtro", "Segmento", "Orden")),
    ("contacts", ("gst_cmp_id", "gst_nom_rut", "gst_canal")), ("mail_log", ("ges_nomina",)),
    ("placements", ("eco_cmp_id", "eco_nom_rut", "eco_canal")),
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_nulls FROM {t}"
    for t, cols in _REQUIRED for c in cols)

_KEYS = (
    ("campaigns", ("cmp_id",), ()), ("cascade_filters", ("Id_Filtro",), ()),
    ("employer_disaffiliations", ("Empresa_Rut",), ("Empresa_Rut",)),
    ("contacts", ("gst_cmp_id", "gst_nom_rut", "gst_canal"), ("gst_nom_rut", "gst_canal")),
    ("placements", ("eco_cmp_id", "eco_nom_rut", "eco_canal"), ("eco_nom_rut", "eco_canal")),
)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, k AS key_text, count(*) AS n_rows FROM (SELECT "
    + " || '|' || ".join(f"coalesce({_q.key(c) if c in text else f'CAST({c} AS VARCHAR)'}, '')" for c in cols)
    + f" AS k FROM {t}) GROUP BY k HAVING count(*) > 1"
    for t, cols, text in _KEYS)

_BOUNDED = (
    ("members", "Segmento", 50, False), ("deceased_members", "Afiliado_Rut", 15, True), ("deceased_members", "Afiliado_Dv", 1, True),
    ("blacklist", "Afiliado_Rut", 20, False), ("blacklist", "Email", 100, False),
    ("employer_disaffiliations", "Empresa_Rut", 15, True), ("employer_disaffiliations", "Empresa_Dv", 1, True),
    ("employer_disaffiliations", "Empresa_Nombre", 500, True), ("employer_disaffiliations", "Estado", 100, True),
    ("campaigns", "cmp_nombre", 500, False), ("campaigns", "cmp_concepto", 500, False),
    ("campaigns", "cmp_observacion", 500, False), ("campaigns", "cmp_sub_concepto", 500, False),
    ("cascade_filters", "Nombre_Filtro", 255, False), ("cascade_filters", "Segmento", 50, False),
    ("cascade_filters", "Fuente_Filtro", 500, False), ("validation_rules", "Codigo", 10, False),
    ("contacts", "gst_nom_rut", 10, False), ("contacts", "gst_canal", 5, False), ("mail_log", "ges_afiliado_rut", 20, False),
    ("placements", "eco_nom_rut", 10, False), ("placements", "eco_canal", 5, False),
    ("placements", "eco_nombre_ejecutivo", 500, False), ("placements", "eco_rut_ejecutivo", 10, False),
    ("placements", "eco_oficina_colocacion", 500, False),
)


def _length(col: str, utf16: bool) -> str:
    # UTF-16 units: characters plus one more for each character outside the basic plane.
    if utf16:
        return f"CAST(length(rtrim({col})) + length(regexp_replace(rtrim({col}), '[\\x{{0000}}-\\x{{FFFF}}]', '', 'g')) AS INTEGER)"
    return f"CAST(length(rtrim({col})) AS INTEGER)"


CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, {_length(c, u)} AS length, {b} AS bound, count(*) AS n_rows "
    f"FROM {t} WHERE {_length(c, u)} > {b} GROUP BY {c}"
    for t, c, b, u in _BOUNDED)

ID_KEY_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {cmp} AS cmp_id, {_q.member_id(rut)} AS member_id, {_q.key(f'trim({ch})')} AS channel, "
    f"count(DISTINCT ({rut}, {ch})) AS n_spellings, count(*) AS n_rows FROM {t} WHERE {_q.member_id(rut)} IS NOT NULL "
    f"GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT ({rut}, {ch})) > 1"
    for t, cmp, rut, ch in (("contacts", "gst_cmp_id", "gst_nom_rut", "gst_canal"),
                            ("placements", "eco_cmp_id", "eco_nom_rut", "eco_canal")))

MEMBER_ID_CROSSWALK_SQL = f"""
WITH s AS (
  {" UNION ALL ".join(f"SELECT {_q.member_id(c)} AS member_id, '{t}' AS t, {c} AS raw, {_q.given_dv(c)} AS dv FROM {t}"
                       for t, c in (("blacklist", "Afiliado_Rut"), ("member_directory", "Afiliado_Rut"), ("contacts", "gst_nom_rut"),
                                    ("mail_log", "ges_afiliado_rut"), ("placements", "eco_nom_rut")))}
  UNION ALL SELECT {_q.padded_body('Afiliado_Rut')}, 'deceased_members', Afiliado_Rut, nullif(upper(trim(Afiliado_Dv)), '')
  FROM deceased_members
)
SELECT member_id, {_q.check_digit('member_id')} AS computed_dv, count(DISTINCT raw) AS n_spellings,
       list_sort(list_distinct(list(t))) AS tables,
       coalesce(bool_or(dv IS NOT NULL AND dv <> {_q.check_digit('member_id')}), false) AS dv_conflict
FROM s WHERE member_id IS NOT NULL GROUP BY member_id
"""

_HYPHENLESS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {_q.clean_id(col)} AS id_text FROM {table}" for table, col in K.TEXT_ID_COLUMNS)

RESOLVE_APPENDED_CHECK_DIGITS_SQL = f"""
WITH t AS (SELECT table_name, id_text, count(*) AS n_rows FROM ({_HYPHENLESS})
           WHERE regexp_full_match(id_text, '[0-9]{{1,9}}[0-9K]') GROUP BY 1, 2),
r AS (SELECT *, TRY_CAST(left(id_text, length(id_text) - 1) AS BIGINT) AS body,
             CASE WHEN length(id_text) <= 9 THEN TRY_CAST(id_text AS BIGINT) END AS bare FROM t),
k AS (SELECT *, bare IN (SELECT Afiliado_Rut FROM members WHERE Afiliado_Rut IS NOT NULL) AS bare_known,
             right(id_text, 1) = {_q.check_digit('body')} AND body IN (SELECT Afiliado_Rut FROM members WHERE Afiliado_Rut IS NOT NULL)
               AS appended_known FROM r)
SELECT table_name, id_text,
       CASE WHEN coalesce(bare_known, false) AND appended_known THEN 'ambiguous' WHEN bare_known THEN 'bare'
            WHEN appended_known THEN 'appended' ELSE 'unknown' END AS resolution,
       CASE WHEN coalesce(bare_known, false) AND NOT appended_known THEN bare
            WHEN appended_known AND NOT coalesce(bare_known, false) THEN body END AS member_id, n_rows
FROM k
"""
