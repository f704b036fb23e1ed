"""Declared table contracts of the campaign database.

Each contract lists the columns in declared order with their declared SQL type,
the Spark type they load as, nullability, the primary key and the identity
column. Bounded text types carry their length: ``varchar(n)`` and
``nvarchar(n)`` bound the value, ``nchar(n)`` is fixed width, ``max`` is
unbounded. The ``n`` types count UTF-16 code units.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

_TEXT_TYPE = re.compile(r"^(n?var)?(n?char)\((\d+|max)\)$")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    sql_type: str
    nullable: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return spark_type_of(self.sql_type)

    @property
    def is_text(self) -> bool:
        return "char" in self.sql_type

    @property
    def bound(self) -> int | None:
        """Declared length, or None for unbounded and non-text columns."""
        m = re.search(r"\((\d+)\)$", self.sql_type)
        return int(m.group(1)) if (m and self.is_text) else None

    @property
    def fixed_width(self) -> bool:
        """``char(n)`` / ``nchar(n)``: blank-padded to its width."""
        return self.sql_type.startswith(("char(", "nchar("))

    @property
    def utf16(self) -> bool:
        """National types count UTF-16 code units."""
        return self.sql_type.startswith("n")


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    identity: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        # Stored files accept nulls anywhere, so the read schema is nullable;
        # required columns are checked by the quality operators instead.
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def bounded(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.bound is not None]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def spark_type_of(sql_type: str) -> T.DataType:
    t = sql_type.lower()
    if t == "bigint":
        return T.LongType()
    if t == "int":
        return T.IntegerType()
    if t == "smallint":
        return T.ShortType()
    if t == "bit":
        return T.BooleanType()
    if t == "date":
        return T.DateType()
    if t == "datetime":
        return T.TimestampNTZType()
    m = re.match(r"^decimal\((\d+),\s*(\d+)\)$", t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if _TEXT_TYPE.match(t) or t == "text":
        return T.StringType()
    raise ValueError(f"unsupported declared type {sql_type}")


def _c(name: str, sql_type: str, nullable: bool = True) -> ColumnSpec:
    return ColumnSpec(name, sql_type, nullable)


MEMBERS = TableContract(
    "members",
    (
        _c("Periodo", "int", False),
        _c("Afiliado_Rut", "int"),
        _c("Segmento", "varchar(50)"),
        _c("PreAprobado", "int"),
    ),
)

MEMBERS_ON_LEAVE = TableContract(
    "members_on_leave",
    (_c("Afiliado_Rut", "decimal(9,0)", False),),
)

DECEASED_MEMBERS = TableContract(
    "deceased_members",
    (
        _c("Afiliado_Rut", "nchar(15)", False),
        _c("Afiliado_Dv", "nchar(1)", False),
        _c("Fecha_Defuncion", "date", False),
    ),
)

BLACKLIST = TableContract(
    "blacklist",
    (
        _c("Afiliado_Rut", "varchar(20)"),
        _c("Camp_Id", "int"),
        _c("Nomina_Id", "int"),
        _c("Email", "varchar(100)"),
    ),
)

EMPLOYER_DISAFFILIATIONS = TableContract(
    "employer_disaffiliations",
    (
        _c("Empresa_Rut", "nchar(15)", False),
        _c("Empresa_Dv", "nchar(1)"),
        _c("Empresa_Nombre", "nvarchar(500)"),
        _c("Estado", "nvarchar(100)", False),
    ),
    key=("Empresa_Rut",),
)

# Links members to employers and e-mail addresses; it has no bounds and no key.
MEMBER_DIRECTORY = TableContract(
    "member_directory",
    (
        _c("Afiliado_Rut", "text", False),
        _c("Empresa_Rut", "text"),
        _c("Email", "text"),
        _c("Fecha_Actualizacion", "datetime", False),
    ),
)

CAMPAIGNS = TableContract(
    "campaigns",
    (
        _c("cmp_id", "bigint", False),
        _c("cmp_nombre", "varchar(500)"),
        _c("cmp_concepto", "varchar(500)"),
        _c("cmp_fecha_inicio", "bigint"),
        _c("cmp_fecha_termino", "bigint"),
        _c("cmp_canal_sms", "int"),
        _c("cmp_canal_mail", "int"),
        _c("cmp_canal_call", "int"),
        _c("cmp_observacion", "varchar(500)"),
        _c("cmp_sub_concepto", "varchar(500)"),
        _c("cmp_cant_nomina", "bigint"),
    ),
    key=("cmp_id",),
    identity="cmp_id",
)

CHANNELS = TableContract(
    "channels",
    (_c("can_id", "int", False), _c("can_nombre", "varchar(255)")),
    key=("can_id",),
)

CASCADE_FILTERS = TableContract(
    "cascade_filters",
    (
        _c("Id_Filtro", "bigint", False),
        _c("Nombre_Filtro", "varchar(255)", False),
        _c("Segmento", "varchar(50)", False),
        _c("Fuente_Filtro", "varchar(500)"),
        _c("Orden", "bigint", False),
    ),
    key=("Id_Filtro",),
    identity="Id_Filtro",
)

VALIDATION_RULES = TableContract(
    "validation_rules",
    (
        _c("Codigo", "varchar(10)"),
        _c("Descripcion", "varchar(max)"),
        _c("Consulta", "nvarchar(max)"),
    ),
)

VALIDATION_ERRORS = TableContract(
    "validation_errors",
    (
        _c("Periodo", "int"),
        _c("FechaEjecucion", "datetime"),
        _c("Descripcion", "varchar(max)"),
    ),
)

CONTACTS = TableContract(
    "contacts",
    (
        _c("gst_cmp_id", "bigint", False),
        _c("gst_nom_rut", "varchar(10)", False),
        _c("gst_canal", "varchar(5)", False),
        _c("gst_fecha", "datetime"),
        _c("gst_enviado", "bit"),
        _c("gst_recibido", "smallint"),
        _c("gst_abierto", "bit"),
        _c("gst_click", "bit"),
        _c("gst_desuscrito", "bit"),
    ),
    key=("gst_cmp_id", "gst_nom_rut", "gst_canal"),
)

MAIL_LOG = TableContract(
    "mail_log",
    (
        _c("ges_nomina", "int", False),
        _c("ges_afiliado_rut", "varchar(20)"),
        _c("ges_fecha_accion", "int"),
        _c("ges_abierto", "int"),
        _c("ges_desuscrito", "int"),
        _c("ges_rebotado", "int"),
        _c("ges_click", "int"),
        _c("ges_envio", "int"),
        _c("ges_fecha_envio", "date"),
    ),
)

PLACEMENTS = TableContract(
    "placements",
    (
        _c("eco_cmp_id", "bigint", False),
        _c("eco_nom_rut", "varchar(10)", False),
        _c("eco_canal", "varchar(5)", False),
        _c("eco_fecha_colocacion", "datetime"),
        _c("eco_fecha_desembolso", "datetime"),
        _c("eco_monto_credito_neto", "decimal(15,2)"),
        _c("eco_monto_credito_bruto", "decimal(15,2)"),
        _c("eco_plazo", "int"),
        _c("eco_tasa", "decimal(15,2)"),
        _c("eco_nombre_ejecutivo", "varchar(500)"),
        _c("eco_rut_ejecutivo", "varchar(10)"),
        _c("eco_oficina_colocacion", "varchar(500)"),
    ),
    key=("eco_cmp_id", "eco_nom_rut", "eco_canal"),
)

# Members' finances on one day. It has no bounded columns.
CREDIT_PROFILES = TableContract(
    "credit_profiles",
    (
        _c("Afiliado_Rut", "bigint", False),
        _c("Renta_Mensual", "bigint"),
        _c("Deuda_Vigente", "bigint"),
        _c("Consultas_Credito", "int"),
        _c("Situacion_Laboral", "text"),
    ),
)

CONTRACTS: dict[str, TableContract] = {
    t.name: t
    for t in (
        MEMBERS,
        MEMBERS_ON_LEAVE,
        DECEASED_MEMBERS,
        BLACKLIST,
        EMPLOYER_DISAFFILIATIONS,
        MEMBER_DIRECTORY,
        CAMPAIGNS,
        CHANNELS,
        CASCADE_FILTERS,
        VALIDATION_RULES,
        VALIDATION_ERRORS,
        CONTACTS,
        MAIL_LOG,
        PLACEMENTS,
        CREDIT_PROFILES,
    )
}

# The twelve tables a raw extract of the database holds.
RAW_TABLES = (
    "members",
    "members_on_leave",
    "deceased_members",
    "blacklist",
    "employer_disaffiliations",
    "member_directory",
    "campaigns",
    "cascade_filters",
    "validation_rules",
    "contacts",
    "mail_log",
    "placements",
)

# The tables whose primary key is declared (channels has one too, but no extract).
KEYED_TABLES = ("campaigns", "cascade_filters", "employer_disaffiliations", "contacts", "placements")

# Channel lookup: can_id and name, as the channels table stores them.
CHANNEL_IDS = {"SMS": 1, "MAIL": 2, "CALL": 3}

# Campaign flag column of each channel.
CHANNEL_FLAGS = {"SMS": "cmp_canal_sms", "MAIL": "cmp_canal_mail", "CALL": "cmp_canal_call"}
