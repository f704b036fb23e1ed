"""Copies of member tables in which keyed tokens stand for people.

A token is the HMAC-SHA256 of the normalized value under a secret. Equal people have
equal tokens in every table, and nobody can test guesses without the secret. Spark's
plans, and so its event logs, hold keys derived from the secret: keep them as private.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of
from campaign_lens.functions.text import norm_email
from campaign_lens.operators.executives import name_key

# The member id of each table.
MEMBER_COLUMNS = {
    "members": "Afiliado_Rut", "members_on_leave": "Afiliado_Rut", "deceased_members": "Afiliado_Rut", "blacklist": "Afiliado_Rut",
    "member_directory": "Afiliado_Rut", "contacts": "gst_nom_rut", "mail_log": "ges_afiliado_rut", "placements": "eco_nom_rut",
    "credit_profiles": "Afiliado_Rut",
}
# A member's check digit in a column of its own.
DIGIT_COLUMNS = ("Afiliado_Dv",)


def keyed_token(secret: bytes, kind: str, value: Column) -> Column:
    """HMAC-SHA256 of ``kind:value`` as hex text; null stays null."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)
    message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), message), 256))), 256)


def pseudonymized(df: DataFrame, table: str, secret: bytes) -> DataFrame:
    """``df`` with ``member_token`` in place of the member id, and tokens for e-mails and executives.

    All rows stay. An id that cannot be read, like a null one, has a null token; an
    executive's unreadable id still gets one, from its text.
    """
    own = MEMBER_COLUMNS[table]
    text = dict(df.dtypes)[own] == "string"
    member = member_id_of(own) if text else F.col(own).cast("bigint")
    executive = F.coalesce(member_id_of("eco_rut_ejecutivo").cast("string"), F.upper(F.trim("eco_rut_ejecutivo"))) if table == "placements" else None
    replaced = {own: keyed_token(secret, "member", member.cast("string")).alias("member_token")}
    if "Email" in df.columns:
        replaced["Email"] = keyed_token(secret, "email", norm_email("Email")).alias("Email")
    if executive is not None:
        replaced["eco_rut_ejecutivo"] = keyed_token(secret, "executive", executive).alias("eco_rut_ejecutivo")
        replaced["eco_nombre_ejecutivo"] = keyed_token(secret, "name", name_key("eco_nombre_ejecutivo")).alias("eco_nombre_ejecutivo")
    return df.select(*[replaced.get(c, F.col(c)) for c in df.columns if c not in DIGIT_COLUMNS])
