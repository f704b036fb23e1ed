"""Id reconciliation: normalized keys, check-digit audits, orphans and identity links."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.dates import decode_yyyymmdd, invalid_int_date, period_of
from campaign_lens.functions.ids import APPENDED_PATTERN, appended_digit_parts, check_digit, clean_id_text, given_check_digit, member_id_of, padded_body_id
from campaign_lens.functions.text import key_text, norm_email
from campaign_lens.session import checkpointed

# Text id columns split by the normalize rule, per table.
TEXT_ID_COLUMNS = (
    ("blacklist", "Afiliado_Rut"),
    ("member_directory", "Afiliado_Rut"),
    ("contacts", "gst_nom_rut"),
    ("mail_log", "ges_afiliado_rut"),
    ("placements", "eco_nom_rut"),
)


def normalize_ids(df: DataFrame, id_col: str, out: str = "member_id", dv_appended: bool = False) -> DataFrame:
    """Add the ``bigint`` join key ``out`` and the given ``check_digit`` of a text id column.

    With ``dv_appended``, a text without a hyphen ends in its check digit;
    otherwise all of it is the body. ``resolve_appended_digits`` tells for each
    text which of the two a member confirms.
    """
    body, digit = member_id_of(id_col), given_check_digit(id_col)
    if dv_appended:
        own_body, own_digit = appended_digit_parts(id_col)
        hyphen = F.contains(F.col(id_col), F.lit("-"))
        body, digit = F.when(hyphen, body).otherwise(own_body), F.when(hyphen, digit).otherwise(own_digit)
    return df.withColumn(out, body).withColumn("check_digit", digit)


def resolve_appended_digits(tables: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Whether ids without a hyphen end in a check digit, decided by which reading is a member.

    One row per table and distinct ``id_text`` (trimmed, upper-cased, without
    dots). ``bare`` reads all of it as the body; ``appended`` splits off the last
    character, and counts only if that is the body's check digit. The resolution
    names the only reading that is a member in any period, else ``ambiguous``
    (both are) or ``unknown``. Texts are counted first, so a hot id is one row in
    the joins, whose other side has each member once.
    """
    parts = [tables[table].select(F.lit(table).alias("table_name"), clean_id_text(col).alias("id_text"))
             for table, col in TEXT_ID_COLUMNS if table in tables]
    texts = reduce(DataFrame.unionByName, parts).where(F.col("id_text").rlike(APPENDED_PATTERN)).groupBy("table_name", "id_text").agg(
        F.count(F.lit(1)).alias("n_rows"))
    body, digit = appended_digit_parts("id_text")
    read = texts.withColumn("bare", member_id_of("id_text")).withColumn("appended", F.when(digit == check_digit(body), body))
    known = members.select(F.col("Afiliado_Rut").cast("bigint").alias("id")).where("id IS NOT NULL").distinct()
    for reading in ("bare", "appended"):
        found = known.select(F.col("id").alias(reading), F.lit(True).alias(f"{reading}_known"))
        read = read.join(found, reading, "left")
    bare, appended = F.col("bare_known").isNotNull(), F.col("appended_known").isNotNull()
    resolution = F.when(bare & appended, "ambiguous").when(bare, "bare").when(appended, "appended").otherwise("unknown")
    member = F.when(bare & ~appended, F.col("bare")).when(appended & ~bare, F.col("appended"))
    return read.select("table_name", "id_text", resolution.alias("resolution"), member.alias("member_id"), F.col("n_rows").cast("bigint"))


def with_resolved_ids(df: DataFrame, table: str, id_col: str, resolved: DataFrame) -> DataFrame:
    """``df`` with the ``member_id`` that ``resolve_appended_digits`` found for its ids.

    Only texts read with an appended digit change anything, so few rows of
    ``resolved`` are joined; all other ids keep their usual reading.
    """
    changed = resolved.where((F.col("table_name") == table) & (F.col("resolution") == "appended")).select(
        F.col("id_text").alias("_text"), F.col("member_id").alias("_found"))
    joined = df.withColumn("_text", clean_id_text(id_col)).join(changed, "_text", "left")
    return joined.select(*[c for c in df.columns if c != "member_id"], F.coalesce("_found", member_id_of(id_col)).alias("member_id"))


def id_spellings(df: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct raw id text (null once) with its key and row count."""
    return (
        df.groupBy(F.col(id_col).alias("raw_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "raw_id",
            member_id_of("raw_id").alias("member_id"),
            given_check_digit("raw_id").alias("check_digit"),
            F.col("n_rows").cast("bigint"),
        )
    )


def _status(body, digit):
    digit = F.upper(F.trim(digit))
    return (
        F.when(body.isNull(), "unparseable")
        .when(digit.isNull() | (digit == ""), "missing")
        .when(digit == check_digit(body), "valid")
        .otherwise("mismatch")
    )


def audit_check_digits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ids per table, column and check-digit status.

    Fixed-width ids (deceased members, employers) carry their digit in its own
    column; text ids are split by the normalize rule, and a text that is not a
    recognisable id is ``unparseable``. Null ids are skipped. Body and digit
    are projected first, so the id is parsed once per row and the status
    reads plain columns.
    """
    parts = []
    if "deceased_members" in tables:
        d = tables["deceased_members"].where(F.col("Afiliado_Rut").isNotNull())
        parts.append(d.select(F.lit("deceased_members").alias("table_name"), F.lit("Afiliado_Rut").alias("column_name"),
                              padded_body_id("Afiliado_Rut").alias("body"), F.col("Afiliado_Dv").alias("digit")))
    if "employer_disaffiliations" in tables:
        e = tables["employer_disaffiliations"].where(F.col("Empresa_Rut").isNotNull())
        parts.append(e.select(F.lit("employer_disaffiliations").alias("table_name"), F.lit("Empresa_Rut").alias("column_name"),
                              padded_body_id("Empresa_Rut").alias("body"), F.col("Empresa_Dv").alias("digit")))
    text_cols = list(TEXT_ID_COLUMNS) + [("placements", "eco_rut_ejecutivo")]
    for table, col in text_cols:
        if table not in tables:
            continue
        t = tables[table].where(F.col(col).isNotNull())
        parts.append(t.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                              member_id_of(col).alias("body"), given_check_digit(col).alias("digit")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return (
        allp.select("table_name", "column_name", _status(F.col("body"), F.col("digit")).alias("status"))
        .groupBy("table_name", "column_name", "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def decode_int_dates(campaigns: DataFrame) -> DataFrame:
    """Campaign run dates decoded from ``yyyyMMdd`` integers, with invalid flags and periods."""
    s, e = F.col("cmp_fecha_inicio"), F.col("cmp_fecha_termino")
    return campaigns.select(
        "cmp_id",
        decode_yyyymmdd(s).alias("start_date"),
        decode_yyyymmdd(e).alias("end_date"),
        invalid_int_date(s).alias("start_invalid"),
        invalid_int_date(e).alias("end_invalid"),
        period_of(decode_yyyymmdd(s)).alias("start_period"),
        period_of(decode_yyyymmdd(e)).alias("end_period"),
    )


def find_orphans(child: DataFrame, child_key, parent: DataFrame, parent_key, child_name: str, parent_name: str) -> DataFrame:
    """Non-null child keys with no parent row, with the child rows holding each."""
    c = child.select(child_key.alias("orphan_key") if not isinstance(child_key, str) else F.col(child_key).cast("bigint").alias("orphan_key"))
    p = parent.select(parent_key.alias("orphan_key") if not isinstance(parent_key, str) else F.col(parent_key).cast("bigint").alias("orphan_key"))
    return (
        c.where(F.col("orphan_key").isNotNull())
        .groupBy("orphan_key")  # before the join, so a hot key is one row there
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .join(p.where(F.col("orphan_key").isNotNull()), "orphan_key", "left_anti")
        .select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"), F.col("orphan_key").cast("bigint"), "n_rows")
    )


def standard_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphans along the implied links: campaign ids to campaigns, member lists to members."""
    camp, mem = tables["campaigns"], tables["members"]
    links = [
        find_orphans(tables["contacts"], "gst_cmp_id", camp, "cmp_id", "contacts.gst_cmp_id", "campaigns.cmp_id"),
        find_orphans(tables["placements"], "eco_cmp_id", camp, "cmp_id", "placements.eco_cmp_id", "campaigns.cmp_id"),
        find_orphans(tables["blacklist"], "Camp_Id", camp, "cmp_id", "blacklist.Camp_Id", "campaigns.cmp_id"),
        find_orphans(tables["members_on_leave"], "Afiliado_Rut", mem, "Afiliado_Rut",
                     "members_on_leave.Afiliado_Rut", "members.Afiliado_Rut"),
        find_orphans(tables["deceased_members"], padded_body_id("Afiliado_Rut"), mem, "Afiliado_Rut",
                     "deceased_members.Afiliado_Rut", "members.Afiliado_Rut"),
    ]
    out = links[0]
    for x in links[1:]:
        out = out.unionByName(x)
    return out


def member_id_crosswalk(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw member id spelling mapped to its key, with check-digit conflicts.

    Spellings are first reduced to distinct (key, table, raw text, digit)
    tuples, so the per-key aggregate sees each spelling once however many rows
    repeat it.
    """
    parts = []
    for table, col in TEXT_ID_COLUMNS:
        if table in tables:
            t = tables[table]
            parts.append(t.select(member_id_of(col).alias("member_id"), F.lit(table).alias("table_name"),
                                  F.col(col).alias("raw_id"), given_check_digit(col).alias("given_dv")))
    if "deceased_members" in tables:
        d = tables["deceased_members"]
        dv = F.upper(F.trim("Afiliado_Dv"))
        parts.append(d.select(padded_body_id("Afiliado_Rut").alias("member_id"), F.lit("deceased_members").alias("table_name"),
                              F.col("Afiliado_Rut").alias("raw_id"), F.when(dv != "", dv).alias("given_dv")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    distinct = allp.where(F.col("member_id").isNotNull()).distinct()
    agg = distinct.groupBy("member_id").agg(
        F.count_distinct("raw_id").alias("n_spellings"),
        F.array_sort(F.collect_set("table_name")).alias("tables"),
        F.collect_set("given_dv").alias("given"),
    )
    computed = check_digit("member_id")
    return agg.select(
        "member_id",
        computed.alias("computed_dv"),
        F.col("n_spellings").cast("bigint"),
        "tables",
        F.exists("given", lambda g: g != computed).alias("dv_conflict"),
    )


def id_key_collisions(df: DataFrame, table_name: str, cmp_col: str, rut_col: str, channel_col: str) -> DataFrame:
    """Keys distinct as text but equal after id and channel normalization."""
    k = df.select(
        F.col(cmp_col).alias("cmp_id"),
        member_id_of(rut_col).alias("member_id"),
        key_text(F.trim(channel_col)).alias("channel"),
        F.struct(F.col(rut_col).alias("r"), F.col(channel_col).alias("c")).alias("raw"),
    ).where(F.col("member_id").isNotNull())
    agg = k.groupBy("cmp_id", "member_id", "channel").agg(
        F.count_distinct("raw").alias("n_spellings"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.where(F.col("n_spellings") > 1).select(
        F.lit(table_name).alias("table_name"), "cmp_id", "member_id", "channel",
        F.col("n_spellings").cast("bigint"), F.col("n_rows").cast("bigint"),
    )


def email_identity_clusters(directory: DataFrame) -> DataFrame:
    """Connected components of members linked by shared e-mail addresses.

    The graph stays bipartite (member - address), so an address shared by many
    members costs one edge per member, never one per pair. Labels (the smallest
    member id reached) are propagated by two partial aggregates per round:
    addresses. Each round then jumps once more: a member takes the label of
    its new label (pointer jumping), so a long chain collapses in far fewer
    rounds than its length. Labels only fall, always to a member of the same
    component, so the fixed point is still each component's smallest id. Each
    round's labels are checkpointed to cut the lineage, and the loop stops when
    no label changes.
    """
    edges = checkpointed(
        directory.select(member_id_of("Afiliado_Rut").alias("member_id"), norm_email("Email").alias("email"))
        .where(F.col("member_id").isNotNull() & F.col("email").isNotNull())
        .distinct()
    )
    labels = checkpointed(edges.select("member_id").distinct().withColumn("label", F.col("member_id")))
    while True:
        email_label = edges.join(labels, "member_id").groupBy("email").agg(F.min("label").alias("elabel"))
        proposed = edges.join(email_label, "email").groupBy("member_id").agg(F.min("elabel").alias("plabel"))
        step = labels.join(proposed, "member_id", "left").select(
            "member_id", F.col("label").alias("label_old"), F.least("label", F.coalesce("plabel", "label")).alias("step"))
        # The hop reads the previous round's labels; its key is unique on that side, and
        # adaptive execution splits a large component's hot ``step`` key on the other.
        hop = labels.select(F.col("member_id").alias("step"), F.col("label").alias("hop"))
        new = checkpointed(
            step.join(hop, "step", "left").select(
                "member_id", F.least("step", F.coalesce("hop", "step")).alias("label"), "label_old")
        )
        changed = new.where(F.col("label") != F.col("label_old")).limit(1).count()
        labels = new.drop("label_old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select("member_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))
    )
