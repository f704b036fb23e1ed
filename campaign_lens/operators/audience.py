"""Audience selection: period snapshots, exclusion lists and the filter cascade.

A cascade is a segment's ordered list of exclusion filters. Each filter names a
source (a list of member ids); a member is charged to the first filter, in
``(Orden, Id_Filtro)`` order, whose source holds it. Sources are joined to the
audience as one tagged union, so the number of joins does not grow with the
number of filters, and the first hit is a partial aggregate (``min`` of a
struct), so a hot member never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lens.functions.dates import month_index, period_first_day, period_last_day, period_of_month_index
from campaign_lens.functions.ids import member_id_of, padded_body_id, rut_text
from campaign_lens.functions.text import is_set, key_text, norm_email
from campaign_lens.session import checkpointed

SNAPSHOT_COLUMNS = ["Periodo", "member_id", "segment", "PreAprobado", "preapproved"]

# Leaving states of an employer (its Estado, trimmed and upper-cased).
LEAVING_STATES = ("DESAFILIADA", "EN PROCESO")

# The exclusion sources a cascade filter may name.
SOURCE_NAMES = ("blacklist", "deceased", "leaving_employer", "not_preapproved", "on_leave")


# --- snapshots ---------------------------------------------------------------------------

def snapshot_rows(members: DataFrame, period: int | None = None) -> DataFrame:
    """One row per (Periodo, member) over whatever periods ``members`` holds.

    Null ids are dropped. Among a member's rows of a period the row with the
    highest ``PreAprobado`` wins (nulls last), then the smallest segment (nulls
    last). The choice is an aggregate of a struct, so it is combined map-side.
    With ``period`` given, ``members`` holds that period only and the result is
    keyed (and partitioned) on ``member_id`` alone, which is what every later
    join of a single snapshot uses.
    """
    seg = key_text("Segmento")
    pre = F.col("PreAprobado")
    rank_key = F.struct(
        pre.isNull().alias("pre_null"),
        (-pre.cast("bigint")).alias("neg_pre"),
        seg.isNull().alias("seg_null"),
        seg.alias("segment"),
        pre.alias("PreAprobado"),
    )
    rows = members.where(F.col("Afiliado_Rut").isNotNull()).select(
        "Periodo", F.col("Afiliado_Rut").cast("bigint").alias("member_id"), rank_key.alias("k"))
    if period is None:
        best = rows.groupBy("Periodo", "member_id").agg(F.min("k").alias("k"))
        periodo = F.col("Periodo").cast("int")
    else:
        best = rows.groupBy("member_id").agg(F.min("k").alias("k"))
        periodo = F.lit(int(period)).cast("int")
    return best.select(
        periodo.alias("Periodo"),
        "member_id",
        F.col("k.segment").alias("segment"),
        F.col("k.PreAprobado").alias("PreAprobado"),
        is_set(F.col("k.PreAprobado")).alias("preapproved"),
    )


def member_snapshot(members: DataFrame, period: int, segments=None) -> DataFrame:
    """One row per member of ``period`` (see :func:`snapshot_rows`).

    The period filter is pushed to the scan; ``segments`` optionally keeps only
    some normalized segments.
    """
    snap = snapshot_rows(members.where(F.col("Periodo") == F.lit(period)), period)
    if segments is not None:
        snap = snap.where(F.col("segment").isin([s.strip().upper() for s in segments]))
    return snap


# --- exclusion sources ---------------------------------------------------------------------

def deceased_ids(deceased: DataFrame, as_of=None) -> DataFrame:
    """Member ids with a death on or before ``as_of`` (every record when None).

    The id is the trimmed body without dots; the stored check digit is ignored.
    """
    d = deceased.select(padded_body_id("Afiliado_Rut").alias("member_id"), "Fecha_Defuncion")
    if as_of is not None:
        d = d.where(F.col("Fecha_Defuncion") <= F.lit(as_of))
    return d.where(F.col("member_id").isNotNull()).select("member_id")


def death_dates(deceased: DataFrame) -> DataFrame:
    """Earliest recorded death date per member id."""
    return (
        deceased.select(padded_body_id("Afiliado_Rut").alias("member_id"), "Fecha_Defuncion")
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.min("Fecha_Defuncion").alias("death_date"))
    )


def on_leave_ids(on_leave: DataFrame) -> DataFrame:
    return on_leave.select(F.col("Afiliado_Rut").cast("bigint").alias("member_id")).where(
        F.col("member_id").isNotNull()
    )


def _applying_entries(blacklist: DataFrame, campaign_id=None, roster_id=None) -> DataFrame:
    bl = blacklist
    if campaign_id is not None:
        bl = bl.where(F.col("Camp_Id").isNull() | (F.col("Camp_Id") == F.lit(campaign_id)))
    if roster_id is not None:
        bl = bl.where(F.col("Nomina_Id").isNull() | (F.col("Nomina_Id") == F.lit(roster_id)))
    return bl


def blacklist_ids(blacklist: DataFrame, campaign_id=None, roster_id=None) -> DataFrame:
    """Member ids of blacklist entries matched by id.

    With no campaign or roster every entry applies; given one, an entry applies
    when its own value equals it or is null.
    """
    return (
        _applying_entries(blacklist, campaign_id, roster_id)
        .select(member_id_of("Afiliado_Rut").alias("member_id"))
        .where(F.col("member_id").isNotNull())
    )


def directory_links(directory: DataFrame) -> DataFrame:
    """member_directory with normalized member id, employer id and e-mail key."""
    return directory.select(
        member_id_of("Afiliado_Rut").alias("member_id"),
        member_id_of("Empresa_Rut").alias("employer_id"),
        norm_email("Email").alias("email"),
    )


def blacklist_email_ids(blacklist: DataFrame, directory: DataFrame, campaign_id=None, roster_id=None) -> DataFrame:
    """Member ids whose directory e-mail equals an applying entry's e-mail."""
    emails = (
        _applying_entries(blacklist, campaign_id, roster_id)
        .select(norm_email("Email").alias("email"))
        .where(F.col("email").isNotNull())
    )
    links = directory_links(directory).where(F.col("member_id").isNotNull() & F.col("email").isNotNull())
    return links.join(emails, "email", "left_semi").select("member_id")


def leaving_employer_ids(directory: DataFrame, employers: DataFrame, states=LEAVING_STATES) -> DataFrame:
    """Member ids linked by the directory to an employer in one of ``states``.

    ``states=None`` means any listed employer.
    """
    emp = employers.select(padded_body_id("Empresa_Rut").alias("employer_id"), key_text(F.trim("Estado")).alias("status"))
    if states is not None:
        emp = emp.where(F.col("status").isin(list(states)))
    links = directory_links(directory).where(F.col("member_id").isNotNull() & F.col("employer_id").isNotNull())
    return links.join(emp.select("employer_id"), "employer_id", "left_semi").select("member_id")


def _exclude(audience: DataFrame, ids: DataFrame) -> DataFrame:
    # Anti-join, never NOT IN: a null in the list must not empty the audience.
    return audience.join(ids, "member_id", "left_anti").select(*audience.columns)


def exclude_deceased(audience: DataFrame, deceased: DataFrame, as_of) -> DataFrame:
    return _exclude(audience, deceased_ids(deceased, as_of))


def exclude_on_leave(audience: DataFrame, on_leave: DataFrame) -> DataFrame:
    return _exclude(audience, on_leave_ids(on_leave))


def exclude_blacklisted(
    audience: DataFrame, blacklist: DataFrame, directory: DataFrame | None = None, campaign_id=None, roster_id=None
) -> DataFrame:
    """Remove members blacklisted by id, or by e-mail through the directory.

    Two equi anti-joins rather than one join on an ``OR`` condition, which
    Spark could only run as a nested loop.
    """
    out = _exclude(audience, blacklist_ids(blacklist, campaign_id, roster_id))
    if directory is not None:
        out = _exclude(out, blacklist_email_ids(blacklist, directory, campaign_id, roster_id))
    return out


def exclude_leaving_employers(audience: DataFrame, directory: DataFrame, employers: DataFrame, states=LEAVING_STATES) -> DataFrame:
    return _exclude(audience, leaving_employer_ids(directory, employers, states))


# --- cascade ---------------------------------------------------------------------------------

def normalized_filters(filters: DataFrame) -> DataFrame:
    return filters.select(
        "Id_Filtro",
        "Orden",
        "Nombre_Filtro",
        key_text("Segmento").alias("filter_segment"),
        F.col("Fuente_Filtro").alias("source"),
    )


def standard_sources(tables: Mapping[str, DataFrame], as_of, campaign_id=None) -> dict[str, DataFrame | Column]:
    """The five named exclusion sources over the extract ``tables``.

    ``not_preapproved`` is a predicate on the audience; the others are id lists.
    The blacklist source matches ids only, whatever the entry's campaign.
    """
    return {
        "deceased": deceased_ids(tables["deceased_members"], as_of),
        "on_leave": on_leave_ids(tables["members_on_leave"]),
        "blacklist": blacklist_ids(tables["blacklist"], campaign_id),
        "leaving_employer": leaving_employer_ids(tables["member_directory"], tables["employer_disaffiliations"]),
        "not_preapproved": ~F.col("preapproved"),
    }


def ranked_steps(filters: DataFrame) -> list[tuple]:
    """The filter configuration in cascade order, each step with a global ``step`` rank.

    Filters are configuration (one row per step of a segment), so they are
    collected once; the rank orders steps by (segment, Orden, Id_Filtro).
    """
    rows = normalized_filters(filters).collect()
    ordered = sorted(rows, key=lambda r: (r["filter_segment"] is None, r["filter_segment"] or "", r["Orden"], r["Id_Filtro"]))
    return [(i, r["Id_Filtro"], r["Orden"], r["Nombre_Filtro"], r["filter_segment"], r["source"]) for i, r in enumerate(ordered)]


STEP_SCHEMA = "step int, Id_Filtro bigint, Orden bigint, Nombre_Filtro string, segment string, source string"


def apply_cascade(
    audience: DataFrame,
    filters: DataFrame,
    sources: Mapping[str, DataFrame | Column],
    keys=("member_id",),
) -> DataFrame:
    """Charge each audience member to the first filter of its segment that hits it.

    ``audience`` has ``keys`` (``member_id`` and optionally ``Periodo``) and
    ``segment``. ``sources`` maps a source name to a DataFrame holding a subset
    of ``keys`` (the members in it) or to a boolean Column over the audience.
    A filter whose source is null removes nobody; a source name that is not
    registered raises. Returns every audience row with ``eligible``,
    ``Id_Filtro`` and ``Nombre_Filtro`` of the first hit (null when eligible).

    Plan: the sources are one tagged union joined to the audience on the
    member key; hits meet the broadcast step table on (segment, source); the
    first hit is the smallest integer step rank, a hash aggregate on the
    member key that the final join reuses without another shuffle.
    """
    keys = list(keys)
    spark = audience.sparkSession
    step_rows = ranked_steps(filters)
    used = {r[5] for r in step_rows if r[5] is not None}
    unknown = sorted(used - set(sources))
    if unknown:
        raise ValueError(f"cascade filters name unregistered sources: {unknown}")
    steps = spark.createDataFrame(step_rows, STEP_SCHEMA) if step_rows else None

    aud = audience.select(*keys, "segment")
    tagged: dict[tuple[str, ...], list[DataFrame]] = {}
    hits = []
    for name in sorted(used):
        src = sources[name]
        if isinstance(src, Column):
            hits.append(audience.where(F.coalesce(src, F.lit(False))).select(*keys, "segment", F.lit(name).alias("source")))
            continue
        on = tuple(k for k in keys if k in src.columns)
        if "member_id" not in on:
            raise ValueError(f"source {name} has no member_id column")
        tagged.setdefault(on, []).append(src.select(*on).withColumn("source", F.lit(name)))
    for on, parts in tagged.items():
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        listed = union.groupBy(*on).agg(F.collect_set("source").alias("sources"))  # an id listed often is one row
        hits.append(aud.join(listed, list(on), "inner").select(*keys, "segment", F.explode("sources").alias("source")))

    out = audience.select(*keys, "segment")
    if not hits:
        return out.select(
            *keys, "segment", F.lit(True).alias("eligible"),
            F.lit(None).cast("bigint").alias("Id_Filtro"), F.lit(None).cast("string").alias("Nombre_Filtro"),
        )
    all_hits = hits[0]
    for h in hits[1:]:
        all_hits = all_hits.unionByName(h)
    first = (
        all_hits.join(F.broadcast(steps.select("segment", "source", "step")), ["segment", "source"], "inner")
        .groupBy(*keys)
        .agg(F.min("step").alias("step"))
    )
    names = F.broadcast(steps.select("step", "Id_Filtro", "Nombre_Filtro"))
    return out.join(first, keys, "left").join(names, "step", "left").select(
        *keys, "segment", F.col("step").isNull().alias("eligible"), "Id_Filtro", "Nombre_Filtro",
    )


def cascade_waterfall(cascaded: DataFrame, filters: DataFrame, periods=None) -> DataFrame:
    """Per filter step: members in, removed and out, in cascade order.

    With ``periods`` (a list of ``yyyyMM``), ``cascaded`` is keyed by
    ``Periodo`` too and every period gets its own steps. The cascade is
    counted once per (segment, charged filter), a partial aggregate; segment
    sizes, removals and the running sum then work on that small table and on
    the filter configuration, never on members.
    """
    keys = ["Periodo"] if periods is not None else []
    flt = normalized_filters(filters).withColumnRenamed("filter_segment", "Segmento")
    # Bounded by (periods x segments x filters); written once to the shared
    # folder so both uses below read it instead of re-running the cascade.
    counts = checkpointed(
        cascaded.groupBy(*keys, F.col("segment").alias("Segmento"), "Id_Filtro").agg(F.count(F.lit(1)).alias("n"))
    )
    seg_sizes = counts.groupBy(*keys, "Segmento").agg(F.sum("n").alias("n_members"))
    removed = counts.where(F.col("Id_Filtro").isNotNull()).select(*keys, "Id_Filtro", F.col("n").alias("n_removed"))
    steps = flt
    if periods is not None:
        # One copy of the steps per period: a generator over the literal list.
        steps = flt.withColumn("Periodo", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
    w = Window.partitionBy(*keys, "Segmento").orderBy("Orden", "Id_Filtro").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rep = (
        steps.join(removed, [*keys, "Id_Filtro"], "left")
        .join(seg_sizes, [*keys, "Segmento"], "left")
        .select(
            *keys,
            "Segmento",
            "Id_Filtro",
            "Orden",
            "Nombre_Filtro",
            F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
            F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        )
    )
    rep = rep.withColumn(
        "n_in", (F.col("n_members") - F.coalesce(F.sum("n_removed").over(w), F.lit(0))).cast("bigint")
    )
    return rep.select(
        *keys,
        "Segmento",
        "Id_Filtro",
        "Orden",
        "Nombre_Filtro",
        "n_in",
        "n_removed",
        (F.col("n_in") - F.col("n_removed")).alias("n_out"),
    )


def build_roster(cascaded: DataFrame, channels: list[str], campaign_id: int) -> DataFrame:
    """One row per eligible member and channel, in the key shape of contacts.

    ``channels`` is the campaign's enabled channel list (at most three names),
    so the fan-out is a generator over a literal array, not a join.
    """
    if not channels:
        ch = F.array().cast("array<string>")
    else:
        ch = F.array(*[F.lit(c) for c in channels])
    return cascaded.where("eligible").select(
        F.lit(campaign_id).cast("bigint").alias("gst_cmp_id"),
        "member_id",
        rut_text("member_id").alias("gst_nom_rut"),
        F.explode(ch).alias("gst_canal"),
        "segment",
    )


# --- profiles ------------------------------------------------------------------------------

def segment_profile(members: DataFrame) -> DataFrame:
    """Per period and segment: members, pre-approved members and their rate."""
    return (
        snapshot_rows(members)
        .groupBy("Periodo", "segment")
        .agg(F.count(F.lit(1)).alias("n_members"), F.count_if("preapproved").alias("n_preapproved"))
        .select(
            "Periodo",
            "segment",
            F.col("n_members").cast("bigint"),
            F.col("n_preapproved").cast("bigint"),
            F.try_divide(F.col("n_preapproved").cast("double"), F.col("n_members").cast("double")).alias(
                "preapproval_rate"
            ),
        )
    )


def segment_migration(members: DataFrame, from_period: int, to_period: int) -> DataFrame:
    """Members by old segment, new segment and status between two snapshots."""
    old = member_snapshot(members, from_period).select("member_id", F.col("segment").alias("old_segment"), F.lit(True).alias("in_old"))
    new = member_snapshot(members, to_period).select("member_id", F.col("segment").alias("new_segment"), F.lit(True).alias("in_new"))
    j = old.join(new, "member_id", "full_outer")
    status = (
        F.when(F.col("in_old").isNull(), "entered")
        .when(F.col("in_new").isNull(), "left")
        .when(F.col("old_segment").eqNullSafe(F.col("new_segment")), "stayed")
        .otherwise("moved")
    )
    return (
        j.groupBy("old_segment", "new_segment", status.alias("status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_members"))
    )


def exclusion_overlap(audience: DataFrame, sources: Mapping[str, DataFrame | Column]) -> DataFrame:
    """Audience members in both of each pair of sources (a source with itself too).

    Each member's memberships fold into a bit mask (a partial aggregate), masks
    are counted, and the pair counts are read off at most 2^k mask rows, so no
    per-member pairs are ever emitted.
    """
    names = sorted(sources)
    parts = []
    for bit, name in enumerate(names):
        src = sources[name]
        if isinstance(src, Column):
            ids = audience.where(F.coalesce(src, F.lit(False))).select("member_id")
        else:
            ids = audience.select("member_id").join(src.select("member_id"), "member_id", "left_semi")
        parts.append(ids.select("member_id", F.lit(1 << bit).alias("bit")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    masks = (
        allp.groupBy("member_id").agg(F.bit_or("bit").alias("mask"))
        .groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = [(a, b, i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i <= j]
    pair_structs = F.array(
        *[F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), F.lit((1 << i) | (1 << j)).alias("need")) for a, b, i, j in pairs]
    )
    per_pair = (
        masks.select("mask", "n", F.explode(pair_structs).alias("p"))
        .where((F.col("mask").bitwiseAND(F.col("p.need"))) == F.col("p.need"))
        .groupBy(F.col("p.source_a").alias("source_a"), F.col("p.source_b").alias("source_b"))
        .agg(F.sum("n").alias("n_members"))
    )
    # Pairs without members still report zero: the pair list is a literal.
    all_pairs = audience.sparkSession.createDataFrame([(a, b) for a, b, _, _ in pairs], "source_a string, source_b string")
    return all_pairs.join(per_pair, ["source_a", "source_b"], "left").select(
        "source_a", "source_b", F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members")
    )


def control_group_split(eligible: DataFrame, salt: str, share: float = 0.10) -> DataFrame:
    """Stable hold-out: a member is control when a hash of (salt, member_id) falls below ``share``.

    The assignment depends only on the id and the salt, so reruns, partitioning
    and other audiences built with the same salt agree.
    """
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col("member_id")), F.lit(1_000_000))
    return eligible.select("member_id", "segment", (bucket < F.lit(int(share * 1_000_000))).alias("is_control"))


def member_presence_spells(members: DataFrame) -> DataFrame:
    """Maximal runs of consecutive monthly periods per member.

    Rows first collapse to distinct (member, month), so a member's window holds
    at most one row per calendar month.
    """
    months = (
        members.where(F.col("Afiliado_Rut").isNotNull())
        .select(F.col("Afiliado_Rut").cast("bigint").alias("member_id"), month_index("Periodo").alias("m"))
        .where(F.col("m").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("member_id").orderBy("m")
    grouped = months.withColumn("grp", F.col("m") - F.row_number().over(w))
    return grouped.groupBy("member_id", "grp").agg(
        period_of_month_index(F.min("m")).alias("spell_start"),
        period_of_month_index(F.max("m")).alias("spell_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_periods"),
    ).drop("grp")


def deceased_still_active(deceased: DataFrame, members: DataFrame) -> DataFrame:
    """Deceased members still present in snapshots of periods after their death."""
    deaths = death_dates(deceased)
    rows = (
        members.where(F.col("Afiliado_Rut").isNotNull())
        .select(F.col("Afiliado_Rut").cast("bigint").alias("member_id"), "Periodo")
        .join(deaths, "member_id", "inner")
    )
    after = F.when(
        period_first_day("Periodo") > F.col("death_date"),
        F.col("Periodo"),
    )
    agg = rows.groupBy("member_id").agg(
        F.first("death_date").alias("death_date"),
        F.min(after).alias("first_period_after"),
        F.max("Periodo").alias("last_period"),
        F.count_distinct(after).alias("periods_after_death"),
    )
    return agg.where(F.col("first_period_after").isNotNull()).select(
        "member_id",
        "death_date",
        F.col("first_period_after").cast("int"),
        F.col("last_period").cast("int"),
        F.col("periods_after_death").cast("bigint"),
    )


def employer_exposure(employers: DataFrame, directory: DataFrame, members: DataFrame, period: int) -> DataFrame:
    """Per employer status: employers, linked employers, linked members and those present in ``period``."""
    emp = employers.select(padded_body_id("Empresa_Rut").alias("employer_id"), key_text(F.trim("Estado")).alias("status"))
    links = (
        directory_links(directory)
        .where(F.col("member_id").isNotNull() & F.col("employer_id").isNotNull())
        .select("member_id", "employer_id")
        .distinct()
    )
    present = (
        members.where((F.col("Periodo") == F.lit(period)) & F.col("Afiliado_Rut").isNotNull())
        .select(F.col("Afiliado_Rut").cast("bigint").alias("member_id"))
        .distinct()
        .withColumn("present", F.lit(True))
    )
    linked = emp.join(links, "employer_id", "inner").join(present, "member_id", "left")
    per_status = linked.groupBy("status").agg(
        F.count_distinct("employer_id").alias("n_linked_employers"),
        F.count_distinct("member_id").alias("n_members"),
        F.count_distinct(F.when(F.col("present"), F.col("member_id"))).alias("n_members_in_period"),
    )
    counts = emp.groupBy("status").agg(F.count(F.lit(1)).alias("n_employers"))
    return counts.join(per_status, "status", "left").select(
        "status",
        F.col("n_employers").cast("bigint"),
        F.coalesce("n_linked_employers", F.lit(0)).cast("bigint").alias("n_linked_employers"),
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("n_members_in_period", F.lit(0)).cast("bigint").alias(f"n_members_in_{period}"),
    )


def period_as_of(period: int) -> dt.date:
    """Last calendar day of a ``yyyyMM`` period."""
    y, m = divmod(int(period), 100)
    nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def cascade_all_periods(tables: Mapping[str, DataFrame], periods=None) -> DataFrame:
    """The cascade of every period at once, keyed by (Periodo, member_id).

    Each period's deaths count up to that month's last day; every other source
    is the same for all periods. One plan covers all periods.
    """
    members = tables["members"]
    if periods is not None:
        members = members.where(F.col("Periodo").isin(list(periods)))
    snap = snapshot_rows(members)
    deaths = death_dates(tables["deceased_members"])
    dead_by_period = (
        snap.select("Periodo", "member_id")
        .join(deaths, "member_id", "inner")
        .where(F.col("death_date") <= period_last_day("Periodo"))
        .select("Periodo", "member_id")
    )
    sources = {
        "deceased": dead_by_period,
        "on_leave": on_leave_ids(tables["members_on_leave"]),
        "blacklist": blacklist_ids(tables["blacklist"]),
        "leaving_employer": leaving_employer_ids(tables["member_directory"], tables["employer_disaffiliations"]),
        "not_preapproved": ~F.col("preapproved"),
    }
    return apply_cascade(snap, tables["cascade_filters"], sources, keys=("Periodo", "member_id"))


def cascade_trend(cascaded: DataFrame, filters: DataFrame, periods) -> DataFrame:
    """Per period and filtered segment: members, eligible members and removals.

    Segments with filters but no members in a period report zeros.
    """
    grid = (
        normalized_filters(filters)
        .select(F.col("filter_segment").alias("segment"))
        .distinct()
        .withColumn("Periodo", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
    )
    counts = cascaded.groupBy("Periodo", "segment").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if("eligible").alias("n_eligible")
    )
    return grid.join(counts, ["Periodo", "segment"], "left").select(
        F.col("Periodo").cast("int"),
        "segment",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("n_eligible", F.lit(0)).cast("bigint").alias("n_eligible"),
        (F.coalesce("n_members", F.lit(0)) - F.coalesce("n_eligible", F.lit(0))).cast("bigint").alias("n_removed"),
    )
