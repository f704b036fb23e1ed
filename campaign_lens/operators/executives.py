"""Find the executive behind a loan when the id is missing or mistyped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.ids import check_digit, given_check_digit, member_id_of

MOST_EDITS = 2


def name_key(c: Column | str) -> Column:
    """A person's name upper-cased, with single blanks; null if nothing is left."""
    name = F.trim(F.regexp_replace(F.upper(c), r"\s+", " "))
    return F.when(name != "", name)


def shortened(name: Column, edits: int = MOST_EDITS) -> Column:
    """Hashes of ``name`` with up to ``edits`` characters left out.

    Two names at most ``edits`` apart have one in common, so they meet in an
    equi-join; a common first name alone brings nobody together.
    """
    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    rounds = [F.array(name)]
    for _ in range(edits):
        rounds.append(F.array_distinct(F.flatten(F.transform(rounds[-1], without_one))))
    return F.array_distinct(F.transform(reduce(F.concat, rounds), lambda text: F.xxhash64(text)))


def nearest_executives(names: DataFrame, known: DataFrame) -> DataFrame:
    """Per ``name``: the executives with a name at the smallest edit distance, if that is at most two.

    ``known`` has ``name`` and ``executive_id``. Names are compared once each,
    however many executives or loans share them.
    """
    asked = names.distinct().select("name", F.explode(shortened(F.col("name"))).alias("part"))
    there = known.select(F.col("name").alias("known_name")).distinct()
    there = there.select("known_name", F.explode(shortened(F.col("known_name"))).alias("part"))
    pairs = asked.join(there, "part").select("name", "known_name").distinct().withColumn(
        "edits", F.levenshtein("name", "known_name")).where(F.col("edits") <= MOST_EDITS)
    held = known.groupBy(F.col("name").alias("known_name")).agg(F.min("executive_id").alias("low"), F.max("executive_id").alias("high"))
    best = pairs.join(held, "known_name").groupBy("name", "edits").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return best.groupBy("name").agg(F.min(F.struct("edits", "low", "high")).alias("b")).select(
        "name", F.when(F.col("b.low") == F.col("b.high"), F.col("b.low")).alias("nearest_id"), F.lit(True).alias("near"))


def reconcile_executives(placements: DataFrame) -> DataFrame:
    """One row per stored pair of executive id and name: its loans, and the executive behind it.

    A valid id decides (``id``). Otherwise the nearest known name does (``name``),
    unless several executives have one as near (``ambiguous``); ``none`` is left
    where no known name is within two edits.
    """
    rut, name = "eco_rut_ejecutivo", "eco_nombre_ejecutivo"
    pairs = placements.groupBy(rut, name).agg(F.count(F.lit(1)).alias("n_loans"))
    body = member_id_of(rut)
    pairs = pairs.withColumn("name", name_key(name)).withColumn("sound_id", F.when(given_check_digit(rut) == check_digit(body), body))
    known = pairs.where("sound_id IS NOT NULL AND name IS NOT NULL").select("name", F.col("sound_id").alias("executive_id")).distinct()
    found = nearest_executives(pairs.where("sound_id IS NULL AND name IS NOT NULL").select("name"), known)
    sound = F.col("sound_id").isNotNull()
    match = F.when(sound, "id").when(F.col("near").isNull(), "none").when(F.col("nearest_id").isNull(), "ambiguous").otherwise("name")
    return pairs.join(found, "name", "left").select(
        rut, name, "n_loans", match.alias("match"), F.when(sound, F.col("sound_id")).otherwise(F.col("nearest_id")).alias("executive_id"))
