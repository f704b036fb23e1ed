"""Language identification by compression.

For every language a tree of byte contexts predicts the next byte from the up to
three before it, escaping to shorter contexts for bytes it has not seen there.
A text's language is the one whose frozen statistics give the whole text the
shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.context_models import ContextModels, count_grams, fit_models
from campaign_lens.llm.tables import tidy

UNKNOWN = "und"
#: A text of at least so many bytes is in no learned language if none gives it a
#: shorter code than the plain bytes have.
JUDGED_BYTES, PLAIN_BITS = 256, 8


def sampled(id_col: str, wanted: int, count: int) -> Column:
    """Whether a row is among about ``wanted`` of ``count``, by a hash of its id."""
    places = 1 << 62
    return F.xxhash64(id_col).bitwiseAND(places - 1) < min(wanted, count) * places // count


def learn_languages(labelled: DataFrame, sample_per_language: int = 2000) -> ContextModels | None:
    """Models of every non-null ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``).

    They are fitted on about ``sample_per_language`` texts of each language,
    chosen by a hash of the id, and need no more than that to tell languages
    apart. None if no row has both a text and a language.
    """
    usable = labelled.select("doc_id", F.col("lang").alias("label"), "text").where("lang is not null and text is not null")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not counts:
        return None
    chosen = F.lit(False)
    for label, n in counts.items():
        chosen = chosen | ((F.col("label") == label) & sampled("doc_id", sample_per_language, n))
    return fit_models(count_grams(usable.where(chosen)))


def language_of(spark: SparkSession, text: Column, models: ContextModels | None) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``bits_per_byte``.

    The score is the language's share of probability among all learned ones.
    A null text, or one without any letter, is ``und`` with score 0.
    """
    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")
    )
    if models is None:
        return unknown
    shared = spark.sparkContext.broadcast(models.tables)

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    @tidy
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = ContextModels(*shared.value)
        for texts in batches:
            bits, size = learned.bits(texts)
            best = bits.argmin(1)
            least = bits.min(1)
            odds = np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            yield pd.DataFrame({
                "lang": np.array(learned.labels, object)[best], "score": 1 / odds,
                "bits_per_byte": least / np.maximum(size, 1),
            })

    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(unknown)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``held_out`` and ``language``, the struct of ``language_of``.

    Three quarters of the ids teach the models; the held-out quarter measures
    them. Columns of ``docs`` by those two names are replaced.
    """
    split = held_out("doc_id", 4, 2)
    models = learn_languages(docs.where(~split))
    return docs.withColumn("held_out", split).withColumn("language", language_of(docs.sparkSession, F.col("text"), models))


def identify_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, from its whole text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return identify_languages(docs.select("doc_id", "text", "lang")).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that are in no known language.

    Those are texts without a letter, and long ones that no learned language
    describes in fewer bits than their plain bytes take: noise, encoded data, or
    languages without labelled rows. Where no labelled row teaches a language,
    every text with a letter stays.
    """
    models = learn_languages(docs.where(~held_out("doc_id", 4, 2)))
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(docs.sparkSession, F.col("text"), models)
    noise = (F.octet_length("text") >= JUDGED_BYTES) & (F.coalesce(found["bits_per_byte"], F.lit(0.0)) >= PLAIN_BITS)
    return docs.where((found["lang"] != UNKNOWN) & ~noise)
