"""From raw documents to packed training sequences.

Each stage reads the table that the one before it wrote. The first four return
documents with their own columns; the last returns where every piece of them lies
in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.llm.language import keep_known_languages
from campaign_lens.llm.mixing import repeat_by_mix
from campaign_lens.llm.packing import pack_lengths
from campaign_lens.llm.shingle_join import keep_one_of_each
from campaign_lens.llm.tables import written
from campaign_lens.llm.toxicity import drop_toxic


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in which no language can be recognised."""
    return keep_known_languages(docs)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return repeat_by_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_lengths(docs)


STAGES = [
    ("known languages", known_languages),
    ("without toxic", without_toxic),
    ("without near copies", without_near_copies),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
