"""Toxicity scores from boosted trees over a few dense features.

The lexicon has well-known insults and word beginnings that the labelled texts
themselves show to be toxic. Features are how densely a text uses it, plainly or
with digits and signs for letters, how often close to a second-person word, and
how much it shouts. Boosted trees turn them into a margin, and isotonic regression on
texts that the trees did not see turns the margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.language import held_out
from campaign_lens.llm.tables import written

#: Insults in English, German, French and Spanish.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "loser", "worthless", "pathetic", "disgusting", "scum", "imbecile",
    "dummkopf", "trottel", "abschaum", "crétin", "imbécile", "abruti", "estúpido", "imbécil", "inútil",
)
#: Second-person words of the same languages.
YOU = ("you", "your", "you're", "yourself", "du", "dich", "dir", "dein", "deine", "tu", "toi", "vous", "votre", "tú", "usted", "ustedes")
#: Signs that stand for letters, and the letters.
SIGNS, LETTERS = "013457@$", "oieastas"
#: A learned word beginning is in this share of toxic texts at least, and this
#: many times rarer in others.
LEAST_SHARE, RARER = 0.01, 50
STEM = range(4, 9)
#: Labelled texts that are learned from, per label.
SAMPLE = 4000
FEATURES = ("lexicon", "hits", "disguised", "near_you", "capitals", "marks")
TOXIC = 0.7


def sampled_labels(labels: DataFrame, per_label: int = SAMPLE) -> DataFrame:
    """About ``per_label`` ids of each label, by a hash, with their ``weight``.

    A weight is how many rows a sampled one stands for. Ids labelled both ways
    count as toxic; null ids and labels are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, F.lit(min(1.0, per_label / n))).otherwise(share)
    return known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000).withColumn("weight", F.try_divide(F.lit(1.0), share))


def _stems(text: str | None) -> set[str]:
    return {word[:n] for word in set(re.findall(r"[^\W\d_]+", (text or "").lower())) for n in STEM if n <= len(word)}


def learn_stems(texts: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, from ``text`` and ``toxic``."""

    def count(wanted: frozenset[str] | None):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                stems = (s for text in batch["text"] for s in _stems(text) if wanted is None or s in wanted)
                yield pd.Series(stems, dtype=object).value_counts().rename_axis("stem").reset_index(name="n")
        return run

    def totals(rows: DataFrame, wanted: frozenset[str] | None, least: float) -> dict[str, int]:
        counts = rows.select("text").mapInPandas(count(wanted), "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
        return {r["stem"]: r["n"] for r in counts.where(F.col("n") >= least).collect()}

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    toxic = totals(texts.where("toxic = 1"), None, max(3, LEAST_SHARE * sizes[1]))
    clean = totals(texts.where("toxic = 0"), frozenset(toxic), 1)
    chosen: list[str] = []
    for stem in sorted(toxic, key=lambda s: (len(s), s)):
        if not stem.startswith(tuple(chosen)) and toxic[stem] / sizes[1] >= RARER * clean.get(stem, 0) / sizes[0] and (
            toxic[stem] / sizes[1] >= RARER / 10 / sizes[0]
        ):
            chosen.append(stem)
    return chosen


def with_features(rows: DataFrame, stems: list[str]) -> DataFrame:
    """``rows`` plus one column per feature, all from the whole text.

    Densities are per thousand characters; a null or empty text has zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = "|".join(map(re.escape, sorted({*INSULTS, *stems})))
    insult = rf"(?<!\p{{L}})(?:{words})"
    near = rf"(?<!\p{{L}})(?:{'|'.join(YOU)})(?:[^\p{{L}}]+\p{{L}}+){{0,3}}[^\p{{L}}]+(?:{words})"
    low = F.lower(text)

    def times(of: Column, pattern: str) -> Column:
        return F.regexp_count(of, F.lit(pattern)).cast("double")

    length = F.greatest(F.length(text), F.lit(1)) / 1000
    rows = rows.withColumns({
        "hits": times(F.translate(low, SIGNS, LETTERS), insult), "near_you": times(low, near) / length,
        "disguised": times(low, rf"\p{{L}}[{SIGNS}*]+\p{{L}}") / length,
        "capitals": times(text, r"\p{Lu}{3,}") / length, "marks": times(text, r"[!?]{2,}|!") / length,
    })
    return rows.withColumn("lexicon", F.col("hits") / length)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` plus ``held_out``, ``toxicity`` (0 to 1) and ``is_toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some documents; two
    thirds of the ids teach and the held-out third measures. Without labels of
    both kinds, every text scores by whether it holds a known insult. Columns of
    ``docs`` by the new names are replaced.
    """
    split = held_out("doc_id", 3, 1)
    chosen = sampled_labels(labels.where(~split))
    # At most about twice SAMPLE rows, so the texts need not move to meet them.
    taught = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    stems = learn_stems(taught)
    scored = with_features(docs.select(F.struct(*docs.columns).alias("doc"), "text"), stems)
    if taught.select("toxic").distinct().count() < 2:
        score = (F.col("hits") > 0).cast("double")
    else:
        inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        learned = written(with_features(taught, stems).drop("text").coalesce(8), "toxicity-features")  # a bounded sample
        rows = inputs.transform(learned.withColumn("toxic", F.col("toxic").cast("double")))
        calibrates = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(3)) == 0
        trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxDepth=3, maxIter=15, seed=1).fit(rows.where(~calibrates))

        def margins(of: DataFrame) -> DataFrame:
            return trees.transform(of).withColumn("margin", vector_to_array("rawPrediction")[1])

        curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", weightCol="weight", predictionCol="calibrated").fit(margins(rows.where(calibrates)))
        scored = curve.transform(margins(inputs.transform(scored)))
        score = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc", score.alias("toxicity")).select("doc.*", "toxicity").withColumn("held_out", split).withColumn(
        "is_toxic", (F.col("toxicity") >= TOXIC).cast("int"))


def score_toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document's whole text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet")).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), F.col("is_toxic").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score as toxic."""
    return score_toxicity(docs, labels).where("is_toxic = 0").select(*docs.columns)
