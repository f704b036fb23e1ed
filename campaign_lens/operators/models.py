"""Propensity models on Spark ML: who opens campaign messages, who takes a loan.

Features are built with DataFrame operations only; training and scoring are
Spark ML pipelines (string indexing, one-hot encoding, logistic regression),
so both run distributed. A member's prior-contact features are running totals
over range slices of the member's contacts (``ordering.totals_before``), so a
member who receives a large share of all contacts is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.dates import period_of
from campaign_lens.functions.ids import member_id_of
from campaign_lens.functions.text import key_text
from campaign_lens.operators.audience import snapshot_rows
from campaign_lens.operators.keys import decode_int_dates
from campaign_lens.operators.ordering import totals_before
from campaign_lens.operators.sizing import broadcast_if_small
from campaign_lens.session import checkpointed, new_run_dir

CATEGORICAL = ["gst_canal", "concept", "sub_concept", "segment"]
NUMERIC = ["preapproved_f", "prior_contacts_log", "prior_open_rate"]
FINANCES = ["income", "debt", "enquiries", "no_income", "no_debt", "no_enquiries"]


def _pipeline(categorical, numeric, label: str, seed: int) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + list(numeric), outputCol="features")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=25, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The fitted pipeline, its regression saved and read back.

    A freshly fitted regression carries its training summary, and with it the
    session, to the executors; not every session can be sent there.
    """
    model = pipeline.fit(train)
    path = new_run_dir(train.sparkSession, "regression")
    model.stages[-1].save(path)
    return PipelineModel([*model.stages[:-1], LogisticRegressionModel.load(path)])


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("score", vector_to_array("probability")[1].cast("double"))


def contact_features(merged: DataFrame, campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per sent merged contact with its campaign start and the allowed features.

    Features: channel, campaign concept and sub-concept, the member's segment
    and pre-approval in the contact's month, and counts of the member's
    contacts (and opens) dated strictly before this one.
    """
    camp = decode_int_dates(campaigns).select("cmp_id", "start_date").join(
        campaigns.select("cmp_id", key_text(F.trim("cmp_concepto")).alias("concept"),
                         key_text(F.trim("cmp_sub_concepto")).alias("sub_concept")), "cmp_id")
    sent = merged.where(F.col("gst_enviado")).select(
        "gst_cmp_id", "member_id", "gst_canal", "gst_fecha", F.coalesce("gst_abierto", F.lit(False)).alias("opened"))
    # Contacts in the same second are not prior to each other.
    dated = sent.where(F.col("gst_fecha").isNotNull()).withColumn("_t", F.col("gst_fecha").cast("timestamp").cast("long"))
    # Sliced running totals: a member with a large share of all contacts still spans many tasks.
    prior = totals_before(
        dated.select("member_id", "_t", F.lit(1).cast("bigint").alias("prior_n"),
                     F.col("opened").cast("bigint").alias("prior_opens")),
        ["member_id"], "_t", ["prior_n", "prior_opens"]).alias("p")
    d = dated.alias("d")
    with_prior = d.join(prior, F.col("d.member_id").eqNullSafe(F.col("p.member_id")) & (F.col("d._t") == F.col("p._t")), "inner").select(
        *[F.col(f"d.{c}") for c in sent.columns], "p.prior_n", "p.prior_opens")
    undated = sent.where(F.col("gst_fecha").isNull()).withColumn("prior_n", F.lit(0).cast("bigint")).withColumn(
        "prior_opens", F.lit(0).cast("bigint"))
    feats = with_prior.unionByName(undated)
    snap = snapshot_rows(members).select("Periodo", "member_id", "segment", "preapproved")
    feats = feats.withColumn("Periodo", period_of("gst_fecha")).join(snap, ["Periodo", "member_id"], "left")
    feats = feats.join(broadcast_if_small(camp.withColumnRenamed("cmp_id", "gst_cmp_id")), "gst_cmp_id", "left")
    return feats.select(
        "gst_cmp_id", "member_id", "gst_canal", "start_date", "opened",
        F.coalesce("concept", F.lit("NONE")).alias("concept"),
        F.coalesce("sub_concept", F.lit("NONE")).alias("sub_concept"),
        F.coalesce("segment", F.lit("UNKNOWN")).alias("segment"),
        F.coalesce(F.col("preapproved").cast("double"), F.lit(0.0)).alias("preapproved_f"),
        F.log1p(F.coalesce("prior_n", F.lit(0))).alias("prior_contacts_log"),
        F.coalesce(F.try_divide(F.col("prior_opens").cast("double"), F.col("prior_n").cast("double")), F.lit(0.0)).alias("prior_open_rate"),
    )


def response_propensity(merged: DataFrame, campaigns: DataFrame, members: DataFrame,
                        cutoff: dt.date = dt.date(2024, 10, 1), seed: int = 7) -> DataFrame:
    """Train on contacts of campaigns starting before ``cutoff``; score those starting on or after it."""
    feats = contact_features(merged, campaigns, members).withColumn("label", F.col("opened").cast("double"))
    feats = checkpointed(feats)
    train = feats.where(F.col("start_date") < F.lit(cutoff))
    test = feats.where(F.col("start_date") >= F.lit(cutoff))
    model = _fit(_pipeline(CATEGORICAL, NUMERIC, "label", seed), train)
    return _score(model, test).select("gst_cmp_id", "member_id", "gst_canal", "score")


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> float:
    """Area under the ROC curve by the rank-sum formula (ties get mid ranks)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC")
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))


def with_finances(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """``df`` with its members' employment, income, debt and credit enquiries as features.

    A missing value is 0 and sets a flag of its own, so a model can weigh it freely.
    """
    values = {"income": F.log1p("Renta_Mensual"), "debt": F.log1p("Deuda_Vigente"), "enquiries": F.col("Consultas_Credito").cast("double")}
    known = profiles.select(F.col("Afiliado_Rut").alias("member_id"), key_text(F.trim("Situacion_Laboral")).alias("employment"),
                            *[v.alias(name) for name, v in values.items()])
    joined = df.join(known, "member_id", "left")
    return joined.select(*df.columns, F.coalesce("employment", F.lit("UNKNOWN")).alias("employment"),
                         *[F.coalesce(name, F.lit(0.0)).alias(name) for name in values],
                         *[F.isnull(name).cast("double").alias(f"no_{name}") for name in values])


def placement_propensity(merged: DataFrame, placements: DataFrame, campaigns: DataFrame, members: DataFrame, profiles: DataFrame,
                         period: int = 202406, profiled_on: dt.date = dt.date(2023, 12, 31), seed: int = 7) -> DataFrame:
    """Score the members of ``period``'s snapshot by their chance of taking a campaign loan if contacted.

    Examples are sent (campaign, member) pairs of campaigns that start after the day
    of the credit ``profiles``, which must not know the loans to be learnt, and before
    the period; the label is a loan placed for that campaign and member before it.
    Features: the member's finances, its segment and pre-approval in the campaign's
    start month, and its prior contacts and opens. Scored members get the features they
    hold at the period's first day.
    """
    first_day = dt.date(period // 100, period % 100, 1)
    loans = placements.where(F.col("eco_fecha_colocacion") < F.lit(first_day)).select(F.col("eco_cmp_id").alias("gst_cmp_id"), member_id_of("eco_nom_rut").alias("member_id")).where(
        F.col("member_id").isNotNull()).distinct().withColumn("took", F.lit(1.0))
    feats = contact_features(merged, campaigns, members)
    pairs = feats.where((F.col("start_date") > F.lit(profiled_on)) & (F.col("start_date") < F.lit(first_day))).groupBy("gst_cmp_id", "member_id").agg(
        F.min("segment").alias("segment"), F.max("preapproved_f").alias("preapproved_f"),
        F.min("prior_contacts_log").alias("prior_contacts_log"), F.min("prior_open_rate").alias("prior_open_rate"))
    labelled = pairs.join(loans, ["gst_cmp_id", "member_id"], "left").withColumn("label", F.coalesce("took", F.lit(0.0)))
    # Every pipeline stage reads the training set; it is built once and cut from its lineage.
    train = checkpointed(with_finances(labelled, profiles))
    history = merged.where(F.col("gst_enviado") & (F.col("gst_fecha") < F.lit(first_day))).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("gst_abierto", F.lit(False))).alias("o"))
    snap = snapshot_rows(members.where(F.col("Periodo") == F.lit(period)))
    audience = snap.join(history, "member_id", "left").select(
        "member_id", F.coalesce("segment", F.lit("UNKNOWN")).alias("segment"), "preapproved",
        F.coalesce(F.col("preapproved").cast("double"), F.lit(0.0)).alias("preapproved_f"),
        F.log1p(F.coalesce("n", F.lit(0))).alias("prior_contacts_log"),
        F.coalesce(F.try_divide(F.col("o").cast("double"), F.col("n").cast("double")), F.lit(0.0)).alias("prior_open_rate"),
    )
    model = _fit(_pipeline(["segment", "employment"], NUMERIC + FINANCES, "label", seed), train)
    return _score(model, with_finances(audience, profiles)).select("member_id", "segment", "preapproved", "score")
