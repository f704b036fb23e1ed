"""Streaming mail jobs: live roster metrics and unsubscribe blacklisting."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.functions.ids import member_id_of, rut_text
from campaign_lens.functions.text import is_set
from campaign_lens.operators.engagement import collapse_mail_log, mail_roster_metrics
from campaign_lens.operators.sizing import broadcast_if_small
from campaign_lens.streaming.common import SNAPSHOT_BATCHES, batch_folder, compact, drain, read_changes, read_table_stream

MEMBER_STATE_SCHEMA = ("ges_nomina int, member_id bigint, sent boolean, opened boolean, clicked boolean, bounced boolean, "
                       "unsubscribed boolean, first_send_date date, first_action_date date, last_action_date date")
METRICS_SCHEMA = ("ges_nomina int, members_sent bigint, bounce_rate double, open_rate double, click_rate double, "
                  "unsubscribe_rate double, mean_days_to_first_action double")
BLACKLIST_SCHEMA = "Afiliado_Rut string, Camp_Id int, Nomina_Id int, Email string"
BLACKLIST_COLUMNS = ("Afiliado_Rut", "Camp_Id", "Nomina_Id", "Email")
#: Folder of the entries that a blacklist table began with.
OPENING = "opening"


def fold_member_states(states: DataFrame) -> DataFrame:
    return states.groupBy("ges_nomina", "member_id").agg(
        *[F.bool_or(c).alias(c) for c in ("sent", "opened", "clicked", "bounced", "unsubscribed")],
        F.min("first_send_date").alias("first_send_date"), F.min("first_action_date").alias("first_action_date"),
        F.max("last_action_date").alias("last_action_date"))


def run_mail_metrics_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, snapshot_batches: int = SNAPSHOT_BATCHES) -> None:
    """Process the mail_log files available in ``source_dir`` and stop (resumable).

    Each micro-batch writes the (roster, member) states of its own rows to
    ``<out_dir>/member_state/batch_id=N`` and the refreshed metrics of the
    rosters it touched to ``<out_dir>/metrics/batch_id=N``. The refresh reads
    the latest snapshot of all states, stored every ``snapshot_batches`` batches,
    and the changes since, so its cost does not grow with the stream's history.
    The stream itself keeps no state.
    """
    states_root = os.path.join(out_dir, "member_state")
    metrics_root = os.path.join(out_dir, "metrics")

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = batch_folder(states_root, batch_id)
        collapse_mail_log(batch).write.mode("overwrite").parquet(changes)
        touched = spark.read.schema(MEMBER_STATE_SCHEMA).parquet(changes).select("ges_nomina").distinct()
        states = read_changes(spark, states_root, MEMBER_STATE_SCHEMA).join(broadcast_if_small(touched), "ges_nomina", "left_semi")
        mail_roster_metrics(fold_member_states(states)).write.mode("overwrite").parquet(batch_folder(metrics_root, batch_id))
        compact(spark, states_root, MEMBER_STATE_SCHEMA, fold_member_states, batch_id, snapshot_batches)

    drain(read_table_stream(spark, "mail_log", source_dir, max_files_per_trigger).writeStream.foreachBatch(sink), checkpoint_dir)


def mail_metrics_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-roster metrics, from the latest snapshot of member states and the changes since."""
    states = read_changes(spark, os.path.join(out_dir, "member_state"), MEMBER_STATE_SCHEMA)
    return mail_roster_metrics(fold_member_states(states))


def run_unsubscribe_blacklist_stream(spark: SparkSession, source_dir: str, blacklist: DataFrame, out_dir: str,
                                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append entries for new unsubscribes arriving on the mail_log stream to the blacklist table.

    ``blacklist`` is the list as it stood before the stream began; it opens the
    table in ``out_dir``, which ``blacklist_table`` reads. Pairs
    (member, roster) are de-duplicated by the streaming state, so each is
    appended once across batches and restarts; covered pairs are removed by
    stream-static anti-joins. Entries land in ``<out_dir>/batch_id=N``.
    """
    blacklist.select(*BLACKLIST_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, OPENING))
    entries = blacklist.select(member_id_of("Afiliado_Rut").alias("member_id"), "Camp_Id", "Nomina_Id").where(
        F.col("member_id").isNotNull())
    for_roster = entries.where(F.col("Nomina_Id").isNotNull()).select("member_id", F.col("Nomina_Id").alias("ges_nomina")).distinct()
    everywhere = entries.where(F.col("Nomina_Id").isNull() & F.col("Camp_Id").isNull()).select("member_id").distinct()
    stream = read_table_stream(spark, "mail_log", source_dir, max_files_per_trigger)
    pairs = (
        stream.where(is_set("ges_desuscrito"))
        .select(member_id_of("ges_afiliado_rut").alias("member_id"), "ges_nomina")
        .where(F.col("member_id").isNotNull())
        .join(for_roster, ["member_id", "ges_nomina"], "left_anti")
        .join(everywhere, "member_id", "left_anti")
        .dropDuplicates(["member_id", "ges_nomina"])
    )
    new = pairs.select(rut_text("member_id").alias("Afiliado_Rut"), F.lit(None).cast("int").alias("Camp_Id"),
                       F.col("ges_nomina").cast("int").alias("Nomina_Id"), F.lit(None).cast("string").alias("Email"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    drain(new.writeStream.outputMode("append").foreachBatch(sink), checkpoint_dir)


def blacklist_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The whole blacklist: the entries it began with and those appended since."""
    opening = spark.read.schema(BLACKLIST_SCHEMA).parquet(os.path.join(out_dir, OPENING))
    return opening.unionByName(appended_blacklist(spark, out_dir))


def appended_blacklist(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entries that the stream has appended to the blacklist so far."""
    return read_changes(spark, out_dir, BLACKLIST_SCHEMA)
