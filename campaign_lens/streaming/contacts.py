"""Streaming upsert of contact responses into the keyed contacts table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators.engagement import fold_contacts, merge_contacts
from campaign_lens.streaming.common import SNAPSHOT_BATCHES, batch_folder, compact, drain, read_changes, read_table_stream

STATE_SCHEMA = ("gst_cmp_id bigint, member_id bigint, gst_canal string, gst_fecha timestamp_ntz, gst_enviado boolean, "
                "gst_recibido smallint, gst_abierto boolean, gst_click boolean, gst_desuscrito boolean")


def run_contacts_upsert_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None, snapshot_batches: int = SNAPSHOT_BATCHES) -> None:
    """Fold the contact files available in ``source_dir`` into the keyed table and stop (resumable).

    Every micro-batch writes the merged values of its own contacts to
    ``<out_dir>/changes/batch_id=N``, and every ``snapshot_batches`` batches the
    whole table is stored anew. Late, repeated and out-of-order updates are
    absorbed by the merge itself. The stream itself keeps no state.
    """
    root = os.path.join(out_dir, "changes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_contacts(batch).drop("gst_nom_rut").write.mode("overwrite").parquet(batch_folder(root, batch_id))
        compact(batch.sparkSession, root, STATE_SCHEMA, fold_contacts, batch_id, snapshot_batches)

    drain(read_table_stream(spark, "contacts", source_dir, max_files_per_trigger).writeStream.foreachBatch(sink), checkpoint_dir)


def keyed_contacts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed contacts table: its latest snapshot with the changes since."""
    return fold_contacts(read_changes(spark, os.path.join(out_dir, "changes"), STATE_SCHEMA))
