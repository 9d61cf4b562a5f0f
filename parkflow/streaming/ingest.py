"""Ingest: the message log to slot-partitioned CSV history.

One stream reads the log and parses every message once. Of each batch, the readings go to
``history/_dt=KEY`` and the bad messages to ``quarantine/batch=N``. A batch that runs again after a
fault finishes what it began, so nothing is written twice and no message is missing
from both. A late message lands under its own slot's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parkflow.operators.messages import decode_messages, split_messages, to_history
from parkflow.session import fresh_dir, remove_folder
from parkflow.sinks.history import write_history_batch


def ingest_history(messages: DataFrame, types=("Y",), tz: str = "Asia/Singapore") -> DataFrame:
    """The history rows of a (streaming or batch) message DataFrame; bad messages left out."""
    return decode_messages(messages, on_error="drop", keep=()).transform(to_history, types, tz)


def ingest_batch(messages: DataFrame, batch_id: int, history_path: str, quarantine_path: str,
                 types=("Y",), tz: str = "Asia/Singapore") -> None:
    """Write one batch of messages; safe to call again for the same batch."""
    scratch = fresh_dir(messages.sparkSession, f"ingest-batch-{batch_id}")
    try:
        good, bad = split_messages(messages, keep=(), scratch=scratch)
        write_history_batch(to_history(good, types, tz), history_path, f"ingest-{batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    finally:
        remove_folder(messages.sparkSession, scratch)


def start_ingest(messages: DataFrame, history_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None, types=("Y",), tz: str = "Asia/Singapore") -> StreamingQuery:
    """Start the ingest on a message stream; 5-minute processing-time trigger by default.

    Pass ``trigger={"availableNow": True}`` to process what is there and stop, as for
    a backfill or a test. Batches are told apart by their number, so a history folder belongs
    to one checkpoint.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, history_path, quarantine_path, types, tz)

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The bad messages set aside so far: partition, offset and value."""
    return spark.read.schema("partition int, offset long, value binary").parquet(quarantine_path).select("partition", "offset", "value")
