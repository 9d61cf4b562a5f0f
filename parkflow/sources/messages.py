"""The message log as a stream: a Kafka topic or a message folder.

A message folder holds Parquet files with the columns of a Kafka record (topic,
partition, offset, timestamp, key, value); new files are new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def read_messages(spark: SparkSession, source: str, fmt: str = "folder", starting: str = "latest",
                  options: dict | None = None, max_files_per_trigger: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the log; nothing is decoded here.

    For Kafka, ``source`` is the topic and ``starting`` the starting offsets
    ("latest" when a query starts fresh, as the original consumer did; "earliest" to
    replay). A message folder is always read from its first file. The position is kept
    in the checkpoint of the query that consumes the stream. ``max_offsets_per_trigger``
    (Kafka) and ``max_files_per_trigger`` (folder) bound a micro-batch, so a backfill of
    a long log runs as many bounded batches instead of one huge one.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", starting).options(**(options or {})))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*MESSAGE_COLUMNS)
    if fmt != "folder":
        raise ValueError(f"unknown message source format {fmt!r}")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*MESSAGE_COLUMNS)
