"""Publishing messages: one keyless message per row, to a Kafka topic or a message folder.

A message folder is a Parquet table of ``key, value`` (plus any provenance columns) that
a file stream can follow like a topic. Either way a failed send fails the write; no row
is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, target: str, fmt: str = "folder",
                   options: dict | None = None, extra_columns=(), mode: str = "append") -> None:
    """Publish ``key`` and ``value`` of every row.

    ``fmt="kafka"``: ``target`` is the topic and ``options`` carry the
    ``kafka.bootstrap.servers`` setting. ``fmt="folder"``: ``target`` is a folder,
    which ``mode="overwrite"`` replaces as a whole.
    """
    cols = ["key", "value", *extra_columns]
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .options(**(options or {})).option("topic", target).save())
    elif fmt == "folder":
        messages.select(*cols).write.mode(mode).options(**(options or {})).parquet(target)
    else:
        raise ValueError(f"unknown message target format {fmt!r}")
