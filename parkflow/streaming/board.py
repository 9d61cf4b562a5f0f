"""A live board: each car park's newest known free spaces, kept up to date from the message log.

Of two readings the board always prefers the same one, whichever comes first and however often.
So a batch only has to be merged with the board as it stands, and a batch that runs again
changes nothing. Each batch writes the merged board to a new folder, and readers take the newest
complete one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkflow.functions.text import leading_int
from parkflow.operators.messages import decode_messages, exclude_lot_types
from parkflow.session import remove_folder, storage

BOARD = "id string, lotType string, slot timestamp, available long, development string, location string"
#: A UTC time to the second, with or without zero milliseconds.
UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.000)?Z\z"
COMPLETE = "_COMPLETE"


def newest_readings(readings: DataFrame) -> DataFrame:
    """One row per site and lot type: the highest count of its newest slot.

    Of several readings with that count, the one with the smallest development and then location
    stands; null comes first. A plain minimum, so a site with very many readings travels as a few rows.
    """
    # The complement turns the order of whole numbers round and never overflows.
    order = F.struct(F.bitwise_not(F.unix_seconds("slot")).alias("slot"), F.bitwise_not(F.col("available")).alias("available"), "development", "location")
    best = readings.groupBy("id", "lotType").agg(F.min(order).alias("best"))
    return best.select("id", "lotType", F.timestamp_seconds(F.bitwise_not("best.slot")).alias("slot"),
                       F.bitwise_not("best.available").alias("available"), "best.development", "best.location")


def board_readings(messages: DataFrame, types=("Y",)) -> DataFrame:
    """The readings of a batch of messages that count: with an id, a lot type, a UTC time and a free-space count."""
    readings = exclude_lot_types(decode_messages(messages, on_error="drop", keep=()), types)
    slot = F.when(F.col("dt").rlike(UTC_TEXT), F.try_to_timestamp("dt"))
    rows = readings.select("id", "lotType", slot.alias("slot"), leading_int("availableLots").alias("available"), "development", "location")
    return rows.where(F.col("id").isNotNull() & F.col("slot").isNotNull() & F.col("available").isNotNull())


def newest_version(spark: SparkSession, board: str) -> str | None:
    """The folder name of the newest complete board; null if there is none yet."""
    filesystem, folder = storage(spark, board)
    if not filesystem.exists(folder):
        return None
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    names = sorted((status.getPath().getName() for status in filesystem.listStatus(folder)), reverse=True)
    return next((name for name in names if filesystem.exists(path_of(path_of(folder, name), COMPLETE))), None)


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as of the last finished batch; empty before the first."""
    version = newest_version(spark, board)
    return spark.read.schema(BOARD).parquet(f"{board}/{version}") if version else spark.createDataFrame([], BOARD)


def update_board(messages: DataFrame, board: str, types=("Y",)) -> str:
    """Merge a batch of messages into the stored board; returns the folder of the new version."""
    spark = messages.sparkSession
    before = newest_version(spark, board)
    rows = newest_readings(board_readings(messages, types))
    if before:
        rows = newest_readings(rows.unionByName(spark.read.schema(BOARD).parquet(f"{board}/{before}")))
    number = int(before.partition("-")[0]) + 1 if before else 0
    version = f"{board}/{number:012d}-{uuid.uuid4().hex}"
    rows.write.parquet(version)
    filesystem, folder = storage(spark, version)
    filesystem.create(spark._jvm.org.apache.hadoop.fs.Path(folder, COMPLETE)).close()
    return version


def start_board(messages: DataFrame, board: str, checkpoint: str, trigger: dict | None = None, types=("Y",),
                on_update: Callable[[str], None] | None = None) -> StreamingQuery:
    """Keep the board under ``board`` up to date from a message stream; every 5 seconds by default.

    The checkpoint has the position in the log. A restart goes on from there and from the stored board. Only one
    stream may write a board. Of the versions that a run wrote, the last three are kept, for readers that are
    still at work. ``on_update`` is told the folder of each new version.
    """
    written: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        written.append(update_board(batch, board, types))
        while len(written) > 3:
            remove_folder(batch.sparkSession, written.pop(0))
        if on_update:
            on_update(written[-1])

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
