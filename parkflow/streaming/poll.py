"""Poll job: landed feed pages to one stamped JSON message per car-park item.

Pages are landed raw first (:func:`land_polls`: one file per poll, once all its pages are
there, so each poll is whole within a batch); each micro-batch removes repeated pages, cuts every poll at its first
failed or empty page, stamps the slot, publishes the messages and stores the per-poll
counts. Output of batch N replaces the ``batch=N`` folders, so a message folder holds
everything once after a replay. A Kafka topic gets a replayed batch again (at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkflow.operators.messages import encode_messages
from parkflow.operators.common import compute_once, materialize
from parkflow.operators.pages import kept_items, page_items, page_rows, poll_counts
from parkflow.schemas import PAGE_SCHEMA
from parkflow.session import fresh_dir, remove_folder
from parkflow.sinks.messages import write_messages

MESSAGE_EXTRA = ("feed", "poll_ts", "dt", "id", "development", "location", "availableLots", "lotType")


def poll_messages(pages: DataFrame, minutes: int = 5, scratch: str | None = None,
                  rows: DataFrame | None = None) -> DataFrame:
    """Messages of a batch of landed pages: feed, poll_ts, the six reading fields, key, value."""
    items = kept_items(pages, minutes, scratch=scratch, rows=rows)
    return encode_messages(items.select(*MESSAGE_EXTRA))


def publish_batch(pages: DataFrame, batch_id: int, messages_path: str, counts_path: str,
                  minutes: int = 5, fmt: str = "folder", options: dict | None = None) -> None:
    """One micro-batch of the poll job; safe to call again for the same batch."""
    spark = pages.sparkSession
    pages = pages.persist()
    scratch = fresh_dir(spark, f"poll-batch-{batch_id}")
    try:
        rows = materialize(page_rows(pages), "page-rows", scratch)
        messages = poll_messages(pages, minutes, scratch, rows)
        if fmt == "folder":
            write_messages(messages, f"{messages_path}/batch={batch_id}", "folder", options, MESSAGE_EXTRA, "overwrite")
        else:
            write_messages(messages, messages_path, fmt, options)
        poll_counts(pages, scratch, rows=rows).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
    finally:
        pages.unpersist()
        remove_folder(spark, scratch)


#: A page as it waits for the rest of its poll, and a page of a whole poll.
WAITING = "skip long, fetched long, rank int, status string, body string, error string"
WHOLE = f"feed string, polled long, {WAITING}, whole long, pages long"


def gather(page_size: int):
    """Hold the pages of one poll back until its end and all pages below it are there.

    The state has the pages up to the smallest end seen so far, and nothing but a mark once the
    poll was handed on, so late and repeated pages don't hand it on again.
    """
    names = [field.split()[0] for field in WAITING.split(", ")]

    def run(key, frames, state):
        import json

        import pandas as pd
        landed, held = state.get if state.exists else (False, "[]")
        known = {page[0]: page for page in json.loads(held)}
        for frame in frames:
            for page in frame[names].itertuples(index=False, name=None):
                first = known.get(page[0])
                if not landed and (first is None or page[1:3] < tuple(first[1:3])):
                    known[page[0]] = page
        end = min((skip for skip, page in known.items() if page[2] < 2), default=None)
        if end is not None:
            known = {skip: page for skip, page in known.items() if skip <= end}
            below = range(0, end, page_size)
            if all(skip in known for skip in below):
                whole = max(known[skip][1] for skip in (*below, end))
                rows = [(*key, *known[skip], whole, len(below)) for skip in sorted(known)]
                landed, known = True, {}
                yield pd.DataFrame(rows, columns=[field.split()[0] for field in WHOLE.split(", ")])
        state.update((landed, json.dumps(list(known.values()))))

    return run


def whole_polls(pages: DataFrame, page_size: int = 500) -> DataFrame:
    """From a stream of page responses, in order of arrival and all feeds mixed, the pages of whole polls.

    A poll is whole once its end, the smallest skip with a failed or empty page, and every page at
    skip 0, ``page_size``, ... below it have arrived. Its pages then come out together, once, with
    ``whole_at`` (when the last of them arrived) and ``pages`` (how many lie below the end). Of
    repeated pages the first to arrive counts; of those that arrive at the same time a
    failed one, then an empty one. There is no time limit, so a feed that lags behind loses no poll.
    """
    size = F.size("items")
    rank = F.when(F.col("items").isNull(), 0).when(size == 0, 1).otherwise(2)
    narrow = compute_once(pages.select(*PAGE_SCHEMA.names), items=page_items()).select(
        "feed", F.unix_micros("poll_ts").alias("polled"), "skip", F.unix_micros("fetched_at").alias("fetched"), rank.alias("rank"),
        F.col("status").cast("string").alias("status"), "body", "error")
    whole = narrow.groupBy("feed", "polled").applyInPandasWithState(gather(page_size), WHOLE, "landed boolean, pages string", "append", "NoTimeout")
    return whole.select("feed", F.timestamp_micros("polled").alias("poll_ts"), "skip", F.timestamp_micros("fetched").alias("fetched_at"),
                        F.col("status").cast("int").alias("status"), "body", "error", F.timestamp_micros("whole").alias("whole_at"), "pages")


def land_polls(pages: DataFrame, landing: str, checkpoint: str, trigger: dict | None = None, page_size: int = 500) -> StreamingQuery:
    """Write each poll of a stream of page responses as one file, once it is whole.

    The checkpoint has the pages that wait, and the sink's commit log keeps a replayed batch from
    landing twice, so the job can be stopped at any time.
    """
    poll = F.sha1(F.to_json(F.struct("feed", F.unix_micros("poll_ts").alias("poll_ts"))))
    landed = whole_polls(pages, page_size).withColumn("poll", poll).repartition("poll")
    return (landed.writeStream.format("parquet").partitionBy("poll")
            .option("path", landing).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def landed_polls(spark: SparkSession, landing: str) -> DataFrame:
    """The whole polls of a landing folder: feed, poll_ts, whole_at and pages."""
    schema = "feed string, poll_ts timestamp, whole_at timestamp, pages long"
    return spark.read.schema(schema).parquet(landing).select("feed", "poll_ts", "whole_at", "pages").distinct()


def read_landed_pages(spark: SparkSession, landing: str, polls_per_batch: int | None = None) -> DataFrame:
    """Landed pages as a stream; one file per poll, so ``polls_per_batch`` bounds a batch."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if polls_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(polls_per_batch))
    return reader.parquet(landing).select(*PAGE_SCHEMA.names)


def start_poll_job(pages: DataFrame, messages_path: str, counts_path: str, checkpoint: str,
                   trigger: dict | None = None, minutes: int = 5, fmt: str = "folder",
                   options: dict | None = None) -> StreamingQuery:
    """Start the poll job on a stream of landed pages; 5-minute trigger by default."""
    def run(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, messages_path, counts_path, minutes, fmt, options)
    return (pages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def read_published(spark: SparkSession, messages_path: str) -> DataFrame:
    """Messages published to a message folder, with their provenance columns."""
    return spark.read.parquet(messages_path).select(*MESSAGE_EXTRA, "key", "value").drop("batch")


def read_poll_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.parquet(counts_path).select("feed", "poll_ts", "fetched", "truncated")

