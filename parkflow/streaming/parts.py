"""An export in parts: when history files arrive, only their own rows are worked on.

History files never change; they come and expire. So the rows of a new file become GeoJSON documents
of bounded size once, and an index lists the documents of all files within retention. The index is
replaced in one step, after the documents it names are there, so readers who start from it always
find the whole export. Document names follow from the file, so a batch that runs again
writes the same documents and lists them once.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parkflow.functions.color import DEFAULT_STOPS
from parkflow.operators.common import materialize
from parkflow.operators.geojson import COLLECTION_HEAD, COLLECTION_TAIL, colored_features
from parkflow.operators.views import slot_seconds
from parkflow.schemas import FEATURE_SCHEMA
from parkflow.session import fresh_dir, remove_folder, storage
from parkflow.sinks.geojson import publish_documents
from parkflow.sources.history import watch_history

#: Features in one document at most.
PART = 5000
INDEX = "index.json"
LISTED = T.StructType([T.StructField("slot", T.StringType()), T.StructField("path", T.StringType()),
                       T.StructField("arrived", T.LongType()), T.StructField("features", T.LongType())])


def part_documents(rows: DataFrame, stops=DEFAULT_STOPS) -> DataFrame:
    """GeoJSON documents of history rows that have file_path and file_mtime, with what the index says of each.

    A document holds features of one file and slot. ``arrived`` is the file's time in microseconds.
    """
    features = colored_features(rows, stops, keep=("file_path", "file_mtime"))
    source = ("file_path", "file_mtime", "dt")
    number = F.row_number().over(Window.partitionBy(*source).orderBy("feature"))
    parts = features.withColumn("part", F.floor((number - 1) / PART)).groupBy(*source, "part").agg(
        F.array_join(F.array_sort(F.collect_list("feature")), ",").alias("text"), F.count("*").alias("features"))
    name = F.sha1(F.to_json(F.struct("file_path", F.unix_micros("file_mtime").alias("at"), "dt", "part")))
    return parts.select(F.col("dt").alias("slot"), F.concat(F.lit("parts/"), name, F.lit(".geojson")).alias("path"),
                        F.unix_micros("file_mtime").alias("arrived"), "features",
                        F.concat(F.lit(COLLECTION_HEAD), "text", F.lit(COLLECTION_TAIL)).alias("document"))


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """The documents that make up the export now: slot, path below ``out``, arrived and features."""
    filesystem, index = storage(spark, f"{out}/{INDEX}")
    if not filesystem.exists(index):
        return spark.createDataFrame([], LISTED)
    schema = T.StructType([T.StructField("documents", T.ArrayType(LISTED))])
    text = spark.read.text(index.toString(), wholetext=True)
    return text.select(F.inline(F.from_json("value", schema)["documents"]))


def refresh_parts(rows: DataFrame, out: str, as_of, hours: float = 3, stops=DEFAULT_STOPS,
                  on_expired: Callable[[DataFrame], None] | None = None) -> None:
    """Add the rows of new history files to the export under ``out`` and leave out what is past retention.

    Documents no longer listed stay where they are; ``on_expired`` gets their index rows, to remove them
    once no reader needs them.
    """
    spark = rows.sparkSession
    bound = (slot_seconds(as_of) - int(hours * 3600)) * 1_000_000
    scratch = fresh_dir(spark, "export-parts")
    try:
        new = materialize(part_documents(rows.where(F.unix_micros("file_mtime") >= bound), stops), "documents", scratch)
        publish_documents(new, out)
        known = materialize(read_index(spark, out).unionByName(new.drop("document")).dropDuplicates(["path"]), "index", scratch)
        listed = F.array_sort(F.collect_list(F.struct("slot", "path", "arrived", "features")))
        index = known.where(F.col("arrived") >= bound).agg(F.to_json(F.struct(listed.alias("documents"))).alias("document"))
        publish_documents(index.withColumn("path", F.lit(INDEX)), out)
        if on_expired:
            on_expired(known.where(F.col("arrived") < bound))
    finally:
        remove_folder(spark, scratch)


def start_parts(spark: SparkSession, root: str, out: str, checkpoint: str, hours: float = 3, stops=DEFAULT_STOPS,
                clock: Callable[[], object] | None = None, on_expired: Callable[[DataFrame], None] | None = None,
                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch ``root`` for new history files and keep the export under ``out`` up to date; every 5 seconds by default.

    ``clock`` gives "now" for retention (default: the current UTC time).
    """
    now = clock or (lambda: _dt.datetime.now(_dt.timezone.utc))

    def run(batch: DataFrame, batch_id: int) -> None:
        refresh_parts(batch, out, now(), hours, stops, on_expired)

    return (watch_history(spark, root, max_files_per_trigger, with_file=True).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_parts(spark: SparkSession, out: str) -> DataFrame:
    """The features of the whole export, read from the documents that the index lists."""
    schema = T.StructType([T.StructField("features", T.ArrayType(FEATURE_SCHEMA))])
    listed = read_index(spark, out).select("path")
    if listed.isEmpty():
        return spark.createDataFrame([], FEATURE_SCHEMA)
    texts = spark.read.text(f"{out}/parts", wholetext=True).select(F.regexp_extract("_metadata.file_path", "parts/[^/]*$", 0).alias("path"), "value")
    return texts.join(listed, "path").select(F.inline(F.from_json("value", schema)["features"]))
