"""Fixed schemas. Nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# Fields of one car-park item inside a feed page's "value" array, as named by the feed.
ITEM_FIELDS = ("CarParkID", "Development", "Location", "AvailableLots", "LotType")

# Fields of one reading as carried in a message payload, in payload order.
READING_FIELDS = ("dt", "id", "development", "location", "availableLots", "lotType")

# Stored history layout: CSV columns by position, then the directory key.
HISTORY_CSV_COLUMNS = ("dt", "id", "development", "availableLots", "lat", "lon")
HISTORY_COLUMNS = HISTORY_CSV_COLUMNS + ("_dt",)

ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])

# Items stay text at first, so that an odd one does not spoil its page.
PAGE_BODY_SCHEMA = T.StructType([T.StructField("value", T.ArrayType(T.StringType()))])

READING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])

HISTORY_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_CSV_COLUMNS])

HISTORY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS])

PAGE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("poll_ts", T.TimestampType()),
    T.StructField("skip", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("dt", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("development", T.StringType()),
        T.StructField("available", T.LongType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.StringType())),
    ])),
])
