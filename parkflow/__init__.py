"""parkflow: car-park occupancy feeds as Spark DataFrame and Structured Streaming jobs.

The library reads paged JSON feeds and message logs, stamps readings with 5-minute
slots, cleans and filters them, keeps a slot-partitioned CSV history, answers
"which car parks had space at this time?" and exports GeoJSON for a map.

Layout:

- ``functions``: column expressions (time slots, counts, JSON codecs, colours).
- ``operators``: ``DataFrame -> DataFrame`` transforms that compose with ``df.transform``.
- ``sources`` / ``sinks``: readers and writers for feeds, messages, history and GeoJSON.
- ``streaming``: the long-running ingest, poll and export queries.
- ``plans``: whole jobs over a folder of tables, one function per job.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
