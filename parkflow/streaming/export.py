"""Export: when history files arrive, rebuild and publish the GeoJSON document.

Each micro-batch of new files triggers one rebuild from all retained history (not
just the new files), published atomically; then the files past retention are listed
and handed to ``on_expired``. New files that arrive during a rebuild are batched into
the next trigger rather than dropped.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parkflow.functions.color import DEFAULT_STOPS
from parkflow.operators.geojson import colored_features, to_features
from parkflow.operators.history import expired_files, expired_files_by_slot, retained_history
from parkflow.sinks.geojson import publish_geojson
from parkflow.sources.history import history_files, scan_history, watch_history


def rebuild_export(spark: SparkSession, root: str, out_path: str, as_of, hours: float = 3,
                   stops=None, on_expired: Callable[[DataFrame], None] | None = None,
                   by: str = "mtime", tz: str = "Asia/Singapore") -> int:
    """Publish the features of all history retained at ``as_of``; then report expired files.

    With ``stops`` the features carry their colour. Expiry runs after publishing, so
    one export can still hold rows that expire right after it. ``by="mtime"`` judges
    files by modification time (an old slot in a new file is kept); ``by="slot"`` by
    their ``_dt`` key read in ``tz``.
    """
    history = scan_history(spark, root, with_file=True)
    kept = retained_history(history, as_of, hours)
    features = colored_features(kept, stops) if stops else to_features(kept)
    n = publish_geojson(features, out_path)
    if on_expired is not None:
        files = history_files(spark, root)
        if by == "slot":
            on_expired(expired_files_by_slot(files, as_of, hours, tz))
        else:
            on_expired(expired_files(files, as_of, hours))
    return n


def start_export(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                 hours: float = 3, stops=DEFAULT_STOPS, clock: Callable[[], object] | None = None,
                 on_expired: Callable[[DataFrame], None] | None = None,
                 trigger: dict | None = None, by: str = "mtime") -> StreamingQuery:
    """Watch ``root`` for new history files and rebuild the export on each batch.

    ``clock`` gives "now" for retention (default: the current UTC time); the trigger
    polls every 5 seconds by default.
    """
    now = clock or (lambda: _dt.datetime.now(_dt.timezone.utc))

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rebuild_export(spark, root, out_path, now(), hours, stops, on_expired, by)

    return (watch_history(spark, root).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
