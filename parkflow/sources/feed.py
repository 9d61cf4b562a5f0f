"""The offset-paged JSON feed as a Spark data source, in batch and as a stream.

A snapshot is read by requesting ``skip`` = 0, 500, 1000, ... until a page is empty or
fails. The number of pages is not known in advance, so input partition ``i`` of ``n``
requests pages ``i, i + n, i + 2n, ...`` and stops at its own first empty or failed
page; :func:`parkflow.operators.pages.trim_pages` then applies the poll-wide cut-off.
With many snapshots at once, a task reads several such series of pages in turn.
Each request is one landed page row ``(feed, poll_ts, skip, fetched_at, status, body,
error)``, so raw pages can be kept before anything is parsed.

Endpoints are ``http(s)://`` URLs (``$skip`` is added to the query and the key is sent
in an ``AccountKey`` header, never logged or stored in offsets) or folders of page
files for replay: ``<folder>/<skip>.json`` holds a body, ``<skip>.error`` a transport
error, and a missing file is a failed request.

As a stream, offsets count polls, for each folder endpoint on its own: one that lags
behind loses nothing. Its polls are its sub-folders, taken in name order. For URLs an offset is a poll interval since the epoch: each micro-batch
reads one live snapshot stamped with the interval it ends at, so a retried batch may
see newer data (keep the landed pages as the replayable record).
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import sys
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

from parkflow.schemas import PAGE_SCHEMA
from parkflow.session import ship_package

FORMAT = "paged_feed"
#: Up to so many series of pages, each has a task of its own. Starting a task takes longer than reading
#: a few pages, so with more of them a task takes several, up to SERIES_PER_TASK.
SINGLE_TASKS = 64
SERIES_PER_TASK = 32


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def fetch_page(endpoint: str, skip: int, key: str | None, timeout: float) -> tuple:
    """(status, body, error) of one page request."""
    if endpoint.startswith(("http://", "https://")):
        sep = "&" if "?" in endpoint else "?"
        url = f"{endpoint}{sep}{urllib.parse.urlencode({'$skip': skip})}"
        request = urllib.request.Request(url, headers={"AccountKey": key or "", "accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"
    folder = endpoint[len("file://"):] if endpoint.startswith("file://") else endpoint
    body_file = os.path.join(folder, f"{skip}.json")
    error_file = os.path.join(folder, f"{skip}.error")
    if os.path.exists(body_file):
        with open(body_file, encoding="utf-8") as f:
            return 200, f.read(), None
    if os.path.exists(error_file):
        with open(error_file, encoding="utf-8") as f:
            return None, None, f.read()
    return 404, None, None


def _page_ends(body: str | None) -> bool:
    """True when a page ends the snapshot: failed (no usable value array) or empty."""
    if body is None:
        return True
    try:
        value = json.loads(body).get("value")
    except Exception:
        return True
    return not isinstance(value, list) or len(value) == 0


class Stride:
    """Every ``stride``-th page of one snapshot from page ``first`` on."""

    def __init__(self, feed: str, endpoint: str, poll_ts, first: int, stride: int):
        self.feed, self.endpoint, self.poll_ts = feed, endpoint, poll_ts
        self.first, self.stride = first, stride


class StridesPartition(InputPartition):
    def __init__(self, strides: list[Stride]):
        self.strides = strides


def _tasks(strides: list[Stride]) -> list[StridesPartition]:
    size = min(SERIES_PER_TASK, -(-len(strides) // SINGLE_TASKS)) or 1
    return [StridesPartition(strides[i:i + size]) for i in range(0, len(strides), size)]


def _read_stride(p: Stride, page_size: int, key: str | None, timeout: float):
    index = p.first
    while True:
        skip = index * page_size
        status, body, error = fetch_page(p.endpoint, skip, key, timeout)
        yield (p.feed, p.poll_ts, skip, _now(), status, body, error)
        if status != 200 or _page_ends(body):
            return
        index += p.stride


class _Settings:
    def __init__(self, options: dict):
        self.endpoints = [e for e in options.get("endpoints", options.get("endpoint", "")).split("\n") if e]
        self.feeds = [f for f in options.get("feeds", "").split("\n") if f] or [
            options.get("feed", "feed")] * len(self.endpoints)
        self.page_size = int(options.get("page_size", 500))
        self.stride = int(options.get("partitions_per_endpoint", 4))
        self.timeout = float(options.get("timeout_seconds", 5))
        self.key = options.get("account_key")


class FeedReader(DataSourceReader):
    """One snapshot per endpoint, stamped with the ``poll_ts`` option (ISO text).

    A replayed folder with a ``poll_ts.txt`` keeps its recorded time. Without either,
    the time the reader was created is used, which differs between scans of the
    same DataFrame; land the pages before reading them twice.
    """

    def __init__(self, options: dict):
        self.s = _Settings(options)
        stamp = options.get("poll_ts")
        self.poll_ts = _dt.datetime.fromisoformat(stamp) if stamp else _now()

    def partitions(self):
        parts = []
        for f, e in zip(self.s.feeds, self.s.endpoints):
            folder = e[len("file://"):] if e.startswith("file://") else e
            recorded = (not e.startswith(("http://", "https://"))
                        and os.path.exists(os.path.join(folder, "poll_ts.txt")))
            poll_ts = _poll_time(folder, 0, 0) if recorded else self.poll_ts
            parts += [Stride(f, e, poll_ts, i, self.s.stride) for i in range(self.s.stride)]
        return _tasks(parts)

    def read(self, partition):
        for stride in partition.strides:
            yield from _read_stride(stride, self.s.page_size, self.s.key, self.s.timeout)


class FeedStreamReader(DataSourceStreamReader):
    """Offsets count the polls of each endpoint; poll ``k`` of a folder is its ``k``-th sub-folder."""

    def __init__(self, options: dict):
        self.s = _Settings(options)
        self.interval = int(options.get("interval_minutes", 5)) * 60

    def _polls(self, endpoint: str) -> list[str]:
        folder = endpoint[len("file://"):] if endpoint.startswith("file://") else endpoint
        return sorted(d for d in os.listdir(folder) if not d.startswith((".", "_")))

    def _live(self) -> bool:
        return any(e.startswith(("http://", "https://")) for e in self.s.endpoints)

    def _interval_now(self) -> int:
        return int(_now().timestamp()) // self.interval

    def initialOffset(self):
        # A live feed starts with the current interval; a replayed one with its first poll.
        return {"poll": self._interval_now() - 1} if self._live() else {e: 0 for e in self.s.endpoints}

    def latestOffset(self):
        if self._live():
            return {"poll": self._interval_now()}
        return {e: len(self._polls(e)) for e in self.s.endpoints}

    def partitions(self, start, end):
        if self._live():
            # One snapshot per batch, however many intervals passed since the last one.
            poll_ts = _dt.datetime.fromtimestamp(end["poll"] * self.interval, tz=_dt.timezone.utc)
            return _tasks([Stride(f, e, poll_ts, i, self.s.stride)
                           for f, e in zip(self.s.feeds, self.s.endpoints) for i in range(self.s.stride)])
        parts = []
        for feed, endpoint in zip(self.s.feeds, self.s.endpoints):
            polls = self._polls(endpoint)
            for k in range(start.get(endpoint, 0), end.get(endpoint, 0)):
                target = os.path.join(endpoint, polls[k])
                poll_ts = _poll_time(target, k, self.interval)
                parts += [Stride(feed, target, poll_ts, i, self.s.stride) for i in range(self.s.stride)]
        return _tasks(parts)

    def read(self, partition):
        for stride in partition.strides:
            yield from _read_stride(stride, self.s.page_size, self.s.key, self.s.timeout)

    def commit(self, end):
        pass


def _poll_time(folder: str, k: int, interval: int) -> _dt.datetime:
    """A replayed poll's time: from ``poll_ts.txt`` (ISO text) in its folder, else k intervals."""
    stamp = os.path.join(folder, "poll_ts.txt")
    if os.path.exists(stamp):
        with open(stamp, encoding="utf-8") as f:
            return _dt.datetime.fromisoformat(f.read().strip())
    return _dt.datetime.fromtimestamp(k * interval, tz=_dt.timezone.utc)


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its classes are shipped by value, so Python workers (including
    the one that plans a streaming source on the driver) need not import this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ship_package(spark)
    spark.dataSource.register(PagedFeedSource)


def scan_feed(spark: SparkSession, endpoints: list[str], feeds: list[str] | None = None,
              page_size: int = 500, account_key: str | None = None, partitions_per_endpoint: int = 4,
              poll_ts: _dt.datetime | None = None) -> DataFrame:
    """One snapshot of each endpoint as landed page rows, all stamped with one poll time."""
    register(spark)
    stamp = (poll_ts or _now()).isoformat()
    reader = (spark.read.format(FORMAT).option("endpoints", "\n".join(endpoints)).option("poll_ts", stamp)
              .option("page_size", page_size).option("partitions_per_endpoint", partitions_per_endpoint))
    if feeds:
        reader = reader.option("feeds", "\n".join(feeds))
    if account_key:
        reader = reader.option("account_key", account_key)
    return reader.load()


def poll_feed(spark: SparkSession, endpoints: list[str], feeds: list[str] | None = None,
              page_size: int = 500, account_key: str | None = None, interval_minutes: int = 5,
              partitions_per_endpoint: int = 4) -> DataFrame:
    """An unbounded stream of snapshots, one landed page row per request."""
    register(spark)
    reader = (spark.readStream.format(FORMAT).option("endpoints", "\n".join(endpoints))
              .option("page_size", page_size).option("interval_minutes", interval_minutes)
              .option("partitions_per_endpoint", partitions_per_endpoint))
    if feeds:
        reader = reader.option("feeds", "\n".join(feeds))
    if account_key:
        reader = reader.option("account_key", account_key)
    return reader.load()
