"""Allow and block rules for web addresses, looked up in a memory-mapped digest array.

A rule names a host and the beginning of a path. The rules become a sorted array of 64-bit
digests plus their full texts, in files under the shared working folder that the workers map
into memory. An address is probed with every rule text that
could fit it, by vectorised binary search, and a hit only counts if the full texts agree.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.batches import map_columns, ragged
from parkflow.session import fresh_dir

SCHEMA = "page_id long, host string, path string, rule string, verdict string"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url):
    """What stands between the first ``://`` and the next ``/ ? #``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url):
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


class RuleFiles:
    """The rules as array files that every worker can map into memory.

    ``rules`` are (verdict, host, path) triples; of repeated (host, path) pairs the last one
    holds. The list is built on the driver, so it has to fit there.
    """

    def __init__(self, spark: SparkSession, rules: Iterable[tuple[str, str, str]]):
        from pyarrow import fs
        import xxhash

        verdicts = {(host + path).encode(): (verdict, len(path.encode())) for verdict, host, path in rules}
        texts = sorted(verdicts, key=xxhash.xxh64_intdigest)
        self.verdicts = sorted({v for v, _ in verdicts.values()})
        self.path_lengths = sorted({n for _, n in verdicts.values()}, reverse=True)
        arrays = {
            "digests": np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64),
            "bounds": np.cumsum([0, *map(len, texts)], dtype=np.int64),
            "texts": np.frombuffer(b"".join(texts) + b"\0", np.uint8),
            "verdict": np.array([self.verdicts.index(verdicts[t][0]) for t in texts], np.int32),
        }
        self.folder = fresh_dir(spark, "url-rules")
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        for part, values in arrays.items():
            np.save(data := io.BytesIO(), values)
            with filesystem.open_output_stream(f"{root}/{part}.npy") as out:
                out.write(data.getvalue())

    def open(self) -> dict[str, np.ndarray]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.folder)
        parts = ("digests", "bounds", "texts", "verdict")
        if isinstance(filesystem, fs.LocalFileSystem):
            return {part: np.load(f"{root}/{part}.npy", mmap_mode="r") for part in parts}
        found = {}
        for part in parts:
            # A mapped file stays readable after its name is gone.
            with tempfile.NamedTemporaryFile() as copy, filesystem.open_input_stream(f"{root}/{part}.npy") as stream:
                copy.write(stream.read())
                copy.flush()
                found[part] = np.load(copy.name, mmap_mode="r")
        return found

    def candidates(self, host: bytes, path: bytes) -> list[bytes]:
        """Every rule text that could fit an address, the longest first."""
        if not host:
            return []
        labels = host.split(b".")
        hosts = [b".".join(labels[i:]) for i in range(len(labels))]
        return sorted((h + path[:n] for n in self.path_lengths if n <= len(path) for h in hosts), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow",
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page with its host, path, the longest rule that fits and the verdict.

    A rule fits its host and all hosts below it if the address's path starts with the rule's.
    Addresses that no rule fits, also null ones, get ``default``.
    """
    import xxhash

    files = RuleFiles(pages.sparkSession, rules)

    def judge(batch: pa.RecordBatch) -> dict:
        index = files.open()
        hosts, paths = (batch.column(i).cast(pa.binary()).to_pylist() for i in (1, 2))
        probes = [files.candidates(h, p) for h, p in zip(hosts, paths)]
        counts = np.array([len(p) for p in probes], np.int64)
        texts = [t for p in probes for t in p]
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        low = np.searchsorted(index["digests"], digests)
        high = np.searchsorted(index["digests"], digests, side="right")
        rule, verdict = [None] * len(hosts), [default] * len(hosts)
        page = np.repeat(np.arange(len(hosts)), counts)
        hits = np.flatnonzero(high > low)
        for probe, at in zip(np.repeat(hits, (high - low)[hits]).tolist(), ragged(low[hits], (high - low)[hits]).tolist()):
            stored = index["texts"][index["bounds"][at]:index["bounds"][at + 1]].tobytes()
            if rule[page[probe]] is None and stored == texts[probe]:
                rule[page[probe]] = stored.decode()
                verdict[page[probe]] = files.verdicts[index["verdict"][at]]
        return {"page_id": batch.column(0), "host": batch.column(1), "path": batch.column(2),
                "rule": pa.array(rule, pa.string()), "verdict": pa.array(verdict, pa.string())}

    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return map_columns(parts, judge, SCHEMA)
