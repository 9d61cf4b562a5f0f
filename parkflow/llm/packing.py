"""Packing documents into training sequences of a fixed length.

Only the lengths decide which pieces share a sequence, and there are no more lengths than
tokens in a sequence. So the plan is made from the number of pieces of each length, for
any number of documents: pieces over a third of the capacity are matched greedily in
pairs, the largest first, and shorter ones fill the tightest gap that holds them. Every
piece then finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.batches import cut, map_columns, ragged
from parkflow.llm.encoding import PieceEncoder
from parkflow.session import fresh_dir

CHUNK_BYTES = 4 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, number long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences as (lengths, number of such sequences).

    ``counts`` has the number of pieces of each length, none over ``capacity``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            partner = next((m for m in large if left[m] and n + m <= capacity and (m != n or left[n] > 1)), None)
            if partner is None:
                content, times = (n,), left[n]
            else:
                content, times = (n, partner), left[n] // 2 if partner == n else min(left[n], left[partner])
            for m in content:
                left[m] -= times
            gaps[capacity - sum(content)].append((content, times))
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g, found in gaps.items() if g >= n and found), default=None)
            if gap is None:
                many = min(capacity // n, left[n])
                content, times = (n,) * many, left[n] // many
                left[n] -= many * times
            else:
                content, number = gaps[gap].pop()
                times = min(number, left[n])
                if number > times:
                    gaps[gap].append((content, number - times))
                content, left[n] = (*content, n), left[n] - times
            gaps[capacity - sum(content)].append((content, times))
    return [entry for _, found in sorted(gaps.items()) for entry in found]


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Sorted rows (length, first number, first sequence, offset): where pieces of a length go, in order."""
    rows, taken, sequence = [], defaultdict(int), 0
    for content, times in plan:
        offset = 0
        for n in content:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, each numbered among those of its length in its task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, seen = PieceEncoder(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32)
        for batch in (part for b in batches for part in cut(b, CHUNK_BYTES)):
            ids, bounds = encoder.encode(batch.column(1))
            totals = np.diff(bounds) + 1
            n_pieces = -(-totals // capacity)
            of = np.repeat(np.arange(len(totals)), n_pieces)
            piece = ragged(np.zeros(len(totals), np.int64), n_pieces)
            first = totals - (n_pieces - 1) * capacity
            start = np.where(piece > 0, first[of] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[of])
            crc = np.empty(len(of), np.int64)
            for i, (d, s, n) in enumerate(zip(of.tolist(), start.tolist(), length.tolist())):
                own = ids[bounds[d] + s:min(bounds[d] + s + n, bounds[d + 1])]
                crc[i] = zlib.crc32(end, zlib.crc32(own)) if len(own) < n else zlib.crc32(own)
            order = np.argsort(length, kind="stable")
            size = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(of), np.int64)
            number[order] = ragged(seen, size)
            seen += size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc), pa.array(np.full(len(of), block, np.int32)), pa.array(number)],
                [f.split()[0] for f in PIECES.split(", ")])

    return docs.mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and the end id, so a null or empty text is the end id alone.
    Only longer documents are cut, into full pieces after a first one that takes the rest.
    The pieces are stored under the shared working folder before they are placed.
    """
    spark = docs.sparkSession
    stored = f"{fresh_dir(spark, 'pieces')}/table"
    selected = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cut_documents(selected, vocabulary, end_id, capacity).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = places(plan_sequences(counts, capacity))
    step = np.int64(1 << 44)

    def place(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(batch.schema.names, batch.columns))
        length, number = (np.asarray(columns[n]) for n in ("length", "number"))
        at = np.searchsorted(plan[:, 0] * step + plan[:, 1], length * step + number, side="right") - 1
        return columns | {"sequence_id": plan[at, 2] + number - plan[at, 1], "offset": plan[at, 3]}

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "block"]).withColumn("number", F.col("before") + F.col("number"))
    return map_columns(numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number"), place, PLACED)
