"""Arrow batches inside Spark tasks: running a function over them and cutting them to size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


#: Rows handled at once; some operators need memory for every row, however short.
CHUNK_ROWS = 1500


def map_columns(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
                chunk_bytes: int | None = None) -> DataFrame:
    """Apply a function from a batch to named columns, as one narrow stage.

    With ``chunk_bytes``, batches are first cut so that their second column, the text,
    holds about that many bytes; a single longer text stays whole.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut(batch, chunk_bytes) if chunk_bytes else [batch]:
                columns = function(part)
                yield pa.RecordBatch.from_arrays([as_array(columns[n]) for n in names], names)

    return df.mapInArrow(run, schema)


def as_array(column) -> pa.Array:
    return column if isinstance(column, pa.Array) else pa.array(column)


def cut(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose second column holds about ``chunk_bytes`` bytes each, in at most CHUNK_ROWS rows."""
    _, offsets = text_bytes(batch.column(1))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), start + CHUNK_ROWS, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text begins (one entry more than texts).

    A null text is empty.
    """
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
