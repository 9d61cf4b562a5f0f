"""Token ids of documents in binary record files with an offset index.

A record is framed as: length of the data (8 bytes), masked checksum of those 8 bytes (4),
the data, masked checksum of the data (4), all little-endian. The data is the document id
(8 bytes) and the token ids, 2 bytes each where the vocabulary allows it and else 4. The
checksum is CRC-32, rotated and shifted so that data holding checksums stays checkable.
Next to each record file lies an index of 8-byte offsets, so that a reader can fetch
records in any order.

Tasks write files under names of their own and report them; only reported files count, so
a task that ran twice leaves nothing behind that a reader would see.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.batches import cut
from parkflow.llm.encoding import PieceEncoder

CHUNK_BYTES = 8 << 20
#: Stands for a null document id in a record.
NO_ID = -(1 << 63)

FILES = "part int, file string, id_bytes int, n_documents long, n_tokens long"
READ = "part int, doc_id long, before long, n_tokens long, ids_crc32 long"


def masked(data) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def read_frame(stream) -> bytes | None:
    """The data of the next record; None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    length, check = struct.unpack("<QI", head)
    if check != masked(head[:8]):
        raise ValueError("a record's length is damaged")
    data, tail = stream.read(length), stream.read(4)
    if len(data) < length or struct.unpack("<I", tail)[0] != masked(data):
        raise ValueError("a record's data is damaged")
    return data


def read_record(folder: str, file: str, number: int) -> bytes:
    """One record's data by its number in the file, through the index."""
    from pyarrow import fs

    filesystem, root = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_file(f"{root}/{file}.index") as index:
        offset = struct.unpack("<Q", index.read_at(8, 8 * number))[0]
    with filesystem.open_input_file(f"{root}/{file}") as stream:
        stream.seek(offset)
        return read_frame(stream)


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Encode all documents and write them in ascending id order; returns one row per file written.

    ``folder`` must be one that every executor and later reader sees. A null text is empty
    and has the end id alone. The returned rows come from running the job: store them, and
    read the files through what was stored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encoder = PieceEncoder(vocabulary)
        id_type = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        filesystem, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, offsets, written, n_tokens, stream = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.records", [], 0, 0, None
        for batch in batches:
            for piece in cut(batch, CHUNK_BYTES):
                stream = stream or filesystem.open_output_stream(f"{root}/{name}")
                ids, bounds = encoder.encode(piece.column(1))
                ids, end = ids.astype(id_type), np.array([end_id], id_type).tobytes()
                for i, own in enumerate(piece.column(0).fill_null(NO_ID).to_pylist()):
                    record = frame(b"".join((struct.pack("<q", own), ids[bounds[i]:bounds[i + 1]].tobytes(), end)))
                    stream.write(record)
                    offsets.append(written)
                    written += len(record)
                n_tokens += len(ids) + piece.num_rows
        if stream:
            stream.close()
            with filesystem.open_output_stream(f"{root}/{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name],
                                              "id_bytes": pa.array([np.dtype(id_type).itemsize], pa.int32()),
                                              "n_documents": [len(offsets)], "n_tokens": [n_tokens]})

    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root, recursive=True)
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(write, FILES)


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the stored file list: its id, place in the whole sequence, length and checksum.

    ``start`` counts the ids of all documents before it. Damaged records raise an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            rows, before = [], 0
            with filesystem.open_input_stream(f"{root}/{row['file']}", buffer_size=1 << 20) as stream:
                while (data := read_frame(stream)) is not None:
                    ids = np.frombuffer(data, f"<u{row['id_bytes']}", offset=8).astype("<u4")
                    own = struct.unpack_from("<q", data)[0]
                    rows.append((row["part"], None if own == NO_ID else own, before, len(ids), zlib.crc32(ids)))
                    before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.int64()] * 4)],
                                             ["part", "doc_id", "before", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("part_start"))
    # A fixed number of partitions: the list is small, so adaptive execution would read all files in one task.
    records = files.repartitionByRange(max(files.count(), 1), "part").mapInArrow(read, READ).join(starts, "part")
    return records.select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
