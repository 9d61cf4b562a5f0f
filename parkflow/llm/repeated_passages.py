"""Removing passages that an earlier document already has, word for word.

Comparing every document with every other is out of the question, so the work is narrowed
down first. Of every window of words, the least of its short word runs is an anchor; equal
windows have equal anchors. Only stretches around anchors that several documents share are
looked at further. Each window found in several documents is then indexed once, where it
first occurs: FM-indexes in shards of bounded size hold these passages. The documents'
stretches are streamed through the shards that share an anchor with them, and a backward
search tells which of their windows occur there, and in which document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.batches import as_array, map_columns, ragged
from parkflow.llm.components import stored
from parkflow.llm.fm_index import FMIndex
from parkflow.llm.words import CHUNK_BYTES, Words, covered, mix, runs
from parkflow.session import fresh_dir

#: Words of an anchor.
ANCHOR = 10
#: Words of indexed passages per shard, about.
SHARD_WORDS = 1_000_000
#: Parts that the stretches for one shard are dealt out to.
SPREAD = 16

STRETCHES = "doc_id long, first long, text string, anchors array<long>"
RANGES = "doc_id long, start long, end long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors_of(words: Words, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of ``length`` words, and the window's anchor."""
    at = words.windows(length)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    return at, sliding_least(runs(words.hashes(), size), length - size + 1)[at]


def lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.ListArray:
    """Values as one list per owner; owners are in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values))


def stretches(words: Words, at: np.ndarray, anchors: np.ndarray, ids: pa.Array, first: np.ndarray, length: int) -> dict:
    """The text around runs of consecutive windows, with their distinct anchors.

    ``first`` is the number, in its document, of the first word of each text in ``words``.
    """
    text = words.text_of_word[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    run = np.cumsum(new) - 1
    changed = new.copy()
    changed[1:] |= anchors[1:] != anchors[:-1]
    from_byte, to_byte = words.starts[at[begin]], words.ends[at[end] + length - 1]
    sizes = to_byte - from_byte
    data = words.data[ragged(from_byte, sizes)]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(begin), pa.py_buffer(bounds), pa.py_buffer(data))
    of = text[begin]
    return {"doc_id": ids.take(pa.array(of)), "first": first[of] + at[begin] - words.first[of], "text": texts,
            "anchors": lists(anchors[changed].view(np.int64), run[changed], len(begin))}


def shared_stretches(source: DataFrame, length: int, size: int) -> DataFrame:
    """The stretches of each document whose anchors occur in other documents too."""
    def anchors(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column(1))
        at, anchor = anchors_of(words, length, size)
        text = words.text_of_word[at]
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        return {"doc_id": batch.column(0).take(pa.array(text[new])), "anchor": anchor[new].view(np.int64)}

    found = map_columns(source, anchors, "doc_id long, anchor long", CHUNK_BYTES)
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("other")).where("one < other")
    by_document = found.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def cut_out(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column(1))
        at, anchor = anchors_of(words, length, size)
        known, own = batch.column(2), mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))
        wanted = np.asarray(known.flatten()).view(np.uint64) ^ np.repeat(own, np.asarray(known.value_lengths()))
        keep = np.isin(anchor ^ own[words.text_of_word[at]], wanted)
        return stretches(words, at[keep], anchor[keep], batch.column(0), np.zeros(batch.num_rows, np.int64), length)

    return map_columns(source.join(by_document, "doc_id").select("doc_id", "text", "anchors"), cut_out, STRETCHES, CHUNK_BYTES)


def first_occurrences(shared: DataFrame, length: int, size: int) -> DataFrame:
    """The passages found in several documents, each cut out of the first one that has it."""
    def windows(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column(2))
        at = words.windows(length)
        text = words.text_of_word[at]
        place = np.asarray(batch.column(1))[text] + at - words.first[text]
        return {"doc_id": batch.column(0).take(pa.array(text)), "place": place, "window": runs(words.hashes(), length)[at].view(np.int64)}

    rows = shared.select("doc_id", "first", "text")
    found = map_columns(rows, windows, "doc_id long, place long, window long").groupBy("window").agg(
        F.min("doc_id").alias("source"), F.min_by("place", "doc_id").alias("place"), F.max("doc_id").alias("last"))
    places = found.where("source < last").groupBy(F.col("source").alias("doc_id")).agg(F.collect_list("place").alias("places"))

    def cut_out(batch: pa.RecordBatch) -> dict:
        words, first = Words(batch.column(2)), np.asarray(batch.column(1))
        at, anchor = anchors_of(words, length, size)
        text = words.text_of_word[at]
        wanted, counts = np.asarray(batch.column(3).flatten()), np.asarray(batch.column(3).value_lengths())
        row = np.repeat(np.arange(batch.num_rows), counts)
        keep = np.isin(((text << 40) | (first[text] + at - words.first[text])), (row << 40) | wanted)
        return stretches(words, at[keep], anchor[keep], batch.column(0), first, length)

    return map_columns(rows.join(places, "doc_id"), cut_out, STRETCHES)


def build_indexes(passages: DataFrame, folder: str, length: int, block: int) -> DataFrame:
    """Write an FM-index per shard to the shared folder; returns (shard, file).

    A symbol is a run of ``block`` words, so a window takes few steps to find. Runs begin at
    every word, and those that continue each other form a sequence.
    """
    def build(table: pa.Table) -> pa.Table:
        from pyarrow import fs

        words = Words(pa.concat_arrays(table["text"].chunks))
        grams = runs(words.hashes(seed=1), block)
        at = words.windows(block)
        text = words.text_of_word[at]
        phase = (at - words.first[text]) % block
        order = np.lexsort((at, phase, text))
        at, sequence = at[order], (text * block + phase)[order]
        ends = np.append(np.flatnonzero(np.diff(sequence)), len(sequence) - 1) + 1
        values = np.insert(grams[at], ends, 0)
        separators = np.insert(np.zeros(len(at), bool), ends, True)
        owner = np.insert(np.asarray(table["doc_id"])[text[order]], ends, 0)
        index = FMIndex.build(values, separators, owner, length // block)
        file = f"{uuid.uuid4().hex}.npz"
        filesystem, root = fs.FileSystem.from_uri(folder)
        with filesystem.open_output_stream(f"{root}/{file}") as out:
            out.write(index.to_bytes())
        return pa.table({"shard": table["shard"].slice(0, 1), "file": [file]})

    return passages.select("shard", "doc_id", "text").groupBy("shard").applyInArrow(build, "shard long, file string")


def find_copies(queries: DataFrame, folder: str, length: int, block: int) -> DataFrame:
    """Ranges of words that occur in an indexed passage of an earlier document."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        name, index = None, None
        for batch in batches:
            files = batch.column(0).to_pylist()
            bounds = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]), len(files)]
            for begin, end in zip(bounds, bounds[1:]):
                part = batch.slice(begin, end - begin)
                if files[begin] != name:
                    name = files[begin]
                    with filesystem.open_input_stream(f"{root}/{name}") as stream:
                        index = FMIndex.from_bytes(stream.read())
                words = Words(part.column(3))
                at, ids = words.windows(length), np.asarray(part.column(1))
                matched, row = index.matches(runs(words.hashes(seed=1), block), at, block, length // block)
                text = words.text_of_word
                whole = np.flatnonzero(matched == length // block)
                copied = at[whole[index.owner[row[whole]] < ids[text[at[whole]]]]]
                inside = np.flatnonzero(covered(len(text), copied, length))
                new = np.ones(len(inside) + 1, bool)
                new[1:-1] = (np.diff(inside) != 1) | (np.diff(text[inside]) != 0)
                starts, ends = inside[new[:-1]], inside[new[1:]] + 1
                of = text[starts]
                shift = np.asarray(part.column(2))[of] - words.first[of]
                yield pa.RecordBatch.from_arrays([as_array(c) for c in (ids[of], starts + shift, ends + shift)], ["doc_id", "start", "end"])

    return queries.select("file", "doc_id", "first", "text").mapInArrow(search, RANGES)


def repeated_ranges(source: DataFrame, length: int) -> DataFrame:
    """Per document, the ranges of words to remove; only for documents that have some."""
    spark = source.sparkSession
    block = next(n for n in range(min(ANCHOR, length), 0, -1) if length % n == 0)
    size = min(ANCHOR, length)
    shared = stored(shared_stretches(source, length, size), "stretches")
    passages = stored(first_occurrences(shared, length, size), "passages")
    n_words = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = n_words // (6 * SHARD_WORDS) + 1
    passages = passages.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    folder = fresh_dir(spark, "indexes")
    files = stored(build_indexes(passages, folder, length, block), "index-files")
    by_anchor = passages.select("shard", F.explode("anchors").alias("anchor")).distinct()
    meets = shared.select("doc_id", "first", F.explode("anchors").alias("anchor")).join(by_anchor, "anchor")
    meets = meets.select("doc_id", "first", "shard").distinct().join(files, "shard")
    queries = shared.select("doc_id", "first", "text").join(meets, ["doc_id", "first"])
    dealt = queries.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).repartition("file", "part").sortWithinPartitions("file")
    return find_copies(dealt, folder, length, block).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of the documents, with the text cut and ``n_words`` and ``n_removed`` added.

    A word goes if a window of ``length`` words around it also occurs in a document with a
    smaller id. Windows are judged on the texts as given. What is left keeps its white space.
    Null texts stay null and have no words. Texts without an id stay whole. Ids should be
    unique: rows that share one don't count as copies of each other.
    """
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    own, content = names[doc_id], names[text]
    source = plain.select(F.col(own).alias("doc_id"), F.col(content).alias("text"))
    ranges = repeated_ranges(source.where("doc_id is not null and text is not null"), length)

    def cut_text(batch: pa.RecordBatch) -> dict:
        words, ranges = Words(batch.column(1)), batch.column(2)
        of = np.repeat(np.arange(batch.num_rows), np.asarray(ranges.fill_null([]).value_lengths()))
        flat = ranges.flatten()
        start, end = (np.asarray(flat.field(i)) + words.first[of] for i in (0, 1))
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, end, -1)
        gone = np.cumsum(edges[:-1]) > 0
        keep = np.ones(len(words.data), bool)
        # A removed word takes the white space behind it along.
        behind = np.append(words.starts[1:], len(words.data))[gone]
        behind = np.minimum(behind, words.offsets[1:][words.text_of_word[gone]])
        keep[ragged(words.starts[gone], behind - words.starts[gone])] = False
        bounds = np.concatenate([[0], np.cumsum(keep)])[words.offsets].astype(np.int32)
        kept = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(bounds), pa.py_buffer(words.data[keep]))
        removed = np.bincount(words.text_of_word[gone], minlength=batch.num_rows)
        return {"kept": pa.StructArray.from_arrays([kept, pa.array(words.counts), pa.array(removed)], ["text", "n_words", "n_removed"])}

    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return cut_text(pa.RecordBatch.from_arrays([ranges, texts, ranges], ["id", "text", "ranges"]))["kept"]

    cut = F.arrow_udf(run, "struct<text: string, n_words: long, n_removed: long>")
    joined = plain.join(ranges.withColumnRenamed("doc_id", own), own, "left").withColumn("kept", cut(F.col(content), F.col("ranges")))
    columns = [F.when(F.col(c).isNotNull(), F.col("kept.text")).alias(n) if n == text else F.col(c).alias(n) for n, c in names.items()]
    return joined.select(*columns, "kept.n_words", "kept.n_removed")
