"""Finding passages of a benchmark in documents, also slightly altered ones.

An altered copy still shares many short character runs (q-grams) with the passage, all at
nearly the same distance between their places in the text and in the passage. Shared runs
are counted in overlapping bands of such distances; a band with fewer than an occurrence
within the edit budget must have is ruled out, and the rest is settled by alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.batches import cut, ragged
from parkflow.llm.components import stored
from parkflow.llm.words import runs

Q = 12
#: Edits allowed per hundred characters of a passage.
EDITS_PER_100 = 5
#: Shorter passages resemble other text by chance, so they have to occur as whole words.
WHOLE_WORDS_BELOW = 40
#: An edit can spoil every q-gram of a passage that is shorter than this, so these have to occur unchanged.
EXACT_BELOW = 2 * Q
#: Q-grams that occur more often than this in one passage, as in a line of dashes, say nothing about its place.
TELLING = 4
#: Occurrences aligned at once.
ALIGNED = 1 << 14
#: Code points of scripts that put no blanks between words.
UNSPACED = (range(0xE00, 0x10A0), range(0x1780, 0x1800), range(0x2E80, 0xA000), range(0xF900, 0xFB00))
#: Characters of passages searched for at once; larger benchmarks take several searches of a text.
BLOCK_CHARACTERS = 8_000_000
CHUNK_BYTES = 2 << 20

FOUND = "array<struct<item_id: long, start: long, end: long, edits: int>>"
_EDIT = 1 << 32


@cache
def folded() -> np.ndarray:
    """For each code point of the planes that have letter case, the one it is compared as.

    By way of the capital, so that letters with the same one agree, such as both small sigmas.
    Each stays a single character, so places in a text do not move.
    """
    letters = map(chr, range(1 << 17))
    table = np.array([ord((c.upper() if len(c.upper()) == 1 else c).lower()[0]) for c in letters], np.uint64)
    table[9:14] = 32
    return table


@cache
def word_characters() -> np.ndarray:
    """Which code points are letters or digits of a script with blanks between words."""
    return np.array([chr(c).isalnum() and not any(c in r for r in UNSPACED) for c in range(1 << 16)])


def inside_word(points: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each place, as a border between two characters, parts a word of a text."""
    table, last = word_characters(), len(points) - 1
    sides = [np.clip(at - 1, 0, last), np.clip(at, 0, last)]
    before, after = (table[np.minimum(points[side], len(table) - 1).astype(np.int64)] for side in sides)
    return before & after & ~np.isin(at, bounds)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row and their bounds; letters in lower case, any ASCII blank a space."""
    texts = texts.fill_null("")
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    table = folded()
    points = np.where(points < len(table), table[np.minimum(points, len(table) - 1)], points)
    return points, np.concatenate([[0], np.cumsum(np.asarray(pc.utf8_length(texts)).astype(np.int64))])


@dataclass
class Passages:
    """An index of the q-grams of a block of passages."""

    item_ids: np.ndarray
    points: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        self.lengths = np.diff(self.bounds)
        self.budget = np.where(self.lengths < EXACT_BELOW, 0, self.lengths * EDITS_PER_100 // 100)
        grams = runs(self.points, Q)
        item = np.repeat(np.arange(len(self.lengths)), self.lengths)
        at = np.flatnonzero(item[:len(grams)] == item[Q - 1:])
        at = at[np.lexsort((at, grams[at], item[at]))]
        first = np.ones(len(at), bool)
        first[1:] = (grams[at[1:]] != grams[at[:-1]]) | (item[at[1:]] != item[at[:-1]])
        often = np.diff(np.append(np.flatnonzero(first), len(at))) > TELLING
        often = often[np.cumsum(first) - 1] if len(at) else np.zeros(0, bool)
        #: What an occurrence with so many edits shares at least.
        self.least = self.lengths - Q + 1 - self.budget * Q - np.bincount(item[at[often]], minlength=len(self.lengths))
        # A passage with little else keeps the first of each such q-gram.
        at = at[~often | first & (self.least[item[at]] < 1)]
        self.least = np.maximum(self.least, 1)
        at = at[np.argsort(grams[at], kind="stable")]
        self.grams, self.item, self.place = grams[at], item[at], at - self.bounds[item[at]]
        self.table = np.zeros(1 << 22, bool)
        self.table[(self.grams >> np.uint64(42)).astype(np.int64)] = True
        #: Passages too short for a q-gram: by length, their sorted hashes and numbers.
        self.short = {}
        for length in np.unique(self.lengths[(self.lengths > 0) & (self.lengths < Q)]).tolist():
            item = np.flatnonzero(self.lengths == length)
            hashes = runs(self.points, length)[self.bounds[item]]
            hashes, first = np.unique(hashes, return_index=True)
            self.short[length] = hashes, item[first]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Text number, item id, start, end and edits of every occurrence, in order of text and start."""
        points, bounds = characters(texts)
        grams = runs(points, Q)
        at = np.flatnonzero(self.table[(grams >> np.uint64(42)).astype(np.int64)])
        low, high = (np.searchsorted(self.grams, grams[at], side=s) for s in ("left", "right"))
        hit = ragged(low, high - low)
        at, item = np.repeat(at, high - low), self.item[hit]
        # Where the passage would begin, in bands one budget wide; each band counts with the next one.
        begin = at - self.place[hit]
        wide = self.budget[item] + 1
        shift = int(self.lengths.max(initial=0)) + 1
        band = (begin + shift) // wide
        keys = item.astype(np.int64) << 40
        keys, counts = np.unique(np.concatenate([keys | band, keys | (band - 1)]), return_counts=True)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = counts >= self.least[item]
        item, band = item[enough], band[enough]
        begin = band * (self.budget[item] + 1) - shift
        rows = np.concatenate([*self.aligned(points, bounds, item, begin), *self.equal(points, bounds)], axis=1)
        parted = (self.lengths[rows[1]] < WHOLE_WORDS_BELOW) & (inside_word(points, bounds, rows[2]) | inside_word(points, bounds, rows[3]))
        rows = np.unique(rows[:, ~parted], axis=1)
        # Neighbouring bands find the same occurrence.
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0) | (rows[2, 1:] >= rows[3, :-1])
        text, item, start, end, edits = rows[:, new]
        return text, self.item_ids[item], start - bounds[text], end - bounds[text], edits

    def equal(self, points, bounds) -> Iterator[np.ndarray]:
        """Occurrences of the passages that are too short for a q-gram, in rows as ``align`` has them."""
        for length, (hashes, items) in self.short.items():
            found = runs(points, length)
            number = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            start = np.flatnonzero(hashes[number] == found)
            text = np.searchsorted(bounds, start, side="right") - 1
            whole = start + length <= bounds[text + 1]
            text, start = text[whole], start[whole]
            yield np.stack([text, items[number[start]], start, start + length, np.zeros_like(start)])

    def aligned(self, points, bounds, item, begin) -> Iterator[np.ndarray]:
        """The occurrences among all candidates, in rows as ``align`` has them.

        A text that repeats itself without end, such as a long rule, has very many candidates for one
        passage, most of them before the same characters. Those are aligned once.
        """
        often = np.bincount(item, minlength=len(self.lengths)) > ALIGNED
        for i in np.flatnonzero(often):
            places, span = begin[item == i], int(self.lengths[i] + 5 * self.budget[i] + 4)
            first, hashes = places - self.budget[i], runs(points, span)
            inside = (first >= 0) & (first < len(hashes))
            inside[inside] = np.diff(np.searchsorted(bounds, [first[inside], first[inside] + span - 1], side="right"), axis=0)[0] == 0
            yield self.align_all(points, bounds, np.full((~inside).sum(), i), places[~inside])[0]
            places = places[inside]
            _, example, like = np.unique(hashes[first[inside]], return_index=True, return_inverse=True)
            rows, which = self.align_all(points, bounds, np.full(len(example), i), places[example])
            number = np.full(len(example), -1)
            number[which] = np.arange(len(which))
            found = np.flatnonzero(number[like] >= 0)
            rows = rows[:, number[like[found]]]
            rows[2:4] += places[found] - places[example[like[found]]]
            rows[0] = np.searchsorted(bounds, rows[2], side="right") - 1
            yield rows
        yield self.align_all(points, bounds, item[~often[item]], begin[~often[item]])[0]

    def align_all(self, points, bounds, item, begin) -> tuple[np.ndarray, np.ndarray]:
        """``align`` for a bounded number of candidates at a time."""
        parts = [self.align(points, bounds, item[i:i + ALIGNED], begin[i:i + ALIGNED]) for i in range(0, max(len(item), 1), ALIGNED)]
        return np.concatenate([rows for rows, _ in parts], axis=1), np.concatenate([which + n * ALIGNED for n, (_, which) in enumerate(parts)])

    def align(self, points, bounds, item, begin) -> tuple[np.ndarray, np.ndarray]:
        """Edit distance of each passage to the text near ``begin``, along the band's diagonals.

        A cell holds the edits so far and, below them, the diagonal where the occurrence began,
        so that the least cell has the fewest edits and then the earliest beginning. The result has
        a row each for text, passage, start, end and edits, and the numbers of the candidates found.
        """
        if not len(item):
            return np.zeros((5, 0), np.int64), np.zeros(0, np.int64)
        budget, lengths = self.budget[item], self.lengths[item]
        begin = begin - budget
        width = int((4 * budget + 3).max())
        diagonal = np.arange(width)
        # The text that holds the middle of the band's first occurrence.
        text = np.clip(np.searchsorted(bounds, begin + 2 * budget + lengths // 2, side="right") - 1, 0, len(bounds) - 2)
        cells = np.broadcast_to(diagonal, (len(item), width)).astype(np.int64)
        best = np.zeros(len(item), np.int64)
        slide = diagonal * _EDIT
        for row in range(int(lengths.max())):
            place = begin[:, None] + diagonal + row
            inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
            wanted = self.points[np.minimum(self.bounds[item] + row, len(self.points) - 1)]
            same = inside & (points[np.clip(place, 0, len(points) - 1)] == wanted[:, None])
            new = cells + np.where(same, 0, np.where(inside, _EDIT, 1 << 50))
            new[:, :-1] = np.minimum(new[:, :-1], cells[:, 1:] + _EDIT)
            cells = np.minimum.accumulate(new - slide, axis=1) + slide
            last = lengths == row + 1
            if last.any():
                end = cells[last].argmin(axis=1)
                best[last] = cells[last].min(axis=1) * width + end
        value, end = best // width, best % width
        edits, start = value // _EDIT, begin + value % _EDIT
        end = begin + end + lengths
        good = edits <= budget
        return np.stack([text, item, start, end, edits])[:, good], np.flatnonzero(good)


def in_parts(benchmark: DataFrame, text: str = "text") -> list[DataFrame]:
    """The benchmark, or if it is large, parts of it that fit on the driver one by one; equal texts stay together."""
    size = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    if size <= BLOCK_CHARACTERS:
        return [benchmark]
    parts = -(-2 * size // BLOCK_CHARACTERS)
    return [benchmark.where(F.pmod(F.xxhash64(text), F.lit(parts)) == n) for n in range(parts)]


def load_passages(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[Passages]:
    """Index a benchmark, or a part that fits on the driver, in blocks of bounded size.

    Null and blank texts are left out; equal texts are searched for once, under the smallest id.
    """
    rows = (benchmark.groupBy(F.col(text).alias("text")).agg(F.min(item_id).alias("item_id"))
            .where(F.length(F.trim("text")) > 0).orderBy("item_id").toArrow())
    blocks = []
    for part in cut(rows.select(["item_id", "text"]).combine_chunks().to_batches()[0], BLOCK_CHARACTERS) if rows.num_rows else ():
        points, bounds = characters(part.column(1))
        blocks.append(Passages(np.asarray(part.column(0).fill_null(-1)).astype(np.int64), points, bounds))
    return blocks


def passages_in(text: Column, blocks: list[Passages]) -> Column:
    """The benchmark passages in each text; an empty array for a clean, empty or null one."""
    def searcher(block: Passages):
        def run(texts: pa.Array) -> pa.Array:
            counts, found = [], []
            for part in cut(pa.RecordBatch.from_arrays([texts, texts], ["id", "text"]), CHUNK_BYTES):
                of, *columns = block.search(part.column(1))
                counts.append(np.bincount(of, minlength=part.num_rows))
                found.append(columns)
            bounds = np.cumsum(np.concatenate([[0], *counts]))
            item, start, end, edits = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(4))
            rows = pa.StructArray.from_arrays([pa.array(item), pa.array(start), pa.array(end), pa.array(edits, pa.int32())],
                                              ["item_id", "start", "end", "edits"])
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)

        return F.arrow_udf(run, FOUND)

    empty = F.array().cast(FOUND)
    return F.concat(empty, *(searcher(b)(text) for b in blocks))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, as they are; null and empty texts hold none.

    A large benchmark is searched for part by part, each time in the documents that are left.
    """
    parts = in_parts(benchmark)
    for part in parts:
        docs = docs.where(F.size(passages_in(F.col(text), load_passages(part))) == 0)
        if len(parts) > 1:
            docs = stored(docs, "without-passages")
    return docs


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per occurrence of a benchmark passage in a document, with its place and edits.

    Places count characters. Documents without one have no row. Items with equal texts are all
    reported; a null item id is -1. Repeated documents and repeated items each count once per row.
    A large benchmark takes several passes over the documents, one for each part of it.
    """
    parts, tables = in_parts(benchmark), []
    for part in parts:
        found = docs.select(F.col(doc_id).alias("doc_id"), passages_in(F.col(text), load_passages(part)).alias("found"))
        found = found.select("doc_id", F.inline("found")).withColumnRenamed("item_id", "first_id")
        tables.append(stored(found, "passages") if len(parts) > 1 else found)
    found = reduce(DataFrame.union, tables)
    own = F.coalesce(F.col("item_id").cast("long"), F.lit(-1))
    first = F.coalesce(F.min("item_id").over(Window.partitionBy("text")).cast("long"), F.lit(-1))
    items = benchmark.select("item_id", "text").distinct().select(own.alias("item_id"), first.alias("first_id"), "text").distinct()
    # An id may stand for several texts, but each of them is searched for under one id only.
    same = items.select("first_id", "item_id").distinct()
    return found.join(same, "first_id").select("doc_id", "item_id", "start", "end", "edits")
