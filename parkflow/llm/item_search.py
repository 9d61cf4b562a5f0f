"""The best documents for each of many items, by one pass over the documents.

The items' terms make a small inverted index that every task holds. Documents stream through it:
each one's term counts give its scores for all items at once, and a heap per item
keeps the best. The tasks' heaps are then merged. So the work grows with the documents and not with
documents times items, and nothing about the documents has to fit in memory. Items beyond
a stated size are answered in blocks, one pass each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from parkflow.llm.batches import ragged
from parkflow.llm.components import stored

#: Runs of ASCII letters, digits and all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Bytes of a text whose terms are listed at once.
STRETCH = 1 << 20
#: Bytes of items answered in one pass, and bytes that an item takes besides its text.
BLOCK_BYTES, ITEM_BYTES = 32 << 20, 4096
#: Scores held at once: documents times items.
SCORES = 1 << 21
#: Heaps are first merged in so many parts.
PARTS = 64


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a UTF-8 text; only A-Z are folded to lower case."""
    text, counts, start = (text or b"").lower(), Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + STRETCH)
        end = gap.start() if gap else len(text)
        counts.update(TERM.findall(text, start, end))
        start = end
    return counts


class ItemIndex:
    """Which items hold each term, and how often."""

    def __init__(self, items: list[Row]):
        self.ids, postings = [i.item_id for i in items], {}
        for number, item in enumerate(items):
            for term, n in term_counts(item.text).items():
                postings.setdefault(term, []).append((number, n))
        self.terms = {term: i for i, term in enumerate(postings)}
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in postings.values()])]).astype(np.int64)
        flat = np.array([pair for p in postings.values() for pair in p], np.int64).reshape(-1, 2)
        self.items, self.repeats = flat[:, 0], flat[:, 1]


def weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that so many of the documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def counted(terms: dict[bytes, int]):
    """Each document's number of terms, and the counts of those that items hold."""
    def run(batches):
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                own = term_counts(text.as_py())
                known = {terms[t]: n for t, n in own.items() if t in terms} if len(own) < len(terms) else {i: own[t] for t, i in terms.items() if t in own}
                sizes.append(own.total())
                found.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return run


def best_of_each_task(shared, weight: np.ndarray, documents: int, all_terms: int, top: int):
    """A task's best documents for each item."""
    def run(batches):
        index = shared.value
        width = len(index.ids)
        heaps, least = [[] for _ in index.ids], np.ones(width, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, SCORES // width)):
                part = batch.slice(start, max(1, SCORES // width))
                docs, sizes = np.asarray(part.column(0)), np.asarray(part.column(1))
                lengths = np.asarray(part.column(2).value_lengths()).astype(np.int64)
                doc = np.repeat(np.arange(len(docs)), lengths)
                term, n = np.asarray(part.column(2).flatten()), np.asarray(part.column(3).flatten())
                norm = 75 + 25 * sizes * documents // all_terms
                gain = weight[term] * (1_000_000_000 * n // (1000 * n + 12 * norm[doc]))
                held = index.bounds[term + 1] - index.bounds[term]
                at = ragged(index.bounds[term], held)
                scores = np.zeros(len(docs) * width, np.int64)
                np.add.at(scores, np.repeat(doc, held) * width + index.items[at], np.repeat(gain, held) * index.repeats[at])
                scores = scores.reshape(-1, width)
                for row, item in zip(*np.nonzero(scores >= least)):
                    entry, heap = (int(scores[row, item]), -int(docs[row])), heaps[item]
                    if len(heap) < top:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heappushpop(heap, entry)
                    if len(heap) == top:
                        least[item] = heap[0][0]
        rows = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        item, doc, score = (np.array([r[i] for r in rows], np.int64) for i in range(3))
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])

    return run


def search_block(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    spark, index = docs.sparkSession, ItemIndex(items)
    counts = stored(docs.mapInArrow(counted(index.terms), "doc_id long, n_terms long, terms array<int>, counts array<long>"), "item-terms")
    whole = counts.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(index.terms), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    ranked = counts.where("doc_id is not null and size(terms) > 0")
    task = best_of_each_task(spark.sparkContext.broadcast(index), weights(holding, whole.n), whole.n, whole.terms, top)
    best = ranked.mapInArrow(task, "item int, doc_id long, score long").withColumn("part", F.spark_partition_id() % PARTS)
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ids = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(index.ids)], "item int, item_id long")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_items(docs: DataFrame, items: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    Documents with the same score are ranked by their id. Documents that share no term of
    weight with an item are not returned for it, so an item without terms has no rows. Equal
    items count once; items with the same id but different texts are ranked on their own.
    Documents without an id count in the statistics but can't be returned.
    """
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("binary").alias("text")).distinct()
    asked = stored(asked, "items")
    size = asked.agg(F.coalesce(F.sum(F.coalesce(F.length("text"), F.lit(0)) + ITEM_BYTES), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if part:
            best = search_block(source, part, top)
            best = stored(best, "ranked") if blocks > 1 else best
            found = best if found is None else found.union(best)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found
