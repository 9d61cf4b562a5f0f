"""Severity of toxic language, by ordinal regression on the words of a text.

The model is a cumulative-link one: P(grade <= k) = sigmoid(threshold_k - weights . words),
with one set of weights for all thresholds. It is fitted on the driver to a bounded sample
of labelled documents and then scores every document where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.batches import cut, map_columns
from parkflow.llm.words import CHUNK_BYTES, Words, span_hashes, sum_by

#: Most labelled documents a model is fitted on.
SAMPLE = 8000
BEGINNINGS = (4, 5, 6)
#: Words are told apart by so many bits of their hash.
BITS = 18
#: Features in fewer sampled documents than this have no weight.
MIN_DOCUMENTS = 8
#: Squared deviation, in variances, beyond which a feature's count is no chance.
CHANCE = 30
GRADES = 4


def features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the distinct words and word beginnings of each text, and their bounds.

    Case and ASCII punctuation don't count. Beginnings, of ``BEGINNINGS`` bytes, let the
    model know an inflected or compound word by its stem. ``used`` marks the numbers asked for.
    """
    words = Words(texts, punctuation=True)
    sizes, text = words.ends - words.starts, words.text_of_word
    longer = [np.flatnonzero(sizes > n) for n in BEGINNINGS]
    starts = np.concatenate([words.starts, *(words.starts[w] for w in longer)])
    ends = np.concatenate([words.ends, *(words.starts[w] + n for w, n in zip(longer, BEGINNINGS))])
    number = (span_hashes(words.data, starts, ends, fold_case=True) >> np.uint64(64 - BITS)).astype(np.int64)
    text = np.concatenate([text, *(text[w] for w in longer)])
    if used is not None:
        text, number = text[used[number]], number[used[number]]
    keys = np.unique((text << BITS) | number)
    return keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(len(words.counts) + 1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, totals: np.ndarray) -> np.ndarray:
        """The expected grade: the sum of the probabilities to exceed each threshold."""
        return sigmoid(totals[:, None] - self.thresholds).sum(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        numbers, bounds = features(texts, self.weights != 0)
        return self.expected(sum_by_float(self.weights[numbers], bounds))

    def severity(self, text: Column) -> Column:
        """The expected severity of a text column, from 0; null and empty texts have no words."""
        def run(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_arrays([texts, texts], ["id", "text"])
            return pa.array(np.concatenate([np.zeros(0), *(self.score(part.column(1)) for part in cut(batch, CHUNK_BYTES))]))

        return F.arrow_udf(run, "double")(text)


def sum_by_float(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def fit(numbers: np.ndarray, bounds: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> SeverityModel:
    """Fit shared weights and ordered thresholds by gradient steps of adaptive size.

    ``grades`` are whole numbers from 0. Only features that tell grade 0 from the others take part.
    """
    top = max(int(grades.max()), 1)
    text = np.repeat(np.arange(len(grades)), np.diff(bounds))
    telling = is_telling(numbers, text, grades > 0)
    used = telling[numbers]
    numbers, text = numbers[used], text[used]
    bounds = np.searchsorted(text, np.arange(len(grades) + 1))
    shares = np.clip([(grades <= k).mean() for k in range(top)], 1e-3, 1 - 1e-3)
    first = np.log(shares / (1 - shares))
    # Thresholds are the first one plus positive gaps, so that they stay in order.
    x = np.concatenate([np.zeros(1 << BITS), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = x[:1 << BITS], np.exp(x[(1 << BITS) + 1:])
        thresholds = x[1 << BITS] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = sum_by_float(weights[numbers], bounds)
        below = np.hstack([np.zeros((len(grades), 1)), sigmoid(thresholds - total[:, None]), np.ones((len(grades), 1))])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-9)
        upper, lower = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
        by_total = (upper - lower) / len(grades)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades + 1, -upper / len(grades))
        np.add.at(by_threshold, grades, lower / len(grades))
        tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        slope_x = np.concatenate([np.bincount(numbers, by_total[text], 1 << BITS) + penalty * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope_x, 0.99 * square + 0.01 * slope_x ** 2
        x = x - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    thresholds = x[1 << BITS] + np.concatenate([[0.0], np.cumsum(np.exp(x[(1 << BITS) + 1:]))])
    return SeverityModel(np.where(telling, x[:1 << BITS], 0).astype(np.float32), thresholds)


def is_telling(numbers: np.ndarray, text: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Which features occur in marked texts clearly more or less often than chance would have it.

    The rest would only add noise to long texts.
    """
    share = marked.mean()
    everywhere = np.bincount(numbers, minlength=1 << BITS)
    expected = everywhere * share
    found = np.bincount(numbers[marked[text]], minlength=1 << BITS)
    return (everywhere >= MIN_DOCUMENTS) & ((found - expected) ** 2 > CHANCE * np.maximum(expected * (1 - share), 1e-9))


def grade_by_telling_words(numbers: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Severity grades for texts that are only known to be toxic or not.

    Words found nearly only in toxic texts are telling. Toxic texts are graded from 1 by how
    many different telling words they hold, in groups of about equal size; others are 0.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    everywhere = np.bincount(numbers, minlength=1 << BITS)
    in_toxic = np.bincount(numbers[toxic[text]], minlength=1 << BITS)
    telling = (in_toxic >= MIN_DOCUMENTS) & (in_toxic >= 0.9 * everywhere)
    many = sum_by(telling[numbers], bounds)
    limits = np.quantile(many[toxic], [i / (GRADES - 1) for i in range(1, GRADES - 1)]) if toxic.any() else []
    grades = np.where(toxic, 1 + np.searchsorted(limits, many), 0)
    return np.unique(grades, return_inverse=True)[1]


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text",
                  toxic: str = "toxic") -> SeverityModel:
    """Fit a model to at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels that are null or belong to no document are left out. Without any usable label,
    the model finds nothing toxic.
    """
    chosen = (labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).alias("toxic")).where("toxic is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")

    def words(batch: pa.RecordBatch) -> dict:
        numbers, bounds = features(batch.column(1))
        return {"doc_id": batch.column(0), "toxic": batch.column(2),
                "words": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32()))}

    rows = map_columns(labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), words,
                       "doc_id long, toxic int, words array<int>", CHUNK_BYTES).toArrow().sort_by("doc_id")
    known = np.asarray(rows["toxic"]) > 0
    if not known.any():
        return SeverityModel(np.zeros(1 << BITS, np.float32), np.array([40.0]))
    found = rows["words"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(np.asarray(found.value_lengths()))])
    numbers = np.asarray(found.flatten()).astype(np.int64)
    return fit(numbers, bounds, grade_by_telling_words(numbers, bounds, known))


def severity_report(docs: DataFrame, model: SeverityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its expected severity, and whether it is toxic (``TOXIC_FROM`` or more)."""
    severity = docs.select(F.col(doc_id).alias("doc_id"), model.severity(F.col(text)).alias("severity"))
    return severity.withColumn("toxic", F.col("severity") >= TOXIC_FROM)


#: Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.25
