"""Near-duplicate documents: groups linked by a high share of common word shingles.

Each document's set of shingles is hashed once into a fixed number of slots, and empty slots
borrow from filled ones in an order that is the same for all documents. Bands of slots put
likely pairs into buckets. In a bucket, all documents are compared with one centre only,
on their full sets. Where that leaves a bucket in several groups, links may still be missing
between these. Such documents are gathered by centre, in blocks of bounded size, and each
one outside a block's largest group is compared with the rest of its block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.batches import map_columns
from parkflow.llm.components import components, stored
from parkflow.llm.words import CHUNK_BYTES, Words, mix, runs

#: Slots per band, and bands. Two sets that share 80 % miss each other in all bands about once in a million times.
ROWS, BANDS = 8, 72
SLOTS = ROWS * BANDS
#: Documents compared at once where a centre did not settle a bucket.
BLOCK = 2048

SIGNED = "doc_id long, n_shingles long, low long, high long, bands array<long>"


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, in ascending order, and their bounds.

    A text with fewer words than a shingle has one shingle, of all its words. A-Z count as a-z.
    """
    words = Words(texts)
    hashes, at = words.hashes(fold_case=True), words.windows(length)
    values, text = runs(hashes, length)[at] if len(at) else np.zeros(0, np.uint64), words.text_of_word[at]
    for n in range(1, length):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            values = np.concatenate([values, runs(hashes, n)[words.first[short]] + np.uint64(n)])
            text = np.concatenate([text, short])
    order = np.argsort(values)
    order = order[np.argsort(text[order], kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return values, np.searchsorted(text, np.arange(len(words.counts) + 1))


def slots(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least hash in each slot of each set, one row per set; sets must not be empty."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds)).astype(np.uint64)
    hashed = mix(values)
    keys = np.sort(((owner * np.uint64(SLOTS) + (hashed >> np.uint64(32)) % np.uint64(SLOTS)) << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF)))
    place = (keys >> np.uint64(32)).astype(np.int64)
    first = np.concatenate([[True], place[1:] != place[:-1]]) if len(place) else np.zeros(0, bool)
    table, filled = np.zeros(n * SLOTS, np.uint64), np.zeros(n * SLOTS, bool)
    table[place[first]] = keys[first] & np.uint64(0xFFFFFFFF)
    filled[place[first]] = True
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        turn = mix(np.arange(SLOTS, dtype=np.uint64) + np.uint64(attempt * SLOTS)) % np.uint64(SLOTS)
        lender = empty - empty % SLOTS + turn.astype(np.int64)[empty % SLOTS]
        found = filled[lender]
        table[empty[found]] = table[lender[found]]
        empty = empty[~found]
    return table.reshape(n, SLOTS)


def sign(length: int):
    def run(batch: pa.RecordBatch) -> dict:
        values, bounds = shingles(batch.column(1), length)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        table = slots(values, np.concatenate([[0], np.cumsum(sizes[full])])).reshape(-1, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), table.shape[:2])
        for row in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + table[:, :, row])
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(s)))]) for s in (1, 2)]
        low, high = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
        ends = np.cumsum(np.concatenate([[0], (sizes > 0) * BANDS]))
        return {"doc_id": batch.column(0), "n_shingles": sizes, "low": low, "high": high,
                "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel().view(np.int64)))}

    return run


def shingle_sets(length: int):
    def run(batch: pa.RecordBatch) -> dict:
        values, bounds = shingles(batch.column(1), length)
        return {"doc_id": batch.column(0), "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))}

    return run


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    one, other = (sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    both = pairs.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    sizes = F.size("set_a") + F.size("set_b")
    return both.select("a", "b", shared.alias("shared"), sizes.alias("sizes")).where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b")


def links_across(percent: int):
    """For a block of documents, the links between those of different groups."""
    def run(table: pa.Table) -> pa.Table:
        docs, component = np.asarray(table["doc"]), np.unique(np.asarray(table["component"]), return_inverse=True)[1]
        sets = pa.concat_arrays(table["shingles"].chunks)
        sizes = np.asarray(sets.value_lengths()).astype(np.int64)
        owner, bounds = np.repeat(np.arange(len(docs)), sizes), np.concatenate([[0], np.cumsum(sizes)])
        numbers = np.unique(np.asarray(sets.flatten()), return_inverse=True)[1]
        # Only shingles of several documents can be shared.
        common = np.bincount(numbers)[numbers] > 1
        kept_numbers, kept_owner = numbers[common], owner[common]
        wanted, found = np.zeros(int(numbers.max(initial=0)) + 1, bool), []
        for doc in np.flatnonzero(component != np.bincount(component).argmax()):
            own = numbers[bounds[doc]:bounds[doc + 1]]
            wanted[own] = True
            shared = np.bincount(kept_owner[wanted[kept_numbers]], minlength=len(docs))
            wanted[own] = False
            linked = (100 * shared >= percent * (sizes + sizes[doc] - shared)) & (component != component[doc])
            found += [(docs[doc], other) for other in docs[linked]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def missing_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a bucket that its centre left in different groups.

    ``members`` has bucket, doc, centre and component. A centre with many such documents has
    them in several blocks, and every two blocks meet once.
    """
    several = members.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("n"))
    several = several.where("one <> other and n > 2").select("bucket")
    apart = stored(members.join(several, "bucket").select("centre", "doc", "component").distinct(), "unsettled")
    blocks = apart.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    met = apart.join(blocks, "centre").withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.join(sets.withColumnRenamed("doc_id", "doc"), "doc").select(
        "centre", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "doc", "component", "shingles")
    return met.groupBy("centre", "low", "high").applyInArrow(links_across(percent), "a long, b long")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the size of its shingle set, its group and whether it is the one to keep.

    Documents are linked if their sets of ``length``-word shingles share ``percent`` of the
    union or more. ``component_id`` is the smallest id that a document reaches over links, and that
    document is kept. Texts without a word, and rows without an id, are linked with nothing
    and kept. Ids should be unique; rows with the same id share the fate of one of them.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = stored(map_columns(source, sign(length), SIGNED, CHUNK_BYTES), "signatures")
    # Equal sets are one class, which its smallest id stands for.
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high", "n_shingles")
                     .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")), "classes")
    rows = classes.select("doc", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(shared, "bucket"), "buckets")
    # Who meets the most others is likely to be what they are copies of, so it makes the best centre.
    weight = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    sets = stored(map_columns(source.join(weight.select(F.col("doc").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]),
                              shingle_sets(length), "doc_id long, shingles array<long>", CHUNK_BYTES), "shingles")
    centres = members.join(weight, "doc").groupBy("bucket").agg(F.max_by("doc", "weight").alias("centre"))
    members = stored(members.join(centres, "bucket").select("bucket", "doc", "centre"), "buckets")
    pairs = members.where("doc <> centre").select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    links = stored(confirmed(pairs, sets, percent), "links")
    known = components(links).withColumnRenamed("node", "doc")
    members = members.join(known, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    groups = components(links.union(missing_links(members, sets, percent)))
    by_class = classes.select("low", "high", "n_shingles", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    by_class = by_class.select("low", "high", "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "low", "high").join(by_class, ["low", "high", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
