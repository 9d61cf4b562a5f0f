"""Token ids, records, packing and unigram counts against the libraries and plain Python."""

import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parkflow.llm import packing, token_records, unigram_counts
from parkflow.llm.components import stored
from parkflow.llm.encoding import PieceEncoder
from parkflow.llm.jobs import vocabulary
from parkflow.session import fresh_dir
from tests.llm.odd_texts import documents, words


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_are_the_library_s(name):
    rng = random.Random(1)
    texts = [t for _, t in documents()] + ["".join(rng.choice(" \n\tab1.'s<|é ") for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    ids, bounds = PieceEncoder(vocabulary(name)).encode(pa.array(texts))
    whole = Tokenizer.from_file(vocabulary(name))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def expected_ids(name, text, end=2):
    return Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids + [end]


def test_records_hold_all_ids_in_order_of_documents(spark, docs):
    folder = fresh_dir(spark, "records")
    files = stored(token_records.write_records(docs, folder, vocabulary("word_bpe_49k.json"), 2), "files")
    rows = {r.doc_id: r for r in token_records.read_records(files, folder).collect()}
    start = 0
    for doc_id, text in sorted(documents(), key=lambda d: (d[0] is not None, d[0])):
        ids = np.array(expected_ids("word_bpe_49k.json", text), "<u4")
        assert tuple(rows[doc_id])[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    first = files.orderBy("part").first()
    data = token_records.read_record(folder, first.file, first.n_documents - 1)
    assert data[-2:] == b"\x02\x00"


def test_damaged_record_is_noticed():
    import io
    data = bytearray(token_records.frame(b"some data"))
    assert token_records.read_frame(io.BytesIO(bytes(data))) == b"some data"
    data[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_frame(io.BytesIO(bytes(data)))


def test_empty_tables(spark, no_docs):
    folder = fresh_dir(spark, "records")
    files = stored(token_records.write_records(no_docs, folder, vocabulary("word_bpe_49k.json"), 2), "files")
    assert token_records.read_records(files, folder).count() == 0
    assert packing.pack_documents(no_docs, vocabulary("byte_bpe_50k.json"), 2).count() == 0


def test_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), 2, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in documents():
        ids, start = expected_ids("byte_bpe_50k.json", text), 0
        found = sorted(pieces[doc_id], key=lambda r: r.piece)
        for number, r in enumerate(found):
            assert (r.piece, r.start) == (number, start)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[start:start + r.length], "<u4"))
            assert number == 0 or r.length == 256
            start += r.length
        assert start == len(ids) and len(found) == -(-len(ids) // 256)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def best_fit_decreasing(counts, capacity):
    """The number of bins when single pieces, the longest first, go to the tightest gap."""
    gaps, bins = [], 0
    for n in sorted(counts, reverse=True):
        for _ in range(counts[n]):
            at = bisect.bisect_left(gaps, n)
            bins += at == len(gaps)
            bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - n)
    return bins


def test_plan_needs_no_more_sequences_than_packing_piece_by_piece():
    rng = random.Random(2)
    for _ in range(20):
        counts = {n: rng.randint(0, 40) for n in rng.sample(range(1, 101), 60)}
        plan = packing.plan_sequences(counts, 100)
        used = defaultdict(int)
        for content, times in plan:
            assert sum(content) <= 100
            for n in content:
                used[n] += times
        assert dict(used) == {n: c for n, c in counts.items() if c}
        assert sum(times for _, times in plan) <= best_fit_decreasing(counts, 100)


def test_unigram_counts_are_those_of_the_best_segmentation(docs):
    scores = unigram_counts.zipf_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    by_byte = unigram_counts.UnigramTrie(scores).byte_score

    def tokens(word):
        best = [(0.0, 0)]
        for i in range(1, len(word) + 1):
            found = [(best[j][0] + scores[word[j:i]], best[j][1] + 1) for j in range(max(0, i - 50), i) if word[j:i] in scores]
            if word[i - 1] not in scores:
                n = len(word[i - 1].encode())
                found.append((best[i - 1][0] + n * by_byte, best[i - 1][1] + n))
            best.append(min(found, key=lambda f: (-f[0], f[1])))
        return best[-1][1]

    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in unigram_counts.count_tokens(docs, scores).collect()}
    for doc_id, text in documents():
        assert rows[doc_id] == (len(words(text)), sum(tokens("▁" + w) for w in words(text)))
