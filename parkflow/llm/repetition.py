"""Quality rules on how much of a text repeats itself.

Rolling hashes of word runs of several lengths find runs that occurred earlier in the same
text. A text fails when too many of its characters lie in such runs, or in repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parkflow.llm.batches import map_columns
from parkflow.llm.words import CHUNK_BYTES, Words, covered, equal_keys, mix, runs, span_hashes, sum_by

#: Largest share of a text's word characters that may lie in repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for characters in repeated lines.
LINE_LIMIT = 0.20
MIN_WORDS = 50

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeated_line_share double, repeated_run_shares array<double>")


def repetition_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its counts, the shares of repeated characters and the verdict.

    A null or blank text has no words and fails. Rows with the same id are judged one by one.
    Other columns are ignored.
    """
    return map_columns(docs.select(doc_id, text), measure, SCHEMA, CHUNK_BYTES)


def measure(batch: pa.RecordBatch) -> dict:
    words = Words(batch.column(1))
    data, offsets, first, n_words = words.data, words.offsets, words.first, words.counts
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = letters[words.ends] - letters[words.starts]
    word_chars = sum_by(sizes, first)
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True

    line_ends = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    line_starts = np.concatenate([[0], line_ends[:-1] + (data[np.minimum(line_ends[:-1], len(data) - 1)] == 10)]) if len(data) else line_ends
    in_text = np.searchsorted(offsets, line_starts, side="right") - 1
    line_words = np.searchsorted(words.starts, line_ends) - np.searchsorted(words.starts, line_starts)
    full = (line_words > 0) & (line_ends > line_starts)
    line_starts, line_ends, in_text = line_starts[full], line_ends[full], in_text[full]
    own = mix(np.arange(1, len(n_words) + 1, dtype=np.uint64))
    again, _ = equal_keys(span_hashes(data, line_starts, line_ends) ^ own[in_text])
    line_bounds = np.searchsorted(line_starts, offsets)
    of_lines = np.searchsorted(words.starts, line_starts), np.searchsorted(words.starts, line_ends)
    chars = np.concatenate([[0], np.cumsum(sizes)])
    line_chars = np.where(again, chars[of_lines[1]] - chars[of_lines[0]], 0)

    hashes, text_of_word = words.hashes(), words.text_of_word
    total = np.maximum(word_chars, 1)

    def repeated(length: int, first_too: bool) -> np.ndarray:
        at = words.windows(length)
        later, any_other = equal_keys(runs(hashes, length)[at] ^ own[text_of_word[at]])
        return covered(len(hashes), at[any_other if first_too else later], length)

    n_repeat_words = sum_by(repeated(3, True), first)
    shares = np.stack([sum_by(np.where(repeated(k, False), sizes, 0), first) / total for k in RUN_LIMITS], axis=1)
    line_share = sum_by(line_chars, line_bounds) / total
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)
    kept = ~failed & (line_share <= LINE_LIMIT) & (shares <= list(RUN_LIMITS.values())).all(axis=1)
    return {"doc_id": batch.column(0), "n_words": n_words, "word_chars": word_chars,
            "n_symbols": sum_by(symbol[data], offsets), "n_dup_lines": sum_by(again, line_bounds),
            "n_repeat_words": n_repeat_words, "base_failed": failed, "kept": kept, "repeated_line_share": line_share,
            "repeated_run_shares": pa.ListArray.from_arrays(pa.array(np.arange(len(n_words) + 1, dtype=np.int32) * len(RUN_LIMITS)), pa.array(shares.ravel()))}
