"""Token counts under a unigram model, sharing work between words with the same beginning.

A word's best segmentation is found from left to right: the best score up to each
character follows from the best scores before it. Words that begin alike share those
scores, so the distinct words of a batch go into a trie, level by level, and each prefix
is scored once. The token count at a word's last character is the word's count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parkflow.llm.batches import map_columns, ragged
from parkflow.llm.words import CHUNK_BYTES, sum_by

#: Stands for the beginning of a word in the vocabulary.
WORD_START = "▁"
_CHARACTER = 1 << 21
#: Longer words are counted one by one; sharing prefixes takes a step over all words for each character.
LONG_WORD = 200
SCHEMA = "doc_id long, n_words long, n_tokens long"


def zipf_scores(vocabulary: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a sentencepiece file, by Zipf's law.

    The pieces are listed by falling frequency, so the n-th gets a share in proportion to 1/n.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / n for n in range(1, len(pieces) + 1))
    return {piece: -float(np.log(n * total)) for n, piece in enumerate(pieces, 1)}


class UnigramTrie:
    """The vocabulary as a trie in sorted arrays, and the counting of words against it.

    A character that is no piece by itself costs one token for each of its UTF-8 bytes, each
    scored lower than every piece. Of equally scored segmentations the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        children: dict[int, int] = {}
        ends = {}
        for piece, score in scores.items():
            state = 0
            for c in piece:
                state = children.setdefault(state * _CHARACTER + ord(c), len(children) + 1)
            ends[state] = score
        self.steps = np.array(sorted(children), np.int64)
        self.next = np.array([children[k] for k in sorted(children)], np.int64)
        self.score = np.full(len(children) + 1, -np.inf)
        self.score[list(ends)] = list(ends.values())
        self.byte_score = min(scores.values()) - 10
        self.children = children

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The next state of each walk, or -1 where no piece goes on like that."""
        keys = states * _CHARACTER + characters
        at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
        return np.where(self.steps[at] == keys, self.next[at], -1)

    def count(self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of tokens of each distinct word, given as ranges of code points."""
        tokens = np.zeros(len(starts), np.int64)
        for word in np.flatnonzero(lengths > LONG_WORD):
            tokens[word] = self.count_long(characters[starts[word]:starts[word] + lengths[word]].tolist())
        words = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
        node = np.zeros(len(words), np.int64)
        best, used = np.zeros(1), np.zeros(1, np.int64)
        # Walks through the vocabulary that reach the current level: per node, from every earlier prefix.
        state, score, before, bounds = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(2, np.int64)
        level = 0
        while len(words):
            keys, node = np.unique(node * _CHARACTER + characters[starts[words] + level], return_inverse=True)
            parent, character = keys // _CHARACTER, keys % _CHARACTER
            n = np.diff(bounds)[parent]
            walk, owner = ragged(bounds[parent], n), np.repeat(np.arange(len(keys)), n)
            owner = np.concatenate([owner, np.arange(len(keys))])
            state = self.step(np.concatenate([state[walk], np.zeros(len(keys), np.int64)]), character[owner])
            score, before = np.concatenate([score[walk], best[parent]]), np.concatenate([before[walk], used[parent]])
            width = 1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)
            alone = state[-len(keys):]
            single = (alone >= 0) & (self.score[alone] > -np.inf)
            order = np.argsort(owner, kind="stable")
            order = order[state[order] >= 0]
            state, score, before, owner = state[order], score[order], before[order], owner[order]
            bounds = np.searchsorted(owner, np.arange(len(keys) + 1))

            ends = self.score[state] > -np.inf
            new_best = np.where(single, -np.inf, best[parent] + width * self.byte_score)
            new_used = np.where(single, 0, used[parent] + width)
            total, count, at = (score + self.score[state])[ends], before[ends] + 1, owner[ends]
            at, count, total = np.concatenate([at, np.arange(len(keys))]), np.concatenate([count, new_used]), np.concatenate([total, new_best])
            ranked = np.lexsort((count, -total, at))
            top = ranked[np.searchsorted(at[ranked], np.arange(len(keys)))]
            best, used = total[top], count[top]

            level += 1
            done = lengths[words] == level
            tokens[words[done]] = used[node[done]]
            words, node = words[~done], node[~done]
        return tokens


    def count_long(self, characters: list[int]) -> int:
        """The number of tokens of one long word, which hardly shares a prefix with another."""
        children, scores, none = self.children, self.score.tolist(), -np.inf
        walks, best, used = [], 0.0, 0
        for c in characters:
            walks.append((0, best, used))
            alone = children.get(c)
            width = 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
            top = (none, 0) if alone is not None and scores[alone] > none else (best + width * self.byte_score, -used - width)
            further = []
            for state, score, before in walks:
                state = children.get(state * _CHARACTER + c)
                if state is not None:
                    further.append((state, score, before))
                    if scores[state] > none:
                        top = max(top, (score + scores[state], -before - 1))
            walks, best, used = further, top[0], -top[1]
        return used


def count_tokens(docs: DataFrame, scores: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its number of words and of unigram tokens.

    ``scores`` has the log-probability of each piece; pieces that begin a word start with
    U+2581. A null or blank text has no words and no tokens.
    """
    trie = UnigramTrie(scores)

    def count(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1).fill_null("")
        for blank in "\t\n\v\f\r":
            texts = pc.replace_substring(texts, blank, " ")
        split = pc.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes = np.asarray(coded.indices)
        words = [WORD_START + w if w else "" for w in coded.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        tokens = trie.count(characters, np.cumsum(lengths) - lengths, lengths)
        bounds = bounds - bounds[0]
        return {"doc_id": batch.column(0), "n_words": sum_by((lengths > 0)[codes], bounds),
                "n_tokens": sum_by(tokens[codes], bounds)}

    return map_columns(docs.select(doc_id, text), count, SCHEMA, CHUNK_BYTES)
