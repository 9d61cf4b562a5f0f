"""Token ids of whole texts, encoding every distinct piece once.

A tokenizer spends most of its time on words it has seen before. Both supported kinds of
byte-pair vocabulary never let a token run from a word into the space behind it, so a
text's ids are the ids of its space-separated pieces in a row. Each distinct piece of a
batch is encoded once, and the texts are put together by index. Texts where a cut before
a space could change the ids are encoded whole.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parkflow.llm.batches import ragged

#: Any kind of white space, also what only some regular-expression engines count as such.
SPACE = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"
#: How byte-level vocabularies without a pattern of their own split a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: Pieces remembered between batches; beyond that the memory starts anew.
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others for the letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + n for n, b in enumerate(others)}


class PieceEncoder:
    """Encodes arrays of texts with a byte-pair vocabulary file of the ``tokenizers`` library.

    Special tokens written out in a text become that token, as the library does by default.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]
        patterns = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        self.words = regex.compile(patterns[0] if patterns else BYTE_LEVEL_WORDS)
        self.spaces = not patterns
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one entry more than texts)."""
        texts = texts.fill_null("")
        if not self.spaces:
            texts = pc.replace_substring(texts, "\n", " ")
        pieces = pc.split_pattern(texts, " ")
        offsets = np.asarray(pieces.offsets).astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        codes = np.asarray(coded.indices).astype(np.int64)
        offsets = offsets - offsets[0]
        firsts = offsets[:-1]
        distinct = coded.dictionary
        if self.spaces:
            leading, at = np.unique(codes[firsts], return_inverse=True)
            codes[firsts] = len(distinct) + at
            distinct = pa.concat_arrays([pc.binary_join_element_wise("", distinct, " "), distinct.take(pa.array(leading))])
        ids, starts = self.encode_each(distinct)
        lengths = np.diff(starts)[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        out, bounds = ids[ragged(starts[:-1][codes], lengths)], ends[offsets]
        whole = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, SPACE + " "))) if self.spaces else ()
        if len(whole):
            out, bounds = self.replace(texts, out, bounds, whole)
        return out, bounds

    def replace(self, texts, ids, bounds, rows) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of whole texts in place of those put together from pieces."""
        parts, last = [], 0
        lengths = np.diff(bounds)
        for row in rows:
            found = self.tokenizer.encode(texts[int(row)].as_py(), add_special_tokens=False).ids
            parts += [ids[last:bounds[row]], np.array(found, np.uint32)]
            last, lengths[row] = bounds[row + 1], len(found)
        return np.concatenate([*parts, ids[last:]]), np.concatenate([[0], np.cumsum(lengths)])

    def encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every piece on its own."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, piece_ids = self.known, self.piece_ids
        found = [known.get(piece) or piece_ids(piece) for piece in pieces.to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), np.concatenate([[0], np.cumsum(lengths)])

    def piece_ids(self, piece: str) -> bytes:
        """The ids of a piece, 4 bytes each.

        A mark behind a word and a line break between two words are words of their own, so
        such pieces are put together from what is known of their parts.
        """
        ids = self.known.get(piece)
        if ids is not None:
            return ids
        word = piece[1:] if self.spaces and piece[:1] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) < "\u0130"):
            ids = self.word_ids(piece if self.spaces else piece.lower())
        elif (core := word.rstrip(MARKS)) != word and core.isalpha():
            ids = self.piece_ids(piece[:len(piece) - len(word) + len(core)]) + self.word_ids(word[len(core):])
        elif len(lines := word.split("\n")) == 2 and all(line.rstrip(MARKS).isalpha() for line in lines):
            ids = self.piece_ids(piece[:-len(lines[1]) - 1]) + self.word_ids("\n") + self.piece_ids(lines[1])
        elif any(mark in piece for mark in self.special):
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        else:
            normal = self.tokenizer.normalizer
            ids = b"".join(map(self.word_ids, self.words.findall(normal.normalize_str(piece) if normal else piece)))
        self.known[piece] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
