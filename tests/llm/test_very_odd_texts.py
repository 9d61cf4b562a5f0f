"""Very long runs, words and nestings take little time and memory, and count like shorter ones."""

import resource
import time

import numpy as np
import pyarrow as pa
import pytest

from parkflow.llm.contamination import Passages, characters
from parkflow.llm.html_text import best_container, text_from
from parkflow.llm.unigram_counts import UnigramTrie
from tests.llm.odd_texts import prose


@pytest.fixture(autouse=True)
def bounded():
    """Ten seconds, and 500 MB more than the process took before."""
    before, start = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.monotonic()
    yield
    assert time.monotonic() - start < 10
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500 << 10


@pytest.mark.parametrize("rule", ["-", "=-", "ab cd "])
def test_passage_with_a_long_rule(rule):
    texts = [prose(71, 40) + " " + rule * 40 + " " + prose(72, 40), (rule * 60)[:60]]
    passages = Passages(np.array([1, 2]), *characters(pa.array(texts)))
    text, item, start, end, edits = passages.search(pa.array([rule * (2_000_000 // len(rule)), "x " + texts[0] + " y", None]))
    assert {2} == set(item[text == 0]) and (1, 2, 2 + len(texts[0]), 0) in set(zip(item, start, end, edits))


def test_page_of_open_boxes():
    page = "<div class=a>" * 20_000 + "<p>" + prose(73, 60)
    assert text_from(page, best_container(page)) == prose(73, 60)


def test_word_without_end():
    trie = UnigramTrie({"a": -1.0, "b": -1.5, "ab": -2.0, "abab": -3.0, "é": -4.0})
    word = [ord(c) for c in "ababbé日ab" * 20]
    each = trie.count(np.array(word), np.array([0]), np.array([len(word)]))
    assert trie.count_long(word) == each[0]
    long = np.array([ord(c) for c in "abab"] * 250_000)
    assert trie.count(long, np.array([0]), np.array([len(long)]))[0] == 250_000
