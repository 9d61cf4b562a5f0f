"""Repetition, near duplicates, repeated passages, contamination and toxicity against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from parkflow.llm import contamination, near_duplicates, repeated_passages, repetition, toxicity
from tests.llm.odd_texts import documents, prose, words


def test_repetition_counts(docs, no_docs):
    rows = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    for doc_id, text in documents():
        text, own = text or "", words(text)
        seen, lines = set(), 0
        for line in text.split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        runs = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        often = Counter(runs)
        again = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        r = rows[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (lines, len(again))
        assert r.base_failed == (len(own) < 50 or 2 * len(again) > len(own)) and not (r.base_failed and r.kept)
    assert rows[7].kept and not rows[14].kept and not rows[15].kept
    assert repetition.repetition_report(no_docs).count() == 0


def groups(texts: dict, length: int) -> dict:
    """Groups of texts by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[j:j + length]) for j in range(max(1, len(own) - length + 1))} if own else set()
    group = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicate_groups(spark, docs, no_docs):
    texts = {i: t for i, t in documents() if i is not None}
    for length in (2, 5):
        rows = near_duplicates.near_duplicates(docs, length).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows if r.doc_id is not None} == groups(texts, length)
        assert [tuple(r)[2:] for r in rows if r.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_links_between_documents_that_a_centre_does_not_join(spark, monkeypatch):
    """Made-up edits of one text: some are linked with each other but not with the text most resemble."""
    rng = random.Random(5)
    base, texts = prose(9, 150).split(), {}
    for i in range(60):
        own = list(base)
        for _ in range(rng.randint(0, 14)):
            own[rng.randrange(len(own))] = f"edit{rng.randrange(30)}"
        texts[i] = " ".join(own)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(df, 2).collect()} == groups(texts, 2)


def test_repeated_passages_go_from_later_documents(docs, no_docs):
    cut = repeated_passages.remove_repeated_passages(docs.drop("n_words"))
    assert cut.columns == ["doc_id", "text", "component", "ranges", "n_words", "n_removed"]
    rows = {r.doc_id: r for r in cut.collect()}
    first = {}
    texts = sorted((i, words(t)) for i, t in documents() if i is not None)
    for i, own in texts:
        for j in range(len(own) - 49):
            first.setdefault(tuple(own[j:j + 50]), i)
    for i, own in texts:
        gone = {j + k for j in range(len(own) - 49) if first[tuple(own[j:j + 50])] < i for k in range(50)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), len(gone))
        assert words(rows[i].text) == [w for j, w in enumerate(own) if j not in gone]
    assert rows[0].text is None and rows[8].text == "" and rows[None].n_removed == 0
    assert rows[7].text == dict(documents())[7]
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def distance(passage: str, text: str) -> int:
    """Fewest edits between the passage and any part of the text."""
    before = [0] * (len(text) + 1)
    for c in passage:
        now = [before[0] + 1]
        for j, other in enumerate(text, 1):
            now.append(min(before[j - 1] + (c != other), before[j] + 1, now[-1] + 1))
        before = now
    return min(before)


def test_altered_passages_are_found_within_the_edit_budget(spark):
    rng = random.Random(3)
    items = [(i, prose(100 + i, 30)) for i in range(12)] + [(12, None), (13, "short")]
    rows = [(900, None), (901, ""), (902, "short")]
    for i in range(60):
        own = list(items[i % 12][1])
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(len(own))] = rng.choice(["q", "", "zz"])
        rows.append((i, prose(i, rng.randint(0, 9)) + " " + "".join(own).upper().replace("É", "é") + " " + prose(i + 1, 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.contaminated_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {(902, 13): 0}
    for i, text in rows:
        if i < 900:
            passage = items[i % 12][1]
            edits = distance(passage, text.lower())
            if edits <= len(passage) * contamination.EDITS_PER_100 // 100:
                expected[i, i % 12] = edits
    assert found == expected and len(found) > 10
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contaminated_passages(docs, no_items).count() == 0


def test_passages_in_capitals_with_accents(spark):
    passages = ["é à ü ñ ö ç " * 5, "ο λόγος της πόλης είναι μεγάλος και ωραίος", "каждый охотник желает знать, где сидит фазан"]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"İ 😀 {p.upper()} x") for i, p in enumerate(passages)], "doc_id long, text string")
    found = {tuple(r) for r in contamination.contaminated_passages(docs, items).collect()}
    assert found == {(i, i, 4, 4 + len(p), 0) for i, p in enumerate(passages)}


def test_short_passages_are_found_unchanged(spark):
    items = ["Who wrote Faust?", "水的沸点是多少度？", "天空", "Why?", "art", "How many legs has a spider?", " "]
    texts = {"x who wrote\nFAUST? y": {(0, 2, 18)}, "who wrote Fausto? who wrote Faustus": set(), "请问水的沸点是多少度？谢谢": {(1, 2, 11)},
             "蓝天空气": {(2, 1, 3)}, "why?": {(3, 0, 4)}, "start party, art": {(4, 13, 16)}, "ar": set(), "t": set(),
             "How many legs has a spider? How many eggs has a spider?": {(5, 0, 27)}, "": set(), "why? Why?": {(3, 0, 4), (3, 5, 9)}}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for some in (items, items[1:5]):
        found = contamination.contaminated_passages(docs, spark.createDataFrame([(items.index(i), i) for i in some], "item_id long, text string"))
        expected = {(i, *place, 0) for i, places in enumerate(texts.values()) for place in places if items[place[0]] in some}
        assert {tuple(r) for r in found.collect()} == expected


def test_severity_on_held_out_texts(spark):
    """Made-up insults among made-up words: the model has to learn them from the labels."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        own = prose(i, 40).split()
        toxic = i % 5 == 0
        for _ in range(rng.randint(2, 8) if toxic else 0):
            own[rng.randrange(40)] = rng.choice(["Grobian", "lumpen,", "schurke!", "flegel"])
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic) if i != 7 else None))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    model = toxicity.fit_on_labels(docs, spark.createDataFrame(labels[:800], "doc_id long, toxic int"))
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r.toxic for r in toxicity.severity_report(docs, model).collect()}
    assert sum(found[i] == (i % 5 == 0) for i in range(800, 1200)) >= 390
    assert not found[5000] and not found[5001]
    none = toxicity.fit_on_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not none.score(pa.array(["Grobian"])) >= toxicity.TOXIC_FROM


def test_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    items = [(i, prose(200 + i % 9, 30)) for i in range(10)] + [(10, None), (11, "")]
    rows = [(i, f"{prose(i, 5)} {items[i % 12][1]} {prose(i + 1, 5)}") for i in range(24)] + [(24, None), (25, ""), (26, prose(1, 50))]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def found():
        passages = sorted(map(tuple, contamination.contaminated_passages(docs, benchmark).collect()))
        return passages, sorted(r.doc_id for r in contamination.without_passages(docs, benchmark).collect())

    whole = found()
    assert len(contamination.in_parts(benchmark)) == 1
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", 800)
    assert len(contamination.in_parts(benchmark)) > 3 and found() == whole
    assert whole[1] == [10, 11, 22, 23, 24, 25, 26] and {(0, 0), (0, 9), (9, 0), (9, 9)} <= {p[:2] for p in whole[0]}
