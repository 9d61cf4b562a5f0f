"""Each stage of the corpus pipeline on a small corpus: what goes, what stays, and that columns stay as they are."""

import random

import pytest

import corpus_pipeline as pipeline
from parkflow.llm import jobs
from tests.llm.odd_texts import prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents; the word "grobzak" stands for an insult."""
    rng = random.Random(2)
    passage, item = prose(500, 60), prose(501, 50)
    texts = {i: prose(i, 80) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        own = texts[i].split()
        texts[i] = " ".join(w if rng.random() > 0.2 else "grobzak" for w in own)
    texts |= {201: texts[1], 202: texts[1] + " more", 203: prose(203, 70) + " " + passage, 204: passage + " " + prose(204, 70), 205: prose(205, 20) + " " + item, 206: None, 207: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, toxic


def stage(spark, name, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = dict(pipeline.STAGES)[name](spark, docs, corpus[0])
    assert kept.dtypes == docs.dtypes
    return {r.doc_id: r for r in kept.collect()}


def test_toxic_documents_go(spark, corpus):
    assert set(stage(spark, "toxicity", corpus)) == set(corpus[1]) - corpus[2]


def test_one_document_of_each_group_stays(spark, corpus):
    assert set(stage(spark, "near_duplicates", corpus)) == set(corpus[1]) - {201, 202}


def test_repeated_passages_are_cut(spark, corpus):
    kept = stage(spark, "repeated_passages", corpus)
    assert set(kept) == set(corpus[1]) - {201} and kept[202].text.split() == ["more"] and kept[203].text == corpus[1][203]
    assert kept[204].text.split() == prose(204, 70).split() and kept[204].n_chars == len(kept[204].text)


def test_documents_with_benchmark_passages_go(spark, corpus):
    assert set(stage(spark, "decontamination", corpus)) == set(corpus[1]) - {205}


def test_whole_run_packs_what_is_left(spark, corpus):
    places, filled = pipeline.run(spark, corpus[0]).collect(), {}
    assert {p.doc_id for p in places} == set(corpus[1]) - corpus[2] - {201, 202, 205}
    for p in sorted(places, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= jobs.SEQUENCE_TOKENS
