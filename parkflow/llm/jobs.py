"""The corpus operators applied to a folder of tables, ``(spark, tables_dir) -> DataFrame``.

Vocabulary files are taken from the folder named by ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm import contamination, html_text, item_search, near_duplicates, packing, personal_data, repeated_passages, repetition
from parkflow.llm import token_records, toxicity, unigram_counts, url_rules, whitening
from parkflow.llm.components import stored
from parkflow.session import fresh_dir
from parkflow.tables import read_table

#: Ends every document in training sequences and record files.
END_ID = 2
SEQUENCE_TOKENS = 1024
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = unigram_counts.zipf_scores(vocabulary("piece_bpe_32k.model"))
    return unigram_counts.count_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"), scores)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    return repetition.repetition_report(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), length=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's address is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a benchmark passage in a document."""
    return contamination.contaminated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return toxicity.severity_report(docs, toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels")))


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, words removed as repeated passages, and a digest of the words kept."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_record_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token records and return what reading them back gives."""
    folder = fresh_dir(spark, "token-records")
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    files = stored(token_records.write_records(docs, folder, vocabulary("word_bpe_49k.json"), END_ID), "record-files")
    return token_records.read_records(files, folder)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document, with a digest of what fixed rules find."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return item_search.search_items(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading directions of all distinct ones, each of unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
