"""Corpus jobs over the project's tables: each takes ``(spark, data_dir)`` and returns one row per text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.decontamination import find_benchmark_text
from linkweave.llm.html_text import extract_main_text
from linkweave.llm.language import LanguageFilters, identify_language, train_filters
from linkweave.llm.lexical_search import rank_texts
from linkweave.llm.licenses import document_frequencies, scan_licenses
from linkweave.llm.near_duplicates import near_duplicate_groups
from linkweave.llm.quality import gram_weights, judge_quality
from linkweave.llm.repeated_passages import remove_repeated_passages
from linkweave.llm.sentencepiece_codec import encode_texts
from linkweave.llm.toxicity import score_toxicity, train_toxicity
from linkweave.sources.tables import DOCUMENTS, read_table

VOCABULARY = "piece_bpe_32k.model"


def vocabulary_file() -> str:
    """The merge-type SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_filters(docs: DataFrame) -> LanguageFilters:
    """Filters learned from all documents outside the held-out fold (remainder 2 of 4)."""
    return train_filters(docs.where(_fold(4) != 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with the fold that was held out from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    found = identify_language(docs.select("doc_id", "text"), language_filters(docs))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with the fold (remainder 0 of 5) whose labels weren't used."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(_fold(5) != 0)))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words and the items they come from."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    coded = encode_texts(docs, vocabulary_file())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their sets of four-word shingles."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=4, percent=80)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    left = remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return left.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_removed").cast("long").alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the quality verdict of every document; documents labelled good are the trusted side."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    judged = judge_quality(docs, gram_weights(docs, trusted))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "log_ratio")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    found = scan_licenses(docs, document_frequencies(docs))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with every benchmark item."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return rank_texts(docs, read_table(spark, data_dir, "benchmark"), keep=50)
