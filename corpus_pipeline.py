"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps; all but the last return the columns that they got. :func:`run` writes
every stage's result as Parquet below the shared checkpoint folder and reads it
back, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.components import SavedSteps
from linkweave.llm.decontamination import find_benchmark_text
from linkweave.llm.language import UNKNOWN, identify_language, train_filters
from linkweave.llm.licenses import plain_words
from linkweave.llm.near_duplicates import near_duplicate_groups
from linkweave.llm.queries import vocabulary_file
from linkweave.llm.repeated_passages import remove_repeated_passages
from linkweave.llm.sentencepiece_codec import encode_texts
from linkweave.sources.tables import DOCUMENTS, read_table

#: Texts with a smaller share of n-grams in their best language are in none of the known ones.
MIN_LANGUAGE_SCORE = 0.2
#: Shorter benchmark items, such as a name or "true", also stand in texts that don't come from the benchmark.
MIN_BENCHMARK_WORDS = 8


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the languages that the documents are labelled with."""
    found = identify_language(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"), train_filters(docs))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select("_row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates (five-word shingles, similarity 0.8 or more)."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words=5, percent=80)
    gone = groups.where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; documents with nothing left go."""
    cut = remove_repeated_passages(docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row")))
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    kinds = dict(docs.dtypes)
    return left.select(
        *[
            F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col("_row")[c]).cast(kinds[c]).alias(c)
            if c in changed else F.col("_row")[c].alias(c)
            for c in docs.columns
        ]
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items of ``MIN_BENCHMARK_WORDS`` words or more."""
    items = read_table(spark, sf_dir, "benchmark").where(F.size(plain_words(F.col("text"))) >= MIN_BENCHMARK_WORDS)
    rows = docs.select("text", F.struct(*docs.columns).alias("_row"))
    found = find_benchmark_text(rows, items)
    return found.where(F.size("hit_words") == 0).select("_row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_texts(docs.select("doc_id", "source", "lang", "text"), vocabulary_file()).drop("text")


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("benchmark text", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    steps = SavedSteps(spark, "corpus")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = steps.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
