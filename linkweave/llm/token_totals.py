"""Keep token totals by source, language and tokenizer version up to date.

Documents come as changes: what a document counted before and what it counts
now. A change subtracts the one and adds the other, so inserts, deletes, new
counts and moves to another source or tokenizer are all the same step. Each
batch adds up its changes and saves the sums under its own name; the totals are
the sum over all batches. Committing a batch again replaces what it saved, so a
batch that was repeated after a failure counts once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.arrow import text_function

COUNT = "struct<source: string, lang: string, tokenizer: string, n_tokens: bigint>"
SAVED = "source string, lang string, tokenizer string, docs bigint, tokens bigint, batch string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def count_tokens(docs: DataFrame, ranks_file: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of byte-level BPE tokens of every text; a null text has none."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def start():
        encode = _encoding(ranks).encode_ordinary
        return lambda texts: [len(encode(t)) if t else 0 for t in texts]

    return docs.withColumn(into, text_function(start, "bigint")(F.col(text_col)))


def commit_changes(changes: DataFrame, store: str, batch: str) -> None:
    """Save the signed sums of one batch of changes.

    ``changes`` has ``doc_id`` and the structs ``before`` and ``after`` (source,
    lang, tokenizer, n_tokens): no ``before`` is an insert, no ``after`` a
    delete. A change that comes twice in a batch counts once. Null sources,
    languages and tokenizers are groups of their own; a null count adds a
    document without tokens.
    """
    own = changes.select("doc_id", F.col("before").cast(COUNT).alias("before"), F.col("after").cast(COUNT).alias("after"))
    signed = own.distinct().select(
        F.inline(
            F.array(
                F.struct(F.lit(-1).alias("sign"), F.col("before").alias("count")),
                F.struct(F.lit(1).alias("sign"), F.col("after").alias("count")),
            )
        )
    )
    sums = signed.where("count IS NOT NULL").groupBy("count.source", "count.lang", "count.tokenizer").agg(
        F.sum("sign").alias("docs"),
        F.coalesce(F.sum(F.col("sign") * F.col("count.n_tokens")), F.lit(0)).cast("long").alias("tokens"),
    )
    # A row without documents, so that a batch that has become empty replaces its old sums too.
    nothing = changes.sparkSession.range(1).selectExpr(
        "CAST(NULL AS STRING) AS source", "CAST(NULL AS STRING) AS lang", "CAST(NULL AS STRING) AS tokenizer",
        "0L AS docs", "0L AS tokens",
    )
    # Only this batch's folder is replaced, once the whole batch is written.
    (
        sums.unionByName(nothing).withColumn("batch", F.lit(batch))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(store)
    )


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches; groups without documents go."""
    saved = spark.read.schema(SAVED).parquet(store)
    totals = saved.groupBy("source", "lang", "tokenizer").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return totals.where("docs <> 0 OR tokens <> 0")
