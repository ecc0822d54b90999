"""Token counts behind a cache of content digests.

A text's count depends only on its bytes and on the tokenizer. Counts are
kept in a table under both digests; a run joins its texts to that table,
encodes each text that is missing there once, and appends the new counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.text import read_table
from ctrflow.llm.tokens import tokenizer_file, version, worker_encoder
from ctrflow.session import path_exists, work_path

CACHE = "content binary, tokenizer string, n_tokens long"
GROUP = 256


def count_tokens(docs: DataFrame, tokenizer: tuple[str, bytes], cache: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and whether it is over ``limit``.

    ``tokenizer`` is a vocabulary file's name and content, ``cache`` the
    folder of the table of counts, made if it is not there. A null text
    counts as empty.
    """
    spark = docs.sparkSession
    edition = version(*tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"), text.alias("text"))

    def counts() -> DataFrame:
        stored = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == edition)
        return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    missing = keyed.select("content", "text")
    if path_exists(spark, cache):
        missing = missing.join(counts(), "content", "left_anti")
    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                part = batch.slice(first, GROUP)
                found = [len(ids) // 4 for ids in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([edition] * len(found)), pa.array(found, pa.int64())],
                    names=["content", "tokenizer", "n_tokens"])

    missing.dropDuplicates(["content"]).mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    return keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")) \
        .join(counts(), "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document, from a new cache."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file(), work_path(spark, "token-counts"))
