"""Repeats documents so that each source gets its share of a training mix.

The words of each source are added up, and its repetition rate is its target
over that sum. A document is taken as often as the rate's whole part says, and
once more if a draw seeded by its key falls below the rate's fraction. The
draws of a source with few or very uneven documents can miss the target by
far, so each source uses whichever of several seeds comes nearest to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.text import byte_column, read_table
from ctrflow.session import work_path

WEIGHTS = (1, 2, 3)
SEEDS = 32
GROUP = 1024
# The table with one row per source is broadcast up to this many rows.
BROADCAST_ROW_LIMIT = 200_000


def words_per_row(texts: pa.Array) -> np.ndarray:
    """How many words each text has: runs of bytes other than space and those from 9 to 13."""
    data, bounds = byte_column(texts)
    data = data[:bounds[-1]]
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[edges] = inside[edges]
    return np.diff(np.searchsorted(np.flatnonzero(starts), bounds))


def draw_key() -> Column:
    """What the draws of a row depend on; rows without a doc_id differ by their text."""
    return F.xxhash64("doc_id", "text")


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, key of the draws) per row of ``docs``."""
    taken = docs.select("doc_id", F.col("source").cast("string").alias("source"), draw_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    schema = taken.drop("text").schema.add("size", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                *kept, texts = batch.slice(first, GROUP).columns
                yield pa.RecordBatch.from_arrays([*kept, pa.array(words_per_row(texts), pa.int64())], names=schema.names)

    return taken.mapInArrow(run, schema)


def share_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words that each source should give.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the words of all. No target exceeds ``most`` times its source's
    words; what is cut off goes to the others by weight. Sources are ranked by
    how soon they reach their limit. While they do, the level that the rest
    shares rises from each to the next, and from then on it falls, so the
    highest level is the one that all others keep. The windows run over one
    row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    whole = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)

    def rest(column: str) -> Column:
        return F.sum(column).over(whole) - F.coalesce(F.sum(column).over(earlier), F.lit(0.0))

    ranked = sizes.select("*", turn.alias("turn"), (F.col("source_size") * float(most)).alias("limit")) \
        .withColumn("weight", F.element_at(listed, F.pmod("turn", F.lit(len(weights))).cast("int") + 1)) \
        .withColumn("words", F.col("source_size").cast("double"))
    spent = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = (F.sum("words").over(whole) - spent) / rest("weight")
    return ranked.withColumn("level", level) \
        .withColumn("target", F.least(F.col("limit"), F.col("weight") * F.max("level").over(whole))) \
        .select("source", "source_size", "target")


def draw(key: Column, seed: Column) -> Column:
    """A number from 0 to below 1 that depends on ``key`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / float(1 << 53)


def with_sources(rows: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    """``rows`` with what ``sources`` says of their source."""
    sources = sources.withColumnRenamed("source", "of_source")
    return rows.join(F.broadcast(sources) if small else sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def copies() -> Column:
    """How often the mix takes a row that has its key and its source's rate and seed."""
    whole = F.floor("rate")
    return whole + (draw(F.col("key"), F.col("seed")) < F.col("rate") - whole).cast("long")


def measured_mix(docs: DataFrame, weights: Sequence[float], most: float) -> tuple[DataFrame, DataFrame, bool]:
    """The rows as measured, their sources (source, source_size, target, rate, seed), and whether those are few."""
    spark = docs.sparkSession
    path = work_path(spark, "source-mix")
    measure(docs).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    share_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most) \
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")
    small = targets.count() <= BROADCAST_ROW_LIMIT
    fraction = F.col("rate") - F.floor("rate")
    drawn = with_sources(rows, targets, small).groupBy("source").agg(*(
        F.sum(F.when(draw(F.col("key"), F.lit(s)) < fraction, F.col("size")).otherwise(0)).alias(f"drawn_{s}") for s in range(SEEDS)))
    missed = F.array(*(F.struct(F.abs(F.col(f"drawn_{s}") - fraction * F.col("source_size")).alias("by"), F.lit(s).alias("seed"))
                       for s in range(SEEDS)))
    sources = with_sources(drawn, targets, small).select("source", "source_size", "target", "rate", F.array_min(missed)["seed"].alias("seed"))
    return rows, sources, small


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """(doc_id, size, source_size, target, copies) per row of ``docs`` (doc_id, text, source).

    ``copies`` says how often the mix takes the document, at most ``most``
    times, rounded up. A null text has no words, a null source is a source of
    its own, repeated rows are drawn alike. Other columns are left out.
    """
    rows, sources, small = measured_mix(docs, weights, most)
    return with_sources(rows, sources, small).select("doc_id", "size", "source_size", "target", copies().alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as :func:`plan_mix` says."""
    _, sources, small = measured_mix(docs, weights, most)
    keyed = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), draw_key().alias("key"))
    return with_sources(keyed, sources, small).select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return plan_mix(read_table(spark, folder, "documents")) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
