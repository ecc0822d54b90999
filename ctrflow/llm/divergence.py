"""How far the sources of each language differ in the terms they use.

Each (language, source) group gives every kept term a price, its smoothed
share of the group's terms, and two groups are as far apart as their prices
are over all terms. That sum only needs to know how many terms have price a in
one group and price b in the other. With one indicator column for each (group,
price) and one row for each term, the matrix times its transpose holds these
joint counts for all pairs of groups at once. It is multiplied in blocks of
terms, and each block's counts are priced where they arise.

Only terms that a group uses have a column. What terms at count 0 add follows
from the number of terms at each price, by inclusion and exclusion. All numbers
are whole and exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.text import read_table
from ctrflow.session import work_path

SCALE = 1_000_000_000
TERMS = re.compile(rb"[a-z\x80-\xff]+")
COUNTS = "lang string, source string, term binary, n long, docs long"
# Bounds on what a task holds: terms counted before they are handed on, terms
# and columns of a block.
HELD_TERMS, BLOCK_TERMS, BLOCK_COLUMNS = 300_000, 4096, 2048


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts (lang, source, term, n, docs) of ``docs`` (lang, source, text): uses and documents.

    Bytes from 128 on belong to terms and only A-Z is lower-cased, so texts
    are split as bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = defaultdict(Counter), defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, holders[group][term]) for group, terms in uses.items() for term, n in terms.items()]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["lang", "source", "term", "n", "docs"])
            uses.clear()
            holders.clear()
            return made

        held = 0
        for batch in batches:
            langs, sources, texts = batch.columns
            for group, text in zip(zip(langs.to_pylist(), sources.to_pylist()), texts):
                terms = TERMS.findall(text.as_py().lower())
                before = len(uses[group])
                uses[group].update(terms)
                holders[group].update(set(terms))
                held += len(uses[group]) - before
                if held > HELD_TERMS:
                    yield counted()
                    held = 0
        if held:
            yield counted()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(run, COUNTS)


def share(n: Column, total: Column, terms: Column) -> Column:
    """The price of a term with ``n`` of a group's ``total`` uses, where its language has ``terms`` terms."""
    def exact(column: Column) -> Column:
        return column.cast("decimal(26,0)")

    return F.call_function("div", (exact(n) + 2) * SCALE, exact(total) + exact(terms) * 2) + 1


def gap(p: Column, q: Column) -> Column:
    """What two prices of a term add to the distance."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """:func:`gap` of whole arrays."""
    return (p - q) ** 2 // (p + q)


def joint_gaps(terms: DataFrame) -> DataFrame:
    """(lang, source, item, value): what terms that both groups use add, beyond what they would at count 0.

    ``terms`` has a term in each row, with its ``lang`` and, as ``used``, the
    source, the price and the price at count 0 of each group that uses it.
    """
    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list, np.ndarray, np.ndarray, np.ndarray]]:
        """Term, group, price and price at count 0 of every use, some terms at a time."""
        langs, used = batch.columns
        sizes = used.value_lengths().to_numpy(zero_copy_only=False)
        sources, prices, nothing = used.flatten().flatten()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        groups = pa.StructArray.from_arrays([langs.take(pa.array(rows)), sources], names=["lang", "source"]).to_pylist()
        names = {g: i for i, g in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
        numbers = np.array([names[g["lang"], g["source"]] for g in groups], np.int64)
        prices, nothing, ends = prices.to_numpy(), nothing.to_numpy(), np.cumsum(sizes)
        first, width = 0, BLOCK_TERMS
        while first < len(sizes):
            last = min(first + width, len(sizes))
            low, high = (int(ends[first - 1]) if first else 0), int(ends[last - 1])
            columns = len(np.unique(numbers[low:high] * (SCALE + 2) + prices[low:high]))
            if columns > BLOCK_COLUMNS and last > first + 1:
                width = max(1, (last - first) // 2)
                continue
            yield rows[low:high] - first, list(names), numbers[low:high], prices[low:high], nothing[low:high]
            first, width = last, min(width * 2, BLOCK_TERMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for rows, names, groups, prices, nothing in blocks(batch):
                _, shown, column = np.unique(groups * (SCALE + 2) + prices, return_index=True, return_inverse=True)
                group, price, zero = groups[shown], prices[shown], nothing[shown]
                on = np.zeros((int(rows[-1]) + 1, len(shown)), np.float32)
                on[rows, column] = 1
                joint = on.T @ on
                a, b = np.nonzero(joint)
                a, b = a[group[a] != group[b]], b[group[a] != group[b]]
                value = gaps(price[a], price[b]) - gaps(price[a], zero[b]) - gaps(zero[a], price[b]) + gaps(zero[a], zero[b])
                pairs, place = np.unique(group[a] * len(names) + group[b], return_inverse=True)
                sums = np.zeros(len(pairs), np.int64)
                np.add.at(sums, place, value * joint[a, b].astype(np.int64))
                for pair, total in zip(pairs.tolist(), sums.tolist()):
                    (lang, source), (_, item) = names[pair // len(names)], names[pair % len(names)]
                    totals[lang, source, item] += total
        if totals:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*totals)), pa.array(totals.values(), pa.int64())],
                                             names=["lang", "source", "item", "value"])

    return terms.select("lang", "used").mapInArrow(run, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) of every group of ``docs`` (lang, source, text).

    Part ``pair`` tells how far each other source of the language is, over
    all terms in at least ``least_docs`` of its documents. Part ``term`` tells
    which ``top`` terms the source uses more than its language does. Nulls
    count as empty texts and names; other columns play no part. Rows of one
    group are ranked by value, then by item.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = work_path(spark, "source-audit")
    # A term's counts of all sources share one shuffle, already added up by the tasks that read the texts.
    count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("uses"), F.collect_list(F.struct("source", "n")).alias("used")) \
        .filter(F.col("docs") >= least_docs).drop("docs").write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")
    uses = terms.select("lang", "term", "uses", F.inline("used"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left") \
        .fillna(0, ["total", "terms", "lang_total"]) \
        .withColumn("nothing", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))) \
        .write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    uses.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", "nothing", share(F.col("n"), F.col("total"), F.col("terms")).alias("price"),
        share(F.col("uses"), F.col("lang_total"), F.col("terms")).alias("usual"), "uses").write.parquet(f"{path}/prices")
    prices = spark.read.parquet(f"{path}/prices")

    # Terms of like frequency share a block, so that it has few different prices.
    listed = prices.groupBy("lang", "term").agg(F.first("uses").alias("uses"), F.collect_list(F.struct("source", "price", "nothing")).alias("used"))
    joint = joint_gaps(listed.repartitionByRange("lang", "uses").sortWithinPartitions("lang", "uses"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("nothing").alias("item_nothing"))
    unused = groups.join(other, "lang").filter("source != item") \
        .select("lang", "source", "item", F.coalesce(F.col("terms") * gap(F.col("nothing"), F.col("item_nothing")), F.lit(0)).alias("value"))
    levels = prices.groupBy("lang", "source", "nothing", "price").agg(F.count("*").alias("terms"))
    single = levels.join(other, "lang").filter("source != item").groupBy("lang", "source", "item").agg(F.sum(
        F.col("terms") * (gap(F.col("price"), F.col("item_nothing")) - gap(F.col("nothing"), F.col("item_nothing")))).alias("value"))
    turned = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = unused.unionAll(single).unionAll(turned).unionAll(joint).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    above = prices.filter("price > usual").select("lang", "source", F.col("term").cast("string").alias("item"),
                                                  gap(F.col("price"), F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionAll(ranked(above, "term").filter(F.col("rank") <= top))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of the documents differ, and by which terms."""
    return audit_sources(read_table(spark, folder, "documents"))
