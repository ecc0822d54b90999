"""Benchmark decontamination: which texts hold passages of test items.

The windows of ten words of all test items form a small hashed table that
every task gets. Each text's windows are looked up in it, hits are compared
word by word, and the hit words, spans and items of a text are gathered. A
table too large for that is joined by hashes alone, and the words are compared
afterwards. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.text import ascii_lower, free_name, read_table

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPREAD = 16


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(length, gram, passage, items) per distinct window; a shorter item is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    return words.select("item_id", "words", length.alias("length"),
                        F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at")) \
        .select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("passage")) \
        .groupBy("length", "passage").agg(F.collect_set("item_id").alias("items")) \
        .withColumn("gram", F.xxhash64("passage"))


def text_windows(lengths: list[int]) -> Column:
    """(at, length, gram) of every window of ``words``."""
    def windows(length: int) -> Column:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.struct(
            at.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice("words", at, length)).alias("gram")))

    return F.concat(F.array().cast("array<struct<at:int,length:int,gram:bigint>>"), *(windows(n) for n in lengths))


def covered_words() -> Column:
    """How many words the sorted ``spans`` cover."""
    return F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["at"] + span["length"] - 1).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["at"] + span["length"] - 1 - F.greatest(seen["end"], span["at"] - 1))).alias("n")),
        lambda seen: seen["n"]).cast("long")


def hits_by_broadcast(texts: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """Looks windows up where their text is read, so that only hits are shuffled."""
    # The first entry stands for the text itself, so texts without a hit stay.
    own = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("gram")))
    windows = texts.withColumn("row", F.monotonically_increasing_id()) \
        .select("row", "doc_id", "words", F.explode(F.concat(own, text_windows(lengths))).alias("w"))
    # Two comparisons instead of an equality, which would become a join key
    # and be computed for every window.
    found = F.slice("words", F.col("w.at"), F.col("w.length"))
    same = (found >= F.col("passage")) & (found <= F.col("passage"))
    return windows.join(F.broadcast(grams), (F.col("w.gram") == F.col("gram")) & (F.col("w.length") == F.col("length"))
                        & (F.col("w.at") > 0) & same, "left") \
        .filter((F.col("w.at") == 0) | F.col("gram").isNotNull()) \
        .select("row", "doc_id", F.when(F.col("w.at") == 0, F.size("words")).alias("n"), "items",
                F.when(F.col("w.at") > 0, F.struct(F.col("w.at").alias("at"), F.col("w.length").alias("length"))).alias("span")) \
        .groupBy("row", "doc_id").agg(
            F.max("n").cast("long").alias("n_words"), F.array_sort(F.collect_list("span")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def hits_by_shuffle(texts: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """Shuffles the windows' hashes; what they find goes back to its text to be compared word by word.

    Each test window goes to ``SPREAD`` places, so that one that many texts
    share is looked up in as many tasks.
    """
    texts = texts.withColumn("text_key", F.xxhash64("words"))
    keys = texts.select("text_key", F.explode(text_windows(lengths)).alias("w")) \
        .select("text_key", "w.*", F.pmod("text_key", F.lit(SPREAD)).cast("int").alias("place"))
    grams = grams.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    found = keys.join(grams, ["length", "gram", "place"]).groupBy("text_key") \
        .agg(F.array_sort(F.collect_set(F.struct("at", "length", "passage", "items"))).alias("found"))
    # Equal hashes of unlike windows, or of unlike texts, end here.
    hits = F.filter(F.coalesce("found", F.array()), lambda f: F.slice("words", f["at"], f["length"]) == f["passage"])
    return texts.join(found, "text_key", "left") \
        .select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")) \
        .select("doc_id", "n_words", F.array_distinct(F.flatten("hits.items")).alias("items"),
                F.transform("hits", lambda f: F.struct(f["at"].alias("at"), f["length"].alias("length"))).alias("spans"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, broadcast_rows: int = 200_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit, items and spans.

    ``spans`` are the hit stretches of words as (at, length), from 1 and
    possibly overlapping; ``items`` are the ids of the test items with a
    window in the text. Null and empty texts have no words. The table of test
    windows is broadcast up to ``broadcast_rows`` rows; a larger one is
    shuffled, with the same result.
    """
    grams = item_windows(items, window).checkpoint()
    lengths = [r["length"] for r in grams.select("length").distinct().collect()]
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    find = hits_by_broadcast if grams.count() <= broadcast_rows else hits_by_shuffle
    return find(texts, grams, lengths).select("doc_id", "n_words", covered_words().alias("n_hit"), "items", "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a passage of a test item. A null text is empty and stays."""
    content = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    found = find_passages(docs.select(content.alias("doc_id"), "text"), items)
    name = free_name(docs, "_content")
    leaked = found.filter("n_hit > 0").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaked, content == F.col(name), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
