"""Prepares the documents table for training, stage by stage.

Every stage takes (session, documents, folder of tables) and returns what it
keeps. ``run`` writes each stage's result to shared storage and hands the
stored table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm import decontamination, language, near_duplicates, pieces, repeats
from ctrflow.llm.text import held_out, read_table
from ctrflow.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter and texts that fit no learned language better than the others."""
    model = language.learn_languages(docs.filter(~held_out()))
    found = language.identify_languages(docs, model, prefix="_found_")
    known = (F.col("_found_lang_pred") != language.UNDETERMINED) & (F.col("_found_score") >= 0.4)
    return found.filter(known).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest doc_id."""
    return near_duplicates.keep_one_of_each(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 200 bytes that occur elsewhere, and drops texts of which only space is left.

    Where a cut parts a character, the rest of its bytes goes too.
    """
    cut = repeats.remove_repeats(docs, prefix="_cut_")
    changed = F.col("_cut_n_removed") > 0
    text = F.when(changed, F.replace(F.make_valid_utf8(F.col("_cut_kept").cast("string")), F.lit("\ufffd"), F.lit(""))) \
        .otherwise(F.col("text"))
    made = {"text": text} | ({"n_chars": F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast("long")}
                             if "n_chars" in docs.columns else {})
    return cut.filter(~changed | text.rlike(r"\S")).select(*(made[c].alias(c) if c in made else F.col(f"`{c}`") for c in docs.columns))


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of what is left, in small blocks, as workers still hold memory of earlier stages."""
    return pieces.tokenize(docs, block_bytes=6 << 20)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_test_passages),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table after every stage."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
