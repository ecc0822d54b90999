"""Language identification with error-correcting output codes.

Each language gets a codeword of bits, far from every other codeword. One
binary classifier per bit weighs hashed byte trigrams by how much likelier
they are in the languages with that bit set. A text's language is the
codeword with the smallest loss, where a bit counts for a language by how
often its classifier is right on that language; a text whose two nearest
codewords are about as good is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ctrflow.llm.text import add_columns, byte_column, hash_share, held_out, read_table, sum_rows

GRAM_BITS = 16
BLOCK = 1 << 19
UNDETERMINED = "und"
PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType())])

# Letters fold to lower case; other ASCII characters count as a word's edge.
FOLD = np.full(256, 32, np.uint32)
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageCodes:
    """What training learned: one row of ``weights`` per trigram hash, one column per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(classes: int) -> np.ndarray:
    """A +1/-1 codeword per class.

    Up to five classes get every way to part them in two; more get the best
    of several random codes, with bits in proportion to log2 of the classes.
    """
    if classes < 2:
        return np.ones((classes, 1), np.int8)
    if classes <= 5:
        parts = [c for size in range(1, classes) for c in combinations(range(1, classes), size)]
        return np.array([[1 if row in part else -1 for part in parts] for row in range(classes)], np.int8)
    rng = np.random.default_rng(classes)
    width = int(np.ceil(10 * np.log2(classes)))
    half = np.where(np.arange(classes) % 2, 1, -1)

    def distance(code: np.ndarray) -> int:
        apart = width - code.astype(int) @ code.T
        return int(apart[~np.eye(classes, dtype=bool)].min())

    return max((np.stack([rng.permutation(half) for _ in range(width)], 1).astype(np.int8)
                for _ in range(50)), key=distance)


def trigrams(data: np.ndarray, bounds: np.ndarray, first: int, last: int) -> np.ndarray:
    """Hashes of the trigrams that start at bytes ``first`` to ``last``; those that leave their row get 2**16."""
    part = FOLD[data[first:last + 2]]
    part = np.concatenate([part, np.zeros(max(0, last + 2 - len(data)), np.uint32)])
    grams = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    ends = bounds[1:]
    for back in (1, 2):
        out = ends - back - first
        grams[out[(out >= 0) & (out < len(grams))]] = 1 << GRAM_BITS
    return grams


def margins(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per row and bit, the mean weight of the row's trigrams."""
    totals = np.zeros((len(bounds) - 1, weights.shape[1]), np.float64)
    for first in range(int(bounds[0]), int(bounds[-1]), BLOCK):
        last = min(first + BLOCK, int(bounds[-1]))
        sum_rows(weights.take(trigrams(data, bounds, first, last), axis=0, mode="clip"), first, bounds, totals)
    return totals / np.maximum(np.diff(bounds) - 2, 1)[:, None]


def learn_languages(docs: DataFrame, rows_per_language: int = 2000) -> LanguageCodes:
    """Learns from texts with a known ``lang``.

    ``rows_per_language`` bounds the sample: about so many rows of each
    language, picked by a hash of their id. Rows without text or language
    teach nothing; with no such row at all, no language is known.
    """
    known = docs.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    codes = codewords(len(languages))
    width = codes.shape[1]
    if not languages:
        return LanguageCodes([], codes, np.zeros(((1 << GRAM_BITS) + 1, 1), np.float32), codes)
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))))
    sample = known.filter(hash_share(F.col("doc_id"), shares[F.col("lang")])) \
        .select("lang", "text").repartition(8).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), (1 << GRAM_BITS) + 1), np.int64)
        for batch in batches:
            data, bounds = byte_column(batch.column(1))
            for row, name in enumerate(batch.column(0).to_pylist()):
                for first in range(int(bounds[row]), int(bounds[row + 1]), BLOCK):
                    last = min(first + BLOCK, int(bounds[row + 1]))
                    totals[languages.index(name)] += np.bincount(
                        trigrams(data, bounds[row:row + 2], first, last), minlength=totals.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()], pa.binary())], names=["counts"])

    counted = sum(np.frombuffer(bytes(r["counts"]), np.int64) for r in sample.mapInArrow(count, "counts binary").collect())
    seen = counted.reshape(len(languages), -1)[:, :-1] + 0.5
    chance = seen / seen.sum(1, keepdims=True)
    weights = np.zeros(((1 << GRAM_BITS) + 1, width))
    for bit in range(width):
        on = codes[:, bit] > 0
        if on.all():
            continue
        weights[:-1, bit] = np.log(chance[on].mean(0)) - np.log(chance[~on].mean(0))
        expected = chance @ weights[:-1, bit]
        middle = (expected[on].mean() + expected[~on].mean()) / 2
        weights[:-1, bit] = (weights[:-1, bit] - middle) / max(1e-9, (expected[on].mean() - expected[~on].mean()) / 2)
    weights = weights.astype(np.float32)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros((len(languages), width + 1))
        for batch in batches:
            data, bounds = byte_column(batch.column(1))
            rows = np.array([languages.index(x) for x in batch.column(0).to_pylist()], int)
            np.add.at(right, rows, np.c_[margins(data, bounds, weights) * codes[rows] > 0, np.ones(len(rows))])
        yield pa.RecordBatch.from_arrays([pa.array([right.tobytes()], pa.binary())], names=["right"])

    right = sum(np.frombuffer(bytes(r["right"])) for r in sample.mapInArrow(test, "right binary").collect())
    right = right.reshape(len(languages), -1)
    trust = (right[:, :-1] + 1) / (right[:, -1:] + 2)
    return LanguageCodes(languages, codes, weights, trust / trust.sum(1, keepdims=True))


def decode(found: np.ndarray, model: LanguageCodes) -> np.ndarray:
    """Per row and language, how likely its codeword is: a soft minimum over weighted exponential losses."""
    loss = np.exp(-np.clip(found, -3, 3)[:, None, :] * model.codes[None]) * model.trust[None]
    near = np.exp(-8 * (loss.sum(2) - loss.sum(2).min(1, keepdims=True)))
    return near / near.sum(1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageCodes, unsure: float = 0.6,
                       keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``.

    The prediction depends on the whole text alone. A text that is null or
    has no letter is ``und`` with score 0. ``ambiguous`` marks scores under
    ``unsure``. ``prefix`` goes before the three new names; a column of
    ``docs`` with such a name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        known = LanguageCodes(**shared.value)
        for batch in batches:
            data, bounds = byte_column(batch.column(0))
            lettered = np.array(batch.column(1).to_pylist(), bool)
            if known.languages:
                likely = decode(margins(data, bounds, known.weights), known)
                best, score = likely.argmax(1), likely.max(1)
            else:
                lettered[:] = False
                best, score = np.zeros(len(lettered), int), np.zeros(len(lettered))
            score = np.where(lettered, score, 0.0)
            yield [pa.array([known.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], pa.string()),
                   pa.array(score, pa.float64()), pa.array(score < unsure, pa.bool_())]

    text = F.coalesce(F.col("text"), F.lit(""))
    return add_columns(docs, [text, text.rlike(r"\p{L}")],
                       StructType([StructField(prefix + f.name, f.dataType) for f in PREDICTION]), make, keep)


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
