"""Toxicity scores from weak supervision.

Many cheap voters look at a text: lexicon voters for single words, pattern
voters for word beginnings that several words share. A generative label model
learns how often each voter speaks up in toxic and in clean texts, and which
voters repeat one another, and gives every sampled text a posterior label. A
linear classifier over all informative words and beginnings is trained on
those posteriors and scores whole texts.

A word, or a beginning of one, is known by its first 4, 5, 6 or 8 letters in
lower case; shorter words count whole. Any character that is no letter ends a
word. Scripts that put no spaces between words, or whose letters are
syllables, have a word of 1 to 4 letters begin at every letter.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ctrflow.llm.text import add_columns, byte_column, hash_share, held_out, read_table

LENGTHS = (4, 5, 6, 8)
DENSE_LENGTHS = (1, 2, 3, 4)
TABLE_BITS = 22
BLOCK = 1 << 19
SCORE = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])

# What a character is: a letter of a spaced script, one of a dense script, or a sign on the letter before it.
SPACED, DENSE, SIGN = 1, 2, 3
DENSE_SCRIPTS = ("THAI", "LAO", "KHMER", "MYANMAR", "TAI", "NEW TAI", "JAVANESE", "BALINESE", "CJK", "IDEOGRAPHIC", "HIRAGANA",
                 "KATAKANA", "KATAKANA-HIRAGANA", "HALFWIDTH KATAKANA", "HENTAIGANA", "BOPOMOFO", "YI", "NUSHU", "TANGUT",
                 "HANGUL", "ETHIOPIC")


@dataclass
class ToxicityModel:
    """Sorted marks with their weights, and the score of a text without any mark."""

    marks: np.ndarray
    weights: np.ndarray
    bias: float


@cache
def letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: what the character is (0 if no part of a word), and its lower case."""
    kinds, lower = np.zeros(sys.maxunicode + 1, np.uint8), np.arange(sys.maxunicode + 1, dtype=np.uint32)
    dense = tuple(f"{script} " for script in DENSE_SCRIPTS)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        group = unicodedata.category(char)[0]
        if group == "L":
            kinds[code] = DENSE if unicodedata.name(char, "").startswith(dense) else SPACED
            if len(char.lower()) == 1:
                lower[code] = ord(char.lower())
        elif group == "M":
            kinds[code] = SIGN
    return kinds, lower


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of UTF-8 bytes begin, and their code points."""
    places = np.flatnonzero(data & 0xC0 != 0x80)
    codes = data[places].astype(np.uint32)
    wide = np.flatnonzero(codes >= 0xC0)
    lead = codes[wide]
    more = 1 + (lead >= 0xE0).astype(np.uint32) + (lead >= 0xF0)
    value = lead & (np.uint32(0x3F) >> more)
    for step in (1, 2, 3):
        byte = data[np.minimum(places[wide] + step, len(data) - 1)] & np.uint32(0x3F)
        value = np.where(step <= more, value << np.uint32(6) | byte, value)
    codes[wide] = np.minimum(value, sys.maxunicode)
    return places, codes


def word_marks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row, marks): per word its row and one mark for each of its script's lengths."""
    kinds, lower = letters()
    ahead, within = max(LENGTHS + DENSE_LENGTHS), False
    for first in range(int(bounds[0]), int(bounds[-1]), BLOCK):
        last = min(first + BLOCK, int(bounds[-1]))
        places, codes = characters(data[first:last + 4 * ahead])
        places = np.append(places + first, np.full(ahead, bounds[-1]))
        kind = np.append(kinds[codes], np.zeros(ahead, np.uint8))
        codes = np.append(lower[codes], np.zeros(ahead, np.uint32)).astype(np.uint64)
        own = int(np.searchsorted(places, last))
        if not own:
            continue
        heads = np.searchsorted(places, bounds[np.searchsorted(bounds, first):np.searchsorted(bounds, last)])
        # A sign belongs to the character before it, so it neither begins nor ends a word.
        base = np.where(kind[:own] != SIGN, np.arange(1, own + 1), 0)
        heads = heads[heads < own]
        base[heads] = heads + 1
        spaced = np.append(within, kind[:own] == SPACED)[np.maximum.accumulate(base)]
        follows = np.append(within, spaced[:-1])
        follows[heads] = False
        within = spaced[-1]
        for script, lengths in ((SPACED, LENGTHS), (DENSE, DENSE_LENGTHS)):
            starts = np.flatnonzero((kind[:own] == script) & ~(follows & (script == SPACED)))
            if not len(starts):
                continue
            rows = np.searchsorted(bounds, places[starts], "right") - 1
            ends = bounds[rows + 1]
            open_ = np.ones(len(starts), bool)
            key = np.zeros(len(starts), np.uint64)
            marks = np.empty((len(starts), len(lengths)), np.int32)
            for step in range(max(lengths)):
                here = starts + step
                open_ &= ((kind[here] == script) | (kind[here] == SIGN)) & (places[here] < ends)
                key = key * np.uint64(0xD6E8FEB86659FD93) + np.where(open_, codes[here], 0).astype(np.uint64)
                if step + 1 in lengths:
                    mixed = (key + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
                    marks[:, lengths.index(step + 1)] = (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
            yield rows, marks


def texts_by_mark(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a bounded sample: the gold labels, and every (text, mark) pair once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = byte_column(batch.column(1))
            found = [[] for _ in range(batch.num_rows)]
            for rows, marks in word_marks(data, bounds):
                cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                for row in np.unique(rows):
                    found[row].append(np.unique(marks[cuts[row]:cuts[row + 1]]))
            packed = [np.unique(np.concatenate(x)).astype(np.int32).tobytes() if x else b"" for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["toxic", "marks"])

    rows = labelled.select("toxic", "text").mapInArrow(run, "toxic int, marks binary").toArrow()
    labels = np.array(rows.column(0).to_pylist(), int)
    marks = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column(1)]
    sizes = np.array([len(m) for m in marks], int)
    return labels, np.repeat(np.arange(len(labels)), sizes), np.concatenate([*marks, np.zeros(0, np.int32)])


def label_model(votes: np.ndarray, gold: np.ndarray, accuracy: float = 0.98, rounds: int = 30) -> np.ndarray:
    """Posterior chance of class 1 per text, from a mixture of two voter trees.

    Given the class, each voter depends on one other voter (the tree with the
    most mutual information), so voters that echo each other count once. The
    ``gold`` labels are one more voter, apart from the tree and of known
    ``accuracy``; they tell which class is which.
    """
    texts, voters = votes.shape
    given_label = np.where(gold == 1, 1.0, -1.0) * np.log(accuracy / (1 - accuracy))
    chance, belief = np.where(gold == 1, accuracy, 1 - accuracy), 0.0
    if not texts or not voters:
        return chance
    v = votes.astype(np.float64)
    for _ in range(rounds):
        scores = np.empty((texts, 2))
        for side, share in ((0, 1 - chance), (1, chance)):
            size = share.sum() + 2
            on = ((v * share[:, None]).sum(0) + 0.1) / (size - 1.8)
            both = ((v * share[:, None]).T @ v + 0.01) / (size - 1.96)
            both = np.minimum(both, np.minimum(on[:, None], on[None]) * 0.999)
            cells = {(1, 1): both, (1, 0): on[:, None] - both, (0, 1): on[None] - both,
                     (0, 0): np.maximum(1 - on[:, None] - on[None] + both, 1e-9)}
            alone = {1: on, 0: 1 - on}
            shared = sum(p * np.log(np.maximum(p, 1e-12) / (alone[a][:, None] * alone[b][None]))
                         for (a, b), p in cells.items())
            parent = spanning_tree(shared)
            total = np.full(texts, np.log(size / (texts + 4)))
            for voter, above in enumerate(parent):
                mine = votes[:, voter]
                if above < 0:
                    total += np.log(np.where(mine, on[voter], 1 - on[voter]))
                    continue
                given = {k: p[voter, above] / alone[k[1]][above] for k, p in cells.items()}
                theirs = votes[:, above]
                total += np.log(np.clip(np.where(mine, np.where(theirs, given[1, 1], given[1, 0]),
                                                 np.where(theirs, given[0, 1], given[0, 0])), 1e-6, 1))
            scores[:, side] = total
        chance = 1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1] - given_label, -30, 30)))
        if abs(chance.mean() - belief) < 1e-5:
            break
        belief = chance.mean()
    return chance


def spanning_tree(shared: np.ndarray) -> list[int]:
    """Each voter's parent in the tree with the most shared information; -1 at the root."""
    size = len(shared)
    parent, best, done = [-1] * size, np.full(size, -np.inf), np.zeros(size, bool)
    best[0] = 0
    for _ in range(size):
        node = int(np.where(done, -np.inf, best).argmax())
        done[node] = True
        closer = ~done & (shared[node] > best)
        best[closer] = shared[node][closer]
        for other in np.flatnonzero(closer):
            parent[other] = node
    return parent


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12000, voters: int = 64,
                   features: int = 4096) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    ``sample_rows`` bounds the sample, half of it for each label, picked by a
    hash of the id. An id with labels of both kinds, or none, teaches nothing.
    Without toxic and clean texts every score is 0.
    """
    clear = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id") \
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).filter("toxic = _most").drop("_most")
    sizes = {r["toxic"]: r["count"] for r in clear.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -np.inf)
    share = {k: min(1.0, sample_rows / 2 / n) for k, n in sizes.items()}
    picked = clear.filter(hash_share(F.col("doc_id"), F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])))
    gold, texts, marks = texts_by_mark(
        docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id"))
    toxic = gold == 1
    weigh = np.where(toxic, share[0] / share[1], 1.0) if share[1] else np.ones(len(gold))
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -np.inf)

    with_mark = np.bincount(marks[toxic[texts]], minlength=1 << TABLE_BITS)
    without = np.bincount(marks[~toxic[texts]], minlength=1 << TABLE_BITS)
    lift = np.log((with_mark + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((~toxic).sum() + 1))
    telling = np.flatnonzero((with_mark >= 4) & (lift > 1.5))
    telling = np.sort(telling[np.argsort(-(lift * with_mark)[telling], kind="stable")[:features]])
    column = np.full(1 << TABLE_BITS, -1)
    column[telling] = np.arange(len(telling))
    kept = column[marks] >= 0
    texts, columns = texts[kept], column[marks[kept]]

    chosen = np.argsort(-(lift * with_mark)[telling], kind="stable")[:voters]
    place = np.full(len(telling), -1)
    place[chosen] = np.arange(len(chosen))
    votes = np.zeros((len(gold), len(chosen)), bool)
    spoke = place[columns] >= 0
    votes[texts[spoke], place[columns[spoke]]] = True
    posterior = label_model(votes, gold)
    weights, bias = fit_linear(texts, columns, len(telling), posterior, weigh)
    used = weights != 0
    return ToxicityModel(telling[used].astype(np.int32), weights[used], bias)


def fit_linear(texts: np.ndarray, columns: np.ndarray, width: int, target: np.ndarray,
               weigh: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression of soft labels on the marks a text holds, with a small pull towards zero."""
    weights, bias = np.zeros(width), 0.0
    speed, drift = np.zeros(width), 0.0
    weigh = weigh / weigh.sum()
    spread = np.bincount(columns, weigh[texts], width) + 1e-4
    for _ in range(rounds):
        raw = bias + np.bincount(texts, weights[columns], len(target))
        gap = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - target) * weigh
        slope = np.bincount(columns, gap[texts], width) + 1e-5 * weights
        speed = 0.9 * speed - 0.1 * slope / spread
        drift = 0.9 * drift - 0.1 * gap.sum()
        weights, bias = np.maximum(weights + speed, 0), bias + drift
    return weights, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, limit: float = 0.3,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``: 1 from ``limit`` on.

    Each mark counts once a text. A null or empty text gets the score of a
    text without marks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        known = ToxicityModel(**shared.value)
        weights = np.zeros(1 << TABLE_BITS, np.float32)
        weights[known.marks] = known.weights
        for batch in batches:
            data, bounds = byte_column(batch.column(0))
            hits = [np.zeros(0, np.int64)]
            for rows, marks in word_marks(data, bounds):
                word, length = np.nonzero(weights.take(marks))
                hits.append(rows[word] << TABLE_BITS | marks[word, length])
            hits = np.unique(np.concatenate(hits))
            raw = known.bias + np.bincount(hits >> TABLE_BITS, weights[hits & (1 << TABLE_BITS) - 1], batch.num_rows)
            score = np.where(np.isneginf(raw), 0.0, 1 / (1 + np.exp(-np.clip(raw, -500, 500))))
            yield [pa.array(score, pa.float64()), pa.array((score >= limit).astype(np.int32), pa.int32())]

    return add_columns(docs, [F.coalesce(F.col("text"), F.lit(""))], SCORE, make, keep)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
