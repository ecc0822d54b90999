"""Rearranges texts so that a model learns to fill in their middle.

A text is cut between two units (words or single marks) into prefix, middle
and suffix, and the middle is moved to the end behind markers. The places
between units are kept as a compressed set in the manner of Roaring bitmaps:
places are grouped by their upper 16 bits, each group is stored in whichever
of three forms is smallest, and running totals lead from a unit's number to
its place. So a cut needs no list of the units.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ctrflow.llm.text import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
CHUNK = 1 << 16
GROUP = 256


@dataclass
class ArrayChunk:
    """Few places: each one's lower 16 bits."""

    places: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.places[rank])


@dataclass
class RunChunk:
    """Places in unbroken runs: where each starts, and how many places come before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


@dataclass
class BitmapChunk:
    """Many places: one bit for each of the 65,536 that are possible."""

    bits: np.ndarray

    def select(self, rank: int) -> int:
        totals = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(totals, rank, "right"))
        rest = rank - (int(totals[byte - 1]) if byte else 0)
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[rest])


def pack(places: np.ndarray) -> ArrayChunk | RunChunk | BitmapChunk:
    """The smallest form of one chunk's ascending places."""
    firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(places), CHUNK // 8):
        return RunChunk(places[firsts].astype(np.uint16), firsts.astype(np.uint16))
    if 2 * len(places) <= CHUNK // 8:
        return ArrayChunk(places.astype(np.uint16))
    on = np.zeros(CHUNK, bool)
    on[places] = True
    return BitmapChunk(np.packbits(on))


class PlaceSet:
    """Ascending places, found by their rank."""

    def __init__(self, places: np.ndarray) -> None:
        numbers = places >> 16
        cuts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
        self.size = len(places)
        self.before = cuts
        self.starts = (numbers[cuts] << 16).tolist()
        self.chunks = [pack(places[a:b] - start) for a, b, start in zip(cuts, [*cuts[1:], self.size], self.starts)]

    def select(self, rank: int) -> int:
        """The place with ``rank`` smaller ones."""
        chunk = bisect_right(self.before, rank) - 1
        return self.starts[chunk] + self.chunks[chunk].select(rank - self.before[chunk])


def unit_ends(text: str) -> PlaceSet:
    """0 and where each unit ends, in characters. A unit is a run of A-Z and a-z, or any other character."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letters = (codes | 32) - np.uint32(97) < 26
    parted = np.ones(len(codes) + 1, bool)
    parted[1:-1] = ~(letters[1:] & letters[:-1])
    return PlaceSet(np.flatnonzero(parted))


def rearrange(text: str, key: str, seed: int, plain: int, suffix_first: int) -> tuple:
    """(units, form, prefix and middle characters, output) of one text."""
    ends = unit_ends(text)
    units = ends.size - 1
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or three % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, PLAIN, None, None, text
    low, high = (ends.select(rank) for rank in sorted((one % (units + 1), two % (units + 1))))
    before, middle, after = text[:low], text[low:high], text[high:]
    if four % 100 < suffix_first:
        return units, SUFFIX_FIRST, low, high - low, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return units, PREFIX_FIRST, low, high - low, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per row of ``docs`` (doc_id, text).

    ``plain`` percent of the texts stay as they are, as do empty texts and
    texts that hold a marker; of the others, ``suffix_first`` percent start
    with the suffix. The cuts depend on ``seed`` and the doc_id alone, so
    repeated rows are cut alike. A null text counts as empty, a null doc_id
    as an id without a digit. Other columns are left out.
    """
    taken = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([taken.schema["doc_id"], StructField("n", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                         StructField("output", StringType())])
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                ids, keys, texts = batch.slice(first, GROUP).columns
                made = zip(*(rearrange(t, k, seed, plain, suffix_first) for t, k in zip(texts.to_pylist(), keys.to_pylist())))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(made, kinds))], names=schema.names)

    return taken.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2])) \
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts, with digests of its output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
