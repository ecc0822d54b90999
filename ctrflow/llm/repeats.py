"""Removal of long repeated passages, found by a depth-limited radix sort of suffixes.

Two suffixes matter only as far as their first ``size`` bytes. They are
ordered by digits, most significant first, and a suffix that is alone after
a digit is dropped:

1. Of each window of ``size`` bytes, the smallest hash of a quarter as long
   marks an anchor. Equal windows have equal anchors at equal places, so one
   row per anchor stands for all windows around it, about 75 with 200 bytes.
   The anchor's hash is the first digit.
2. The hash of all those windows' bytes together is the second digit. Rows
   that agree in it repeat each other throughout.
3. Only where rows agree in the first digit and not in the second, windows
   are taken in blocks of eight around the anchor. What a block's windows
   have in common is its first digit, the few bytes on either side its second.
4. Where blocks agree in the first digit alone, those bytes tell single
   windows apart.

Hashes have 64 bits, so two different stretches among ten million pass for
equal with a chance of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ctrflow.llm.text import add_columns, byte_column, free_name, read_table

BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 1 << 21
BLOCK = 8
CROWD = 64
# ``place`` packs a range of windows: its start, its length less one, and its
# anchor's distance from the start.
FIELDS = ("spot", "apart", "left", "right", "text", "place", "state")
ROWS = "spot long, apart long, left long, right long, text long, place long, state byte"
# A row's state: still alone, known to repeat, or settled and only passing
# through. CROWDED is added where many rows share the first digit.
ALONE, REPEATS, SETTLED, CROWDED = 0, 1, 2, 4
FOUND = "digit long, left long, right long, text long, place long, repeats boolean, open boolean"


def pack_place(start: np.ndarray, stop: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return start << 32 | stop - start << 16 | anchor - start


def unpack_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = place >> 32
    return start, start + (place >> 16 & 0xFFFF), start + (place & 0xFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Hashes of any stretches of a text from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(data) + 1, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.down = powers(pow(BASE, -1, 1 << 64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * powers(BASE)[:-1])])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchor_rows(data: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(digit, left, right, place) per anchor of a text."""
    gram = max(1, size // 4)
    for begin in range(0, len(data) - size + 1, STEP):
        part = data[begin:begin + STEP + size - 1]
        known = Stretches(part)
        place = np.arange(len(part) - gram + 1)
        ranked = known.hash(place, place + gram) >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
        anchor = (smallest(ranked, size - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        second = mixed(known.hash(first, last + size) + (anchor - first).astype(np.uint64))
        yield (known.hash(anchor, anchor + gram), second, np.zeros(len(first), np.uint64),
               pack_place(first + begin, last + begin, anchor + begin))


def bytes_from(data: np.ndarray, first: np.ndarray, step: int) -> np.ndarray:
    """The ``BLOCK`` - 1 bytes from ``first`` on in steps of 1 or -1, the nearest lowest, and on top how many there are."""
    packed_, there = np.zeros(len(first), np.uint64), np.zeros(len(first), np.uint64)
    for nth in range(BLOCK - 1):
        at = first + step * nth
        inside = (at >= 0) & (at < len(data))
        packed_ |= np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint64) << np.uint64(8 * nth)
        there += inside
    return packed_ | there << np.uint64(56)


def block_rows(data: np.ndarray, size: int, places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(digit, left, right, place) per block of windows around the anchors of open ranges."""
    start, stop, anchor = unpack_place(places)
    low, high = (anchor - stop) // BLOCK, (anchor - start) // BLOCK
    widths = high - low + 1
    number = np.arange(widths.sum()) + np.repeat(low - np.cumsum(widths) + widths, widths)
    last = np.unique(np.repeat(anchor, widths) - BLOCK * number)
    for begin in range(0, len(data), STEP):
        here = last[(last >= begin) & (last < begin + STEP)]
        if not len(here):
            continue
        shift = max(0, begin - BLOCK)
        known = Stretches(data[shift:begin + STEP + size])
        inner = known.hash(here - shift, here - shift + size - BLOCK + 1)
        first, end = np.maximum(here - BLOCK + 1, 0), np.minimum(here, len(data) - size)
        yield (inner, bytes_from(data, here - 1, -1), bytes_from(data, here - BLOCK + 1 + size, 1),
               pack_place(first, end, here))


def single_windows(digit: np.ndarray, left: np.ndarray, right: np.ndarray, text: np.ndarray,
                   place: np.ndarray) -> tuple[np.ndarray, ...]:
    """(digit, left, right, text, place) per window of open blocks, told apart by its bytes beside the common part."""
    start, stop, last = unpack_place(place)
    widths = stop - start + 1
    at = np.arange(widths.sum()) + np.repeat(start - np.cumsum(widths) + widths, widths)
    digit, left, right, text, last = (np.repeat(x, widths) for x in (digit, left, right, text, last))
    before = (last - at).astype(np.uint64)
    bits = np.uint64(8)
    own_left = left & ((np.uint64(1) << bits * before) - np.uint64(1))
    own_right = right & ((np.uint64(1) << bits * (np.uint64(BLOCK - 1) - before)) - np.uint64(1))
    window = mixed(mixed(mixed(digit + before) ^ own_left) + own_right)
    none = np.zeros(len(at), np.uint64)
    return window, none, none, text, pack_place(at, at, at)


def packed(digit: np.ndarray, left: np.ndarray, right: np.ndarray, text: np.ndarray, place: np.ndarray,
           done: np.ndarray | None = None) -> pa.RecordBatch:
    """One batch's rows, with what repeats within the batch settled on the spot.

    Of rows equal in both digits one goes on to be compared and the others are
    settled, as are those in ``done``. Nothing reads a settled row's digits any
    more, so they are blanked to keep the shuffle small. Where over ``CROWD``
    rows share the first digit only, the further ones are spread by both
    digits. So no digit sends many rows to one task.
    """
    done = np.zeros(len(digit), bool) if done is None else done
    own = mixed(text.view(np.uint64) + place.view(np.uint64))
    digit = np.where(done, own, digit)
    order = np.lexsort((right, left, digit))
    digit, left, right, text, place, done, own = (x[order] for x in (digit, left, right, text, place, done, own))
    new_digit, new_pair = np.ones(len(digit), bool), np.ones(len(digit), bool)
    new_digit[1:] = digit[1:] != digit[:-1]
    new_pair[1:] = new_digit[1:] | (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    pair = np.cumsum(new_pair) - 1
    many = np.bincount(pair, minlength=1)[pair] > 1
    state = np.where(many, np.where(new_pair, REPEATS, SETTLED), ALONE)
    state[done] = SETTLED
    heads = np.flatnonzero(new_digit)
    later = (pair - np.repeat(pair[heads], np.diff(np.append(heads, len(digit)))) >= CROWD) & (state != SETTLED)
    settled = state == SETTLED
    spot = np.where(settled, own, np.where(later, mixed(digit ^ mixed(left + right)), digit))
    digit, left, right = np.where(settled, spot, digit), left * ~settled, right * ~settled
    # The digit is mostly the spot itself, so their difference takes next to no room.
    columns = [spot.view(np.int64), (digit ^ spot).view(np.int64), left.view(np.int64), right.view(np.int64), text, place,
               (state + CROWDED * later).astype(np.int8)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(FIELDS))


def compare(rows: DataFrame) -> DataFrame:
    """The ranges of windows that repeat, and the ``open`` ones: equal to others in the first digit, not in the second.

    Rows come together by their first digit in sorted order, and each looks
    at its two neighbours alone, so no group is ever held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = [np.full(1, -1, np.int64)] * len(FIELDS)

        def judge(columns: list[np.ndarray]) -> pa.RecordBatch:
            spot, apart, left, right, text, place, state = columns
            digit = apart ^ spot
            open_to = (state >= 0) & (state & 3 != SETTLED)
            near = (spot[1:] == spot[:-1]) & (digit[1:] == digit[:-1]) & open_to[1:] & open_to[:-1]
            same = near & (left[1:] == left[:-1]) & (right[1:] == right[:-1])
            unlike = near & ~same
            repeats = (state[1:-1] & 3 != ALONE) | same[1:] | same[:-1]
            open_ = open_to[1:-1] & ((state[1:-1] >= CROWDED) | unlike[1:] | unlike[:-1])
            kept = repeats | open_
            made = [c[1:-1][kept] for c in (digit, left, right, text, place)] + [repeats[kept], open_[kept]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in made],
                                              names=["digit", "left", "right", "text", "place", "repeats", "open"])

        held = edge
        for batch in batches:
            columns = [np.concatenate([h, c.to_numpy().astype(np.int64)]) for h, c in zip(held, batch.columns)]
            held = [c[-2:] for c in columns]
            if len(columns[0]) > 2:
                yield judge(columns)
        yield judge([np.concatenate([h, e]) for h, e in zip(held, edge)])

    return rows.repartition("spot").sortWithinPartitions("spot", "apart", "left", "right").mapInArrow(run, FOUND)


def joined_rows(found: list[tuple[np.ndarray, ...]], names: list[int]) -> pa.RecordBatch:
    """The rows of several texts as one batch."""
    if not found:
        none = np.zeros(0, np.uint64)
        return packed(none, none, none, none.view(np.int64), none.view(np.int64))
    digit, left, right, place = (np.concatenate(c) for c in zip(*found))
    return packed(digit, left, right, np.repeat(np.array(names, np.int64), [len(f[0]) for f in found]), place)


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def repeated_ranges(texts: DataFrame, size: int) -> DataFrame:
    """(found, places): per ``_key`` of ``texts`` with repeats, the ranges whose windows cover what repeats.

    ``texts`` has the text, its hash and any other columns. They are all
    carried into the second pass, so that Spark can use one shuffle of the
    texts for it and for the caller's join.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = byte_column(batch.column(1))
            found, names = [], []
            for name, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for rows in anchor_rows(data[a:b], size):
                    found.append(rows)
                    names.append(name)
            yield joined_rows(found, names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = byte_column(batch.column(1))
            found, names = [], []
            for row, (name, places) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2))):
                for rows in block_rows(data[bounds[row]:bounds[row + 1]], size, places.values.to_numpy()):
                    found.append(rows)
                    names.append(name)
            yield joined_rows(found, names)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digit, left, right = (c.to_numpy().view(np.uint64) for c in batch.columns[:3])
            text, place = (c.to_numpy() for c in batch.columns[3:5])
            repeats, open_ = (np.array(c.to_pylist(), bool) for c in batch.columns[5:])
            ready = [x[repeats] for x in (digit, left, right, text, place)]
            single = single_windows(*(x[open_] for x in (digit, left, right, text, place)))
            parts = [np.concatenate(c) for c in zip(ready, single)]
            yield packed(*parts, done=np.arange(len(parts[0])) < len(ready[0]))

    by_anchor = compare(texts.filter(F.octet_length("text") >= size).select("_key", "text").mapInArrow(anchors, ROWS)) \
        .select("text", "place", "repeats", "open").checkpoint()
    unclear = by_anchor.filter("open").groupBy(F.col("text").alias("_open")).agg(F.collect_set("place").alias("_places"))
    paired = texts.join(unclear, F.col("_key") == F.col("_open")) \
        .select("_key", whole_text().alias("_text"), "_places", *(F.col(f"`{c}`") for c in texts.columns if c not in ("_key", "text")))
    singly = compare(compare(paired.mapInArrow(blocks, ROWS)).mapInArrow(windows, ROWS))
    # Neighbouring windows fold into one range; those further apart may have a gap between them.
    start = F.shiftright("place", 32)
    folded = singly.filter("repeats").groupBy("text", (start / min(size, 64)).cast("int").alias("part")) \
        .agg(F.min(start).alias("start"), F.max(start + F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF))).alias("stop")) \
        .select("text", (F.shiftleft("start", 32) + F.shiftleft(F.col("stop") - F.col("start"), 16)).alias("place"))
    return by_anchor.filter("repeats").select("text", "place").unionAll(folded) \
        .groupBy(F.col("text").alias("_found")).agg(F.collect_set("place").alias("_places"))


HELPERS = {"_key", "_text", "_places", "_open", "_found"}
CUT = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def remove_repeats(docs: DataFrame, size: int = 200, keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """``docs`` with ``kept``, the bytes that no repeated window of ``size`` bytes covers, ``n_removed`` and ``n_spans``.

    A window is repeated if it also starts anywhere else, in the same text or
    another. A null text is empty; a text shorter than a window stays whole.
    ``prefix`` goes before the three new names.
    """
    # The steps below name columns of their own with an underscore; like names of ``docs`` wait under others.
    given, aside = docs.columns, free_name(docs, "_aside")
    waiting = {c: f"{aside}{i}" for i, c in enumerate(given) if c.lower() in HELPERS}
    docs = docs.withColumnsRenamed(waiting)
    texts = docs.withColumn("_key", F.xxhash64(whole_text()))
    joined = texts.join(repeated_ranges(texts, size), F.col("_key") == F.col("_found"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            data, bounds = byte_column(batch.column(0))
            made = []
            for row, ranges in enumerate(batch.column(1)):
                text = data[bounds[row]:bounds[row + 1]]
                if not ranges.is_valid:
                    made.append((text.tobytes(), 0, 0))
                    continue
                starts, stops, _ = unpack_place(ranges.values.to_numpy())
                steps = np.bincount(starts, minlength=len(text) + 1) - np.bincount(stops + size, minlength=len(text) + 1)
                gone = np.cumsum(steps[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                made.append((text[~gone].tobytes(), int(gone.sum()), spans))
            yield [pa.array(c, k) for c, k in zip(zip(*made), (pa.binary(), pa.int64(), pa.int64()))] if made else \
                [pa.array([], k) for k in (pa.binary(), pa.int64(), pa.int64())]

    made = StructType([StructField(prefix + f.name, f.dataType) for f in CUT])
    kept = [waiting.get(c, c) for c in (given if keep is None else keep)]
    return add_columns(joined, [whole_text(), F.col("_places")], made, cut, kept).withColumnsRenamed({b: a for a, b in waiting.items()})


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 200 bytes that occur elsewhere."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
