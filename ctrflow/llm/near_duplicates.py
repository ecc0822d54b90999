"""Near-duplicate texts by SimHash fingerprints in a Gray-ordered index.

A text's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Two texts are linked if few bits differ. Fingerprints that
can be that close share some of a few blocks of bits, so they meet in the
group of those blocks. In a group, fingerprints are sorted by Gray rank and
packed into a tree whose upper nodes hold the bits that all below them
share. A search adds up differences on its way down and leaves a branch as
soon as there are too many, or once everything in it is linked anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ctrflow.llm.components import connected_components
from ctrflow.llm.text import add_columns, byte_column, free_name, read_table
from ctrflow.session import work_path

SEED = 42
FANOUT = 16
STEP = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for first in range(0, len(starts), STEP):
        hashes = b"".join([digest(joined[a:b], SEED)
                           for a, b in zip(starts[first:first + STEP], ends[first:first + STEP])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint``, a long. A null text has no words, like an empty one."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            data, bounds = byte_column(batch.column(0))
            raw = memoryview(data)
            yield [pa.array([simhash(bytes(raw[a:b]), shingle) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
                            pa.int64())]

    return add_columns(docs, [F.coalesce(F.col("text"), F.lit(""))],
                       StructType([StructField("fingerprint", LongType())]), make, keep)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """A fingerprint's place among all when neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def settle(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``a`` and ``b``; each set is named by its first member."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = low[apart], high[apart]
        np.minimum.at(label, b, a)
        while (label != label[label]).any():
            label = label[label]


def link_groups(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Order and set labels of fingerprints, linked within their groups at ``distance`` or fewer bits."""
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    size = len(group)
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    label = np.arange(size)
    near = np.flatnonzero((group[1:] == group[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= distance))
    label = settle(label, near, near + 1)

    # From the leaves up: per node the first child, the last item, bits set in all and in any item.
    levels = [{"ones": prints, "any": prints, "last": np.arange(size), "from": np.arange(size), "to": np.arange(size)}]
    begins = edge
    while True:
        below = levels[-1]
        count = len(below["ones"])
        widths = np.diff(np.append(begins, count))
        place = np.arange(count) - np.repeat(begins, widths)
        first = np.flatnonzero(place % FANOUT == 0)
        end = np.append(first[1:], count)
        levels.append({"ones": np.bitwise_and.reduceat(below["ones"], first), "any": np.bitwise_or.reduceat(below["any"], first),
                       "last": below["last"][end - 1], "from": first, "to": end})
        begins = np.searchsorted(first, begins)
        if len(first) == len(edge):
            break
    for level in levels:
        level["shared"] = level["ones"] | ~level["any"]

    members = np.diff(np.append(edge, size))
    root = np.repeat(np.arange(len(edge)), members)
    searching = np.flatnonzero(np.repeat(members > 1, members))
    work = np.cumsum(np.repeat(members, members)[searching])
    for cut in np.split(searching, np.searchsorted(work, np.arange(1 << 21, int(work[-1]) if len(work) else 0, 1 << 21))):
        low = high = label
        spans = [(low, high)]
        for level in levels[1:]:
            low, high = np.minimum.reduceat(low, level["from"]), np.maximum.reduceat(high, level["from"])
            spans.append((low, high))
        query, node = cut, root[cut]
        top = levels[-1]
        differ = np.bitwise_count((prints[query] ^ top["ones"][node]) & top["shared"][node]).astype(np.int64)
        for height in range(len(levels) - 1, 0, -1):
            above, below = levels[height], levels[height - 1]
            low, high = spans[height]
            open_ = (differ <= distance) & (above["last"][node] > query) \
                & ~((low[node] == high[node]) & (low[node] == label[query]))
            query, node, differ = query[open_], node[open_], differ[open_]
            width = above["to"][node] - above["from"][node]
            child = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width - above["from"][node], width)
            query, differ, known = np.repeat(query, width), np.repeat(differ, width), np.repeat(above["shared"][node], width)
            differ = differ + np.bitwise_count((prints[query] ^ below["ones"][child]) & below["shared"][child] & ~known)
            node = child
        close = (differ <= distance) & (node > query)
        label = settle(label, query[close], node[close])
    return order, label


def shared_blocks(prints: DataFrame, distance: int, crowd: int) -> DataFrame:
    """``prints`` (fingerprint, doc), once for each ``group`` in which a near fingerprint can be.

    With ``distance`` + 2 blocks of bits, near fingerprints agree on two of
    them at least. A group of over ``crowd`` rows is parted again: near
    fingerprints agree on one of ``distance`` + 1 parts of the other bits.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    pairs = [a | b for a, b in combinations(blocks, 2)]
    parts = []
    for mask in pairs:
        free = [bit for bit in range(64) if not mask >> bit & 1]
        parts.append([signed(sum(1 << bit for bit in free[i::distance + 1])) for i in range(distance + 1)])
    masks = F.array(*(F.lit(signed(m)).cast("long") for m in pairs))
    finer = F.array(*(F.array(*(F.lit(m).cast("long") for m in row)) for row in parts))
    rows = prints.select("fingerprint", "doc", F.posexplode(masks).alias("pair", "mask")) \
        .withColumn("group", F.xxhash64("pair", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    crowded = rows.groupBy("group").count().filter(F.col("count") > crowd).select("group").checkpoint()
    if crowded.isEmpty():
        return rows.select("group", "fingerprint", "doc")
    split = rows.join(crowded, "group") \
        .select("fingerprint", "doc", "group", F.posexplode(finer[F.col("pair")]).alias("part", "mask")) \
        .select(F.xxhash64("group", "part", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("group"), "fingerprint", "doc")
    return rows.join(crowded, "group", "left_anti").select("group", "fingerprint", "doc").unionAll(split)


def link_near(prints: DataFrame, distance: int = 4, crowd: int = 100_000) -> DataFrame:
    """Links (a, b) that join all ``doc`` of ``prints`` (fingerprint, doc) within ``distance`` bits.

    Within a group, each set of linked fingerprints gives one link per member
    to its smallest ``doc``, not one for each pair.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            order, label = link_groups(rows[0], rows[1].view(np.uint64), distance)
            docs = rows[2][order]
            least = docs.copy()
            np.minimum.at(least, label, docs)
            near = docs != least[label]
            return pa.RecordBatch.from_arrays([pa.array(docs[near]), pa.array(least[label][near])], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if sum(part.shape[1] for part in held) >= 1 << 18:
                rows = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(rows[0], rows[0][-1]))
                held = [rows[:, whole:]]
                if whole:
                    yield links(rows[:, :whole])
        if held and held[0].size:
            yield links(np.concatenate(held, axis=1))

    grouped = shared_blocks(prints, distance, crowd)
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(search, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links; a
    row without doc_id links nothing and has none. Texts without words share
    the fingerprint 0 and are linked like any other.
    """
    marked = add_fingerprints(docs.select("doc_id", "text"), shingle, keep=["doc_id"]).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")).filter("doc is not null").checkpoint()
    found = connected_components(link_near(prints, distance))
    named = prints.join(found, F.col("doc") == F.col("node"), "left") \
        .select("fingerprint", F.coalesce("component", "doc").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id.

    Rows are told apart by a number of their own, which is stored with them,
    so one row also stays of those that share a doc_id or have none.
    """
    path, row = work_path(docs.sparkSession, "numbered"), free_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = group_near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle, distance) \
        .select(F.col("doc_id").alias(row), "component_id")
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")).select(f"first.{row}")
    return rows.join(first, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    found = group_near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
