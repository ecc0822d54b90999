"""Token ids of a corpus in compressed, searchable files.

The corpus is cut into shards, one Parquet file each. A shard is a wavelet
matrix: for each bit of the ids, from the highest, one plane of bits, after
which all ids with a 0 there move before those with a 1. With counts of ones
kept every 2048 bits, the planes alone answer which token stands at a place,
how often one occurs, and where.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.text import read_table
from ctrflow.llm.tokens import tokenizer_file, worker_encoder
from ctrflow.session import work_path

STRIDE = 2048
GROUP = 256
FILE = ("part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, "
        "planes array<binary>, ones array<binary>")
DOCUMENT = "doc_id long, part int, shard int, offset long, n_tokens long, ids_crc32 long"


@dataclass
class WaveletMatrix:
    """``planes`` hold packed bits, highest bit of the ids first; ``ones`` the counts before every stride."""

    size: int
    planes: list[np.ndarray]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        for bit in range(bits - 1, -1, -1):
            on = (ids >> ids.dtype.type(bit) & ids.dtype.type(1)).astype(bool)
            packed = np.packbits(on)
            whole = np.concatenate([packed, np.zeros(-len(packed) % (STRIDE // 8), np.uint8)])
            counts = np.bitwise_count(whole).reshape(-1, STRIDE // 8).sum(1, dtype=np.uint32)
            planes.append(packed)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            ids = np.concatenate([ids[~on], ids[on]])
        return cls(len(ids), planes, ones)

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        ids = np.zeros(self.size, np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            on = np.unpackbits(plane, count=self.size).astype(bool)
            zeros = self.size - int(np.count_nonzero(on))
            above = np.empty_like(ids)
            above[~on] = ids[:zeros]
            above[on] = ids[zeros:] + np.uint32(1 << bit)
            ids = above
        return ids

    def before(self, level: int, place: int, bit: int) -> int:
        """How many bits equal to ``bit`` a plane has before ``place``."""
        start = place // STRIDE
        part = self.planes[level][start * STRIDE // 8:-(-place // 8)]
        ones = int(self.ones[level][start]) + int(np.unpackbits(part, count=place - start * STRIDE).sum())
        return ones if bit else place - ones

    def zeros(self, level: int) -> int:
        return self.size - int(self.ones[level][-1])

    def access(self, place: int) -> int:
        """The token at ``place``."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            token = token * 2 + bit
            place = self.before(level, place, bit) + bit * self.zeros(level)
        return token

    def span(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``stop`` lie below the last plane."""
        low, high = 0, stop
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            shift = bit * self.zeros(level)
            low, high = self.before(level, low, bit) + shift, self.before(level, high, bit) + shift
        return low, high

    def count(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` occurs before ``stop``, by default in all."""
        low, high = self.span(token, self.size if stop is None else stop)
        return high - low

    def find(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``token``, from 0."""
        low, high = self.span(token, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        place = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = place - bit * self.zeros(level)
            strides = self.ones[level].astype(np.int64)
            counts = strides if bit else np.arange(len(strides)) * STRIDE - strides
            start = int(np.searchsorted(counts, wanted, "right")) - 1
            bits = np.unpackbits(self.planes[level][start * STRIDE // 8:(start + 1) * STRIDE // 8])
            place = start * STRIDE + int(np.flatnonzero(bits == bit)[wanted - int(counts[start])])
        return place


def write_token_files(docs: DataFrame, tokenizer: tuple[str, bytes], path: str, end: int = 0,
                      shard_tokens: int = 1 << 22, bits: int = 16) -> None:
    """Encodes ``docs`` (doc_id, text) in ascending doc_id order into files under ``path``.

    Each text's ids are followed by ``end``; a null text is empty. A shard is
    closed at the first text that takes it to ``shard_tokens``. ``bits`` is
    the width of the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    kind = np.uint16 if bits <= 16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        closing = np.array([end], "<u4").tobytes()
        part, shard, ids, names, lengths = TaskContext.get().partitionId(), 0, [], [], []

        def close() -> pa.RecordBatch:
            made = WaveletMatrix.build(np.concatenate(ids), bits)
            row = [part, shard, made.size, names, lengths, [p.tobytes() for p in made.planes], [o.tobytes() for o in made.ones]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              names=["part", "shard", "n_tokens", "doc_ids", "lengths", "planes", "ones"])

        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                rows = batch.slice(first, GROUP)
                found = encoder.encode(rows.column(1).to_pylist())
                names += rows.column(0).to_pylist()
                lengths += [len(f) // 4 + 1 for f in found]
                ids.append(np.frombuffer(closing.join([*found, b""]), "<u4").astype(kind))
                if sum(map(len, ids)) >= shard_tokens:
                    yield close()
                    shard, ids, names, lengths = shard + 1, [], [], []
        if names:
            yield close()

    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, FILE) \
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def open_shard(planes: Sequence[bytes], ones: Sequence[bytes], size: int) -> WaveletMatrix:
    """A shard from the columns of its file."""
    return WaveletMatrix(size, [np.frombuffer(p, np.uint8) for p in planes], [np.frombuffer(o, np.uint32) for o in ones])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start, n_tokens with the end id, and ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, size, names, lengths, planes, ones = (c[row].as_py() for c in batch.columns)
                ids = open_shard(planes, ones, size).tokens().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array([part] * len(names), pa.int32()),
                     pa.array([shard] * len(names), pa.int32()), pa.array(starts), pa.array(lengths, pa.int64()),
                     pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "shard", "offset", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return files.mapInArrow(decode, DOCUMENT).join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to files and reports on them as read back."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file(), path)
    return read_token_files(spark, path)
