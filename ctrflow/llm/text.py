"""Helpers shared by the text operators: tables, row selection, byte columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ctrflow.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SAMPLE_STEPS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, with a checkpoint folder made ready for it."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(column: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    return F.translate(column, UPPER, UPPER.lower())


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Rows that no model may learn from: crc32 of the id as text, modulo 4, is 2."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def hash_share(key: Column, share: Column) -> Column:
    """Keeps about ``share`` of the keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SAMPLE_STEPS)) < share * SAMPLE_STEPS


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` starts with."""
    while any(c.lower().startswith(name) for c in df.columns):
        name = f"_{name}"
    return name


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column without nulls as its UTF-8 bytes and row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def sum_rows(values: np.ndarray, first: int, bounds: np.ndarray, totals: np.ndarray) -> None:
    """Adds ``values``, which belong to the bytes from ``first`` on, to their rows' totals."""
    last = first + len(values)
    low = np.searchsorted(bounds, first, "right") - 1
    high = np.searchsorted(bounds, last, "left")
    rows = np.arange(low, high)
    rows = rows[(bounds[rows + 1] > np.maximum(bounds[rows], first)) & (bounds[rows] < last)]
    if len(rows):
        totals[rows] += np.add.reduceat(values, np.maximum(bounds[rows], first) - first, axis=0)


def add_columns(df: DataFrame, inputs: list[Column], outputs: StructType,
                make: Callable[[Iterator[pa.RecordBatch]], Iterator[list[pa.Array]]],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns that ``make`` computes from ``inputs``, batch by batch.

    A column of ``df`` with the name of an output is replaced. ``keep`` names
    the columns of ``df`` to carry along; by default all.
    """
    names = {f.name.lower() for f in outputs}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    given = free_name(df, "_in")
    taken = df.select(*(c.alias(f"{given}{i}") for i, c in enumerate(inputs)), *(F.col(f"`{c}`") for c in kept))
    schema = StructType(taken.schema.fields[len(inputs):] + outputs.fields)
    width = len(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def seen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                waiting.append(batch)
                yield batch

        for made in make(seen()):
            batch = waiting.pop(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[width:], *made],
                                             names=[f.name for f in schema.fields])

    return taken.mapInArrow(run, schema)
