"""Vectors of whole numbers in packed blocks, so that a task compares a block of queries with a block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import materialize

# Of vectors with 64 components, such a block takes 4 MB.
ROWS_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 1024
Arrays = dict[str, np.ndarray]


def whole_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """``id``, ``numbers`` (each component times ``scale``, rounded down) and further columns of whole numbers.

    Rows without an id or a vector, and those whose vector is empty or has a NULL or non-finite component, are left out.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable).select(
        F.col(id_col).cast("long").alias("id"), numbers.alias("numbers"), *[c.cast("long").alias(name) for name, c in more.items()]
    )


def write_both(rows: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write both tables of vectors, all filled with zeros up to one length, which leaves inner products as they are."""
    written = [materialize(rows, "whole-vectors"), materialize(queries, "whole-queries")]
    lengths = [n for t in written for n in t.agg(F.min(F.size("numbers")), F.max(F.size("numbers"))).first() if n]
    if len(set(lengths)) > 1:
        written = [t.withColumn("numbers", filled("numbers", 0, max(lengths))) for t in written]
    return written[0], written[1]


def filled(column: str, value: int, length: int) -> Column:
    """The array with ``value`` added at its end up to a length."""
    return F.slice(F.concat(column, F.array_repeat(F.lit(value).cast("long"), length)), 1, length)


def pack(rows: DataFrame, in_block: int, describe: Callable[[np.ndarray], Arrays] | None = None) -> DataFrame:
    """Write one row per ``in_block`` rows: ``block`` and the values of each column, as binary of 64-bit integers.

    ``describe`` gets the ``numbers`` of a block and returns further columns, of eight-byte values.
    """
    columns, added = rows.columns, list(describe(np.zeros((1, 1)))) if describe else []
    blocks = max(1, -(-rows.count() // in_block))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, in_block):
                part = batch.slice(start, in_block)
                values = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                arrays = dict(zip(columns, (v.to_numpy() for v in values)))
                if describe:
                    arrays |= describe(arrays["numbers"].reshape(part.num_rows, -1))
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays.values()], list(arrays))

    packed = rows.repartition(blocks).mapInArrow(put, ", ".join(f"{c} binary" for c in columns + added))
    return materialize(packed.withColumn("block", F.spark_partition_id()), "packed-vectors")


def compare_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[Arrays, Arrays], Arrays], schema: str) -> DataFrame:
    """What ``compare`` finds for each block of rows and block of queries.

    It gets both blocks' columns as arrays and returns the columns of ``schema``, all of them whole
    numbers.  Spark sends blocks to Python in batches of bounded size.
    """
    names = [f"row_{c}" for c in rows.columns] + [f"query_{c}" for c in queries.columns]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sides: dict[str, Arrays] = {"row": {}, "query": {}}
                for name, column in zip(names, batch.columns):
                    if pa.types.is_binary(column.type):
                        side, of = name.split("_", 1)
                        sides[side][of] = np.frombuffer(column[k].as_buffer(), "<i8")
                for side in sides.values():
                    side["numbers"] = side["numbers"].reshape(len(side["id"]), -1)
                found = compare(sides["row"], sides["query"])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found.values()], list(found))

    return rows.crossJoin(queries).toDF(*names).mapInArrow(each, schema)


def best(found: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` highest scores of each group, ties by smaller ``other``, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def highest(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest scores are, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def exact_kind(rows: np.ndarray, queries: np.ndarray) -> type:
    """Floating point where it holds every inner product exactly, as it is faster, else 64-bit integers."""
    greatest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (rows, queries)]
    return np.float64 if greatest[0] * greatest[1] * rows.shape[1] < 2**53 else np.int64
