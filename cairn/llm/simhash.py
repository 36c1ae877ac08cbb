"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.corpus import read_table, text_or_empty
from cairn.operators.joins import materialize

# Every second bit of 64, lowest first.
_EVEN_BITS = 0x5555555555555555
_ROWS_AT_ONCE = 2000
# For each byte value, its eight bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of a text: bit i is 1 if it is set in over half of the hashes of its shingles.

    A-Z are lower-cased and words are what stands between ASCII white space.  A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*[found[k:] for k in range(words)]) if len(found) > words else [found]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.int64)
    ones = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def grid_places(values: np.ndarray) -> np.ndarray:
    """For each fingerprint, its place in the grid and all places one step away; a row for each.

    The place holds the number of ones in each of the 32 two-bit segments, two bits for each.
    Steps that lead to a count below 0 or above 2 give the place itself instead.
    """
    place = values - ((values >> np.uint64(1)) & np.uint64(_EVEN_BITS))
    one = np.uint64(1) << np.arange(0, 64, 2, dtype=np.uint64)
    count = place[:, None] & (one * np.uint64(3))
    up = np.where(count < one * np.uint64(2), place[:, None] + one, place[:, None])
    down = np.where(count > 0, place[:, None] - one, place[:, None])
    return np.hstack((place[:, None], up, down))


def one_bit_around(values: np.ndarray) -> np.ndarray:
    """For each fingerprint, itself and the 64 that differ from it in one bit; a row for each."""
    return np.hstack((values[:, None], values[:, None] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))))


def _entered(values: DataFrame, around: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    """Rows ``fingerprint``, ``node`` and ``name``, one for each distinct value that ``around`` gives for a fingerprint."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                found = np.sort(around(part.column(0).to_numpy().view(np.uint64)), axis=1)
                new = np.diff(found, axis=1, prepend=~found[:, :1]) != 0
                row = pa.array(np.nonzero(new)[0])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), pa.array(found[new].view(np.int64))],
                    ["fingerprint", "node", name],
                )

    return values.select("fingerprint", "node").mapInArrow(enter, f"fingerprint long, node long, {name} long")


def near_fingerprints(values: DataFrame) -> DataFrame:
    """Links that connect exactly the fingerprints reachable over steps of at most two differing bits.

    ``values`` has one row per distinct fingerprint: ``fingerprint`` and ``node``.

    A fingerprint is placed in a grid by the counts of ones in its 32 segments.  The Manhattan
    distance of two places is at most the number of differing bits, so fingerprints that differ in
    two bits lie within two steps, and some place lies at most one step from both.  Each is
    therefore entered at its own place and those one step away; who never meets another there has
    no near one.  The rest are compared exactly in the same manner: two values differ in at most two
    bits just if some value differs from both in at most one.  All that meet at such a value are
    near each other, so each is linked to the smallest node there and no pairs are listed.
    """
    places = _entered(values, grid_places, "place")
    shared = places.groupBy("place").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    shared = materialize(shared.where("least != most").select("place"), "shared-places")
    meeting = places.join(shared, "place", "left_semi").select("fingerprint").distinct()
    close = materialize(values.join(meeting, "fingerprint", "left_semi"), "close-fingerprints")
    between = _entered(close, one_bit_around, "between").select("node", "between")
    least = between.groupBy("between").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("nodes"))
    return between.join(least.where("nodes > 1"), "between").where("node != least").select("node", "least").distinct()


def link_near_duplicates(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id``, ``fingerprint`` (signed 64 bits) and ``component_id``, the smallest id reachable.

    Documents whose fingerprints differ in at most two bits are linked, also those of empty or NULL
    texts, which share fingerprint 0.  A document without near ones is its own component.  Equal
    fingerprints are one node of the graph, however many documents have them.  A NULL id never
    names a component that has another.
    """
    printed = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprints(text_or_empty(text_col), words).alias("fingerprint")), "fingerprints"
    )
    values = materialize(printed.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(near_fingerprints(values.where("node IS NOT NULL")))
    named = values.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document it is connected to."""
    linked = link_near_duplicates(read_table(spark, data_dir, "documents"))
    return linked.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
