"""Packing documents into fixed-length training sequences by the harmonic method."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table
from cairn.llm.tokens import WordEncoder
from cairn.operators.joins import materialize

# How many equal places a sequence may be divided into; few choices leave few sequences open at the end.
PLACES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 128)
# A piece may leave one part in this many of its place empty before it is cut to fit a smaller one.
SLACK = 16
# Rows encoded at a time.
ROWS_AT_ONCE = 2000
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, places int, worker int, number long"
_ENCODERS: dict[str, WordEncoder] = {}


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Pieces of a document as (length, places): ``places`` such pieces share a sequence.

    Whole sequences come first.  What remains stays whole if it nearly fills the smallest place
    that holds it; otherwise the length of the next smaller place is cut off first.
    """
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        places = max(k for k in PLACES if k == 1 or capacity // k >= rest)
        place, smaller = capacity // places, [k for k in PLACES if places < k <= capacity]
        if smaller and (place - rest) * SLACK > place:
            places = smaller[0]
            pieces.append((capacity // places, places))
        else:
            pieces.append((rest, places))
        rest -= pieces[-1][0]
    return pieces


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a NULL or empty text is that id alone.  Returns one row
    per piece: ``id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, gapless from 0.  Rows that
    repeat an id are packed each for itself.

    Pieces are cut so that they fall into classes by the reciprocal share of a sequence that each
    may take; k pieces of class k fill one.  Workers number the pieces of each class on their own; the counts per worker and class, a few short
    rows for each worker, then turn these into numbers over all workers.  Each run of k pieces of
    class k is a sequence, so only the last sequence of each class can stay open.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        encoder, worker = _ENCODERS[tokenizer], TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, out = batch.slice(first, ROWS_AT_ONCE), []
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    ids, start = np.append(ids, np.uint32(end_id)).astype("<u4"), 0
                    for length, places in cut(len(ids), capacity):
                        number = seen[places] = seen.get(places, -1) + 1
                        crc = zlib.crc32(ids[start : start + length])
                        out.append((key, start, length, crc, len(ids), places, worker, number))
                        start += length
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64()])],
                        ["id", "start", "length", "ids_crc32", "doc_tokens", "places", "worker", "number"],
                    )

    cut_up = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, PIECES), "pieces")
    earlier = Window.partitionBy("places").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(
        cut_up.groupBy("places", "worker")
        .agg(F.count(F.lit(1)).alias("pieces"))
        .select("places", "worker", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")),
        "piece-counts",
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut_up.join(counts, ["places", "worker"])
        .withColumn("number", F.col("number") + F.col("before"))
        .withColumn("sequence_id", F.floor(F.col("number") / F.col("places")) * (capacity + 1) + F.col("places"))
        .withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)))
        .select("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens of the word tokenizer."""
    return pack_words(read_table(spark, data_dir, "documents"))


def pack_words(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer).withColumnRenamed("id", "doc_id")
