"""Exact search for the highest inner products by MaxScore."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table
from cairn.llm.vector_blocks import (
    QUERIES_IN_BLOCK, ROWS_IN_BLOCK, Arrays, best, compare_blocks, exact_kind, highest, pack, whole_vectors, write_both,
)
from cairn.operators.joins import materialize

# One of so many blocks is searched first; the scores found there are the least that other blocks must reach.
FIRST_OF = 16
# Terms probed between two looks at which rows can still compete.
TERMS_AT_ONCE = 4
_LOWEST = np.iinfo(np.int64).min


def competitive(terms: np.ndarray, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose inner product with ``query`` is ``least`` or more, and these products.

    ``terms`` has a row for each component: the posting list with that component of every vector.
    The most that a term can add to a score is its bound.  Terms whose bounds together stay below
    ``least`` are non-essential: no row gets there by them alone.  The other, essential lists are
    traversed; after that the non-essential ones are probed, highest bound first, only for rows that
    can still reach ``least``.
    """
    bounds = np.maximum(query * terms.max(axis=1), query * terms.min(axis=1))
    order = np.argsort(-bounds, kind="stable")
    # What the terms from each place on can add.
    left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    essential = int(np.argmax(left < least)) if (left < least).any() else len(order)
    scores = query[order[:essential]] @ terms[order[:essential]]
    rows = np.flatnonzero(scores + left[essential] >= least)
    scores = scores[rows]
    for start in range(essential, len(order), TERMS_AT_ONCE):
        these = order[start : start + TERMS_AT_ONCE]
        scores = scores + query[these] @ terms[these[:, None], rows]
        still = scores + left[min(start + TERMS_AT_ONCE, len(order))] >= least
        rows, scores = rows[still], scores[still]
    return rows, scores


def highest_products(
    queries: DataFrame, rows: DataFrame, most: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``most`` rows of highest inner product for each query: ``query_id``, ``rank``, ``id``, ``score``.

    Components are multiplied by ``scale`` and rounded down, and scores are exact integers, which
    must fit into 64 bits; ties go to the smaller id.  A query isn't compared with rows of its own id.
    Rows without an id or vector, and those with a NULL or non-finite component, take no part.
    Queries get fewer rows if there are no more, and shorter vectors count as filled with zeros.

    Rows are searched in blocks (shards) and their results merged.  A sixteenth of the blocks comes
    first, so that the others need only return rows that can still enter a query's result.
    """
    vectors, asked = write_both(*(whole_vectors(t, scale, id_col, vector_col) for t in (rows, queries)))
    blocks = pack(vectors, ROWS_IN_BLOCK)

    def search(shard: Arrays, of: Arrays) -> Arrays:
        kind = exact_kind(shard["numbers"], of["numbers"])
        terms, found = np.ascontiguousarray(shard["numbers"].T, kind), []
        for query_id, query, least in zip(of["id"], of["numbers"].astype(kind), of["least"]):
            at, scores = competitive(terms, query, -np.inf if least == _LOWEST else least)
            others = shard["id"][at] != query_id
            at, scores = at[others], scores[others]
            top = highest(scores, shard["id"][at], most)
            found.append((np.full(len(top), query_id), shard["id"][at[top]], scores[top].astype(np.int64)))
        return dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found))))

    def searched(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        found = compare_blocks(blocks, pack(asked, QUERIES_IN_BLOCK), search, "query_id long, id long, score long")
        return best(found, ["query_id"], "score", "id", most).drop("rank")

    first = F.col("block") % FIRST_OF == 0
    found = materialize(searched(blocks.where(first), asked.withColumn("least", F.lit(_LOWEST))), "first-scores")
    reached = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= most)
    asked = asked.join(reached, F.col("id") == F.col("query_id"), "left").select("id", "numbers", F.coalesce("least", F.lit(_LOWEST)).alias("least"))
    both = found.union(searched(blocks.where(~first), asked))
    return best(both, ["query_id"], "score", "id", most).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product."""
    rows = read_table(spark, data_dir, "embeddings")
    return highest_products(rows.where("vec_id % 100 = 0"), rows).withColumnRenamed("id", "vec_id")
