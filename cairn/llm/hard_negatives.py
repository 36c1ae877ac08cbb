"""Hard negatives for embedding training: rows of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.vector_blocks import (
    QUERIES_IN_BLOCK, ROWS_IN_BLOCK, Arrays, best, compare_blocks, exact_kind, filled, highest, pack, whole_vectors, write_both,
)
from cairn.operators.joins import materialize

# Bits to which each component of a rotated query is rounded; the rounding is part of the interval.
LEVEL_BITS = 6


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Random signs and a Walsh-Hadamard transform: a rotation that also stretches by the root of the new length.

    All values stay whole numbers, so every machine gets the same ones.
    """
    length = max(64, 1 << (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), length))
    turned[:, : vectors.shape[1]] = vectors * np.random.default_rng(13).choice((-1.0, 1.0), length)[: vectors.shape[1]]
    half = 1
    while half < length:
        pairs = turned.reshape(len(vectors), -1, 2, half)
        turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(turned.shape)
        half *= 2
    return turned


def _bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view("<u8")


def encode(vectors: np.ndarray) -> Arrays:
    """One-bit codes: the signs of each rotated vector, how far it goes along them, and how much is left over."""
    turned = rotate(vectors)
    along = np.abs(turned).mean(axis=1)
    left = np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2 * turned.shape[1], 0))
    return {"code": _bits(turned >= 0), "along": along, "left": left}


class Query:
    """A rotated query, rounded to levels whose bits are compared with the codes."""

    def __init__(self, vector: np.ndarray):
        turned = rotate(vector[None])[0]
        self.length, self.squares = len(turned), float((turned**2).sum())
        self.step = float(np.ptp(turned)) / (1 << LEVEL_BITS) or 1.0
        level = np.clip((turned - turned.min()) // self.step, 0, (1 << LEVEL_BITS) - 1).astype(int)
        self.lowest = float(turned.min()) + self.step / 2
        rounded = self.lowest + self.step * level
        self.total, self.rounding = float(rounded.sum()), float(np.abs(turned - rounded).sum())
        self.planes = [_bits((level >> j & 1).astype(bool)) for j in range(LEVEL_BITS)]


def _ones(words: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(words)
    return counts[:, 0].astype(np.float64) if counts.shape[1] == 1 else counts.sum(axis=1, dtype=np.float64)


def intervals(coded: Arrays, query: Query) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each coded vector can have with the query.

    A vector is its part along the code and a rest at right angles to it.  The first part's product
    is counted from bits.  The rest can only meet what the query has at right angles to the code, and
    by Cauchy-Schwarz adds at most the product of both lengths.
    """
    on_code = query.lowest * _ones(coded["code"])
    for j, plane in enumerate(query.planes):
        on_code += query.step * (1 << j) * _ones(coded["code"] & plane)
    on_code = 2 * on_code - query.total
    surely = np.maximum(np.abs(on_code) - query.rounding, 0)
    across = np.sqrt(np.maximum(query.squares - surely**2 / query.length, 0))
    # The last terms outweigh rounding in floating point.
    most_off = coded["along"] * (query.rounding + 1e-9 * query.squares**0.5) + coded["left"] * across * (1 + 1e-9)
    middle, most_off = coded["along"] * on_code / query.length, most_off / query.length + 1e-6
    return middle - most_off, middle + most_off


def _coded(rows: Arrays) -> Arrays:
    return {"code": rows["code"].view("<u8").reshape(len(rows["id"]), -1), "along": rows["along"].view("<f8"), "left": rows["left"].view("<f8")}


def mine_hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, from_percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    product.  A row of another label is a hard negative if its score is at most the positive's and at
    least ``from_percent`` of it; the ``negatives`` highest are returned.  Components are multiplied
    by ``scale`` and rounded down; scores are exact integers, and ties go to the smaller id.

    Rows without an id, label or vector, and those with a NULL or non-finite component, take no
    part.  Positives of negative score have no hard negatives.  A row is not compared with rows of
    its own id.

    Every row is stored with a one-bit code.  Counting bits gives an interval that surely holds the
    exact score; only rows whose interval reaches into what is asked for are scored.
    """
    vectors, asked = (whole_vectors(t, scale, id_col, vector_col, label=F.col(f"`{label_col}`")).where("label IS NOT NULL") for t in (rows, anchors))
    vectors, asked = write_both(vectors, asked)
    blocks = pack(vectors, ROWS_IN_BLOCK, encode)

    def nearest(shard: Arrays, of: Arrays) -> Arrays:
        coded, kind, found = _coded(shard), exact_kind(shard["numbers"], of["numbers"]), []
        of_label = {x: np.flatnonzero(shard["label"] == x) for x in np.unique(of["label"])}
        parts = {x: {name: values[at] for name, values in coded.items()} for x, at in of_label.items()}
        numbers = shard["numbers"].astype(kind)
        for anchor, label, vector in zip(of["id"], of["label"], of["numbers"].astype(kind)):
            low, high = intervals(parts[label], Query(vector))
            other = shard["id"][of_label[label]] != anchor
            at, low, high = of_label[label][other], low[other], high[other]
            if len(at) > positives:
                # Whatever the most promising rows score, the others must be able to reach.
                promising = np.argpartition(-low - high, positives)[:positives]
                at = at[high >= (numbers[at[promising]] @ vector).min()]
            scores = numbers[at] @ vector
            top = highest(scores, shard["id"][at], positives)
            found.append((np.full(len(top), anchor), shard["id"][at[top]], scores[top].astype(np.int64)))
        return dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found))))

    schema = "anchor_id long, positive_id long, positive_score long"
    near = compare_blocks(blocks, pack(asked, QUERIES_IN_BLOCK), nearest, schema)
    near = materialize(best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    limits = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("limits"))
    # Spare places hold -1, which no score can be near.
    asked = asked.join(limits, F.col("id") == F.col("anchor_id")).select("id", "label", "numbers", filled("limits", -1, positives).alias("limits"))

    def below(shard: Arrays, of: Arrays) -> Arrays:
        coded, kind = _coded(shard), exact_kind(shard["numbers"], of["numbers"])
        numbers, found = shard["numbers"].astype(kind), [(np.zeros(0, np.int64),) * 4]
        for anchor, label, vector, limits in zip(of["id"], of["label"], of["numbers"].astype(kind), of["limits"].reshape(len(of["id"]), -1)):
            limits = limits[limits >= 0]
            if not len(limits):
                continue
            low, high = intervals(coded, Query(vector))
            fit = (100 * high >= from_percent * float(limits.min())) & (low <= limits.max())
            at = np.flatnonzero(fit & (shard["label"] != label) & (shard["id"] != anchor))
            scores = (numbers[at] @ vector).astype(np.int64)
            for limit in limits:
                hard = np.flatnonzero((100 * scores >= from_percent * limit) & (scores <= limit))
                top = hard[highest(scores[hard], shard["id"][at[hard]], negatives)]
                found.append((np.full(len(top), anchor), np.full(len(top), limit), shard["id"][at[top]], scores[top]))
        return dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"), map(np.concatenate, zip(*found))))

    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    hard = compare_blocks(blocks, pack(asked, QUERIES_IN_BLOCK), below, schema)
    hard = best(hard, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
