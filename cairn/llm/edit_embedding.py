"""Document fingerprints whose likeness follows edit distance, by a randomised embedding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connect_groups
from cairn.llm.corpus import text_or_empty
from cairn.operators.joins import materialize

SLOTS = 128
# Slots in a band.  Texts of likeness 0.8 share one of the 21 bands with probability 0.998, those of likeness 0.3 with 0.015.
BAND = 6
_GRAM = 8
_rng = np.random.default_rng(11)
# Whether the walk moves on at a step (modulo the number of rows) when it reads a character of a class; class 0 is the end.
_MOVES = _rng.integers(2, size=(4096, 256), dtype=np.int64)
_MOVES[:, 0] = 0
_SALTS = _rng.integers(1 << 63, size=(SLOTS, _GRAM), dtype=np.uint64) | np.uint64(1)


def _sampled_steps(longest: int = 1 << 40) -> dict[int, list[int]]:
    """For each step, the slots that sample it if the walk gets so far.

    Each slot draws one step at random from however many a walk has: it takes the first step and
    replaces it by step n with probability 1 / n.  Walks of different length thus share most samples.
    """
    steps: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        step = 1
        while step < longest:
            steps.setdefault(step, []).append(slot)
            step = int(step / (1 - _rng.random())) + 1
    return steps


_SAMPLED = _sampled_steps()


def embed(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text: a row of SLOTS bytes.

    All texts are read by the same random walk: at each step the character under the pointer
    decides, by a shared table, whether the pointer moves on.  After an edit the pointers soon meet
    at the same place again, so few steps see different characters.  A slot holds a hash of the
    eight characters at the step that it samples.  All texts take each step together.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + _GRAM)))
    classes = np.zeros(starts[-1] + _GRAM, dtype=np.uint8)
    for text, start in zip(texts, starts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        classes[start : start + len(codes)] = (codes * np.uint32(2654435761) >> np.uint32(24)) % np.uint32(255) + np.uint32(1)
    sampled = np.repeat((starts[:-1] + lengths)[:, None], SLOTS, axis=1)
    rows = np.flatnonzero(lengths)
    at, step = starts[rows], 0
    while len(rows):
        for _ in range(256):
            step += 1
            if step in _SAMPLED:
                reading = classes[at] > 0
                sampled[rows[reading][:, None], _SAMPLED[step]] = at[reading][:, None]
            at += _MOVES[step & 4095].take(classes.take(at))
        going = classes[at] > 0
        rows, at = rows[going], at[going]
    found = np.zeros(sampled.shape, dtype=np.uint64)
    for k in range(_GRAM):
        found = (found + classes[sampled + k]) * _SALTS[:, k]
        found ^= found >> np.uint64(32)
    return (found >> np.uint64(20)).astype(np.uint8)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, SLOTS bytes; NULL counts as empty, and equal texts get equal ones."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in embed(texts.tolist())], dtype="object")

    return of(text_or_empty(text))


def likeness(a: Column, b: Column) -> Column:
    """The share of slots in which two fingerprints agree, from 0 to 1."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype="float64")
        slots = [np.frombuffer(b"".join(x), np.uint8).reshape(-1, SLOTS) for x in (a, b)]
        return pd.Series((slots[0] == slots[1]).mean(axis=1))

    return of(a, b)


def link_similar(printed: DataFrame, similar_from: float = 0.8, id_col: str = "doc_id", print_col: str = "fingerprint") -> DataFrame:
    """Per distinct fingerprint ``fingerprint`` and ``component_id``, the smallest id that it is connected to.

    Fingerprints that agree in a whole band are candidates, and are linked if their likeness is
    ``similar_from`` or more.
    """
    nodes = printed.groupBy(F.col(print_col).alias("fingerprint")).agg(F.min(id_col).alias("id")).where("id IS NOT NULL")
    nodes = materialize(nodes, "distinct-fingerprints")
    # Bands are known by a hash, which can only add candidates.
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("fingerprint", k * BAND + 1, BAND)) for k in range(SLOTS // BAND)])
    members = nodes.select(F.col("id").alias("node"), F.explode(bands).alias("group"))

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.join(nodes.toDF("of_a", "a"), "a").join(nodes.toDF("of_b", "b"), "b")
        return both.where(likeness(F.col("of_a"), F.col("of_b")) >= similar_from).select("a", "b")

    def compare(some: list[bytes], others: list[bytes]) -> np.ndarray:
        some, others = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SLOTS).T.copy() for x in (some, others))
        agree = np.zeros((some.shape[1], others.shape[1]), dtype=np.uint8)
        for a, b in zip(some, others):
            agree += a[:, None] == b
        return agree >= similar_from * SLOTS

    contents = nodes.select(F.col("id").alias("node"), F.col("fingerprint").alias("data"))
    components = connect_groups(members, alike, lambda: contents, list, compare)
    named = nodes.join(components, F.col("id") == F.col("node"), "left")
    return named.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
