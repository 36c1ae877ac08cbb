"""Paragraphs that repeat within a corpus, exactly or nearly, by MinHash banding, and passages that repeat inside them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connect_groups, only_marked
from cairn.llm.corpus import read_table
from cairn.llm.tokens import _spans as spans
from cairn.operators.joins import materialize, materialize_counted

SHINGLE_WORDS = 5
SIMILAR_FROM = 0.8
# Two paragraphs of similarity 0.8 agree in at least one of the bands with probability 0.995.
BANDS, ROWS_IN_BAND = 10, 4
# Of so many five-word shingles in a row, the one of the smallest hash starts a passage of so many words.  Both
# depend on nothing else, so any 50 words that two documents share hold a passage that both have.
ANCHOR_WINDOW, PASSAGE_WORDS = 26, 25
ROWS_AT_ONCE = 1500
_ODD = np.random.default_rng(7).integers(1 << 62, size=(BANDS * ROWS_IN_BAND, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashed_words(words: pa.Array) -> np.ndarray:
    import xxhash

    coded = words.dictionary_encode()
    return np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()] or [0], dtype=np.uint64)[coded.indices.to_numpy()]


def describe(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line its number of words and a hash of them; then all shingles, where each line's start, and its bands; last the hashed words.

    Lines without words are of 0 words and have no shingles or bands; these three are for the other lines.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(lines))
    words = split.flatten()
    whole = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(whole)))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    count, hashed = np.diff(ends), _hashed_words(words.filter(pa.array(whole)))
    full = np.flatnonzero(count)
    key = np.zeros(len(count), dtype=np.uint64)
    if not len(full):
        return count, key, np.zeros(0, np.uint64), np.zeros(0, int), np.zeros((0, BANDS), np.int64), hashed[:0]
    place = np.arange(len(hashed)) - np.repeat(ends[:-1], count)
    power = np.cumprod(np.full(int(count.max()), _ODD[0, 0]))
    key[full] = np.add.reduceat(hashed * power[place], ends[full])
    shingles = np.maximum(count[full] - SHINGLE_WORDS + 1, 1)
    first = np.cumsum(shingles) - shingles
    line = np.repeat(np.arange(len(full)), shingles)
    at = np.arange(len(line)) - first[line]
    start, left, found = ends[full][line] + at, count[full][line] - at, np.zeros(len(line), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        found = (found + np.where(left > k, hashed[np.minimum(start + k, len(hashed) - 1)], 0)) * _ODD[1, 1]
        found ^= found >> np.uint64(31)
    bands = np.zeros((len(full), BANDS), dtype=np.uint64)
    for k, (a, b) in enumerate(_ODD):
        bands[:, k // ROWS_IN_BAND] = (bands[:, k // ROWS_IN_BAND] + np.minimum.reduceat((found ^ b) * a, first) + np.uint64(k)) * _ODD[2, 0]
    return count, key, found, first, bands.view(np.int64), hashed


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` values in a row."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def passages(hashed: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start among the hashed words of documents, and a hash of each; line breaks have no part in it."""
    if len(hashed) < ANCHOR_WINDOW + SHINGLE_WORDS - 1:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    shingles = np.zeros(len(hashed) - SHINGLE_WORDS + 1, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = (shingles + hashed[k : k + len(shingles)]) * _ODD[1, 1]
        shingles ^= shingles >> np.uint64(31)
    shingles |= np.uint64(1)
    least = _sliding(np.minimum, shingles, ANCHOR_WINDOW)
    least[document[: len(least)] != document[-len(least) :]] = 0  # these reach into the next document
    around = np.zeros(ANCHOR_WINDOW - 1, dtype=np.uint64)
    start = np.flatnonzero(_sliding(np.maximum, np.concatenate((around, least, around)), ANCHOR_WINDOW) == shingles)
    last = start + PASSAGE_WORDS - 1
    start = start[(last < len(hashed)) & (document[np.minimum(last, len(hashed) - 1)] == document[start])]
    found = np.zeros(len(start), dtype=np.uint64)
    for k in range(PASSAGE_WORDS):
        found = (found + hashed[start + k]) * _ODD[3, 0]
        found ^= found >> np.uint64(31)
    return start, found


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The sorted set of hashed shingles of each line; every line has a word."""
    _, _, found, first, _, _ = describe(pa.array(lines, pa.string()))
    return [np.unique(x) for x in np.split(found, first[1:])]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The Jaccard similarity of two sorted sets of shingles."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def similarities(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of every set of one list with every set of the other."""
    sizes = [np.array([len(x) for x in sets]) for sets in (some, others)]
    left, right, owner = np.concatenate(some), np.concatenate(others), np.repeat(np.arange(len(others)), sizes[1])
    order = np.argsort(right, kind="stable")
    start, stop = (np.searchsorted(right[order], left, side) for side in ("left", "right"))
    meets = owner[order[spans(start, stop - start)]]
    row = np.repeat(np.repeat(np.arange(len(some)), sizes[0]), stop - start)
    both = np.bincount(row * len(others) + meets, minlength=len(some) * len(others)).reshape(len(some), len(others))
    return both / (sizes[0][:, None] + sizes[1] - both)


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar_from: float = SIMILAR_FROM) -> DataFrame:
    """Every line that another line equals or resembles, and every passage that occurs again, wherever lines break.

    The columns are ``id``, ``position``, ``n_words``, ``group_size``, ``keep_id``, ``removed``, ``first_word``.
    The last is NULL for lines.  For passages it counts the words before it in the line ``position``,
    where it starts.  Passages have 25 words and can overlap; any 50 consecutive words that occur
    twice hold one.

    Lines are compared as sets of five-word shingles of lower-cased words; a shorter line is one
    shingle.  Lines of Jaccard similarity ``similar_from`` or more are linked, and of all that are
    connected the first one of the smallest id is kept.  Blank lines and NULL texts have no part in
    it.  Rows that repeat an id count as further documents.

    Equal lines are one node.  Nodes that share a band are compared exactly until they are connected
    or known to be apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lines = pc.split_pattern(pc.fill_null(part.column(1), ""), "\n")
                offsets = lines.offsets.to_numpy() - lines.offsets[0].as_py()
                of = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                count, key, found, first, bands, hashed = describe(lines.flatten())
                full = np.flatnonzero(count)
                start, passage = passages(hashed, np.repeat(of, count))
                before = np.cumsum(count[full]) - count[full]
                per_line = np.append(np.searchsorted(start, before), len(start)).astype(np.int32)
                first_word = start - before[np.searchsorted(before, start, "right") - 1] if len(start) else start
                new = np.zeros(len(full), dtype=bool)
                new[np.unique(key[full], return_index=True)[1]] = True
                own = pc.if_else(pa.array(new), lines.flatten().take(pa.array(full)), None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(of[full])),
                        pa.array(full - offsets[of[full]]),
                        pa.array(count[full].astype(np.int64)),
                        pa.array(key[full].view(np.int64)),
                        pa.array([b if n else None for b, n in zip(bands.tolist(), new)], pa.list_(pa.int64())),
                        own,
                        pa.ListArray.from_arrays(per_line, pa.array(passage.view(np.int64))),
                        pa.ListArray.from_arrays(per_line, pa.array(first_word.astype(np.int64))),
                    ],
                    ["id", "position", "n_words", "node", "bands", "line", "passages", "first_words"],
                )

    kinds = "id long, position long, n_words long, node long, bands array<long>, line string, passages array<long>, first_words array<long>"
    lines = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, kinds), "paragraphs")
    entered = lines.where("bands IS NOT NULL").select("node", F.explode("bands").alias("group"))

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = shingle_sets([*a, *b]) if len(a) else []
        return pd.Series([similarity(x, y) for x, y in zip(sets, sets[len(a) :])], dtype="float64")

    used: list[DataFrame] = []

    def alike(pairs: DataFrame) -> DataFrame:
        # These pairs name all lines that are ever compared; only their texts are shuffled.
        pairs = materialize(pairs, "pairs")
        nodes, n = materialize_counted(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared-nodes")
        # Spark would move a semi-join below the marks, and so shuffle all lines.
        texts = only_marked(lines.where("line IS NOT NULL").select("node", "line"), "node", nodes, n).join(nodes, "node")
        used.append(materialize(texts.groupBy("node").agg(F.min("line").alias("data")), "compared-lines"))
        both = pairs.join(used[0].toDF("a", "of_a"), "a").join(used[0].toDF("b", "of_b"), "b")
        return both.where(compared("of_a", "of_b") >= similar_from).select("a", "b")

    components = connect_groups(entered, alike, lambda: used[0], shingle_sets, lambda some, others: similarities(some, others) >= similar_from)
    grouped = lines.select("id", "position", "n_words", "node").join(components, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "node")).select("id", "position", "n_words", "group")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "position"))
    groups = grouped.groupBy("group").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    kept = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("position") == F.col("first.position"))
    found = grouped.join(materialize(groups, "paragraph-groups"), "group").select(
        "id", "position", "n_words", "group_size", F.col("first.id").alias("keep_id"), (~kept).alias("removed"), F.lit(None).cast("long").alias("first_word")
    )
    return found.union(_repeated_passages(lines))


def _repeated_passages(lines: DataFrame) -> DataFrame:
    every = lines.select(F.explode("passages").alias("passage"))
    # Few passages repeat; only places marked as theirs are shuffled again.
    again, n = materialize_counted(every.groupBy("passage").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "repeated-passages")
    places = lines.select("id", "position", F.explode(F.arrays_zip("passages", "first_words")).alias("at"))
    places = places.select("id", "position", F.col("at.first_words").alias("first_word"), F.col("at.passages").alias("passage"))
    places = materialize(only_marked(places, "passage", again, n).join(again, "passage"), "passage-places")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "position", "first_word")
    firsts = places.groupBy("passage").agg(F.min(place).alias("first"))
    return places.join(firsts, "passage").select(
        "id", "position", F.lit(PASSAGE_WORDS).cast("long").alias("n_words"), "group_size", F.col("first.id").alias("keep_id"),
        (~place.eqNullSafe(F.col("first"))).alias("removed"), "first_word",
    )


def repeated_document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated paragraphs and passages of all documents, with the document in which each group's first stays."""
    return repeated_paragraphs(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
