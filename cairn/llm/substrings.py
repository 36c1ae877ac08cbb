"""Removing every passage that an earlier document has, to the byte."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table
from cairn.operators.joins import materialize
from cairn.session import new_run_dir

# Bytes that must be the same, and bytes of the short strings that stand for them in the search.
LENGTH, GRAM = 50, 20
# Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000
# Chunks whose values are compared in one task, if values were spread evenly.
CHUNKS_A_TASK = 4
# Bytes hashed at once, few enough for a processor's cache.
AT_ONCE = 1 << 14
_LAST_ID = (1 << 63) - 1
_BYTES = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)
_FACTORS = np.random.default_rng(6).integers(1 << 62, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _join(a: np.ndarray, b: np.ndarray, factor: np.uint64) -> np.ndarray:
    found = (a * factor + b) * _FACTORS[7]
    found ^= found >> np.uint64(32)
    return found


def _hashed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte but the last 2 * LENGTH, the hash of the string that starts there, and the least hash of the short ones in it."""
    n = len(data) - 2 * LENGTH
    levels = {1: _BYTES[data]}
    for k, size in enumerate((1, 2, 4, 8, 16)):
        levels[2 * size] = _join(levels[size][:-size], levels[size][size:], _FACTORS[k])
    least = _join(levels[16][: n + 31], levels[4][16 : n + 47], _FACTORS[5])
    whole = _join(levels[32][:n], levels[16][32 : n + 32], _FACTORS[5])
    for size in (1, 2, 4, 8):
        least = np.minimum(least[:-size], least[size:])
    return _join(whole, levels[2][48 : n + 48], _FACTORS[6]), np.minimum(least[:n], least[LENGTH - GRAM + 1 - 16 :][:n])


class Chunk:
    """Some documents' bytes, with hashes of all strings of LENGTH bytes, in runs.

    A string's mark is the least hash of the shorter strings in it, so equal strings have equal
    marks wherever they stand.  Neighbouring strings mostly share theirs; those that do form a run.
    """

    def __init__(self, ids: list[int | None], lengths: bytes, data: bytes):
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.ids = np.array([_LAST_ID if i is None else i for i in ids], dtype=np.int64)
        self.lengths = np.frombuffer(lengths, dtype="<i8")
        n = len(self.data)
        self.hashes, least = np.empty(n, dtype=np.uint64), np.empty(n, dtype=np.uint64)
        values = np.concatenate((self.data, np.zeros(2 * LENGTH, np.uint8)))
        for at in range(0, n, AT_ONCE):
            self.hashes[at : at + AT_ONCE], least[at : at + AT_ONCE] = _hashed(values[at : at + AT_ONCE + 2 * LENGTH])
        self.ends = np.cumsum(self.lengths)
        firsts = self.ends - self.lengths
        new = np.r_[True, least[1:] != least[:-1]][:n]
        new[firsts[self.lengths > 0]] = True
        too_late = np.maximum(self.ends - LENGTH + 1, firsts)  # less than a whole string is left from there on
        new[_positions(too_late, self.ends - 1, self.ids)[0]] = False
        self.first = np.flatnonzero(new)
        doc = np.searchsorted(self.ends, self.first, side="right")
        self.last = np.minimum(np.append(self.first[1:], n)[: len(self.first)] - 1, self.ends[doc] - LENGTH)
        # Least hashes are small numbers; the factor spreads them over all tasks again.
        self.marks, self.owner = least[self.first] * _FACTORS[0], self.ids[doc]
        # Of strings that lie one step apart, the first and the last say what stands between.
        self.extents = _join(self.hashes[self.first], self.hashes[self.last], _FACTORS[0]) + (self.last - self.first).astype(np.uint64)

    def steps(self, replies: list[np.ndarray]):
        """What to ask of the other chunks, round by round: values and the documents that hold them.

        First which marks other documents have.  Then, for their runs, whether an earlier document
        has the same run as a whole.  Last, for the runs left, the strings one by one.  Returns the
        next question, or after the last reply the starts of all strings that an earlier document has.
        """
        if not replies:
            return self.marks, self.owner
        _, _, several, of = _distinct(self.marks, self.owner)
        shared = ((replies[0] & 2 > 0) | several)[of]
        short = self.last - self.first <= LENGTH
        by_run = np.flatnonzero(shared & short)
        if len(replies) == 1:
            return self.extents[by_run], self.owner[by_run]
        copied = np.zeros(len(self.marks), dtype=bool)
        copied[by_run] = _earlier(self.extents[by_run], self.owner[by_run], replies[1])
        left = np.flatnonzero(shared & ~copied)
        strings, owner = _positions(self.first[left], self.last[left], self.owner[left])
        if len(replies) == 2:
            return self.hashes[strings], owner
        found = strings[_earlier(self.hashes[strings], owner, replies[2])]
        return np.concatenate((found, _positions(self.first[copied], self.last[copied], self.owner[copied])[0]))

    def without(self, starts: np.ndarray) -> pa.RecordBatch:
        """The documents without the strings that begin at ``starts``."""
        n = len(self.data)
        depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + LENGTH, minlength=n + 1)[: n + 1]
        gone = np.cumsum(depth)[:n] > 0
        begins = gone & ~np.r_[False, gone[:-1]][:n]
        firsts = self.ends - self.lengths
        begins[firsts[self.lengths > 0]] = gone[firsts[self.lengths > 0]]
        total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[np.concatenate(([0], self.ends))])
        kept = [hashlib.sha256(self.data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(firsts, self.ends)]
        ids = pa.array([None if i == _LAST_ID else i for i in self.ids.tolist()], pa.int64())
        columns = [ids, pa.array(self.lengths), pa.array(total(gone)), pa.array(total(begins)), pa.array(kept, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _positions(first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = last - first + 1
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum())), np.repeat(owner, size)


def _distinct(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, the least document that holds each, whether several do, and where each value went."""
    if not len(values):
        return values, owner, np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    first = np.r_[True, values[1:] != values[:-1]]
    new, of = np.flatnonzero(first), np.empty(len(values), dtype=np.int64)
    of[order] = np.cumsum(first) - 1
    least = np.minimum.reduceat(owner, new)
    return values[new], least, least != np.maximum.reduceat(owner, new), of


def _earlier(values: np.ndarray, owner: np.ndarray, reply: np.ndarray) -> np.ndarray:
    """Whether a document before the owner holds the value, here or in another chunk."""
    _, least, _, of = _distinct(values, owner)
    return (reply[of] & 1 > 0) | (least[of] < owner)


def _compare(group: pa.Table) -> pa.Table:
    """For each chunk's values: 1 if a document before its own has it, and 2 if another chunk has it."""
    values = [np.frombuffer(x, "<u8") for x in group.column("found").to_pylist()]
    owner = np.concatenate([np.frombuffer(x, "<i8") for x in group.column("owner").to_pylist()])
    lengths, values = [len(v) for v in values], np.concatenate(values)
    _, least, _, of = _distinct(values, owner)
    reply = ((least[of] < owner) + 2 * (np.bincount(of)[of] > 1)).astype(np.uint8)
    replies = [x.tobytes() for x in np.split(reply, np.cumsum(lengths)[:-1])]
    return pa.table({"chunk": group.column("chunk"), "part": group.column("part"), "reply": pa.array(replies, pa.binary())})


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Per row ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` after removing repeats.

    Removed is each UTF-8 byte covered by a string of 50 bytes that also starts in a document of a
    smaller id, judged on the input.  Matches don't cross documents, and repeats within one stay.
    NULL counts as empty text; a NULL id comes after all others.  Strings are compared by 64-bit hashes.

    Texts are written in chunks of a few megabytes and stay in their buckets.  A chunk asks three questions, each narrower than
    the one before; values go to tasks by their leading bits as packed arrays, and each value gets
    two bits back.  No task sees all holders of a string: a chunk sends a value once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def packed() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in texts], dtype="<i8").tobytes()
            columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([lengths]), pa.array([b"".join(texts)])]
            return pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "lengths", "data"])

        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                data = data or b""
                if texts and size + len(data) > chunk_bytes:
                    yield packed()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(key)
                texts.append(data)
                size += len(data)
        if texts:
            yield packed()

    kinds = "chunk long, ids array<long>, lengths binary, data binary"
    chunks = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, kinds)
    chunks = _bucketed(chunks, "chunk")
    bits = max(0, int(np.ceil(np.log2(max(chunks.count(), 1) / CHUNKS_A_TASK))))
    asking = chunks
    for k in range(3):
        questions = _each(asking, k, lambda c, r: _by_part(*c.steps(r), bits), "part long, found binary, owner binary")
        replies = questions.groupBy("part").applyInArrow(_compare, "chunk long, part long, reply binary")
        packed = F.transform(F.sort_array(F.collect_list(F.struct("part", "reply"))), lambda x: x["reply"])
        replies = replies.groupBy("chunk").agg(packed.alias(f"reply{k}"))
        asking = asking.join(materialize(replies, "replies"), "chunk", "left")
    result = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _each(asking, 3, lambda c, r: [c.without(c.steps(r))], result, keyed=False)


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    """``df`` written once in buckets of ``key``, so that later joins on it leave these rows where they are."""
    spark = df.sparkSession
    path, buckets = new_run_dir(spark, key), int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "bucketed_" + path.rsplit("-", 1)[-1]
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only; the files stay, as for any table outside the warehouse
    return written


def _by_part(values: np.ndarray, owner: np.ndarray, bits: int) -> list[pa.RecordBatch]:
    values, least, _, _ = _distinct(values, owner)
    part = (values >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    if not len(first):
        return []
    cut = lambda x: pa.array([y.tobytes() for y in np.split(x, first[1:])], pa.binary())
    return [pa.RecordBatch.from_arrays([pa.array(part[first]), cut(values), cut(least)], ["part", "found", "owner"])]


def _each(chunks: DataFrame, rounds: int, work: Callable, kinds: str, keyed: bool = True) -> DataFrame:
    """Run ``work`` on every chunk with the replies so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                replies = [np.frombuffer(b"".join(row[f"reply{r}"] or []), dtype=np.uint8) for r in range(rounds)]
                for out in work(Chunk(row["ids"], row["lengths"], row["data"]), replies):
                    if keyed:
                        key = pa.array(np.full(out.num_rows, row["chunk"]))
                        out = pa.RecordBatch.from_arrays([key, *out.columns], ["chunk", *out.schema.names])
                    yield out

    return chunks.mapInArrow(run, "chunk long, " * keyed + kinds)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many go in how many runs, and the SHA-256 of those that stay."""
    return remove_repeats(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
