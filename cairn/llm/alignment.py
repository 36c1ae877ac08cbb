"""Which tokens of one tokenizer stand for which of another, counted over a corpus."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table, text_or_empty
from cairn.llm.tokens import _spans as spans
from cairn.operators.joins import materialize

# Text aligned at a time; each such chunk sends every pair of unlike tokens through the shuffle once.
CHUNK_BYTES = 6_000_000
# Text whose tokens are held in memory at a time; longer texts are aligned alone.
BYTES_AT_ONCE = 700_000
TEXTS_AT_ONCE = 64
_PAIRS: dict[tuple[str, str], TokenizerPair] = {}


def _entry_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others in order from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B), and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        byte = _entry_bytes()
        with open(byte_level, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"] | self.a.get_vocab()
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(byte[c] for c in entry)
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_lengths = np.array([len(x) for x in self.a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        # Whole pieces come after single bytes, so that they win where both have the same bytes.
        by_bytes = {self.b_bytes[i]: i for i in sorted(range(len(self.b_bytes)), key=lambda i: not self.b.is_byte(i))}
        self.same = np.array([by_bytes.get(x, -1) for x in self.a_bytes])
        ends = [(len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")]
        self.written = pa.array([f"{i}{end}".encode() for size, two in ends for i in range(size) for end in two], pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text by A, which reads a blank before it, and by B; none where either loses bytes."""
        a, b = [], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts[first : first + TEXTS_AT_ONCE]
            found = [x.ids for x in self.a.encode_batch_fast([" " + t for t in part], add_special_tokens=False)]
            for text, of_a, of_b in zip(part, found, self.b.encode(part, num_threads=1)):
                whole = (" " + text).encode() if text else b""
                kept = b"".join(map(self.a_bytes.__getitem__, of_a)) == whole == b"".join(map(self.b_bytes.__getitem__, of_b))
                a.append(of_a if kept else [])
                b.append(of_b if kept else [])
        return a, b

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Groups and links of each text.

        ``links`` is the number of distinct linked pairs of a text.  ``link_ids`` and ``link_times``
        have one entry for each of them, text by text: the A id alone if the B id has the same bytes,
        else the number of A ids plus A id times B ids plus B id.
        """
        size_a, size_b = len(self.a_bytes), len(self.b_bytes)
        (a, n_a), (b, n_b) = map(_flat, self.encode(texts))
        text_a = np.repeat(np.arange(len(texts)), n_a)
        end_a, end_b = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        cut_a, cut_b = (np.zeros(int(end_a[-1]) + 1 if len(a) else 1, dtype=bool) for _ in "ab")
        cut_a[end_a], cut_b[end_b] = True, True
        last_a, last_b = cut_b[end_a], cut_a[end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        of = text_a[last_a]  # the text of each group
        in_a, in_b = np.bincount(group_a, minlength=len(of)), np.bincount(group_b, minlength=len(of))

        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 2 * a + last_a
        written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 2 * (size_a + b) + last_b
        letters = self.written.take(pa.array(written))
        at = np.frombuffer(letters.buffers()[1], np.int64, len(written) + 1)[np.concatenate(([0], np.cumsum(n_a + n_b)))]
        data = memoryview(letters.buffers()[2] or b"")
        digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:])]

        # Groups of one token each whose bytes B has under one id need no pairing.
        alone = (in_a == 1) & (in_b == 1)
        alone[alone] = self.same[a[alone[group_a]]] == b[alone[group_b]]
        plain = alone[group_a]
        key_a, times_a = np.unique(group_a[~plain] * size_a + a[~plain], return_counts=True)
        key_b, times_b = np.unique(group_b[~alone[group_b]] * size_b + b[~alone[group_b]], return_counts=True)
        kinds = np.bincount(key_b // size_b, minlength=len(of))
        partners = kinds[key_a // size_a]
        left = np.repeat(np.arange(len(key_a)), partners)
        right = spans((np.cumsum(kinds) - kinds)[key_a // size_a], partners)
        pair_a, pair_b = key_a[left] % size_a, key_b[right] % size_b
        pair = np.where(self.same[pair_a] == pair_b, pair_a, size_a + pair_a * size_b + pair_b)
        every = size_a * (size_b + 1)
        keys = np.concatenate((text_a[plain] * every + a[plain], of[key_a[left] // size_a] * every + pair))
        times = np.concatenate((np.ones(int(plain.sum()), dtype=np.int64), times_a[left] * times_b[right]))
        links, entry = np.unique(keys, return_inverse=True)
        return {
            "n_a": n_a, "n_b": n_b, "digests": digests,
            "n_groups": np.bincount(of, minlength=len(texts)),
            "n_links": np.bincount(of, in_a * in_b, len(texts)).astype(np.int64),
            "links": np.bincount(links // every, minlength=len(texts)), "link_ids": links % every,
            "link_times": np.bincount(entry, times, len(links)).astype(np.int64),
        }


def _by_size(rows: pa.RecordBatch, ends: np.ndarray, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows of ``size`` bytes or fewer, or one longer row; ``ends`` are the bytes up to each row's end."""
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield rows.slice(first, last - first), ends[first:last] - before
        first = last


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each text has."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The two tokenizers, read once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if (byte_level, pieces) not in _PAIRS:
        _PAIRS[byte_level, pieces] = TokenizerPair(byte_level, pieces)
    return _PAIRS[byte_level, pieces]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text and count in how many rows each pair of ids is linked.

    ``byte_level`` is the file of a byte-level tokenizer (A) and ``pieces`` that of a piece model (B),
    both readable on every worker.  Where a token of A and one of B end at the same byte, a group
    ends; each A token of a group is linked to each of its B tokens.  Returns per row ``id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the B id that the A id is linked to in
    the most rows, ties included), ``count_sum`` (rows that have the pair, summed over links) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``.

    NULL and empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens:
    zeros and an empty digest.  Rows that repeat an id count each for itself.

    Most groups are one token of each with the same bytes.  Their counts are kept by A id, in arrays as
    long as the vocabulary.  Only pairs of unlike tokens are shuffled, once per chunk of texts, and
    their counts return to the chunk.
    """
    # Vocabularies have a fixed size, whatever the corpus.
    pair = tokenizer_pair(byte_level, pieces)
    size_a, size_b = len(pair.a_bytes), len(pair.b_bytes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pair, chunk = tokenizer_pair(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            for part, part_ends in _by_size(batch, ends, CHUNK_BYTES):
                aligned = [pair.align(piece.column(1).to_pylist()) for piece, _ in _by_size(part, part_ends, BYTES_AT_ONCE)]
                found = {name: np.concatenate([piece[name] for piece in aligned]) for name in aligned[0]}
                ids, unlike, chunk = found["link_ids"], found["link_ids"] >= size_a, chunk + 1
                pairs, code, docs = np.unique(ids[unlike], return_inverse=True, return_counts=True)
                codes = ids.copy()
                codes[unlike] = size_a + code
                row = [
                    chunk, part.column(0).to_pylist(), found["n_a"], found["n_b"], found["n_groups"], found["n_links"], found["digests"].tolist(),
                    found["links"].astype("<i4").tobytes(), codes.astype("<i4").tobytes(), found["link_times"].astype("<i8").tobytes(),
                    pairs - size_a, docs, np.bincount(ids[~unlike], minlength=size_a),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names)

    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), longs, longs, longs, longs, longs, pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary(), longs, longs, longs]
    names = ["chunk", "ids", "n_a", "n_b", "n_groups", "n_links", "digests", "links", "codes", "times", "pairs", "pair_docs", "same_docs"]
    schema = ", ".join(f"{n} {'binary' if k == pa.binary() else 'array<string>' if n == 'digests' else 'long' if n == 'chunk' else 'array<long>'}" for n, k in zip(names, kinds))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    chunks = materialize(texts.mapInArrow(align, schema), "aligned-texts")

    own = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_docs"))).select(
        "chunk", F.col("pos").alias("code"), F.col("col.pairs").alias("pair"), F.col("col.pair_docs").alias("docs")
    )
    unlike = materialize(own.groupBy("pair").agg(F.sum("docs").alias("docs")), "unlike-pairs")
    same = chunks.select(F.posexplode("same_docs").alias("a", "docs")).where("docs > 0").groupBy("a").agg(F.sum("docs").alias("same"))
    most = unlike.groupBy(F.floor(F.col("pair") / size_b).alias("a")).agg(F.max("docs").alias("most"))
    # One row for each A id at most.
    known = same.join(most, "a", "full").select("a", F.coalesce("same", F.lit(0)), F.coalesce("most", F.lit(0))).toArrow()
    same_docs, best = np.zeros(size_a, dtype=np.int64), np.zeros(size_a, dtype=np.int64)
    at, same_of, most_of = (c.to_numpy() for c in known.columns)
    same_docs[at], best[at] = same_of, np.maximum(same_of, most_of)

    def sum_up(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return pa.table([pa.array([], t) for t in result.values()], list(result))
        row = chunk.to_pylist()[0]
        links, codes, times = (np.frombuffer(row[c], t) for c, t in (("links", "<i4"), ("codes", "<i4"), ("times", "<i8")))
        code = counted.column("code").to_numpy()
        docs = np.concatenate((same_docs, np.zeros(len(code), dtype=np.int64)))
        docs[size_a + code] = counted.column("docs").to_numpy()
        is_best = docs == np.concatenate((best, np.zeros(len(code), dtype=np.int64)))
        is_best[size_a + code] = docs[size_a + code] == best[counted.column("pair").to_numpy() // size_b]
        of = np.repeat(np.arange(len(links)), links)
        sums = [np.zeros(len(links), dtype=np.int64) for _ in range(2)]
        np.add.at(sums[0], of, times * is_best[codes])
        np.add.at(sums[1], of, times * docs[codes])
        columns = [row["ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *sums, row["digests"]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, result.values())], list(result))

    result = {n: pa.int64() for n in ("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")} | {"groups_sha256": pa.string()}
    counted = own.select("chunk", "code", "pair").join(unlike, "pair").select(F.col("chunk").alias("of"), "code", "pair", "docs")
    whole = chunks.drop("pairs", "pair_docs", "same_docs").groupBy("chunk").cogroup(counted.groupBy("of"))
    return whole.applyInArrow(sum_up, ", ".join(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in result.items()))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, data_dir, "documents"), *files).withColumnRenamed("id", "doc_id")
