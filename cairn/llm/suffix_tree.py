"""Language-model scores of documents by a probabilistic suffix tree over words."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table
from cairn.operators.joins import materialize

# The most words that a context has.
DEEPEST = 2
# A context is retained if what follows it diverges from what follows its suffix by so many nats over all its occurrences.
LEAST_GAIN = 20.0
# How many occurrences the chances of the next shorter context weigh.
PRIOR = 10.0
# Stands for the end of a document; words never contain it.
END = "\n"
# Text that a worker numbers at a time, and the most sequences of one length that are counted in one group.
CHUNK_BYTES = 12_000_000
GROUP_SEQUENCES = 4_000_000
# Sequences of words are compared by hashes of so many bits.
HASH_BITS = 52
# Divergences are added up in whole units of this part of a nat, so that their order changes nothing.
GAIN_UNIT = 1e-6
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first byte of each, then the second of each and so on."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _places(lengths: np.ndarray) -> np.ndarray:
    """The position of each token in its document."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _sequences(words: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For sequences of one word, two words and so on: their distinct hashes, sorted, where they end and which one ends there."""
    last = np.zeros(len(words), dtype=np.uint64)
    for before in range(DEEPEST + 1):
        last = (np.r_[last[:1], last[:-1]] + np.uint64(before)) * _MIX + words
        last ^= last >> np.uint64(29)
        last *= _MIX
        last ^= last >> np.uint64(32)
        ends = np.flatnonzero(places >= before)
        distinct, which = np.unique(last[ends] >> np.uint64(64 - HASH_BITS), return_inverse=True)
        yield distinct, ends, which


def context_counts(counts: np.ndarray, before: int, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """How often the context of ``before`` words in front of each token occurs, and its suffix without the first word."""
    own = np.r_[0.0, counts[before - 1][:-1]][: counts.shape[1]]
    return own, np.full(len(own), float(tokens)) if before == 1 else np.r_[0.0, counts[before - 2][:-1]][: len(own)]


def possible_contexts(counts: np.ndarray, places: np.ndarray, tokens: int) -> Iterator[np.ndarray]:
    """For contexts of one word, two words and so on: the tokens whose context can diverge enough to be retained.

    If a context occurs n times and its suffix m times, their followers diverge by n * log(m / n) nats at
    most.  That spares most contexts the sum over their followers.
    """
    possible = places >= 0
    for before in range(1, DEEPEST + 1):
        own, shorter = context_counts(counts, before, tokens)
        possible = possible & (places >= before) & (own > 0)
        possible[possible] = own[possible] * np.log(shorter[possible] / own[possible]) >= LEAST_GAIN
        yield possible


def log_chances(
    counts: np.ndarray, retained: list[np.ndarray], tokens: int, kinds: int
) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each token by its own count, and by the longest retained context before it.

    counts: for each length the training occurrences of the sequence that ends at the token.  All
    words that training lacks are one symbol.  retained: for contexts of one word, two words and so on,
    whether that before the token is retained.  A context adds the counts of its followers to the
    chances that the next shorter one gives, so each context's chances sum to 1.
    """
    chance = (counts[0] + 0.1) / (tokens + 0.1 * (kinds + 1))
    base = np.log10(chance)
    for before, kept in enumerate(retained, 1):
        own, _ = context_counts(counts, before, tokens)
        chance = np.where(kept, (counts[before] + PRIOR * chance) / (own + PRIOR), chance)
    return base, np.log10(chance)


def held_out(doc_id: int | None) -> bool:
    """Every tenth document by a hash of its id is kept from training; a NULL id counts as empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


def _number(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into words and number them, ``chunk_bytes`` at a time: one row for each such chunk."""
    import xxhash
    from pyspark import TaskContext

    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
        for first, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if first == end:
                continue
            part = batch.slice(first, end - first)
            texts = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(part.column(1), "")), "\x00", " ")
            split = pc.ascii_split_whitespace(texts)
            words, ends = split.flatten(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy().copy()
            distinct = coded.dictionary.to_pylist() + [END]
            codes[ends - 1] = len(distinct) - 1  # the mark that was added to each text
            whole = ~np.array([not w for w in distinct])[codes]
            lengths = np.bincount(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[whole], minlength=len(ends))
            ids = part.column(0).to_pylist()
            trained = lengths[~np.array([held_out(i) for i in ids])].sum()
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), dtype=np.uint64, count=len(distinct))
            chunk += 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([chunk]),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([_pack(lengths.astype(np.int64))]),
                    pa.array([_pack(codes[whole].astype(np.int32))]),
                    pa.array([hashes.tobytes()]),
                    pa.array([lengths.sum()], pa.int64()),
                    pa.array([trained], pa.int64()),
                ],
                ["chunk", "ids", "lengths", "codes", "hashes", "tokens", "trained"],
            )


def _count(asked: pa.Table) -> pa.Table:
    """Add up the training occurrences of each sequence over all chunks, and give each chunk those it asked for."""
    values = [np.cumsum(_unpack(v, np.uint64)) for v in asked.column("sequences").to_pylist()]
    counts = np.concatenate([_unpack(c, np.uint32) for c in asked.column("counts").to_pylist()])
    stops = np.cumsum([len(v) for v in values])
    distinct, at = np.unique(np.concatenate(values), return_inverse=True)
    total = np.bincount(at, counts, minlength=len(distinct)).astype(np.int64)
    answers = [_pack(a) for a in np.split(total[at], stops[:-1])]
    kinds = [int((total > 0).sum())] + [0] * (len(answers) - 1)
    columns = {"of": asked.column("chunk"), "length": asked.column("length"), "part": asked.column("part")}
    return pa.table(columns | {"totals": answers, "kinds": kinds})


def _judge(asked: pa.Table) -> pa.Table:
    """Add up the divergence of each context over all chunks, and tell each chunk which of its contexts are retained."""
    values = [np.cumsum(_unpack(v, np.uint64)) for v in asked.column("sequences").to_pylist()]
    gains = np.concatenate([_unpack(c, np.int64) for c in asked.column("counts").to_pylist()])
    distinct, at = np.unique(np.concatenate(values), return_inverse=True)
    retained = np.bincount(at, gains, minlength=len(distinct)) * GAIN_UNIT >= LEAST_GAIN
    answers = [_pack(a) for a in np.split(retained[at], np.cumsum([len(v) for v in values])[:-1])]
    return pa.table({"of": asked.column("chunk"), "length": asked.column("length"), "part": asked.column("part"), "retained": answers})


def _questions(chunk: int, length: int, sequences: np.ndarray, counts: np.ndarray, part_bits: int) -> pa.RecordBatch:
    """Sorted sequences of a chunk and what it adds to them, a row for each range of hashes."""
    own, first = np.unique(sequences >> np.uint64(HASH_BITS - part_bits), return_index=True)
    spans = list(zip(first, [*first[1:], len(sequences)]))
    columns = [
        pa.array([length] * len(own), pa.int64()), pa.array(own.astype(np.int64)), pa.array([chunk] * len(own), pa.int64()),
        pa.array([_pack(np.diff(sequences[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["length", "part", "chunk", "sequences", "counts"])


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    group_sequences: int = GROUP_SEQUENCES,
) -> DataFrame:
    """Per row: ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the lower-cased words of the text and one end.  ``base_score`` sums the log10
    probabilities of the tokens by their smoothed counts in training documents.  ``score`` predicts
    each token from the longest retained suffix of the words before it (see ``log_chances``).  NULL
    counts as empty text, which has the end alone; repeated rows are scored, and counted, each.

    The tree is never in one place.  Every worker asks for the sequences that occur in some megabytes
    of text, each once.  They are counted in groups by ranges of their hashes, whose number grows
    with the corpus, and the counts go back to those who asked.  In the same way the divergence of each
    context from its suffix is added up over the training tokens that follow it, wherever they are:
    sum of log(P(token | context) / P(token | suffix)).  Contexts below LEAST_GAIN, and all longer ones
    that end in them, are not retained.
    """
    columns = "chunk long, ids array<long>, lengths binary, codes binary, hashes binary, tokens long, trained long"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chunks = materialize(texts.mapInArrow(lambda batches: _number(batches, chunk_bytes), columns), "numbered-words")
    size, tokens = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    part_bits = (size // group_sequences + 1).bit_length()

    def read(chunk: dict) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
        lengths, codes = _unpack(chunk["lengths"], np.int64), _unpack(chunk["codes"], np.int32)
        places = _places(lengths)
        return lengths, places, _sequences(np.frombuffer(chunk["hashes"], np.uint64)[codes], places)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            lengths, _, sequences = read(chunk)
            learned = np.repeat([not held_out(i) for i in chunk["ids"]], lengths)
            for length, (distinct, ends, which) in enumerate(sequences):
                if not len(distinct):
                    break
                counts = np.bincount(which[learned[ends]], minlength=len(distinct)).astype(np.uint32)
                yield _questions(chunk["chunk"], length, distinct, counts, part_bits)

    questions = "length long, part long, chunk long, sequences binary, counts binary"
    asked = chunks.select("chunk", "ids", "lengths", "codes", "hashes").mapInArrow(ask, questions)
    counted = asked.groupBy("length", "part").applyInArrow(_count, "of long, length long, part long, totals binary, kinds long")
    answers = materialize(counted, "sequence-counts")
    kinds = answers.where("length = 0").agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]

    def recall(row: dict, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The counts at each token, and for each length of context: distinct ones, which is before a token, where and which are in question."""
        lengths, places, sequences = read(row)
        counts, contexts = np.zeros((DEEPEST + 1, len(places))), []
        for length, (distinct, ends, which) in enumerate(sequences):
            if len(distinct):
                counts[length, ends] = np.concatenate([_unpack(a["totals"], np.int64) for a in answers if a["length"] == length])[which]
            if length < DEEPEST:
                before = np.zeros(len(places) + 1, dtype=np.int32)
                before[ends + 1] = which
                contexts.append((distinct, before[:-1]))
        found = []
        for (distinct, before), possible in zip(contexts, possible_contexts(counts, places, tokens)):
            asked = np.zeros(len(distinct), dtype=bool)
            asked[before[possible]] = True
            found.append((distinct, before, possible, asked))
        return lengths, places, counts, found

    def weigh(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        lengths, _, counts, contexts = recall(row, sorted(answers.to_pylist(), key=lambda a: (a["length"], a["part"])))
        learned, asked_of = np.repeat([not held_out(i) for i in row["ids"]], lengths), []
        for length, (distinct, before, possible, asked) in enumerate(contexts, 1):
            own, shorter = context_counts(counts, length, tokens)
            at = np.flatnonzero(possible & learned)
            gains = np.log(counts[length][at] * shorter[at] / (own[at] * counts[length - 1][at]))
            gains = np.rint(np.bincount(before[at], gains, minlength=len(distinct))[asked] / GAIN_UNIT).astype(np.int64)
            asked_of.append(_questions(row["chunk"], length, distinct[asked], gains, part_bits))
        return pa.Table.from_batches(asked_of)

    sent = chunks.select("chunk", "ids", "lengths", "codes", "hashes")
    totals = answers.select("of", "length", "part", "totals")
    weighed = sent.groupBy("chunk").cogroup(totals.groupBy("of")).applyInArrow(weigh, questions)
    judged = weighed.groupBy("length", "part").applyInArrow(_judge, "of long, length long, part long, retained binary")

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        answers = sorted(answers.to_pylist(), key=lambda a: (a["length"], a["part"]))
        lengths, places, counts, contexts = recall(row, [a for a in answers if a["totals"] is not None])
        kept, retained = places >= 0, []
        for length, (_, before, possible, asked) in enumerate(contexts, 1):
            enough = np.zeros(len(asked), dtype=bool)
            if asked.any():
                enough[asked] = np.concatenate([_unpack(a["retained"], bool) for a in answers if a["retained"] is not None and a["length"] == length])
                kept = kept & possible & enough[before]
            else:
                kept = np.zeros(len(places), dtype=bool)
            retained.append(kept)
        base, chance = log_chances(counts, retained, tokens, kinds)
        starts = np.cumsum(lengths) - lengths
        return pa.table(
            {
                "id": pa.array(row["ids"], pa.int64()),
                "held_out": pa.array([held_out(i) for i in row["ids"]], pa.bool_()),
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), starts)),
                "train_tokens": pa.array([tokens] * len(lengths), pa.int64()),
                "base_score": pa.array(np.add.reduceat(base, starts)),
                "score": pa.array(np.add.reduceat(chance, starts)),
            }
        )

    result = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    answers = totals.unionByName(judged, allowMissingColumns=True)
    return sent.groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(score, result)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability by word counts and by the suffix tree."""
    return score_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
