"""Token alignment of two tokenizers against a plain Python version."""

import collections
import hashlib
import json
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm.alignment import align_tokens, aligned_documents

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected_rows(texts, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}
    entries = {i: bytes(letters[c] for c in entry) for entry, i in json.load(open(files[0]))["model"]["vocab"].items()}
    found, holders = [], collections.Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        of_a = [(i, entries[i]) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        of_b = []
        for i in b.encode(text) if text else []:
            piece = b.id_to_piece(i)
            of_b.append((i, bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(x for _, x in of_a) != whole or b"".join(x for _, x in of_b) != whole:
            of_a = of_b = []
        ends = []
        for tokens in (of_a, of_b):
            at, own = 0, []
            for _, x in tokens:
                at += len(x)
                own.append(at)
            ends.append(own)
        groups, j, places = [([], [])], 0, {end: k for k, end in enumerate(ends[1])}
        for (i, _), end in zip(of_a, ends[0]):
            groups[-1][0].append(i)
            if end in places:
                stop = places[end] + 1
                groups[-1][1].extend(x for x, _ in of_b[j:stop])
                groups.append(([], []))
                j = stop
        groups.pop()
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        holders.update(set(links))
        found.append((len(of_a), len(of_b), groups, links))
    best = collections.Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    rows = []
    for n_a, n_b, groups, links in found:
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        counts = [holders[x] for x in links]
        rows.append((n_a, n_b, len(groups), len(links), sum(n == best[x] for (x, _), n in zip(links, counts)), sum(counts), digest))
    return rows


def test_links_and_counts_equal_a_plain_count(spark, files):
    texts = [
        "A plain sentence, told twice.", "A plain sentence, told twice.", "unbelievable counterintuitive tokenization", "", None, " ",
        "<s> and <|endoftext|> are plain text </s>", "naïve café \U0001f600 — 漢字 straße", "tabs\tand\n\nlines  and   blanks ", "ﬁ ligature and ▁ mark",
        "x" * 700, "1234567890 3.14159 $%&", "é decomposed   hard blank", "the the the The THE tHe" * 9, "bad \x00 control \x7f",
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, chunk string").repartition(3)
    found = sorted(tuple(r) for r in align_tokens(docs, *files).collect())
    assert found == [(i, *row) for i, row in enumerate(expected_rows(texts, files))]


def test_a_table_without_rows_gives_none(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_whole_documents_equal_a_plain_count(spark, files, sf001):
    whole = aligned_documents(spark, sf001)
    assert whole.columns == COLUMNS
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = [(r.doc_id, *row) for r, row in zip(rows, expected_rows([r.text for r in rows], files))]
    assert sorted(map(tuple, whole.collect())) == sorted(expected)
