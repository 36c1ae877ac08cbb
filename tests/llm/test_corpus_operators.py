"""The corpus operators on small made-up texts, against plain Python versions of the same results."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import components, edit_embedding, exact, mixing, packing, paragraphs, quality, simhash, substrings, suffix_tree
from cairn.llm.components import connect_groups, connected_components
from cairn.llm.html_text import main_text, page_texts
from tests.conftest import rows_of

COLUMNS = "doc_id long, text string, lang string, source string, kept string, id long"
WORDS = "the of river stone light over under green house walks seven bright small garden window letter morning".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long = [sentence(rng, n) for n in (60, 200, 900, 35)]
    passage = sentence(rng, 55)
    near = long[1].split()
    near[100] = "changed"
    return [
        long[0], long[0].replace(" ", " \t\n", 3), long[1], " ".join(near), long[2] * 4, long[3],
        f"start one\n{passage}\nend one", f"other start\n{passage}", "", None, "  \n", "one", "one", "a b", "été ÉTÉ \U0001f600 x",
        "aaaa " * 300, "aaaa " * 290,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def groups(n, links):
    of = list(range(n))
    for _ in range(n):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_exact_duplicates_match_sql(spark, test_data_dir):
    for folder in ("sf0.01", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{test_data_dir}/{folder}/documents.parquet'")
        found = exact.exact_duplicates(spark, f"{test_data_dir}/{folder}").collect()
        assert rows_of(found) == rows_of(con.execute(exact.EXACT_DUPLICATES_SQL).fetchall())


def test_texts_that_share_a_hash_stay_apart(docs):
    right = {(r.row.doc_id, r.keep_id, r.group_size) for r in exact.mark_exact_duplicates(docs).collect()}
    weak = exact.mark_exact_duplicates(docs, digest=lambda c: F.substring(F.md5(c), 1, 1)).collect()
    assert {(r.row.doc_id, r.keep_id, r.group_size) for r in weak} == right


def test_one_of_repeated_rows_is_kept(docs):
    marked = exact.mark_exact_duplicates(docs.union(docs)).where("kept")
    assert marked.count() == exact.mark_exact_duplicates(docs).where("kept").count()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("in_block", [2048, 30])
def test_groups_are_connected_as_if_all_pairs_were_compared(spark, monkeypatch, in_block):
    monkeypatch.setattr(components, "MEMBERS_IN_BLOCK", in_block)
    rng = random.Random(8)
    members = sorted({(rng.randrange(900), rng.randrange(4)) for _ in range(700)} | {(n, 9) for n in range(2000, 2040)})
    near = lambda a, b: abs(a - b) <= 3
    table = spark.createDataFrame(members, "node long, group long")
    found = connect_groups(
        table, lambda pairs: pairs.where("b - a <= 3"), lambda: table.select("node", F.col("node").alias("data")).distinct(), np.array,
        lambda some, others: near(np.array(some)[:, None], np.array(others)),
    ).collect()
    nodes = sorted({n for n, _ in members})
    links = {(nodes.index(a), nodes.index(b)) for a, g in members for b, h in members if g == h and b < a and near(a, b)}
    of = dict(found)
    assert [of.get(n, n) for n in nodes] == [nodes[k] for k in groups(len(nodes), links)]


def test_near_fingerprints_link_exactly_those_within_two_bits(spark):
    rng = random.Random(1)
    values = {0, 1 << 63, (1 << 64) - 1, 3 << 62}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.choice([0, 1, 62, 63, rng.randrange(64)])
    values = sorted(values)
    table = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "fingerprint long, node long")
    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2]
    found = dict(connected_components(simhash.near_fingerprints(table)).collect())
    assert [found.get(i, i) for i in range(len(values))] == groups(len(values), near)


def test_simhash_fingerprint_counts_bits():
    import xxhash

    text = "One two  THREE four\tfive été"
    words = "one two three four five été".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint(" \n") == 0


def test_near_duplicates_cover_every_row(docs, texts):
    found = {r.id: r.component_id for r in simhash.link_near_duplicates(docs).collect()}
    assert len(found) == len(texts)
    assert found[9 * 7] == found[10 * 7] == found[8 * 7] == 56  # texts without words


def test_mix_meets_its_targets(spark, docs):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.choice([0, None, 3, 10, 500])) for i in range(800)]
    rows += [(900 + i, "tiny", 4) for i in range(3)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, n long"), "n")
    found = mixed.select("row.*", "size", "source_size", "target", "taken").collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in found)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    total, order = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: i % 3 + 1 for i, s in enumerate(order)}, set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in order:
        expected = 3 * sizes[s] if s in full else level * weight[s]
        assert target[s] == pytest.approx(expected)
        assert taken[s] == pytest.approx(expected, abs=1)
    assert rows_of(mixed.select("row.doc_id", "taken").collect()) == rows_of((r.doc_id, r.taken) for r in found)


def test_documents_are_drawn_as_often_as_their_inclusion_probability_says(spark):
    rows = [(i, "ab"[i % 4 == 0], (20, 300, 4000)[i % 3]) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long")
    drawn, size = collections.Counter(), collections.Counter()
    for seed in range(5):
        for r in mixing.mix_sources(table, "n", seed=seed).collect():
            share = r.target / r.source_size
            drawn[r.row.source, r["size"], share] += r.taken / r["size"] - int(share)
            size[r.row.source, r["size"], share] += 1
    for (source, n, share), count in size.items():
        p = share - int(share)
        pulls = {k: 1000 * k // (k + mixing.HALFWAY_SIZE) for k in (20, 300, 4000)}
        mean = sum(k * pull for k, pull in pulls.items()) / sum(pulls)
        expected = p + p * (1 - p) * (pulls[n] - mean) / 1000
        assert drawn[source, n, share] / count == pytest.approx(expected, abs=0.04)
    assert len({round(drawn[k] / size[k], 1) for k in size if k[0] == "a"}) > 1


def test_packed_pieces_rebuild_every_document(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(docs, path, capacity=256).collect():
        pieces[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i * 7], key=lambda r: r.start):
            data = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(data), len(ids))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_repeated_strings_are_removed_to_the_byte(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        seen.update(strings)
        kept = bytes(b for q, b in enumerate(data) if q not in gone)
        spans = sum(q - 1 not in gone for q in gone)
        expected[i * 7] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    for size in (500, 2_000_000):
        assert {r[0]: tuple(r)[1:] for r in substrings.remove_repeats(docs, chunk_bytes=size).collect()} == expected


def test_shared_and_similar_paragraphs_are_found(spark):
    rng = random.Random(5)
    lines = [sentence(rng, 60) for _ in range(40)]
    near = [" ".join(w if k != 30 else "new" for k, w in enumerate(line.split())) for line in lines[:20]]
    rows = [(i, f"{line}\nown {i}") for i, line in enumerate(lines)] + [(100 + i, f"head {i}\n{line}") for i, line in enumerate(near)]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {(r.id, r.position): r.keep_id for r in found if r.removed and r.first_word is None}
    assert removed == {(100 + i, 1): i for i in range(20)}


def test_passages_are_found_inside_longer_lines_and_across_line_breaks(spark):
    rng = random.Random(6)
    shared = [sentence(rng, 50).split() for _ in range(60)]
    rows = []
    for i, words in enumerate(shared):
        cut = rng.randrange(50)
        rows.append((i, f"{sentence(rng, 200)} {' '.join(words)} {sentence(rng, rng.randrange(90))}"))
        rows.append((100 + i, f"{sentence(rng, 9)}\n\n{sentence(rng, 30)} {' '.join(words[:cut])}\n{' '.join(words[cut:])} {sentence(rng, 70)}"))
    rows += [(300, sentence(rng, 400)), (301, None), (302, "short")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.keep_id) for r in found if r.removed} == {(100 + i, i) for i in range(60)}
    lines = {i: text.split("\n") for i, text in rows if text}
    for r in found:
        words = " ".join(lines[r.id][r.position :]).split()[r.first_word :][: r.n_words]
        assert len(words) == 25 and " ".join(words) in " ".join(shared[r.id % 100])


def test_banding_misses_few_of_the_similar_fingerprints(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(256, size=(150, edit_embedding.SLOTS), dtype=np.uint8)
    pairs = [(c, np.where(rng.random(len(c)) < 0.18, c + 1, c).astype(np.uint8)) for c in centres]
    table = spark.createDataFrame([(2 * i + k, x.tobytes()) for i, p in enumerate(pairs) for k, x in enumerate(p)], "doc_id long, fingerprint binary")
    of = {r.doc_id: r.component_id for r in table.join(edit_embedding.link_similar(table), "fingerprint").collect()}
    similar = [i for i, (a, b) in enumerate(pairs) if (a == b).mean() >= 0.8]
    assert len(similar) > 80 and sum(of[2 * i + 1] == 2 * i for i in similar) >= 0.97 * len(similar)
    assert all(of[2 * i + 1] == 2 * i + 1 for i in set(range(150)) - set(similar))


def test_edit_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 300) for _ in range(6)]
    edited = [t[:700] + "X" + t[701:] for t in texts]
    slots = edit_embedding.embed(texts + edited + texts[:1] + ["", ""])
    # After an edit the two walks meet again sooner or later, so single texts vary.
    assert (slots[:6] == slots[6:12]).mean() > 0.8
    assert (slots[:5] == slots[1:6]).mean() < 0.1
    assert (slots[0] == slots[12]).all() and (slots[13] == slots[14]).all()
    table = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(slots[:12])], "doc_id long, fingerprint binary")
    found = table.join(edit_embedding.link_similar(table, similar_from=0.5), "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6 for i in range(12)}


def plain_scores(texts):
    """Scores by a dictionary of all sequences of up to three words."""
    tokens = {}
    for i, text in texts.items():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        tokens[i] = re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]
    counts = collections.Counter()
    for i, words in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            counts.update(tuple(words[a : a + n]) for n in (1, 2, 3) for a in range(len(words) - n + 1))
    total, kinds = sum(c for s, c in counts.items() if len(s) == 1), sum(len(s) == 1 for s in counts)
    # How far the words after each context diverge from those after its suffix.
    gains = collections.Counter()
    for s, c in counts.items():
        if len(s) > 1:
            suffix = counts[s[1:-1]] if len(s) > 2 else total
            gains[s[:-1]] += c * math.log(c / counts[s[:-1]] * suffix / counts[s[1:]])
    for i, words in tokens.items():
        base = score = known = 0
        for at, word in enumerate(words):
            chance = (counts[(word,)] + 0.1) / (total + 0.1 * (kinds + 1))
            base, known = base + math.log10(chance), known + (counts[(word,)] > 0)
            for n in range(1, min(at, suffix_tree.DEEPEST) + 1):
                context = tuple(words[at - n : at])
                own = counts[context]
                if gains[context] < suffix_tree.LEAST_GAIN:
                    break
                chance = (counts[(*context, word)] + suffix_tree.PRIOR * chance) / (own + suffix_tree.PRIOR)
            score += math.log10(chance)
        yield i, (zlib.crc32(str(i).encode()) % 10 == 0, len(words), known, total, pytest.approx(base), pytest.approx(score))


@pytest.mark.parametrize("chunk_bytes, group", [(16_000_000, 4_000_000), (900, 300)])
def test_scores_equal_a_plain_count_of_all_sequences(docs, texts, chunk_bytes, group):
    scored = suffix_tree.score_documents(docs, chunk_bytes=chunk_bytes, group_sequences=group)
    found = {r[0]: tuple(r)[1:] for r in scored.collect()}
    assert found == dict(plain_scores({i * 7: t for i, t in enumerate(texts)}))


def test_frequent_contexts_that_tell_nothing_are_not_retained(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcd", k=40))) for i in range(100)], "doc_id long, text string")
    assert all(r.score == r.base_score for r in suffix_tree.score_documents(docs).collect())


def test_word_order_counts_and_contexts_help_on_held_out_texts(spark, test_data_dir):
    table = spark.read.parquet(f"{test_data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    long = table.where("length(text) > 1500").orderBy("doc_id").limit(50).collect()
    known = [r.text.split()[:200] for r in long if not suffix_tree.held_out(r.doc_id)][:30]
    kept = [i for i in range(10**9, 10**9 + 2000) if suffix_tree.held_out(i)][:60]
    rng = random.Random(8)
    rows = [(i, " ".join(w)) for i, w in zip(kept[::2], known)] + [(i, " ".join(rng.sample(w, len(w)))) for i, w in zip(kept[1::2], known)]
    found = {r.id: r for r in suffix_tree.score_documents(table.union(spark.createDataFrame(rows, table.schema))).collect()}
    assert all(found[a].score > found[b].score for a, b in zip(kept[::2], kept[1 : 2 * len(known) : 2]))
    held = [r for r in found.values() if r.held_out and r.id < 10**9]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_classifier_on_held_out_labels(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    known = F.xxhash64("doc_id") % 4 != 0
    judged = quality.classify(spark.read.parquet(f"{folder}/documents.parquet"), labels.where(known), carry=["doc_id"])
    held = judged.select("row.doc_id", "accepted").join(labels.where(~known), "doc_id")
    right = held.agg(F.avg((F.col("accepted") == (F.col("quality") > 0)).cast("int"))).first()[0]
    assert right > 0.98


def test_main_text_leaves_out_what_is_not_the_article(spark, test_data_dir):
    story = "<p>Some text, with commas, &amp; more,\n so that it <b>co</b>unts.</p>" * 3
    text = " ".join(["Some text, with commas, & more, so that it counts."] * 3)
    page = f"""<head><title>t</title></head><header>h</header><div class="side-bar sidebar">s</div><div class=post>{story}
        <div id="comments"><p>first, second, third</p></div></div><form><p>f</p></form><script>"</p>"</script><footer>f</footer>"""
    assert main_text(page) == text
    assert main_text("") == main_text("<script>x") == main_text("<!-- x") == ""
    assert main_text("<table><tr><td>a<td>b<tr><td>c</table>") == "a b c"
    for r in page_texts(spark, f"{test_data_dir}/sf0.01").collect():
        assert r.n_chars == len(r.text) > 0


def test_names_of_asides_around_the_article_do_not_drop_it():
    story = "<p>Some text, with commas, so that it counts.</p>" * 3
    text = " ".join(["Some text, with commas, so that it counts."] * 3)
    side = "<div class=sidebar>side</div><form>find</form>"
    for page in (
        f"<div class='content has-sidebar'>{story}</div>{side}",
        f"<div class='no-comments'><article>{story}</article></div>{side}",
        f"<form><div>{story}</div></form>{side}",
        "".join(f"<div class='elementor-widget'>{p}</p></div>" for p in story.split("</p>")[:-1]) + side,
    ):
        assert main_text(page) == text
    assert main_text(f"<article><p>Short.</p></article><footer>{story}</footer>") == "Short."


def test_long_comments_and_notices_are_left_out():
    comments = "".join(f"<div class=comment><p>I, for one, found this very good to read, number {i}.</p></div>" for i in range(12))
    comments = f"<div id='comments'>{comments}</div>"
    notice = f"<div class='cookie-notice'>{'<p>We use cookies, as you know, and so do our many partners.</p>' * 9}</div>"
    short = "<p>A short article, but an article all the same.</p>"
    text = "A short article, but an article all the same."
    for page in (
        f"<article>{short}</article>{comments}", f"<article>{short}{comments}</article>", f"<div class='post'>{short}</div>{comments}",
        f"{notice}<div class='post'>{short}</div>", f"{notice}<div class='content has-sidebar'>{short * 11}</div>",
        f"<main>{short}</main>{comments.replace('<div class=comment>', '<article>').replace('</div>', '</article>')}",
    ):
        assert main_text(page) == (" ".join([text] * 11) if "sidebar" in page else text), page
    noted = f"<article>{short}<p class='search-results-note'>It was found in a long search.</p><div class='related-posts'>More</div></article>"
    assert main_text(noted) == f"{text} It was found in a long search."


def test_broken_pages_take_little_time():
    import time

    start = time.time()
    assert len(main_text("<div>some text, " * 60_000)) > 600_000
    main_text("<a " * 300_000)
    main_text("<b><i>" * 50_000 + "x" + "</p>" * 50_000)
    main_text("<div class='comment'>words that are long enough to count</div>" * 10_000)
    assert time.time() - start < 60


def test_text_beside_the_longest_part_of_an_article_is_kept():
    story = "<p>Some text, with commas, so that it counts.</p>" * 9
    text = " ".join(["Some text, with commas, so that it counts."] * 9)
    links = "<div><a href=x>one</a> <a href=y>two</a></div>"
    assert main_text(f"<h1>Title</h1><div class=body>{story}</div><p>End.</p>{links}") == f"Title {text} End."
    parts = f"<div><div><div>{story}</div></div><section><div><div>{story}</div></div></section></div>"
    assert main_text(parts + links) == f"{text} {text}"


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (
        exact.mark_exact_duplicates(empty), simhash.link_near_duplicates(empty), mixing.mix_sources(empty, "id"), packing.pack(empty, path),
        quality.classify(empty, labels), substrings.remove_repeats(empty), paragraphs.repeated_paragraphs(empty), suffix_tree.score_documents(empty),
    ):
        assert found.count() == 0
