"""The corpus pipeline, each stage on its own input and all together, and what the classifier learns of sites."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from cairn.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone light over under green house walks seven bright small garden window letter morning paper".split()


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = [made_up(rng, 400) for _ in range(12)]
    near = texts[3].split()
    near[200] = "changed"
    texts += [texts[0], texts[0].replace(" ", "  "), " ".join(near), None, "", " "]
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies_leave_one_document(spark, docs, sf001):
    kept = pipeline.drop_exact_duplicates(spark, docs, sf001)
    assert kept.columns == docs.columns
    # NULL and empty texts are equal; a blank stays a blank.
    assert sorted(r.doc_id for r in kept.collect()) == [*range(12), 14, 15, 17]


def test_near_copies_leave_the_smallest_id(spark, docs, sf001):
    kept = pipeline.drop_near_duplicates(spark, docs, sf001)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(12)) <= ids and not ids & {12, 13, 16, 17}


def test_mixing_repeats_whole_documents_up_to_three_times(spark, docs, sf001):
    mixed = pipeline.mix(spark, docs, sf001)
    before = {r.doc_id: r for r in docs.collect()}
    times = collections.Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and max(times.values()) <= 3
    assert all(r == before[r.doc_id] for r in mixed.collect())


def test_the_classifier_keeps_labelled_good_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    kept = pipeline.keep_good_quality(spark, documents, sf001)
    assert kept.columns == documents.columns
    judged = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").fillna(0, ["kept"])
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg("kept").alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.1


def test_all_stages_in_turn(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = pipeline.run(spark, sf001)
    ids = pieces.select("doc_id").distinct()
    assert 0.3 * documents.count() < ids.count() < documents.count()
    assert ids.join(documents, "doc_id", "left_anti").count() == 0
    for _, stage in pipeline.STAGES[:-1]:
        empty = documents.where("false")
        assert stage(spark, empty, sf001).collect() == []


def test_small_sites_are_drawn_to_the_global_share(spark):
    """Made-up evidence: good hosts, a large bad one and a tiny one that is as bad."""
    sites = {("good", "x"): (300, 3.0), ("fine", "x"): (300, 2.0), ("bad", "x"): (300, -3.0), ("tiny", "x"): (2, -3.0), (None, None): (1, 3.0)}
    rows = [(h, p, e) for (h, p), (n, e) in sites.items() for _ in range(n)]
    found = {(r.host, r.path): r for r in quality.shrunk_sites(spark.createDataFrame(rows, "host string, path string, evidence double"), 0.0).collect()}
    share = {k: 1 / (1 + math.exp(-e)) for k, (_, e) in sites.items()}
    mean = sum(n * share[k] for k, (n, _) in sites.items()) / len(rows)
    moved = {k: (found[k].host_mean - mean) / (share[k] - mean) for k in sites}
    assert set(found) == set(sites)
    assert all(moved[k] > 0.9 for k in sites if sites[k][0] == 300) and 0 < moved["tiny", "x"] < 0.3 and 0 < moved[None, None] < 0.2
    # A path has its host's share as its own parent.
    assert all(min(found[k].host_mean, share[k]) <= found[k].path_mean <= max(found[k].host_mean, share[k]) for k in sites)
