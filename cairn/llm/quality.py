"""A quality classifier that weighs each document's own evidence against what is known of its site."""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import as_row, read_table, text_or_empty
from cairn.operators.joins import materialize

# Labelled documents that the text model is fitted on, at most; a sample drawn by a hash of the id.
MOST_LABELLED = 20_000
# Documents whose posterior probability of good quality is lower are rejected.
ACCEPTED_FROM = 0.5
# No single document counts for more than odds of e^this to 1, nor against.
_STRONGEST_EVIDENCE = 12.0

_KINDS = np.zeros((256, 6))
_KINDS[ord("A") : ord("Z") + 1, 0] = 1  # capitals
_KINDS[ord("0") : ord("9") + 1, 1] = 1  # digits
_KINDS[[ord(c) for c in ".,;:!?'\"()-"], 2] = 1  # ordinary punctuation
_KINDS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1  # symbols
_KINDS[[ord(c) for c in "!?"], 4] = 1  # exclamation
_KINDS[ord("\n"), 5] = 1  # line ends
FEATURES = 11


def describe(text: str) -> list[float]:
    """What a text looks like, whatever its language: kinds of characters and repetition of words."""
    words = text.split()
    if not words:
        return [0.0] * FEATURES
    data = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _KINDS
    count, distinct = len(words), len(set(words))
    return [
        *np.minimum(np.sqrt(kinds[:5] / len(data)), 0.6).tolist(),
        min(kinds[5] / count, 1.0),
        sum(map(eq, words, words[1:])) / count,
        # The distinct words that a text of this length has, by the usual square-root law.
        min(distinct / count**0.5, 10.0) / 10,
        distinct / count,
        min(len(data) / count, 30.0) / 30,
        np.log10(count) / 5,
    ]


def features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    return of(text)


def fit(examples: np.ndarray, good: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on features, their squares and a constant, by Newton's method."""
    x = _expanded(examples)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + ridge * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), slope)
    return weights


def _expanded(examples: np.ndarray) -> np.ndarray:
    return np.hstack((examples, examples**2, np.ones((len(examples), 1))))


def text_evidence(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most_labelled: int = MOST_LABELLED
) -> tuple[Callable[[Column], Column], float]:
    """Fit the text model; returns a function from a text column to log odds, and the labels' own log odds.

    The log odds that a document adds are those of the model less those of the labels, so that a
    text as good as the average adds 0.  NULL labels are left out; without both kinds of label
    there is nothing to tell apart and every text adds 0.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    drawn = known.groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("double").alias("good"))
    drawn = materialize(drawn.orderBy(F.xxhash64("labelled"), "labelled").limit(most_labelled), "drawn-labels")
    sample = (
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(F.broadcast(drawn), F.col("id") == F.col("labelled"))  # at most most_labelled rows of two numbers
        .select(features(F.col("text")).alias("features"), "good")
        .toPandas()
    )
    good = (sample["good"].to_numpy() > 0).astype(float)
    if not 0 < good.sum() < len(good):
        return (lambda text: F.lit(0.0)), 0.0
    weights = fit(np.stack(sample["features"]), good)
    base = float(np.log(good.mean() / (1 - good.mean())))

    def evidence(text: Column) -> Column:
        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype="float64")
            found = _expanded(np.stack(texts.map(describe).to_numpy())) @ weights - base
            found = np.clip(found, -_STRONGEST_EVIDENCE, _STRONGEST_EVIDENCE)
            return pd.Series(np.where(texts.str.strip() == "", 0.0, found))

        return of(text)

    return evidence, base


def shrunk_sites(scored: DataFrame, base: float) -> DataFrame:
    """Per ``host`` and ``path``: the share of good documents to expect there.

    ``scored`` has a row per document: ``host``, ``path``, ``evidence``.  The mean probability of a host is drawn
    towards the global mean, that of a path towards its host's, each as if a number of documents
    with the parent's mean had been seen before.  That number follows from the spread between
    hosts: the less they differ, the more a host needs to stand apart.  Only sums are grouped.
    """
    chance = 1 / (1 + F.exp(-(F.col("evidence") + F.lit(base))))
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good"))
    paths = materialize(paths, "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    mean = hosts.agg((F.sum("host_good") / F.sum("host_n")).alias("mean"))
    spread = hosts.crossJoin(F.broadcast(mean)).agg(  # one row
        F.first("mean").alias("mean"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("host_n").alias("n"),
        F.sum(F.col("host_n") * F.pow(F.col("host_good") / F.col("host_n") - F.col("mean"), 2)).alias("between"),
    )
    within = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-6))
    excess = (F.col("between") - (F.col("hosts") - 1) * within) / F.col("n")
    prior = spread.select("mean", F.greatest(F.lit(10.0), F.least(F.lit(10_000.0), within / F.greatest(excess, F.lit(1e-9)))).alias("strength"))
    host_mean = (F.col("host_good") + F.col("strength") * F.col("mean")) / (F.col("host_n") + F.col("strength"))
    path_mean = (F.col("good") + F.col("strength") * F.col("host_mean")) / (F.col("n") + F.col("strength"))
    hosts = hosts.crossJoin(F.broadcast(prior)).select(F.col("host").alias("of"), "strength", host_mean.alias("host_mean"))  # one row
    return paths.join(hosts, paths["host"].eqNullSafe(hosts["of"])).select(
        "host", "path", "host_mean", path_mean.alias("path_mean")
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "source",
    path_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    accepted_from: float = ACCEPTED_FROM,
    most_labelled: int = MOST_LABELLED,
    carry: list[str] | None = None,
) -> DataFrame:
    """Per input row: ``row``, ``evidence``, ``host_mean``, ``path_mean``, ``score``, ``accepted``.

    ``row`` is a struct of the input's columns, or of those named in ``carry``.

    ``evidence`` is what the text says, in log odds, by a model fitted on at most ``most_labelled`` of the
    labelled documents.  ``score`` adds it to the odds of the document's path, whose share of good documents
    is shrunk towards its host's and the whole corpus's.  A text without words brings no evidence
    and is judged by its path alone.  NULL hosts and paths are groups of their own; rows that
    repeat an id are judged alike.
    """
    evidence, base = text_evidence(docs, labels, id_col, text_col, label_col, most_labelled)
    scored = docs.select(
        as_row(docs.select(*carry) if carry else docs).alias("row"),
        F.col(host_col).alias("host"),
        F.col(path_col).alias("path"),
        evidence(text_or_empty(text_col)).alias("evidence"),
    )
    scored = materialize(scored, "evidence")
    sites = materialize(shrunk_sites(scored, base), "sites").withColumnsRenamed({"host": "of_host", "path": "of_path"})
    log_odds = F.col("evidence") + F.log(F.col("path_mean") / (1 - F.col("path_mean")))
    return (
        scored.join(sites, scored["host"].eqNullSafe(sites["of_host"]) & scored["path"].eqNullSafe(sites["of_path"]))
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .select("row", "evidence", "host_mean", "path_mean", "score", (F.col("score") >= accepted_from).alias("accepted"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the text's evidence, its site's share of good documents, the score and the decision."""
    judged = classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), carry=["doc_id"])
    return judged.select(F.col("row.doc_id").alias("doc_id"), "evidence", "host_mean", "path_mean", "score", "accepted")
