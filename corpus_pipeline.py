"""Turn raw documents into packed training sequences, one written stage after the other.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table.  Each stage reads all
that the one before it kept.  All but the last return documents with the columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table
from cairn.llm.exact import mark_exact_duplicates
from cairn.llm.mixing import mix_sources, word_count
from cairn.llm.packing import pack_words
from cairn.llm.quality import classify
from cairn.llm.simhash import link_near_duplicates
from cairn.operators.joins import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return classify(docs, read_table(spark, data_dir, "labels")).where("accepted").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return mark_exact_duplicates(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents with close fingerprints of three-word shingles.

    Documents without an id have no place in a group and stay.
    """
    linked = link_near_duplicates(docs, words=3)
    dropped = materialize(linked.where("id != component_id").select(F.col("id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source gets its share of words."""
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source", word_count().alias("words"))
    mixed = mix_sources(sized, "words").where("copies > 0")
    return mixed.select("row.doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_words(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the pieces of the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
