"""Exact deduplication: equal texts are found by hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import BLANKS, as_row, read_table, text_or_empty
from cairn.operators.joins import materialize

# Bits that mark repeated hashes, and how many of them one bitmap holds.
_MARKS, _BLOCK = 1 << 25, 1 << 15

# The same result computed by grouping on the texts themselves.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM d WINDOW same AS (PARTITION BY content)
"""


def mark_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Group equal texts and mark, in each group, the row with the smallest id as the one to keep.

    Texts are equal when identical after each run of white space becomes one blank; NULL counts as
    empty.  Returns one row per input row: ``row`` (the input row as a struct), ``content`` (the
    normalised text), ``keep_id``, ``group_size`` and ``kept``.  Exactly one row of a group is kept,
    also when rows repeat an id; a NULL id is kept only if the group has no other.

    A 128-bit hash names the groups.  Which hashes occur more than once is marked in a bitmap of
    fixed size; a row whose mark is missing is alone and is done.  The others, with few exceptions
    the true copies, are grouped and joined on hash and text, so texts that share a hash or a mark
    by accident stay apart.  Copies are counted before they are shuffled, and adaptive execution
    can split the join on a hot hash.
    """
    keyed = docs.select(
        as_row(docs).alias("row"),
        F.col(id_col).alias("id"),
        F.regexp_replace(text_or_empty(text_col), BLANKS, " ").alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    mark = F.pmod(F.xxhash64("digest"), F.lit(_MARKS))
    keyed = keyed.withColumns({"block": F.floor(mark / _BLOCK), "bit": (mark % _BLOCK).cast("int")})
    repeated = keyed.groupBy("digest").agg(
        F.count(F.lit(1)).alias("rows"), F.first("block").alias("block"), F.first("bit").alias("bit")
    )
    marks = materialize(
        repeated.where("rows > 1").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")), "repeated-digests"
    )
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.col("bit") % 8), F.lit(0)) == 1
    # At most _MARKS / 8 bytes of bitmaps.
    keyed = keyed.join(F.broadcast(marks), "block", "left").withColumn("marked", marked)
    alone = keyed.where("NOT marked").select(
        "row", "content", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    # Written once, so that the number that tells repeated rows apart is the same for both uses.
    shared = keyed.where("marked").select("row", "id", "content", "digest")
    shared = materialize(shared.withColumn("number", F.monotonically_increasing_id()), "marked-rows")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))
    groups = shared.groupBy("digest", "content").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    copies = shared.join(materialize(groups, "equal-texts"), ["digest", "content"]).select(
        "row", "content", F.col("first.id").alias("keep_id"), "group_size", (F.col("number") == F.col("first.number")).alias("kept")
    )
    return alone.unionByName(copies)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document kept for its text, the size of its group of copies, and the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", F.sha2("content", 256).alias("text_sha256")
    )
