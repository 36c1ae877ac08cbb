"""Mixing sources to target weights by Pareto order sampling, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.corpus import WORDS, as_row, read_table, text_or_empty
from cairn.operators.joins import materialize

# No document is taken more often than this.
MOST_COPIES = 3
# Scores are cut into this many steps, so that only the step in which a source's sample ends is sorted.
SCORE_STEPS = 4096
# A document of so many words is halfway between the least and the most preferred.
HALFWAY_SIZE = 500


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source: ``source``, ``source_size`` and others to keep.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the sum of
    all sizes by weight.  A source never gives more than ``most_copies`` times its size; what it
    cannot give is shared again by weight among the others.  That ends at one level per unit of
    weight: taking the sources in the order in which they fill up, a source is full exactly if the
    level that would be left for it and all later ones exceeds its own.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", (F.row_number().over(in_order) - 1) % 3 + 1)
        .withColumn("most", F.col("source_size") * most_copies)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
        .withColumn("final_level", F.max(F.when(~F.col("full"), F.struct(-F.col("most") / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("final_level") * F.col("weight")).cast("double"))
        .select(*sizes.columns, "target")
    )


def mix_sources(
    docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source", seed: int = 42, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Decide how much of each document a mix takes, so that every source meets its target.

    A source whose target is r times its size gives floor(r) whole copies of every document.  The
    remaining fraction is the share p of its words in one more copy.  Longer documents are included
    more often, with q = p + p * (1 - p) * t, where t rises with the document's size from -1 to 1 at
    most and is 0 on average over the source's words, so that p of them is expected.  Documents are
    ordered by random odds divided by inclusion odds, u / (1 - u) : q / (1 - q), and taken in that
    order until the source's target is filled.  The last document is taken in part, so the sum of ``taken`` is
    the target rounded to a word.  u is a hash of seed and id: reruns agree.

    Returns ``row`` (the input row as a struct), ``size``, ``source_size``, ``target``, ``taken``
    (words) and ``copies`` (``taken`` in whole documents, the last one rounded).  A NULL source is a
    source of its own; documents of size 0 are never taken; rows that repeat an id are drawn one
    after the other.

    A source may hold any share of the rows: it is summed per step of the score first, and only
    the documents of the step in which its sample ends are put in order.
    """
    sized = docs.select(
        as_row(docs).alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
    )
    # In whole thousandths, whose sums don't depend on the order of the rows.
    pull = F.floor(F.col("size") * 1000 / (F.col("size") + HALFWAY_SIZE))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * pull).alias("pulls"))
    totals = materialize(totals, "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = materialize(
        source_targets(totals, most_copies)
        .withColumn("whole", F.floor(rate))
        .withColumn("share", rate - F.col("whole"))
        .withColumn("mean_pull", F.col("pulls") / F.greatest(F.col("source_size"), F.lit(1)))
        .withColumn("wanted", F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "of"),
        "source-targets",
    )
    # 53 bits of the hash, moved off both ends of the unit interval.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) + F.lit(0.5)) / F.lit(float(2**53))
    chance = F.col("share") + F.col("share") * (1 - F.col("share")) * (pull - F.col("mean_pull")) / 1000
    odds = u / (1 - u) * (1 - F.col("chance")) / F.greatest(F.col("chance"), F.lit(1e-12))
    drawn = (
        sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
        .withColumn("chance", chance)
        .withColumn("odds", odds)
        .withColumn("step", F.floor(F.col("odds") / (1 + F.col("odds")) * SCORE_STEPS))
    )
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        drawn.groupBy("source", "step")
        .agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    )
    last = materialize(
        steps.where("before < wanted AND before + words >= wanted").select(
            F.col("source").alias("ends"), F.col("step").alias("last_step"), F.col("wanted") - F.col("before").alias("in_last")
        ).toDF("ends", "last_step", "in_last"),
        "last-steps",
    )
    placed = drawn.join(last, drawn["source"].eqNullSafe(last["ends"]), "left")
    in_order = Window.partitionBy("source").orderBy("odds", "id").rowsBetween(Window.unboundedPreceding, -1)
    ending = placed.where("step = last_step").withColumn(
        "sampled",
        F.greatest(F.lit(0), F.least(F.col("size"), F.col("in_last") - F.coalesce(F.sum("size").over(in_order), F.lit(0)))),
    )
    others = placed.where("last_step IS NULL OR step != last_step").withColumn(
        "sampled", F.when(F.col("step") < F.col("last_step"), F.col("size")).otherwise(0)
    )
    return ending.unionByName(others).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.col("sampled")).cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.col("whole") + F.round(F.col("sampled") / F.col("size"))).otherwise(0).cast("int").alias("copies"),
    )


def word_count(text_col: str = "text"):
    return F.regexp_count(text_or_empty(text_col), F.lit(WORDS)).cast("long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    mixed = mix_sources(materialize(docs, "document-sizes"), "words")
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
