"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import materialize, materialize_counted

# Nodes of a large group that a task compares with as many others, and how many of them at a time.
MEMBERS_IN_BLOCK = 2048
MEMBERS_AT_ONCE = 64
# 8 MB of marks.
MOST_MARKS = 1 << 26


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of comparable nodes; direction, repeats and links of a node to itself
    don't matter, and links with a NULL are left out.

    Each round first ties every node's larger neighbours to the smallest node around it, then does
    the same with the smaller ones, until every component is a star around its smallest node.  The
    rounds needed grow with the logarithm of the longest path.  A node of any degree is reduced to
    its minimum before the shuffle, and each round is written to the shared folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` != `{b}`").distinct()
    links, state = materialize(links, "links"), None
    while True:
        links = materialize(_tie_smaller(_tie_larger(links)), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now


def _tie_larger(links: DataFrame) -> DataFrame:
    """Links from each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    tied = both.where("other > node").join(least, "node")
    return tied.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Links from each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(least).distinct()


def connect_groups(
    members: DataFrame,
    alike: Callable[[DataFrame], DataFrame],
    data: Callable[[], DataFrame],
    read: Callable[[list], list],
    compare: Callable[[list, list], np.ndarray],
) -> DataFrame:
    """Components of the nodes that share a group and are alike: ``node``, ``component``, without single nodes.

    ``members`` has rows of ``node`` and ``group``; repeated ones count once.  The result is the same as if all pairs
    in a group were compared.  First every member is compared with the smallest and the largest one:
    ``alike`` gets these pairs ``a``, ``b`` and returns those to link.  A group that is then connected
    is done, as most are.

    The others are cut into blocks of some MEMBERS_IN_BLOCK nodes.  A task holds two blocks at most and
    compares members that aren't yet connected: ``compare`` gets what ``data`` has for two lists of
    nodes and returns a matrix that tells which are alike.  A task returns one link at most for each
    of its nodes, so no pairs are listed.
    """
    ends = members.groupBy("group").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count(F.lit(1)).alias("size"))
    shared, groups = materialize_counted(ends.where("least != most"), "shared-groups")
    # Few members share a group; only they are shuffled again.
    meeting = materialize(only_marked(members, "group", shared, groups).join(shared, "group"), "meeting-members")
    pairs = meeting.select("node", F.explode(F.array("least", "most")).alias("other"))
    found = materialize(connected_components(alike(_ordered(pairs))), "components")
    # With three members, the two ends have met everyone.
    left = meeting.where("size > 3").select("node", "group", "size").distinct().join(found, "node", "left")
    left = left.select("node", "group", "size", F.coalesce("component", "node").alias("of"))
    apart = left.groupBy("group").agg(F.min("of").alias("least"), F.max("of").alias("most")).where("least != most").select("group")
    left, rows = materialize_counted(left.join(apart, "group", "left_semi"), "members-apart")
    if not rows:
        return found
    blocks = F.ceil(F.col("size") / MEMBERS_IN_BLOCK)
    left = left.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = left.select("group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "of")

    def link(cell: pa.Table) -> pa.Table:
        """Links between components that have members alike, each component being tied to others only once."""
        block, node, of = (cell.column(c).to_numpy() for c in ("block", "node", "of"))
        content, links = read(cell.column("data").to_pylist()), []
        first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        of = np.unique(of, return_inverse=True)[1]
        for start in range(0, len(first), MEMBERS_AT_ONCE):
            rows = first[start : start + MEMBERS_AT_ONCE]
            near = compare([content[k] for k in rows], [content[k] for k in second])
            for k, others in zip(rows, near):
                meets = second[others]
                for n in meets[of[meets] != of[k]]:
                    if of[n] != of[k]:
                        links.append((node[k], node[n]))
                        of[of == of[n]] = of[k]
        return pa.table([pa.array([x[side] for x in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    links = cells.join(data(), "node").groupBy("group", "one", "two").applyInArrow(link, "a long, b long")
    return materialize(connected_components(links.union(found.select("node", "component"))), "components")


def only_marked(rows: DataFrame, column: str, keys: DataFrame, n_keys: int) -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (a column of the same name), and a few others, without a shuffle.

    Every key sets one of 32 or more marks per key, which are broadcast.  There are MOST_MARKS at most, so
    with very many keys more of the other rows stay; a join has to follow in any case.
    """
    marks = min(MOST_MARKS, 1 << (32 * n_keys).bit_length())
    hashed = F.xxhash64(column)
    word, place = F.shiftright(hashed.bitwiseAND(marks - 1), 6).alias("word"), hashed.bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = keys.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = rows.select("*", word, place.alias("place")).join(F.broadcast(words), "word")
    return found.where(F.getbit("bits", F.col("place")) == 1).select(*[F.col(f"`{c}`") for c in rows.columns])


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b``."""
    return pairs.where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
