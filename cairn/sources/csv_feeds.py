"""Comma-separated feed files: read by position as text, and refresh the raw layer from a folder.

Feeds are UTF-8, comma-separated, double-quoted with doubled inner quotes, with a header row that
is skipped (its names are ignored: fields bind by position).  Every field is read as nullable text
under a fixed schema, never inferred, so leading zeros and accents survive.  An empty field and an
empty quoted field both become NULL.  A row with too many or too few fields fails the read.

A feed may be a single file or a folder of part files, each with its own header row, so large
feeds are read in parallel by file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import run_side_by_side
from cairn.sources.tables import replace_table
from cairn.tables import FEEDS, Feed

# Internal column that receives the text of a malformed line; it is never returned.
_CORRUPT = "_corrupt_record"


class MalformedFeedError(Exception):
    """A feed line has a different number of fields than the feed declares."""


def csv_options(multi_line: bool = False) -> dict[str, str]:
    """Reader options for the feed format; ``multi_line`` allows quoted line breaks (unsplittable)."""
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "multiLine": "true" if multi_line else "false",
        "enforceSchema": "true",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
    }


def _schema(columns: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns] + [T.StructField(_CORRUPT, T.StringType(), True)]
    )


def _read_with_marker(spark: SparkSession, path: str, columns: list[str], multi_line: bool) -> DataFrame:
    return spark.read.options(**csv_options(multi_line)).schema(_schema(columns)).csv(path)


def malformed_lines(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False, sample: int = 3) -> list[str]:
    """Up to ``sample`` lines of a feed whose field count differs from ``columns``.

    Every column is selected so that Spark parses whole lines; a narrower selection would let it
    skip the fields that reveal a ragged line.
    """
    df = _read_with_marker(spark, path, columns, multi_line)
    bad = df.where(F.col(_CORRUPT).isNotNull()).select(*columns, _CORRUPT).limit(sample).collect()
    return [r[_CORRUPT] for r in bad]


def read_raw_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False) -> DataFrame:
    """Read a feed as text columns bound by position; raises on ragged lines when evaluated.

    Every returned column carries the ragged-line check (``raise_error`` on a malformed line), so
    any read of all columns, such as landing the feed, fails on a ragged line.  Spark prunes CSV
    parsing for narrow selections, so a count or a one-column read alone does not see it.
    """
    df = _read_with_marker(spark, path, columns, multi_line)
    malformed = F.col(_CORRUPT).isNotNull()
    fail = F.raise_error(F.concat(F.lit("malformed feed line: "), F.col(_CORRUPT))).cast("string")
    return df.select(*[F.when(malformed, fail).otherwise(F.col(c)).alias(c) for c in columns])


def load_raw_layer(
    spark: SparkSession,
    feed_dir: str,
    warehouse_root: str,
    feeds: tuple[Feed, ...] = FEEDS,
    file_names: dict[str, str] | None = None,
    check_first: bool = True,
) -> DataFrame:
    """Refresh each raw table from its feed file in ``feed_dir``; returns rows stored per table.

    Tables land as ``<warehouse_root>/raw/<raw_name>.parquet``, so the raw folder can be passed to
    every job that reads raw tables.  Each table is overwritten, so running twice, or again after
    a stop part-way, leaves exactly one copy of each file.  ``file_names`` maps raw table names to
    file names when the folder does not use the feeds' usual names.

    An overwrite removes the old table before writing, so a ragged line found during the write
    would leave the table missing.  With ``check_first`` (the default) every feed is scanned for
    ragged lines first, all feeds side by side, and :class:`MalformedFeedError` is raised before
    any table is touched; the write keeps its own check as well.
    """
    def path(feed: Feed) -> str:
        return f"{feed_dir.rstrip('/')}/{(file_names or {}).get(feed.raw_name, feed.file_name)}"

    if check_first:
        found = run_side_by_side([lambda f=f: malformed_lines(spark, path(f), f.column_names) for f in feeds])
        bad = {f.raw_name: lines for f, lines in zip(feeds, found) if lines}
        if bad:
            raise MalformedFeedError(f"ragged lines, nothing was replaced: {bad}")

    def land(feed: Feed) -> tuple[str, int]:
        df = read_raw_csv(spark, path(feed), feed.column_names)
        return feed.raw_name, replace_table(df, warehouse_root, "raw", f"{feed.raw_name}.parquet")

    rows = run_side_by_side([lambda f=f: land(f) for f in feeds])
    return spark.createDataFrame(rows, "table_name string, rows bigint")
