"""Staging: give raw text its declared types and enforce keys, widths, NOT NULL and checks.

Parquet tables enforce none of a relational table's constraints, so every rule is evaluated as a
DataFrame expression before anything is written.  Each rule has a name ``rule:column`` (or
``key``); a row breaking any rule is rejected and goes to a quarantine table with its raw text and
the sorted names of the rules it breaks.  Accepted rows are written typed, with one ``loaded_at``
for the whole run.

The key rule rejects *every* row of a key held by two or more rows.  It is computed as a grouped
count (partial counts are combined on the map side, so a hot key costs one row per task in the
shuffle) and joined back; the set of repeated keys is broadcast only when it proves small.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.parsing import parse_as
from cairn.operators.joins import join_checked, repeated_keys
from cairn.session import run_side_by_side, run_timestamp
from cairn.sources.tables import write_counted
from cairn.tables import Feed

TYPED_PREFIX = "_typed_"
REPEATED_FLAG = "_repeated_key"
RULES = "rules"


class StagingError(Exception):
    """Raised in ``fail`` mode when a table has rows that break its rules; nothing is written."""


# --- single-rule operators ------------------------------------------------------------------


def cast_columns(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Replace each named text column by its strictly parsed value (smallint, int, decimal, timestamp)."""
    return df.withColumns({name: parse_as(name, kind) for name, kind in kinds.items()})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, e.g. the feed's misspelt ``product_name_lenght``."""
    return df.withColumnsRenamed(mapping)


def _broken(df: DataFrame, named_conditions: list[tuple[str, Column]]) -> DataFrame:
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in named_conditions]))
    return df.withColumn(RULES, F.array_sort(rules)).where(F.size(RULES) > 0)


def check_width(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Rows whose text is longer than its width in Unicode code points, with ``width:col`` rules."""
    return _broken(df, [(f"width:{c}", F.length(c) > n) for c, n in widths.items()])


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in a required column, with ``not_null:col`` rules."""
    return _broken(df, [(f"not_null:{c}", F.col(c).isNull()) for c in columns])


def check_predicates(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows where a predicate is false; a NULL predicate passes, as in a SQL CHECK constraint."""
    return _broken(df, [(name, ~F.coalesce(pred, F.lit(True))) for name, pred in rules.items()])


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key is held by two or more rows, exact repeats included."""
    flagged = _flag_repeated(df, keys)
    return flagged.where(F.col(REPEATED_FLAG)).drop(REPEATED_FLAG).withColumn(RULES, F.array(F.lit("key")))


def stamp_loaded_at(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``loaded_at``: one UTC time for the run unless the caller supplies one."""
    return df.withColumn("loaded_at", run_timestamp(at))


def _flag_repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    repeated = repeated_keys(df.select(*keys), keys).select(*keys, F.lit(True).alias(REPEATED_FLAG))
    joined = join_checked(df, repeated, keys, "left")
    return joined.withColumn(REPEATED_FLAG, F.coalesce(F.col(REPEATED_FLAG), F.lit(False)))


# --- all staging rules of one feed -------------------------------------------------


def row_rules(feed: Feed, typed: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """Every per-row rule of a feed as ``(name, broken-condition)`` pairs, in declaration order.

    ``typed`` maps raw column names to already parsed columns; by default they are parsed here.
    A NULL in a required column breaks only ``not_null``; cast and check rules need present text.
    """
    rules: list[tuple[str, Column]] = []
    for col in feed.columns:
        raw = F.col(col.name)
        if col.required:
            rules.append((f"not_null:{col.name}", raw.isNull()))
        if col.width is not None:
            rules.append((f"width:{col.name}", F.coalesce(F.length(raw) > col.width, F.lit(False))))
        if col.typed:
            parsed = typed[col.name] if typed else parse_as(raw, col.kind)
            rules.append((f"cast:{col.name}", raw.isNotNull() & parsed.isNull()))
            if col.check == "positive":
                rules.append((f"check:{col.name}", F.coalesce(parsed <= 0, F.lit(False))))
            elif col.check == "non_negative":
                rules.append((f"check:{col.name}", F.coalesce(parsed < 0, F.lit(False))))
    return rules


def _typed_name(feed: Feed, name: str) -> str:
    return TYPED_PREFIX + name if feed.column(name).typed else name


def flag_rows(
    raw: DataFrame,
    feed: Feed,
    include_key: bool = True,
) -> DataFrame:
    """Raw columns, parsed columns (``_typed_<col>``) and ``rules``, the sorted names of broken rules.

    Each typed column is parsed once in a projection and reused by its cast and check rules and by
    the key.  ``include_key=False`` evaluates per-row rules only (used by streaming validation).
    """
    typed_cols = {c.name: F.col(TYPED_PREFIX + c.name) for c in feed.columns if c.typed}
    parsed = raw.select(
        *[F.col(c) for c in feed.column_names],
        *[parse_as(c.name, c.kind).alias(TYPED_PREFIX + c.name) for c in feed.columns if c.typed],
    )
    conditions = row_rules(feed, typed_cols)
    if include_key and feed.key:
        parsed = _flag_repeated(parsed, [_typed_name(feed, k) for k in feed.key])
        conditions.append(("key", F.col(REPEATED_FLAG)))
    rules = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conditions])))
    out = parsed.withColumn(RULES, rules)
    return out.drop(REPEATED_FLAG) if include_key and feed.key else out


def accepted_rows(flagged: DataFrame, feed: Feed, loaded_at: Column | None = None) -> DataFrame:
    """The staged table: accepted rows, typed and renamed, text unchanged, plus ``loaded_at``."""
    cols = [
        F.col(_typed_name(feed, c.name)).alias(c.staged_name) if c.typed else F.col(c.name).alias(c.staged_name)
        for c in feed.columns
    ]
    if loaded_at is not None:
        cols.append(loaded_at.alias("loaded_at"))
    return flagged.where(F.size(RULES) == 0).select(*cols)


def rejected_rows(flagged: DataFrame, feed: Feed) -> DataFrame:
    """The quarantine table: rejected rows with their raw text and the rules they break."""
    return flagged.where(F.size(RULES) > 0).select(*feed.column_names, RULES)


@dataclass
class StagedTable:
    """Lazy results of staging one feed; ``flagged`` is shared by both outputs."""

    feed: Feed
    flagged: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def stage_table(
    raw: DataFrame,
    feed: Feed,
    loaded_at: Column | None = None,
) -> StagedTable:
    """Rename, cast, check and stamp one raw feed; returns lazy accepted and rejected rows."""
    if loaded_at is None:
        loaded_at = run_timestamp()
    flagged = flag_rows(raw, feed, True)
    return StagedTable(feed, flagged, accepted_rows(flagged, feed, loaded_at), rejected_rows(flagged, feed))


def accepted(raw: DataFrame, feed: Feed) -> DataFrame:
    """Accepted rows of a feed, typed and renamed, without ``loaded_at`` (for downstream builds)."""
    return accepted_rows(flag_rows(raw, feed, True), feed)


def write_staged(
    tables: list[StagedTable],
    staged_paths: list[str],
    quarantine_paths: list[str],
    on_error: str = "quarantine",
) -> list[tuple[int, int]]:
    """Write staged and quarantine tables; returns ``(accepted, rejected)`` row counts per table.

    Counts are observed during the writes themselves, at no extra pass.

    ``on_error='fail'`` counts rejects for every table first and raises :class:`StagingError`
    before any write, so the previous tables stay intact.  ``'quarantine'`` writes both outputs.
    Each output scans the raw table again rather than caching the checked rows: at warehouse
    scale a cache of a whole feed would spill to executor disk and be lost with the executor,
    while a rescan of Parquet is cheap and needs no storage.  The repeated-key set, computed
    once, is shared by both outputs.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if on_error == "fail":
        rejected = run_side_by_side([t.rejected.count for t in tables])
        bad = {t.feed.staged_name: n for t, n in zip(tables, rejected)}
        bad = {name: n for name, n in bad.items() if n}
        if bad:
            raise StagingError(f"rows break staging rules: {bad}")
    writes = []
    for t, staged_path, quarantine_path in zip(tables, staged_paths, quarantine_paths):
        writes.append(lambda df=t.accepted, path=staged_path: write_counted(df, path))
        writes.append(lambda df=t.rejected, path=quarantine_path: write_counted(df, path))
    counts = run_side_by_side(writes)
    return list(zip(counts[0::2], counts[1::2]))
