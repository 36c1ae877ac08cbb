"""Fragments of portable SQL used to state what a job returns, for checking jobs independently.

Each job module keeps, beside the job, a SQL constant over the raw tables (registered as views
under their table names) that computes the same result without Spark.  These helpers spell the
feeds' parsing rules in plain SQL: pattern check first, then ``TRY_CAST``, with timestamp
text rebuilt as ``date HH:MM:SS.ffffff`` so that fractions are cut to microseconds.
"""

from __future__ import annotations

from cairn.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, TIMESTAMP_PATTERN
from cairn.tables import Feed

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _trimmed(c: str) -> str:
    return f"trim({c}, {_BLANKS})"


def parse_sql(c: str, kind: str) -> str:
    """SQL expression parsing text column ``c`` as ``kind``; NULL when it does not parse."""
    if kind in ("smallint", "int"):
        return f"TRY_CAST(CASE WHEN regexp_matches({c}, '{INTEGER_PATTERN}') THEN {_trimmed(c)} END AS {kind.upper()})"
    if kind == "decimal":
        return f"TRY_CAST(CASE WHEN regexp_matches({c}, '{DECIMAL_PATTERN}') THEN {_trimmed(c)} END AS DECIMAL(10,2))"
    if kind == "timestamp":
        t = _trimmed(c)
        rebuilt = (
            f"substr({t}, 1, 10) || ' ' || "
            f"coalesce(nullif(substr({t}, 12, 5), ''), '00:00') || ':' || "
            f"coalesce(nullif(substr({t}, 18, 2), ''), '00') || "
            f"coalesce('.' || nullif(substr({t}, 21, 6), ''), '')"
        )
        return f"TRY_CAST(CASE WHEN regexp_matches({c}, '{TIMESTAMP_PATTERN}') THEN {rebuilt} END AS TIMESTAMP)"
    raise ValueError(kind)


def rule_conditions_sql(feed: Feed) -> list[tuple[str, str]]:
    """Per-row rules of a feed as ``(name, SQL condition)``, mirroring ``row_rules``."""
    out = []
    for col in feed.columns:
        if col.required:
            out.append((f"not_null:{col.name}", f"{col.name} IS NULL"))
        if col.width is not None:
            out.append((f"width:{col.name}", f"coalesce(length({col.name}) > {col.width}, false)"))
        if col.typed:
            parsed = parse_sql(col.name, col.kind)
            out.append((f"cast:{col.name}", f"({col.name} IS NOT NULL AND {parsed} IS NULL)"))
            if col.check == "positive":
                out.append((f"check:{col.name}", f"coalesce({parsed} <= 0, false)"))
            elif col.check == "non_negative":
                out.append((f"check:{col.name}", f"coalesce({parsed} < 0, false)"))
    return out


def key_sql(feed: Feed) -> list[str]:
    """Key parts as SQL expressions on typed values."""
    return [parse_sql(k, feed.column(k).kind) if feed.column(k).typed else k for k in feed.key]


def rules_array_sql(feed: Feed, repeated_flag: str | None = "repeated") -> str:
    """Sorted list of broken rule names; ``repeated_flag`` names a boolean column for the key rule."""
    items = [f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rule_conditions_sql(feed)]
    if repeated_flag:
        items.append(f"CASE WHEN {repeated_flag} THEN 'key' END")
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


def flagged_sql(feed: Feed) -> str:
    """A query giving every raw row with ``rules``: per-row rules plus the repeated-key rule."""
    keys = key_sql(feed)
    key_aliases = [f"k{i}" for i in range(len(keys))]
    raw_cols = ", ".join(feed.column_names)
    with_keys = ", ".join(f"{k} AS {a}" for k, a in zip(keys, key_aliases))
    present = " AND ".join(f"{a} IS NOT NULL" for a in key_aliases)
    group = ", ".join(key_aliases)
    on = " AND ".join(f"r.{a} = d.{a}" for a in key_aliases)
    return (
        f"WITH keyed AS (SELECT {raw_cols}, {with_keys} FROM {feed.raw_name}), "
        f"dup AS (SELECT {group} FROM keyed WHERE {present} GROUP BY {group} HAVING count(*) > 1), "
        f"marked AS (SELECT r.*, d.k0 IS NOT NULL AS repeated FROM keyed r LEFT JOIN dup d ON {on}) "
        f"SELECT {raw_cols}, {rules_array_sql(feed)} AS rules FROM marked"
    )


def accepted_sql(feed: Feed) -> str:
    """A query giving a feed's accepted rows with staged names and types (no ``loaded_at``)."""
    cols = []
    for c in feed.columns:
        cols.append(f"{parse_sql(c.name, c.kind)} AS {c.staged_name}" if c.typed else f"{c.name} AS {c.staged_name}")
    return f"SELECT {', '.join(cols)} FROM ({flagged_sql(feed)}) WHERE len(rules) = 0"


def date_key_sql(ts: str) -> str:
    return f"CAST(strftime({ts}, '%Y%m%d') AS INTEGER)"
