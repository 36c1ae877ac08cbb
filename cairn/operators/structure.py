"""Finding the structure of tables that declare none: which columns refer to which, and what identifies a row."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import materialize


def contained_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """For each ordered pair of columns with a common value: how many values and rows of one the other holds.

    All columns of all tables are read as text in one pass.  Occurrences are counted per value and column,
    so a frequent value is one row; what meets at a value is at most one entry for each column.
    """
    places = [(name, c) for name, df in tables.items() for c in df.columns]
    values = None
    for name, df in tables.items():
        entries = F.array(*[F.struct(F.lit(places.index((name, c))).alias("place"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
        part = df.select(F.inline(entries)).where("value IS NOT NULL")
        values = part if values is None else values.union(part)
    counted = materialize(values.groupBy("value", "place").agg(F.count(F.lit(1)).alias("rows")), "column-values")
    columns = counted.groupBy("place").agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("rows").alias("all_rows"))
    met = counted.groupBy("value").agg(F.collect_list(F.struct("place", "rows")).alias("found")).where(F.size("found") > 1)
    pairs = met.select(F.inline("found"), F.col("found.place").alias("others")).select("place", "rows", F.explode("others").alias("other"))
    shared = pairs.where("place != other").groupBy("place", "other").agg(F.count(F.lit(1)).alias("contained_values"), F.sum("rows").alias("rows"))

    def named(place: str, part: int) -> Column:
        return F.element_at(F.array(*[F.lit(p[part]) for p in places]), F.col(place) + 1)

    return shared.join(columns, "place").select(
        named("place", 0).alias("table_name"), named("place", 1).alias("column_name"), named("other", 0).alias("other_table"),
        named("other", 1).alias("other_column"), "distinct_values", "contained_values",
        (F.col("contained_values") / F.col("distinct_values")).alias("contained_share"), (F.col("all_rows") - F.col("rows")).alias("missing_rows"),
    )


# Of a larger table, the combinations of values with one in so many hashes are counted first.
PARTS = 16
# Sets with so few combinations in that part are counted whole: few rows are left of them before the shuffle.
FEW = 1_000


def minimal_keys(df: DataFrame, most_surplus: float = 0.005, small: int = 100_000) -> tuple[int, list[tuple[list[str], int]]]:
    """The distinct rows of a table, and its minimal keys with their surplus: rows less distinct combinations of values.

    Sets of columns are tried by size.  A set is passed over if it holds a key, or if its columns can't have
    enough combinations by what is known of its subsets.  All others of one size are counted in
    one pass, on 128-bit hashes of their values; NULL is a value.

    In tables of more than ``small`` rows, one in PARTS combinations of each set is counted first.  A set
    whose surplus in this part alone is too large is no key, whatever the others hold, so its rows aren't shuffled.  A few repeated rows
    are allowed for in that surplus; if there are more, they are dropped first.
    """
    columns, digests = df.columns, []
    for i, c in enumerate(columns):
        text = F.col(f"`{c}`").cast("string")
        digests.append(F.xxhash64(F.lit(i), text.isNull(), F.coalesce(text, F.lit(""))).alias(f"a{i}"))
        digests.append(F.xxhash64(F.lit(-1 - i), text.isNull(), F.coalesce(text, F.lit(""))).alias(f"b{i}"))
    hashed, whole = df.select(*digests), tuple(range(len(columns)))
    repeats, rows = df.count(), _combinations(hashed, [whole]).distinct().count()
    if not rows:
        return 0, []
    repeats -= rows
    enough = rows - int(most_surplus * rows + 1e-9)
    if rows > small and repeats > rows / (4 * PARTS):
        hashed, repeats = materialize(df.distinct(), "distinct-rows").select(*digests), 0
    combos: dict[tuple[int, ...], int] = {(): 1}
    keys: list[tuple[int, ...]] = []
    for size in range(1, len(columns) + 1):
        tried = []
        for of in combinations(range(len(columns)), size):
            if any(set(k) <= set(of) for k in keys):
                continue
            # Sets passed over have the product of their parts as an upper bound.
            combos[of] = rows if size == 1 else min(rows, *(combos[tuple(x for x in of if x != i)] * combos[i,] for i in of))
            if combos[of] >= enough:
                tried.append(of)
        if not tried:
            continue
        if rows > small:
            part = _combinations(hashed, tried).where(F.col("a") % PARTS == 0).groupBy("n", "a", "b").agg(F.count(F.lit(1)).alias("rows"))
            # One row for each set of columns.
            for n, count, surplus in part.groupBy("n").agg(F.count(F.lit(1)), F.sum(F.col("rows") - 1)).collect():
                if count > FEW and surplus - repeats > rows - enough:
                    combos[tried[n]] = min(combos[tried[n]], rows - surplus + repeats)
                    tried[n] = None
            tried = [of for of in tried if of]
            if not tried:
                continue
        # One row for each set of columns.
        for n, count in _combinations(hashed, tried).distinct().groupBy("n").count().collect():
            combos[tried[n]] = count
            if count >= enough:
                keys.append(tried[n])
    return rows, [([columns[i] for i in k], rows - combos[k]) for k in keys]


def _combinations(hashed: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """For each row and set of columns: the number of the set and two hashes of the row's values in it."""
    entries = [F.struct(F.lit(n).alias("n"), *[F.xxhash64(*[f"{s}{i}" for i in of]).alias(s) for s in "ab"]) for n, of in enumerate(sets)]
    return hashed.select(F.inline(F.array(*entries)))
