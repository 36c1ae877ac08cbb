"""City spelling variants on the test tables agree with a plain Python fold of every row."""

import collections

import duckdb

from cairn.functions.text import fold_text
from cairn.plans import profiling


def test_city_spelling_variants_match_brute_force(spark, odd):
    rows = duckdb.sql(
        f"SELECT customer_state, customer_city FROM '{odd}/raw_customers.parquet' "
        "WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL"
    ).fetchall()
    groups = collections.defaultdict(lambda: [set(), 0])
    for state, city in rows:
        g = groups[(fold_text(state), fold_text(city))]
        g[0].add(city)
        g[1] += 1
    expected = sorted((s, c, len(v[0]), v[1]) for (s, c), v in groups.items() if len(v[0]) >= 2)
    got = sorted(tuple(r) for r in profiling.city_spelling_variants(spark, odd).collect())
    assert got == expected


def test_fold_text():
    assert fold_text("  São Paulo ") == fold_text("são paulo") == "sao paulo"
    assert fold_text(None) is None
