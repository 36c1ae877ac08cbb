"""Approximate jobs stay within their stated bounds of the exact answers."""

import math

import duckdb

from cairn.plans import approx
from cairn.plans.warehouse import _STAGED_SQL
from tests.conftest import RAW_TABLES


def con(data_dir):
    c = duckdb.connect()
    for t in RAW_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return c


def test_persons_by_state(spark, sf001):
    got = {r.customer_state: (r.accounts, r.persons) for r in approx.approx_persons_by_state(spark, sf001).collect()}
    exact = con(sf001).execute(
        "SELECT customer_state, count(*), count(DISTINCT customer_unique_id) FROM raw_customers GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for state, accounts, persons in exact:
        assert got[state][0] == accounts
        assert abs(got[state][1] - persons) <= (0 if persons < 1000 else 0.02 * persons)


def test_key_overview(spark, sf001):
    got = approx.approx_customers_key_overview(spark, sf001).collect()[0]
    exact = con(sf001).execute(
        "SELECT count(*), count(*) - count(DISTINCT customer_id), count(*) - count(DISTINCT customer_unique_id), "
        "count(*) - count(customer_zip_code_prefix), count(*) - count(customer_city), count(*) - count(customer_state) "
        "FROM raw_customers"
    ).fetchall()[0]
    assert got[0] == exact[0] and tuple(got[3:]) == tuple(exact[3:])
    assert abs(got[1] - exact[1]) <= 0.01 * exact[0] and abs(got[2] - exact[2]) <= 0.01 * exact[0]


def test_top_sellers(spark, sf001):
    got = {r.seller_id: r.items for r in approx.approx_top_sellers(spark, sf001).collect()}
    counts = dict(con(sf001).execute("SELECT seller_id, count(*) FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_price_quantiles(spark, sf001):
    rows = con(sf001).execute(
        _STAGED_SQL + "SELECT product_category_name_english, list(price ORDER BY price) FROM factc GROUP BY 1"
    ).fetchall()
    got = {r[0]: r for r in approx.approx_price_quantiles_by_category(spark, sf001).collect()}
    assert len(got) == len(rows)
    for category, prices in rows:
        n = len(prices)
        assert got[category].items == n
        for q, value in zip((0.5, 0.9, 0.99), got[category][2:]):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_heavy_hitter_threshold_is_inclusive(spark):
    from cairn.operators.sketches import heavy_hitters

    # 300 made-up sellers: "s0" holds exactly 3 rows (1%), "s1" 2 rows, NULL sellers do not count.
    rows = [("s0",)] * 3 + [("s1",)] * 2 + [(f"x{i}",) for i in range(295)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "seller_id string")
    got = {r.seller_id: r.items for r in heavy_hitters(df, "seller_id", 0.01).collect()}
    assert got == {"s0": 3}


def test_small_groups_get_exact_distinct_counts(spark):
    from cairn.operators.sketches import approx_distinct_by_group

    rows = [("SP", f"p{i % 7}") for i in range(40)] + [(None, "p1"), (None, "p1"), (None, None), ("RJ", None), ("MG", ""), ("MG", "a")]
    df = spark.createDataFrame(rows, "state string, person string")
    got = {r.state: (r.accounts, r.persons) for r in approx_distinct_by_group(df, "state", "person", "persons", "accounts").collect()}
    assert got == {"SP": (40, 7), None: (3, 1), "RJ": (1, 0), "MG": (2, 2)}


def test_key_surplus_of_a_tiny_table_counts_empty_text(spark):
    from cairn.operators.sketches import approx_key_surplus

    df = spark.createDataFrame([("",), ("a",), ("b",), ("b",), (None,)], "key string")
    assert tuple(approx_key_surplus(df, {"surplus": "key"}, {"nulls": "key"}).first()) == (5, 2, 1)
