"""Incremental loads, late orders, address history and baskets on small made-up rows, against plain Python."""

import collections
import datetime as dt
import itertools
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.operators.commerce import bought_together, dim_seller, reconcile_payments, scores_by_delay
from cairn.operators.history import customer_history, sales_by_address
from cairn.operators.loads import add_to_partitions, late_arrivals
from cairn.operators.ranking import extreme_beyond, number_rows
from cairn.operators.warehouse import fact_sales
from cairn.sources.tables import write_counted
from cairn.streaming.hourly import follow_hourly_sales, hourly_sales

DAY = dt.datetime(2023, 1, 1)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 30)), st.one_of(st.none(), st.integers(0, 30))), max_size=50))
def test_extremes_beyond_each_value_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "x int, y int")
    whole = [(x, y) for x, y in pairs if x is not None and y is not None]
    for later, pick in ((True, min), (False, max)):
        got = dict(extreme_beyond(df, "x", "y", "best", later=later, partitions=4).collect())
        beyond = {x: [v for w, v in whole if (w > x if later else w < x)] for x, _ in whole}
        assert got == {x: pick(values) for x, values in beyond.items() if values}


def test_rows_are_numbered_over_all_partitions(spark):
    values = [None, *random.Random(1).sample(range(1000), 200)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.number for r in number_rows(df, ["v"], partitions=7).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values, key=lambda v: -1 if v is None else v), 1)}


def test_late_orders_match_a_comparison_of_all_orders(spark):
    rng = random.Random(3)
    rows = [(f"o{i}", DAY + dt.timedelta(hours=rng.randrange(300)), DAY + dt.timedelta(hours=rng.randrange(250, 400, 5))) for i in range(150)]
    table = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, received_at timestamp_ntz")
    got = {tuple(r) for r in late_arrivals(table).collect()}
    expected, day = set(), dt.timedelta(days=1)
    for order, bought, received in rows:
        overtaking = [r for _, b, r in rows if b > bought and r < received]
        if overtaking:
            first, newest = min(r for _, b, r in rows if b > bought), max(b for _, b, r in rows if r < received)
            expected.add((order, bought, received, first, (received - first) / day, newest, (newest - bought) / day))
    assert len(expected) > 20 and {(*r[:4], round(r[4], 9), r[5], round(r[6], 9)) for r in got} == {
        (*r[:4], round(r[4], 9), r[5], round(r[6], 9)) for r in expected
    }


def _files(path):
    found = collections.defaultdict(set)
    for folder, _, names in os.walk(path):
        found[os.path.basename(folder)] |= {(n, os.stat(f"{folder}/{n}").st_mtime_ns) for n in names if n.endswith(".parquet")}
    return {k: v for k, v in found.items() if k.startswith("month=")}


def test_only_partitions_that_gain_rows_are_rewritten(spark, tmp_path):
    path, schema = str(tmp_path / "fact"), "order_id string, item int, price int, month int"
    write_counted(spark.createDataFrame([("a", 1, 5, 202301), ("b", 1, 6, 202302), ("c", 1, 7, 202303)], schema), path, partition_by=["month"])
    before = _files(path)
    new = spark.createDataFrame([("b", 1, 6, 202302), ("d", 1, 8, 202302), ("e", 1, 9, 202304), ("c", 1, 7, 202303)], schema)
    assert add_to_partitions(new, path, ["order_id", "item"], "month") == 2
    after = _files(path)
    assert sorted(after) == ["month=202301", "month=202302", "month=202303", "month=202304"]
    assert [after[m] == before[m] for m in ("month=202301", "month=202302", "month=202303")] == [True, False, True]
    assert add_to_partitions(new, path, ["order_id", "item"], "month") == 0 and _files(path) == after
    stored = spark.read.schema(schema).parquet(path).collect()
    assert sorted(map(tuple, stored)) == [("a", 1, 5, 202301), ("b", 1, 6, 202302), ("c", 1, 7, 202303), ("d", 1, 8, 202302), ("e", 1, 9, 202304)]


def test_history_of_a_person_spread_over_many_partitions(spark):
    """One made-up person holds most purchases and often returns to an earlier address."""
    rng = random.Random(9)
    accounts = [(f"c{i:03}", "hot" if i < 200 else f"p{i % 20}", rng.choice([None, "01000"]), rng.choice(["x", "y"]), "SP") for i in range(260)]
    orders = [(f"o{i:03}", f"c{rng.randrange(260):03}", DAY + dt.timedelta(days=rng.randrange(90))) for i in range(500)]
    customers = spark.createDataFrame(
        accounts, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    )
    table = spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in customer_history(customers, table).collect())
    of, bought, expected = {a[0]: a for a in accounts}, collections.defaultdict(list), []
    for order, account, at in orders:
        bought[of[account][1]].append((at, account, order))
    for person, purchases in bought.items():
        periods = [list(g) for _, g in itertools.groupby(sorted(purchases), key=lambda p: of[p[1]][2:])]
        for i, period in enumerate(periods):
            last = i == len(periods) - 1
            expected.append((person, i + 1, *of[period[0][1]][2:], period[0][0], None if last else periods[i + 1][0][0], last, len(period)))
    key = lambda r: (r[0], r[1])
    assert max(r[1] for r in expected) > 100 and sorted(got, key=key) == sorted(expected, key=key)
    assert customer_history(customers, table.where("false")).collect() == []


def test_sales_take_the_time_of_purchase_from_the_fact(spark):
    """Made-up sales; versions often start together, some states are missing, and one order has no account."""
    rng = random.Random(6)
    versions = {f"p{i}": [(DAY + dt.timedelta(days=d), rng.choice(["SP", "RJ", "sp", None])) for d in sorted([0, *rng.choices(range(1, 9), k=i)])] for i in range(6)}
    history = [(p, n, state, at, n == len(v)) for p, v in versions.items() for n, (at, state) in enumerate(v, 1)]
    orders = [(f"o{i}", f"c{i % 7}", "delivered", DAY + dt.timedelta(days=rng.randrange(10))) for i in range(60)]
    items = [(o[0], n, "x", "s", rng.randrange(1, 90), rng.randrange(9)) for o in orders for n in range(rng.randrange(3))]
    bought, expected = {o: (f"p{c[1:]}", at) for o, c, _, at in orders if c != "c6"}, collections.defaultdict(lambda: [0, set(), set(), 0, 0])
    for order, *_, price, freight in (i for i in items if i[0] in bought):
        person, at = bought[order]
        row = expected[[state for start, state in versions[person] if start <= at][-1], versions[person][-1][1]]
        row[0], row[3], row[4] = row[0] + 1, row[3] + price, row[4] + freight
        row[1].add(order)
        row[2].add(person)
    fact = fact_sales(
        spark.createDataFrame(items, "order_id string, order_item_id int, product_id string, seller_id string, price int, freight_value int"),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame([(f"c{i}", f"p{i}", "x", "SP") for i in range(6)], "customer_id string, customer_unique_id string, customer_city string, customer_state string"),
        ("order_purchase_timestamp",),
    )
    table = spark.createDataFrame(history, "customer_unique_id string, version int, customer_state string, valid_from timestamp_ntz, is_current boolean")
    got = {(r[0], r[1]): [*r[2:5], int(r[5]), int(r[6])] for r in sales_by_address(fact, table).collect()}
    assert got == {k: [n, len(o), len(p), price, freight] for k, (n, o, p, price, freight) in expected.items()} and len(got) > 6


def test_pairs_of_a_product_that_most_orders_hold(spark):
    rng = random.Random(4)
    rows = [(f"o{i}", p) for i in range(300) for p in {"hot"} | {f"p{rng.randrange(12)}" for _ in range(rng.randrange(4))}] + [("o1", "hot"), ("alone", "p1")]
    got = {(r.product_a, r.product_b): r for r in bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    baskets = collections.defaultdict(set)
    for order, product in rows:
        baskets[order].add(product)
    single = collections.Counter(p for b in baskets.values() for p in b)
    pairs = collections.Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    assert set(got) == set(pairs)
    for (a, b), n in pairs.items():
        row = got[a, b]
        assert (row.orders_together, row.orders_a, row.orders_b) == (n, single[a], single[b])
        assert abs(row.lift - n * len(baskets) / (single[a] * single[b])) < 1e-12


def test_every_item_has_a_seller_row(spark):
    sellers = spark.createDataFrame([("s1", "01000", "x", "SP"), ("s2", None, "y", "RJ")], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    items = spark.createDataFrame([("s1",)] * 5 + [("S1",), ("lost",)], "seller_id string")
    got = {r.seller_id: (r.seller_state, r.in_feed, r["items"]) for r in dim_seller(sellers, items).collect()}
    assert got == {"s1": ("SP", True, 5), "s2": ("RJ", True, 0), "S1": (None, False, 1), "lost": (None, False, 1)}


def test_several_payments_and_missing_sides(spark):
    payments = spark.createDataFrame([("o1", "3.00"), ("o1", "4.50"), ("o2", "-1.00")], "order_id string, v string").selectExpr(
        "order_id", "cast(v AS decimal(10,2)) AS payment_value"
    )
    totals = spark.createDataFrame([("o1", "7.00"), ("o3", "9.00")], "order_id string, v string").selectExpr("order_id", "cast(v AS decimal(21,2)) AS order_value")
    got = {r.order_id: (r.payments, r.paid_value and str(r.paid_value), str(r.difference)) for r in reconcile_payments(payments, totals).collect()}
    assert got == {"o1": (2, "7.50", "0.50"), "o2": (1, "-1.00", "-1.00"), "o3": (0, None, "-9.00")}


def test_orders_with_several_reviews_count_once(spark):
    orders = spark.createDataFrame(
        [("o1", "delivered", DAY, DAY), ("o2", "delivered", DAY + dt.timedelta(hours=23), DAY), ("o3", "shipped", DAY, DAY), ("o4", "delivered", None, DAY)],
        "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    reviews = spark.createDataFrame([("o1", 5), ("o1", 2), ("o3", 1)], "order_id string, review_score int")
    assert [tuple(r) for r in scores_by_delay(orders, reviews).collect()] == [(0, 2, 1, 2, 3.5)]


def test_late_sales_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    """Made-up sales; several share a time of arrival, and one of these times is split between two deliveries."""
    rng = random.Random(8)
    rows = sorted(
        ((DAY + dt.timedelta(hours=rng.randrange(400)), DAY + dt.timedelta(days=rng.randrange(12)), rng.randrange(1, 50)) for _ in range(200)),
        key=lambda r: r[1],
    )
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    for bought, received, price in rows:
        late = any(r < received and b >= bought + dt.timedelta(hours=49) for b, r, _ in rows)
        expected[bought][2 * late] += 1
        expected[bought][2 * late + 1] += price
    table = spark.createDataFrame([(b, r, p, i) for i, (b, r, p) in enumerate(rows)], "purchased_at timestamp_ntz, received_at timestamp_ntz, p int, i int")
    table = table.select("purchased_at", "received_at", F.col("p").cast("decimal(10,2)").alias("price"), "i")
    for cuts in ([200], [3, 60, 61, 150, 200]):
        root, before = str(tmp_path / str(len(cuts))), 0
        for cut in cuts:
            table.where(F.col("i").between(before, cut - 1)).drop("i").write.mode("append").parquet(f"{root}/landing")
            stream = spark.readStream.schema(table.drop("i").schema).parquet(f"{root}/landing")
            follow_hourly_sales(stream, f"{root}/sink", f"{root}/checkpoint")
            before = cut
        got = {r.hour: [r["items"], int(r.total_price), r.late_items, int(r.late_price)] for r in hourly_sales(spark, f"{root}/sink").collect()}
        assert got == dict(expected) and any(v[2] for v in expected.values())
