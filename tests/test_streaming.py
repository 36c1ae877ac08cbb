"""Streaming jobs survive restarts: no file is skipped or repeated, state carries over."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.plans import streams as S
from cairn.streaming import jobs as J
from cairn.tables import ORDER_ITEMS, ORDERS


def write_csv(path, header, rows):
    lines = [",".join(header)] + [",".join("" if v is None else v for v in r) for r in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_landing_files_across_restarts(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    row = ["a" * 32, "1", "p", "s", "2022-01-01 00:00:00", "1.00", "0.00"]
    write_csv(drop / "f1.csv", ORDER_ITEMS.column_names, [row, row])
    J.land_item_files(spark, str(drop), str(tmp_path / "table"), str(tmp_path / "ck"))
    write_csv(drop / "f2.csv", ORDER_ITEMS.column_names, [row])
    J.land_item_files(spark, str(drop), str(tmp_path / "table"), str(tmp_path / "ck"))
    J.land_item_files(spark, str(drop), str(tmp_path / "table"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def _parquet(spark, df, path):
    spark.createDataFrame(df).write.mode("append").parquet(str(path))


def test_orders_without_items_with_items_before_and_after_orders(spark, tmp_path):
    src_o, src_i = tmp_path / "orders", tmp_path / "items"
    order_cols = ORDERS.column_names
    item_cols = ORDER_ITEMS.column_names

    def orders(rows):
        return pd.DataFrame([[oid, None, st, None, None, None, None, None] for oid, st in rows], columns=order_cols).astype(object)

    def items(ids):
        return pd.DataFrame([[oid, None, None, None, None, None, None] for oid in ids], columns=item_cols).astype(object)

    schema_o = ", ".join(f"{c} string" for c in order_cols)
    schema_i = ", ".join(f"{c} string" for c in item_cols)
    spark.createDataFrame(orders([("o1", "shipped"), ("o2", "shipped"), ("o3", None)]), schema_o).write.parquet(str(src_o))
    spark.createDataFrame(items(["o2"]), schema_i).write.parquet(str(src_i))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")

    def run():
        o = J.read_parquet_stream(spark, str(src_o), ORDERS, "*.parquet")
        i = J.read_parquet_stream(spark, str(src_i), ORDER_ITEMS, "*.parquet")
        J.track_orders_without_items(o, i, sink, ck)
        return {r.order_status: r.orders for r in J.orders_without_items(spark, sink).collect()}

    assert run() == {"shipped": 1, None: 1}
    spark.createDataFrame(items(["o1", "o9"]), schema_i).write.mode("append").parquet(str(src_i))
    spark.createDataFrame(orders([("o9", "created"), ("o4", "created"), ("o4", "created")]), schema_o).write.mode("append").parquet(str(src_o))
    assert run() == {None: 1, "created": 2}


def test_validation_drops_exact_repeats_across_restarts(spark, tmp_path):
    src = tmp_path / "src"
    schema = ", ".join(f"{c} string" for c in ORDER_ITEMS.column_names)
    good = ("a" * 32, "1", "p", "s", "2022-01-01", "1.00", "0")
    bad = ("a" * 32, "2", "p", "s", "2022-01-01", "-1.00", "0")
    spark.createDataFrame([good, good, bad], schema).write.parquet(str(src))
    paths = [str(tmp_path / n) for n in ("staged", "quarantine", "ck")]

    def run():
        J.validate_items(J.read_parquet_stream(spark, str(src), ORDER_ITEMS, "*.parquet"), *paths)

    run()
    spark.createDataFrame([good, bad], schema).write.mode("append").parquet(str(src))
    run()
    assert spark.read.parquet(paths[0]).count() == 1
    quarantined = spark.read.parquet(paths[1]).select(F.array_join("rules", ",").alias("r")).collect()
    assert [r.r for r in quarantined] == ["check:price", "check:price"]


def test_daily_revenue_counts_late_rows(spark, tmp_path):
    src = tmp_path / "src"
    schema = ", ".join(f"{c} string" for c in ORDER_ITEMS.column_names)
    spark.createDataFrame([("o", "1", "p", "s", "2022-05-02 10:00:00", "2.50", "0")], schema).write.parquet(str(src))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    J.daily_item_revenue(J.read_parquet_stream(spark, str(src), ORDER_ITEMS, "*.parquet"), sink, ck)
    spark.createDataFrame([("o", "2", "p", "s", "2020-01-01 10:00:00", "1.00", "0"), ("o", "3", "p", "s", "2022-05-02", "x", "0")], schema).write.mode("append").parquet(str(src))
    J.daily_item_revenue(J.read_parquet_stream(spark, str(src), ORDER_ITEMS, "*.parquet"), sink, ck)
    got = sorted((str(r.day), r.items, str(r.total_price)) for r in spark.read.parquet(sink).collect())
    assert got == [("2020-01-01", 1, "1.00"), ("2022-05-02", 1, "2.50")]


def test_status_counts_carry_over_restarts(spark, tmp_path):
    src = tmp_path / "src"
    schema = ", ".join(f"{c} string" for c in ORDERS.column_names)

    def row(oid, status):
        return (oid, None, status, None, None, None, None, None)

    spark.createDataFrame([row("o1", "shipped"), row("o2", None)], schema).write.parquet(str(src))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    J.status_counts(J.read_parquet_stream(spark, str(src), ORDERS, "*.parquet"), sink, ck)
    spark.createDataFrame([row("o3", "shipped"), row("o4", "Shipped ")], schema).write.mode("append").parquet(str(src))
    J.status_counts(J.read_parquet_stream(spark, str(src), ORDERS, "*.parquet"), sink, ck)
    got = {r.order_status: r.occurrences for r in spark.read.parquet(sink).collect()}
    assert got == {"shipped": 2, None: 1, "Shipped ": 1}


def _folder_tables(spark, tmp_path, items, orders=()):
    """Raw tables stored as folders of several part files each."""
    for feed, rows in ((ORDER_ITEMS, items), (ORDERS, orders)):
        df = spark.createDataFrame(list(rows), feed.raw_schema).repartition(3)
        df.write.parquet(str(tmp_path / f"{feed.raw_name}.parquet"))
    return str(tmp_path)


def _item(order_id, price="1.00"):
    return (order_id, "1", "p", "s", "2022-01-01 00:00:00", price, "0")


def _order(order_id, status):
    return (order_id, None, status, None, None, None, None, None)


def test_daily_revenue_of_a_table_in_part_files(spark, tmp_path):
    data_dir = _folder_tables(spark, tmp_path, [_item("o1"), _item("o2"), _item("o3", "2.50")])
    assert [(r.items, str(r.total_price)) for r in S.stream_daily_item_revenue(spark, data_dir).collect()] == [(3, "4.50")]


def test_status_counts_of_a_table_in_part_files(spark, tmp_path):
    data_dir = _folder_tables(spark, tmp_path, [], [_order("o1", "shipped"), _order("o2", None), _order("o3", "shipped")])
    assert {r.order_status: r.occurrences for r in S.stream_order_status_counts(spark, data_dir).collect()} == {"shipped": 2, None: 1}


def test_orders_without_items_of_tables_in_part_files(spark, tmp_path):
    orders = [_order("o1", "shipped"), _order("o2", "shipped"), _order("o3", None)]
    data_dir = _folder_tables(spark, tmp_path / "some", [_item("o2"), _item("o9")], orders)
    assert {r.order_status: r.orders for r in S.stream_orders_without_items(spark, data_dir).collect()} == {"shipped": 1, None: 1}
    data_dir = _folder_tables(spark, tmp_path / "none", [], orders)
    assert {r.order_status: r.orders for r in S.stream_orders_without_items(spark, data_dir).collect()} == {"shipped": 2, None: 1}


def test_validation_of_a_table_in_part_files(spark, tmp_path):
    data_dir = _folder_tables(spark, tmp_path / "some", [_item("o1"), _item("o1"), _item("o2"), _item("o3", "-1.00")])
    assert sorted(r.order_id for r in S.stream_validate_order_items(spark, data_dir).collect()) == ["o1", "o2"]
    data_dir = _folder_tables(spark, tmp_path / "none", [_item("o3", "-1.00")])
    assert S.stream_validate_order_items(spark, data_dir).count() == 0


@pytest.fixture
def cores(spark, monkeypatch):
    """The cluster's cores, in a session that shuffles into more partitions than that."""
    key, most = "spark.sql.shuffle.partitions", max(2, spark.sparkContext.defaultParallelism)
    before = spark.conf.get(key)
    monkeypatch.setattr(J, "STATE_PARTITIONS", 2, raising=False)
    spark.conf.set(key, str(most + 3))
    yield most
    kept = spark.conf.get(key)
    spark.conf.set(key, before)
    assert kept == str(most + 3)


def _state_partitions(query):
    return {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}


def test_orders_without_items_keep_no_more_state_partitions_than_needed(spark, tmp_path, cores):
    data_dir = _folder_tables(spark, tmp_path / "tables", [_item("o2")], [_order("o1", "shipped"), _order("o2", "shipped")])
    orders, items = (J.read_table_stream(spark, data_dir, feed) for feed in (ORDERS, ORDER_ITEMS))
    queries = J.track_orders_without_items(orders, items, str(tmp_path / "sink"), str(tmp_path / "ck"))
    assert [_state_partitions(q) for q in queries] == [{cores}, {cores}]
    assert [tuple(r) for r in J.orders_without_items(spark, str(tmp_path / "sink")).collect()] == [("shipped", 1)]


def test_validation_keeps_no_more_state_partitions_than_needed(spark, tmp_path, cores):
    data_dir = _folder_tables(spark, tmp_path / "tables", [_item("o1"), _item("o1"), _item("o2")])
    paths = [str(tmp_path / n) for n in ("staged", "quarantine", "ck")]
    staged, _ = J.validate_items(J.read_table_stream(spark, data_dir, ORDER_ITEMS), *paths)
    assert _state_partitions(staged) == {cores}
    assert spark.read.parquet(paths[0]).count() == 2
