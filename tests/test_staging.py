"""Staging rules on rows built here, including odd ones; fail mode; accepted + rejected = input."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.operators.staging import StagingError, flag_rows, stage_table, write_staged
from cairn.tables import CATEGORY_TRANSLATION, ORDER_ITEMS, ORDERS

ITEM_COLS = ORDER_ITEMS.column_names
# Ids and values in this module are made up for the tests, some deliberately malformed.
A = "a" * 32
B = "b" * 32


def items(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ITEM_COLS))


def rules_by_row(spark, rows):
    flagged = flag_rows(items(spark, rows), ORDER_ITEMS)
    return {(r.order_id, r.order_item_id, r.price, r.freight_value): r.rules for r in flagged.collect()}


def test_item_numbers_1_and_01_collide_as_a_key(spark):
    got = rules_by_row(spark, [
        (A, "1", A, A, "2022-01-01 00:00:00", "10.00", "1.00"),
        (A, "01", A, A, "2022-01-01 00:00:00", "10.00", "1.00"),
        (B, "1", A, A, "2022-01-01 00:00:00", "10.00", "1.00"),
    ])
    assert got[(A, "1", "10.00", "1.00")] == ["key"]
    assert got[(A, "01", "10.00", "1.00")] == ["key"]
    assert got[(B, "1", "10.00", "1.00")] == []


def test_price_and_freight_checks_after_the_cast(spark):
    got = rules_by_row(spark, [
        (A, "1", A, A, "2022-01-01 00:00:00", "0.004", "0"),
        (A, "2", A, A, "2022-01-01 00:00:00", None, "0.00"),
        (A, "3", A, A, "2022-01-01 00:00:00", "5", "-0.01"),
        (A, "4", A, A, "2023-02-29 00:00:00", "5,00", "1"),
    ])
    assert got[(A, "1", "0.004", "0")] == ["check:price"]
    assert got[(A, "2", None, "0.00")] == ["not_null:price"]
    assert got[(A, "3", "5", "-0.01")] == ["check:freight_value"]
    assert got[(A, "4", "5,00", "1")] == ["cast:price", "cast:shipping_limit_date"]


def test_null_key_parts_break_not_null_only(spark):
    got = rules_by_row(spark, [
        (None, "1", A, A, "2022-01-01", "1", "1"),
        (None, "1", A, A, "2022-01-01", "1", "1"),
        (A, None, A, A, "2022-01-01", "1", "1"),
    ])
    assert got[(None, "1", "1", "1")] == ["not_null:order_id"]
    assert got[(A, None, "1", "1")] == ["not_null:order_item_id"]


def test_translation_with_two_spellings_has_no_accepted_row(spark):
    raw = spark.createDataFrame(
        [("cama", "bed"), ("cama", "Bed "), ("Cama", "bed"), ("mesa", None)],
        "product_category_name string, product_category_name_english string",
    )
    staged = stage_table(raw, CATEGORY_TRANSLATION)
    assert [tuple(r)[:2] for r in staged.accepted.collect()] == [("Cama", "bed")]
    assert sorted((r[0], r[1], tuple(r[2])) for r in staged.rejected.collect()) == [
        ("cama", "Bed ", ("key",)),
        ("cama", "bed", ("key",)),
        ("mesa", None, ("not_null:product_category_name_english",)),
    ]


def test_loaded_at_is_one_value_for_the_run(spark):
    raw = items(spark, [(A, str(i), A, A, "2022-01-01", "1", "1") for i in range(1, 30)])
    at = dt.datetime(2026, 7, 21, 12, 0, 0)
    staged = stage_table(raw, ORDER_ITEMS, F.lit("2026-07-21 12:00:00").cast("timestamp_ntz"))
    assert {r.loaded_at for r in staged.accepted.collect()} == {at}


def test_fail_mode_raises_before_writing_and_keeps_old_table(spark, tmp_path):
    good = items(spark, [(A, "1", A, A, "2022-01-01", "1", "1")])
    bad = items(spark, [(A, "1", A, A, "2022-01-01", "-1", "1")])
    staged, quarantine = str(tmp_path / "stg"), str(tmp_path / "q")
    write_staged([stage_table(good, ORDER_ITEMS)], [staged], [quarantine], "fail")
    with pytest.raises(StagingError):
        write_staged([stage_table(bad, ORDER_ITEMS)], [staged], [quarantine], "fail")
    assert [r.price for r in spark.read.parquet(staged).collect()] == [1]


text = st.one_of(st.none(), st.sampled_from(["", " 1", "1", "01", "0.004", "-1", "x", "2022-01-01", "2023-02-29", "9" * 40]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(*[text] * 7), min_size=0, max_size=25))
def test_accepted_plus_rejected_is_the_input(spark, rows):
    raw = items(spark, rows)
    staged = stage_table(raw, ORDER_ITEMS)
    assert staged.accepted.count() + staged.rejected.count() == len(rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from cairn.sources.tables import read_raw

    raw = read_raw(spark, sf001, ORDERS)
    one = flag_rows(raw.coalesce(1), ORDERS).select("order_id", F.array_join("rules", ",")).collect()
    many = flag_rows(raw.repartition(7), ORDERS).select("order_id", F.array_join("rules", ",")).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_single_rule_operators(spark):
    from cairn.operators.staging import (
        cast_columns,
        check_not_null,
        check_predicates,
        check_primary_key,
        check_width,
        rename_columns,
        stamp_loaded_at,
    )

    raw = spark.createDataFrame(
        [("1", "SP", "1.00"), ("01", "XXX", "0.004"), (None, None, None), ("2", "RJ", "-1")],
        "k string, state string, price string",
    )
    typed = cast_columns(raw, {"k": "smallint", "price": "decimal"})
    assert [(r.k, r.price) for r in typed.collect()] == [(1, 1), (1, 0), (None, None), (2, -1)]
    assert rename_columns(raw, {"state": "customer_state"}).columns == ["k", "customer_state", "price"]
    assert [(r.state, r.rules) for r in check_width(raw, {"state": 2}).collect()] == [("XXX", ["width:state"])]
    assert [r.rules for r in check_not_null(raw, ["k", "state"]).collect()] == [["not_null:k", "not_null:state"]]
    broken = check_predicates(typed, {"check:price": F.col("price") > 0})
    assert sorted(r.k for r in broken.collect()) == [1, 2]
    assert sorted(r.k for r in check_primary_key(typed, ["k"]).collect()) == [1, 1]
    stamped = stamp_loaded_at(raw, dt.datetime(2026, 1, 2, 3, 4, 5)).select("loaded_at").distinct().collect()
    assert [r.loaded_at for r in stamped] == [dt.datetime(2026, 1, 2, 3, 4, 5)]


def test_layer_fail_mode_writes_nothing_and_keeps_old_tables(spark, sf001, odd, tmp_path):
    from cairn.plans.staging import stage_feeds
    from cairn.tables import FEEDS

    root = str(tmp_path / "wh")
    _, first = stage_feeds(spark, sf001, FEEDS, root, "quarantine")
    before = {f.staged_name: spark.read.parquet(f"{root}/stg/{f.staged_name}").count() for f in FEEDS}
    with pytest.raises(StagingError):
        stage_feeds(spark, odd, FEEDS, root, "fail")
    after = {f.staged_name: spark.read.parquet(f"{root}/stg/{f.staged_name}").count() for f in FEEDS}
    assert before == after == {f.staged_name: a for f, (a, _) in zip(FEEDS, first)}
