"""Distributed ranking agrees with a brute-force rank, ties and NULLs included."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cairn.operators.ranking import global_rank, latest_in_group, number_rows, previous_in_group


def brute_rank(values):
    present = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(len(present) + 1)
        else:
            out.append(1 + sum(1 for w in present if w > v))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=1, max_size=40))
def test_global_rank_matches_brute_force(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r.id: r.rank for r in global_rank(df, "v", "rank", partitions=3).collect()}
    assert [got[i] for i in range(len(values))] == brute_rank(values)


def test_rank_with_one_value_for_a_third_of_rows(spark):
    values = [7] * 100 + list(range(200))
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r.id: r.rank for r in global_rank(df, "v", "rank", partitions=5).collect()}
    assert [got[i] for i in range(len(values))] == brute_rank(values)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 50)), min_size=1, max_size=60))
def test_previous_in_group_matches_brute_force(spark, pairs):
    rows = [(i, g, t) for i, (g, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, g string, t int")
    got = {r.id: r.previous_t for r in previous_in_group(df, "g", ["t", "id"], ["t"], partitions=4).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        for before, row in zip([None, *seq], seq):
            expected[row[0]] = None if before is None else before[2]
    assert got == expected


def test_previous_in_group_with_one_group_holding_most_rows(spark):
    rows = [(i, "hot" if i % 3 else f"g{i}", i * 7 % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, t int")
    got = {r.id: r.previous_t for r in previous_in_group(df, "g", ["t", "id"], ["t"], partitions=6).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        for before, row in zip([None, *seq], seq):
            expected[row[0]] = None if before is None else before[2]
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "id int, g string, t int")
    assert previous_in_group(df, "g", ["t", "id"], ["t"], partitions=3).count() == 0
    assert global_rank(df, "t", "rank", partitions=3).count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9))), max_size=60))
def test_latest_in_group_matches_brute_force(spark, rows):
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, g string, t int, v int")
    got = {r.id: r.v for r in latest_in_group(table, "g", ["t", "id"], "v", partitions=5).collect()}
    expected = {}
    for i, (g, t, _) in enumerate(rows):
        before = [(u, j, v) for j, (h, u, v) in enumerate(rows) if h == g and (u, j) <= (t, i) and v is not None]
        expected[i] = max(before)[2] if before else None
    assert got == expected


def test_previous_rows_are_numbered_on_the_way(spark):
    df = spark.createDataFrame([(g, at) for g in ("b", "a", None) for at in range(50)], "person string, at int").repartition(5)
    found = previous_in_group(df, "person", ["at"], ["at"], partitions=7, number="n")
    assert found.select("person", "at", "n").exceptAll(number_rows(df, ["person", "at"], "n")).count() == 0
    assert sorted(r.n for r in found.collect()) == list(range(1, 151))
