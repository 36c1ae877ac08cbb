"""Profiles and audits on rows built here: NULL keys, repeats, casts, empty tables."""


from cairn.operators import integrity as I
from cairn.operators import profiling as P


def one_col(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_keys_with_nulls(spark):
    df = one_col(spark, ["a", "a", None, None])
    over = P.key_surplus_overview(df, {"surplus": "k"}, {"nulls": "k"}).collect()[0]
    assert (over.total_rows, over.surplus, over.nulls) == (4, 3, 2)
    assert P.table_overview(df, "k", {}, "distinct").collect()[0].distinct == 1
    assert sorted((tuple(r) for r in P.duplicate_keys(df, ["k"]).collect()), key=repr) == sorted([("a", 2), (None, 2)], key=repr)


def test_fanout_counts_rows_but_ambiguity_counts_distinct(spark):
    df = spark.createDataFrame([("p", "c1", "SP"), ("p", "c1", "SP")], "parent string, child string, state string")
    assert [tuple(r) for r in P.key_fanout(df, "parent", "child", "n").collect()] == [("p", 2)]
    assert P.ambiguous_values(df, "parent", "state", "n").count() == 0


def test_fanout_order(spark):
    df = spark.createDataFrame(
        [("b", "1"), ("b", "2"), ("a", "1"), ("a", "2"), ("c", "1"), ("c", "2"), ("c", "3"), (None, "1"), (None, "2")],
        "parent string, child string",
    )
    assert [r.parent for r in P.key_fanout(df, "parent", "child", "n").collect()] == ["c", None, "a", "b"]


def test_dictionary_and_frequencies_order(spark):
    df = one_col(spark, ["b", "a", None, "B", "a ", "b"])
    assert [r.k for r in P.value_dictionary(df, "k").collect()] == [None, "B", "a", "a ", "b"]
    assert [tuple(r) for r in P.value_frequencies(df, "k").collect()] == [("b", 2), (None, 1), ("B", 1), ("a", 1), ("a ", 1)]


def test_cast_profile(spark):
    df = one_col(spark, ["9", "100", "n/a", None], "w")
    r = P.cast_profile(df, "w", "int", "lo", "hi", "bad").collect()[0]
    assert (r.lo, r.hi, r.bad) == (9, 100, 1)


def test_empty_table(spark):
    df = one_col(spark, [], "w")
    r = P.cast_profile(df, "w", "int", "lo", "hi", "bad").collect()[0]
    assert (r.lo, r.hi, r.bad) == (None, None, None)
    assert P.nulls_by_group(df, "w", {"n": "w"}).count() == 0
    profile = P.column_profile(df, "t").collect()
    assert [(r.column_name, r.total_rows, r.null_count, r.distinct_count, r.min_length) for r in profile] == [("w", 0, 0, 0, None)]


def test_orphans_with_and_without_null_keys(spark):
    child = one_col(spark, ["a", "b", None])
    parent = one_col(spark, ["a", "a", None])
    assert I.orphan_count(child, parent, "k").collect()[0].orphans == 1
    assert I.unmatched_count(child, parent, "k").collect()[0].unmatched == 2


def test_column_profile_counts_code_points(spark):
    decomposed = "são"
    df = one_col(spark, ["são", decomposed, "", None])
    r = P.column_profile(df, "t").collect()[0]
    assert (r.total_rows, r.null_count, r.distinct_count, r.min_length, r.max_length) == (4, 1, 3, 0, 4)


def test_spelling_variants(spark):
    # Made-up addresses: one town spelt with precomposed and decomposed accents, in capitals and padded.
    df = spark.createDataFrame(
        [("SP", "s\u00e3o paulo"), ("sp ", "S\u00c3O PAULO"), ("SP", "sa\u0303o paulo"), ("SP", " sao paulo"), ("RJ", "rio")],
        "state string, city string",
    )
    rows = [tuple(r) for r in P.spelling_variants(df, "state", "city", "s", "c").collect()]
    assert rows == [("sp", "sao paulo", 4, 4)]
