"""References and keys found in the raw tables, against plain counts of all pairs and sets of columns."""

from itertools import combinations

import pytest
import pyarrow.parquet as pq

from cairn.operators.structure import minimal_keys
from cairn.plans import structure


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    return {f.raw_name: pq.read_table(f"{folder}/{f.raw_name}.parquet", columns=f.column_names).to_pydict() for f in structure.ALL_FEEDS}


def test_contained_columns_match_sets_of_values(spark, folder, tables):
    columns = {(t, c): [v for v in values if v is not None] for t, table in tables.items() for c, values in table.items()}
    sets, expected = {k: set(v) for k, v in columns.items()}, []
    for one, other in ((a, b) for a in columns for b in columns if a != b):
        if both := len(sets[one] & sets[other]):
            missing = sum(v not in sets[other] for v in columns[one])
            expected.append((*one, *other, len(sets[one]), both, both / len(sets[one]), missing))
    assert sorted(map(tuple, structure.contained_columns(spark, folder).collect())) == sorted(expected)


def test_candidate_keys_match_all_sets_of_columns(spark, folder, tables):
    expected = []
    for name, table in tables.items():
        rows, keys = set(zip(*table.values())), []
        for size in range(1, len(table) + 1):
            for of in combinations(range(len(table)), size):
                if rows and not any(set(k) <= set(of) for k in keys):
                    surplus = len(rows) - len({tuple(r[i] for i in of) for r in rows})
                    if surplus <= 0.005 * len(rows):
                        keys.append(of)
                        expected.append((name, ",".join(list(table)[i] for i in of), len(rows), surplus))
    assert sorted(map(tuple, structure.candidate_keys(spark, folder).collect())) == sorted(expected)


def test_null_is_a_value_of_its_own_column(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", "a"), (None, None), (None, None)], "x string, y string")
    assert minimal_keys(df) == (4, [(["x", "y"], 0)])
    assert minimal_keys(df.where("false")) == (0, [])


@pytest.mark.parametrize("copies", [0, 3, 400])
def test_keys_of_a_table_counted_in_parts(spark, copies):
    rows = [(f"o{i // 2}", str(i % 2), str(i % 1500), str(i % 7)) for i in range(40_000)]
    df = spark.createDataFrame(rows + rows[:100] * copies, "a string, b string, c string, d string")
    for found, keys in (minimal_keys(df, small=1_000), minimal_keys(df)):
        assert (found, sorted(keys)) == (40_000, [(["a", "b"], 0), (["a", "c"], 0), (["a", "d"], 0)])
