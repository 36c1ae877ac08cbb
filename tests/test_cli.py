"""The command line runs named jobs and writes their results."""

import pytest

from cairn.__main__ import find_job, main
from cairn.plans import warehouse


def test_run_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "orders_by_month_status", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == warehouse.orders_by_month_status(spark, sf001).count()


def test_unknown_job_is_refused():
    assert find_job("sales_by_state") is warehouse.sales_by_state
    with pytest.raises(SystemExit):
        find_job("no_such_job")
