"""Every job against the reference SQL that states its result.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated
rows, repeated keys), with the feed tables registered in DuckDB.
"""

from __future__ import annotations

import os

import pytest

from tests.oracle_cases import CASES
from tests.support import compare_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, test_data_dir):
    base = os.path.join(test_data_dir, request.param)
    if not os.path.exists(os.path.join(base, "store_days.parquet")):
        pytest.skip(f"no feed tables in {base}")
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, feed, name):
    base, con = feed
    job, sql, tol = CASES[name]
    got = job(spark, base).collect()
    expected = con.sql(sql).fetchall()
    problems = compare_rows(got, expected, **tol)
    assert not problems, f"{name}: {problems}"


def test_every_case_returns_rows_on_the_dirty_feed(spark, test_data_dir):
    """Checks meant to find defects must find some in the odd-rows feed."""
    base = os.path.join(test_data_dir, "odd")
    if not os.path.exists(os.path.join(base, "store_days.parquet")):
        pytest.skip("no odd-rows feed")
    for name in ["duplicate_keys", "null_key_rows", "holiday_flag_mismatch", "quarantine_rejected_rows"]:
        job = CASES[name][0]
        assert job(spark, base).limit(1).count() == 1, name
