"""Each job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from stakeflow import jobs
from stakeflow.plans.sql import statements
from tests.compare import assert_same_rows

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, SQL[name])
