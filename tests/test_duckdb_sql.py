"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from carelake import jobs
from carelake.duckdb_sql import BY_QUERY
from tests.compare import assert_same_rows, duckdb_result

ORDERED = {"monthly_ratio_trend", "state_staffing_ranking", "top_utilization_providers",
           "top_nurse_hours_providers"}

# Queries whose result is approximate by design; they are checked against
# their error bounds in test_sketches.
APPROXIMATE = {"approx_facilities_by_month"}


@pytest.mark.parametrize("name", sorted(set(BY_QUERY) - APPROXIMATE))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, tables)
    expected = duckdb_result(tables, BY_QUERY[name])
    assert_same_rows(result, expected, ordered=name in ORDERED)
