"""Each job with a DuckDB statement of its result matches it, on the regular
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from furrow import jobs
from tests.compare import assert_same, reference_names, reference_sql


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
