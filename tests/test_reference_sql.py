"""Every listing query equals its reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from motorlake import jobs
from motorlake.operators.reference_sql import available, reference_sql
from tests.compare import assert_same, duck

QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), reference_sql(name))
