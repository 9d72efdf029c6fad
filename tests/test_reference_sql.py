"""Every relational job equals its reference SQL, on the small tables and the odd-row tables."""

from __future__ import annotations

import pytest

from panelcast.plans import forecasting, loading, modelling, reporting
from panelcast.plans.reference_sql import ORDERED, REFERENCE_SQL
from tests.compare import assert_same_rows, duck

MODULES = (loading, reporting, forecasting, modelling)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in REFERENCE_SQL}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = JOBS[name](spark, root)
    cols, rows = duck(root, REFERENCE_SQL[name])
    assert_same_rows(df.collect(), df.columns, cols, rows, ordered=name in ORDERED)
