"""Every report with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from campaign_lens.plans import audience, campaigns, engagement, placements, quality, workflows
from campaign_lens.plans.oracles import ORACLE_SQL
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

MODULES = (audience, campaigns, engagement, placements, quality, workflows)


def job_for(name: str):
    for m in MODULES:
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = job_for(name)(spark, base)
    cols, want = duckdb_rows(base, ORACLE_SQL[name])
    assert df.columns == cols
    assert_same_rows(rows_of(df), want)
