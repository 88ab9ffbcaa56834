"""Each query equals its reference SQL, on small tables and on tables with odd rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from venuepulse.plans import live, queries
from venuepulse.plans.oracles import oracle_queries

ORACLES = oracle_queries()
BATCH = sorted(n for n in ORACLES if hasattr(queries, n))
LIVE = sorted(n for n in ORACLES if hasattr(live, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql(spark, name, folder):
    base = data_dir(folder)
    assert_same_rows(getattr(queries, name)(spark, base), ORACLES[name], base)


@pytest.mark.parametrize("name", LIVE)
def test_stream_query_matches_sql(spark, name):
    base = data_dir("odd")
    assert_same_rows(getattr(live, name)(spark, base), ORACLES[name], base)
