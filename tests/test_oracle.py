"""Every query with SQL that states its answer, compared with DuckDB."""

from __future__ import annotations

import pytest

from hostlens.plans import activity, browsing, estimates, ingest, parsing, profiles, quality, rankings, report, retention, sharing, traffic
from tests.compare import assert_same
from tests.conftest import sample_folder

MODULES = (parsing, traffic, rankings, activity, profiles, quality, estimates, ingest, report, browsing, retention, sharing)
WRITES = {"access_log_ingest", "incremental_log_merge", "country_activity_report", "write_report"}


def _pairs():
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            fn = getattr(module, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                yield pytest.param(fn, sql, id=name)


PAIRS = list(_pairs())


def test_every_plan_module_has_sql():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_query_matches_sql(spark, fn, sql, folder):
    if folder == "odd" and fn.__name__ in WRITES:
        pytest.skip("write jobs are checked on the odd tables in test_jobs")
    path = sample_folder(folder)
    assert_same(fn(spark, path), path, sql)
