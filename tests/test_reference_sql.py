"""Every job that has reference SQL returns the same multiset of rows as that SQL."""

import pytest

from compare import assert_same, tables_dir
from pvlake.plans import archive_queries, jobs, snapshot_queries
from pvlake.plans.oracle import reference_sql

SQL = reference_sql()


def _job(name):
    for module in (snapshot_queries, archive_queries, jobs):
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, sf):
    folder = tables_dir(sf)
    assert_same(_job(name)(spark, folder), SQL[name], folder, name)
