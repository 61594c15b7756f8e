"""Each query with reference SQL returns exactly what that SQL returns."""

import os

import pytest

from claimsmith import jobs
from claimsmith.reference_sql import REFERENCE_SQL

from .helpers import duck, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, con, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
