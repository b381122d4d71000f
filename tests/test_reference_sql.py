"""Each job with reference SQL returns the same rows as that SQL, on the small scale and on odd rows."""

import os

import pytest

from ledgerflow.plans import jobs, sql
from tests.helpers import assert_same_rows, duck, folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, name, where):
    path = folder(where)
    if not os.path.isdir(path):
        pytest.skip(f"no {where} tables")
    expected = duck(path, sql.load(name))
    got = getattr(jobs, name)(spark, path)
    assert_same_rows(got, expected, list(expected.columns))
