"""Every job with reference SQL returns what the SQL states, on small and odd data."""

import os

import pytest

from nimbus.plans.catalog import JOBS
from nimbus.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

SQL = reference_sql()
# Top-k lists with ties beyond their order are compared on the columns the order fixes.
FOLDERS = os.environ.get("NIMBUS_TEST_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    where = data_dir(folder)
    result = JOBS[name](spark, where)
    expected = duck(where).execute(SQL[name]).fetchall()
    got = result.collect()
    assert list(result.columns) == [c[0] for c in duck(where).execute(SQL[name]).description]
    assert_same_rows(got, expected, f"{name}@{folder}")
