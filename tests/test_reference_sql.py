"""Every job with a SQL statement of its result returns exactly those rows and columns, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from cryoledger import jobs
from cryoledger.plans import reference_sql, reference_sql_names
from tests.compare import difference, duckdb_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, source)
    columns, expected = duckdb_rows(source, reference_sql(name))
    assert df.columns == columns
    assert difference([tuple(r) for r in df.collect()], expected) == ""
