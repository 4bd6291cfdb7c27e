"""Every query with a reference SQL file gives the same rows as DuckDB on the same tables."""

import pytest

from routelake.plans import jobs
from routelake.plans.reference import reference_names, reference_sql
from tests.conftest import data_dir
from tests.rows import diff, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference(spark, name, folder):
    path = data_dir(folder)
    columns, rows = spark_rows(getattr(jobs, name)(spark, path))
    ref_columns, ref_rows = duck_rows(reference_sql(name), path)
    assert columns == ref_columns
    assert diff(rows, ref_rows) == ""
