"""Every job with a DuckDB statement equals it on the small and the odd tables."""

import pytest
from compare import assert_same_rows, duck
from conftest import tables_dir

from roadwatch import jobs
from roadwatch.plans.sql import reference_names, reference_sql
from roadwatch.streaming import jobs as stream_jobs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_equals_statement(spark, name, tables):
    folder = tables_dir(tables)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    assert_same_rows(job(spark, folder), duck(reference_sql(name), folder))
