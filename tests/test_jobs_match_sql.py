"""Every job with an exact result matches its DuckDB reference SQL on sample and edge-case input."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from lexmill.plans.catalog import jobs
from tests.support import assert_same_table, run_sql


def get_reference_sql(job):
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.upper(), None
    )


EXACT_JOBS = [job for job in jobs().values() if get_reference_sql(job)]


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(get_reference_sql(job), input_dir)
    assert expected.num_rows > 0
    assert_same_table(job(spark, input_dir).toArrow(), expected)
