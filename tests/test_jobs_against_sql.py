"""Test that every job with a reference SQL query returns exactly the rows DuckDB produces for that query."""

import importlib
import importlib.util

import pytest

from factloom.cli import discover_jobs
from tests.comparing import assert_matches_sql


def collect_job_sql() -> dict[str, str]:
    """Map each job name to its reference SQL, the constant named after the job in the sibling `_sql` module."""
    sql_by_job = {}
    for name, job in discover_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name) and hasattr(
            importlib.import_module(module_name), name.upper()
        ):
            sql_by_job[name] = getattr(
                importlib.import_module(module_name), name.upper()
            )
    return sql_by_job


@pytest.mark.usefixtures("scalable_writes")
@pytest.mark.parametrize("name", collect_job_sql())
def test_job_matches_reference_sql(spark, warehouse, name):
    assert_matches_sql(
        discover_jobs()[name](spark, warehouse), warehouse, collect_job_sql()[name]
    )
