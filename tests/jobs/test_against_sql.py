"""Check that jobs match the schema and rows of their DuckDB reference queries, where defined."""

import importlib

import pytest

from tests.support.compare import assert_matches_sql

MODULES = [
    "plans.cleaning",
    "plans.evaluation",
    "plans.loading",
    "plans.parsing",
    "plans.profiling",
    "plans.reduction",
    "plans.scoring",
    "plans.training",
    "plans.validation",
    "streaming.monitoring",
]


def iter_jobs_with_sql():
    for module_name in MODULES:
        job_module = importlib.import_module(f"tabwright.{module_name}")
        sql_module = importlib.import_module(f"tabwright.{module_name}_sql")
        for name, statement in vars(sql_module).items():
            job = getattr(job_module, name.lower(), None)
            if (
                name.isupper()
                and getattr(job, "__module__", None) == job_module.__name__
            ):
                yield pytest.param(job, statement, id=job.__name__)


@pytest.mark.parametrize(("job", "statement"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
