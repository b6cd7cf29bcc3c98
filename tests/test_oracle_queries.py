"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

import importlib
import inspect

import pytest

from conftest import duck_for, same_rows

MODULES = ["catalog_jobs", "review_jobs", "avro_jobs", "topic_jobs", "invoice_jobs", "stream_jobs"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"marketlane.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql:
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    rows = job(spark, tables).collect()
    expected = duck_for(tables).sql(sql).fetchall()
    assert same_rows(rows, expected)


@pytest.mark.parametrize(
    "module, name",
    [("review_jobs", "profit_by_marketplace"), ("catalog_jobs", "clean_catalog"), ("invoice_jobs", "top_items_by_revenue")],
)
def test_larger_tables(spark, medium, module, name):
    mod = importlib.import_module(f"marketlane.plans.{module}")
    rows = getattr(mod, name)(spark, medium).collect()
    assert same_rows(rows, duck_for(medium).sql(getattr(mod, f"{name.upper()}_SQL")).fetchall())
