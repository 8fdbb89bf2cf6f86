"""Check that each predefined query with reference SQL returns the same results as that SQL."""

import importlib
import inspect
import pkgutil

import pytest

from caselake import plans
from tests.sql_comparison import assert_matches_sql


def iter_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if sql := getattr(module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, sql, id=name)


QUERIES = list(iter_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_sample_tables(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), small_tables, sql)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_cases_in_non_utc_session(
    spark, configure, awkward_tables, query, sql
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)
