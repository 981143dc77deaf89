"""Every dataset with an SQL twin returns the same rows as DuckDB runs of the twin."""

import os

import pytest

from sellerlens import datasets
from sellerlens.plans.sql import names, query_sql
from tests.support import assert_same_rows, duck

# Datasets built by a plain job over a table folder (the incremental fact
# needs its input cut into increments first and is checked elsewhere).
JOBS = [name for name in names() if hasattr(datasets, name)]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_twin(spark, sf001, name):
    actual = getattr(datasets, name)(spark, sf001)
    expected = duck(sf001, query_sql(name))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS)
def test_odd_tables_match_sql_twin(spark, name):
    """The small tables with nulls, copies and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    actual = getattr(datasets, name)(spark, odd)
    assert_same_rows(actual, duck(odd, query_sql(name)))
