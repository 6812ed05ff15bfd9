"""Tests that each query matches its equivalent SQL on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from tests.comparison import assert_matches_sql, collect_spark_rows
from tillgate.plans.parallel import run_concurrently
from tillgate.queries.catalog import QUERIES, get_equivalent_sql

WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_equivalent_sql(QUERIES[name])
        )

    run_concurrently(
        spark,
        *[
            partial(check_dataset, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ]
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert collect_spark_rows(QUERIES[name](spark, empty_dir)) == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
