"""Compare queries with their reference SQL on sample, edge-case, all-null and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from threshline.queries import available_queries

QUERIES = available_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=sorted(STATEMENTS))
def comparisons(request, spark, sample_dir, awkward_dir, null_dir, empty_dir):
    """Compare one query with its SQL and return a future for each data directory.

    The comparisons run concurrently, as jobs sharing a SparkSession might.
    """

    def compare(input_dir):
        assert_matches_sql(
            QUERIES[request.param](spark, input_dir),
            STATEMENTS[request.param],
            input_dir,
        )

    with ThreadPoolExecutor() as pool:
        input_dirs = (sample_dir, awkward_dir, null_dir, empty_dir)
        return {input_dir: pool.submit(compare, input_dir) for input_dir in input_dirs}


def test_query_matches_reference_sql(comparisons, data_dir):
    comparisons[data_dir].result()
