"""Test each report against hand-computed results for a small input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callsift.catalog import QUERIES
from tests.builders import to_multiset, write_tables
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Submit the selected examples to a thread pool and yield their futures, keyed by name."""

    def run_example(name, input_dir):
        tables, _ = EXAMPLES[name]()
        return to_multiset(
            QUERIES[name](spark.newSession(), write_tables(input_dir, **tables))
        )

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [item.callspec.params["name"] for item in module_items]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    _, expected = EXAMPLES[name]()
    assert results[name].result() == to_multiset(expected)
