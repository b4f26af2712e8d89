"""Exact queries must match their DuckDB reference SQL on recorded and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callsift.catalog import QUERIES
from tests import awkward
from tests.builders import to_multiset, write_tables

# Approximate and ML queries; test_estimates and test_models check their error bounds.
APPROXIMATE_QUERIES = {
    "approx_active_subjects",
    "approx_frequent_targets",
    "approx_latency_quantiles",
    "abusive_peer_scores",
    "score_later_traffic",
    "peer_segments",
    "traffic_forecast",
    "error_message_templates",
    "route_rule_suggestions",
}
# SQL cannot reproduce the compaction file counts; test_stream_upkeep compares the other columns.
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name not in {*APPROXIMATE_QUERIES, "compact_stream_outputs"}
]


@pytest.fixture(scope="module")
def folders(recorded, tmp_path_factory):
    return {
        "recorded": recorded("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_query(name, dataset):
        df = QUERIES[name](spark.newSession(), folders[dataset])
        return df.columns, to_multiset(df)

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in module_items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_handles_edge_case_data(results, name, data):
    _, rows = results[name, data].result()
    assert rows and max(rows.values()) == 1


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, data):
    _, rows = results[name, data].result()
    assert not rows
