"""Test each exact catalog query against its reference SQL on typical, edge-case and empty data."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from crowdtone.plans.catalog import QUERIES
from crowdtone.sources import backfill
from tests.comparison import assert_same_rows, collect_dicts, run_sql

# These queries are tested against error bounds or a brute-force implementation instead.
QUERIES_WITHOUT_SQL = {
    "advice_bootstrap_confidence",
    "approx_engagement_quantiles",
    "approx_entity_reach",
    "approx_frequent_entities",
    "calibrate_tone_logits",
    "entity_influence_rank",
    "forecast_engagement",
    "learn_company_filter",
    "learn_entity_tagger",
    "learn_tone_classifier",
    "stream_dedup_with_horizon",
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    Streaming queries read the edge-case tables in four batches to verify that results
    do not depend on batch boundaries.
    """

    def run_query(name, input_dir):
        return collect_dicts(QUERIES[name](spark, input_dir).drop("payload"))

    def patched_load_count(session, path, original=backfill.load_count):
        return 4 if path.startswith(odd_dir) else original(session, path)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    with patch.object(backfill, "load_count", patched_load_count):
        yield {
            (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
@pytest.mark.parametrize("data", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, data):
    reference_sql = getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )
    expected = run_sql(reference_sql, request.getfixturevalue(data))
    assert expected or data == "empty_dir"
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_queries_without_sql_handle_edge_case_and_empty_tables(results, name, data):
    expect_rows = data == "odd_dir" or name == "calibrate_tone_logits"
    assert bool(results[name, data].result()) == expect_rows
